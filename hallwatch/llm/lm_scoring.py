"""Score documents by masked pseudo-log-likelihood under a language model trained on the same corpus.

Text is tokenized on ASCII whitespace. Each token is masked in turn and predicted from its left and right context,
and a document's score is the sum of these conditional log-probabilities. The softmax is class-factored: the network
predicts the token's class, and corpus counts give the token's probability within that class.
Frequent-word counts are broadcast. All other words share one class, and their counts stay in a DataFrame that is
joined to each document's rare words. Only words never seen in the corpus fall back to byte-level probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.llm.batches import (
    flatten_texts,
    lookup_word_indices,
    split_words,
    iter_text_chunks,
)
from hallwatch.llm.frames import stash, text_or_empty
from hallwatch.llm.sharing import share
from hallwatch.llm.window_network import NetworkShape, WindowNetwork, init_weights

# A context token with no embedding is encoded as its last byte (IDs 0-255); the next ID marks a text boundary.
_BOUNDARY_INPUT_ID = 256
_FIRST_WORD_INPUT_ID = _BOUNDARY_INPUT_ID + 1
_TOKENS_PER_BLOCK = 2048
_MAX_COUNTS_IN_MEMORY = 1 << 20
_WEIGHTS_PER_ROW = 1024
_SLICE_GROWTH_FACTOR = 4
# Cap the loss so that perplexity cannot overflow, e.g. for a text consisting of one very long word.
_MAX_LOSS = 700.0
# Log-probabilities are shuffled as fixed-point integers so that their sum does not depend on row order.
_UNITS_PER_NAT = 1 << 24


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts. `places` indexes them into `inputs`, where boundary padding separates the texts.

    `kinds` indexes them into the distinct `words`. Tokens flagged `is_rare` carry the unseen-word log-probability,
    which applies only if the word is also missing from the rare-word table.
    """

    inputs: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    words: pa.LargeBinaryArray
    kinds: np.ndarray
    is_rare: np.ndarray

    def contexts(self, token_slice: slice, radius: int) -> np.ndarray:
        return self.inputs[
            self.places[token_slice, None] + np.r_[-radius:0, 1 : radius + 1]
        ]

    def rare_words(self, text_count: int) -> pa.ListArray:
        """List each text's distinct rare words: `word`, count (`uses`) and fixed-point `unseen` log-probability."""
        rare_indices = np.flatnonzero(self.is_rare)
        text_word_keys = (
            self.owners[rare_indices] * len(self.words) + self.kinds[rare_indices]
        )
        _, first_indices, counts = np.unique(
            text_word_keys, return_index=True, return_counts=True
        )
        rare_indices = rare_indices[first_indices]
        words = self.words.take(self.kinds[rare_indices]).cast(pa.binary())
        unseen_log_probs = np.rint(
            self.log_shares[rare_indices] * _UNITS_PER_NAT
        ).astype(np.int64)
        entries = pa.StructArray.from_arrays(
            [words, counts, unseen_log_probs], ["word", "uses", "unseen"]
        )
        offsets = np.searchsorted(self.owners[rare_indices], np.arange(text_count + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


@dataclass(frozen=True)
class LanguageModel:
    """A class-factored language model whose vocabulary, `words`, is sorted by descending count.

    `classes` and `log_shares` hold each word's class and within-class log-probability, plus a final entry for unseen
    words. `rare_shares` holds every other corpus `word` with its log-probability (`log_share`) within the last class.
    """

    shape: NetworkShape
    words: pa.LargeBinaryArray
    classes: np.ndarray
    log_shares: np.ndarray
    byte_log_shares: np.ndarray
    weights: np.ndarray
    rare_shares: DataFrame | None

    def for_tasks(self) -> "LanguageModel":
        """Return a copy without the rare-word table, so that it is bounded in size and can be broadcast."""
        return replace(self, rare_shares=None)

    def tokens(self, texts: pa.LargeBinaryArray) -> TokenBatch:
        tokenized = split_words(texts)
        encoded = tokenized.words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = lookup_word_indices(self.words, encoded.dictionary)
        data, offsets = flatten_texts(encoded.dictionary)
        fallback_log_probs = np.add.reduceat(self.byte_log_shares[data], offsets[:-1])
        has_embedding = (ranks >= 0) & (
            _FIRST_WORD_INPUT_ID + ranks < self.shape.inputs
        )

        text_ids = tokenized.owners()
        positions = np.arange(len(text_ids)) + self.shape.reach * (text_ids + 1)
        inputs = np.full(
            len(text_ids) + self.shape.reach * (len(texts) + 1), _BOUNDARY_INPUT_ID
        )
        inputs[positions] = np.where(
            has_embedding, _FIRST_WORD_INPUT_ID + ranks, data[offsets[1:] - 2]
        )[codes]
        classes = self.classes[ranks]
        log_probs = self.log_shares[ranks] + np.where(ranks >= 0, 0, fallback_log_probs)
        is_rare = (ranks < 0)[codes]
        return TokenBatch(
            inputs,
            positions,
            text_ids,
            classes[codes],
            log_probs[codes],
            encoded.dictionary,
            codes,
            is_rare,
        )


def train_language_model(
    docs: DataFrame,
    vocabulary_size: int = 65_536,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    num_slices: int = 3,
    batch_tokens: int = 2048,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in `docs`, then train on every token once per epoch.

    Each epoch processes the documents in `num_slices` disjoint slices of increasing size. Within a slice, every task
    trains its own replica of the network, and the replicas are averaged, weighted by token count (McDonald et al.,
    2010). The weights therefore depend slightly on input partitioning. `vocabulary_size` and `shape` bound the
    broadcast size; counts for the remaining words stay in a DataFrame. Count ties are broken by byte order, duplicate
    rows are counted each time, and a corpus with no tokens yields a model that uses a uniform byte-level fallback.
    """
    if shape.inputs < _FIRST_WORD_INPUT_ID or shape.classes < 2:
        raise ValueError(
            f"the network needs at least {_FIRST_WORD_INPUT_ID} inputs and 2 classes"
        )
    texts = docs.select(text_or_empty().alias("text"))
    model = _init_model(count_tokens(texts), vocabulary_size, shape, seed)
    hash_bucket = F.pmod(
        F.xxhash64("text"), F.lit(_SLICE_GROWTH_FACTOR ** (num_slices - 1))
    )
    for low, high in (
        list(
            pairwise([0, *(_SLICE_GROWTH_FACTOR**power for power in range(num_slices))])
        )
        * epochs
    ):
        model = _train_slice(
            texts.filter(hash_bucket.between(low, high - 1)),
            model,
            batch_tokens,
            learning_rate,
        )
    return model


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct `word` in the `text` column, as bytes with a trailing space, and its `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batch["text"] for batch in batches):
            buffer.append(
                pa.RecordBatch.from_struct_array(
                    split_words(chunk).words.value_counts()
                )
            )
            if sum(map(len, buffer)) >= _MAX_COUNTS_IN_MEMORY:
                yield from _merge_counts(buffer)
                buffer = []
        yield from _merge_counts(buffer) if buffer else ()

    partial_counts = texts.mapInArrow(count_partition, "word BINARY, count BIGINT")
    return stash(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(counts)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return pa.table(
        {"word": totals["values"].cast(pa.binary()), "count": totals["counts_sum"]}
    ).to_batches()


def _init_model(
    counts: DataFrame, vocabulary_size: int, shape: NetworkShape, seed: int
) -> LanguageModel:
    """Build an untrained model, binning the frequent words into classes with roughly equal token counts.

    The last class holds all remaining words, plus one pseudocount for unseen words.
    """
    # Safe to collect: the number of distinct counts is at most on the order of sqrt(total tokens).
    histogram = (
        counts.groupBy(F.col("count").alias("uses"))
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    freqs = histogram["uses"].to_numpy()
    words_per_freq = histogram["count"].to_numpy()
    min_count = int(freqs[np.cumsum(words_per_freq) >= vocabulary_size].max(initial=0))
    top_words = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(vocabulary_size)
    )
    vocab = top_words.toArrow()
    words = vocab["word"].combine_chunks().cast(pa.large_binary())
    vocab_counts = vocab["count"].to_numpy()

    frequency_bins = (
        (np.cumsum(vocab_counts) - vocab_counts)
        * (shape.classes - 1)
        // max(vocab_counts.sum(), 1)
    )
    classes = np.append(
        np.minimum(np.arange(len(vocab_counts)), frequency_bins), shape.classes - 1
    )
    token_counts = np.append(
        vocab_counts, freqs @ words_per_freq - vocab_counts.sum() + 1
    )
    class_counts = np.bincount(classes, token_counts, shape.classes)
    byte_counts = _count_bytes(counts) + 1
    weights = init_weights(shape, class_counts / token_counts.sum(), seed)
    log_probs = np.log(np.append(vocab_counts, 1) / class_counts[classes])

    rare_df, count = counts, F.col("count")
    if len(vocab_counts):
        last_count = int(vocab_counts[-1])
        last_word = F.lit(words[-1].as_py())
        rare_df = counts.filter(
            (count < last_count) | ((count == last_count) & (F.col("word") > last_word))
        )
    rare_df = rare_df.select(
        "word", F.log(count / int(token_counts[-1])).alias("log_share")
    )
    return LanguageModel(
        shape,
        words,
        classes,
        log_probs,
        np.log(byte_counts / byte_counts.sum()),
        weights,
        rare_df,
    )


def _count_bytes(counts: DataFrame) -> np.ndarray:
    """Count the occurrences of each byte value across the distinct words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_counts = np.zeros(256, np.int64)
        for words in iter_text_chunks(batch["word"] for batch in batches):
            byte_counts += np.bincount(flatten_texts(words)[0], minlength=256)
        yield pa.record_batch({"byte": np.arange(256), "uses": byte_counts})

    partial_counts = counts.select("word").mapInArrow(
        count_partition, "byte BIGINT, uses BIGINT"
    )
    totals = dict(partial_counts.groupBy("byte").sum("uses").collect())
    return np.array([totals.get(byte, 0) for byte in range(256)])


def _train_slice(
    texts: DataFrame, model: LanguageModel, batch_tokens: int, learning_rate: float
) -> LanguageModel:
    """Train one replica per task, then apply their weight deltas, split into rows and averaged by row `number`."""
    shared_model = share(texts.sparkSession, model.for_tasks())
    row_count = -(-len(model.weights) // _WEIGHTS_PER_ROW)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = shared_model()
        network = WindowNetwork(base_model.shape, base_model.weights)
        tokens_seen = 0
        for tokens in map(
            base_model.tokens, iter_text_chunks(batch["text"] for batch in batches)
        ):
            num_steps = -(-len(tokens.classes) // batch_tokens)
            # Stride each minibatch across the whole chunk, because adjacent tokens are highly correlated.
            for minibatch in (
                slice(step, None, num_steps) for step in range(num_steps)
            ):
                network.learn(
                    tokens.contexts(minibatch, base_model.shape.reach),
                    tokens.classes[minibatch],
                    learning_rate,
                )
            tokens_seen += len(tokens.classes)
        deltas = np.resize(
            network.weights - base_model.weights, (row_count, _WEIGHTS_PER_ROW)
        )
        yield _build_delta_batch(deltas, np.full(row_count, tokens_seen))

    def average_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _build_delta_batch(*_average_deltas(batches, row_count))

    schema = "number BIGINT, tokens BIGINT, changes ARRAY<FLOAT>"
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .repartition("number")
        .mapInArrow(average_partition, schema)
    )
    deltas, _ = _average_deltas(averaged.toArrow().to_batches(), row_count)
    return replace(model, weights=model.weights + deltas.ravel()[: len(model.weights)])


def _build_delta_batch(deltas: np.ndarray, token_counts: np.ndarray) -> pa.RecordBatch:
    row_ids = np.flatnonzero(token_counts)
    rows = pa.array(list(deltas[row_ids]), pa.list_(pa.float32()))
    return pa.record_batch(
        {"number": row_ids, "tokens": token_counts[row_ids], "changes": rows}
    )


def _average_deltas(
    batches: Iterator[pa.RecordBatch], row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros((row_count, _WEIGHTS_PER_ROW))
    token_totals = np.zeros(row_count, np.int64)
    for batch in batches:
        row_ids = batch["number"].to_numpy()
        counts = batch["tokens"].to_numpy()
        np.add.at(
            sums,
            row_ids,
            batch["changes"].flatten().to_numpy().reshape(-1, _WEIGHTS_PER_ROW)
            * counts[:, None],
        )
        np.add.at(token_totals, row_ids, counts)
    return (sums / np.maximum(token_totals, 1)[:, None]).astype(
        np.float32
    ), token_totals


def _partial_score(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct of `n_tokens`, the `rare` words, and the score in `nats` without their within-class terms."""
    shared_model = share(spark, model.for_tasks())

    @F.arrow_udf(
        "n_tokens BIGINT, nats DOUBLE, rare ARRAY<STRUCT<word: BINARY, uses: BIGINT, unseen: BIGINT>>"
    )
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = shared_model()
        network = WindowNetwork(local_model.shape, local_model.weights)
        radius = local_model.shape.reach
        for texts in iter_text_chunks(batches):
            tokens = local_model.tokens(texts)
            log_probs = np.where(tokens.is_rare, 0, tokens.log_shares)
            for block in (
                slice(i, i + _TOKENS_PER_BLOCK)
                for i in range(0, len(log_probs), _TOKENS_PER_BLOCK)
            ):
                log_probs[block] += network.log_probabilities(
                    tokens.contexts(block, radius), tokens.classes[block]
                )
            sums = np.bincount(tokens.owners, log_probs, len(texts)).astype(np.float64)
            sizes = np.bincount(tokens.owners, minlength=len(texts))
            yield pa.StructArray.from_arrays(
                [sizes, sums, tokens.rare_words(len(texts))],
                ["n_tokens", "nats", "rare"],
            )

    return score_texts(text_or_empty(text))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` for each row.

    Perplexity is lower for typical text, and also for repetitive text, which is easy to predict. A null text or one
    with no tokens has log-likelihood 0 and null perplexity. Texts are not truncated, and the score depends only on
    the text: identical texts score the same, null and duplicate IDs pass through, and extra columns are ignored.
    Empty input returns no rows. Log-likelihoods are in nats, and row order is preserved.
    """
    score = _partial_score(docs.sparkSession, model, "text").alias("score")
    partial_scores = docs.select("doc_id", score).select("doc_id", "score.*")
    # Materialize once so that the generated row IDs are stable across both consumers and on task retries.
    partial_scores = stash(
        partial_scores.withColumn("serial", F.monotonically_increasing_id()),
        "partial-scores",
    )

    rare_words = partial_scores.select("serial", F.inline("rare")).join(
        model.rare_shares, "word", "left"
    )
    scaled_log_prob = F.coalesce(
        F.rint(F.col("log_share") * _UNITS_PER_NAT).cast("bigint"), "unseen"
    )
    rare_totals = rare_words.groupBy("serial").agg(
        F.sum(F.col("uses") * scaled_log_prob).alias("units")
    )
    log_likelihood = F.col("nats") + F.zeroifnull("units") / _UNITS_PER_NAT
    scored = (
        partial_scores.drop("rare")
        .join(rare_totals, "serial", "left")
        .orderBy("serial")
    )

    loss = -F.try_divide(log_likelihood, "n_tokens")
    perplexity = F.exp(F.when(loss > _MAX_LOSS, _MAX_LOSS).otherwise(loss)).alias(
        "pseudo_perplexity"
    )
    return scored.select(
        "doc_id", "n_tokens", log_likelihood.alias("pseudo_log_likelihood"), perplexity
    )
