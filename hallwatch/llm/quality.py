"""Quality scoring by k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

A bounded sample of labelled texts is converted to term weights, and a truncated SVD of those defines the latent
space. The example vectors are broadcast. Each document is then projected, compared with every example by exact
cosine similarity, and scored from the labels of its nearest neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.llm.batches import flatten_texts, split_words, iter_text_chunks
from hallwatch.llm.frames import stash, text_or_empty
from hallwatch.llm.sharing import share

_PAIR_HASH_BITS = 9
# There are four term families: byte bigrams, byte-shape bigrams, word lengths and word repeat distances.
_FAMILY_SIZES = (1 << _PAIR_HASH_BITS, 1 << _PAIR_HASH_BITS, 24, 12)
_TERM_COUNT = sum(_FAMILY_SIZES)
_NEUTRAL_SCORE = 0.5
# Cosine similarity is high for any two texts, so it is raised to this power to separate near and distant neighbours.
_SHARPNESS = 48
_PRODUCTS_PER_BLOCK = 1 << 20
_ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class QualityModel:
    """Holds the `projection` from terms to the latent space, and the unit vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        return _normalise_rows(compute_term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest examples, including ties at the cutoff."""
        scores = np.full(
            len(vectors), self.labels.mean() if len(self.labels) else _NEUTRAL_SCORE
        )
        if not len(self.labels):
            return scores
        kth_index = -min(neighbours, len(self.labels))
        block_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.examples.T
            cutoffs = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
            rows, neighbour_indices = np.nonzero(
                similarities > np.maximum(cutoffs - 1e-12, 0)
            )
            weights = similarities[rows, neighbour_indices] ** _SHARPNESS
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        # Round for determinism: floating-point error in the matrix product depends on which block a row is in.
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the texts in `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_examples` are sampled by id hash, which bounds the data that is collected and broadcast.
    Null ids and other label values are ignored. Each id is used once: multiple labels are averaged, and multiple
    texts are deduplicated to the lexicographically smallest.
    """
    doc_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.avg(F.col("quality").cast("int")).alias("label"))
    sample = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    sample = stash(sample.limit(max_examples), "examples")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )

    @F.arrow_udf("binary")
    def pack_term_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield pa.array(
                [row.tobytes() for row in compute_term_weights(chunk).astype("<f2")],
                pa.binary(),
            )

    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = sorted(
        examples.select(
            "doc_id", "label", pack_term_weights("text").alias("terms")
        ).collect()
    )
    term_weights = np.frombuffer(b"".join(row["terms"] for row in rows), "<f2").reshape(
        -1, _TERM_COUNT
    )
    return _fit_lsa(term_weights, np.array([row["label"] for row in rows]), dimensions)


def _fit_lsa(
    term_weights: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Fit LSA, computing the TF-IDF matrix's top right singular vectors as the top eigenvectors of its Gram matrix."""
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    blocks = np.array_split(term_weights, len(term_weights) // _ROWS_PER_BLOCK + 1)
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_normalise_rows(block * idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = idf[:, None] * (eigenvectors * (eigenvalues > 1e-9))[:, -dimensions:]
    return QualityModel(
        projection,
        np.vstack([_normalise_rows(block @ projection) for block in blocks]),
        labels,
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str, neighbours: int = 15
) -> Column:
    """Score the full text from 0 to 1, where higher means label 1 is more likely. Only the text affects the score.

    A text that is similar to no example, such as a null or empty one, gets the mean label of the examples. A model
    without examples returns 0.5. Identical texts get identical scores.
    """
    load_model = share(spark, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_model = load_model()
        for texts in iter_text_chunks(batches):
            yield pa.array(task_model.vote(task_model.embed(texts), neighbours))

    return score(text_or_empty(text))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose `text` scores at least `threshold`, unchanged.

    `quality_score` evaluates each row independently, so null ids, duplicate rows and extra columns pass through,
    and empty input gives empty output.
    """
    return docs.filter(quality_score(docs.sparkSession, model, "text") >= threshold)


def compute_term_weights(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return one row per text, holding the square root of each term's relative frequency within its family."""
    tokenised = split_words(texts)
    data, offsets = flatten_texts(tokenised.words)

    def compute_family_weights(
        text_indices: np.ndarray, terms: np.ndarray, size: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * size + np.minimum(terms, size - 1),
            minlength=len(texts) * size,
        ).reshape(-1, size)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    # Every text ends in a space, so a text's first bigram does not depend on which text precedes it.
    bigrams = np.roll(data, 1).astype(np.uint16) << 8 | data
    byte_text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(offsets[tokenised.bounds])
    )
    word_text_indices = tokenised.owners()
    byte_terms, shape_terms = _build_byte_pair_terms()
    families = (
        (byte_text_indices, byte_terms[bigrams]),
        (byte_text_indices, shape_terms[bigrams]),
        (word_text_indices, np.diff(offsets)),
        (
            word_text_indices,
            _repeat_distance_buckets(tokenised.words, word_text_indices),
        ),
    )
    return np.hstack(
        [
            compute_family_weights(*family, size)
            for family, size in zip(families, _FAMILY_SIZES, strict=True)
        ]
    )


def _repeat_distance_buckets(
    words: pa.LargeBinaryArray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text, or 0 if it has none."""
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    word_ids, positions = np.divmod(
        np.sort(word_ids << 32 | np.arange(len(word_ids))), 1 << 32
    )
    is_repeat = (np.diff(word_ids) == 0) & (np.diff(text_indices[positions]) == 0)
    buckets = np.zeros(len(word_ids), np.int64)
    buckets[positions[1:]] = np.frexp(np.diff(positions) * is_repeat)[1]
    return buckets


def _build_byte_pair_terms() -> tuple[np.ndarray, np.ndarray]:
    """Build bigram-to-hashed-term lookup tables: one for raw bytes, one with letters and digits reduced to their shape."""
    raw_codes = np.arange(256, dtype=np.uint32)
    shape_codes = raw_codes.copy()
    shape_codes[0x80:] = ord("a")
    for first, last in ("az", "AZ", "09"):
        shape_codes[ord(first) : ord(last) + 1] = ord(first)
    golden_ratio = np.uint32(0x9E3779B1)
    hashes = (
        (codes[:, None] << 8 | codes).ravel() * golden_ratio >> (32 - _PAIR_HASH_BITS)
        for codes in (raw_codes, shape_codes)
    )
    return tuple(terms.astype(np.int16) for terms in hashes)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
