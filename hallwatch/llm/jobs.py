"""Jobs that run each corpus operator with its production settings on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.llm.exact_dedup import find_exact_duplicates
from hallwatch.llm.frames import read_corpus
from hallwatch.llm.licenses import scan_licenses
from hallwatch.llm.lm_scoring import score_documents, train_language_model
from hallwatch.llm.mixing import MixPlan, cycling_weights, plan_source_mix
from hallwatch.llm.neighbours import find_nearest_neighbours
from hallwatch.llm.pieces import SentencePiece
from hallwatch.llm.quality import QualityModel, fit_quality_model, quality_score
from hallwatch.llm.simhash import find_near_duplicates
from hallwatch.llm.token_files import read_token_files, write_token_files
from hallwatch.llm.warc import read_warc, write_warc
from hallwatch.storage import new_scratch_path

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
END_OF_DOCUMENT_ID = 2


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and compute each one's pseudo-log-likelihood and perplexity."""
    docs = read_corpus(spark, data_dir)
    return score_documents(docs, train_language_model(docs))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash `fingerprint` and `component_id`, its near-duplicate cluster's minimum ID."""
    clusters = find_near_duplicates(
        read_corpus(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's word count, source weights cycling through 1, 2 and 3, and at most three epochs."""
    return plan_source_mix(docs, cycling_weights(1, 2, 3), budget=1.0, max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `size` in words, its source's size and `target`, and the words sampled (`taken`)."""
    return build_training_mix(read_corpus(spark, data_dir)).report().drop("shards")


def _is_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return fit_quality_model(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~_is_holdout()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label and `held_out` flag."""
    score = quality_score(spark, train_quality_model(spark, data_dir), "text")
    scored = read_corpus(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return its exact-duplicate group's canonical document and size, and the text's SHA-256."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("ref")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicates as revisit records, and read back the record metadata."""
    output_dir = new_scratch_path(spark, "web-archive")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    records = read_warc(spark, output_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and read back each one's `start`, `n_tokens` and token ID CRC-32."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_corpus(spark, data_dir), output_dir, tokenizer_file, END_OF_DOCUMENT_ID
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece `ids`, `n_tokens` and whether the text survives a `round_trip`."""
    tokenizer = SentencePiece(
        docs.sparkSession, tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded = docs.select("doc_id", tokenizer.encode_and_check("text").alias("encoded"))
    n_tokens = F.size("encoded.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check that it decodes to the original text."""
    return encode_documents(read_corpus(spark, data_dir), tokenizer_dir)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching `license`, its similarity score and all detected `licenses`."""
    return scan_licenses(read_corpus(spark, data_dir))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose ID is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    ).neighbours
