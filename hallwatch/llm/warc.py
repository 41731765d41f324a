"""Read and write WARC archives whose records are compressed individually with a shared Zstandard dictionary.

Small records compress poorly on their own, so a dictionary is trained on a sample to capture their common content.
Each file embeds it in a leading skippable frame, so any record can still be read given only its offset.
"""

from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hallwatch.llm.files import create_file, qualify_uri, open_file
from hallwatch.llm.frames import bounded_sample, stash, text_or_empty, with_group_min
from hallwatch.llm.warc_records import (
    build_dictionary_frame,
    format_record,
    parse_record,
    payload_digest,
    read_records,
)
from hallwatch.storage import SharedPath

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
# Dictionary training fails with fewer than _MIN_SAMPLES samples and gains little beyond _SAMPLE_BYTES per record.
_MIN_SAMPLES = 16
_SAMPLE_BYTES = 16 << 10
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_SLICE = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 112 << 10,
    dictionary_records: int = 1024,
    compression_level: int = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each row's full `html` as UTF-8 to `.warc.zst` files in `output_dir`, which must be new or empty.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest `page_id` is stored as a
    response and its duplicates as revisit records. The dictionary is trained on at most `dictionary_records` records,
    and files roll over once they reach `file_bytes`. Returns `file`, `records` and `bytes` per file; this table is
    written last, as `manifest`, and marks the archive as complete.

    Every row produces a record, including duplicate rows. Null html becomes an empty payload. A null or empty `url`
    is written as `about:blank`, and characters that are invalid in a URI are percent-encoded. Null ids sort last,
    and ties are broken by URL. Extra columns are ignored, and empty input produces no archive files.
    """
    spark = pages_df.sparkSession
    output_dir = qualify_uri(spark, output_dir)
    if SharedPath(spark, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures_df = _prepare_captures(pages_df)
    numbered_df = captures_df.withColumn(
        "entry", F.struct("page", F.monotonically_increasing_id().alias("serial"))
    )
    metadata_df = stash(numbered_df.drop("page", "payload"), "captures")
    dictionary = _train_zstd_dictionary(
        captures_df,
        metadata_df.count(),
        warc_date,
        dictionary_bytes,
        dictionary_records,
        compression_level,
    )
    dictionary_bc = spark.sparkContext.broadcast(dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary_bc.value)
        compressor = zstandard.ZstdCompressor(
            compression_level, compression_dict, write_checksum=True
        )
        frames = (
            compressor.compress(_serialise_record(capture, warc_date))
            for capture in _rows(batches)
        )
        for file_index, first_frame in enumerate(frames):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:04d}.warc.zst"
            )
            num_records = 0
            bytes_written = 0
            with create_file(f"{output_dir}/{file_name}") as file:
                bytes_written += file.write(build_dictionary_frame(dictionary_bc.value))
                for frame in chain([first_frame], frames):
                    num_records, bytes_written = (
                        num_records + 1,
                        bytes_written + file.write(frame),
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [num_records],
                    "bytes": [bytes_written],
                }
            )

    # Sort by a total order so that a retried task writes identical files.
    records_df = _plan_records(
        captures_df, metadata_df, min_revisit_bytes
    ).sortWithinPartitions("page", "sha1", "serial")
    records_df.mapInArrow(
        write_partition, "file STRING, records BIGINT, bytes BIGINT"
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def _prepare_captures(pages_df: DataFrame) -> DataFrame:
    """Normalise pages and hash their payloads. SHA-256 is the dedup key, as WARC's SHA-1 allows crafted collisions."""
    page_id = F.col("page_id").cast("bigint")
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        page_id.isNull().alias("unnamed"),
        page_id.alias("id"),
        text_or_empty("url").alias("url"),
    )
    return pages_df.select(
        page.alias("page"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )


def _plan_records(
    captures_df: DataFrame, metadata_df: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Deduplicate captures into responses with their `payload` and revisits with their `original`.

    Partial aggregation means that each task shuffles only one copy of a duplicated payload.
    """
    is_dedup_eligible = F.col("payload_bytes") >= min_revisit_bytes
    responses = captures_df.where(is_dedup_eligible).groupBy("sha256")
    responses = responses.agg(
        F.min(F.struct("page", "sha1", "payload_bytes", "payload")).alias("first")
    ).select("first.*")
    revisits = with_group_min(
        metadata_df.where(is_dedup_eligible), "sha256", "entry"
    ).where("entry.serial != least.serial")
    revisits = revisits.select(
        "entry.*", "sha1", "payload_bytes", F.col("least.page").alias("original")
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(
            captures_df.where(~is_dedup_eligible).drop("sha256")
        )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _train_zstd_dictionary(
    captures_df: DataFrame,
    total_rows: int,
    warc_date: str,
    dictionary_bytes: int,
    max_samples: int,
    compression_level: int,
) -> bytes:
    truncated_df = captures_df.drop("sha256").withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    )
    samples = [
        _serialise_record(row.asDict(), warc_date)
        for row in bounded_sample(
            truncated_df, "page", total_rows, max_samples
        ).collect()
    ]
    samples = samples or [format_record({"WARC-Date": warc_date}, b"", 0)]
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=8, level=compression_level
    ).as_bytes()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _serialise_record(capture: dict, warc_date: str) -> bytes:
    """Serialise a capture as a WARC record. Other readers ignore the `Page-ID` and `Refers-To-Page-ID` extensions."""
    page = capture["page"]
    original = capture.get("original")
    sha1 = bytes(capture["sha1"])

    def format_uri(target_page: dict) -> str:
        return quote(target_page["url"], safe=_URI_SAFE_CHARS) or "about:blank"

    def build_record_id(target_page: dict, serial: int | None) -> str:
        return "<{}>".format(
            uuid5(
                NAMESPACE_URL,
                f"{target_page['url']} {target_page['id']} {serial} {warc_date} {sha1.hex()}",
            ).urn
        )

    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page, capture.get("serial")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_uri(page),
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1).decode()}",
        "Page-ID": page["id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original, None),
            "WARC-Refers-To-Target-URI": format_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["id"],
        }
    return format_record(
        warc_headers, capture["payload"] or b"", capture["payload_bytes"]
    )


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc.zst` files in `input_dir` into one row per record. Each file is streamed by a single task.

    The columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest` (base32 SHA-1),
    `payload`, `file` and `offset`. Size and digest describe the full payload. `payload` is null for revisits, and
    for all records when `payloads` is false. A corrupt file or a digest mismatch fails the job.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
        .select("path")
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (entry["path"] for entry in _rows(batches)):
            with open_file(path) as file:
                for offset, record in read_records(file):
                    rows.append(
                        _record_to_row(record, payloads)
                        | {"file": path.rpartition("/")[2], "offset": offset}
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(record)
                    ) >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return paths_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def _record_to_row(record: bytes, include_payload: bool) -> dict:
    warc_headers, http_headers, payload = parse_record(record)
    has_payload = warc_headers["warc-type"] != "revisit"
    algorithm, _, declared_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    digest = payload_digest(payload) if has_payload else declared_digest
    if algorithm == "sha1" and digest != declared_digest:
        raise ValueError(
            f"the payload of {warc_headers['warc-record-id']} does not have its digest"
        )

    def parse_optional_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    return {
        "page_id": parse_optional_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers["warc-type"],
        "refers_to": parse_optional_int(warc_headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if has_payload
            else parse_optional_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "payload": payload if has_payload and include_payload else None,
    }
