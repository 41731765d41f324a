"""Read and write a corpus as shards of concatenated token ids with Elias-Fano encoded document boundaries.

Shard file layout (little-endian):

    token ids   all documents concatenated; 2 bytes per token, or 4 for a large vocabulary
    boundaries  Elias-Fano: 0, then the cumulative token count at the end of each document
    doc ids     Elias-Fano: each non-null `doc_id` minus the first
    footer      the first `doc_id`, the sizes of the two indexes, the bytes per token and the magic bytes

Shards are range-partitioned by `doc_id`, ascending in file name order. The Parquet table `manifest` lists each shard
with its starting token offset. It is written last as a commit marker, so a directory without it is incomplete.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.llm.batches import (
    unflatten_texts,
    lengths_to_offsets,
    spans,
    iter_text_chunks,
)
from hallwatch.llm.byte_bpe import TextEncoder
from hallwatch.llm.elias_fano import EliasFano
from hallwatch.llm.files import create_file, qualify_uri, open_file
from hallwatch.llm.frames import stash, text_or_empty
from hallwatch.storage import SharedPath

_MAGIC = b"EFTOKEN1"
_FOOTER_FORMAT = "<qQQB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENTS_PER_BATCH = 8192
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 512 << 20,
) -> DataFrame:
    """Tokenize each `text` without truncation, append `end_id`, and write the shards in ascending `doc_id` order.

    `output_dir` must be new or empty. `tokenizer_path` points to a `tokenizers` JSON file; special tokens that appear
    literally in a text are encoded as such. Each shard covers about `shard_text_bytes` of text, or less if needed to
    use all cores. Returns the manifest: `file`, `documents`, `tokens` and `start` per shard.

    A null or empty text produces only `end_id`. No rows are dropped: null doc ids sort last, and ties are broken by
    a hash of the text. Extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    output_dir = qualify_uri(spark, output_dir)
    if SharedPath(spark, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            file_name = f"shard-{TaskContext.get().partitionId():07d}.tokens"
            with create_file(f"{output_dir}/{file_name}") as file:
                num_docs, num_tokens = _write_shard(
                    file,
                    chain([first_batch], batches),
                    TextEncoder(tokenizer_bc.value),
                    end_id,
                )
            yield pa.record_batch(
                {"file": [file_name], "documents": [num_docs], "tokens": [num_tokens]}
            )

    (text_bytes,) = docs_df.agg(
        F.zeroifnull(F.sum(F.octet_length(text_or_empty()) + 1))
    ).first()
    num_shards = max(
        math.ceil(text_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    text_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = text_df.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards_df = stash(
        sorted_df.mapInArrow(
            write_partition, "file STRING, documents BIGINT, tokens BIGINT"
        ),
        "shards",
    )
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    shards_df.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def _write_shard(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
) -> tuple[int, int]:
    token_dtype = np.dtype(
        "<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4"
    )
    lengths, doc_ids = [], []
    for batch in batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        for encoded in map(encoder.encode, iter_text_chunks([batch["text"]])):
            offsets = encoded.offsets.to_numpy()
            file.write(
                np.insert(
                    encoded.values.to_numpy().astype(token_dtype), offsets[1:], end_id
                )
            )
            lengths.append(np.diff(offsets) + 1)
    boundaries, doc_ids = lengths_to_offsets(np.concatenate(lengths)), np.concatenate(
        doc_ids
    )
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    indexes = [
        EliasFano.of(values.view(np.uint64)).to_bytes()
        for values in (boundaries, doc_ids - first_doc_id)
    ]
    file.write(
        b"".join(indexes)
        + struct.pack(
            _FOOTER_FORMAT,
            first_doc_id,
            *map(len, indexes),
            token_dtype.itemsize,
            _MAGIC,
        )
    )
    return len(boundaries) - 1, int(boundaries[-1])


class TokenShard:
    """Random-access reader for an open shard file. Only the two small indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("this is not a whole token shard")
        self._first_id, boundary_bytes, doc_id_bytes, self._id_bytes, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_bytes = boundary_bytes + doc_id_bytes
        index_data = file.read_at(
            index_bytes, file.size() - _FOOTER_BYTES - index_bytes
        )
        self._boundaries = EliasFano.from_bytes(index_data[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index_data[boundary_bytes:])
        self._file = file

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this shard."""
        return self.ids(*self.offsets(np.array([index, index + 1])))

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the starting token offset within the shard for each document index."""
        return self._boundaries.select(indices).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        data = self._file.read_at(
            int(stop - start) * self._id_bytes, int(start) * self._id_bytes
        )
        return np.frombuffer(data, f"<u{self._id_bytes}")

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        has_doc_id = indices < self._doc_ids.count
        doc_ids = np.zeros(len(indices), np.int64)
        doc_ids[has_doc_id] = (
            self._doc_ids.select(indices[has_doc_id]).view(np.int64) + self._first_id
        )
        return pa.array(doc_ids, mask=~has_doc_id)


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    input_dir = qualify_uri(spark, input_dir)
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as file:
                yield from _iter_document_batches(
                    TokenShard(file), entry["start"], packed
                )

    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_shards, schema
    )


def _iter_document_batches(
    shard: TokenShard, shard_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, len(shard), _DOCUMENTS_PER_BATCH):
        indices = np.arange(
            batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, len(shard)) + 1
        )
        offsets = shard.offsets(indices)
        for doc_slice in spans(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            token_ids = shard.ids(bounds[0], bounds[-1]).astype("<i4")
            relative_offsets = bounds - bounds[0]
            if packed:
                ids_array = unflatten_texts(
                    token_ids.view(np.uint8), 4 * relative_offsets
                ).cast(pa.binary())
            else:
                ids_array = pa.ListArray.from_arrays(
                    relative_offsets.astype(np.int32), token_ids
                )
            starts = shard_start + bounds[:-1]
            doc_ids = shard.doc_ids(indices[doc_slice])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(bounds),
                    "ids": ids_array,
                }
            )
