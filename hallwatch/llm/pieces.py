"""SentencePiece encoding (using suffix-array matching) and decoding.

Each task concatenates the uncached words of a batch and builds their suffix array. A binary search per piece finds
all its occurrences. These form the edges of a lattice, which are sorted by position and relaxed. A unigram model
keeps the highest-scoring edge into each position, and a BPE model keeps the edge consistent with its merge order.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hallwatch.llm.batches import (
    SPACE_BYTE,
    CachedWordEncoder,
    unflatten_texts,
    flatten_texts,
    spans,
    split_before,
    wrap_texts,
    iter_text_chunks,
)
from hallwatch.llm.frames import text_or_empty
from hallwatch.llm.piece_lattice import Segmenter
from hallwatch.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
)
from hallwatch.llm.sharing import share

_IDS_PER_BATCH = 1 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays within a task."""

    def __init__(self, model_file: bytes):
        self._model = SentencePieceModel.parse(model_file)
        self._model_file = model_file
        self._spans_words = any(
            " " in piece.lstrip(" ") for piece in self._model.normal_ids()
        )
        self._memo = CachedWordEncoder(Segmenter(self._model).encode)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_file)

    @cached_property
    def _surfaces(self) -> pa.LargeBinaryArray:
        """The decoded bytes of each piece, indexed by id."""
        model = self._model
        overrides = {CONTROL: "", UNKNOWN: model.unknown_surface}
        surfaces = [
            overrides.get(kind, piece).encode()
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]
        for byte, piece_id in model.byte_ids().items():
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        return self._memo.encode(
            split_before(self._normalised(texts), self._word_starts)
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return (
            (data == SPACE_BYTE)
            & (np.roll(data, 1) != SPACE_BYTE)
            & (not self._spans_words)
        )

    def _normalised(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Normalise the texts, delegating any precompiled normalisation rules to the SentencePiece library."""
        if self._model.maps_characters or self._model.trims_spaces:
            normalised = [
                self._normalizer.normalize(text.decode()).encode()
                for text in texts.to_pylist()
            ]
            texts = pa.array(normalised, pa.large_binary())
        elif self._model.leading_space:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                wrap_texts(texts, before=b" "),
            )
        return pc.replace_substring(texts, SPACE_MARK.encode(), b" ")

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        kinds = np.array(self._model.kinds)
        unknown_id = self._model.kinds.index(UNKNOWN)
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(kinds)), unknown_id, ids)
        bounds = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        data, offsets = flatten_texts(self._surfaces.take(ids))
        # Control pieces decode to nothing, so a text's first byte comes from the last piece starting at that offset.
        first_kinds = np.append(kinds[ids], CONTROL)[
            np.searchsorted(offsets, offsets[bounds[:-1]], "right") - 1
        ]
        strip_prefix = (first_kinds == NORMAL) & (
            self._model.leading_space or self._model.trims_spaces
        )
        # Split at control pieces, because byte pieces on either side of one must not combine into a character.
        split_points = np.union1d(bounds, np.flatnonzero(kinds[ids] == CONTROL))
        segments = list(
            map(_decode_utf8, unflatten_texts(data, offsets[split_points]).to_pylist())
        )
        texts = (
            "".join(segments[start:stop])
            for start, stop in pairwise(np.searchsorted(split_points, bounds))
        )
        return pa.array(
            [
                text.removeprefix(" ") if strip else text
                for text, strip in zip(texts, strip_prefix)
            ],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


class SentencePiece:
    """Column functions for the model at `model_path`, which only needs to exist on the driver.

    The functions are row-wise, so document ids, duplicate rows and extra columns have no effect, and empty input
    gives empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._new_codec = share(
            spark, SentencePieceCodec(Path(model_path).read_bytes())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as piece ids, without BOS or EOS ids. Null and empty texts give an empty array.

        Ties go to the leftmost merge (BPE) or to the path with the longer last piece (unigram).
        """
        load_codec = self._new_codec

        @F.arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(load_codec().encode, iter_text_chunks(batches))

        return encode_pieces(F.make_valid_utf8(text_or_empty(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text. A null array gives an empty string.

        Control ids are dropped, null and out-of-range ids decode as the unknown piece, and each byte piece that
        is not part of a valid UTF-8 character decodes as U+FFFD.
        """
        load_codec = self._new_codec

        @F.arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = load_codec()
            for id_lists in batches:
                for chunk in spans(
                    id_lists.value_lengths().fill_null(0).to_numpy() + 1, _IDS_PER_BATCH
                ):
                    yield codec.decode(id_lists[chunk])

        return decode_pieces(ids)

    def encode_and_check(self, text: Column | str) -> Column:
        """Return a struct of `ids` and `round_trip` (whether they decode to the exact text), using a single UDF call."""
        load_codec = self._new_codec

        @F.arrow_udf("ids ARRAY<INT>, round_trip BOOLEAN")
        def encode_and_check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = load_codec()
            for texts in iter_text_chunks(batches):
                ids = codec.encode(texts)
                round_trip_ok = pc.equal(
                    codec.decode(ids).cast(pa.large_binary()), texts
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trip_ok], ["ids", "round_trip"]
                )

        return encode_and_check(F.make_valid_utf8(text_or_empty(text)))
