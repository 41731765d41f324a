"""SentencePiece segmentation on a lattice: each piece occurrence is an edge, relaxed in order of start position."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hallwatch.llm.batches import (
    flatten_texts,
    lengths_to_offsets,
    concat_ranges,
    spans,
)
from hallwatch.llm.piece_merges import MergeTable
from hallwatch.llm.piece_model import BPE, UNKNOWN, SentencePieceModel
from hallwatch.llm.suffix_array import SYMBOL_DTYPE, find_occurrences

_CHARACTERS_PER_INDEX = 1 << 18
# This many leading positions are vectorised across all words. The rare longer words continue one edge at a time.
_MAX_LOCKSTEP_POSITIONS = 32


class Edges(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Edges":
        return Edges(*(column[indices] for column in self))

    def by_position(self) -> Iterator[tuple[int, int, int]]:
        return zip(*map(memoryview, self.take(np.argsort(self.starts))), strict=True)


class Segmenter:
    """Segments batches of normalised words into the same pieces as the SentencePiece library."""

    def __init__(self, model: SentencePieceModel):
        self._merges = MergeTable(model) if model.algorithm == BPE else None
        vocab = sorted(
            item for item in model.normal_ids().items() if self._can_occur(item[1])
        )
        piece_texts, self._ids = map(np.array, zip(*vocab, strict=True))
        self._lengths = np.ones(len(model.pieces), np.int64)
        self._lengths[self._ids] = [len(piece) for piece, _ in vocab]

        alphabet = [ord(piece) for piece, _ in vocab if len(piece) == 1]
        if len(alphabet) >= np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError("the model has too many characters")
        self._symbols = np.zeros(max(alphabet) + 2, np.uint16)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._patterns = self._symbols[
            piece_texts.view(np.uint32).reshape(len(vocab), -1)
        ]
        self._patterns[
            np.arange(self._patterns.shape[1]) >= self._lengths[self._ids, None]
        ] = 0

        self._scores = model.scores
        self._unknown = model.kinds.index(UNKNOWN)
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.byte_ids().items())]
        )
        self._byte_fallback = model.byte_fallback

    def _can_occur(self, piece_id: int) -> bool:
        return self._merges is None or self._merges.is_reachable[piece_id]

    def encode(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the piece ids of each word."""
        batches = spans(pc.binary_length(words).to_numpy() + 1, _CHARACTERS_PER_INDEX)
        return pa.concat_arrays([self._encode_batch(words[batch]) for batch in batches])

    def _encode_batch(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode the words as one sequence, each followed by a separator. Separators and unknown characters are symbol 0."""
        code_points = np.frombuffer(
            flatten_texts(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_ends = np.cumsum(pc.utf8_length(words.view(pa.large_string())).to_numpy())
        symbols = np.insert(self._symbols.take(code_points, mode="clip"), word_ends, 0)
        separator_mask = np.insert(np.zeros(len(code_points), bool), word_ends, True)

        last_piece = (
            self._relax_merges(symbols) if self._merges else self._relax_scores(symbols)
        )
        path = self._walk_back(last_piece, np.flatnonzero(symbols == 0) + 1)
        ids = last_piece[path].astype(np.int32)
        is_separator = separator_mask[path - 1]
        unknown_indices = np.flatnonzero((ids == self._unknown) & ~is_separator)

        counts = (~is_separator).astype(np.int64)
        if self._byte_fallback:
            unknown_code_points = np.insert(code_points, word_ends, 0)[
                path[unknown_indices] - 1
            ]
            counts[unknown_indices] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, "right"
            )
            ids = np.repeat(ids, counts)
            utf8_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[
                concat_ranges(
                    lengths_to_offsets(counts)[unknown_indices], counts[unknown_indices]
                )
            ] = self._byte_ids[utf8_bytes]
        else:
            counts[unknown_indices[1:][np.diff(unknown_indices) == 1]] = 0
            ids = np.repeat(ids, counts)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)[is_separator]).astype(np.int32), ids
        )

    def _edges(self, symbols: np.ndarray) -> Iterator[Edges]:
        """Yield all lattice edges. Very long words are indexed in overlapping chunks to bound memory use."""
        depth = self._patterns.shape[1]
        for offset in range(0, len(symbols), _CHARACTERS_PER_INDEX):
            starts, pattern_indices = find_occurrences(
                symbols[offset : offset + _CHARACTERS_PER_INDEX + depth], self._patterns
            )
            in_chunk = starts < _CHARACTERS_PER_INDEX
            starts = offset + starts[in_chunk]
            piece_ids = self._ids[pattern_indices[in_chunk]]
            yield Edges(starts, starts + self._lengths[piece_ids], piece_ids)

    def _relax_merges(self, symbols: np.ndarray) -> np.ndarray:
        """Return, for each position, the last piece in the BPE encoding of the word prefix ending there.

        Of the edges into a position, only one is compatible with the piece that ends at that edge's start.
        """
        last_piece = np.full(len(symbols) + 1, self._unknown)
        positions = np.arange(len(symbols))
        position_in_word = positions - np.maximum.accumulate(
            np.where(np.roll(symbols, 1) == 0, positions, 0)
        )
        step_by_position = np.minimum(position_in_word, _MAX_LOCKSTEP_POSITIONS).astype(
            np.uint8
        )
        for edges in self._edges(symbols):
            steps = step_by_position[edges.starts]
            edges = edges.take(np.argsort(steps, kind="stable"))
            *lockstep_ranges, tail_range = pairwise(
                lengths_to_offsets(
                    np.bincount(steps, minlength=_MAX_LOCKSTEP_POSITIONS + 1)
                )
            )
            for starts, ends, piece_ids in (
                edges.take(slice(*bounds)) for bounds in lockstep_ranges
            ):
                is_compatible = self._merges.can_follow_each(
                    last_piece[starts], piece_ids
                )
                last_piece[ends[is_compatible]] = piece_ids[is_compatible]
            can_follow = cache(self._merges.can_follow)
            last_piece_view = memoryview(last_piece)
            for start, end, piece_id in edges.take(slice(*tail_range)).by_position():
                if last_piece_view[end] == self._unknown and can_follow(
                    last_piece_view[start], piece_id
                ):
                    last_piece_view[end] = piece_id
        return last_piece

    def _relax_scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the last piece of the Viterbi path to each position. Paths restart after an unknown character."""
        last_piece = [self._unknown] * (len(symbols) + 1)
        best_scores = [0.0] * (len(symbols) + 1)
        for edges in self._edges(symbols):
            for start, end, piece_id in edges.by_position():
                score = best_scores[start] + self._scores[piece_id]
                if last_piece[end] == self._unknown or score > best_scores[end]:
                    last_piece[end], best_scores[end] = piece_id, score
        return np.array(last_piece)

    def _walk_back(self, last_piece: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Backtrack from `ends` along the selected edges and return the visited positions in ascending order."""
        on_path = np.zeros(len(last_piece), bool)
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[last_piece[ends] != self._unknown]
        return np.flatnonzero(on_path)
