"""Compatibility checks for adjacent pieces in a BPE encoding.

BPE merges adjacent pieces, highest score first and leftmost on ties, until no merge applies. A sequence of pieces is
a valid encoding if and only if each adjacent pair is a valid encoding on its own (Berglund and van der Merwe, 2023).
"""

from collections.abc import Iterator
from itertools import pairwise
from math import inf

import numpy as np

from hallwatch.llm.piece_model import SentencePieceModel

_CACHE_BITS = 19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Stores each piece's merge history: the first and last part at every step, and the score of the next merge."""

    def __init__(self, model: SentencePieceModel):
        ids = model.normal_ids()
        self._spellings = [
            piece if ids.get(piece) == piece_id else ""
            for piece_id, piece in enumerate(model.pieces)
        ]
        self._score_of = {
            piece: model.scores[piece_id] for piece, piece_id in ids.items()
        }
        histories = [list(self._steps(piece)) for piece in self._spellings]
        self.is_reachable = np.array(
            [len(history[-1][0]) == 1 for history in histories]
        )
        self._first_step = np.cumsum([0, *map(len, histories)])
        steps = [step for history in histories for step in history]
        self._next_score = np.array([score for _, score in steps])
        self._first_part, self._last_part = (
            np.array([ids[parts[index]] if parts else -1 for parts, _ in steps])
            for index in (0, -1)
        )
        splits = (
            (piece[:index], piece[index:])
            for piece in ids
            for index in range(1, len(piece))
        )
        merge_rules = sorted(
            (ids[a] << 32 | ids[b], self._score_of[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        self._joints, self._joint_scores = map(
            np.array, zip(*merge_rules, (2**63 - 1, -inf), strict=True)
        )
        self._verdicts = None

    def _steps(self, text: str) -> Iterator[tuple[list[str], float]]:
        parts = list(text)
        while True:
            scores = [
                self._score_of.get(left + right, -inf)
                for left, right in pairwise(parts)
            ]
            yield parts, (best_score := max(scores, default=-inf))
            if best_score == -inf:
                return
            index = scores.index(best_score)
            parts = [
                *parts[:index],
                parts[index] + parts[index + 1],
                *parts[index + 2 :],
            ]

    def can_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE encodes the pieces' concatenated text as the same pieces. Ids that match no text are ignored."""
        expected = [
            self._spellings[piece_id]
            for piece_id in (left_id, right_id)
            if self._spellings[piece_id]
        ]
        *_, (parts, _) = self._steps("".join(expected))
        return parts == expected

    def can_follow_each(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Vectorised `can_follow` for reachable pieces. A hash table caches recent pairs, with the result in the low bit."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _CACHE_BITS, -1)
        pair_keys = left_ids << 31 | right_ids
        slots = (pair_keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        entries[misses] = self._verdicts[slots[misses]] = (
            new_keys << 1 | self._replay(*np.divmod(new_keys, 1 << 31))
        )[inverse]
        return entries & 1 == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order and return True where no merge across their boundary takes priority."""
        is_compatible = np.ones(len(right_ids), bool)
        active_pairs = np.arange(len(right_ids))
        left_step = self._first_step[left_ids]
        right_step = self._first_step[right_ids]
        while len(active_pairs):
            left_score = self._next_score[left_step]
            right_score = self._next_score[right_step]
            boundary_key = (
                self._last_part[left_step] << 32 | self._first_part[right_step]
            )
            rule_index = np.searchsorted(self._joints, boundary_key)
            boundary_score = np.where(
                self._joints[rule_index] == boundary_key,
                self._joint_scores[rule_index],
                -inf,
            )
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.maximum(left_score, right_score) > -inf)
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            active_pairs = active_pairs[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_compatible
