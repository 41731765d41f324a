"""Find all occurrences of many short patterns in a text using a suffix array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hallwatch.llm.batches import concat_ranges

# Big-endian, so rows of symbols sort in the same order as their byte strings. Symbol 0 never occurs in a pattern.
SYMBOL_DTYPE = np.dtype(">u2")


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first `depth` symbols.

    Uses prefix doubling, except that each pass packs as many ranks into a sort key as will fit.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols] - int(0 in symbols)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = np.zeros(len(symbols), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every occurrence. `patterns` has one zero-padded row per pattern.

    Suffixes that start with a pattern are contiguous in the suffix array, so two binary searches find them all.
    """
    depth = patterns.shape[1]
    suffix_array = build_suffix_array(symbols, depth)

    def to_byte_strings(rows: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(rows, SYMBOL_DTYPE)
            .view(f"S{depth * SYMBOL_DTYPE.itemsize}")
            .ravel()
        )

    suffixes = to_byte_strings(
        sliding_window_view(np.pad(symbols.astype(SYMBOL_DTYPE), (0, depth - 1)), depth)
    )
    lower = np.searchsorted(suffixes, to_byte_strings(patterns), "left", suffix_array)
    upper = np.searchsorted(
        suffixes,
        to_byte_strings(np.where(patterns, patterns, np.iinfo(SYMBOL_DTYPE).max)),
        "right",
        suffix_array,
    )
    return suffix_array[concat_ranges(lower, upper - lower)], np.repeat(
        np.arange(len(patterns)), upper - lower
    )
