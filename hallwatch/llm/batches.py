"""Helpers for processing a task's texts as flat NumPy arrays in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20
_CHUNK_BYTES = 3 << 20
# Per-row overhead added to the text size, so that a chunk of short texts has a bounded number of rows.
_ROW_BYTES = 512
_MEMO_BYTES = 32 << 20


def spans(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`; an oversized item gets its own slice."""
    cumulative, start = np.cumsum(weights), 0
    while start < len(cumulative):
        stop = max(
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + max_weight, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any of `keys`."""
    key_changed = np.logical_or.reduce(
        [np.diff(rows[key].to_numpy()) != 0 for key in keys]
    )
    return np.flatnonzero(np.append(True, key_changed))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `keys` into tables of about `size` rows, without splitting a key across tables."""
    buffered = None
    for batch in batches:
        buffered = (
            pa.table(batch)
            if buffered is None
            else pa.concat_tables([buffered, pa.table(batch)])
        )
        if len(buffered) >= size and (
            last_group_start := find_group_starts(buffered, keys)[-1]
        ):
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered:
        yield buffered


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.LargeBinaryArray]:
    """Yield the texts as UTF-8 in chunks of a few megabytes. Texts are never split, and nulls become empty."""
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for rows in spans(sizes + _ROW_BYTES, _CHUNK_BYTES):
            yield texts[rows].cast(pa.large_binary()).fill_null(b"")


def flatten_texts(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Invert `flatten_texts` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_texts(
    texts: pa.LargeBinaryArray, before: bytes = b"", after: bytes = b""
) -> pa.LargeBinaryArray:
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(before, texts, after, separator)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch(NamedTuple):
    """The words of a batch of texts, in order. The words of text i are `words[bounds[i]:bounds[i + 1]]`."""

    words: pa.LargeBinaryArray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.LargeBinaryArray) -> WordBatch:
    """Split on ASCII whitespace. Each word keeps one trailing space, so consecutive words form a phrase."""
    data, offsets = flatten_texts(wrap_texts(texts, after=b" "))
    is_space = is_whitespace(data)
    is_word_end = is_space & ~np.roll(is_space, 1)
    keep_mask = is_word_end | ~is_space
    packed = data[keep_mask]
    word_ends = np.flatnonzero(is_word_end[keep_mask])
    packed[word_ends] = SPACE_BYTE
    return WordBatch(
        unflatten_texts(packed, np.append(0, word_ends + 1)),
        np.searchsorted(np.flatnonzero(is_word_end), offsets),
    )


def split_before(
    texts: pa.LargeBinaryArray, is_word_start: Callable[[np.ndarray], np.ndarray]
) -> WordBatch:
    """Split the texts losslessly before each byte that `is_word_start` flags in their flattened bytes."""
    data, offsets = flatten_texts(texts)
    is_boundary = np.append(is_word_start(data), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return WordBatch(
        unflatten_texts(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def lookup_word_indices(vocabulary: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return each distinct word's index in `vocabulary`, or -1. The hash table is built only on `distinct_words`."""
    matches = pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


class CachedWordEncoder:
    """Encodes texts word by word, calling `encode_fn` only on cache misses."""

    def __init__(self, encode_fn: Callable[[pa.LargeBinaryArray], pa.ListArray]):
        self._encode = encode_fn
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, word_batch: WordBatch) -> pa.ListArray:
        """Return one list per text with the concatenated token ids of its words."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        dict_encoded = word_batch.words.dictionary_encode()
        cache_indices = lookup_word_indices(self._words, dict_encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays(
                [self._words, dict_encoded.dictionary.take(misses)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[-len(misses) :])]
            )
        ids_by_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_batch.bounds), ids_by_word.values
        )
