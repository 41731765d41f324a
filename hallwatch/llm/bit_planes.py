"""Bit-sliced Hamming search: one machine word holds the same bit of 64 fingerprints."""

from collections.abc import Iterator, Sequence

import numpy as np

from hallwatch.llm.batches import concat_ranges, spans

_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_PRUNE = 8
_BLOCKS_PER_BATCH = 1 << 14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def transpose(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes, where bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `64 * block + lane`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices i and j, with `starts[i] <= j < stops[i]`, within Hamming distance `radius` over `bits`."""
    fingerprints = fingerprints.view(np.uint64)
    planes = transpose(fingerprints)
    first_blocks = starts // _LANES
    block_counts = np.where(stops > starts, (stops - 1) // _LANES - first_blocks + 1, 0)
    for batch in spans(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        unused_below = np.maximum(starts[probes] - blocks * _LANES, 0).astype(np.uint64)
        unused_above = np.maximum((blocks + 1) * _LANES - stops[probes], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << unused_below) & (_ALL_LANES >> unused_above)
        candidates, lane_masks = _filter_blocks_by_distance(
            planes, fingerprints[probes], blocks, lane_masks, bits, radius
        )
        hits, hit_lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[candidates[hits]], blocks[candidates[hits]] * _LANES + hit_lanes


def _filter_blocks_by_distance(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with a block of 64; return the unpruned comparison indices and their lanes within `radius`.

    `counters[d]` holds binary digit d of all 64 distances. The counters are biased to overflow when a distance
    exceeds the radius, which masks out the lane. A block is pruned when it has no active lanes.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full_like(lane_masks, _ALL_LANES if bias >> digit & 1 else 0)
        for digit in range(counter_width)
    ]
    indices = np.arange(len(lane_masks))

    def diff_plane(bit: int) -> np.ndarray:
        return planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_LANES

    for i in range(0, len(bits), 2):
        first = diff_plane(bits[i])
        second = diff_plane(bits[i + 1]) if i + 1 < len(bits) else np.zeros_like(first)
        # A carry-save adder sums two planes and the lowest counter digit at once, leaving a single carry to propagate.
        partial_sum = first ^ second
        carry = (first & second) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (i + 2) % _PLANES_PER_PRUNE == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counters = (
                a[active] for a in (indices, probes, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    return indices, lane_masks
