"""Shared NumPy helpers for operators that process one Arrow batch at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mark_run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the last row in each run, given the mask of run starts."""
    return np.roll(is_run_start, -1)


def chunk_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into consecutive slices that each weigh at most ``target_weight`` plus one row."""
    chunk_starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(weights)[:-1] // target_weight)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(weights)])


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into consecutive slices of about ``target_bytes`` bytes."""
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all text bytes, padded with eight zeros, and per-text offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list values and per-list offsets. Nulls count as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return word starts, lengths and per-text counts. A word is a run of True within one text."""
    word_mask = word_mask[: offsets[-1]]
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in a buffer returned by ``flatten_bytes``."""
    uint64_view = sliding_uint64_view(data)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        extra_block_counts = (lengths[long_indices] - 1) // 8
        block_offsets = 8 * concat_ranges(
            np.ones_like(extra_block_counts), extra_block_counts
        )
        range_indices = np.repeat(long_indices, extra_block_counts)
        blocks = (
            uint64_view[starts[range_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - block_offsets, 8)]
        )
        blocks = mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_indices] += np.add.reduceat(
            blocks, lengths_to_offsets(extra_block_counts)[:-1]
        )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_values`` and their positions in it."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    match_indices = np.flatnonzero(sorted_values[positions] == values)
    return match_indices, positions[match_indices]


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        crosses_components = roots[src] != roots[dst]
        src = roots[src[crosses_components]]
        dst = roots[dst[crosses_components]]
    return roots


def release_memory() -> None:
    """Release unused memory that the separate Arrow and NumPy allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
