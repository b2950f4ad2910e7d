"""NumPy helpers for text batches stored as ragged arrays: one flat array of values plus each row's start offset."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    return bits ^ (bits >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, the new row offsets, and the count of each value."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    run_starts = np.flatnonzero(is_first)
    return (
        values[run_starts[:-1]],
        run_starts.searchsorted(offsets),
        np.diff(run_starts),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of `texts`, which must not contain nulls."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def map_characters(codes: np.ndarray, char_to_int: Callable[[str], int]) -> np.ndarray:
    """Map code points to integers, calling `char_to_int` once per distinct character."""
    lookup = np.bincount(codes)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        char_to_int(chr(code)) for code in distinct_codes.tolist()
    ]
    return lookup[codes]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
