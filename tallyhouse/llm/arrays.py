"""NumPy helpers shared by several operators. Hash arithmetic wraps around at 64 bits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator. All are odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, using ``starts`` as the list offsets."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def flatten_list_array(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()
