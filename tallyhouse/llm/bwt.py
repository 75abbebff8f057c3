"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). The strings form the rows of a matrix whose columns are processed from right to
left. Each step inserts one more suffix of every string that extends to that column. It reads the previous
step's file sequentially and writes the next one, holding only one block of each in memory.

Each file has one record per suffix inserted so far, in sorted order. The low byte of a record is the symbol
preceding the suffix, and the remaining bits are the length of its LCP with the previous suffix.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

# Sentinel that precedes the first byte of each string. It never occurs in valid UTF-8.
END = 0xFF
BLOCK_ROWS = 1 << 18


class _Insertions(NamedTuple):
    """The rows one step inserts, with their string IDs, and the rows it updates, with their new LCP values."""

    rows: np.ndarray
    owners: np.ndarray
    changed_rows: np.ndarray
    prefixes: np.ndarray


def transform(strings: list[bytes], folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and LCP array of ``strings``.

    ``strings`` must be sorted by descending length. Row ``i`` is the empty suffix of string ``i``, and equal
    suffixes keep their input order. Temporary files are created under the URI ``folder`` and deleted afterwards.
    """
    num_steps = len(strings[0]) + 1
    padded = b"".join([(bytes([END]) + string).ljust(num_steps) for string in strings])
    columns = np.frombuffer(padded, np.uint8).reshape(-1, num_steps).T[::-1].copy()
    # Number of active strings at each step. A string becomes active when its empty suffix is inserted.
    num_active = np.searchsorted(
        [num_steps - 1 - len(string) for string in strings],
        np.arange(num_steps + 1),
        "right",
    )
    dtype = np.dtype(np.uint16 if num_steps <= 256 else np.uint32)

    scanner = _InsertionScanner(0, num_active[0], np.zeros(256, np.int64))
    size = 0
    symbol_counts = 0
    with _temp_file_pair(folder) as (filesystem, paths):
        for step, column in enumerate(columns):
            insertions = scanner.insertions()
            symbols = column[insertions.owners]
            size, symbol_counts = size + len(symbols), symbol_counts + np.bincount(
                symbols, minlength=256
            )
            scanner = _InsertionScanner(
                num_active[step], num_active[step + 1], symbol_counts
            )
            with filesystem.open_input_stream(
                paths[step % 2]
            ) as source, filesystem.open_output_stream(paths[~step % 2]) as sink:
                for block, rows, string_ids in _merge(
                    source, size, dtype, insertions, symbols
                ):
                    sink.write(block)
                    scanner.read(block, rows, string_ids)
        with filesystem.open_input_stream(paths[num_steps % 2]) as result_file:
            records = np.frombuffer(result_file.read(size * dtype.itemsize), dtype)
    return records.astype(np.uint8), records >> 8


def iter_suffix_rows(
    symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Recover the suffix array from a BWT, yielding each suffix length with its string IDs and suffix rows."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(lengths), len(lengths) + len(symbols)
    )
    string_ids = rows = np.arange(len(lengths))
    for length in range(1, lengths.max() + 1):
        has_suffix = lengths[string_ids] >= length
        string_ids = string_ids[has_suffix]
        rows = lf_mapping[rows[has_suffix]]
        yield length, string_ids, rows


def _merge(
    source: pa.NativeFile,
    size: int,
    dtype: np.dtype,
    insertions: _Insertions,
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge ``insertions`` with ``source``, yielding each output block with its new rows and their string IDs."""
    for offset in range(0, size, BLOCK_ROWS):
        block = np.empty(min(BLOCK_ROWS, size - offset), dtype)
        bounds = [offset, offset + len(block)]
        insert_slice = slice(*np.searchsorted(insertions.rows, bounds))
        rows = insertions.rows[insert_slice] - offset
        is_existing = np.ones(len(block), bool)
        is_existing[rows] = False
        block[is_existing] = np.frombuffer(
            source.read((len(block) - len(rows)) * dtype.itemsize), dtype
        )
        block[rows] = symbols[insert_slice]

        update_slice = slice(*np.searchsorted(insertions.changed_rows, bounds))
        changed_rows = insertions.changed_rows[update_slice] - offset
        block[changed_rows] = (
            block[changed_rows] & 0xFF | insertions.prefixes[update_slice] << 8
        )
        yield block, rows, insertions.owners[insert_slice]


class _InsertionScanner:
    """Computes the next step's insertions in a streaming pass over the current step's blocks.

    By the LF mapping, prepending c to the k-th row with symbol c gives the k-th row that starts with c. Its
    LCP is one plus the minimum LCP since the previous row with symbol c. That value must be computed
    whenever either of those two rows is new.
    """

    def __init__(
        self, num_active: int, next_num_active: int, symbol_counts: np.ndarray
    ) -> None:
        self._next_rows = next_num_active + np.cumsum(symbol_counts) - symbol_counts
        # Per symbol: the minimum LCP since its last row (-1 if not seen yet), and whether that row is new.
        self._least = np.full(256, -1)
        self._last_is_new = np.zeros(256, bool)
        new_string_ids = np.arange(num_active, next_num_active)
        self._found = [(new_string_ids, np.zeros_like(new_string_ids), new_string_ids)]

    def read(
        self, block: np.ndarray, new_rows: np.ndarray, string_ids: np.ndarray
    ) -> None:
        symbols = block.astype(np.uint8)
        lcps = np.append(block >> 8, ~block.dtype.type(0))
        by_symbol = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(256, dtype=np.uint8), sorter=by_symbol
        )
        by_symbol = by_symbol[: bucket_starts[END]]
        counts = np.diff(bucket_starts, append=bucket_starts[END])
        present = np.flatnonzero(counts)
        last_indices = bucket_starts[present + 1] - 1

        id_by_row = np.empty(len(block), np.int32)
        is_new = np.zeros(len(block), bool)
        id_by_row[new_rows], is_new[new_rows] = string_ids, True
        is_new = is_new.take(by_symbol)
        follows_new = np.roll(is_new, 1)
        follows_new[bucket_starts[present]] = self._last_is_new[present]
        to_update = np.flatnonzero(is_new | follows_new)

        rows = by_symbol[to_update]
        symbol = symbols[rows].astype(np.intp)
        rank = to_update - bucket_starts[symbol]
        bucket_heads = np.flatnonzero(rank == 0)
        range_starts = by_symbol[to_update - 1] + 1
        range_starts[bucket_heads] = 0
        min_lcps = _range_minima(lcps, range_starts, rows + 1)
        min_lcps[bucket_heads] = np.minimum(
            min_lcps[bucket_heads], self._least[symbol[bucket_heads]]
        )
        self._found.append(
            (
                self._next_rows[symbol] + rank,
                min_lcps + 1,
                np.where(is_new[to_update], id_by_row[rows], -1),
            )
        )

        self._next_rows = self._next_rows + counts
        self._least = np.minimum(self._least, lcps.min())
        self._least[present] = _range_minima(
            lcps, by_symbol[last_indices] + 1, np.full(len(last_indices), len(block))
        )
        self._last_is_new[present] = is_new[last_indices]

    def insertions(self) -> _Insertions:
        rows, lcps, string_ids = map(np.concatenate, zip(*self._found, strict=True))
        order = np.argsort(rows, kind="stable")
        new_indices = order[string_ids[order] >= 0]
        return _Insertions(
            rows[new_indices], string_ids[new_indices], rows[order], lcps[order]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``. The last value must be a maximal sentinel past all ranges."""
    # ``reduceat`` also reduces the gaps between ranges. Reversing ascending ranges avoids that work.
    return np.minimum.reduceat(values, np.column_stack([ends, starts]).ravel()[::-1])[
        -2::-2
    ].astype(np.int64)


@contextmanager
def _temp_file_pair(folder: str) -> Iterator[tuple[fs.FileSystem, list[str]]]:
    """Create two empty temporary files unique to this task attempt, and delete them on exit."""
    filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    filesystem.create_dir(root)
    paths = [f"{root}/{uuid.uuid4().hex}.bwt" for _ in range(2)]
    for path in paths:
        filesystem.open_output_stream(path).close()
    try:
        yield filesystem, paths
    finally:
        for path in paths:
            filesystem.delete_file(path)
