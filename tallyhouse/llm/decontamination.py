"""Detect documents that contain an exact or fuzzy match of a benchmark item.

Each item-length sliding window of a document is embedded using random walks and hashed (see ``cgk``).
Windows that share an LSH key with an item are then verified by exact edit distance. The benchmark is indexed in
blocks of bounded size and broadcast, so the documents are only scanned and never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tallyhouse.llm import cgk
from tallyhouse.llm.arrays import GOLDEN_RATIO_64, ranges, runs
from tallyhouse.llm.tasks import select_document_texts, map_texts, spread, to_valid_text
from tallyhouse.llm.words import Words
from tallyhouse.sources.parquet import materialize

_MATCHES_SCHEMA = "array<struct<edits: int, item_id: long>>"
# Windows are embedded in batches of at most this many coordinates in total.
_MAX_COORDINATES_IN_MEMORY = 1 << 20


@dataclass(frozen=True)
class MatchOptions:
    """Options for matching benchmark items against documents.

    Words are lowercased runs of letters and digits. An edit inserts, deletes or replaces one word.

    Attributes:
        max_edit_ratio: maximum edit distance between an item and a passage, as a fraction of the item's word count.
        target_recall: desired recall for passages at the maximum edit distance. Recall is higher for closer
            passages, and exact matches are always found. Passages beyond the maximum are never reported.
        min_words: minimum item length. Shorter items, including nulls, are skipped as they would match by chance.
        block_bytes: approximate size of the benchmark text indexed and broadcast at once. Each additional block
            requires another scan of the documents.
    """

    max_edit_ratio: float = 0.2
    target_recall: float = 0.95
    min_words: int = 5
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_ratio < 0.4
            and 0 < self.target_recall < 1
            and self.min_words >= 1
        ):
            raise ValueError(
                "needs 0 <= max_edit_ratio < 0.4, 0 < target_recall < 1 and min_words >= 1"
            )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    options: MatchOptions = MatchOptions(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``: the ``edits`` and ``item_id`` of each matched item, closest first.

    ``benchmark_df`` has an integer ``item_id`` and a ``text``; its rows are deduplicated, and a null id is reported
    as null. Documents are matched independently, so null and duplicate ids pass through. Empty texts match nothing.
    """
    result_df = select_document_texts(documents_df).withColumn(
        "matches", array().cast(_MATCHES_SCHEMA)
    )
    for block_id, matches in enumerate(_iter_match_columns(benchmark_df, options)):
        result_df = materialize(result_df, "matches") if block_id else result_df
        result_df = result_df.withColumn("matches", concat("matches", matches))
    return result_df.select(
        "doc_id", sort_array(array_distinct("matches")).alias("matches")
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    options: MatchOptions = MatchOptions(),
) -> DataFrame:
    """Drop the documents that match any benchmark item, as defined by ``find_contamination``."""
    clean_df = spread(documents_df)
    for block_id, matches in enumerate(_iter_match_columns(benchmark_df, options)):
        clean_df = materialize(clean_df, "clean") if block_id else clean_df
        clean_df = clean_df.filter(array_size(matches) == 0)
    return clean_df


def _iter_match_columns(
    benchmark_df: DataFrame, options: MatchOptions
) -> Iterator[Column]:
    """Yield one column per benchmark block, holding that block's matches in ``text``.

    Callers materialize their results between blocks so that a task never holds more than one index.
    """
    spark = benchmark_df.sparkSession
    items_df = benchmark_df.select(
        col("item_id").cast("long"), to_valid_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0)
        / options.block_bytes
    )
    for block_id in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, options))
        yield map_texts(
            spark,
            to_valid_text(),
            lambda texts, index=index: index.value.matches(texts),
            _MATCHES_SCHEMA,
        )


class _HashPrefilter:
    """Fast approximate membership filter for 64-bit hashes, with no false negatives and few false positives."""

    def __init__(self, members: np.ndarray) -> None:
        self._shift = 64 - min((32 * members.size + 1).bit_length(), 24)
        self._slots = np.zeros(1 << (64 - self._shift), bool)
        self._slots[members >> self._shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots.take((hashes >> self._shift).view(np.int64))


class _LshTables:
    """LSH tables for all items with a window size of ``size`` words."""

    def __init__(
        self, size: int, items: dict[int, np.ndarray], options: MatchOptions
    ) -> None:
        self.size = size
        self.max_edits = max(_max_edits(words, options) for words in items.values())
        self._walks = cgk.calibrate_walks(
            size, self.max_edits, options.target_recall, options.seed
        )
        self.group_size = max(
            1, _MAX_COORDINATES_IN_MEMORY // (2 * size * len(self._walks))
        )
        windows = np.array([words[:size] for words in items.values()])
        batches = np.split(
            windows, range(self.group_size, len(windows), self.group_size)
        )
        keys = np.hstack(
            [cgk.compute_lsh_keys(batch, self._walks) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.array(list(items), np.int32)[order % len(items)]
        self._sieve = _HashPrefilter(keys)

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of window and item indices for the pairs that share an LSH key."""
        keys = cgk.compute_lsh_keys(windows, self._walks).ravel()
        candidates = np.flatnonzero(self._sieve.passes(keys))
        starts, ends = (
            np.searchsorted(self._keys, keys[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates % len(windows), ends - starts),
            self._items[ranges(starts, ends - starts)],
        )


class BenchmarkIndex:
    """Search index over one block of benchmark items, built from ``(item_id, text)`` pairs."""

    def __init__(
        self, items: list[tuple[int | None, str]], options: MatchOptions
    ) -> None:
        words = Words.of([text for _, text in items])
        hashes = words.hashes()
        self._matching = options
        self._ids = [item_id for item_id, _ in items]
        self._items = np.split(hashes, words.bounds[1:-1])
        self._word_pairs = _HashPrefilter(_bigram_hashes(hashes))
        items_by_size = defaultdict(dict)
        for item_index, item in enumerate(self._items):
            if len(item) >= options.min_words:
                items_by_size[_window_size(len(item))][item_index] = item
        self._tables = [
            _LshTables(size, members, options)
            for size, members in items_by_size.items()
        ]

    def matches(self, texts: list[str]) -> list[list[tuple[int, int | None]]]:
        """Return the edit distance and id of every matching item, for each text."""
        words = Words.of(texts)
        hashes = words.hashes()
        results = [[] for _ in texts]
        item_indices, starts = np.divmod(
            self._candidates(hashes, words.bounds), max(len(hashes), 1)
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for offset, count in zip(*runs(item_indices, text_indices), strict=True):
            text_start, text_end = words.bounds[
                text_indices[offset] : text_indices[offset] + 2
            ]
            item = self._items[item_indices[offset]]
            distance = self._distance(
                item,
                hashes[text_start:text_end],
                starts[offset : offset + count] - text_start,
            )
            if distance <= _max_edits(item, self._matching):
                results[text_indices[offset]].append(
                    (distance, self._ids[item_indices[offset]])
                )
        return results

    def _candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the sorted item-window collisions, each encoded as ``item * len(hashes) + start``.

        An edit changes at most two bigrams, so a window that shares too few bigrams with the benchmark
        cannot match any item and is pruned before embedding.
        """
        hit_cumsum = np.append(
            0, np.cumsum(self._word_pairs.passes(_bigram_hashes(hashes)))
        ).astype(np.int32)
        hit_cumsum = np.pad(
            hit_cumsum,
            (0, max((tables.size for tables in self._tables), default=0)),
            "edge",
        )
        candidates = [np.empty(0, np.int64)]
        for tables in self._tables:
            min_hits = tables.size - 1 - 2 * tables.max_edits
            starts = np.flatnonzero(
                hit_cumsum[tables.size - 1 :][: len(hashes)] - hit_cumsum[: len(hashes)]
                >= min_hits
            )
            for offset in range(0, len(starts), tables.group_size):
                batch = starts[offset : offset + tables.group_size, None]
                positions = batch + np.arange(tables.size)
                ends = bounds[np.searchsorted(bounds, batch, "right")]
                windows = np.where(
                    positions < ends, hashes.take(positions, mode="clip"), cgk.PADDING
                )
                window_indices, item_indices = tables.collisions(windows)
                candidates.append(
                    np.unique(
                        item_indices.astype(np.int64) * len(hashes)
                        + batch[window_indices, 0]
                    )
                )
        return np.unique(np.concatenate(candidates))

    def _distance(self, item: np.ndarray, text: np.ndarray, starts: np.ndarray) -> int:
        """Return the minimum exact edit distance between an item and the passages around its colliding windows."""
        margin = 2 * _max_edits(item, self._matching)
        clusters = np.split(starts, np.flatnonzero(np.diff(starts) > len(item)) + 1)
        passages = (
            text[max(cluster[0] - margin, 0) : cluster[-1] + len(item) + margin]
            for cluster in clusters
        )
        return min(
            cgk.substring_edit_distance(item.tolist(), passage.tolist())
            for passage in passages
        )


def _max_edits(item: np.ndarray, options: MatchOptions) -> int:
    return int(len(item) * options.max_edit_ratio)


def _window_size(word_count: int) -> int:
    """Round an item's length down by less than an eighth, so that items of similar length share a window size."""
    dropped_bits = max(word_count.bit_length() - 4, 0)
    return word_count >> dropped_bits << dropped_bits


def _bigram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[1:]
