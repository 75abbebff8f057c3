"""Approximate nearest neighbour search by inner product, using an LSH forest.

Implements the LSH forest of Bawa, Condie and Ganesan (2005). Each tree labels every vector with a long
random-hyperplane hash and is stored as a sorted array of those labels. A search descends each tree to the
longest prefix shared with the query, then ascends all trees together, scoring new candidates at each step.
It stops at the depth where a closer vector would have been found with the target probability (Aumueller
et al., "PUFFINN", 2019), so recall needs no data-specific tuning and the candidate set is never truncated.

Vectors are hash-partitioned into shards of bounded size, each with its own forest. Queries are partitioned into
blocks, and every block is searched against every shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyhouse.llm.arrays import flatten_list_array, ranges
from tallyhouse.llm.tasks import prepare_workers

LABEL_BITS = 56
MAX_TREES = 1 << (64 - LABEL_BITS)

_HASHED_AT_ONCE = 256
# Queries are batched so that each batch forms about this many query-vector pairs with a shard.
_PAIRS_AT_ONCE = 1 << 19
_BIT_VALUES = 1 << np.arange(LABEL_BITS, dtype=np.uint64)
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestOptions:
    """Options that trade off search time and memory against recall.

    Attributes:
        target_recall: minimum probability of finding each true neighbour. At 1, the search is exact.
        trees: number of trees. More trees use more memory but reach the target recall with fewer candidates.
        shard_values, block_values: approximate number of vector components per index shard and per query block.
    """

    target_recall: float = 0.95
    trees: int = 64
    shard_values: int = 1 << 20
    block_values: int = 1 << 17
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.target_recall <= 1 and 1 <= self.trees <= MAX_TREES):
            raise ValueError(
                f"needs 0 < target_recall <= 1 and from 1 to {MAX_TREES} trees"
            )


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    options: ForestOptions = ForestOptions(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the vector is
    null, empty or zero or has a null or non-finite component. Only vectors of the same dimension are compared. Rows
    that share an id are deduplicated in the results, keeping the highest score.

    Returns:
        ``query_id``, 1-based ``rank`` (ties go to the smaller id), ``vec_id``, and the exact inner product as ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors_df.sparkSession)
    vectors_df = _filter_valid_vectors(vectors_df)
    queries_df = _filter_valid_vectors(queries_df)
    num_shards = _parts(vectors_df, options.shard_values, options)
    num_blocks = _parts(queries_df, options.block_values, options)
    shards_df = vectors_df.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).withColumn("block", _explode_partition_ids(num_blocks))
    blocks_df = queries_df.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, block, k, options), _FOUND
        ).combine_chunks()

    cogrouped = shards_df.groupBy("shard", "block").cogroup(
        blocks_df.groupBy("shard", "block")
    )
    candidates_df = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that are also in ``approx_df``, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        approx_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


class LshForest:
    """LSH index for one shard. All trees share one sorted array, with the tree index in each label's high bits."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, options: ForestOptions
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._options = options
        rng = np.random.default_rng(options.seed)
        self._planes = rng.standard_normal(
            (vectors.shape[1] + 1, options.trees * LABEL_BITS), np.float32
        )
        # Add a component that gives all vectors the same norm, so a larger inner product means a smaller angle.
        norms = _l2_norms(vectors)
        self._length = norms.max()
        labels = self._labels(
            np.column_stack(
                [vectors / self._length, np.sqrt(1 - (norms / self._length) ** 2)]
            )
        )
        order = np.argsort(labels, axis=None)
        self._sorted = labels.ravel()[order]
        self._rows = (order // options.trees).astype(np.int32)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``k`` candidates for each query."""
        norms = _l2_norms(queries)
        labels = self._labels(np.pad(queries / norms[:, None], ((0, 0), (0, 1))))
        batch_size = math.ceil(_PAIRS_AT_ONCE / len(self._ids))
        for offset in range(0, len(queries), batch_size):
            batch = slice(offset, offset + batch_size)
            yield from self._ascend(
                query_ids[batch], queries[batch], norms[batch], labels[batch], k
            )

    def _ascend(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        norms: np.ndarray,
        labels: np.ndarray,
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ascend the trees and return the top ``k`` candidates for each query.

        Each step moves a query halfway to its stopping depth, which increases as better candidates are found.
        """
        low = high = self._places(labels)
        seen = self._ids == query_ids[:, None]
        ranking = _Ranking(self._ids, self._vectors, queries, k)
        errors = _rounding_error_bounds(norms * self._length, queries.shape[1])
        active, stop_depths = np.arange(len(queries)), 0
        while len(active):
            depths = (self._longest_match(labels, low, high) + stop_depths + 1) // 2
            suffix_mask = ((1 << (LABEL_BITS - depths[:, None])) - 1).astype(np.uint64)
            new_low, new_high = self._places(labels & ~suffix_mask), self._places(
                labels | suffix_mask, "right"
            )
            next_seen = seen.copy()
            starts = np.hstack([new_low, high])
            sizes = np.hstack([low - new_low, new_high - high])
            for query_index, positions in zip(
                active, map(ranges, starts, sizes), strict=True
            ):
                next_seen[query_index][
                    self._rows.take(positions).astype(np.intp)
                ] = True
            ranking.add(next_seen ^ seen, errors)
            seen, stop_depths = next_seen, self._sure_depth(
                ranking.to_beat[active] / norms[active] / self._length
            )
            is_active = depths > stop_depths
            active, stop_depths, labels, low, high = (
                values[is_active]
                for values in (active, stop_depths, labels, new_low, new_high)
            )
        return ranking.best

    def _places(self, labels: np.ndarray, side: str = "left") -> np.ndarray:
        """Find the labels' insertion points in the sorted array, searching tree by tree for CPU cache locality."""
        return np.searchsorted(self._sorted, labels.T, side).T

    def _labels(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the hash label of each vector in each tree."""
        num_trees = self._options.trees
        labels = np.empty((len(unit_vectors), num_trees, 8), np.uint8)
        labels[:, :, 0] = np.arange(num_trees)
        for offset in range(0, len(unit_vectors), _HASHED_AT_ONCE):
            batch = slice(offset, offset + _HASHED_AT_ONCE)
            hash_bits = unit_vectors[batch].astype(np.float32) @ self._planes > 0
            labels[batch, :, 1:] = np.packbits(hash_bits).reshape(
                -1, num_trees, LABEL_BITS // 8
            )
        return labels.view(">u8")[:, :, 0].astype(np.uint64)

    def _longest_match(
        self, labels: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each query's longest common prefix length with any label outside the per-tree ``[low, high)`` ranges.

        The array is sorted, so only labels adjacent to a range need checking. With empty ranges this performs the
        initial descent; afterwards it lets the ascent skip depths that would add no candidates.
        """
        positions = np.stack([low - 1, high])
        bit_diffs = self._sorted.take(positions, mode="clip") ^ labels
        in_bounds = (positions >= 0) & (positions < len(self._sorted))
        min_diffs = bit_diffs.min(
            axis=(0, 2), where=in_bounds, initial=(1 << LABEL_BITS) - 1
        )
        return LABEL_BITS - np.searchsorted(_BIT_VALUES, min_diffs, "right")

    def _sure_depth(self, cosines: np.ndarray) -> np.ndarray:
        """Return, per cosine, the maximum depth at which the chance of a collision in any tree exceeds the target recall."""
        bit_collision_prob = 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi
        miss_prob = (
            1 - bit_collision_prob[:, None] ** np.arange(1, LABEL_BITS + 1)
        ) ** self._options.trees
        return np.count_nonzero(miss_prob < 1 - self._options.target_recall, axis=1)


class _Ranking:
    """Tracks the running top-k (``best``) and its score threshold (``to_beat``) for each query in a batch.

    One matrix product prunes most candidates for all queries at once. Its rounding depends on a vector's position
    in the matrix and could score duplicate vectors differently, so the remaining candidates are rescored per query.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._queries = queries
        self._k = k
        self._products = np.zeros((len(queries), len(ids)))
        self._multiplied = np.zeros(len(ids), bool)
        self.best = [(ids[:0], np.empty(0))] * len(queries)
        self.to_beat = np.full(len(queries), -np.inf)

    def add(self, candidate_mask: np.ndarray, errors: np.ndarray) -> None:
        """Merge the flagged candidates into each query's top-k. ``errors`` holds the per-query rounding error bounds."""
        rows = np.flatnonzero(candidate_mask.any(axis=0) & ~self._multiplied)
        self._products[:, rows], self._multiplied[rows] = (
            self._queries @ self._vectors.take(rows, axis=0).T,
            True,
        )
        for query_index in np.flatnonzero(candidate_mask.any(axis=1)):
            below_threshold = (
                self._products[query_index]
                < self.to_beat[query_index] - errors[query_index]
            )
            if len(
                rows := np.flatnonzero(candidate_mask[query_index] & ~below_threshold)
            ):
                scores = np.einsum(
                    "ij,j->i",
                    self._vectors.take(rows, axis=0),
                    self._queries[query_index],
                )
                self.best[query_index] = ids, scores = _merge_top_k(
                    self.best[query_index], (self._ids[rows], scores), self._k
                )
                if len(ids) == self._k:
                    self.to_beat[query_index] = scores[-1]


def _rounding_error_bounds(norm_products: np.ndarray, dim: int) -> np.ndarray:
    """Bound how much an inner product can vary with summation order, given the product of the norms; inf near overflow."""
    float_info = np.finfo(norm_products.dtype)
    return 4 * norm_products * dim * float_info.eps + float_info.tiny


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, options: ForestOptions
) -> Iterator[pa.RecordBatch]:
    vectors_by_dim = _group_by_dimension(shard)
    queries_by_dim = _group_by_dimension(block)
    results = {}
    for dim in vectors_by_dim.keys() & queries_by_dim.keys():
        forest, (query_ids, queries) = (
            LshForest(*vectors_by_dim[dim], options),
            queries_by_dim[dim],
        )
        for query_id, top_k in zip(
            query_ids, forest.search(query_ids, queries, k), strict=True
        ):
            results[query_id] = (
                _merge_top_k(results[query_id], top_k, k)
                if query_id in results
                else top_k
            )
    if results:
        ids, scores = zip(*results.values(), strict=True)
        query_ids = np.repeat(list(results), list(map(len, ids)))
        yield pa.record_batch(
            [query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_FOUND
        )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the ids and vector matrix of each group."""
    dims = table["embedding"].combine_chunks().value_lengths().to_numpy()
    groups = {dim: table.filter(dims == dim) for dim in np.unique(dims)}
    return {
        n: (
            group["vec_id"].to_numpy(),
            flatten_list_array(group["embedding"]).reshape(-1, n),
        )
        for n, group in groups.items()
    }


def _merge_top_k(left: tuple, right: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge two ``(ids, scores)`` pairs and keep the top ``k`` distinct ids."""
    return _top(*map(np.concatenate, zip(left, right, strict=True)), k)


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, highest first, sorting only as many candidates as needed."""
    limit = k
    while True:
        cutoff = (
            np.partition(scores, -limit)[-limit] if limit < len(scores) else -np.inf
        )
        order = np.flatnonzero(scores >= cutoff)
        order = order[np.lexsort((ids[order], -scores[order]))]
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
        if len(order) == k or limit >= len(scores):
            return ids[order], scores[order]
        limit *= 2


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow when squaring components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        df.dropna()
        .filter(is_finite & exists("embedding", lambda value: value != 0))
        .distinct()
    )


def _parts(df: DataFrame, values_per_partition: int, options: ForestOptions) -> int:
    """Return the partition count for ``df``. Short vectors are sized by their labels, which take more memory."""
    total_values = df.agg(
        F.sum(greatest(array_size("embedding"), lit(options.trees)))
    ).first()[0]
    return math.ceil((total_values or 1) / values_per_partition)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
