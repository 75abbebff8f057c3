"""Near-duplicate detection with SimHash, using tiled comparisons to find all pairs within a Hamming distance.

Distinct fingerprints are packed into tiles by popcount (the number of set bits). The Hamming distance between two
fingerprints is at least the difference of their popcounts, so only tiles with similar popcounts are compared.

This is still quadratic in the corpus size. For a large corpus, fingerprints are therefore first replicated into
bounded-size shards, such that every matching pair shares at least one shard, and then tiled within each shard.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, lit, sequence
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import to_list_array, runs
from tallyhouse.llm.tasks import select_document_texts, map_batches, map_texts
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources.parquet import materialize

SEED = 42
TILE_SIZE = 4096
SHARD_SIZE = 1 << 17
# Number of fingerprints compared against a full tile at once, chosen so that the XOR results fit in the CPU cache.
_STRIPE_SIZE = 16
_MAX_EDGES_IN_MEMORY = 1 << 20


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    A fingerprint is the bitwise strict majority of the XXH64 hashes of a text's shingles, after ASCII
    lowercasing. A text shorter than ``shingle_words`` is treated as a single shingle. Texts with no words have
    fingerprint zero, so they share a component. Rows with duplicate ids are each assigned by their own text. A row
    with a null id adds no edges, and its component is null unless a row with an id has the same fingerprint.
    ``tile_size`` and ``shard_size`` do not affect the result.

    Returns:
        Per input row: ``doc_id``, its 64-bit ``fingerprint``, and ``component_id``, the smallest id in its component.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingle_words must be at least 1, and radius from 0 to 63")
    hash_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint = map_texts(
        documents.sparkSession, col("text").cast("binary"), hash_fn, "long"
    ).alias("fingerprint")
    doc_fingerprints = materialize(
        select_document_texts(documents).select("doc_id", fingerprint), "fingerprints"
    )
    nodes = (
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = materialize(nodes.hint("rebalance"), "classes")

    tiles = materialize(
        _build_tiles(nodes, shard_masks(nodes.count(), radius, shard_size), tile_size),
        "tiles",
    )
    edges = map_batches(
        _candidate_tile_pairs(tiles, radius),
        partial(_link, radius=radius),
        "src long, dst long",
    )
    # A retried task may emit different edges for the same components, so materialize them before any shuffle.
    labels = nodes.join(
        connected_components(materialize(edges, "links")), "node", "left"
    )
    labels = labels.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return doc_fingerprints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each component from ``find_near_duplicates``.

    All rows with a retained id are kept, even if the id is duplicated. Rows with a null id are also kept.
    """
    components = (
        find_near_duplicates(documents, shingle_words, radius)
        .groupBy("doc_id")
        .agg(F.max("component_id").alias("led"))
    )
    duplicate_ids = materialize(
        components.filter(col("led") < col("doc_id")).select("doc_id"), "copies"
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def shard_masks(num_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    The bits are split into ``radius + k`` blocks, so such a pair matches on at least ``k``. Each combination of
    ``k`` blocks gives a mask, with just enough bits to split ``num_fingerprints`` into shards of ``shard_size``.
    If sharding would not save comparisons, a single zero mask puts all fingerprints in the same shard.
    """
    shard_bits = min(math.ceil(math.log2(max(num_fingerprints / shard_size, 1))), 32)
    for k in range(1, shard_bits + 1):
        block_width = math.ceil(shard_bits / k)
        if (
            block_width * (radius + k) <= 64
            and math.comb(radius + k, k) < 2**shard_bits
        ):
            block_masks = [
                (2**block_width - 1) << (block_width * block)
                for block in range(radius + k)
            ]
            return [sum(subset) for subset in combinations(block_masks, k)]
    return [0]


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, texts, strict=True):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return np.packbits(fingerprint_bits).view(np.int64)


def _build_tiles(nodes: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Pack fingerprints into arrays by shard and popcount. Each array's first fingerprint is its ``tile`` id."""
    sort_cols = ["mask", "shard", "population", "fingerprint"]
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64))
    replicated = nodes.withColumn("mask", explode(signed_masks)).withColumns(
        {
            "shard": col("fingerprint").bitwiseAND(col("mask")),
            "population": bit_count("fingerprint"),
        }
    )

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            *group_keys, fingerprints = (batch[name].to_numpy() for name in sort_cols)
            starts, _ = runs(*group_keys, np.arange(len(batch)) // tile_size)
            tile_keys = (column[starts] for column in (*group_keys, fingerprints))
            yield [
                *tile_keys,
                to_list_array(fingerprints, starts),
                to_list_array(batch["node"].to_numpy(), starts),
            ]

    schema = "mask long, shard long, population int, tile long, fingerprints array<long>, nodes array<long>"
    return map_batches(
        replicated.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols),
        pack_tiles,
        schema,
    )


def _candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in a shard with popcounts within ``radius``, including self-pairs.

    Pairs are built from tile keys only. The arrays are joined afterwards, so they are partitioned by tile.
    """
    shard_key = ["mask", "shard"]
    gap = explode(sequence(lit(0), lit(radius))).alias("gap")
    left = tiles.select(*shard_key, "population", "tile", gap).withColumn(
        "population", col("population") + col("gap")
    )
    right = tiles.toDF(
        *shard_key, "population", "other_tile", "other_fingerprints", "other_nodes"
    )
    pairs = left.join(
        right.select(*shard_key, "population", "other_tile"), [*shard_key, "population"]
    )
    pairs = pairs.filter((col("gap") > 0) | (col("tile") <= col("other_tile"))).drop(
        "population", "gap"
    )
    joined = pairs.join(tiles, [*shard_key, "tile"]).join(
        right, [*shard_key, "other_tile"]
    )
    return joined.select("fingerprints", "nodes", "other_fingerprints", "other_nodes")


def _link(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[np.ndarray]:
    """Compare tile pairs and yield a reduced set of edges that preserves the connected components."""
    edge_buffer, edge_count = [], 0
    for batch in batches:
        for pair in zip(*batch.columns, strict=True):
            for edges in _find_pairs_within_radius(
                *(column.values.to_numpy() for column in pair), radius
            ):
                edge_buffer.append(edges)
                edge_count += edges.shape[1]
                if edge_count > _MAX_EDGES_IN_MEMORY:
                    yield _to_star_edges(np.hstack(edge_buffer))
                    edge_buffer, edge_count = [], 0
    if edge_buffer:
        yield _to_star_edges(np.hstack(edge_buffer))


def _find_pairs_within_radius(
    fingerprints: np.ndarray,
    nodes: np.ndarray,
    other_fingerprints: np.ndarray,
    other_nodes: np.ndarray,
    radius: int,
) -> Iterator[np.ndarray]:
    fingerprints = fingerprints.view(np.uint64)
    other_fingerprints = other_fingerprints.view(np.uint64)
    stripe_size = max(1, _STRIPE_SIZE * TILE_SIZE // len(other_fingerprints))
    for start in range(0, len(fingerprints), stripe_size):
        distances = np.bitwise_count(
            fingerprints[start : start + stripe_size, None] ^ other_fingerprints
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(other_fingerprints)
            )
            yield np.stack([nodes[start + rows], other_nodes[columns]])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with an edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
