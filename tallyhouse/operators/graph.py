"""Reachability and connected components over edge tables with the columns ``src`` and ``dst``.

Every iteration is a join and a partial aggregate, so a node's neighbours are never collected in
one task. Each iteration is checkpointed to shared storage, which truncates the plan and lets the
job survive executor loss. There is no depth limit: the loops run until convergence.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from tallyhouse.frames import union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import side_by_side
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import materialize, write_table

# Shortcuts are doubled in length only while the join stays within a row budget, and they stop at hubs:
# nodes whose in-degree times out-degree exceeds HUB_PAIRS. These settings affect the number of
# iterations a traversal takes, never its result.
SHORTCUT_ROWS_PER_EDGE = 16
MIN_SHORTCUT_ROWS = 200_000
HUB_PAIRS = 1000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every ``src`` and ``dst`` pair connected by a path, with the shortest path length as ``depth``.

    A node is not paired with itself.
    """
    reached = reachable(edges.select("src", "dst").toDF("origin", "node"), edges)
    paths = reached.select("origin", "node", col("depth") + 1).toDF(
        "src", "dst", "depth"
    )
    return paths.filter(col("src") != col("dst"))


def reachable(
    seeds: DataFrame, edges: DataFrame, barrier: Column | None = None
) -> DataFrame:
    """Return every ``node`` reachable from the seeds of each ``origin``, with the shortest path length as ``depth``.

    ``seeds`` has the columns ``origin`` and ``node``, and its rows are returned at depth 0. ``barrier`` is an
    expression over ``origin`` that gives a node its paths must not enter, or null for no restriction.

    Each iteration writes only new or shorter paths. The row budget for shortcuts grows with the iteration count.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(edges.sparkSession, "search")
    is_allowed = lit(True) if barrier is None else ~col("node").eqNullSafe(barrier)
    seeds = seeds.select("origin", "node").dropna().filter(is_allowed).distinct()
    frontier, shortcuts = side_by_side(
        spark,
        lambda: write_table(
            seeds.withColumns({"depth": lit(0), "is_open": lit(True)}),
            f"{scratch_path}/0",
        ),
        lambda: _Shortcuts.of_edges(
            edges, None if barrier is None else seeds.select(barrier)
        ),
    )
    visited, edge_count = frontier, shortcuts.count
    for step in count(1):
        row_budget = max(
            min(step, SHORTCUT_ROWS_PER_EDGE) * edge_count, MIN_SHORTCUT_ROWS
        )
        frontier, shortcuts = side_by_side(
            spark,
            lambda: write_table(
                _expand_frontier(frontier, visited, shortcuts, is_allowed),
                f"{scratch_path}/{step}",
            ),
            lambda: shortcuts.doubled(row_budget),
        )
        visited = spark.read.schema(frontier.schema).parquet(
            scratch_path, recursiveFileLookup=True
        )
        if frontier.filter("is_open").isEmpty():
            return visited.groupBy("origin", "node").agg(F.min("depth").alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the minimum node in its connected component.

    Edges are treated as undirected, and the minimum nodes themselves get no row. Uses the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014).
    """
    links = edges.filter(col("src") != col("dst"))
    links = links.select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("other")
    )
    links = materialize(links.distinct(), "links")
    while True:
        updated_links = _small_star(_large_star(links), keys_like=links)
        updated_links = materialize(
            updated_links.groupBy("node", "other").agg(F.max("moved").alias("moved")),
            "links",
        )
        links = updated_links.drop("moved")
        if updated_links.filter("moved").isEmpty():
            return links.toDF("node", "component")


@dataclass(frozen=True)
class _Shortcuts:
    """Precomputed shortest paths of at most ``length`` edges that do not pass through a hub.

    Path doubling traverses a chain of n edges in about log n iterations, regardless of hubs elsewhere.
    ``count`` is the number of paths, and ``next_join`` is the row count of the next doubling join.
    """

    paths: DataFrame
    length: int
    count: int
    next_join: float

    @classmethod
    def of_edges(cls, edges: DataFrame, barriers: DataFrame | None) -> "_Shortcuts":
        """Build single-edge shortcuts. Nodes in ``barriers`` are treated as hubs so that no traversal skips them."""
        edges = materialize(
            edges.select("src", "dst").filter(col("src") != col("dst")).distinct(),
            "edges",
        )
        hubs = _degrees(edges, edges).filter(col("pairs") > HUB_PAIRS).select("node")
        hubs = (
            (hubs if barriers is None else hubs.union(barriers).distinct())
            .toDF("dst")
            .withColumn("at_hub", lit(True))
        )
        flagged_edges = skew_safe_join(edges, hubs, ["dst"], "left").fillna(
            {"at_hub": False}
        )
        return cls.store(
            flagged_edges.select("src", "dst", lit(1).alias("depth"), "at_hub"),
            length=1,
        )

    @classmethod
    def store(cls, paths: DataFrame, length: int) -> "_Shortcuts":
        """Materialize the paths and compute the size of the next join from node degrees, without running it."""
        paths = materialize(paths.filter(col("src") != col("dst")), "shortcuts")
        path_count, join_size = (
            _degrees(_filter_extendable_paths(paths, length), paths)
            .agg(F.sum("leaving"), F.sum("pairs"))
            .first()
        )
        return cls(paths, length, path_count or 0, join_size or 0)

    def doubled(self, row_budget: float) -> "_Shortcuts":
        """Double the shortcut length, unless no path can be extended or the join would exceed ``row_budget``."""
        if not 0 < self.next_join <= row_budget:
            return self
        extended = self.continuing(
            _filter_extendable_paths(self.paths, self.length).drop("at_hub")
        ).drop("tail")
        shortest = (
            self.paths.union(extended)
            .groupBy("src", "dst")
            .agg(F.min("depth"), F.max("at_hub"))
        )
        return self.store(shortest.toDF(*self.paths.columns), 2 * self.length)

    def continuing(self, prefixes: DataFrame) -> DataFrame:
        """Extend ``prefixes`` (start, end, depth) by every matching shortcut, whose length is returned as ``tail``."""
        prefixes = prefixes.toDF("origin", "via", "head")
        suffixes = self.paths.toDF("via", "node", "tail", "at_hub")
        joined = skew_safe_join(
            prefixes, suffixes, ["via"], many_to_many=True, compressible=True
        )
        return joined.select(
            "origin",
            "node",
            (col("head") + col("tail")).alias("depth"),
            "at_hub",
            "tail",
        )


def _filter_extendable_paths(paths: DataFrame, length: int) -> DataFrame:
    return paths.filter((col("depth") == length) & ~col("at_hub"))


def _degrees(incoming: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Return the out-degree (``leaving``) and in-degree times out-degree (``pairs``) of each ``node``."""
    endpoints = (
        incoming.select("dst", lit(False))
        .union(outgoing.select("src", lit(True)))
        .toDF("node", "leaves")
    )
    pair_count = count_if("leaves").cast("double") * count_if(~col("leaves"))
    return endpoints.groupBy("node").agg(
        count_if("leaves").alias("leaving"), pair_count.alias("pairs")
    )


def _expand_frontier(
    frontier: DataFrame, visited: DataFrame, shortcuts: _Shortcuts, is_allowed: Column
) -> DataFrame:
    """Extend the frontier by one shortcut, keeping paths to new nodes and shorter paths to visited nodes.

    A path stays open only if its shortcut ended at a hub or at the length limit. Otherwise, longer
    shortcuts from the same node already cover its extensions.
    """
    open_paths = frontier.filter("is_open").drop("is_open")
    is_open = col("at_hub") | (col("tail") == shortcuts.length)
    extended = (
        shortcuts.continuing(open_paths)
        .filter(is_allowed)
        .select("origin", "node", "depth", is_open.alias("is_open"))
    )
    known_paths = skew_safe_join(
        visited, open_paths.select("origin"), ["origin"], "left_semi", compressible=True
    )
    return (
        union_all(
            [
                extended,
                known_paths.select("origin", "node", col("depth").alias("known")),
            ]
        )
        .groupBy("origin", "node")
        .agg(F.min("depth"), min_by("is_open", "depth"), F.min("known"))
        .toDF(*extended.columns, "known")
        .filter(col("known").isNull() | (col("depth") < col("known")))
        .drop("known")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour. ``node`` is the larger endpoint of each link."""
    min_neighbours = links.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    return skew_safe_join(links, min_neighbours, ["other"], "left").select(
        "node",
        coalesce("lowest", "other").alias("other"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("other").alias("lowest"))
    is_min = col("other") == col("lowest")
    return skew_safe_join(links, min_neighbours, ["node"], keys_like=keys_like).select(
        when(is_min, col("node")).otherwise(col("other")).alias("node"),
        col("lowest").alias("other"),
        (col("moved") | ~is_min).alias("moved"),
    )
