import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.frames import create_literal_df
from tallyhouse.operators import graph
from tallyhouse.sources.parquet import materialize, write_table
from tests.support import assert_rows_equal


def generate_random_edges(nodes: int, count: int) -> list[tuple]:
    rng = random.Random(count)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)]


GRAPHS = {
    "chain": [(node + 1, node) for node in range(33)],
    "diamond in a cycle": [
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 3),
        (3, 0),
        (0, 1),
        (4, 4),
        (None, 1),
        (2, None),
    ],
    "random": generate_random_edges(nodes=60, count=70),
}


def compute_shortest_distances(edges: list[tuple], frontier: set) -> dict:
    distances, depth = dict.fromkeys(frontier, 0), 0
    while frontier:
        depth += 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst is not None
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def compute_transitive_closure(edges: list[tuple]) -> list[tuple]:
    sources = {src for src, _ in edges} - {None}
    return [
        (src, dst, depth)
        for src in sources
        for dst, depth in compute_shortest_distances(edges, {src}).items()
        if depth
    ]


def make_edges_df(spark, edges):
    return create_literal_df(spark, edges, "src int, dst int")


@pytest.mark.parametrize("shape", GRAPHS)
def test_shortest_paths_match_bfs_from_every_node(spark, shape):
    assert_rows_equal(
        graph.shortest_paths(make_edges_df(spark, GRAPHS[shape])),
        compute_transitive_closure(GRAPHS[shape]),
    )


def test_reachable_measures_depth_from_nearest_seed(spark):
    edges = GRAPHS["random"]
    seeds = {"a": {1, 2, 3}, "b": {3}, "unlinked": {1000}}
    seed_rows = [
        (origin, node) for origin, nodes in seeds.items() for node in nodes
    ] * 2 + [("a", None)]
    reachable_df = graph.reachable(
        create_literal_df(spark, seed_rows, "origin string, node int"),
        make_edges_df(spark, edges),
    )
    assert_rows_equal(
        reachable_df,
        [
            (origin, *node_and_depth)
            for origin in seeds
            for node_and_depth in compute_shortest_distances(
                edges, seeds[origin]
            ).items()
        ],
    )


@pytest.mark.parametrize("budget", [0, 8])
def test_results_are_complete_when_shortcuts_exceed_row_budget(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(graph, "SHORTCUT_ROWS_PER_EDGE", 0)
    monkeypatch.setattr(graph, "MIN_SHORTCUT_ROWS", budget)
    cycle_edges = [(node, (node + 1) % 6) for node in range(6)]
    assert_rows_equal(
        graph.shortest_paths(make_edges_df(spark, cycle_edges)),
        compute_transitive_closure(cycle_edges),
    )
    reachable_df = graph.reachable(
        create_literal_df(spark, [("a", 0)], "origin string, node int"),
        make_edges_df(spark, cycle_edges),
    )
    assert_rows_equal(reachable_df, [("a", node, node) for node in range(6)])


def test_reachable_avoids_cross_product_of_hub_neighbours(spark, monkeypatch):
    spokes, materialized_dfs = range(1, 1001), []

    def spy_materialize(rows, label):
        materialized_dfs.append(materialize(rows, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    edges_df = make_edges_df(
        spark, [(0, node) for node in spokes] + [(node, 0) for node in spokes]
    )
    assert (
        graph.reachable(
            create_literal_df(spark, [("a", 1)], "origin string, node int"), edges_df
        ).count()
        == 1001
    )
    assert max(df.count() for df in materialized_dfs) == 2000


def test_shortest_paths_bounds_iterations_and_write_amplification_for_chain_and_hub(
    spark, monkeypatch
):
    written_row_counts = []

    def spy_write_table(df, path):
        written_df = write_table(df, path)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(graph, "write_table", spy_write_table)
    hub_edges = [(node, 0) for node in range(1, 501)] + [
        (0, node) for node in range(501, 1001)
    ]
    paths_df = graph.shortest_paths(
        make_edges_df(
            spark, hub_edges + [(node, node + 1) for node in range(2000, 2100)]
        )
    )
    assert tuple(paths_df.agg(F.count("*"), F.max("depth")).first()) == (
        251_000 + 5050,
        100,
    )
    assert (
        len(written_row_counts) <= 10
        and sum(written_row_counts) < 1.1 * paths_df.count()
    )


def test_shorter_path_through_hubs_replaces_earlier_longer_path(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_PAIRS", 1)
    hub_edges = [(src, dst) for src in range(6) for dst in (src + 1, src + 100)]
    edges = [
        *hub_edges,
        (0, 20),
        *((node, node + 1) for node in range(20, 27)),
        (27, 6),
        (6, 7),
    ]
    assert_rows_equal(
        graph.shortest_paths(make_edges_df(spark, edges)),
        compute_transitive_closure(edges),
    )


def test_reachable_stops_before_barrier_node_of_each_origin(spark):
    seeds_df = create_literal_df(
        spark, [(20, 33), (33, 33), (-1, 3)], "origin int, node int"
    )
    reachable_df = graph.reachable(
        seeds_df, make_edges_df(spark, GRAPHS["chain"]), barrier=col("origin")
    )
    assert_rows_equal(
        reachable_df,
        [(20, 33 - depth, depth) for depth in range(13)]
        + [(-1, 3 - depth, depth) for depth in range(4)],
    )


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_use_minimum_node_id_as_label(spark, shape):
    edges = GRAPHS[shape]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    component_by_node = {
        node: min(compute_shortest_distances(undirected_edges, {node}))
        for node, _ in undirected_edges
        if node is not None
    }
    assert_rows_equal(
        graph.connected_components(make_edges_df(spark, edges)),
        [pair for pair in component_by_node.items() if pair[0] != pair[1]],
    )
