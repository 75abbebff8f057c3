import math

import numpy as np
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import hash_forest
from tallyhouse.llm.hash_forest import (
    LshForest,
    ForestOptions,
    nearest_neighbours,
    recall,
)
from tests.llm import plain
from tests.support import assert_rows_equal

RANDOM = np.random.default_rng(0)
VECTORS = {
    "uniform": RANDOM.standard_normal((3000, 32)),
    "clustered": RANDOM.standard_normal((30, 32)).repeat(100, axis=0)
    + 0.3 * RANDOM.standard_normal((3000, 32)),
    "of many lengths": RANDOM.standard_normal((3000, 32))
    * RANDOM.lognormal(0, 0.5, (3000, 1)),
}


def table(spark, rows):
    return plain.with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def exact_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 30):
        scores = vectors @ vectors[query_id]
        neighbour_ids = [
            int(vec_id) for vec_id in np.argsort(-scores) if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("kind", VECTORS)
def test_meets_target_recall_across_distributions(spark, kind):
    vectors_df = table(spark, enumerate(VECTORS[kind].tolist()))
    schema = "query_id long, rank int, vec_id long, score double"
    exact_df = create_literal_df(spark, exact_neighbours(VECTORS[kind], 10), schema)
    assert (
        recall(
            nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 30 = 0"), k=10),
            exact_df,
        )
        >= 0.95
    )
    assert recall(exact_df.filter("rank <= 4"), exact_df) == 0.4


def test_full_recall_search_is_exact_across_shards_and_blocks(spark):
    vectors_df = table(spark, enumerate(VECTORS["uniform"].tolist()))
    options = ForestOptions(
        target_recall=1, trees=2, shard_values=20_000, block_values=1000
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 30 = 0"), 5, options
    )
    assert_rows_equal(result_df, exact_neighbours(VECTORS["uniform"], 5))


def test_search_prunes_most_vectors_on_clustered_data(monkeypatch):
    scored_ids, original_top = set(), hash_forest._top
    monkeypatch.setattr(
        hash_forest,
        "_top",
        lambda ids, *args: scored_ids.update(ids) or original_top(ids, *args),
    )
    forest = LshForest(np.arange(3000), VECTORS["clustered"], ForestOptions())
    [(ids, _)] = forest.search(np.arange(1), VECTORS["clustered"][:1], 10)
    assert len(ids) == 10 and ids.max() < 100 and len(scored_ids) < 1000


def test_search_batches_queries_and_prunes_candidates_before_ranking(monkeypatch):
    match_calls = []
    ranked_ids = []
    original_match = LshForest._longest_match
    original_top = hash_forest._top
    monkeypatch.setattr(
        LshForest,
        "_longest_match",
        lambda *args: match_calls.append(1) or original_match(*args),
    )
    monkeypatch.setattr(
        hash_forest,
        "_top",
        lambda ids, *args: ranked_ids.extend(ids) or original_top(ids, *args),
    )
    forest = LshForest(np.arange(3000), VECTORS["uniform"], ForestOptions())
    assert len(list(forest.search(np.arange(100), VECTORS["uniform"][:100], 10))) == 100
    # With this distribution, about half of the vectors are candidates for each query.
    assert len(ranked_ids) < 100 * 3000 / 5 and len(match_calls) < 20


def test_computes_dot_products_only_for_lsh_candidates(monkeypatch):
    rankings, ranking_cls = [], hash_forest._Ranking
    monkeypatch.setattr(
        hash_forest,
        "_Ranking",
        lambda *args: rankings.append(ranking_cls(*args)) or rankings[-1],
    )
    forest = LshForest(np.arange(3000), VECTORS["clustered"], ForestOptions())
    list(forest.search(np.arange(5), VECTORS["clustered"][:5], 10))
    assert 10 <= sum(ranking._multiplied.sum() for ranking in rankings) < 1000


@pytest.mark.parametrize("kind", VECTORS)
def test_batch_search_matches_single_query_search(kind):
    ids = np.arange(3000) % 2000
    vectors = VECTORS[kind]
    forest = LshForest(ids, vectors, ForestOptions())
    for query_index, batch_result in enumerate(
        forest.search(ids[:200], vectors[:200], 10)
    ):
        [single_result] = forest.search(ids[[query_index]], vectors[[query_index]], 10)
        assert np.array_equal(batch_result, single_result)


@pytest.mark.parametrize("scale", [1, 1e-161, 1e-170, 1e150])
def test_rounding_errors_do_not_drop_exact_or_near_duplicates(scale):
    rng = np.random.default_rng(1)
    vectors = (
        VECTORS["uniform"][:7].repeat(71, axis=0)
        * (1 + rng.integers(2, size=(497, 1)) * 1e-15)
        * scale
    )
    ids = rng.permutation(497)
    results = LshForest(ids, vectors, ForestOptions(target_recall=1)).search(
        ids[::9], vectors[::9], 100
    )
    for query_id, query, (neighbour_ids, scores) in zip(
        ids[::9], vectors[::9], results, strict=True
    ):
        exact_ranking = sorted(
            zip(-np.einsum("ij,j->i", vectors, query), ids, strict=True)
        )
        assert (
            list(zip(-scores, neighbour_ids, strict=True))
            == [pair for pair in exact_ranking if pair[1] != query_id][:100]
        )


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors_df = table(
        spark,
        [(vec_id, [1.0, 2.0] if vec_id % 3 else [2.0, -1.0]) for vec_id in range(900)],
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 2"),
        3,
        ForestOptions(shard_values=10_000),
    )
    assert_rows_equal(result_df, [(2, 1, 1, 5.0), (2, 2, 4, 5.0), (2, 3, 5, 5.0)])


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [
            *rows,
            (None, [1.0, 0.0]),
            (4, [1e-200, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id != 4")
    )
    assert_rows_equal(
        result_df,
        [(1, 1, 4, 1e-200), (1, 2, 2, -2.0), (2, 1, 4, -2e-200), (2, 2, 1, -2.0)],
    )


def test_handles_empty_inputs(spark):
    empty_df = table(spark, [])
    non_empty_df = table(spark, [(1, [1.0])])
    assert_rows_equal(nearest_neighbours(empty_df, non_empty_df), [])
    assert_rows_equal(nearest_neighbours(non_empty_df, empty_df), [])
