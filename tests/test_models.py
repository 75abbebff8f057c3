"""ML model tests using held-out data and synthetic logs with known ground truth."""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.functions.times import timestamp
from tallyhouse.models import anomalies, clustering, forecast, segments, spill
from tallyhouse.plans import AS_OF, models, registry
from tallyhouse.sources.parquet import read_table
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    collect_tuples,
    make_table_from_tuples,
    run_sql,
)

FIRST_DAY = date(2025, 1, 6)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_pipe_usage(spark, days: int, **credit_fns: Callable[[int], float | None]):
    """Build one pipe usage row per entity and day, skipping days where the entity's function returns None."""
    rows = [
        (
            name,
            datetime.combine(day(offset), datetime.min.time()),
            Decimal(f"{credits_used:.6f}"),
        )
        for name, credit_fn in credit_fns.items()
        for offset in range(days)
        if (credits_used := credit_fn(offset)) is not None
    ]
    return make_table_from_tuples(
        spark,
        "usage_history",
        "entity_name start_time credits_used",
        *rows,
        service_type="PIPE",
    )


@pytest.mark.parametrize("name", registry.get_topic_queries(models))
def test_models_handle_dirty_and_empty_tables(
    spark, no_broadcast, rough_dir, empty_dir, name
):
    query = getattr(models, name)
    assert query(spark, rough_dir).collect()
    assert query(spark, empty_dir).collect() == []


def test_spill_model_meets_holdout_auc_without_label_leakage(spark, sample_dir):
    queries = read_table(spark, sample_dir, "query_history")
    cutoff = at("2025-05-18 12:00")
    predictions = spill.predict_remote_spill(queries, cutoff)
    scores = {
        label: [row[2] for row in collect_tuples(predictions) if row[1] is label]
        for label in (True, False)
    }
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    assert concordant_pairs / len(scores[True]) / len(scores[False]) >= 0.9

    spilled_bytes = col("bytes_spilled_to_remote_storage")
    masked_bytes = when(col("start_time") < timestamp(cutoff), spilled_bytes).otherwise(
        spilled_bytes * 0
    )
    masked_predictions = spill.predict_remote_spill(
        queries.withColumn("bytes_spilled_to_remote_storage", masked_bytes), cutoff
    )
    assert_rows_equal(masked_predictions.drop("spilled"), predictions.drop("spilled"))


def test_spill_model_falls_back_to_base_rate_with_single_class(spark):
    rows = [
        ("a", at("2025-01-01"), 0),
        ("b", at("2025-01-02"), 0),
        ("c", AS_OF, 9),
        ("d", AS_OF, None),
    ]
    queries = make_table_from_tuples(
        spark,
        "query_history",
        "query_id start_time bytes_spilled_to_remote_storage",
        *rows,
    )
    assert_rows_equal(spill.predict_remote_spill(queries, AS_OF), [("c", True, 0.25)])


def test_segments_explain_at_least_half_of_variance_and_are_ordered_by_load(
    spark, sample_dir
):
    profiles = models.segment_user_workloads(spark, sample_dir).toPandas()
    features = profiles[list(segments.FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(profiles.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (z_scores**2).sum().sum()
    segment_loads = z_scores.sum(axis=1).groupby(profiles.segment).mean()
    assert (
        list(segment_loads.index) == [0, 1, 2, 3]
        and segment_loads.is_monotonic_increasing
    )


@pytest.mark.parametrize(
    "times, expected", [([5, 5, 5], [0, 0, 0]), ([5, 9000, 5], [0, 1, 0])]
)
def test_identical_workloads_share_a_segment(spark, times, expected):
    rows = [
        (f"U{index}", execution_time) for index, execution_time in enumerate(times)
    ] + [("NEGATIVE", -1), (None, 5)]
    queries = make_table_from_tuples(
        spark,
        "query_history",
        "user_name execution_time",
        *rows,
        warehouse_name="BI",
        bytes_scanned=0,
    )
    assert [
        row.segment
        for row in segments.segment_user_workloads(queries)
        .orderBy("user_name")
        .collect()
    ] == expected


def test_forecast_outperforms_daily_mean_baseline(spark):
    input_dir = data_dir("sf0.1")
    daily_mean_sql = """
        SELECT service_type, sum(credits_used)::DOUBLE / (DATE '2025-05-22' - min(start_time)::DATE)
        FROM usage_history WHERE start_time < TIMESTAMP '2025-05-22' GROUP BY 1
    """
    means = dict(collect_tuples(run_sql(daily_mean_sql, input_dir)))
    forecasts = collect_tuples(models.forecast_service_credits(spark, input_dir))
    abs_error = sum(
        abs(float(actual) - predicted) for _, _, actual, predicted in forecasts
    )
    assert len(forecasts) == 6 * 28
    assert abs_error <= 0.5 * sum(
        abs(float(actual) - means[service]) for service, _, actual, _ in forecasts
    )


def test_forecast_learns_trend_and_weekly_seasonality_from_training_data_only(spark):
    def daily_credits(offset: int) -> float:
        return (100 + offset) * (0.5 if day(offset).weekday() >= 5 else 1)

    usage = make_pipe_usage(
        spark, 160, P=lambda offset: daily_credits(offset) if offset < 140 else 9999
    )
    forecasts = (
        forecast.forecast_service_credits(usage, trained_through=day(139))
        .orderBy("usage_date")
        .collect()
    )
    assert [row.forecast_credits for row in forecasts] == pytest.approx(
        [daily_credits(n) for n in range(140, 168)], rel=0.1
    )
    assert [row.actual_credits for row in forecasts] == [9999] * 20 + [0] * 8


def test_forecast_is_clipped_at_zero(spark):
    usage = make_pipe_usage(spark, 60, P=lambda offset: 50 - offset)
    assert {
        row.forecast_credits
        for row in forecast.forecast_service_credits(usage, day(59)).collect()
    } == {0}


def test_detects_injected_anomalies_and_ignores_noise(spark):
    rng = random.Random(1)

    def add_noise(level: float) -> float:
        return level * rng.uniform(0.85, 1.15)

    usage = make_pipe_usage(
        spark,
        100,
        STEADY=lambda offset: add_noise(500),
        GROWING=lambda offset: add_noise(10 + offset / 10),
        SPIKY=lambda offset: add_noise(0.1 if offset == 60 else 0.01),
        RAISED=lambda offset: add_noise(40 if offset >= 50 else 10),
        LOWERED=lambda offset: add_noise(2 if offset >= 70 else 10),
        ENDED=lambda offset: add_noise(10) if offset < 40 else None,
    )
    assert_rows_equal(
        anomalies.detect_credit_anomalies(usage).select(
            "entity_name", "kind", "usage_date"
        ),
        [
            ("SPIKY", "spike", day(60)),
            ("RAISED", "step_up", day(50)),
            ("LOWERED", "step_down", day(70)),
            ("ENDED", "stopped", day(40)),
        ],
    )


def test_anomaly_baseline_uses_peers_for_new_entities_and_history_for_null_entity(
    spark,
):
    usage = make_pipe_usage(
        spark,
        60,
        OLD=lambda offset: 10,
        UNNAMED=lambda offset: 200 if offset == 30 else 20,
        MODEST=lambda offset: 15 if offset >= 58 else None,
        BURNING=lambda offset: 900 if offset >= 59 else None,
    ).replace("UNNAMED", None)
    anomalies_df = anomalies.detect_credit_anomalies(usage).select(
        "entity_name", "kind", "usage_date"
    )
    assert_rows_equal(
        anomalies_df, [("BURNING", "costly_start", day(59)), (None, "spike", day(30))]
    )


def test_simultaneous_increase_across_noisy_entities_is_reported_as_one_surge(spark):
    rng = random.Random(2)

    def daily_credits(offset: int) -> float:
        return rng.lognormvariate(0, 0.7) * (3 if offset == 45 else 1)

    usage = make_pipe_usage(
        spark, 60, **{f"P{index}": daily_credits for index in range(30)}
    )
    surges = anomalies.detect_credit_anomalies(usage).where("kind = 'surge'")
    assert_rows_equal(
        surges.select("service_type", "entity_name", "usage_date"),
        [("PIPE", None, day(45))],
    )


@pytest.mark.parametrize(
    "upkeep, for_new, for_clustered",
    [
        ("0.5", "cluster", "change_key"),
        ("2", "cluster", "review_cost"),
        ("5", "leave", "review_cost"),
    ],
)
def test_clustering_recommendations_compare_scan_savings_with_maintenance_cost(
    spark, upkeep, for_new, for_clustered
):
    scans = [
        *[("select * from d.s.sales where day = '2025-01-01' -- and note = 1", 100)]
        * 3,
        *[("SELECT * FROM D.S.SALES WHERE shop > 7 AND note LIKE 'where x = 1'", 100)]
        * 3,
        *[("SELECT 1 FROM D.S.STOCK a JOIN D.S.GONE b ON a.item = b.item", 100)] * 3,
        *[("SELECT * FROM D.S.PRUNED WHERE day = 1", 1)] * 3,
        ("SELECT * FROM D.S.ONCE WHERE day = 1", 100),
    ]
    defaults = {"start_time": AS_OF, "partitions_total": 100, "execution_time": 1000}
    queries = make_table_from_tuples(
        spark, "query_history", "query_text partitions_scanned", *scans, **defaults
    )
    usage_rows = [
        ("WAREHOUSE_METERING", "BI", Decimal(13)),
        ("AUTO_CLUSTERING", "D.S.STOCK", Decimal(upkeep)),
    ]
    usage = make_table_from_tuples(
        spark,
        "usage_history",
        "service_type entity_name credits_used",
        *usage_rows,
        start_time=AS_OF,
    )
    table_names = [(f"D.S.{name}",) for name in ("SALES", "STOCK", "PRUNED", "ONCE")]
    objects = make_table_from_tuples(
        spark, "account_objects", "object_name", *table_names, object_type="TABLE"
    )

    recommendations = clustering.recommend_clustering_keys(queries, usage, objects)
    assert_rows_equal(
        recommendations.select(
            "table_name", "column_name", "runner_up", "avoidable_credits", "advice"
        ),
        [
            ("D.S.SALES", "DAY", "SHOP", 2.94, for_new),
            ("D.S.STOCK", "ITEM", None, 0.75, for_clustered),
        ],
        ordered=True,
    )


@pytest.mark.parametrize(
    "statement, credited",
    [
        ("select * from d.s.a, d.s.b where k = 1", []),
        ("select * from (select 1 from d.s.a) x, d.s.b where k = 1", []),
        ("select p, q from d.s.a x ,d.s.b y where y.k = 1", [("D.S.B", "K")]),
        (
            "select * from d.s.c, d.s.a as x, d.s.b where b.k = 1 and x.j > 2",
            [("D.S.A", "J"), ("D.S.B", "K")],
        ),
        (
            "select sum(p) total, q from d.s.a where k in (1, 2) group by q, r",
            [("D.S.A", "K")],
        ),
    ],
)
def test_comma_join_attributes_filter_only_to_its_source_table(
    spark, statement, credited
):
    scan_metrics = {
        "partitions_scanned": 100,
        "partitions_total": 100,
        "execution_time": 1,
    }
    queries = make_table_from_tuples(
        spark, "query_history", "query_text", (statement,), **scan_metrics
    )
    objects = make_table_from_tuples(
        spark,
        "account_objects",
        "object_name",
        *((f"D.S.{n}",) for n in "ABC"),
        object_type="TABLE",
    )
    usage = make_table_from_tuples(spark, "usage_history", "")
    recommendations = clustering.recommend_clustering_keys(
        queries, usage, objects, min_queries=1
    )
    assert_rows_equal(recommendations.select("table_name", "column_name"), credited)
