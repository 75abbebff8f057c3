from datetime import date, datetime, timedelta

import pytest

from tallyhouse.frames import MissingColumnsError
from tallyhouse.jobs.reports import review_workload
from tallyhouse.operators import activity, ingest, workload
from tallyhouse.plans import AS_OF
from tallyhouse.sources.parquet import read_table, read_tables
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    collect_tuples,
    make_table_from_tuples,
    make_table,
)


def second(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2025-06-02 00:00."""
    return at("2025-06-02") + timedelta(seconds=seconds)


def runs(spark, *spans: tuple[float, float], **common_values):
    rows = [
        (f"q{index}", second(start), second(end))
        for index, (start, end) in enumerate(spans)
    ]
    return make_table_from_tuples(
        spark,
        "query_history",
        "query_id start_time end_time",
        *rows,
        warehouse_name="BI",
        **common_values,
    )


def warehouse(spark, auto_suspend: int | None):
    columns = "object_id object_type object_name auto_suspend"
    return make_table_from_tuples(
        spark, "account_objects", columns, (1, "WAREHOUSE", "BI", auto_suspend)
    )


def test_each_report_uses_its_own_lookback_window(spark):
    timestamps = [
        "2025-05-04 23:59",
        "2025-05-05",
        "2025-05-18 11:59",
        "2025-05-18 12:00",
        "2025-05-19",
        "2026-01-01",
    ]
    common_values = {
        "query_type": "SELECT",
        "partitions_scanned": 1,
        "partitions_total": 1,
    }
    rows = [(at(timestamp), timestamp, timestamp) for timestamp in timestamps]
    queries_df = make_table_from_tuples(
        spark, "query_history", "start_time user_name role_name", *rows, **common_values
    )

    assert (
        sorted(
            row.user_name
            for row in workload.heavy_scanners(queries_df, AS_OF).collect()
        )
        == timestamps[1:]
    )
    assert (
        sorted(
            row.user_name
            for row in workload.full_scans_by_user(queries_df, AS_OF).collect()
        )
        == timestamps[3:]
    )
    assert [
        row.role_name
        for row in workload.multi_role_warehouses(queries_df, AS_OF).collect()
    ] == timestamps[4:]


def test_null_role_is_reported_but_excluded_from_role_count(spark):
    rows = [
        (None, "A", 10),
        (None, "A", None),
        (None, "B", None),
        (None, None, 4),
        ("BI", "A", 1),
        ("BI", None, 1),
    ]
    queries_df = make_table_from_tuples(
        spark,
        "query_history",
        "warehouse_name role_name execution_time",
        *rows,
        start_time=AS_OF,
    )
    expected = [
        (None, "A", 10.0, 2, 2),
        (None, "B", None, 1, 2),
        (None, None, 4.0, 1, 2),
    ]
    assert_rows_equal(
        workload.multi_role_warehouses(queries_df, AS_OF), expected, ordered=True
    )


def test_spill_ratio_is_null_when_no_bytes_are_scanned(spark):
    rows = [("a", 0, 1), ("b", 2, 5), ("c", 2, 4)]
    queries_df = make_table_from_tuples(
        spark,
        "query_history",
        "query_id bytes_scanned bytes_spilled_to_remote_storage",
        *rows,
    )
    spills_df = workload.spill_heavy_queries(queries_df).select(
        "query_id", "spilling_read_ratio"
    )
    assert_rows_equal(spills_df, [("b", 2.5), ("a", None)], ordered=True)


def test_cache_hit_ratio_is_weighted_by_all_bytes_scanned(spark):
    rows = [(100, 0.5), (300, None), (0, 1.0)]
    queries_df = make_table_from_tuples(
        spark,
        "query_history",
        "bytes_scanned percentage_scanned_from_cache",
        *rows,
        start_time=AS_OF,
    )
    assert_rows_equal(
        workload.warehouse_cache_usage(queries_df, AS_OF), [(None, 2, 400, 50.0, 0.125)]
    )


def test_only_used_warehouses_without_spills_or_queueing_are_oversized(spark):
    sizes = [
        ("CALM", "2X-Large"),
        ("SPILLS", "Large"),
        ("QUEUES", "Large"),
        ("TINY", "X-Small"),
        ("UNUSED", "Large"),
    ]
    objects_df = make_table_from_tuples(
        spark,
        "account_objects",
        "object_name warehouse_size",
        *sizes,
        object_type="WAREHOUSE",
    )
    spills = [
        ("CALM", 0),
        ("CALM", None),
        ("SPILLS", 0),
        ("SPILLS", 1),
        ("QUEUES", 0),
        ("TINY", 0),
    ]
    columns = "warehouse_name bytes_spilled_to_remote_storage"
    queries_df = make_table_from_tuples(
        spark, "query_history", columns, *spills, start_time=AS_OF
    )
    load_sample = ("WAREHOUSE_LOAD", "QUEUES", AS_OF, 0.1)
    usage_df = make_table_from_tuples(
        spark,
        "usage_history",
        "service_type entity_name start_time avg_queued_load",
        load_sample,
    )
    oversized_df = workload.oversized_warehouses(
        objects_df, usage_df, queries_df, AS_OF
    )
    assert_rows_equal(oversized_df, [(None, "CALM", "2X-Large", "X-Large", 2, None)])


def test_cold_start_requires_idle_time_to_exceed_auto_suspend(spark):
    queries_df = runs(spark, (0, 500), (10, 20), (560, 561), (621.000001, 622))
    cold_starts_df = activity.warehouse_cold_starts(queries_df, warehouse(spark, 60))
    assert_rows_equal(cold_starts_df, [(1, "BI", 60, 4, 2, None, None)])


def test_peak_concurrency_spans_midnight_and_orders_end_events_before_starts(spark):
    queries_df = runs(
        spark,
        (-5, 30),
        (10, 20),
        (20, 25),
        (20, 25),
        (22, 22),
        (40, 50),
        (41, 50),
        (42, 50),
    )
    expected = [
        ("BI", date(2025, 6, 1), 1, 1, second(-5)),
        ("BI", date(2025, 6, 2), 6, 3, second(20)),
    ]
    assert_rows_equal(activity.warehouse_peak_concurrency(queries_df), expected)


def test_merges_overlapping_and_adjacent_sessions(spark):
    queries_df = runs(
        spark,
        (0, 1000),
        (5, 6),
        (400, 401),
        (1180, 1180),
        (1360.000001, 1400),
        (9000, 8000),
    )
    expected = [
        ("BI", second(0), second(1360), 4),
        ("BI", second(1360.000001), second(1580), 1),
    ]
    assert_rows_equal(
        activity.merge_sessions(activity.build_active_spans(queries_df)), expected
    )


@pytest.mark.parametrize(
    "query_type, text, advice, idle_seconds, resumes",
    [
        ("MERGE", "MERGE INTO T", ("loading", 1), 2, 2),
        ("SELECT", "SELECT 1", ("reporting", 600), 1000, 1),
        ("SELECT", None, ("ad_hoc", 300), 600, 2),
    ],
)
def test_auto_suspend_recommendation_depends_on_workload_type(
    spark, query_type, text, advice, idle_seconds, resumes
):
    queries_df = runs(
        spark,
        (0, 10),
        (5, 100),
        (500, 600),
        (3800, 3900),
        query_type=query_type,
        query_text=text,
    )
    workload_type, suspend_seconds = advice
    expected = [
        (
            1,
            "BI",
            workload_type,
            0,
            suspend_seconds,
            1.0,
            0,
            idle_seconds / 3600,
            resumes,
        )
    ]
    assert_rows_equal(
        activity.recommend_auto_suspend(queries_df, warehouse(spark, 0)), expected
    )


@pytest.mark.parametrize("repeats", [1, 10])
def test_workload_type_depends_on_query_mix_not_query_count(spark, repeats):
    simple_reads = [("SELECT", f"SELECT a FROM T{index}") for index in range(4)]
    analytical_queries = [
        ("SELECT", "select rank() over (order by a) from T"),
        ("CREATE_TABLE_AS_SELECT", "CREATE TABLE T"),
    ]
    rows = [("A", *row) for row in simple_reads + analytical_queries[:1]] + [
        ("B", *row) for row in simple_reads + analytical_queries
    ]
    queries_df = make_table_from_tuples(
        spark, "query_history", "warehouse_name query_type query_text", *rows * repeats
    )
    assert_rows_equal(
        activity.warehouse_workloads(queries_df), [("A", "reporting"), ("B", "ad_hoc")]
    )


def test_sample_workload_types_mostly_match_warehouse_names(spark):
    workloads = collect_tuples(
        activity.warehouse_workloads(
            read_table(spark, data_dir("sf0.1"), "query_history")
        )
    )
    # Lab warehouses have a lower threshold because many ran only a few queries, all simple reads.
    for name_marker, expected, min_ratio in (
        ("_BI_", "reporting", 0.8),
        ("_LOAD_", "loading", 0.8),
        ("_LAB_", "ad_hoc", 0.6),
    ):
        workload_types = [
            workload_type for name, workload_type in workloads if name_marker in name
        ]
        assert workload_types.count(expected) > min_ratio * len(workload_types)


def test_queued_load_is_allocated_by_execution_time(spark):
    samples = [
        (second(-150), second(150), 1.0),
        (second(-150), second(150), 2.0),
        (second(150), second(450), 4.0),
    ]
    samples += [(second(450), second(750), 0.0), (second(750), second(900), 9.0)]
    common_values = {"service_type": "WAREHOUSE_LOAD", "entity_name": "BI"}
    usage_df = make_table_from_tuples(
        spark,
        "usage_history",
        "start_time end_time avg_queued_load",
        *samples,
        **common_values,
    )
    queries_df = make_table_from_tuples(
        spark,
        "query_history",
        "query_id user_name start_time end_time execution_time",
        ("waited", "ANN", second(-900), second(750), 800_000),
        ("overstated", None, second(0), second(100), 2**62),
        ("unmeasured", "BO", second(0), second(100), None),
        warehouse_name="BI",
    )
    first_day = date(2025, 6, 1)
    next_day = date(2025, 6, 2)
    expected = [
        (first_day, "ANN", 1, 1, 200.0, 2.0),
        (first_day, None, 1, 1, 100.0, 1.0),
        (next_day, "ANN", 1, 1, 300.0, 4.0),
    ]
    assert_rows_equal(
        activity.warehouse_contention_by_user(usage_df, queries_df, AS_OF).drop(
            "warehouse_name"
        ),
        expected,
    )


def test_top_full_scans_exceed_the_threshold_and_break_ties_by_id(spark):
    rows = [
        ("c", "SELECT", 96),
        ("b", "MERGE", 96),
        ("z", "SELECT", 100),
        ("at", "SELECT", 95),
    ]
    rows += [
        ("created", "CREATE_VIEW", 100),
        ("untyped", None, 100),
        ("unmeasured", "SELECT", None),
    ]
    columns = "query_id query_type partitions_scanned"
    queries_df = make_table_from_tuples(
        spark, "query_history", columns, *rows, partitions_total=100, start_time=AS_OF
    )
    assert_rows_equal(
        workload.top_full_scans(queries_df, AS_OF).select("query_id"),
        [("z",), ("b",), ("c",)],
        ordered=True,
    )
    assert_rows_equal(
        workload.top_full_scans(queries_df, AS_OF, n=2).select("query_id"),
        [("z",), ("b",)],
        ordered=True,
    )


def test_top_spillers_truncate_query_text_and_report_elapsed_seconds(spark):
    cutoff = at("2025-05-05")
    rows = [
        ("b", cutoff, 7, "🚚" * 60, 1500),
        ("a", AS_OF, 7, None, None),
        ("none", AS_OF, 0, "", 1),
    ]
    rows += [("early", cutoff - timedelta(microseconds=1), 9, "", 1)]
    columns = "query_id start_time bytes_spilled_to_remote_storage query_text total_elapsed_time"
    top_spillers_df = workload.top_remote_spillers(
        make_table_from_tuples(spark, "query_history", columns, *rows), AS_OF
    )
    expected = [("a", None, None), ("b", "🚚" * 50, 1.5)]
    assert_rows_equal(
        top_spillers_df.select("query_id", "partial_query_text", "total_elapsed_time"),
        expected,
        ordered=True,
    )


def test_scaling_advice_depends_on_queueing_and_spilling(spark):
    before_cutoff = at("2025-05-18 23:59")
    samples = [("OUT", AS_OF, 0.5), ("OUT", AS_OF, 0.5), ("BOTH", second(0), 0.1)]
    samples += [("UP", AS_OF, 0.0), ("UP", before_cutoff, 1.0)]
    columns = "entity_name start_time avg_queued_load"
    usage_df = make_table_from_tuples(
        spark,
        "usage_history",
        columns,
        *samples,
        (None, AS_OF, 1.0),
        service_type="WAREHOUSE_LOAD",
    )
    spills = [
        ("UP", AS_OF, 3),
        ("UP", AS_OF, 3),
        ("BOTH", AS_OF, 3),
        ("OUT", AS_OF, 2),
        ("OUT", before_cutoff, 3),
    ]
    columns = "warehouse_name start_time bytes_spilled_to_remote_storage"
    queries_df = make_table_from_tuples(
        spark, "query_history", columns, *spills, bytes_scanned=1
    )
    expected = [
        ("OUT", 1, 0, "scale_out"),
        ("UP", 0, 2, "scale_up"),
        ("BOTH", 1, 1, "both"),
    ]
    assert_rows_equal(
        workload.warehouse_scaling_advice(usage_df, queries_df, AS_OF), expected
    )


def test_ingest_summary_ignores_null_sizes_and_treats_empty_pipe_name_as_piped(spark):
    rows = [(None, 1024, 5), (None, 2048, None), (None, None, 1), ("", None, None)]
    loads_df = make_table_from_tuples(
        spark,
        "copy_history",
        "pipe_name file_size row_count",
        *rows,
        last_load_time=AS_OF,
    )
    selected_columns = [
        "ingest_method",
        "row_count",
        "avg_file_size_bytes",
        "total_file_size_kb",
    ]
    summary_df = ingest.ingest_summary(loads_df).select(selected_columns)
    assert_rows_equal(
        summary_df,
        [(ingest.BULK_METHOD, 6, 1536.0, 3.0), (ingest.PIPED_METHOD, None, None, None)],
        ordered=True,
    )


def test_file_is_reported_unloaded_until_fully_loaded_into_same_table(spark):
    loads_df = make_table_from_tuples(
        spark,
        "copy_history",
        "file_name table_name status last_load_time row_parsed row_count",
        ("a.csv", "T", "LOAD_FAILED", second(1), 10, 0),
        ("a.csv", "T", "LOADED", second(2), 10, 10),
        ("a.csv", "U", "LOAD_FAILED", second(3), 10, None),
        ("a.csv", "U", "PARTIALLY_LOADED", second(4), 10, 7),
        ("b.csv", "U", "LOAD_SKIPPED", second(5), None, None),
    )
    assert_rows_equal(
        ingest.unloaded_files(loads_df),
        [(None, None, "U", "a.csv", 2, second(3), second(4), 3)],
    )


def test_workload_review_overwrites_reports_even_with_empty_results(
    spark, rough_dir, folder
):
    table_names = ("query_history", "usage_history", "copy_history")
    queries_df, usage_df, loads_df = read_tables(spark, rough_dir, *table_names)
    initial_reports = review_workload(queries_df, usage_df, loads_df, AS_OF, folder)
    review_workload(
        *(make_table(spark, name, []) for name in table_names), AS_OF, folder
    )

    assert len(initial_reports) == 9
    for report_name, before_df in initial_reports.items():
        after_df = spark.read.parquet(f"{folder}/{report_name}")
        assert after_df.dtypes == before_df.dtypes and after_df.isEmpty()
    with pytest.raises(
        MissingColumnsError, match="copy_history lacks the columns: pipe_name"
    ):
        review_workload(queries_df, usage_df, loads_df.drop("pipe_name"), AS_OF, folder)
