from datetime import date
from decimal import Decimal

from tallyhouse.operators import credits, ingest
from tallyhouse.plans import AS_OF
from tests.support import assert_rows_equal, at, make_table_from_tuples


def make_usage_history(
    spark, service_type: str, *entries: tuple[str | None, str, int | None]
):
    rows = [
        (
            entity,
            at(start_time),
            None if credits_used is None else Decimal(credits_used),
        )
        for entity, start_time, credits_used in entries
    ]
    return make_table_from_tuples(
        spark,
        "usage_history",
        "entity_name start_time credits_used",
        *rows,
        service_type=service_type,
    )


def test_weekly_mean_excludes_days_without_credits(spark):
    usage_df = make_usage_history(
        spark,
        "PIPE",
        ("P", "2024-06-18 11:59", 100),
        ("P", "2024-06-18 12:00", 1),
        ("Q", "2024-06-18 13:00", 2),
        ("P", "2024-06-20", None),
        ("P", "2024-06-23 23:00", 6),
        ("P", "2024-06-24", None),
    )
    expected = [("PIPE", date(2024, 6, 17), 4.5), ("PIPE", date(2024, 6, 24), None)]
    assert_rows_equal(
        credits.weekly_service_credits(usage_df, AS_OF), expected, ordered=True
    )


def test_rolling_mean_spans_seven_calendar_days_not_seven_rows(spark):
    daily_credits = [
        ("2025-06-01", 0),
        ("2025-06-02", 4),
        ("2025-06-08", 6),
        ("2025-06-16", 1),
    ]
    rolling_df = credits.rolling_service_credits(
        make_usage_history(spark, "PIPE", *(("P", *day) for day in daily_credits)),
        AS_OF,
    )
    actual_df = rolling_df.orderBy("usage_date").select("prior_avg", "spike_ratio")
    assert_rows_equal(
        actual_df, [(None, None), (0.0, None), (2.0, 3.0), (None, None)], ordered=True
    )


def test_hourly_credits_are_allocated_by_query_runtime_or_marked_idle(spark):
    metering_rows = [
        ("BI", f"2025-06-01 {time_of_day}", 6)
        for time_of_day in ("08:00", "08:30", "09:00", "10:00")
    ]
    usage_df = make_usage_history(
        spark,
        "WAREHOUSE_METERING",
        *metering_rows,
        ("ETL", "2025-06-01 09:00", 5),
        (None, "2025-06-01", 9),
    )
    queries_df = make_table_from_tuples(
        spark,
        "query_history",
        "warehouse_name role_name start_time end_time",
        ("BI", "A", at("2025-06-01 08:30"), at("2025-06-01 10:00")),
        ("BI", None, at("2025-06-01 07:00"), at("2025-06-01 08:10")),
        ("BI", "B", at("2025-06-01 10:30"), None),
        ("ETL", "C", at("1970-01-01"), at("9999-01-01")),
    )
    expected = [
        ("BI", "A", False, 15.0),
        ("BI", None, False, 3.0),
        ("BI", None, True, 6.0),
        ("ETL", "C", False, 5.0),
    ]
    assert_rows_equal(credits.credits_by_role(usage_df, queries_df), expected)


def test_object_with_multiple_cost_centers_is_charged_once(spark):
    tag_values = [(None, "sales"), (None, "Sales"), (None, None), ("WAGE", "HR")]
    tags = [
        {"column_name": column, "tag_name": "COST_CENTER", "tag_value": value}
        for column, value in tag_values
    ]
    objects_df = make_table_from_tuples(
        spark, "account_objects", "object_name tags", ("P", tags), ("P", tags)
    )
    usage_df = make_usage_history(
        spark,
        "PIPE",
        ("P", "2025-06-01", 1),
        ("Q", "2025-06-02", 2),
        (None, "2025-06-30", 4),
    )
    june = date(2025, 6, 1)
    expected = [
        (june, "Sales", "PIPE", Decimal(1), 1),
        (june, None, "PIPE", Decimal(6), 1),
    ]
    assert_rows_equal(credits.credits_by_cost_center(usage_df, objects_df), expected)


def test_pipe_credits_are_allocated_to_tables_by_bytes_loaded(spark):
    terabyte = 1024**4
    rows = [
        ("P", "T", terabyte),
        ("P", "U", 3 * terabyte),
        ("FREE", "T", terabyte),
        (None, "V", 5),
        ("P", "W", 0),
    ]
    loads_df = make_table_from_tuples(
        spark, "copy_history", "pipe_name table_name file_size", *rows
    )
    costs_df = ingest.ingest_credits_per_tb(
        loads_df,
        make_usage_history(
            spark, "PIPE", ("P", "2025-06-01", 8), ("IDLE", "2025-06-01", 1)
        ),
    )
    assert_rows_equal(
        costs_df.select("table_name", "credits", "credits_per_tb"),
        [("T", 2.0, 1.0), ("U", 6.0, 2.0)],
    )
