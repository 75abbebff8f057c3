from datetime import date, timedelta

import pytest

from tallyhouse.frames import MissingColumnsError
from tallyhouse.jobs.reports import audit_account
from tallyhouse.operators import audit
from tallyhouse.plans import AS_OF
from tests.support import assert_rows_equal, at, make_table_from_tuples, make_table

CUTOFF = at("2025-05-18 12:00")
TICK = timedelta(microseconds=1)


def make_timeout_settings(*values: str | None) -> list[dict]:
    return [
        {"setting_key": audit.TIMEOUT_PARAMETER, "setting_value": value}
        for value in values
    ]


@pytest.fixture(scope="module")
def configured(spark):
    return make_table_from_tuples(
        spark,
        "account_objects",
        "object_type object_name settings deleted_on",
        ("ACCOUNT", "MAIN", make_timeout_settings("10"), None),
        ("USER", "ANN", make_timeout_settings("90", "060"), None),
        ("USER", "ANN", make_timeout_settings("1"), CUTOFF),
        (
            "USER",
            "BO",
            [None, *make_timeout_settings("0", "", " 5", "-5", "1234567890", None)],
            None,
        ),
        (
            "WAREHOUSE",
            "BI",
            make_timeout_settings("30")
            + [{"setting_key": "NETWORK_POLICY", "setting_value": None}],
            None,
        ),
        ("TABLE", "BO", make_timeout_settings("2"), None),
    )


def test_warehouse_flags_use_exact_string_match_and_are_never_null(spark):
    warehouses_df = make_table_from_tuples(
        spark,
        "account_objects",
        "object_id auto_suspend auto_resume resource_monitor",
        (1, None, None, None),
        (2, 0, "false", "null"),
        (3, 89, "FALSE", "NULL"),
        (4, 150, "true", "BUDGET"),
        object_type="WAREHOUSE",
    )
    expected = [
        (4, 150, 3, False, False, False),
        (3, 89, 1, False, False, False),
        (2, 0, 0, True, True, True),
        (1, None, None, False, True, False),
    ]
    assert_rows_equal(
        audit.warehouse_settings_audit(warehouses_df).drop(
            "warehouse_name", "warehouse_size"
        ),
        expected,
        True,
    )
    assert_rows_equal(
        audit.warehouse_suspend_settings(warehouses_df, min_seconds=150).select(
            "object_id"
        ),
        [(4,)],
    )


def test_dropped_users_are_listed_only_if_they_never_logged_in(spark):
    rows = [
        (1, CUTOFF - TICK, None),
        (2, CUTOFF, None),
        (3, CUTOFF - TICK, AS_OF),
        (4, None, AS_OF),
    ]
    users_df = make_table_from_tuples(
        spark,
        "account_objects",
        "object_id last_success_login deleted_on",
        *rows,
        object_type="USER",
    )
    assert_rows_equal(
        audit.inactive_users(users_df, AS_OF).select("object_id", "reason"),
        [(1, "idle"), (4, "never_logged_in")],
    )


def test_idle_checks_ignore_activity_at_cutoff_and_null_names(spark):
    object_rows = [
        (object_type, name)
        for object_type in ("ROLE", "WAREHOUSE")
        for name in ("A", "B", "C")
    ]
    objects_df = make_table_from_tuples(
        spark, "account_objects", "object_type object_name", *object_rows
    )
    activity_rows = [("A", CUTOFF), ("B", CUTOFF + TICK), ("c", AS_OF), (None, AS_OF)]
    queries_df = make_table_from_tuples(
        spark, "query_history", "role_name start_time", *activity_rows
    )
    usage_df = make_table_from_tuples(
        spark,
        "usage_history",
        "entity_name start_time",
        *activity_rows,
        service_type="WAREHOUSE_METERING",
    )
    assert_rows_equal(
        audit.idle_roles(objects_df, queries_df, AS_OF).select("role_name"),
        [("A",), ("C",)],
    )
    assert_rows_equal(
        audit.idle_warehouses(objects_df, usage_df, AS_OF).select("warehouse_name"),
        [("A",), ("C",)],
    )


def test_find_parameters_filters_by_pattern_level_and_object(configured):
    def find_values(*patterns: str, **filters: str) -> list:
        return [
            row.setting_value
            for row in audit.find_parameters(configured, patterns, **filters).collect()
        ]

    assert find_values("%NETWORK%", "NETWORK_POLIC_") == [None]
    assert find_values("%network%", "NETWORK") == []
    assert find_values("STATEMENT%", level="ACCOUNT") == ["10"]
    assert find_values("%", level="USER", object_name="ANN") == ["90", "060"]


def test_effective_timeout_is_min_of_user_and_warehouse_with_account_fallback(
    spark, configured
):
    query_rows = [
        ("ANN", "BI", 30_001),
        ("ANN", None, 60_000),
        ("BO", "ETL", 10_250),
        (None, None, None),
    ]
    queries_df = make_table_from_tuples(
        spark,
        "query_history",
        "user_name warehouse_name total_elapsed_time",
        *query_rows,
    )
    expected = [
        ("ANN", "BI", 30),
        ("ANN", None, 60),
        ("BO", "ETL", 10),
        (None, None, 10),
    ]
    assert_rows_equal(audit.effective_timeouts(queries_df, configured), expected)
    over_timeout_df = audit.queries_over_timeout(queries_df, configured)
    assert_rows_equal(
        over_timeout_df.select("user_name", "excess_ms"), [("ANN", 1), ("BO", 250)]
    )


def test_audit_rerun_overwrites_only_its_date_partition(spark, folder):
    queries_df = make_table(spark, "query_history", [])
    usage_df = make_table(spark, "usage_history", [])
    for name, as_of in [("OLD", at("2025-06-17")), ("FIXED", AS_OF), ("NEW", AS_OF)]:
        objects_df = make_table_from_tuples(
            spark,
            "account_objects",
            "object_type object_name stale",
            ("STREAM", name, True),
        )
        audit_account(objects_df, queries_df, usage_df, as_of, folder)
    findings_df = spark.read.parquet(folder).select(
        "as_of_date", "finding", "object_name"
    )
    assert_rows_equal(
        findings_df,
        [
            (date(2025, 6, 17), "stale_stream", "OLD"),
            (date(2025, 6, 18), "stale_stream", "NEW"),
        ],
    )

    with pytest.raises(
        MissingColumnsError, match="query_history lacks the columns: role_name"
    ):
        audit_account(objects_df, queries_df.drop("role_name"), usage_df, AS_OF, folder)
