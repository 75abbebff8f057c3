import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.frames import create_literal_df
from tallyhouse.functions import times
from tallyhouse.functions.amounts import mean_money
from tallyhouse.functions.bitmaps import count_ids, id_bitmap, id_bucket
from tallyhouse.functions.statements import is_full_scan, is_heavy_spill, query_shape
from tests.support import assert_rows_equal, at

MAX_LONG = 2**63 - 1
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def assert_column(spark, schema: str, column, cases: dict) -> None:
    """Check ``column`` against ``cases``, which maps each input row to its expected value."""
    assert_rows_equal(
        create_literal_df(spark, cases, schema).select(column),
        [(value,) for value in cases.values()],
        True,
    )


@pytest.mark.parametrize(
    "moment, months, expected",
    [
        ("2025-06-18 12:00", 1, "2025-05-18 12:00"),
        ("2025-03-31 08:15", 1, "2025-02-28 08:15"),
        ("2025-01-15", 1, "2024-12-15"),
        ("2024-02-29", 12, "2023-02-28"),
    ],
)
def test_subtract_months_preserves_time_of_day(moment, months, expected):
    assert times.subtract_months(at(moment), months) == at(expected)


def test_ceil_to_day_rounds_up_unless_exactly_midnight():
    assert times.ceil_to_day(at("2025-05-18")) == at("2025-05-18")
    assert times.ceil_to_day(at("2025-05-18 00:00:00.000001")) == at("2025-05-19")


def test_timestamp_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp(at("2025-06-18 12:00+02:00"))


def test_count_second_boundaries_counts_crossings_not_elapsed_time(spark):
    cases = {
        (at("2025-01-01 00:00:00.9"), at("2025-01-01 00:00:01.1")): 1,
        (at("2025-01-01 00:00:01.1"), at("2025-01-01 00:00:00.9")): -1,
        (at("2025-01-01 00:00:00.1"), at("2025-01-01 00:00:00.9")): 0,
        (at("1969-12-31 23:59:59.5"), at("1970-01-01 00:00:00.5")): 1,
        (at("2025-03-09 01:30"), at("2025-03-09 03:30")): 7200,
        (at("2025-01-01"), None): None,
    }
    boundary_count = times.count_second_boundaries(col("start"), col("end"))
    assert_column(
        spark, "start timestamp_ntz, end timestamp_ntz", boundary_count, cases
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**9)), min_size=20
    )
)
@example([(1, 2), (-1, 2), (3, 2), (0, 5), (4_999_999, 10_000_000)])
def test_mean_money_rounds_half_up_to_nearest_cent(spark, cents_and_counts):
    pairs = [(Decimal(cents).scaleb(-2), count) for cents, count in cents_and_counts]
    cases = {
        (total, count): (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in pairs
    }
    mean = mean_money(col("total"), col("count"))
    assert_column(
        spark, "total decimal(28,2), count bigint", mean, cases | {(None, 0): None}
    )


@few_examples
@given(
    st.lists(
        st.none() | st.integers(-200, 200) | st.integers(-MAX_LONG - 1, MAX_LONG),
        min_size=50,
    )
)
@example([])
@example([None, -MAX_LONG - 1, MAX_LONG, *range(-65, 130)])
def test_bitmaps_count_distinct_ids_exactly(spark, ids):
    df = create_literal_df(spark, [(value,) for value in ids], "id bigint")
    bitmaps_df = df.groupBy(id_bucket(col("id"))).agg(id_bitmap(col("id")).alias("ids"))
    assert_rows_equal(bitmaps_df.agg(count_ids("ids")), [(len(set(ids) - {None}),)])


def test_full_scan_requires_scan_ratio_strictly_above_threshold(spark):
    cases = {
        (19, 20, "SELECT"): False,
        (20, 21, "SELECT"): True,
        (95 * 10**16 + 1, 10**18, "SELECT"): True,
        (MAX_LONG, MAX_LONG, "SELECT"): True,
        (1, 0, "SELECT"): True,
        (20, 20, "CREATE_TABLE_AS_SELECT"): False,
        (20, 20, "create_view"): True,
        (20, 20, None): None,
        (20, None, "SELECT"): None,
    }
    assert_column(
        spark,
        "partitions_scanned bigint, partitions_total bigint, query_type string",
        is_full_scan(),
        cases,
    )


def test_heavy_spill_is_strictly_above_twice_the_bytes_scanned(spark):
    cases = {
        (20, 10): False,
        (21, 10): True,
        (1, 0): True,
        (MAX_LONG, MAX_LONG): False,
        (5, None): None,
    }
    assert_column(
        spark,
        "bytes_spilled_to_remote_storage bigint, bytes_scanned bigint",
        is_heavy_spill(),
        cases,
    )


def test_query_shape_normalizes_literals_whitespace_and_case(spark):
    cases = {
        (" SELECT *\n\tFROM T1 WHERE a = 12 ",): "select * from t1 where a = ?",
        ("x IN (1, 2,'a' , 3)",): "x in (?)",
        ("name = 'cook''s 7'",): "name = ?",
        ("1.5 + _2 + 3e",): "?.? + _2 + 3e",
        ("CAFÉ 'open",): "cafÉ 'open",
        ("IN (" + "1, " * 50_000 + "2)",): "in (?)",
        (None,): None,
    }
    assert_column(spark, "text string", query_shape(col("text")), cases)


@few_examples
@given(st.lists(st.text("'?, \t\n\x0b _aZÉ09٣.", min_size=5), min_size=40))
def test_query_shape_matches_reference_implementation(spark, texts):
    def normalize_query(text: str) -> str:
        text = re.sub("'.*?'", "?", text, flags=re.DOTALL)
        text = re.sub(
            r"\w+",
            lambda match: "?" if match[0].isdigit() else match[0].lower(),
            text,
            flags=re.ASCII,
        )
        text = " ".join(re.findall(r"\S+", text, flags=re.ASCII))
        return re.sub(r"\?([, ]*\?)+", "?", text)

    assert_column(
        spark,
        "text string",
        query_shape(col("text")),
        {(text,): normalize_query(text) for text in texts},
    )
