import re

from pyspark.sql.functions import col

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import line_dedup
from tests.llm import plain
from tests.support import assert_rows_equal, get_executed_plan


def pages(spark, rows):
    return plain.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, text string")
    )


def test_boilerplate_threshold_applies_per_host(spark):
    above_threshold = [
        (doc_id, "small", "menu\nmenu" if doc_id < 3 else None) for doc_id in range(5)
    ]
    at_threshold = [
        (doc_id, "large", "menu" if doc_id < 3 else "") for doc_id in range(6)
    ]
    below_min_count = [(doc_id, "tiny", "menu") for doc_id in range(2)]
    boilerplate_df = line_dedup.find_boilerplate_lines(
        pages(spark, above_threshold + at_threshold + below_min_count), max_ratio=0.5
    )
    assert_rows_equal(boilerplate_df.drop("line_hash"), [("small", 3, 0.6)])


def test_removes_only_boilerplate_from_edge_case_rows(spark, no_broadcast):
    unique_lines = [f"line {i}" for i in range(50_000)]
    cases = [
        ((1, None, "menu\n\n one \n menu\r\nMenu"), "\n one \nMenu", 5, [0, 3]),
        ((1, None, "two\n\nmenu\n"), "two\n\n", 4, [2]),
        ((None, None, "menu"), "", 1, [0]),
        ((None, None, "menu"), "", 1, [0]),
        ((2, None, None), None, 0, []),
        ((3, None, ""), "", 1, []),
        ((4, "", "menu"), "menu", 1, []),
        (
            (5, None, "\nmenu\n".join(unique_lines)),
            "\n".join(unique_lines),
            99_999,
            list(range(1, 99_999, 2)),
        ),
    ]
    pages_df = pages(spark, [row for row, *_ in cases])
    cleaned_df = line_dedup.remove_boilerplate(pages_df)
    assert_rows_equal(cleaned_df, [(row[0], *expected) for row, *expected in cases])
    assert not re.search("Python|Arrow|Window", get_executed_plan(cleaned_df))
    assert_rows_equal(
        line_dedup.drop_boilerplate_lines(pages_df),
        pages(spark, [(*row[:2], text) for row, text, *_ in cases]),
    )


def test_supports_hosts_parsed_from_urls(spark):
    urls = [
        "https://WWW.Example.org/a",
        "http://user@example.org:80?x",
        "//example.org",
        "//example.net",
        "no url",
    ]
    pages_df = pages(
        spark, [(doc_id, url, f"menu\n{doc_id}") for doc_id, url in enumerate(urls)]
    )
    cleaned_df = line_dedup.remove_boilerplate(
        pages_df, host=line_dedup.url_host(col("source"))
    )
    assert_rows_equal(
        cleaned_df.select("text"), [("0",), ("1",), ("2",), ("menu\n3",), ("menu\n4",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(line_dedup.remove_boilerplate(pages(spark, [])), [])
