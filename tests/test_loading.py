"""Test file staging, validation and loading. All records, valid and malformed, are synthetic."""

import gzip
import os
import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.jobs import loading
from tallyhouse.jobs.loading import StageLoadTable
from tallyhouse.operators import records
from tallyhouse.operators.records import FileFormat
from tallyhouse.sources.delimited import read_delimited
from tallyhouse.sources.schemas import DATE, NUMBER, TEXT, columns
from tallyhouse.sources.stage import stage_files
from tallyhouse.streaming.files import load_new_files
from tests.support import (
    Stopped,
    assert_rows_equal,
    get_executed_plan,
    settings,
    stopping_after,
)

PEOPLE_FILE_FORMAT = FileFormat(columns(name=TEXT, born=DATE, pay=NUMBER))
HEADER = "﻿NAME,BORN,PAY"


def make_lines_df(spark, files: dict[str, list[str]]):
    rows = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(["header", *files[name]], start=1)
    ]
    return create_literal_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


def write_staged_file(stage: str, name: str, *lines: str, age_seconds: int = 0) -> None:
    path = Path(stage, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in (HEADER, *lines)).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    os.utime(path, (time.time() - age_seconds,) * 2)


def collect_loaded_rows(table: StageLoadTable) -> list[tuple]:
    return sorted((row.file_name, row.name) for row in table.rows().collect())


@pytest.fixture
def stage(folder) -> str:
    return f"{folder}/the stage"


@pytest.fixture
def table(spark, folder) -> StageLoadTable:
    return StageLoadTable(spark, f"{folder}/people", PEOPLE_FILE_FORMAT)


def test_rejected_lines_report_first_validation_error(spark):
    expected_reasons = {
        "": "field_count",
        "a,,,": "field_count",
        '"a,b",2000-01-01,1': "field_count",
        "a,2023-02-29,x": "born",
        "a,2000-1-1,1": "born",
        "a,2000,1": "born",
        "a,0000-01-01,1": "born",
        "a,2000-01-01 ,1": "born",
        "a,Null,1": "born",
        "a,,1.5": "pay",
        "a,,+1": "pay",
        "a,,1e3": "pay",
        "a,,٣": "pay",
        "a,," + "0" * 39: "pay",
    }
    rejected_df = records.rejected_lines(
        make_lines_df(spark, {"f": ["a,2024-02-29,-" + "9" * 38, *expected_reasons]}),
        PEOPLE_FILE_FORMAT,
    )
    assert_rows_equal(
        rejected_df.select("line_text", "reason"), list(expected_reasons.items())
    )


def test_file_load_is_atomic_and_preserves_text_verbatim(spark):
    valid_lines = [' "007" ,1500-03-01,007', "NULL,null,", "NULL,null,"]
    lines_df = make_lines_df(
        spark, {"good": valid_lines, "bad": ["é,,", "x", ""], "bare": []}
    )
    accepted_df = records.accepted_records(lines_df, PEOPLE_FILE_FORMAT).select(
        "name", "born", "pay"
    )
    assert_rows_equal(
        accepted_df,
        [
            (' "007" ', date(1500, 3, 1), Decimal(7)),
            (None, None, None),
            (None, None, None),
        ],
    )
    assert_rows_equal(
        records.summarize_file_loads(lines_df, PEOPLE_FILE_FORMAT),
        [
            ("good", 52, 3, 0, None, "LOADED", 3),
            ("bad", 15, 3, 2, 3, "LOAD_FAILED", 0),
            ("bare", 7, 0, 0, None, "LOADED", 0),
        ],
    )


@pytest.mark.parametrize("lines_per_piece", [1, 3, 1000])
def test_staged_lines_round_trip_for_any_chunk_size(
    spark, folder, stage, lines_per_piece
):
    texts = ["", "\ufeffmarked", " a ", "", "🚚", "\x00", "x" * 70_000, ""]
    files = {
        "plain.csv.gz": texts,
        "_odd 50%+=:[*].csv.gz": texts[:2],
        "7-bare.csv.gz": [],
    }
    lines_df = make_lines_df(
        spark, files | {"bad.csv.gz": [*texts, "two,fields", "", "two,fields"]}
    )
    single_column_format = FileFormat(columns(line_text=TEXT), null_tokens=("NULL",))
    for _ in range(2):
        stage_files(lines_df, stage, "first", single_column_format, lines_per_piece)
    assert all(path.suffix == ".gz" for path in Path(stage).rglob("part-*"))

    table = StageLoadTable(spark, f"{folder}/lines", single_column_format)
    expected_df = records.summarize_file_loads(lines_df, single_column_format)
    assert table.load_files(stage) == 4
    assert_rows_equal(
        table.rows(), [(name, text) for name in files for text in files[name]]
    )
    assert_rows_equal(table.history().select(expected_df.columns), expected_df)


def test_lines_are_numbered_across_the_splits_of_a_large_file(spark, table, stage):
    write_staged_file(
        stage, "good.csv", *(f"{line_no},," for line_no in range(2, 3001))
    )
    write_staged_file(
        stage,
        "bad.csv",
        *("broken" if line_no in (2345, 2900) else ",," for line_no in range(2, 3001)),
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        table.load_files(stage)
    assert collect_loaded_rows(table) == sorted(
        ("good.csv", str(line_no)) for line_no in range(2, 3001)
    )
    assert_rows_equal(
        table.failed_files().select("rows_parsed", "errors_seen", "first_error_line"),
        [(2999, 2, 2345)],
    )


def test_load_does_not_shuffle_lines_or_records(
    no_broadcast, table, stage, monkeypatch
):
    write_table, plans = loading.write_table, {}

    def capture_plan_and_write(df, path):
        plans[path.removeprefix(table.folder)] = get_executed_plan(df)
        return write_table(df, path)

    write_staged_file(stage, "a.csv.gz", "Ann,,1")
    monkeypatch.setattr(loading, "write_table", capture_plan_and_write)
    table.load_files(stage)
    assert "Exchange" not in plans["/parsed"]
    assert "Exchange" not in plans["/rows/load=0"].partition("BroadcastQueryStage")[0]


def test_backlog_is_loaded_in_batches_of_whole_files(spark, table, stage):
    stage_files(
        make_lines_df(spark, dict.fromkeys("abc", ["Ann,,1", "Bo,,1"])),
        stage,
        "backlog",
        PEOPLE_FILE_FORMAT,
        lines_per_piece=1,
    )
    assert table.load_files(stage, max_files=1) == 1 and table.rows().count() == 2
    load_new_files(table, stage, max_files=1).awaitTermination()
    assert collect_loaded_rows(table) == [
        (file, name) for file in "abc" for name in ("Ann", "Bo")
    ]


def test_load_skips_loaded_files_and_retries_failed_files_once_fixed(
    table, stage, caplog
):
    write_staged_file(stage, "a.csv.gz", "Ann,,1", "Ann,,1", age_seconds=100)
    write_staged_file(stage, "b.csv.gz", "Bo,,1", "broken", age_seconds=100)
    assert table.load_files(stage) == 2
    assert "1 of 2 files failed" in caplog.text
    assert_rows_equal(
        table.failed_files().select("file_name", "first_error_line"), [("b.csv.gz", 3)]
    )
    assert table.load_files(stage) == 0

    write_staged_file(stage, "a.csv.gz", "Again,,1")
    write_staged_file(stage, "b.csv.gz", "Bo,,1")
    write_staged_file(stage, "west/a.csv.gz", "Cy,,1", age_seconds=500)
    assert table.load_files(stage) == 2
    assert collect_loaded_rows(table) == [
        ("a.csv.gz", "Ann"),
        ("a.csv.gz", "Ann"),
        ("b.csv.gz", "Bo"),
        ("west/a.csv.gz", "Cy"),
    ]
    assert table.failed_files().isEmpty()


def test_crash_before_writing_load_history_commits_no_rows(table, stage, monkeypatch):
    write_table = loading.write_table

    def fail_on_history_write(df, path):
        if "/history/" in path:
            raise Stopped
        return write_table(df, path)

    write_staged_file(stage, "a.csv.gz", "Ann,,1")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(loading, "write_table", fail_on_history_write)
        table.load_files(stage)
    assert collect_loaded_rows(table) == []
    table.load_files(stage)
    assert collect_loaded_rows(table) == [("a.csv.gz", "Ann")]


def test_stream_loads_each_file_exactly_once_across_restarts(table, stage):
    write_staged_file(stage, "a.csv.gz", "Ann,,1")
    write_staged_file(stage, "bad.csv.gz", "broken")
    with stopping_after(StageLoadTable, "load_lines"):
        load_new_files(table, stage).awaitTermination()
    load_new_files(table, stage).awaitTermination()

    write_staged_file(
        stage, "copied-with-its-old-date.csv.gz", "Bo,,1", age_seconds=90 * 86400
    )
    load_new_files(table, stage).awaitTermination()
    assert collect_loaded_rows(table) == [
        ("a.csv.gz", "Ann"),
        ("copied-with-its-old-date.csv.gz", "Bo"),
    ]
    assert_rows_equal(table.failed_files().select("file_name"), [("bad.csv.gz",)])


def test_staged_files_can_be_queried_in_place(spark, stage):
    write_staged_file(stage, "a.csv.gz", ' "Ann,2000-02-29,007', "NULL,null,")
    assert_rows_equal(
        read_delimited(spark, stage, PEOPLE_FILE_FORMAT),
        [(' "Ann', date(2000, 2, 29), Decimal(7)), (None, None, None)],
    )


@pytest.mark.parametrize(
    "line, reason",
    [
        ("Ann,2001-02-29,1", "born"),
        ("Ann,2024,1", "born"),
        ("Ann,2024-01-02 junk,1", "born"),
        ("Ann,,1.5", "pay"),
        ("Ann,,1e3", "pay"),
        ("Ann,", "field_count"),
        ("Ann,,1,", "field_count"),
        ("", "field_count"),
    ],
)
def test_malformed_line_fails_direct_read_regardless_of_selected_columns(
    spark, stage, line, reason
):
    write_staged_file(stage, "a.csv", line)
    df = read_delimited(spark, stage, PEOPLE_FILE_FORMAT)
    for action in (
        df.collect,
        df.select("name").collect,
        df.filter("name = 'Bo'").count,
    ):
        with pytest.raises(
            Exception, match=f"a.csv is malformed: {reason} does not fit"
        ):
            action()


def test_blank_header_does_not_drop_first_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\nAnn,,1\nBo,,2\n")
    assert_rows_equal(
        read_delimited(spark, str(tmp_path), PEOPLE_FILE_FORMAT).select("name"),
        [("Ann",), ("Bo",)],
    )
