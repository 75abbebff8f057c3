import pytest

from tallyhouse import cli
from tallyhouse.jobs.loading import get_employee_table
from tallyhouse.operators.sales import OrderSelection
from tallyhouse.plans import registry, sales
from tallyhouse.streaming.registry import create_stream_job
from tests.support import assert_rows_equal, at, make_table_from_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in registry.get_queries_by_name())


def test_run_applies_filters_and_saves_without_overwriting(spark, sample_dir, folder):
    command = [
        "run",
        "daily_revenue",
        "--data-dir",
        sample_dir,
        "--save",
        f"{folder}/daily",
    ]
    cli.main(
        [
            *command,
            "--as-of",
            "2025-06-01T01:00+02:00",
            "--period",
            "7d",
            "--country",
            "Ostrevia",
        ]
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)
    selection = OrderSelection(at("2025-05-31 23:00"), "7d", country="Ostrevia")
    assert_rows_equal(
        spark.read.parquet(f"{folder}/daily"),
        sales.daily_revenue(spark, sample_dir, selection),
    )


def test_city_overrides_default_location_but_does_not_filter_location_options(
    spark, sample_dir
):
    selection = cli.build_query_kwargs(
        sales.recent_orders, {"city": "Elsewhere", "country": None}
    )["selection"]
    assert (selection.city, selection.country) == ("Elsewhere", None)
    assert_rows_equal(
        sales.location_options(spark, sample_dir, selection),
        sales.location_options(spark, sample_dir),
    )


@pytest.mark.parametrize(
    "name, options",
    [
        ("top_full_scans", "--top 3 --threshold 0.99"),
        ("spill_heavy_queries", "--factor 5"),
        ("warehouse_suspend_settings", "--min-seconds 600"),
        ("find_parameters", "--patterns %NETWORK%"),
        ("long_running_tasks", "--days 1"),
    ],
)
def test_run_passes_threshold_options_to_query(
    spark, sample_dir, folder, name, options
):
    cli.main(
        [
            "run",
            name,
            "--data-dir",
            sample_dir,
            "--save",
            f"{folder}/rows",
            *options.split(),
        ]
    )
    assert (
        0
        < spark.read.parquet(f"{folder}/rows").count()
        < registry.get_queries_by_name()[name](spark, sample_dir).count()
    )


def test_run_rejects_unsupported_query_options(sample_dir):
    with pytest.raises(SystemExit, match="stale_streams does not take --as-of, --role"):
        cli.main(
            [
                "run",
                "stale_streams",
                "--data-dir",
                sample_dir,
                "--as-of",
                "now",
                "--role",
                "CLERK",
            ]
        )


def test_follow_resumes_after_backfill(spark, empty_dir, folder):
    dir_args = ["--data-dir", empty_dir, "--output-dir", folder]
    cli.main(["run", "stream_query_alerts", *dir_args])
    spill_df = make_table_from_tuples(
        spark,
        "query_history",
        "query_id bytes_scanned bytes_spilled_to_remote_storage",
        ("q", 1, 3),
    )
    spill_df.write.parquet(f"{folder}/landing/query_history/today")
    cli.main(["follow", "query_alerts", *dir_args])
    alerts_df = create_stream_job("query_alerts", spark, empty_dir, folder).result()
    assert_rows_equal(alerts_df.select("query_id", "alert"), [("q", "heavy_spill")])


def test_follow_stage_loads_pending_files(spark, tmp_path):
    (tmp_path / "stage").mkdir()
    # Synthetic record with a first name and 20 empty fields.
    (tmp_path / "stage" / "hires.csv").write_text("header\nAnn" + "," * 20)
    cli.main(["follow-stage", "--output-dir", str(tmp_path)])
    assert_rows_equal(
        get_employee_table(spark, str(tmp_path))
        .rows()
        .select("file_name", "first_name"),
        [("hires.csv", "Ann")],
    )
