"""The command line: list the named queries, run one, refresh a replica, or keep a streaming job going."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import datetime, timezone

from tallyhouse.jobs.group_replication import replicate_group
from tallyhouse.jobs.loading import get_employee_table
from tallyhouse.operators.sales import PERIODS, LOCATION_COLUMNS, OrderSelection
from tallyhouse.plans import registry
from tallyhouse.session import build_session
from tallyhouse.sources.account import Account
from tallyhouse.sources.folders import temporary_scratch
from tallyhouse.streaming.files import load_new_files
from tallyhouse.streaming.registry import STREAM_JOBS, create_stream_job

# Options of the ``run`` command that are not forwarded to the query.
_RUN_OPTIONS = ("command", "query", "data_dir", "save")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The cluster and Spark configuration come from ``spark-submit``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def build_query_kwargs(query: registry.Query, query_options: dict) -> dict:
    """Convert CLI options to keyword arguments, exiting with an error if ``query`` does not accept one."""
    parameters = inspect.signature(query).parameters
    kwargs = {name: value for name, value in query_options.items() if value is not None}
    if "selection" in parameters:
        overrides = {
            field.name: kwargs.pop(field.name)
            for field in fields(OrderSelection)
            if field.name in kwargs
        }
        default = parameters["selection"].default
        kwargs["selection"] = replace(
            (
                default.everywhere()
                if overrides.keys() & set(LOCATION_COLUMNS)
                else default
            ),
            **overrides,
        )
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        flags = ", ".join(f"--{name.replace('_', '-')}" for name in unsupported)
        raise SystemExit(f"{query.__name__} does not take {flags}")
    return kwargs


def utc_time(text: str) -> datetime:
    """An ISO 8601 time, or ``now``, as UTC without a zone. A time without an offset is taken to be UTC."""
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _list(_: argparse.Namespace) -> None:
    for topic in registry.TOPICS:
        print(registry.get_description(topic))
        for name, query in registry.get_topic_queries(topic).items():
            print(f"  {name}: {registry.get_description(query)}")


def _run(options: argparse.Namespace) -> None:
    query = registry.get_queries_by_name()[options.query]
    query_options = {
        name: value for name, value in vars(options).items() if name not in _RUN_OPTIONS
    }
    kwargs = build_query_kwargs(query, query_options)
    spark = build_session()
    with temporary_scratch(spark):
        result_df = query(spark, options.data_dir, **kwargs)
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show(truncate=False)


def _replicate(options: argparse.Namespace) -> None:
    spark = build_session()
    report_df = replicate_group(
        options.group, Account(spark, options.source), Account(spark, options.target)
    )
    report_df.orderBy(report_df["dangling_count"].desc(), "object_id").show(
        truncate=False
    )


def _follow(options: argparse.Namespace) -> None:
    job = create_stream_job(
        options.job, build_session(), options.data_dir, options.output_dir
    )
    job.start(
        f"{options.output_dir}/landing", options.every, options.max_files
    ).awaitTermination()


def _follow_stage(options: argparse.Namespace) -> None:
    table = get_employee_table(build_session(), options.output_dir)
    load_new_files(
        table, f"{options.output_dir}/stage", options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="show every query with its purpose"
    ).set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run one query, and show its first rows or save all of them"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "query", choices=registry.get_queries_by_name(), metavar="QUERY"
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds each <table>.parquet"
    )
    run_parser.add_argument(
        "--output-dir",
        help="where a job keeps what it stores; give the same one to resume or rerun",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet; PATH must not exist yet",
    )
    run_parser.add_argument(
        "--as-of",
        type=utc_time,
        help="the time that look-backs count from: ISO 8601, or 'now'",
    )
    run_parser.add_argument(
        "--period", choices=PERIODS, help="the period of a sales report"
    )
    run_parser.add_argument("--city", help="the city of a sales report")
    run_parser.add_argument("--country", help="the country of a sales report")
    run_parser.add_argument("--role", help="the role that reads governed data")
    run_parser.add_argument(
        "--roles", nargs="+", help="the roles whose views of governed data are compared"
    )
    run_parser.add_argument("--top", type=int, help="how many rows a top list has")
    run_parser.add_argument(
        "--days",
        type=int,
        help="how many days a report on scans, spills or tasks looks back",
    )
    run_parser.add_argument(
        "--factor",
        type=float,
        help="how many times the bytes it read a query must spill",
    )
    run_parser.add_argument(
        "--threshold",
        type=float,
        help="the share of its partitions that a full scan exceeds",
    )
    run_parser.add_argument(
        "--min-seconds", type=int, help="the shortest suspend delay to list"
    )
    run_parser.add_argument(
        "--patterns", nargs="+", help="LIKE patterns for the names of parameters"
    )
    run_parser.add_argument("--members", nargs="+", help="the tables of a share")

    replicate_parser = subparsers.add_parser(
        "replicate", help="refresh a failover group from one site to another"
    )
    replicate_parser.set_defaults(command=_replicate)
    replicate_parser.add_argument(
        "group",
        help="the name of a failover group that the source defines or has received",
    )
    replicate_parser.add_argument(
        "--source", required=True, help="the folder of the site to copy from"
    )
    replicate_parser.add_argument(
        "--target", required=True, help="the folder of the site to refresh"
    )

    streaming_parser = argparse.ArgumentParser(add_help=False)
    streaming_parser.add_argument(
        "--output-dir",
        required=True,
        help="holds the job's input files, checkpoint and result",
    )
    streaming_parser.add_argument(
        "--every",
        help="a trigger interval such as '15 minutes'; without it, stop when caught up",
    )

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[streaming_parser],
        help="process the files in OUTPUT_DIR/landing/<table>",
    )
    follow_parser.set_defaults(command=_follow)
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the static tables"
    )
    follow_parser.add_argument(
        "--max-files",
        type=int,
        help="the most files of each table to take in one batch",
    )

    stage_parser = subparsers.add_parser(
        "follow-stage",
        parents=[streaming_parser],
        help="load the employee files in OUTPUT_DIR/stage",
    )
    stage_parser.set_defaults(command=_follow_stage)
    return parser
