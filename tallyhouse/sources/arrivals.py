"""Split a growing table into numbered batches for incremental processing."""

import json
from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from tallyhouse.functions.times import timestamp
from tallyhouse.operators.changes import arrival_batch_index
from tallyhouse.sources import folders


class HistoryChangedError(ValueError):
    """Raised when a table gains backdated rows whose arrival times fall within already recorded batches."""


class IngestBatch(NamedTuple):
    """The ``rows`` that arrived after the previous batch, up to and including ``until``."""

    number: int
    until: datetime
    rows: DataFrame


def discover_batches(
    df: DataFrame, arrival_col: str, folder: str, cutoffs: Sequence[datetime] = ()
) -> list[IngestBatch]:
    """Return all batches of ``df``: those checkpointed in ``folder``, plus new ones for rows added since.

    New rows are split at ``cutoffs``. A batch's number and bounds never change, so callers can skip batches
    they have already processed. Rows with a null ``arrival_col`` are treated as the earliest.

    Old rows may expire from the table. If a day's row count grows within the checkpointed range, the new rows
    cannot be identified and ``HistoryChangedError`` is raised. Only daily aggregates are collected to the driver.
    """
    spark = df.sparkSession
    checkpoints = folders.list_numbered_paths(spark, folder)
    state = (
        json.loads(folders.read_marker(spark, checkpoints[max(checkpoints)]))
        if checkpoints
        else {"bounds": [], "days": {}}
    )
    bounds, daily_counts = list(map(datetime.fromisoformat, state["bounds"])), Counter(
        state["days"]
    )

    is_new = ~_arrived_by(arrival_col, bounds[-1]) if bounds else lit(True)
    arrival_date = coalesce(to_date(arrival_col).cast("string"), lit("no date"))
    grouped = df.groupBy(
        when(is_new, arrival_batch_index(arrival_col, cutoffs)), arrival_date
    )
    new_bounds = {}
    for index, date, count, max_ts in grouped.agg(
        F.count("*"), F.max(arrival_col).cast("string")
    ).collect():
        if index is not None:
            daily_counts[date] += count
            new_bounds[index] = max(
                new_bounds.get(index, datetime.min),
                datetime.fromisoformat(max_ts) if max_ts else datetime.min,
            )
        elif count > state["days"].get(date, 0):
            raise HistoryChangedError(
                f"rows with {arrival_col} on {date} came after {bounds[-1]}; rebuild in a new folder"
            )

    if new_bounds:
        bounds += sorted(new_bounds.values())
        new_state = {
            "bounds": [bound.isoformat() for bound in bounds],
            "days": daily_counts,
        }
        folders.write_marker(spark, f"{folder}/{len(bounds)}", json.dumps(new_state))

    def get_batch_rows(batch_id: int) -> DataFrame:
        remaining_df = (
            df.filter(col(arrival_col) > timestamp(bounds[batch_id - 1]))
            if batch_id
            else df
        )
        return remaining_df.filter(_arrived_by(arrival_col, bounds[batch_id]))

    return [
        IngestBatch(batch_id, until, get_batch_rows(batch_id))
        for batch_id, until in enumerate(bounds)
    ]


def _arrived_by(arrival_col: str, bound: datetime) -> Column:
    return col(arrival_col).isNull() | (col(arrival_col) <= timestamp(bound))
