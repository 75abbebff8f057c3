"""Credit usage anomaly detection for warehouses, tables, views, pipes and failover groups.

An entity's baseline is the median of its previous active days on a log scale, so a doubling
counts the same for a small pipe as for a large warehouse. Its spread is estimated from the
same days and shrunk toward the service's average spread when history is short.
Windows run over daily totals, so each partition has at most one row per calendar day.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    inline,
    lead,
    lit,
    ln,
    percentile,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from tallyhouse.frames import union_all
from tallyhouse.operators.credits import daily_credits
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import filter_billable_usage
from tallyhouse.sources.parquet import materialize

# Maximum and minimum number of active days in a baseline.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 4
# Weight of the service-level prior on the spread, in days of entity history.
PRIOR_DAYS = 7
# A level shift must persist for most of this many active days.
SUSTAINED_CHANGE_DAYS = 7
# Minimum number of a service's entities above baseline to report a surge.
MIN_SURGING_ENTITIES = 3

# Z-score thresholds for spikes and for sustained or service-wide changes.
SPIKE_SCORE_THRESHOLD = 3.0
CHANGE_SCORE_THRESHOLD = 4.0
# Minimum effect size: smaller ratios are not worth investigating, even if statistically significant.
MIN_FACTOR = 2.0
# Floor on the spread, so even an entity with constant usage may vary by about 10%.
MIN_SPREAD = 0.1

# For a normal distribution: the interquartile range in standard deviations, and the variance
# of the sample median relative to that of the sample mean.
_IQR_TO_STDDEV_RATIO = 1.349
_MEDIAN_VARIANCE_FACTOR = 1.571


def detect_credit_anomalies(
    usage: DataFrame,
    spike_score: float = SPIKE_SCORE_THRESHOLD,
    change_score: float = CHANGE_SCORE_THRESHOLD,
) -> DataFrame:
    """Return one row per anomaly, with the observed daily ``credits``, ``expected_credits`` and a ``score``.

    The anomaly ``kind`` is one of:

    - ``spike``: a single high-cost day for one entity;
    - ``step_up`` or ``step_down``: the first day of an entity's level shift;
    - ``stopped``: the first day without usage after a regularly active entity stops;
    - ``costly_start``: a day on which a new entity with no baseline far exceeds its service's typical usage;
    - ``surge``: a day on which several of a service's entities are above baseline. It has no entity name.

    A service's usage without an entity name is treated as one additional entity.
    """
    daily = _with_spread(_with_baseline(usage))
    has_baseline = col("known_days") >= MIN_BASELINE_DAYS
    return union_all(
        [
            _detect_entity_anomalies(
                daily.filter(has_baseline), spike_score, change_score
            ),
            _detect_costly_new_entities(daily.filter(~has_baseline), spike_score),
            _detect_surges(daily.filter(has_baseline), change_score),
        ]
    )


def _entity_window() -> WindowSpec:
    return Window.partitionBy("service_type", "entity_name").orderBy("usage_date")


def _with_baseline(usage: DataFrame) -> DataFrame:
    """Return each entity's active days with log credits as ``level``, plus rolling window statistics."""
    daily = daily_credits(filter_billable_usage(usage), "entity_name").filter(
        col("credits") > 0
    )
    daily = daily.withColumn("level", ln("credits"))
    baseline_window = _entity_window().rowsBetween(-BASELINE_DAYS, -1)
    trailing_window = _entity_window().rowsBetween(-SUSTAINED_CHANGE_DAYS, -1)
    forward_window = _entity_window().rowsBetween(0, SUSTAINED_CHANGE_DAYS - 1)
    known_days = count("*").over(baseline_window)
    return daily.withColumns(
        {
            "known_days": known_days,
            "quartiles": percentile("level", [0.25, 0.5, 0.75]).over(baseline_window),
            "ahead": when(
                count("*").over(forward_window) == SUSTAINED_CHANGE_DAYS,
                percentile("level", 0.5).over(forward_window),
            ),
            "jump": avg("level").over(forward_window)
            - avg("level").over(trailing_window),
            "pace": try_divide(
                known_days,
                datediff("usage_date", F.min("usage_date").over(baseline_window)),
            ),
            "is_last": lead("usage_date").over(_entity_window()).isNull(),
        }
    )


def _with_spread(daily: DataFrame) -> DataFrame:
    """Add the baseline level (``normal``), its ``spread``, and the service's peer statistics and date range."""
    quartiles = col("quartiles")
    known_days = col("known_days")
    entity_spread = col("own_spread")
    daily = daily.withColumns(
        {
            "normal": quartiles[1],
            "own_spread": (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO,
        }
    )
    daily = materialize(daily.drop("quartiles"), "credit-baselines")
    baselined_level = when(known_days >= MIN_BASELINE_DAYS, col("level"))
    service_stats = daily.groupBy("service_type").agg(
        avg(when(known_days >= PRIOR_DAYS, entity_spread)).alias("service_spread"),
        avg(baselined_level).alias("peer_level"),
        stddev(baselined_level).alias("peer_spread"),
        F.min("usage_date").alias("log_start"),
        F.max("usage_date").alias("log_end"),
    )
    pooled_variance = (
        known_days * entity_spread**2
        + PRIOR_DAYS * coalesce("service_spread", entity_spread) ** 2
    ) / (known_days + PRIOR_DAYS)
    joined = skew_safe_join(
        daily, materialize(service_stats, "service-spreads"), ["service_type"]
    )
    return joined.withColumn("spread", greatest(sqrt(pooled_variance), lit(MIN_SPREAD)))


def _z_score(observed_col: str, variance_factor: float = 1) -> Column:
    """Return the z-score against the baseline for a level with ``variance_factor`` times the daily variance."""
    std_error = col("spread") * sqrt(
        variance_factor + try_divide(lit(_MEDIAN_VARIANCE_FACTOR), "known_days")
    )
    return (col(observed_col) - col("normal")) / std_error


def _deviates_by_min_factor(observed_col: str) -> Column:
    return F.abs(col(observed_col) - col("normal")) >= log(MIN_FACTOR)


def _detect_entity_anomalies(
    daily: DataFrame, spike_score: float, change_score: float
) -> DataFrame:
    usage_date = col("usage_date")
    spike_z = when(_deviates_by_min_factor("level"), _z_score("level"))
    step_z = when(
        _deviates_by_min_factor("ahead"),
        _z_score("ahead", _MEDIAN_VARIANCE_FACTOR / SUSTAINED_CHANGE_DAYS),
    )

    def is_change_point(direction: int) -> Column:
        """Flag the day with the largest jump, since all days near a level shift score as a step."""
        jump = when(direction * step_z >= change_score, direction * col("jump"))
        return jump == F.max(jump).over(
            _entity_window().rowsBetween(-BASELINE_DAYS // 2, SUSTAINED_CHANGE_DAYS)
        )

    # Expected number of active days since the entity was last seen, at its historical activity rate.
    missed_days = when(col("is_last"), datediff("log_end", usage_date) * col("pace"))
    is_spike = (spike_z >= spike_score) & coalesce(step_z <= 0, lit(True))
    is_stopped = (col("known_days") >= SUSTAINED_CHANGE_DAYS) & (
        sqrt(missed_days) >= change_score
    )
    findings = array(
        when(is_spike, _finding_struct("spike", usage_date, col("credits"), spike_z)),
        when(
            col("starts_higher"),
            _finding_struct("step_up", usage_date, exp("ahead"), step_z),
        ),
        when(
            col("starts_lower"),
            _finding_struct("step_down", usage_date, exp("ahead"), -step_z),
        ),
        when(
            is_stopped,
            _finding_struct(
                "stopped", date_add(usage_date, 1), lit(0), sqrt(missed_days)
            ),
        ),
    )
    flagged = daily.withColumns(
        {"starts_higher": is_change_point(1), "starts_lower": is_change_point(-1)}
    )
    return flagged.select(
        "service_type", "entity_name", inline(array_compact(findings))
    )


def _detect_costly_new_entities(initial_days: DataFrame, min_score: float) -> DataFrame:
    """Score new entities against their peers, skipping the start of the log, where every entity looks new."""
    score = (col("level") - col("normal")) / greatest("peer_spread", lit(MIN_SPREAD))
    is_new = datediff("usage_date", "log_start") >= SUSTAINED_CHANGE_DAYS
    is_costly = is_new & _deviates_by_min_factor("level") & (score >= min_score)
    costly_days = initial_days.withColumn("normal", col("peer_level")).filter(is_costly)
    finding = _finding_struct("costly_start", col("usage_date"), col("credits"), score)
    return costly_days.select("service_type", "entity_name", inline(array(finding)))


def _finding_struct(
    kind: str, usage_date: Column, credits: Column, score: Column
) -> Column:
    return struct(
        usage_date.alias("usage_date"),
        lit(kind).alias("kind"),
        credits.cast("double").alias("credits"),
        exp("normal").alias("expected_credits"),
        score.alias("score"),
    )


def _detect_surges(daily: DataFrame, min_score: float) -> DataFrame:
    """Combine z-scores by service and day to detect increases too small to flag for any single entity."""
    log_ratio = col("level") - col("normal")
    is_service_wide = (avg(log_ratio) >= log(MIN_FACTOR)) & (
        count_if(log_ratio >= log(MIN_FACTOR)) >= MIN_SURGING_ENTITIES
    )
    return (
        daily.groupBy("service_type", "usage_date")
        .agg(
            when(is_service_wide, "surge").alias("kind"),
            F.sum("credits").cast("double").alias("credits"),
            F.sum(exp("normal")).alias("expected_credits"),
            (F.sum(_z_score("level")) / sqrt(count("*"))).alias("score"),
        )
        .filter(col("kind").isNotNull() & (col("score") >= min_score))
    )
