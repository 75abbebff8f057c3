"""Daily credit forecasts per service, using a linear trend with multiplicative weekday seasonality."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tallyhouse.functions.amounts import CREDIT_TOTAL
from tallyhouse.functions.times import timestamp
from tallyhouse.operators.credits import daily_credits
from tallyhouse.operators.objects import filter_billable_usage

# Half-life of the exponential decay applied to training weights.
HALF_LIFE_DAYS = 28
# Regularizes the slope: histories much shorter than this get a nearly flat trend.
SLOPE_PRIOR_DAYS = 7
# Prior weight, in days, that shrinks each weekday factor toward 1 so a single outlier cannot determine it.
WEEKDAY_PRIOR_DAYS = 0.5


def forecast_service_credits(
    usage: DataFrame, trained_through: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily credits per service for the days after ``trained_through``.

    The trend is an exponentially weighted least-squares fit. Each weekday factor is the ratio of that
    weekday's credits to the trend. Both use daily totals, so each service's window partition has one
    row per calendar day. Days after ``trained_through`` are excluded from the fit.
    """
    day_offset = datediff("usage_date", lit(trained_through)).cast("double")
    daily = _fill_missing_days(
        usage, trained_through, trained_through + timedelta(days=horizon_days)
    ).withColumns(
        {
            "x": day_offset,
            "y": col("actual_credits").cast("double"),
            "weight": when(day_offset <= 0, 2 ** (day_offset / HALF_LIFE_DAYS)),
        }
    )
    x = col("x")
    y = col("y")
    weight = col("weight")
    trend = col("trend")
    service_window = Window.partitionBy("service_type")
    weekday_window = Window.partitionBy("service_type", weekday("usage_date"))

    def mean(value: Column, window: WindowSpec = service_window) -> Column:
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    slope = (mean(x * y) - mean(x) * mean(y)) / (
        mean(x * x) - mean(x) ** 2 + SLOPE_PRIOR_DAYS**2
    )
    daily = daily.withColumn(
        "trend", greatest(mean(y) + slope * (x - mean(x)), lit(0.0))
    )

    weight_sum = F.sum(weight).over(weekday_window)
    ratio = try_divide(mean(y, weekday_window), mean(trend, weekday_window))
    factor = coalesce(
        (weight_sum * ratio + WEEKDAY_PRIOR_DAYS) / (weight_sum + WEEKDAY_PRIOR_DAYS),
        lit(1.0),
    )
    forecast = daily.withColumn("forecast_credits", trend * factor).filter(x > 0)
    return forecast.select(
        "service_type", "usage_date", "actual_credits", "forecast_credits"
    )


def _fill_missing_days(
    usage: DataFrame, trained_through: date, end_date: date
) -> DataFrame:
    """Return daily credits from each service's first day through ``end_date``, filling gaps with 0.

    Services that start after ``trained_through`` have no training data and are excluded.
    """
    end_time = timestamp(datetime.combine(end_date + timedelta(days=1), time()))
    daily = daily_credits(
        filter_billable_usage(usage).filter(col("start_time") < end_time)
    )
    service_window = Window.partitionBy("service_type").orderBy("usage_date")
    fill_until = coalesce(
        date_sub(lead("usage_date").over(service_window), 1), lit(end_date)
    )
    credits = coalesce(when(col("day") == col("usage_date"), col("credits")), lit(0))
    return (
        daily.withColumns(
            {"until": fill_until, "since": F.min("usage_date").over(service_window)}
        )
        .filter(col("since") <= lit(trained_through))
        .withColumn("day", explode(sequence("usage_date", "until")))
        .select(
            "service_type",
            col("day").alias("usage_date"),
            credits.cast(CREDIT_TOTAL).alias("actual_credits"),
        )
    )
