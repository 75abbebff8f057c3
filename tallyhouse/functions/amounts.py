"""Exact decimal aggregates for monetary amounts and credits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
CREDIT_TOTAL = "decimal(28,6)"


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as ``MONEY_TOTAL``, so decimal precision stays fixed across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_credits(amount: Column | str) -> Column:
    """Sum credits as ``CREDIT_TOTAL``, so decimal precision stays fixed across repeated aggregations."""
    return F.sum(amount).cast(CREDIT_TOTAL)


def mean_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents (half away from zero), or null if ``count`` is 0.

    Uses integer cents. Rounding the result of ``avg`` would cause double rounding, because ``avg``
    already rounds to six decimal places.
    """
    cents = call_function("div", F.abs(total) * 200 + count, nullif(count, lit(0)) * 2)
    return (when(total < 0, -cents).otherwise(cents).cast("decimal(20,0)") / 100).cast(
        MONEY
    )
