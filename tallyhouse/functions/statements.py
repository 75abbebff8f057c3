"""Predicates and SQL text normalization for the query log."""

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_replace, translate, trim

# A full scan reads more than this fraction of its partitions, and a heavy spill writes more
# than this multiple of the bytes scanned.
FULL_SCAN_THRESHOLD = 0.95
HEAVY_SPILL_FACTOR = 2

# ``query_type`` prefixes of statements that modify data.
WRITE_QUERY_TYPES = ("COPY", "CREATE", "DELETE", "INSERT", "MERGE", "UPDATE")

# Regex replacements that normalize a statement, applied in order: string literals, integers,
# whitespace, and placeholder lists. In Java, \d, \w and \s match only ASCII.
_QUERY_NORMALIZATION_RULES = (
    (r"'[^']*+'", "?"),
    (r"\d(?<!\w\d)\d*+(?!\w)", "?"),
    (r"\s++", " "),
    (r"\?[?, ]*\?", "?"),
)


def is_full_scan(threshold: float = FULL_SCAN_THRESHOLD) -> Column:
    """Check whether the fraction of partitions scanned exceeds ``threshold``, using exact arithmetic.

    CREATE statements are excluded because they are expected to scan everything.
    """
    exceeds_threshold = col("partitions_scanned") > col(
        "partitions_total"
    ) * _decimal_literal(threshold)
    return exceeds_threshold & ~col("query_type").startswith("CREATE")


def is_heavy_spill(factor: float = HEAVY_SPILL_FACTOR) -> Column:
    """Check whether a query's spill to remote storage exceeds ``factor`` times its bytes scanned."""
    return col("bytes_spilled_to_remote_storage") > col(
        "bytes_scanned"
    ) * _decimal_literal(factor)


def is_write() -> Column:
    """Check whether a query loads or modifies data."""
    return col("query_type").rlike(f"^({'|'.join(WRITE_QUERY_TYPES)})")


def is_simple_select() -> Column:
    """Check whether a query is a SELECT with non-null text and no window functions."""
    return (col("query_type") == "SELECT") & ~col("query_text").rlike(
        r"(?i)\)\s*OVER\b"
    )


def query_shape(query_text: Column) -> Column:
    """Replace literals with ``?`` and normalize whitespace and case, so reruns of a query compare equal."""
    for pattern, replacement in _QUERY_NORMALIZATION_RULES:
        query_text = regexp_replace(query_text, pattern, replacement)
    return translate(trim(query_text), string.ascii_uppercase, string.ascii_lowercase)


def _decimal_literal(value: float) -> Column:
    """Return a decimal literal that can be multiplied by a count without rounding or overflow."""
    return lit(Decimal(str(value)))
