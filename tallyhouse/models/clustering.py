"""Clustering key recommendations based on the filter predicates of scan-heavy queries.

Tables and filter columns are extracted with regular expressions rather than a SQL parser. A
column is attributed to a table only when unambiguous: through an alias, or because the
statement reads a single table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    inline,
    lead,
    lit,
    percentile_approx,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    stack,
    struct,
    substring_index,
    try_divide,
    upper,
    when,
    zip_with,
)

from tallyhouse.operators.objects import (
    AUTO_CLUSTERING,
    WAREHOUSE_METERING,
    filter_service_usage,
    filter_undeleted,
)

# Assumed fraction of a well-clustered table scanned for each predicate type.
EQUALITY_SELECTIVITY = 0.02
RANGE_SELECTIVITY = 0.25
JOIN_SELECTIVITY = 0.5

_LITERAL_PATTERN = r"'[^']*+'|\b[0-9]++(?:\.[0-9]++)?\b"
_COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_IDENTIFIER_PATTERN = r"[A-Z_][A-Z0-9_$]*+"
_CLAUSE_PATTERN = (
    "WHERE|JOIN|USING|ON|SET|INNER|LEFT|RIGHT|FULL|CROSS|GROUP|ORDER|LIMIT|UNION"
)
# Text preceding a table reference: a keyword, or a comma directly after the previous table or an aliased subquery.
_TABLE_PREFIX_PATTERN = rf"\b(?:FROM|JOIN|USING|UPDATE|MERGE INTO) |\G(?!\A), |\) ?(?:AS )?{_IDENTIFIER_PATTERN}, (?={_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN})"
# Captures a table reference (group 1) and its alias (2).
_TABLE_PATTERN = rf"(?:{_TABLE_PREFIX_PATTERN})({_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN}){{0,2}})(?: (?:AS )?(?!(?:{_CLAUSE_PATTERN})\b)({_IDENTIFIER_PATTERN}))?"
# Captures a filter column's qualifier (1) and name (2), the operator (3), and an optional right-hand column (4, 5).
_FILTER_PATTERN = rf"\b(?:WHERE|AND|ON)[ (]++(?:({_IDENTIFIER_PATTERN})\.)?({_IDENTIFIER_PATTERN}) ?(<=|>=|=|<(?!>)|>|IN\b|BETWEEN\b) ?(?:({_IDENTIFIER_PATTERN})\.({_IDENTIFIER_PATTERN}))?"


def recommend_clustering_keys(
    queries: DataFrame, usage: DataFrame, objects: DataFrame, min_queries: int = 3
) -> DataFrame:
    """Recommend a clustering column for each table that could benefit from pruning, largest savings first.

    At least ``min_queries`` queries must filter on a column, since one-off scans do not justify clustering.
    ``avoidable_partitions`` estimates the additional partitions those filters would prune on a
    well-clustered table. ``avoidable_credits`` prices the time spent scanning them at the account's
    metered rate, and ``clustering_credits`` is the table's actual clustering cost. ``queries`` and
    ``usage`` must cover the same time range.

    For an unclustered table, ``advice`` is ``cluster`` if the savings exceed the median clustering
    cost of clustered tables, and ``leave`` otherwise. For a clustered table, it is ``change_key`` if
    the savings exceed the table's own clustering cost, and ``review_cost`` otherwise.
    """
    metered_credits = (
        filter_service_usage(usage, WAREHOUSE_METERING)
        .agg(F.sum("credits_used").cast("double"))
        .scalar()
    )
    credits_per_ms = try_divide(
        metered_credits,
        queries.agg(F.sum(col("execution_time").cast("double"))).scalar(),
    )

    tables = (
        filter_undeleted(objects, "TABLE")
        .select(col("object_name").alias("table_name"))
        .distinct()
    )
    clustering_costs = filter_service_usage(usage, AUTO_CLUSTERING).groupBy(
        col("entity_name").alias("table_name")
    )
    clustering_costs = clustering_costs.agg(
        F.sum("credits_used").cast("double").alias("clustering_credits")
    )

    savings = col("avoidable_credits")
    cost = col("clustering_credits")
    median_cost = coalesce(
        clustering_costs.agg(percentile_approx(cost, 0.5)).scalar(), lit(0.0)
    )
    unclustered_advice = when(savings > median_cost, "cluster").otherwise("leave")
    clustered_advice = when(savings > cost, "change_key").otherwise("review_cost")
    return (
        _select_best_columns(
            _estimate_column_savings(queries).filter(col("query_count") >= min_queries)
        )
        .join(tables, "table_name", "left_semi")
        .withColumn("avoidable_credits", col("avoidable_ms") * credits_per_ms)
        .drop("avoidable_ms")
        .join(clustering_costs, "table_name", "left")
        .fillna(0.0, ["avoidable_credits", "clustering_credits"])
        .withColumn(
            "advice", when(cost > 0, clustered_advice).otherwise(unclustered_advice)
        )
        .orderBy(savings.desc(), "table_name")
    )


def _select_best_columns(savings: DataFrame) -> DataFrame:
    """Select the column with the largest savings per table, with the second-ranked column as ``runner_up``."""
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("avoidable_partitions"), "column_name"
    )
    rank = row_number().over(rank_window)
    runner_up = lead("column_name").over(rank_window)
    return (
        savings.withColumns({"rank": rank, "runner_up": runner_up})
        .filter(col("rank") == 1)
        .drop("rank")
    )


def _estimate_column_savings(queries: DataFrame) -> DataFrame:
    """Count queries and estimate the partitions and time clustering could save, per table and filter column."""
    selectivities = {
        "equality": EQUALITY_SELECTIVITY,
        "range": RANGE_SELECTIVITY,
        "join": JOIN_SELECTIVITY,
    }
    scanned = col("partitions_scanned")
    total = col("partitions_total")

    def sum_savings(selectivity: float) -> Column:
        avoidable_partitions = greatest(scanned - ceil(total * selectivity), lit(0))
        avoidable_ms = col("execution_time") * (avoidable_partitions / scanned)
        return struct(
            F.sum(avoidable_partitions).alias("partitions"),
            F.sum(avoidable_ms).alias("ms"),
        )

    # Pre-aggregate by normalized statement so its tables and filters are extracted only once.
    statements = (
        queries.filter((scanned > 0) & (total > 0) & col("query_text").isNotNull())
        .groupBy(_normalize_statement(col("query_text")).alias("statement"))
        .agg(
            count("*").alias("runs"),
            *(
                sum_savings(selectivity).alias(kind)
                for kind, selectivity in selectivities.items()
            ),
        )
    )
    # The log has no per-table partition counts, so savings are split evenly across a statement's tables.
    filter_savings = coalesce(
        *(when(col("kind") == kind, col(kind)) for kind in selectivities)
    )
    per_statement = (
        _extract_filters(statements)
        .groupBy("statement", "table_name", "column_name", "runs")
        .agg(
            *(
                F.max(filter_savings[metric] / col("table_count")).alias(metric)
                for metric in ("partitions", "ms")
            )
        )
    )
    return (
        per_statement.groupBy("table_name", "column_name")
        .agg(
            F.sum("runs").alias("query_count"),
            F.sum("partitions").alias("avoidable_partitions"),
            F.sum("ms").alias("avoidable_ms"),
        )
        .filter(col("avoidable_partitions") > 0)
    )


def _normalize_statement(text: Column) -> Column:
    """Normalize case and spacing. Strip literals and comments in one pass, as each can contain the other's syntax."""
    cleaned = regexp_replace(
        regexp_replace(text, f"(?s){_LITERAL_PATTERN}|{_COMMENT_PATTERN}", " "),
        r"\s++",
        " ",
    )
    return upper(regexp_replace(cleaned, " ?,[ ,]*+", ", "))


def _found(pattern: str, group: int) -> Column:
    return regexp_extract_all("statement", lit(pattern), group)


def _with_tables(statements: DataFrame) -> DataFrame:
    """Add the ``tables`` that a statement reads, their ``aliases`` in the same order, and ``table_count``."""

    def resolve_alias(table: Column, alias: Column) -> Column:
        return when(alias != "", alias).otherwise(substring_index(table, ".", -1))

    return (
        statements.withColumn("tables", _found(_TABLE_PATTERN, 1))
        .withColumn(
            "aliases", zip_with("tables", _found(_TABLE_PATTERN, 2), resolve_alias)
        )
        .withColumn("table_count", size(array_distinct("tables")))
    )


def _extract_filters(statements: DataFrame) -> DataFrame:
    """Return one row per filter column in each statement, with its ``table_name``, ``column_name`` and ``kind``."""
    fields = ("qualifier", "column", "operator", "other_qualifier", "other_column")
    filters = arrays_zip(
        *(
            _found(_FILTER_PATTERN, group).alias(name)
            for group, name in enumerate(fields, start=1)
        )
    )
    kind = when(col("other_column") != "", "join").when(
        col("operator").isin("=", "IN"), "equality"
    )
    operands = stack(lit(2), "qualifier", "column", "other_qualifier", "other_column")

    default_table = when(
        (col("alias") == "") & (col("table_count") == 1), get("tables", 0)
    )
    aliased_table = get(
        "tables", array_position("aliases", col("alias")).cast("int") - 1
    )
    return (
        _with_tables(statements)
        .select("*", inline(array_distinct(filters)))
        .select(
            "*",
            kind.otherwise("range").alias("kind"),
            operands.alias("alias", "column_name"),
        )
        .withColumn("table_name", coalesce(default_table, aliased_table))
        .filter(col("table_name").isNotNull() & (col("column_name") != ""))
    )
