"""Removing the lines that a site repeats on many of its pages. Uses built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.parquet import materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE_CHARS = " \t\r\f\v"


def url_host(url: Column) -> Column:
    """The host of a URL in lower case and without ``www.``, or null if it has none."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return nullif(host, lit(""))


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The lines that over ``max_ratio`` of a host's pages contain, and at least ``min_pages`` of them.

    Lines end at line feeds, and are compared by a 64-bit hash without the blanks around them. Blank lines are
    never boilerplate. Every row is a page, repeated or empty, and a line counts once on each. Pages with a
    null host count as one site.

    Returns:
        ``host``, ``line_hash``, the number of ``pages`` with the line, and their ``ratio`` to the host's pages.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0")
    keyed = _keyed(pages, host)
    totals = materialize(
        keyed.groupBy("host", "site").agg(count("*").alias("total")), "hosts"
    )
    lines = keyed.select(
        "site", explode(array_distinct(_line_hashes())).alias("line_hash")
    ).dropna()
    counts = (
        lines.groupBy("site", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    ratios = counts.join(totals, "site").withColumn(
        "ratio", col("pages") / col("total")
    )
    return ratios.filter(col("ratio") > max_ratio).select(
        "host", "line_hash", "pages", "ratio"
    )


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Take each host's ``boilerplate_lines`` out of its pages, from the first page as from all others.

    The other lines keep their order and blanks. A null text stays null, and a page of nothing but
    boilerplate becomes empty.

    Returns:
        Per row: ``doc_id``, the remaining ``text``, ``n_lines`` before the cut, and ``removed``, the numbers
        of the lines that went, from zero.
    """
    return _clean_pages(pages, host, max_ratio, min_pages).select(
        "page.doc_id", "text", "n_lines", "removed"
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The same rows and columns, with each ``text`` as ``remove_boilerplate`` leaves it."""
    cleaned = _clean_pages(pages, host, max_ratio, min_pages)
    return cleaned.select(
        col("page").withField("text", col("text")).alias("page")
    ).select("page.*")


def _clean_pages(
    pages: DataFrame, host: Column | str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Hand each page its host's boilerplate, by broadcast if that is small and else by a join that salts hot hosts.

    However many pages a host has, it has fewer boilerplate lines than its mean page has lines, over ``max_ratio``.
    They are put in about as many slots as each slot has lines, which keeps lookups short.
    """
    by_site = find_boilerplate_lines(pages, host, max_ratio, min_pages).groupBy(
        _host_join_key(col("host"))
    )
    by_site = by_site.agg(
        collect_list("line_hash").alias("hashes"), ceil(sqrt(count("*"))).alias("width")
    )
    slots = transform(
        sequence(lit(0), col("width") - 1),
        lambda slot: F.filter(
            "hashes", lambda line_hash: pmod(line_hash, col("width")) == slot
        ),
    )
    boilerplate = materialize(
        by_site.select("site", slots.alias("slots")), "boilerplate"
    )

    def is_boilerplate(line_hash: Column) -> Column:
        slot = get("slots", pmod(line_hash, array_size("slots")).cast("int"))
        return coalesce(array_contains(slot, line_hash), lit(False))

    judged = skew_safe_join(_keyed(pages, host), boilerplate, ["site"], "left")
    judged = judged.select(
        "page",
        _split_lines().alias("lines"),
        transform(_line_hashes(), is_boilerplate).alias("goes"),
    )
    numbers = transform("goes", lambda goes, number: when(goes, number))
    return judged.select(
        "page",
        array_join(
            zip_with("lines", "goes", lambda line, goes: when(~goes, line)), "\n"
        ).alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        coalesce(array_compact(numbers), array().cast("array<int>")).alias("removed"),
    )


def _keyed(pages: DataFrame, host: Column | str) -> DataFrame:
    """Each whole row as ``page``, so that its columns cannot clash with those added here."""
    host = (col(host) if isinstance(host, str) else host).cast("string")
    return pages.select(
        struct("*").alias("page"), host.alias("host"), _host_join_key(host)
    )


def _host_join_key(host: Column) -> Column:
    """A join key that is short, and is not null for a null host."""
    return xxhash64(host).alias("site")


def _split_lines() -> Column:
    return split(col("page.text").cast("string"), "\n")


def _line_hashes() -> Column:
    """A hash for each line, and null for a blank one."""
    trimmed = transform(
        _split_lines(), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))
