"""Remove boilerplate lines repeated across a site's pages, such as menus, notices and footers.

Line frequency is computed per site, so a small site's footer is removed even if it is rare in the
corpus, while a sentence that appears once on each of many sites is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.columns import bind, sorted_contains, trim_whitespace
from musterline.llm.frames import join_lookup, unique_column_name
from musterline.sources.scratch import materialize

MAX_RATIO = 0.02
MIN_PAGES = 5
SMALL_SITE_RATIO = 0.5


def drop_boilerplate(
    pages: DataFrame,
    *,
    site: str = "host",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove `text` lines found on more than `max_ratio` of a site's pages; add `lines_dropped`.

    To avoid emptying small sites, a line must also appear on at least `min_pages` pages, or on more
    than half of the site's distinct pages (minimum two). Pages with the same set of lines count as
    one distinct page, so a duplicate or two will not cause a page to be treated as boilerplate.

    Text is split on line feeds and lines are trimmed for comparison; blank lines are kept. A line
    is counted once per page, and every occurrence of a boilerplate line on the site is removed.

    Each row is one page, and all rows are returned, including duplicates, null texts (which stay
    null) and pages with no remaining lines. Rows with a null site are grouped as one site. Other
    columns pass through, and an existing `lines_dropped` column is overwritten.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    temp_col = unique_column_name(pages, "boilerplate")
    site_boilerplate = _find_boilerplate_by_site(
        pages, F.col(site), F.col(text), max_ratio, min_pages
    )
    boilerplate_hashes = F.col(temp_col)["lines"]

    def is_content(line: Column) -> Column:
        return ~bind(
            _line_hash(line), lambda hashed: sorted_contains(boilerplate_hashes, hashed)
        )

    def clean_lines(lines: Column) -> Column:
        return bind(
            F.filter(lines, is_content),
            lambda content_lines: F.struct(
                F.array_join(content_lines, "\n").alias("text"),
                F.zeroifnull(F.array_size(lines) - F.array_size(content_lines)).alias(
                    "dropped"
                ),
            ),
        )

    return (
        join_lookup(pages, F.col(site), site_boilerplate, temp_col)
        .withColumn(temp_col, bind(F.split(text, "\n"), clean_lines))
        .withColumns(
            {
                text: F.col(temp_col)["text"],
                "lines_dropped": F.col(temp_col)["dropped"].cast("bigint"),
            }
        )
        .drop(temp_col)
    )


def _find_boilerplate_by_site(
    pages: DataFrame, site: Column, text: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site (`key`), its page count (`rows`) and sorted boilerplate hashes (`lines`).

    Regardless of site size, the array length is less than the mean lines per page / `max_ratio`.
    """
    # Append a blank line to every page so that its count equals the site's total page count.
    lines = F.split(F.concat_ws("\n", text, F.lit("")), "\n")
    line_hashes = F.sort_array(F.array_distinct(F.transform(lines, _line_hash)))
    is_frequent = F.col("rows") >= min_pages
    is_shared = F.col("distinct_pages") > 1
    line_counts = materialize(
        pages.select(site.alias("key"), line_hashes.alias("lines"))
        .groupBy("key", "lines")
        .agg(F.count("*").alias("copies"))
        # The arrays are never empty, but explode would recompute each one to check for that.
        .select("key", "copies", F.explode_outer("lines").alias("line"))
        .groupBy("key", "line")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_pages"))
        .filter(is_frequent | is_shared)
    )
    site_totals = line_counts.filter(F.col("line").isNull()).drop("line")
    is_on_most_pages = (
        F.col("distinct_pages") / F.col("site.distinct_pages") > SMALL_SITE_RATIO
    )
    return (
        join_lookup(
            line_counts.filter(F.col("line").isNotNull()),
            F.col("key"),
            site_totals,
            "site",
        )
        .filter(F.col("rows") / F.col("site.rows") > max_ratio)
        .filter(is_frequent | (is_shared & is_on_most_pages))
        .groupBy("key", F.col("site.rows").alias("rows"))
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return bind(
        trim_whitespace(line),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )
