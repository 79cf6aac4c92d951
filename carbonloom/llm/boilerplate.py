"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Lines are classified per site, by the fraction of the site's pages that contain them. A small site's
footer is therefore removed even though it is rare in the corpus, while a sentence that many sites
quote once is kept. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from carbonloom.operators.frames import (
    with_columns_no_pushdown,
    get_passthrough_columns,
    quoted,
)
from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import materialise

MAX_RATIO = 0.02
MIN_PAGES = 3

_WHITE_SPACE = " \t\x0b\x0c\r"
_URL_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_host(site: Column) -> Column:
    """Return the lowercase host of a URL. Other values are returned as is, and null becomes ""."""
    name = coalesce(site.cast("string"), lit(""))
    return coalesce(nullif(lower(regexp_extract(name, _URL_HOST, 1)), lit("")), name)


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_WHITE_SPACE)))


def find_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the `line_hash` of each line found on more than `max_ratio` of a `host`'s pages.

    Each row also has the number of matching `pages`, which must be at least `min_pages`, and their
    `ratio`. Lines are trimmed before comparison, and blank lines are never boilerplate. Pages are
    deduplicated by text within each host, so repeated crawls do not make a page look like a template.
    Only hashes are shuffled, and partitioning by page and then by line avoids skew on large hosts.
    """
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    nonblank_hashes = array_remove(hashes, _line_hash(lit("")))
    pages = docs.filter(col("text").isNotNull()).select(
        extract_host(col(quoted(site))).alias("host"),
        xxhash64("text"),
        nonblank_hashes.alias("lines"),
    )
    # Append a null sentinel to every page so the same aggregation also yields each host's page count.
    line_hash = explode(array_append("lines", lit(None).cast("long"))).alias(
        "line_hash"
    )
    line_counts = materialise(
        pages.distinct()
        .select("host", line_hash)
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_totals = line_counts.filter("line_hash IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    return (
        join_lookup(line_counts.filter("line_hash IS NOT NULL"), host_totals, "host")
        .selectExpr("host", "line_hash", "pages", "pages / host_pages AS ratio")
        .filter(col("ratio") > max_ratio)
    )


def _binary_search_steps(sorted_array: Column) -> Column:
    """Return the descending power-of-two step sizes for a binary search of a non-empty array."""
    exponents = sequence(ceil(log2(size(sorted_array))), lit(0))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _in_template(line: Column) -> Column:
    """Binary search the sorted `template` for `line`. A scan per line is quadratic on long pages."""

    def contains_hash(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get("template", index + step) <= target, index + step
            ).otherwise(index)

        return get("template", aggregate("steps", lit(0), advance)).eqNullSafe(target)

    # Bind the hash to a lambda variable so it is computed once rather than at every search step.
    return exists(array(_line_hash(line)), contains_hash)


def _remove_template_lines(
    docs: DataFrame, site: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each document as a `row` struct, with its cleaned `text`, `n_lines` and `n_removed`."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    # Regardless of host size, the collected list is bounded by mean lines per page / `max_ratio`.
    templates = materialise(
        find_boilerplate_lines(docs, site, max_ratio, min_pages)
        .groupBy("host")
        .agg(sort_array(collect_list("line_hash")).alias("template"))
        .withColumn("steps", _binary_search_steps(col("template")))
    )
    pages = docs.select(
        struct("*").alias("row"), extract_host(col(quoted(site))).alias("host")
    )
    pages = join_lookup(pages, templates, "host", "left")
    pages = with_columns_no_pushdown(pages, {"lines": split("row.text", "\n")})
    content = F.filter("lines", lambda line: ~_in_template(line))
    return with_columns_no_pushdown(pages, {"content": content}).select(
        "row",
        array_join("content", "\n").alias("text"),
        expr("bigint(nvl(array_size(lines), 0)) AS n_lines"),
        expr("bigint(nvl(array_size(lines) - array_size(content), 0)) AS n_removed"),
    )


def strip_boilerplate(
    docs: DataFrame,
    site: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    with_counts: bool = True,
) -> DataFrame:
    """Remove the lines identified by `find_boilerplate_lines` from each document's `text`.

    The `site` column holds a URL or a site name; documents with neither are treated as one site.
    `with_counts` adds `n_lines` (the original line count) and `n_removed`. All rows are preserved,
    including duplicates: a text with only boilerplate becomes empty, and a null text stays null
    with a line count of 0.
    """
    count_columns = ["n_lines", "n_removed"] if with_counts else []
    columns = (
        col("text") if name == "text" else col(f"row.{quoted(name)}")
        for name in get_passthrough_columns(docs, None, count_columns)
    )
    return _remove_template_lines(docs, site, max_ratio, min_pages).select(
        *columns, *count_columns
    )
