"""Classify captured pages and extract their table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.functions.markup import has_deal_table, page_rows
from deedmill.functions.sql import exprs, struct
from deedmill.schema import MAX_PAGES, PAGE_KEY, VISIT_KEY


def with_table_rows(captures: DataFrame, condition: str = "true") -> DataFrame:
    """Add the parsed table as ``rows``. Pages that fail ``condition`` skip parsing and get null."""
    return captures.withColumn(
        "rows", page_rows(F.expr(f"CASE WHEN {condition} THEN html END"))
    )


def explode_rows(pages: DataFrame) -> DataFrame:
    """Explode each page's ``rows`` array into listing rows. Row 0 is the table header."""
    rows = pages.selectExpr(*PAGE_KEY, "posexplode_outer(rows) AS (row_idx, row)")
    return rows.filter("row_idx IS NOT NULL").selectExpr(*PAGE_KEY, "row_idx", "row.*")


def classify_captures(
    captures: DataFrame,
    *extra_columns: str,
    max_pages: int = MAX_PAGES,
    known_table: str = "false",
) -> DataFrame:
    """Return each distinct capture with its ``status``, ``next_enabled`` and ``extra_columns``.

    Pagination is followed from page 1 as long as each page is present, has loaded, contains the
    table and links to a next page. The status is the first match among ``out_of_range``,
    ``unreached``, ``not_loaded``, ``no_table`` and ``accepted``. The HTML is searched for the table
    only where the ``known_table`` predicate is not true.

    Each visit is collected into one array. It holds at most ``max_pages`` pages, because duplicates
    are merged before the shuffle and each out-of-range page forms its own group.
    """
    page = struct(
        "page_num",
        "loaded IS TRUE AS loaded",
        f"{known_table} OR {has_deal_table('html')} AS has_table",
        "next_enabled",
        *extra_columns,
    )
    out_of_range_page = (
        f"CASE WHEN page_num NOT BETWEEN 1 AND {max_pages} THEN page_num END"
    )
    can_advance = (
        "p.page_num = i + 1 AND p.loaded AND p.has_table AND p.next_enabled IS TRUE"
    )
    last_reachable_page = f"array_position(array_append(transform(pages, (p, i) -> {can_advance}), false), false)"
    status = """CASE
        WHEN stray IS NOT NULL THEN 'out_of_range'
        WHEN page_num > reach THEN 'unreached'
        WHEN NOT loaded THEN 'not_loaded'
        WHEN NOT has_table THEN 'no_table'
        ELSE 'accepted'
    END"""
    return (
        captures.selectExpr(
            *VISIT_KEY, f"{out_of_range_page} AS stray", f"{page} AS page"
        )
        .groupBy(*VISIT_KEY, "stray")
        .agg(*exprs("sort_array(collect_set(page)) AS pages"))
        .selectExpr("*", f"{last_reachable_page} AS reach")
        .selectExpr(*VISIT_KEY, "stray", "reach", "inline(pages)")
        .selectExpr(*PAGE_KEY, f"{status} AS status", "next_enabled", *extra_columns)
    )
