"""Compute visit coverage, to distinguish deals absent from the site from deals not scraped."""

from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs
from deedmill.functions.values import calendar_date
from deedmill.schema import ROW_KEY, ROWS_PER_PAGE

# Historical deals inherit these fields, so they identify the listing row a deal would appear under.
LISTED_PROPERTY_EXPR = (
    "struct(coalesce(parcel, '') AS parcel, coalesce(address, '') AS address)"
)


def extract_coverage_rows(records: DataFrame) -> DataFrame:
    """Return each listing row's ``property``, its own ``deal_date`` and a ``has_details`` flag."""
    has_details = (
        "tx_idx > 0 OR coalesce(year_built, price_per_sqm, building_floors) IS NOT NULL"
    )
    return records.groupBy(*ROW_KEY).agg(
        *exprs(
            f"min({LISTED_PROPERTY_EXPR}) AS property",
            f"min({calendar_date('if(tx_idx = 0, deal_date, NULL)')}) AS deal_date",
            f"bool_or({has_details}) AS has_details",
        )
    )


def get_covered_date_ranges(rows: DataFrame) -> DataFrame:
    """Return the fully covered open date intervals (after, before) for each neighborhood.

    Expects one visit per neighborhood. Rows are listed newest first, so a contiguous run of rows
    and pages covers the days strictly between its last and first dates. A run that starts at the
    top of the listing has no upper bound.
    """
    window = "OVER (PARTITION BY neighborhood ORDER BY page_num, row_idx)"
    is_contiguous = f"""if(page_num = lag(page_num) {window},
        row_idx = lag(row_idx) {window} + 1,
        page_num = lag(page_num) {window} + 1 AND row_idx = 1
            AND lag(row_idx) {window} >= {ROWS_PER_PAGE})"""
    date_by_position = (
        "(deal_date, struct(page_num, row_idx)) FILTER (WHERE deal_date IS NOT NULL)"
    )
    has_first_row = "bool_or(page_num = 1 AND row_idx = 1)"
    return (
        rows.selectExpr("*", f"{is_contiguous} IS NOT TRUE AS is_break")
        .selectExpr("*", f"count_if(is_break) {window} AS stretch")
        .groupBy("neighborhood", "stretch")
        .agg(
            *exprs(
                f"max_by{date_by_position} AS after",
                f"if({has_first_row}, DATE '9999-12-31', min_by{date_by_position}) AS before",
            )
        )
        .groupBy("neighborhood")
        .agg(*exprs("collect_list(struct(after, before)) AS covered"))
    )
