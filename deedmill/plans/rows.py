"""Jobs that validate logged listing rows, extract deal history and report data loss."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import apply_to_columns, exprs, comma_separated
from deedmill.functions.text import cell
from deedmill.operators import quarantine
from deedmill.operators.dedup import first_per_key_with_aggregates, with_key_hash
from deedmill.operators.rows import (
    IS_DATE_INHERITED,
    MAIN_CELLS,
    HistoryEnd,
    field_of_row,
    history_length,
    unnest_deals,
    with_outcome,
)
from deedmill.schema import (
    COLLECTION_ORDER,
    DEAL_KEY,
    FIELDS,
    KEY_FIELDS,
    MAX_PAGES,
    POSITION_KEY,
    ROW_KEY,
    VISIT_KEY,
)
from deedmill.sources.inputs import read_table
from deedmill.sources.table import Table
from deedmill.workspace import run_concurrently, new_scratch_path

_OUTCOME_COUNTS = {
    "out_of_range": "out_of_range",
    "header": "headers",
    "error": "errors",
    "no_arrow": "no_arrow",
    "no_detail": "no_detail",
    "complete": "complete",
}


def _read_rows(spark: SparkSession, data_dir: str, max_pages: int) -> DataFrame:
    return with_outcome(read_table(spark, data_dir, "listing_rows"), max_pages)


def validate_listing_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Assign an outcome to each distinct row and extract the eleven named fields from usable rows.

    Usable rows are written to the ``rows`` table. Rows that failed or cannot be expanded are written
    to ``quarantine`` with their raw cells.
    """
    output_dir = output_dir or new_scratch_path(spark, "validated")
    rows = _read_rows(spark, data_dir, max_pages)
    field_exprs = apply_to_columns(field_of_row, FIELDS)
    usable_rows = (
        rows.filter("is_usable")
        .selectExpr(*ROW_KEY, "outcome", *field_exprs)
        .distinct()
    )
    quarantined_rows = quarantine.skipped_rows(rows).distinct()
    written_rows, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/rows").replace(usable_rows),
        lambda: Table(spark, f"{output_dir}/quarantine").replace(quarantined_rows),
    )
    unusable_rows = rows.filter("NOT is_usable").select(*ROW_KEY, "outcome").distinct()
    return written_rows.unionByName(unusable_rows, allowMissingColumns=True)


def _extract_deal_records(rows: DataFrame, history_end: HistoryEnd) -> DataFrame:
    usable_rows = (
        rows.filter("is_usable")
        .select(*ROW_KEY, "is_usable", "cells", "detail_cells")
        .distinct()
    )
    return unnest_deals(usable_rows, history_end)


def deals_with_history(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Extract each usable row's deal and history, stopping at the first empty date."""
    return _extract_deal_records(
        _read_rows(spark, data_dir, max_pages), HistoryEnd.EMPTY_DATE
    )


def deals_with_history_pairs(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Extract each usable row's deal and history, stopping at the first empty date/price pair."""
    return _extract_deal_records(
        _read_rows(spark, data_dir, max_pages), HistoryEnd.EMPTY_PAIR
    )


def history_rule_gap(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Find deals that are lost entirely when each history is truncated at its first empty date.

    The ``EMPTY_DATE`` records are a prefix of the ``EMPTY_PAIR`` records, so one pass with a flag
    compares both rules. ``date_borrowed`` marks undated deals that inherit their row's date.
    """
    rows = _read_rows(spark, data_dir, max_pages).selectExpr(
        "*", f"{history_length(HistoryEnd.EMPTY_DATE)} AS dated_deals"
    )
    extra_columns = ("dated_deals", f"{IS_DATE_INHERITED} AS date_borrowed")
    records = with_key_hash(unnest_deals(rows, HistoryEnd.EMPTY_PAIR, *extra_columns))
    columns = (*POSITION_KEY, "key_hash", *KEY_FIELDS, "date_borrowed")
    deals = first_per_key_with_aggregates(
        records.select(*columns, "dated_deals"),
        DEAL_KEY,
        COLLECTION_ORDER,
        "bool_and(tx_idx > dated_deals) AS is_lost",
    )
    return deals.filter("is_lost").select(*columns)


def row_loss_report(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Count each visit's rows by outcome, and the deal records extracted from its usable rows."""
    history_count_expr = (
        f"if(is_usable, {history_length(HistoryEnd.EMPTY_DATE)}, 0) AS earlier"
    )
    outcome_count_exprs = (
        f"count_if(outcome = '{outcome}') AS {name}"
        for outcome, name in _OUTCOME_COUNTS.items()
    )
    return (
        _read_rows(spark, data_dir, max_pages)
        .selectExpr(*ROW_KEY, "outcome", "is_usable", history_count_expr)
        .distinct()
        .groupBy(*VISIT_KEY)
        .agg(
            *exprs(
                "count(DISTINCT page_num) AS pages",
                "count(*) AS rows_read",
                *outcome_count_exprs,
                "count_if(is_usable) + sum(earlier) AS records",
                "sum(earlier) AS earlier_deals",
            )
        )
    )


def stalled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of pages where pagination did not advance, wasting part of the page limit.

    A page is stalled if more than half of its rows repeat the deal at the same row index on the
    previous page. Each row is exploded to its own page and the next, so a group containing rows from
    both pages marks a repeat. This avoids sorting a whole visit and also deduplicates the rows.
    """
    key_field_exprs = [
        f"{cell('cells', MAIN_CELLS[field])} AS {field}" for field in KEY_FIELDS
    ]
    rows = (
        read_table(spark, data_dir, "listing_rows")
        .filter("row_idx >= 1")
        .selectExpr(*ROW_KEY, *key_field_exprs)
        .selectExpr("*", "explode(array(0L, 1L)) AS ahead")
        .selectExpr("*", "page_num + ahead AS page")
        .groupBy(*VISIT_KEY, "page", "row_idx", *KEY_FIELDS)
        .agg(*exprs("min(ahead) = 0 AS on_page", "max(ahead) = 1 AS on_page_before"))
        .filter("on_page")
    )
    is_repeated = f"on_page_before AND concat({comma_separated(KEY_FIELDS)}) != ''"
    streak_id_expr = f"page - row_number() OVER (PARTITION BY {comma_separated(VISIT_KEY)} ORDER BY page)"
    return (
        rows.groupBy(*VISIT_KEY, "page")
        .agg(*exprs("count(*) AS shown", f"count_if({is_repeated}) AS repeated"))
        .filter("2 * repeated > shown")
        .selectExpr("*", f"{streak_id_expr} AS streak")
        .groupBy(*VISIT_KEY, "streak")
        .agg(
            *exprs(
                "CAST(min(page) AS int) AS first_page",
                "CAST(max(page) AS int) AS last_page",
                "sum(repeated) AS repeated_rows",
            )
        )
        .drop("streak")
    )
