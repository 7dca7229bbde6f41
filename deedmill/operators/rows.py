"""Parse listing rows (arrays of cell text) into deal records."""

from enum import Enum

from pyspark.sql import DataFrame

from deedmill.functions.sql import apply_to_columns
from deedmill.functions.text import cell, empty_as_null
from deedmill.schema import FIELDS, MAX_PAGES, POSITION_KEY

# Cell index of each field, either in the main row or in its expandable details section.
MAIN_CELLS = {
    "address": 1,
    "area_sqm": 2,
    "deal_date": 3,
    "price": 4,
    "parcel": 5,
    "property_type": 6,
    "rooms": 7,
    "floor": 8,
}
DETAIL_CELLS = {"year_built": 3, "price_per_sqm": 4, "building_floors": 5}

# The property's deal history starts at this detail cell, as (date, price) pairs.
FIRST_HISTORY_CELL = 8

IS_SKIPPED = "outcome IN ('error', 'no_arrow')"


class HistoryEnd(Enum):
    """Stop condition for parsing a property's deal history.

    Each value lists the offsets within a (date, price) pair that must be empty.
    """

    EMPTY_DATE = (0,)
    EMPTY_PAIR = (0, 1)


def with_outcome(rows: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Add ``is_usable`` and ``outcome`` (the first failed check, or whether details exist)."""
    checks = {
        "out_of_range": f"page_num BETWEEN 1 AND {max_pages}",
        "header": "row_idx >= 1",
        "error": "error IS NULL" if "error" in rows.columns else "true",
        "no_arrow": "has_arrow IS TRUE",
    }
    failures = " ".join(
        f"WHEN NOT ({check}) THEN '{name}'" for name, check in checks.items()
    )
    outcome = f"CASE {failures} WHEN detail_cells IS NULL THEN 'no_detail' ELSE 'complete' END"
    is_usable = " AND ".join(checks.values())
    return rows.selectExpr("*", f"{is_usable} AS is_usable", f"{outcome} AS outcome")


def field_of_row(field: str) -> str:
    """Return SQL for a field of the row's main deal. Detail fields are null if unreadable."""
    if field in MAIN_CELLS:
        return cell("cells", MAIN_CELLS[field])
    value = cell("detail_cells", DETAIL_CELLS[field])
    return f"CASE WHEN detail_cells IS NOT NULL THEN {value} END"


def history_length(end: HistoryEnd) -> str:
    """Return SQL that counts the historical deals in a row."""
    upper_bound = f"greatest(array_size(detail_cells), {FIRST_HISTORY_CELL}) + 1"
    pair_starts = f"sequence({FIRST_HISTORY_CELL}, {upper_bound}, 2)"
    is_end = " AND ".join(
        f"{cell('detail_cells', f'i + {offset}')} = ''" for offset in end.value
    )
    return f"CAST(array_position(transform({pair_starts}, i -> {is_end}), true) - 1 AS int)"


def _history_cell(offset: int) -> str:
    """Return SQL for the date (0) or price (1) of historical deal ``tx_idx``; null if empty."""
    return empty_as_null(
        cell("detail_cells", f"{FIRST_HISTORY_CELL} + 2 * (tx_idx - 1) + {offset}")
    )


IS_DATE_INHERITED = f"tx_idx > 0 AND {_history_cell(0)} IS NULL"


def unnest_deals(rows: DataFrame, end: HistoryEnd, *extra_exprs: str) -> DataFrame:
    """Explode usable rows into deal records. ``rows`` must have the ``with_outcome`` columns.

    Each row yields its main deal as ``tx_idx`` 0, plus a copy per historical deal with that deal's
    date and price. An empty date or price falls back to the main deal's value. Each record contains
    its position, the eleven fields and any ``extra_exprs`` evaluated over its row and ``tx_idx``.
    """
    field_exprs = {field: field for field in FIELDS} | {
        "deal_date": f"if(tx_idx = 0, deal_date, coalesce({_history_cell(0)}, deal_date))",
        "price": f"if(tx_idx = 0, price, coalesce({_history_cell(1)}, price))",
    }
    return (
        rows.filter("is_usable")
        .selectExpr(
            "*",
            *apply_to_columns(field_of_row, FIELDS),
            f"{history_length(end)} AS earlier_deals",
        )
        .selectExpr("*", "explode(sequence(0, earlier_deals)) AS tx_idx")
        .selectExpr(
            *POSITION_KEY, *apply_to_columns(field_exprs.get, FIELDS), *extra_exprs
        )
    )
