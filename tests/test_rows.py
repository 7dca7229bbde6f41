"""Tests for unnesting the deal history of a listing row."""

import pytest

from deedmill.operators.rows import HistoryEnd, unnest_deals, with_outcome
from tests.support.builders import deal, listing_row
from tests.support.compare import frame, collect_sorted_values

MAIN_DEAL = deal(deal_date="d0", price="p0")

# Each case is (history cells, expected history for EMPTY_DATE, expected history for EMPTY_PAIR).
HISTORY_CASES = [
    ([], [], []),
    (["d1", "p1", "d2", "p2"], ["d1 p1", "d2 p2"], ["d1 p1", "d2 p2"]),
    (["d1", "p1", " ", "p2", "d3", "p3"], ["d1 p1"], ["d1 p1", "d0 p2", "d3 p3"]),
    (["d1", ""], ["d1 p0"], ["d1 p0"]),
    (["d1"], ["d1 p0"], ["d1 p0"]),
    ([None, "", "d2", "p2"], [], []),
    (["d1", "p1"] * 300, ["d1 p1"] * 300, ["d1 p1"] * 300),
]


@pytest.mark.parametrize(
    ("end", "column"), [(HistoryEnd.EMPTY_DATE, 1), (HistoryEnd.EMPTY_PAIR, 2)]
)
def test_history_parsing_stops_at_end_marker(spark, end, column):
    rows = [
        listing_row(MAIN_DEAL, case[0], row_idx=n)
        for n, case in enumerate(HISTORY_CASES, 1)
    ]
    result = unnest_deals(with_outcome(frame(spark, rows)), end)
    expected = [
        (row_idx, tx_idx, *sale.split(), MAIN_DEAL["price_per_sqm"])
        for row_idx, case in enumerate(HISTORY_CASES, 1)
        for tx_idx, sale in enumerate(["d0 p0", *case[column]])
    ]
    actual = collect_sorted_values(
        result, "row_idx", "tx_idx", "deal_date", "price", "price_per_sqm"
    )
    assert sorted(actual) == expected


def test_missing_cells_are_empty_but_unread_details_are_null(spark):
    rows = [
        listing_row(MAIN_DEAL, row_idx=1, cells=["#", "a", None], detail_cells=["x"]),
        listing_row(MAIN_DEAL, row_idx=2, cells=None, detail_cells=None),
    ]
    result = unnest_deals(with_outcome(frame(spark, rows)), HistoryEnd.EMPTY_DATE)
    actual = collect_sorted_values(
        result, "row_idx", "address", "area_sqm", "floor", "year_built"
    )
    assert actual == [(1, "a", "", "", ""), (2, "", "", "", None)]
