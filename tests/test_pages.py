"""Tests for HTML parsing and page acceptance rules. The malformed markup is synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmill.functions.markup import has_deal_table, read_pages
from deedmill.plans.pages import (
    accepted_pages,
    extract_page_rows,
    recollection_worklist,
)
from deedmill.schema import PAGE_KEY
from tests.support import brute_force
from tests.support.builders import capture, neighborhood, write_tables
from tests.support.compare import assert_same_rows, evaluate_expr, collect_sorted_values

TABLE = '<div class="mainTable">'
ROW = '<div class="mainTable__row">'
CELL = '<td class="mainTable__cell">'
DETAIL = '<div class="innerTable__cell">'
DETAILS = "<section class=innerTablesContainer>"

HTML_FRAGMENTS = [
    *(TABLE, ROW, CELL, DETAIL, DETAILS),
    *(f"{CELL}1</td>", f"{DETAIL} 2 </div>", f"{CELL}a&lt;b</td>"),
    *(
        "</div>",
        "</td>",
        "</TD >",
        "</section>",
        "<span>",
        "</span>",
        "</p>",
        "<br>",
        "<BR/>",
    ),
    *("text", " ", "\n\t ", "&nbsp;", "&#x27;", "1 < 2"),
    *("<!-- -->", "<img src='>'>", "<!DOCTYPE x>"),
    "<TABLE id=t CLASS = 'wide\nmainTable'>",
    "<td class='odd mainTable__cell'>",
    '<i class="icon collapseArrow"></i>',
    '<i class="collapseArrow--off"/>',
    '<main class="mainTableWrap maintable" data-class="mainTable">',
    f"<p title='{TABLE}'>",
    f"<!-- {TABLE}{ROW} -->",
    f"<script>if (1<2) html = '{TABLE}{ROW}</div>'</script>",
    f"<style>{CELL}</style>",
]


def read(html):
    return read_pages([html])[0]


@pytest.mark.parametrize(
    ("inside", "shown"),
    [
        ("a<!-- --> \n <!-- -->b", "a b"),
        ("a <br> b", "a \n b"),
        ("&nbsp;7&emsp;", "7"),
        ("<span>x<b>y</b><img src=z>", "xy"),
        ("&amp;lt;", "&lt;"),
        ("&rlm;5&#8362;", "\N{RIGHT-TO-LEFT MARK}5₪"),
        ("1<script>2<3</script>4", "14"),
    ],
)
def test_cell_text_matches_browser_rendering(inside, shown):
    assert read(f"{TABLE}{ROW}{CELL}{inside}</td>{CELL}next")[0]["cells"] == [
        shown,
        "next",
    ]


def test_details_attach_to_preceding_row():
    row = f"{ROW}</div>"
    details = f"{DETAILS}{DETAIL}%s</div></section>"
    rows = read(
        TABLE
        + details % "none"
        + row
        + row
        + details % "first"
        + details % "second"
        + row
    )
    assert [row["detail_cells"] for row in rows] == [None, ["first"], None]


def test_only_first_table_is_parsed():
    assert read(f"{TABLE}</div>{TABLE}{ROW}") == []


@pytest.mark.parametrize("ending", ['<td class="mainTa', "<!-- x", "<script>x", "</t"])
def test_truncated_markup_is_excluded_from_cell_text(ending):
    assert read(f"{TABLE}{ROW}{CELL}7{ending}")[0]["cells"] == ["7"]


@settings(max_examples=1500)
@given(
    st.sampled_from(["", TABLE, TABLE + ROW]),
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40),
)
def test_parser_matches_reference_dom_parser(prefix, fragments):
    html = prefix + "".join(fragments)
    assert read(html) == brute_force.parse_table_rows(html)


def test_jvm_table_detection_matches_parser(spark):
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(15))) for _ in range(1500)
    ]
    pages += [page[: rng.randint(0, len(page))] for page in pages]
    pages += [None, "<p>x</p><!-- - -->" * 100_000 + TABLE]
    expected = [rows is not None for rows in read_pages(pages)]
    assert evaluate_expr(spark, has_deal_table("text"), pages) == expected


def test_extracted_rows_match_brute_force(spark, data_dir):
    expected = [
        {name: page[name] for name in PAGE_KEY} | {"row_idx": row_idx} | row
        for page in brute_force.captures(data_dir)
        for row_idx, row in enumerate(brute_force.parse_table_rows(page["html"]) or [])
    ]
    assert_same_rows(extract_page_rows(spark, data_dir), expected)


def test_pagination_ends_at_first_stop_condition(spark, tmp_path):
    second_page_cases = {
        "failure": ({"loaded": None}, "not_loaded"),
        "blank": ({"html": "<p>later</p>"}, "no_table"),
        "last": ({"next_enabled": False}, "accepted"),
        "gap": ({"page_num": 0}, "out_of_range"),
    }
    captures, expected = [], []
    for name, (overrides, status) in second_page_cases.items():
        pages = [
            capture(page_num=1),
            capture(page_num=2) | overrides,
            capture(page_num=3),
        ]
        captures += [page | {"neighborhood": name} for page in pages]
        statuses = ["accepted", status, "unreached"]
        expected += [
            (name, page["page_num"], status) for page, status in zip(pages, statuses)
        ]
    result = accepted_pages(
        spark, write_tables(tmp_path, page_captures=captures[::-1] * 2)
    )
    assert collect_sorted_values(
        result, "neighborhood", "page_num", "status"
    ) == sorted(expected)


def test_pagination_stops_at_page_cap(spark, tmp_path):
    captures = [capture(page_num=n) for n in range(1, 103)]
    captures += [
        capture(neighborhood="B", page_num=n, next_enabled=n < 100)
        for n in range(1, 101)
    ]
    neighborhoods = [neighborhood("A", site_id=None), neighborhood("B")]
    data_dir = write_tables(
        tmp_path, page_captures=captures, neighborhoods=neighborhoods
    )
    assert collect_sorted_values(
        recollection_worklist(spark, data_dir), "pages", "state", "request"
    ) == [
        (100, "capped", "City A"),
        (100, "complete", None),
    ]
