"""Edge-case input tables. All values are synthetic, and the corruption is deliberate."""

import random
from datetime import datetime, timedelta

from deedmill.schema import FIELDS, NEIGHBORHOOD_HEADER
from tests.support import builders

_LISTED_NEIGHBORHOODS = [
    builders.neighborhood("A", "1", "עיר"),
    builders.neighborhood("A_B", "01", "עיר"),
    builders.neighborhood("007", "1", "עיר"),
    builders.neighborhood("_100% a+b.c", "3", "New Town"),
    builders.neighborhood("ג'ת: [1]*", None, "New Town"),
    builders.neighborhood("north/%2F", "5", "New Town"),
    builders.neighborhood("never visited", "6", "Ghost"),
]
_VISITED_NEIGHBORHOODS = [row["neighborhood"] for row in _LISTED_NEIGHBORHOODS[:-1]] + [
    "no longer listed"
]

_RTL = "\N{RIGHT-TO-LEFT MARK}"
_LTR = "\N{LEFT-TO-RIGHT MARK}"
_COMMON_EDGE_VALUES = [
    None,
    "",
    " ",
    "NA",
    "-",
    "0",
    _RTL,
    "\x1c\xa0",
    "nan ",
    "٣",
    "1\n",
]
_FIELD_EDGE_VALUES = {
    "address": [
        *('רש"י 4, כניסה ב', "a-b", "a", f"{_RTL}הגפן 1"),
        *("x\r\ny 2", " (note)", "😀\t 5א", "12"),
    ],
    "area_sqm": ["1,020", "84.50", "0.0", "8 0", ".5", "5.", "1e2", "-4"],
    "deal_date": [
        "31/02/2020",
        "29/02/2020",
        "1/2/2020",
        "01/01/1899",
        "31/12/2099",
        "c",
        "b-c",
    ],
    "price": [
        f"{_RTL}1,005,000\xa0₪",
        "999999999999",
        "9999999999999",
        "3.0",
        "3.5",
        "1,010,000",
    ],
    "parcel": [
        "0-0-0",
        "007-01-1",
        "7-1",
        f"{_LTR}7-2-1",
        "-".join(["9" * 9] * 3),
        "7-1-1-1",
    ],
    "property_type": [" דירה", "חנות", "unknown"],
    "rooms": ["3.5", "3.0", "null", "+3"],
    "floor": ["קרקע", "-1", "2,3", "1000", "-0", " קרקע "],
    "year_built": ["1987.0", "1987.00", "N/A"],
    "price_per_sqm": ["₪", "1,2,3"],
    "building_floors": ["00", "12"],
}
_DATES = ["01/02/2018", "01/02/2020", "02/02/2020", "15/07/2020", "09/09/2020"]
_URLS = [
    None,
    "https://deals.example/",
    "https://deals.example/?view=neighborhood&id=1&page=deals",
    "https://deals.example/?sid=3&id=01&id=1#top",
    "https://deals.example/?id=&x=a b",
    "https://deals.example/?ID=1&id",
    "https://deals.example/#?id=3",
    "https://deals.example/?next=?id=1&id=%33",
    "?id=3",
]
_MALFORMED_JSON = [
    None,
    "",
    "null",
    '"text"',
    "[1]",
    "[null]",
    "[[]]",
    "[{}] trailing",
    "{} {}",
    '{}, "x": 1',
    '[{}], "x": [1]',
    '{"data": null}',
    '{"data": {}}',
    '{"data": ""}',
    '{"data": [{}, "x"]}',
    "{'data': []}",
    '{"data": [{"כתובת": "line\nbreak"}]}',
]
_SPARSE_JSON = [
    "{}",
    " \n[]\n",
    "[{}]",
    '{"data": [{"unknown": {"data": null}, "כתובת": null}], "seen_hashes": null}',
    '{"seen_hashes": ["x", null, "x", "", "[\\"]"], "record_count": 0}',
    '{"data": [], "seen_hashes": 5, "record_count": "many"}',
    '{"data": [], "record_count": 0}',
]


def write_edge_case_tables(data_dir, seed=1):
    """Write the edge-case tables to a new data directory and return its path."""
    rng = random.Random(seed)
    rows = [
        _random_listing_row(rng, page, n)
        for page in _random_pages(rng)
        for n in range(-1, 5)
    ]
    stalled_rows = [
        row | {"page_num": row["page_num"] + n} for row in rows[:18] for n in (200, 300)
    ]
    stalled_rows += [
        row | {"page_num": page}
        for row in rows[:6]
        for page in (500, 501, 502, 504, 505)
    ]
    deal_records = [
        builders.record(_random_deal(rng), **page, row_idx=row_idx, tx_idx=tx_idx)
        for page in _random_pages(rng)
        for row_idx in range(1, 8)
        for tx_idx in range(rng.randint(1, 2))
    ]
    colliding_keys = [
        ("a-b", "c"),
        ("a", "b-c"),
        ("a", "b-c"),
        (None, "-"),
        ("-", ""),
        ("", "-"),
    ]
    deal_records += builders.records(
        (
            builders.deal(address=address, deal_date=date)
            for address, date in colliding_keys
        ),
        run_id=5,
    )
    stored_deals = [
        {name: text or None for name, text in _random_deal(rng).items()}
        | {"neighborhood": name}
        for name in rng.choices(_VISITED_NEIGHBORHOODS, k=150)
    ]
    return builders.write_tables(
        data_dir,
        neighborhoods=_LISTED_NEIGHBORHOODS,
        page_captures=_shuffle_with_duplicates(
            rng, [_random_capture(rng, page) for page in _random_pages(rng)]
        ),
        listing_rows=_shuffle_with_duplicates(rng, rows + stalled_rows),
        deal_records=_shuffle_with_duplicates(rng, deal_records),
        stored_deals=_shuffle_with_duplicates(rng, stored_deals),
        checkpoint_files=_random_checkpoint_files(rng),
        csv_files=_random_csv_files(rng),
    )


def _shuffle_with_duplicates(rng, rows):
    """Return the rows shuffled with duplicates, skewed so one row makes up a third of the result."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rng.choice(rows)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _biased_choice(rng, default, *alternatives):
    return default if rng.random() < 0.88 else rng.choice(alternatives)


def _random_deal(rng):
    number = rng.randrange(60)
    fields = builders.deal(
        address=f"{['הגפן', 'הזית', 'דרך 25'][number % 3]} {number % 5}",
        area_sqm=str([64, 80, 100, 101][number % 4]),
        deal_date=_DATES[number % 7 % 5],
        price=f"{1_000_000 + 5_000 * (number % 11):,}",
        parcel=f"7-{number % 9}-{number % 2}",
    )
    return {
        name: _biased_choice(
            rng, fields[name], *_COMMON_EDGE_VALUES, *_FIELD_EDGE_VALUES[name]
        )
        for name in FIELDS
    }


def _random_pages(rng):
    # DST starts on this date in the test time zone, so clocks skip from 02:00 to 03:00.
    start = datetime(2025, 3, 28, 1)
    return [
        {
            "run_id": run_id,
            "neighborhood": name,
            "page_num": page_num,
            "captured_at": start + timedelta(minutes=rng.randrange(180)),
        }
        for name in _VISITED_NEIGHBORHOODS
        for run_id in rng.sample([-1, 0, 9, 10, 2**62], 3)
        for page_num in [1, 2, 3, 4, rng.choice([0, -1, 6, 100, 101, 2**31 - 1])]
        if rng.random() < 0.92
    ]


def _random_listing_row(rng, page, row_idx):
    history = rng.choices(
        ["03/04/2010", "500,000", " 1 ", "", " ", None], k=rng.randrange(8)
    )
    row = builders.listing_row(_random_deal(rng), history, **page, row_idx=row_idx)
    return row | {
        "cells": _biased_choice(rng, row["cells"], None, [], row["cells"][:3]),
        "has_arrow": _biased_choice(rng, True, False, None),
        "detail_cells": _biased_choice(
            rng, row["detail_cells"], None, [], row["detail_cells"][:4]
        ),
        "error": _biased_choice(rng, None, "", "timed out"),
    }


def _random_capture(rng, page):
    html = builders.page_html(
        _random_listing_row(rng, page, n) for n in range(rng.randrange(7))
    )
    truncated_html = html[: html.index(">", rng.randrange(len(html) - 1)) + 1]
    city = next(
        (
            row["city"]
            for row in _LISTED_NEIGHBORHOODS
            if row["neighborhood"] == page["neighborhood"]
        ),
        "",
    )
    search_text = f"{city} {page['neighborhood']}"
    return page | {
        "url": rng.choice(_URLS),
        "search_text": _biased_choice(
            rng,
            search_text if page["run_id"] in (0, 9) else None,
            None,
            search_text,
            "",
        ),
        "html": _biased_choice(
            rng,
            html,
            None,
            "",
            truncated_html,
            f"<!-- {html} -->",
            html.replace('"', "'"),
        ),
        "loaded": _biased_choice(rng, True, False, None),
        "next_enabled": _biased_choice(rng, True, False, None),
    }


def _random_checkpoint_files(rng):
    files = []
    for name in _VISITED_NEIGHBORHOODS[:-1]:
        deals = [_random_deal(rng) for _ in range(25)]
        for counter in (8, 9, 10):
            sampled_deals = rng.choices(deals, k=rng.randrange(25))
            full_json = builders.checkpoint_json(sampled_deals)
            variants = [
                full_json,
                full_json[: rng.randrange(len(full_json))],
                builders.checkpoint_json(sampled_deals, legacy=True),
                builders.checkpoint_json(sampled_deals, seen_hashes=None),
                builders.checkpoint_json(
                    sampled_deals, seen_hashes=list(map(builders.key_of, deals[:9]))
                ),
            ]
            files.append(
                builders.checkpoint_file(rng.choice(variants), name, counter=counter)
            )
    for number, content in enumerate(_MALFORMED_JSON + _SPARSE_JSON):
        files.append(
            builders.checkpoint_file(content, f"only\n{number}", counter="007")
        )
    invalid_counters = ["final", "1" * 19, "1.json.bak", "٣"]
    for name, counter in [("", 1), *(("A", counter) for counter in invalid_counters)]:
        files.append(builders.checkpoint_file("[{}]", name, "20990101_000000", counter))
    return files


def _random_csv_files(rng):
    paths = [
        "עיר/A.csv",
        "עיר/A.v2.csv",
        "עיר/_A.csv",
        "עיר/007.csv",
        "New Town/A_B.csv",
    ]
    paths += [
        "עיר/A.CSV",
        "עיר/old/A.csv",
        "A.csv",
        "/A.csv",
        "עיר/.csv",
        "עיר/A.csv\n",
    ]
    files = []
    for index, path in enumerate(paths):
        field_names = [
            *rng.sample(FIELDS, rng.randint(7, 11)),
            *rng.sample(FIELDS, rng.randrange(2)),
        ]
        extra_headers = rng.sample([NEIGHBORHOOD_HEADER, "notes", ""], rng.randrange(3))
        lines = [
            [builders.HEADERS[FIELDS.index(name)] for name in field_names]
            + extra_headers
        ]
        for fields in (_random_deal(rng) for _ in range(30)):
            line = [fields[name] for name in field_names] + ["5"] * len(extra_headers)
            lines.append(_biased_choice(rng, line, [], [""], line[:3], [*line, ""]))
        text = rng.choice([builders.BOM, "", "\n"]) + builders.csv_text(lines)
        suffix = rng.choice(["", 'a"b,"c"d', 'x,"cut off\r\nhere""'])
        modified_at = builders.NOON - timedelta(index % 2 * 400)
        files.append(builders.csv_file(text + suffix, path, modified_at))
    for number, content in enumerate(
        [None, "", builders.BOM, builders.deals_csv([]), "\r\n"]
    ):
        files.append(builders.csv_file(content, f"Empty/{number}.csv"))
    files.append(builders.csv_file(None, "Null/0.csv"))
    return [*files, builders.csv_file("n\n1\n-2", "Int/0.csv")]
