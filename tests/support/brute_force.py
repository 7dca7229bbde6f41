"""Slow, sequential standard-library reference implementations of jobs that SQL cannot express."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from deedmill.schema import FIELDS, KEY_FIELDS, PAGE_KEY
from deedmill.statements import load_statement
from tests.support.builders import key_of
from tests.support.compare import run_sql


@dataclass(eq=False)
class _Element:
    name: str
    classes: list
    children: list = field(default_factory=list)

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, _Element):
                yield from child.descendants()

    def find(self, *classes):
        elements = (node for node in self.descendants() if isinstance(node, _Element))
        return [element for element in elements if set(classes) & set(element.classes)]

    def texts(self, css_class):
        return [element.text() for element in self.find(css_class)]

    def text(self):
        fragments = (
            node if isinstance(node, str) else "\0" * (node.name == "br")
            for node in self.descendants()
        )
        return (
            re.sub("[ \t\n\f\r]+", " ", "".join(fragments)).replace("\0", "\n").strip()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [_Element("", [])]

    def handle_starttag(self, tag, attrs):
        classes = next((value for name, value in attrs if name == "class"), None) or ""
        element = _Element(tag, classes.split())
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "input", "meta", "hr", "link"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_table_rows(html):
    """Build a full DOM tree and return the rows of the first deal table, or ``None`` if absent."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    tables = builder.open[0].find("mainTable")
    if not tables:
        return None
    rows = []
    for element in tables[0].find("mainTable__row", "innerTablesContainer"):
        if "mainTable__row" in element.classes:
            arrows = element.find("collapseArrow")
            cells = element.texts("mainTable__cell")
            rows.append(
                {"cells": cells, "has_arrow": bool(arrows), "detail_cells": None}
            )
        elif rows and rows[-1]["detail_cells"] is None:
            rows[-1]["detail_cells"] = element.texts("innerTable__cell")
    return rows


def captures(data_dir):
    """Return the distinct page captures in collection order."""
    return run_sql(
        data_dir, "SELECT DISTINCT * FROM page_captures ORDER BY run_id, page_num"
    )


def get_accepted_captures(data_dir):
    """Yield the captures reachable by paginating through each visit, in collection order."""
    next_page_by_visit = {}
    for page in captures(data_dir):
        visit_key = page["run_id"], page["neighborhood"]
        is_next = page["page_num"] == next_page_by_visit.get(visit_key, 1) <= 100
        if is_next and page["loaded"] and parse_table_rows(page["html"]) is not None:
            if page["next_enabled"]:
                next_page_by_visit[visit_key] = page["page_num"] + 1
            yield page


def extract_page_records(page, include_undated=False):
    """Yield the deal records of a page capture, in order."""
    for row_idx, row in enumerate(parse_table_rows(page["html"])):
        if row_idx == 0 or not row["has_arrow"]:
            continue
        details = (
            [None] * 6
            if row["detail_cells"] is None
            else row["detail_cells"] + [""] * 9
        )
        deals = [dict(zip(FIELDS, (row["cells"] + [""] * 9)[1:9] + details[3:6]))]
        for date, price in zip(details[8::2], details[9::2]):
            if not (date or (price and include_undated)):
                break
            main_deal = deals[0]
            sale = {
                "deal_date": date or main_deal["deal_date"],
                "price": price or main_deal["price"],
            }
            deals.append(main_deal | sale)
        for tx_idx, fields in enumerate(deals):
            position = {name: page[name] for name in PAGE_KEY} | {
                "row_idx": row_idx,
                "tx_idx": tx_idx,
            }
            yield position | fields


def get_deduplicated_page_records(data_dir):
    """Return the first record per neighborhood and key across all accepted pages."""
    first_records = {}
    for page in get_accepted_captures(data_dir):
        for record in extract_page_records(page):
            key = key_of(record)
            first_records.setdefault(
                (record["neighborhood"], key), record | {"key_hash": key}
            )
    return list(first_records.values())


def collect(data_dir, by_search=False):
    """Simulate a collection session by neighborhood and return its ordered records and counts."""
    pages = list(get_accepted_captures(data_dir))
    restored_records = run_sql(
        data_dir, load_statement("restore_checkpoint_records") + " ORDER BY record_num"
    )
    restored_keys = run_sql(data_dir, load_statement("restore_seen_keys"))
    records, report = [], []
    for neighborhood in run_sql(data_dir, "FROM neighborhoods"):
        if not by_search and neighborhood["site_id"] is None:
            continue
        name = neighborhood["neighborhood"]
        search_text = f"{neighborhood['city']} {name}" if by_search else None
        matched_pages = [
            p
            for p in pages
            if p["neighborhood"] == name and p["search_text"] == search_text
        ]
        candidates = [
            row | {"origin": "checkpoint"}
            for row in restored_records
            if row["neighborhood"] == name
        ]
        seen_keys = {
            row["key_hash"] for row in restored_keys if row["neighborhood"] == name
        }
        counts = Counter(existing=len(candidates), added=0, duplicates=0)
        for record in (
            record
            for page in matched_pages
            for record in extract_page_records(page, by_search)
        ):
            is_new = key_of(record) not in seen_keys
            counts["added" if is_new else "duplicates"] += 1
            if is_new:
                seen_keys.add(key_of(record))
                candidates.append(record | {"origin": "page"})
        deduplicated = {}
        for row in candidates if matched_pages else []:
            deduplicated.setdefault(tuple(row[name] for name in KEY_FIELDS), row)
        columns = ("neighborhood", *FIELDS, "origin")
        records += [
            {name: row[name] for name in columns} for row in deduplicated.values()
        ]
        final_count = len(deduplicated) if matched_pages else len(candidates)
        status = (
            "failed" if not matched_pages else "written" if deduplicated else "empty"
        )
        counts.update(removed=len(candidates) - final_count, records=final_count)
        report.append({"neighborhood": name, "status": status, **counts})
    totals = {name: sum(row[name] for row in report) for name in list(report[0])[2:]}
    return records, [*report, {"neighborhood": None, "status": "total", **totals}]
