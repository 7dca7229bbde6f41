"""Builders for small test inputs. All names, addresses and prices are synthetic."""

import csv
import hashlib
import io
import json
from datetime import datetime
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq

from deedmill.schema import FIELD_HEADERS, FIELDS, KEY_FIELDS, TABLE_SCHEMAS

NOON = datetime(2025, 3, 1, 12)
HEADERS = list(FIELD_HEADERS.values())
BOM = "\N{BYTE ORDER MARK}"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table_name, rows):
    """Write dictionaries as a Parquet file with the schema of an input table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def deal(number=1, **changes):
    """Build the eleven fields of a deal. Each ``number`` produces a distinct deal."""
    values = [
        f"הגפן {number}",
        "80",
        "01/02/2020",
        "1,000,000",
        f"7-{number}-1",
        "דירה",
        "3",
        "2",
    ]
    return dict(zip(FIELDS, [*values, "1990", "12,500", "4"])) | changes


def key_of(fields):
    composite_key = "-".join(fields.get(name) or "" for name in KEY_FIELDS)
    return hashlib.md5(composite_key.encode()).hexdigest()


def neighborhood(name="A", site_id="1", city="City"):
    return {"neighborhood": name, "site_id": site_id, "city": city}


def _with_page_defaults(**values):
    return {
        "run_id": 1,
        "neighborhood": "A",
        "page_num": 1,
        "captured_at": NOON,
    } | values


def record(fields, **position):
    return _with_page_defaults(row_idx=1, tx_idx=0) | fields | position


def records(deals, **position):
    """Build records for the given deals as consecutive rows of one page."""
    return [record(fields, row_idx=n, **position) for n, fields in enumerate(deals, 1)]


def listing_row(fields, history=(), **changes):
    values = [fields[name] for name in FIELDS]
    details = ["", "", "", *values[8:], "", "", *history]
    row = _with_page_defaults(
        row_idx=1, cells=["#", *values[:8]], has_arrow=True, detail_cells=details
    )
    return row | changes


def page_html(rows):
    """Render an HTML page with a header and the given listing rows, with details expanded."""

    def render_cells(css_class, texts):
        return "".join(
            f'<td class="{css_class}">{escape(text or "")}</td>' for text in texts or []
        )

    markup = [
        '<html><body><table class="wide mainTable"><tr class="mainTable__row"></tr>'
    ]
    for row in rows:
        arrow = '<i class="collapseArrow"></i>' if row["has_arrow"] else ""
        main_cells = render_cells("mainTable__cell", row["cells"])
        markup.append(f'<tr class="mainTable__row">{main_cells}{arrow}</tr>')
        if row["detail_cells"] is not None:
            detail_cells = render_cells("innerTable__cell", row["detail_cells"])
            markup.append(f'<tr class="innerTablesContainer">{detail_cells}</tr>')
    return "\n".join([*markup, "</table></body></html>"])


def capture(deals=(), **changes):
    html = page_html(map(listing_row, deals))
    return _with_page_defaults(html=html, loaded=True, next_enabled=True) | changes


def checkpoint_json(deals, legacy=False, **changes):
    data = [
        {FIELD_HEADERS[name]: value for name, value in fields.items()}
        for fields in deals
    ]
    keys = sorted({key_of(fields) for fields in deals})
    checkpoint = {
        "data": data,
        "seen_hashes": keys,
        "timestamp": "",
        "record_count": len(data),
    }
    return json.dumps(
        data if legacy else checkpoint | changes, ensure_ascii=False, indent=2
    )


def checkpoint_file(content, name="A", stamp="20240101_000000", counter=1):
    file_name = f"checkpoint_{name}_{stamp}_{counter}.json"
    return {"file_name": file_name, "content": content, "modified_at": NOON}


def csv_text(rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def deals_csv(deals):
    return BOM + csv_text([HEADERS, *(fields.values() for fields in deals)])


def csv_file(content, path="City/A.csv", modified_at=NOON):
    return {"file_path": path, "content": content, "modified_at": modified_at}


def read_csv(path):
    """Read the rows of a CSV file, asserting that it starts with exactly one byte-order mark."""
    text = path.read_bytes().decode()
    assert text.startswith(BOM) and not text.startswith(2 * BOM)
    return list(csv.reader(io.StringIO(text[1:], newline="")))
