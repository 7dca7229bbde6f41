"""SQL expressions for parsing and formatting CSV that Spark's CSV source cannot handle.

Spark's source maps all files in a directory by column position and cannot read file contents stored
in a column. These expressions let each file be parsed with its own header, in the JVM. A quote
starts quoting only at the start of a field; elsewhere it is literal, as in the Hebrew
abbreviation מ"ר.
"""

from collections.abc import Iterable

from deedmill.functions.sql import comma_separated, literal

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINE_END = "\r\n"

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

_QUOTED_FIELD = rf'(?s)^"({QUOTED_CONTENT_PATTERN})"?+(.*)'
_UNCLOSED_RECORD = rf'^(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
_CHARS_REQUIRING_QUOTES = ',"\r\n'


def split_records(content: str) -> str:
    """Split file content into raw records, header first, skipping the BOM and empty lines."""
    pattern = f"(?!^{BYTE_ORDER_MARK}){RECORD_PATTERN}"
    return f"regexp_extract_all(coalesce({content}, ''), {literal(pattern)}, 0)"


def split_fields(record: str) -> str:
    """Split a record into unquoted field values."""
    quoted, rest = (
        f"regexp_extract(raw, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({quoted}, '""', '"'), {rest})"""
    fields = f"regexp_extract_all(concat(',', {record}), {literal(f',({FIELD_PATTERN})')}, 1)"
    return f"""transform({fields}, raw -> if(startswith(raw, '"'), {unquoted}, raw))"""


def has_unclosed_quote(record: str) -> str:
    """Check whether the record ends inside a quoted field, as can happen in a truncated file."""
    return f"{record} RLIKE {literal(_UNCLOSED_RECORD)}"


def quote(value: str) -> str:
    """Quote a CSV field if needed, doubling embedded quotes. Null becomes an empty string."""
    quoted = f"""concat('"', replace({value}, '"', '""'), '"')"""
    needs_quotes = " OR ".join(
        f"contains({value}, {literal(char)})" for char in _CHARS_REQUIRING_QUOTES
    )
    return f"if({needs_quotes}, {quoted}, coalesce({value}, ''))"


def format_line(values: Iterable[str]) -> str:
    """Format a fixed list of expressions as a CSV line."""
    return f"concat(concat_ws(',', {comma_separated(map(quote, values))}), {literal(LINE_END)})"


def format_array_line(values: str) -> str:
    """Format an array expression as a CSV line."""
    fields = f"transform({values}, value -> {quote('value')})"
    return f"concat(array_join({fields}, ','), {literal(LINE_END)})"


def format_header_line(column_names: str) -> str:
    """Format an array of names as a header with a BOM, which spreadsheets need to show Hebrew."""
    return f"concat({literal(BYTE_ORDER_MARK)}, {format_array_line(column_names)})"
