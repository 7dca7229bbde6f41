"""Read large CSV files in parallel blocks, with support for multiline fields.

Whether a line break ends a record depends on all preceding quotes. A first pass computes each
block's quote state transition, a window function propagates the state through the file, and a
second pass splits at record boundaries. Single-block files are read only once.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from deedmill.functions import csv_text
from deedmill.sources.file_source import BLOCK_BYTES, split_into_blocks, with_content

_MAX_HEADER_BYTES = 1024 * 1024
_INITIAL_READ_BYTES = 4096

_HEADER = re.compile(
    rf"(?:{csv_text.BYTE_ORDER_MARK})?+[\r\n]*+{csv_text.RECORD_PATTERN}[\r\n]".encode()
)
_REST_OF_LINE = re.compile(rb"[^\r\n]*+[\r\n]")
_REST_OF_QUOTED_RECORD = re.compile(
    rf'{csv_text.QUOTED_CONTENT_PATTERN}"[^,\r\n]*+(?:,{csv_text.FIELD_PATTERN})*+[\r\n]'.encode()
)

# An odd number of quotes after ordinary text either closes a quoted field or is literal text, so
# what follows is unquoted regardless of the previous state. Any other quote toggles the state.
_UP_TO_LAST_CLOSING_QUOTE = re.compile(rb'(?s).*[^,\r\n"](?:"")*+"')


def read_csv_files(
    files: DataFrame, location: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``block`` and ``content`` (the header plus complete records) to (path, size) rows."""
    blocks = split_into_blocks(files, block_bytes)
    transitions = with_content(
        blocks.filter("block > 0"), location, partial(survey_block, block_bytes)
    )
    reset_count = "count_if(content IN ('closes', 'opens')) OVER (PARTITION BY path ORDER BY block)"
    toggle_count = "count_if(content IN ('opens', 'flips')) OVER (PARTITION BY path, run ORDER BY block)"
    subsequent_blocks = transitions.selectExpr("*", f"{reset_count} AS run").selectExpr(
        *blocks.columns, f"{toggle_count} % 2 = 1 AS is_quoted"
    )
    blocks_with_state = subsequent_blocks.union(
        blocks.filter("block = 0").selectExpr("*", "false")
    )
    read_block = partial(read_csv_block, block_bytes)
    return with_content(blocks_with_state, location, read_block, "is_quoted").drop(
        "is_quoted"
    )


def survey_block(block_bytes: int, file: pa.NativeFile, block: int) -> bytes:
    """Return the quote state transition of the lines that start in the previous block."""
    body_start = _find_body_start(file, block_bytes)
    start, end = (
        _find_line_start(file, body_start, index * block_bytes)
        for index in (block - 1, block)
    )
    return get_quote_transition(file.read_at(end - start, start))


def get_quote_transition(lines: bytes) -> bytes:
    """Return the text's quote state transition: ``closes``, ``opens``, ``keeps`` or ``flips``."""
    closing_match = _UP_TO_LAST_CLOSING_QUOTE.match(lines, 0, lines.rfind(b'"') + 1)
    quote_parity = lines.count(b'"', closing_match.end() if closing_match else 0) % 2
    return ((b"closes", b"opens") if closing_match else (b"keeps", b"flips"))[
        quote_parity
    ]


def is_quoted_after(before: bool, effect: bytes) -> bool:
    """Return the quote state after applying a transition from ``get_quote_transition``."""
    return {b"closes": False, b"opens": True, b"keeps": before, b"flips": not before}[
        effect
    ]


def read_csv_block(
    block_bytes: int, file: pa.NativeFile, block: int, is_quoted: bool
) -> bytes | None:
    """Read the header and the records that start in a block.

    ``is_quoted`` indicates whether the block's first line starts inside a quoted field. Returns
    ``None`` if no record starts in the block, unless it is the first block.
    """
    body_start = _find_body_start(file, block_bytes)
    start, end = (
        _find_line_start(file, body_start, index * block_bytes)
        for index in (block, block + 1)
    )
    if is_quoted:
        start = _find_match_end(file, _REST_OF_QUOTED_RECORD, start, end)
    if block and start == end:
        return None
    lines = file.read_at(end - start, start)
    if is_quoted_after(False, get_quote_transition(lines)):
        lines += file.read_at(
            _find_match_end(file, _REST_OF_QUOTED_RECORD, end, file.size()) - end, end
        )
    return file.read_at(body_start, 0) + lines


def _find_body_start(file: pa.NativeFile, block_bytes: int) -> int:
    """Return the header's end offset, or the file size for a single block or unterminated header."""
    header_match = file.size() > block_bytes and _HEADER.match(
        file.read_at(_MAX_HEADER_BYTES, 0)
    )
    return header_match.end() if header_match else file.size()


def _find_line_start(file: pa.NativeFile, body_start: int, offset: int) -> int:
    """Return the first line start at or after ``offset``, but no earlier than ``body_start``."""
    if offset <= body_start:
        return body_start
    return _find_match_end(
        file, _REST_OF_LINE, min(offset - 1, file.size()), file.size()
    )


def _find_match_end(
    file: pa.NativeFile, pattern: re.Pattern[bytes], offset: int, limit: int
) -> int:
    """Return the end of the match starting at ``offset``, or ``limit`` if none ends by then."""
    read_size = _INITIAL_READ_BYTES
    while not (
        match := pattern.match(file.read_at(min(read_size, limit - offset), offset))
    ):
        if offset + read_size >= limit:
            return limit
        read_size *= 2
    return offset + match.end()
