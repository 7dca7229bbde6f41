"""Read and write CSV exports: ``CITY/NEIGHBORHOOD.csv``, with Hebrew headers and a byte-order mark.

Files come from an export directory or from the ``csv_files`` table, which stores such a directory
as one row per file. A flat directory, such as the output of a collection run, is treated as a
single city named after the directory.
"""

import csv
import io
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions import csv_text
from deedmill.functions.file_names import (
    escape_slashes,
    extract_export_path_part,
    is_export_path,
    is_flat_export_path,
    unescape_slashes,
)
from deedmill.functions.sql import apply_to_columns, pushdown_barrier, literal
from deedmill.functions.text import empty_as_null, missing_as_null
from deedmill.joins import lookup_join
from deedmill.schema import FIELD_HEADERS, FIELDS, NEIGHBORHOOD_HEADER
from deedmill.sources.csv_blocks import read_csv_files
from deedmill.sources.file_sink import FileLayout, WriteResult, write_files
from deedmill.sources.file_source import BLOCK_BYTES, list_files, read_files
from deedmill.sources.inputs import has_table, read_table
from deedmill.sources.storage import open_folder
from deedmill.workspace import stage

logger = logging.getLogger(__name__)

NEIGHBORHOOD_FILE = f"concat({escape_slashes('neighborhood')}, '.csv')"
CITY_AND_NEIGHBORHOOD_FILE = (
    f"concat({escape_slashes('city')}, '/', {NEIGHBORHOOD_FILE})"
)

COMBINED_SUFFIX = "_combined.csv"
MERGED_SUFFIX = "_merged.csv"

_HEADERS = FIELD_HEADERS | {"neighborhood": NEIGHBORHOOD_HEADER}


def select_archived_exports(files_df: DataFrame) -> DataFrame:
    """Select the exports from ``csv_files`` rows, adding city, neighborhood and ``block`` 0."""
    return files_df.filter(is_export_path("file_path")).selectExpr(
        "file_path",
        *(
            f"{extract_export_path_part('file_path', part)} AS {part}"
            for part in ("city", "neighborhood")
        ),
        "modified_at",
        "0 AS block",
        "content",
    )


def list_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the exports currently in the city subdirectories, for ``read_listed_exports``."""
    return list_files(spark, export_dir, recursive=True).filter(is_export_path("path"))


def read_listed_exports(
    listing: DataFrame, export_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed exports, splitting large files into blocks.

    The output has the same schema as that of ``select_archived_exports``.
    """
    default_city = (
        open_folder(listing.sparkSession, export_dir).path.rpartition("/")[2]
        or "unknown"
    )
    city_path_expr = f"if({is_flat_export_path('path')}, concat({literal(default_city)}, '/', path), path)"
    return read_csv_files(listing, export_dir, block_bytes).selectExpr(
        "path AS file_path",
        *(
            f"{unescape_slashes(extract_export_path_part(city_path_expr, part))} AS {part}"
            for part in ("city", "neighborhood")
        ),
        "modified_at",
        "block",
        "content",
    )


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exports from a ``csv_files`` table, city subdirectories or a flat single-city directory.

    Output files of the combine and merge jobs are always excluded.
    """
    if has_table(spark, data_dir, "csv_files"):
        return select_archived_exports(read_table(spark, data_dir, "csv_files"))
    is_job_output = (
        f"endswith(path, '{COMBINED_SUFFIX}') OR endswith(path, '{MERGED_SUFFIX}')"
    )
    flat_exports_df = list_files(spark, data_dir).filter(
        f"{is_flat_export_path('path')} AND NOT ({is_job_output})"
    )
    city_exports_df = list_exports(spark, data_dir)
    if city_exports_df.isEmpty():
        return read_listed_exports(flat_exports_df, data_dir)
    if skipped_count := flat_exports_df.count():
        logger.warning(
            "%d CSV file(s) beside the city folders of %s have no city",
            skipped_count,
            data_dir,
        )
    return read_listed_exports(city_exports_df, data_dir)


def parse(files_df: DataFrame) -> DataFrame:
    """Parse CSV ``content``, replacing it with ``header``, ``records`` and ``rejects`` columns.

    Each record is an array of values and may have fewer fields than the header. Records with too
    many fields or an unclosed quote go to ``rejects`` instead, as (line, reason).
    """
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    reason_expr = """CASE
        WHEN place = 0 THEN 'header'
        WHEN is_cut_off AND place + 1 = size(lines) THEN 'unclosed_quote'
        WHEN size(rows[place]) > size(rows[0]) THEN 'too_many_fields'
    END"""
    classified_lines_expr = f"transform(lines, (line, place) -> named_struct('line', line, 'reason', {reason_expr}))"
    return (
        files_df.selectExpr(
            *passthrough_columns, f"{csv_text.split_records('content')} AS lines"
        )
        .selectExpr(
            "*",
            pushdown_barrier(
                rows=f"transform(lines, line -> {csv_text.split_fields('line')})",
                is_cut_off=csv_text.has_unclosed_quote("try_element_at(lines, -1)"),
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "coalesce(get(rows, 0), array()) AS header",
            f"filter(rows, (row, place) -> {reason_expr} IS NULL) AS records",
            f"filter({classified_lines_expr}, line -> line.reason != 'header') AS rejects",
        )
    )


def extract_deals(
    parsed_df: DataFrame,
    *carried: str,
    fields: Sequence[str] = FIELDS,
    clean: Callable[[str], str] = missing_as_null,
) -> DataFrame:
    """Explode parsed files into rows with the ``carried`` columns, ``record_num`` and ``fields``.

    ``record_num`` starts at 1 in each block. Each field is read from the first column with a
    matching header. By default, empty values and missing-value tokens become null. Types are not
    inferred, so other text is preserved and ``3`` never becomes ``3.0``.
    """
    index_exprs = (
        f"int(array_position(header, {literal(_HEADERS[field])})) - 1 AS {field}_at"
        for field in fields
    )
    return (
        parsed_df.selectExpr(*carried, *index_exprs, "records")
        .selectExpr("* EXCEPT (records)", "posexplode_outer(records)")
        .filter("pos IS NOT NULL")
        .selectExpr("*", *(f"get(col, {field}_at) AS {field}" for field in fields))
        .selectExpr(
            *carried, "pos + 1L AS record_num", *apply_to_columns(clean, fields)
        )
    )


def write_deal_files(
    deals_df: DataFrame,
    location: str,
    order: Sequence[str],
    columns: Sequence[str] = FIELDS,
) -> WriteResult:
    """Write each deal to the CSV file given by its ``path`` column, sorted by ``order``."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator=csv_text.LINE_END).writerow(
        map(_HEADERS.get, columns)
    )
    header = csv_text.BYTE_ORDER_MARK + header_buffer.getvalue()
    layout = FileLayout(lambda path, counts: "" if counts else header)
    return write_files(deals_df, location, order, csv_text.format_line(columns), layout)


def read_back(
    files_df: DataFrame,
    location: str,
    block_bytes: int = BLOCK_BYTES,
    columns: Sequence[str] = FIELDS,
) -> DataFrame:
    """Read written files as (path, record_num, ``columns``), converting only empty values to null.

    Record numbers are offset by the record counts of preceding blocks, which avoids shuffling a
    large file into one partition. Its blocks are parsed once and staged for reuse in those counts.
    """
    files_df = files_df.select("path", "size")
    is_large = f"size > {block_bytes}"
    small_files_df = files_df.filter(f"NOT {is_large}")
    large_files_df = files_df.filter(is_large)
    with_offsets_df = parse(read_files(small_files_df, location)).selectExpr(
        "*", "0L AS offset"
    )
    if not large_files_df.isEmpty():
        parsed_df = parse(read_csv_files(large_files_df, location, block_bytes))
        blocks_df = stage(parsed_df.selectExpr("*", "size(records) AS n"))
        offsets_df = blocks_df.selectExpr(
            "path",
            "block",
            "sum(n) OVER (PARTITION BY path ORDER BY block) - n AS offset",
        )
        with_offsets_df = with_offsets_df.unionByName(
            lookup_join(blocks_df.drop("n"), offsets_df, ["path", "block"])
        )
    return extract_deals(
        with_offsets_df, "path", "offset", fields=columns, clean=empty_as_null
    ).selectExpr("path", "offset + record_num AS record_num", *columns)
