"""Combine a city's CSV files with differing schemas into one file with all their columns."""

from pyspark.sql import DataFrame

from deedmill.functions import csv_text
from deedmill.functions.file_names import escape_slashes
from deedmill.functions.sql import exprs, comma_separated, literal
from deedmill.functions.text import missing_as_null
from deedmill.joins import lookup_join
from deedmill.schema import FIELD_HEADERS, FIELDS, NEIGHBORHOOD_HEADER
from deedmill.sources.exports import COMBINED_SUFFIX
from deedmill.sources.file_sink import WriteResult, write_files

CITY_FILE = f"concat({escape_slashes('city')}, '{COMBINED_SUFFIX}')"

_FIELD_HEADERS = f"array({comma_separated(map(literal, FIELD_HEADERS.values()))})"
_NEIGHBORHOOD_HEADER = f"array({literal(NEIGHBORHOOD_HEADER)})"

# Rename duplicate columns to NAME.1, NAME.2 and so on, so that they are not dropped.
_COLUMN_NAMES = """if(
    size(array_distinct(header)) = size(header),
    header,
    transform(header, (name, place) -> concat_ws(
        '.', name, nullif(size(filter(slice(header, 1, place), other -> other = name)), 0)
    ))
)"""


def as_parsed_files(deals: DataFrame) -> DataFrame:
    """Add ``header`` and ``records`` to represent each deal as a single-record parsed block."""
    return deals.selectExpr(
        "*",
        f"{_FIELD_HEADERS} AS header",
        f"array(array({comma_separated(FIELDS)})) AS records",
    )


def with_empty_cities(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Add an empty placeholder file for each ``city`` so that its dataset is always written."""
    placeholders = cities.selectExpr(
        "city", "array() AS header", "array() AS records", "'' AS file_path"
    )
    return files.unionByName(placeholders, allowMissingColumns=True)


def write_combined(
    files: DataFrame, output_dir: str, path_expr: str = CITY_FILE
) -> WriteResult:
    """Write each city's parsed files to ``path_expr``, ordered by ``file_path`` and ``place``.

    Known columns present in any of the city's files come first, then extra columns sorted by name,
    then the neighborhood. An input file's own neighborhood column is stale and is dropped. Missing
    values are written as empty fields.
    """
    known_columns = f"array_intersect({_FIELD_HEADERS}, names)"
    extra_columns = (
        f"array_except(names, concat({_FIELD_HEADERS}, {_NEIGHBORHOOD_HEADER}))"
    )
    cities = (
        files.selectExpr("city", f"explode_outer({_COLUMN_NAMES}) AS name")
        .groupBy("city")
        .agg(*exprs("sort_array(collect_set(name)) AS names"))
        .selectExpr(
            "city",
            f"{path_expr} AS path",
            f"concat({known_columns}, {extra_columns}) AS columns",
        )
    )
    header = csv_text.format_header_line(f"concat(columns, {_NEIGHBORHOOD_HEADER})")
    with_column_names = files.selectExpr("*", f"{_COLUMN_NAMES} AS names")
    blocks = lookup_join(
        with_column_names, cities, ["city"], rows_per_salt=1
    ).selectExpr(
        "path",
        "file_path",
        "place",
        "records",
        "transform(columns, name -> int(array_position(names, name)) - 1) AS sources",
        f"concat({csv_text.quote('neighborhood')}, {literal(csv_text.LINE_END)}) AS line_end",
    )
    values = f"transform(sources, source -> {missing_as_null('get(record, source)')})"
    line = f"concat_ws(',', transform({values}, value -> {csv_text.quote('value')}), line_end)"
    # Header rows have a null file_path, so they sort first.
    headers = cities.selectExpr("path", f"{header} AS header")
    return write_files(
        blocks.unionByName(headers, allowMissingColumns=True),
        output_dir,
        order=["file_path", "place"],
        text=f"coalesce(header, array_join(transform(records, record -> {line}), ''))",
    )


def report_files(files: DataFrame) -> DataFrame:
    """Report headers and counts of files, records and rejected records, per file and per city."""
    per_file = files.groupBy("city", "neighborhood", "header").agg(
        *exprs("sum(size(records)) AS records", "sum(size(rejects)) AS rejected")
    )
    levels = """stack(
        2,
        'file', concat(neighborhood, '.csv'), pos,
        'city', NULL, 0
    ) AS (level, file_name, rank)"""
    column_names = "array_compact(sort_array(collect_set(struct(rank, col))).col)"
    once_per_file = "FILTER (WHERE coalesce(pos, 0) = 0)"
    return (
        per_file.selectExpr("*", "posexplode_outer(header)")
        .selectExpr("*", levels)
        .groupBy("level", "city", "file_name")
        .agg(
            *exprs(
                f"count(*) {once_per_file} AS files",
                f"sum(records) {once_per_file} AS records",
                f"sum(rejected) {once_per_file} AS rejected",
                f"{column_names} AS names",
            )
        )
        .selectExpr(
            "* EXCEPT (names)",
            f"if(level = 'file', names, sort_array(array_union(names, {_NEIGHBORHOOD_HEADER})))"
            " AS headers",
        )
    )
