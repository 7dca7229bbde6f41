"""Jobs that combine neighborhood files into city datasets.

A search returns at most 1,000 deals, so each city is collected by neighborhood and then combined.
Except in ``refresh_city_datasets``, ``data_dir`` may be the export directory itself.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.file_names import (
    escape_slashes,
    is_flat_export_path,
    extract_base_neighborhood,
)
from deedmill.functions.sql import apply_to_columns, exprs, literal
from deedmill.functions.text import missing_as_null
from deedmill.functions.values import parcel_part
from deedmill.joins import lookup_join
from deedmill.operators import quarantine
from deedmill.operators.collection import BY_ID
from deedmill.operators.combine import (
    as_parsed_files,
    report_files,
    with_empty_cities,
    write_combined,
)
from deedmill.operators.dedup import first_per_key_with_aggregates
from deedmill.plans.collect import collect_by_id, read_collection, save_collection
from deedmill.schema import FIELDS, KEY_FIELDS, MAX_PAGES
from deedmill.sources import exports
from deedmill.sources.file_source import list_files
from deedmill.sources.inputs import has_table
from deedmill.sources.storage import open_folder
from deedmill.sources.table import Table
from deedmill.workspace import materialize, run_concurrently, new_scratch_path, stage

logger = logging.getLogger(__name__)

_FILE_COLUMNS = (*FIELDS, "neighborhood")
_COMBINED_COLUMNS = ("city", *_FILE_COLUMNS)

# Maximum number of column names to log; the report contains the full list.
_LOGGED_COLUMNS = 100


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse(exports.read_exports(spark, data_dir))


def combine_city_csvs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each city's files into ``CITY_combined.csv``, matching columns by their headers.

    A deal's neighborhood is the name of its file. Repeats stay. The written file has all columns of
    its inputs, unknown ones too; the returned rows have the known ones. A flat folder of files is
    one city, named after the folder. The tables ``_reports/combine`` and ``_reports/rejected`` are
    written beside the files.

    A rerun replaces the earlier output. A city that an earlier run combined, and that has no files
    any more, is left with a header and no records; no file is ever deleted.
    """
    output_dir = output_dir or new_scratch_path(spark, "combined")
    files = materialize(_read_files(spark, data_dir).selectExpr("*", "block AS place"))
    report = Table(spark, f"{output_dir}/_reports/combine")
    outputs = files
    if report.history():
        outputs = with_empty_cities(files, report.read().filter("level = 'city'"))
    rejected = quarantine.rejected_records(files)
    _, _, counts = run_concurrently(
        spark,
        lambda: write_combined(outputs, output_dir).all_or_raise(),
        lambda: Table(spark, f"{output_dir}/_reports/rejected").replace(rejected),
        lambda: _build_and_log_report(files, data_dir),
    )
    # Overwrite the report last so an interrupted run does not lose the list of cities to truncate.
    report.replace(counts)
    return exports.extract_deals(files, "city", "neighborhood").select(
        *_COMBINED_COLUMNS
    )


def combine_folder(
    spark: SparkSession, data_dir: str, output_file: str | None = None
) -> DataFrame:
    """Combine a directory's top-level ``NAME.csv`` files into one CSV file.

    Files are read as in ``combine_city_csvs``, and each file's records stay contiguous and ordered.
    Any existing output file is excluded from the input and overwritten. Returns the records read
    back from the output, with each one's position within its neighborhood as ``record_num``.
    """
    source = open_folder(spark, data_dir)
    if not source.holds(""):
        raise FileNotFoundError(f"no folder at {data_dir}")
    output_file = output_file or f"{new_scratch_path(spark, 'combined')}/combined.csv"
    output_dir = posixpath.dirname(output_file) or "."
    file_name = posixpath.basename(output_file)
    listing = list_files(spark, data_dir).filter(is_flat_export_path("path"))
    if open_folder(spark, output_dir) == source:
        listing = listing.filter(f"path != {literal(file_name)}")

    parsed = exports.parse(exports.read_listed_exports(listing, data_dir))
    files = materialize(
        parsed.selectExpr("* EXCEPT (city)", "'' AS city", "block AS place")
    )
    outputs = with_empty_cities(files, spark.sql("SELECT '' AS city"))
    rejected = quarantine.rejected_records(files)
    written_files, _, _ = run_concurrently(
        spark,
        lambda: write_combined(outputs, output_dir, literal(file_name)).all_or_raise(),
        lambda: Table(spark, f"{output_dir}/_reports/{file_name}/rejected").replace(
            rejected
        ),
        lambda: _build_and_log_report(files, data_dir),
    )

    records = materialize(
        exports.read_back(written_files, output_dir, columns=_FILE_COLUMNS)
    )
    offsets = records.groupBy("neighborhood").agg(*exprs("min(record_num) AS first"))
    return lookup_join(records, offsets, ["neighborhood"]).selectExpr(
        *_FILE_COLUMNS, "record_num - first + 1 AS record_num"
    )


def combine_collected_folder(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    output_file: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Collect by ID into a flat directory, then combine its files into a single CSV file.

    Both stages log their final counts. Returns the result of ``combine_folder``.
    """
    export_dir = export_dir or new_scratch_path(spark, "exports")
    collect_by_id(spark, data_dir, export_dir, checkpoint_dir)
    return combine_folder(spark, export_dir, output_file)


def _build_and_log_report(files: DataFrame, source: str) -> DataFrame:
    """Build the report for the parsed files, log its totals and return it."""
    report = materialize(report_files(files))
    headers_expr = (
        f"slice(array_distinct(flatten(collect_set(headers))), 1, {_LOGGED_COLUMNS})"
    )
    totals = report.filter("level = 'city'").selectExpr(
        "sum(files)", "sum(records + rejected)", "sum(records)", headers_expr
    )
    num_files, *log_args = totals.first()
    if num_files:
        message = "combining %d files: %d input records, %d output records, columns %s"
        logger.info(message, num_files, *log_args)
    else:
        logger.warning("there are no CSV files to combine in %s", source)
    return report


def combine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input files, records, rejected records and headers, per file and per city."""
    return report_files(_read_files(spark, data_dir))


def refresh_city_datasets(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Run the full pipeline: collect by ID, refresh the neighborhood files and combine each city.

    Refreshed files are written to ``CITY/NEIGHBORHOOD.csv`` under ``export_dir``, and combined
    files to its root. A neighborhood that was not collected keeps its file from that directory,
    falling back to the ``csv_files`` table. Restarting at any point produces the same datasets.

    Returns the combined records; ``refreshed`` flags those from a refreshed file.
    """
    export_dir = export_dir or new_scratch_path(spark, "exports")
    checkpoint_dir = checkpoint_dir or new_scratch_path(spark, "checkpoints")
    collection, existing = run_concurrently(
        spark,
        lambda: read_collection(spark, data_dir, BY_ID, checkpoint_dir, max_pages),
        lambda: materialize(
            exports.parse(_read_existing_exports(spark, data_dir, export_dir))
        ),
    )
    path_expr = exports.CITY_AND_NEIGHBORHOOD_FILE
    collected = collection.records.select("neighborhood").distinct()
    refreshed_keys = stage(
        collection.neighborhoods.join(collected, "neighborhood").drop("site_id")
    )
    refreshed_records = lookup_join(
        collection.records, refreshed_keys, ["neighborhood"]
    )
    unchanged_files = lookup_join(
        existing, refreshed_keys, ["city", "neighborhood"], "left_anti", rows_per_salt=1
    )
    columns = ("city", "neighborhood", "header", "records")
    files = (
        as_parsed_files(refreshed_records)
        .selectExpr(*columns, f"{path_expr} AS file_path", "place")
        .union(unchanged_files.selectExpr(*columns, "file_path", "array(block)"))
    )
    rejected = quarantine.rejected_records(unchanged_files)
    run_concurrently(
        spark,
        lambda: save_collection(collection, export_dir, checkpoint_dir, path_expr),
        lambda: write_combined(files, export_dir).all_or_raise(),
        lambda: Table(spark, f"{export_dir}/_reports/rejected").replace(rejected),
    )
    return refreshed_records.selectExpr(
        "city",
        *apply_to_columns(missing_as_null, FIELDS),
        "neighborhood",
        "true AS refreshed",
    ).union(
        exports.extract_deals(unchanged_files, "city", "neighborhood").selectExpr(
            *_COMBINED_COLUMNS, "false"
        )
    )


def _read_existing_exports(
    spark: SparkSession, data_dir: str, export_dir: str
) -> DataFrame:
    """Read exports from ``export_dir``, filling in missing files from ``csv_files`` if present."""
    listing = exports.list_exports(spark, export_dir)
    if not has_table(spark, data_dir, "csv_files"):
        return exports.read_listed_exports(listing, export_dir)
    archived = exports.read_exports(spark, data_dir)
    if listing.isEmpty():
        return archived
    archived = lookup_join(
        archived, listing.selectExpr("path AS file_path"), ["file_path"], "left_anti"
    )
    return exports.read_listed_exports(listing, export_dir).unionByName(archived)


def merge_split_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate each city's export files into ``CITY_merged.csv``.

    ``_NAME.csv``, ``NAME.v2.csv`` and ``NAME.part2.csv`` all belong to the neighborhood NAME. The
    files overlap, so unlike the combine jobs this deduplicates on address, date, price and parcel,
    keeping the record from the newest file. Records without a date or a valid parcel may match by
    chance, so they are deduplicated only within their neighborhood. Returns the merged records with
    their source ``file_path`` and the number of ``copies`` found in the input.
    """
    files = _read_files(spark, data_dir).selectExpr(
        "* EXCEPT (neighborhood)",
        f"{extract_base_neighborhood('neighborhood')} AS neighborhood",
        "TIMESTAMP_NTZ '1970-01-01' - modified_at AS age",
    )
    has_valid_key = (
        f"deal_date IS NOT NULL AND {parcel_part('parcel', 'block')} IS NOT NULL"
    )
    deals = exports.extract_deals(
        files, "city", "neighborhood", "age", "file_path", "block"
    )
    scoped_deals = deals.selectExpr(
        "*", f"if({has_valid_key}, NULL, neighborhood) AS scope"
    )
    sort_cols = ("file_path", "block", "record_num")
    merged = materialize(
        first_per_key_with_aggregates(
            scoped_deals,
            (*KEY_FIELDS, "city", "scope"),
            ("age", *sort_cols),
            "count(*) AS copies",
        )
    )
    path_expr = f"concat({escape_slashes('city')}, '{exports.MERGED_SUFFIX}')"
    exports.write_deal_files(
        merged.selectExpr("*", f"{path_expr} AS path"),
        output_dir or new_scratch_path(spark, "merged"),
        sort_cols,
        _FILE_COLUMNS,
    ).all_or_raise()
    return merged.select(*_COMBINED_COLUMNS, "file_path", "copies")


def _column_type_expr(
    non_null_count: str, records: str, integer_count: str, numeric_count: str
) -> str:
    return f"""CASE
        WHEN {non_null_count} = 0 THEN 'empty'
        WHEN {integer_count} = {records} THEN 'integer'
        WHEN {numeric_count} = {non_null_count} THEN 'float'
        ELSE 'text'
    END"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type a dataframe reader would infer for each column, per file and per city.

    A single missing value widens an integer column to float, which is how ``3`` becomes ``3.0`` in
    datasets combined by such readers. A single non-numeric value widens it to text.
    """
    text_expr = missing_as_null("get(record, pos)")
    column_stats = materialize(
        _read_files(spark, data_dir)
        .selectExpr(
            "city",
            "file_path",
            "records",
            "header AS names",
            "posexplode_outer(header)",
        )
        .filter("array_position(names, col) = pos + 1")
        .selectExpr(
            "city",
            "file_path",
            "pos",
            "col AS header",
            "explode_outer(records) AS record",
        )
        .selectExpr("*", f"{text_expr} AS text")
        .groupBy("city", "file_path", "header", "pos")
        .agg(
            *exprs(
                "count(record) AS records",
                "count(text) AS filled",
                r"count_if(text RLIKE r'^[+-]?[0-9]{1,18}\z') AS integers",
                r"count_if(text RLIKE r'^[+-]?[0-9]+(\.[0-9]+)?\z') AS numbers",
            )
        )
    )
    city_record_count = "sum(sum(if(pos = 0, records, 0))) OVER (PARTITION BY city)"
    type_expr = _column_type_expr(
        "sum(filled)", city_record_count, "sum(integers)", "sum(numbers)"
    )
    city_types = column_stats.groupBy("city", "header").agg(
        *exprs(f"{type_expr} AS city_type")
    )
    return lookup_join(column_stats, city_types, ["city", "header"]).selectExpr(
        "file_path",
        "header",
        "filled",
        "records - filled AS missing",
        f"{_column_type_expr('filled', 'records', 'integers', 'numbers')} AS file_type",
        "city_type",
    )
