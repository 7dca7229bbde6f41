"""Collection checkpoints: JSON files with all of a neighborhood's records and seen keys.

The current format is an object with ``data``, ``seen_hashes``, ``timestamp`` and
``record_count``; the legacy format is a top-level array of records. Files are read from a
checkpoint directory or from the ``checkpoint_files`` table, which stores one row per file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.file_names import (
    extract_checkpoint_name_part,
    escape_slashes,
    is_checkpoint_name,
    unescape_slashes,
)
from deedmill.functions.keys import record_key
from deedmill.functions.sql import exprs, comma_separated, literal
from deedmill.joins import lookup_join
from deedmill.schema import FIELD_HEADERS, FIELDS_DDL
from deedmill.sources.file_sink import FileLayout, WriteResult, write_files
from deedmill.sources.file_source import SplitSpec, list_files, read_files
from deedmill.sources.inputs import has_table, read_table
from deedmill.sources.table import empty_dataframe
from deedmill.workspace import materialize, stage

IS_READABLE = "format IS NOT NULL"
RECORD_KEYS = f"transform(data, record -> {record_key('record')})"

_TABLE = "checkpoint_files"
_LISTING_SCHEMA = "file_name string, path string, size bigint"
_FILE_NAME_EXPR = f"{unescape_slashes('path')} AS file_name"

# Every field except the record array is read as a string, which accepts any JSON value: a
# malformed count or key list must not make the records unreadable.
_RECORDS_TYPE = f"array<struct<{comma_separated(f'`{header}` string' for header in FIELD_HEADERS.values())}>>"
_CHECKPOINT_TYPE = (
    f"struct<data {_RECORDS_TYPE}, seen_hashes string, record_count string>"
)
_ENVELOPE_SCHEMA = f"current array<{_CHECKPOINT_TYPE}>, legacy array<{_RECORDS_TYPE}>, ended boolean, malformed string"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'malformed'
)"""

_JSON_PREFIX = '{"data": [\n '


def _render_frame(path: str, counts: Sequence[int]) -> str:
    """Return the JSON text before the records, between records and keys, or after the keys."""
    if len(counts) < 2:
        return '\n], "seen_hashes": [\n ' if counts else _JSON_PREFIX
    timestamp = "_".join(path.split("_")[-3:-1])
    return f'\n], "timestamp": "{timestamp}", "record_count": {counts[0]}}}\n'


def _complete_block(
    opening: bytes, block: bytes, is_first: bool, is_last: bool
) -> bytes:
    """Add the opening and closing delimiters that a block needs to parse as standalone JSON."""
    if opening.startswith(b"["):
        prefix, suffix = b"[", b"]"
    else:
        prefix = b'{"data": [' if block.startswith(b"{") else b'{"seen_hashes": ['
        suffix = b"]}"
    block = block if is_first else prefix + block
    return block if is_last else block.rstrip().removesuffix(b",") + suffix


# Files are written with one record or key per line and leading commas, so large files are
# splittable. JSON with two-space indentation is too, as the indent marks where items start.
_LAYOUT = FileLayout(_render_frame, sections=2, separator="\n,")
_INDENTED_PREFIX_PATTERN = rb'\{\r?\n  "data": \[\r?\n    \{|\[\r?\n  \{'
_INDENTED_ITEM_END_PATTERN = (
    rb'\n((?:  ){1,2})\},\r?\n\1(?=\{)|\n    "[0-9a-f]{32}",\r?\n    (?=")'
)
SPLITTING = SplitSpec(
    opening=re.compile(
        re.escape(_JSON_PREFIX.encode()) + rb"[{\n]|" + _INDENTED_PREFIX_PATTERN
    ),
    boundary=re.compile(rb'\n,(?=[{"])|' + _INDENTED_ITEM_END_PATTERN),
    complete=_complete_block,
)


def _list_folder(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder).selectExpr(_FILE_NAME_EXPR, "path", "size")


def read_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ``file_name`` in the checkpoint table, or in ``data_dir`` if it has no such table."""
    if has_table(spark, data_dir, _TABLE):
        return read_table(spark, data_dir, _TABLE).select("file_name")
    return _list_folder(spark, data_dir).select("file_name")


def is_splittable_source(spark: SparkSession, data_dir: str) -> bool:
    """Return whether a file may be split into several rows: true for directories, not tables."""
    return not has_table(spark, data_dir, _TABLE)


def read_parsed(
    spark: SparkSession, data_dir: str, names: DataFrame | None = None
) -> DataFrame:
    """Parse all files, or only those in ``names``, into one row per ``block`` with the file ``size``.

    Files without a valid checkpoint name are not parsed and are treated as unreadable.
    """
    is_splittable = is_splittable_source(spark, data_dir)
    files = (
        _list_folder(spark, data_dir)
        if is_splittable
        else read_table(spark, data_dir, _TABLE)
    )
    if names is not None:
        files = lookup_join(
            files, names.select("file_name"), ["file_name"], "left_semi"
        )
    if is_splittable:
        return _read_listed(files, data_dir, SPLITTING)
    return _parse_blocks(
        files.selectExpr(
            "*", "coalesce(octet_length(content), 0L) AS size", "0 AS block"
        )
    )


def _read_listed(listing: DataFrame, folder: str, splitting: SplitSpec) -> DataFrame:
    # Stage the result because the planner cannot estimate content size from a file listing.
    return _drop_partial_files(
        stage(_parse_blocks(read_files(listing, folder, splitting)))
    )


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    content_expr = (
        f"CASE WHEN {is_checkpoint_name('file_name')} THEN content END AS content"
    )
    return parse(blocks.selectExpr("file_name", "size", "block", content_expr))


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed blocks of each neighborhood's latest checkpoint, even if unreadable."""
    latest_names = get_latest_file_names(read_file_names(spark, data_dir))
    return filter_valid_names(read_parsed(spark, data_dir, latest_names))


def filter_valid_names(files: DataFrame) -> DataFrame:
    """Keep files with valid checkpoint names, adding ``neighborhood``, ``stamp`` and ``counter``."""
    return files.filter(is_checkpoint_name("file_name")).selectExpr(
        "*",
        f"{extract_checkpoint_name_part('file_name', 'neighborhood')} AS neighborhood",
        f"{extract_checkpoint_name_part('file_name', 'stamp')} AS stamp",
        f"try_cast({extract_checkpoint_name_part('file_name', 'counter')} AS bigint) AS counter",
    )


def get_latest_file_names(names: DataFrame) -> DataFrame:
    """Return the maximum ``file_name`` and the file count (``files``) per neighborhood."""
    by_neighborhood = filter_valid_names(names).groupBy("neighborhood")
    return by_neighborhood.agg(
        *exprs("max(file_name) AS file_name", "count(*) AS files")
    )


def parse(files: DataFrame) -> DataFrame:
    """Replace ``content`` with parsed ``format``, ``data``, ``seen_hashes`` and ``record_count``.

    The format is ``current`` or ``legacy``, or null unless the entire content is valid JSON
    containing an array of objects. ``data`` and ``seen_hashes`` are never null; they are empty for
    unreadable files.
    """
    envelope_field_expr = r"if(content RLIKE r'^[ \t\r\n]*\[', 'legacy', 'current')"
    # from_json ignores trailing content after the first value. The envelope makes it a parse error.
    envelope_expr = (
        f"""concat('{{"', {envelope_field_expr}, '":[', content, '],"ended":true}}')"""
    )
    parsed_expr = f"from_json({envelope_expr}, {literal(_ENVELOPE_SCHEMA)}, {_STRICT_JSON_OPTIONS})"
    format_expr = """CASE
        WHEN malformed IS NOT NULL OR ended IS NULL OR exists(data, r -> r IS NULL) THEN NULL
        WHEN size(legacy) = 1 THEN 'legacy'
        WHEN size(current) = 1
            AND (data IS NOT NULL OR NOT array_contains(json_object_keys(content), 'data'))
            THEN 'current'
    END"""
    records_expr = f"CAST(data AS array<struct<{FIELDS_DDL}>>)"
    keys_expr = "array_compact(from_json(object.seen_hashes, 'array<string>'))"
    passthrough_columns = [column for column in files.columns if column != "content"]
    return (
        files.selectExpr("*", f"inline(array({parsed_expr}))")
        .selectExpr("*", "get(current, 0) AS object")
        .selectExpr("*", "coalesce(object.data, get(legacy, 0)) AS data")
        .selectExpr(*passthrough_columns, "object", "data", f"{format_expr} AS format")
        .selectExpr(
            *passthrough_columns,
            "format",
            f"coalesce(CASE WHEN {IS_READABLE} THEN {records_expr} END, array()) AS data",
            f"coalesce(CASE WHEN {IS_READABLE} THEN {keys_expr} END, array()) AS seen_hashes",
            "try_cast(object.record_count AS bigint) AS record_count",
        )
    )


def restore(
    spark: SparkSession,
    data_dir: str | None = None,
    checkpoint_dir: str | None = None,
    splitting: SplitSpec = SPLITTING,
) -> DataFrame:
    """Parse and materialize each neighborhood's latest checkpoint, with one row per ``block``.

    Candidate files come from the checkpoint table in ``data_dir``, if present, and from
    ``checkpoint_dir``, which takes precedence for duplicate names. There is no fallback to older
    files if the latest is unreadable.
    """
    use_table = data_dir is not None and has_table(spark, data_dir, _TABLE)
    names = (
        _list_folder(spark, checkpoint_dir)
        if checkpoint_dir
        else empty_dataframe(spark, _LISTING_SCHEMA)
    )
    if use_table and names.isEmpty():
        return materialize(read_latest(spark, data_dir))

    if use_table:
        names = names.unionByName(
            read_file_names(spark, data_dir), allowMissingColumns=True
        )
    latest_file_agg = exprs("max(struct(file_name, path, size)) AS file")
    latest_files = stage(
        filter_valid_names(names)
        .groupBy("neighborhood")
        .agg(*latest_file_agg)
        .select("file.*")
    )
    files = _parse_blocks(
        empty_dataframe(
            spark, "file_name string, size bigint, block int, content string"
        )
    )
    if checkpoint_dir:
        directory_files = latest_files.filter("path IS NOT NULL")
        files = files.union(_read_listed(directory_files, checkpoint_dir, splitting))
    if use_table:
        files = files.union(
            stage(read_parsed(spark, data_dir, latest_files.filter("path IS NULL")))
        )
    return filter_valid_names(files)


def _drop_partial_files(blocks: DataFrame) -> DataFrame:
    """Keep only the first unreadable block of a corrupt file, so no file is partially loaded."""
    unreadable_blocks = blocks.filter(f"NOT {IS_READABLE}")
    corrupt_files = unreadable_blocks.groupBy("file_name").agg(
        *exprs("min(block) AS bad_block")
    )
    flagged_blocks = lookup_join(
        blocks, corrupt_files, ["file_name"], "left", rows_per_salt=1
    )
    return flagged_blocks.filter("block = coalesce(bad_block, block)").drop("bad_block")


def extract_records(checkpoints: DataFrame, *carried: str) -> DataFrame:
    """Explode checkpoints into rows of neighborhood, ``record_num`` (1-based per block) and fields."""
    records = checkpoints.selectExpr("neighborhood", *carried, "posexplode_outer(data)")
    return records.filter("pos IS NOT NULL").selectExpr(
        "neighborhood", *carried, "pos + 1L AS record_num", "col.*"
    )


def extract_seen_keys(checkpoints: DataFrame) -> DataFrame:
    """Return the distinct keys of each parsed file or block as (neighborhood, key_hash, source).

    Stored keys are used even if they do not match the records. Legacy files store no keys, so
    theirs are recomputed from the records.
    """
    keys_expr = f"array_distinct(if(format = 'legacy', {RECORD_KEYS}, seen_hashes))"
    source_expr = "if(format = 'legacy', 'rebuilt', 'stored') AS source"
    return checkpoints.selectExpr(
        "neighborhood", f"explode({keys_expr}) AS key_hash", source_expr
    )


def write_checkpoints(entries: DataFrame, location: str) -> WriteResult:
    """Write checkpoints in the current format without aggregating a whole file into one row.

    Each entry specifies its target ``file_name``. An entry with a ``place`` adds its eleven fields
    as a record at that sort position. An entry with a ``key_hash`` adds that seen key. An entry
    with neither only ensures that the file is created.
    """
    struct_args = comma_separated(
        f"{literal(header)}, {field}" for field, header in FIELD_HEADERS.items()
    )
    # Section 0 of a file holds the records and section 1 holds the keys.
    items = entries.selectExpr(
        f"{escape_slashes('file_name')} AS path",
        f"""stack(
            3,
            0, place IS NOT NULL, place, named_struct({struct_args}), NULL,
            1, key_hash IS NOT NULL, NULL, NULL, key_hash,
            -1, place IS NULL AND key_hash IS NULL, NULL, NULL, NULL
        ) AS (list, is_present, place, record, key_hash)""",
    )
    record_json_expr = "to_json(record, map('ignoreNullFields', 'true'))"
    key_json_expr = "btrim(to_json(array(key_hash)), '[]')"
    return write_files(
        items.filter("is_present"),
        location,
        order=["place", "key_hash"],
        text=f"if(list = 0, {record_json_expr}, {key_json_expr})",
        layout=_LAYOUT,
        section="list",
    )


def read_written_files(
    files: DataFrame, location: str, splitting: SplitSpec = SPLITTING
) -> DataFrame:
    """Read back and parse the files written to ``location``, with one row per block."""
    blocks = read_files(files.select("path", "size"), location, splitting)
    return parse(
        filter_valid_names(blocks.selectExpr(_FILE_NAME_EXPR, "block", "content"))
    )
