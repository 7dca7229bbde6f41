"""Jobs that restore, audit and repair a checkpoint directory.

``data_dir`` is either a data directory containing the ``checkpoint_files`` table or the checkpoint
directory itself, in which case large files are read in blocks. No job modifies it.
"""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.file_names import is_checkpoint_name
from deedmill.functions.sql import exprs
from deedmill.joins import lookup_join
from deedmill.operators import quarantine
from deedmill.operators.dedup import first_per_key, with_key_hash
from deedmill.schema import DEAL_KEY, FIELDS
from deedmill.sources.checkpoints import (
    IS_READABLE,
    RECORD_KEYS,
    is_splittable_source,
    get_latest_file_names,
    read_written_files,
    read_file_names,
    read_latest,
    read_parsed,
    extract_seen_keys,
    extract_records,
    filter_valid_names,
    write_checkpoints,
)
from deedmill.sources.storage import open_folder
from deedmill.sources.table import Table
from deedmill.workspace import materialize, new_scratch_path, stage


def latest_checkpoints(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return each neighborhood's latest checkpoint by file name, regardless of its content.

    Files with invalid checkpoint names are recorded in the quarantine table.
    """
    file_names = read_file_names(spark, data_dir)
    report = Table(spark, quarantine_dir or new_scratch_path(spark, "quarantine"))
    report.replace(quarantine.misnamed_checkpoints(file_names))
    latest = filter_valid_names(get_latest_file_names(file_names).drop("neighborhood"))
    return latest.select("neighborhood", "file_name", "stamp", "counter", "files")


def restore_checkpoint_records(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return the records of each neighborhood's latest checkpoint, numbered in stored order.

    If the latest file is unreadable, it yields no records and is recorded in the quarantine table.
    """
    latest = materialize(read_latest(spark, data_dir))
    report = Table(spark, quarantine_dir or new_scratch_path(spark, "quarantine"))
    report.replace(quarantine.unreadable_checkpoints(latest))
    if not is_splittable_source(spark, data_dir):
        return extract_records(latest)
    offsets = latest.selectExpr("neighborhood", "block", "size(data) AS n").selectExpr(
        "*", "sum(n) OVER (PARTITION BY neighborhood ORDER BY block) - n AS offset"
    )
    blocks = lookup_join(latest, offsets, ["neighborhood", "block"])
    return extract_records(blocks, "offset").selectExpr(
        "neighborhood", "offset + record_num AS record_num", *FIELDS
    )


def restore_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seen keys of each neighborhood's latest checkpoint, rebuilt for legacy files."""
    keys = extract_seen_keys(read_latest(spark, data_dir))
    return keys.distinct() if is_splittable_source(spark, data_dir) else keys


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's name and content, and reconcile its records, keys and stated count.

    A file stored as a table row is checked within that row, with no shuffle. A file read from
    storage requires a shuffle to compare keys across its blocks.
    """
    has_valid_name = is_checkpoint_name("file_name")
    files = read_parsed(spark, data_dir).selectExpr(
        "*", f"array_distinct({RECORD_KEYS}) AS keys"
    )
    count_fn = (
        _count_across_blocks
        if is_splittable_source(spark, data_dir)
        else _count_within_rows
    )
    counts = count_fn(files).selectExpr(
        "file_name",
        "format",
        f"if({IS_READABLE}, bigint(records), NULL) AS records",
        f"if({IS_READABLE}, bigint(records - n_keys), NULL) AS repeated_records",
        *(
            f"if(format = 'current', bigint({name}), NULL) AS {name}"
            for name in ("stated_count", "missing_keys", "orphan_keys")
        ),
    )
    status = f"""CASE
        WHEN NOT {has_valid_name} THEN 'bad_name'
        WHEN NOT {IS_READABLE} THEN 'unreadable'
        WHEN format = 'legacy' THEN 'legacy'
        WHEN stated_count = records AND repeated_records + missing_keys + orphan_keys = 0 THEN 'ok'
        ELSE 'inconsistent'
    END"""
    return counts.selectExpr(
        "file_name", f"{status} AS status", "* EXCEPT (file_name, format)"
    )


def _count_within_rows(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_name",
        "format",
        "size(data) AS records",
        "record_count AS stated_count",
        "size(keys) AS n_keys",
        "size(array_except(keys, seen_hashes)) AS missing_keys",
        "size(array_except(seen_hashes, keys)) AS orphan_keys",
    )


def _count_across_blocks(blocks: DataFrame) -> DataFrame:
    keys = (
        blocks.selectExpr("file_name", "explode(keys) AS key_hash", "true AS of_record")
        .union(blocks.selectExpr("file_name", "explode(seen_hashes)", "false"))
        .groupBy("key_hash", "file_name")
        .agg(
            *exprs(
                "bool_or(of_record) AS has_record", "bool_or(NOT of_record) AS is_seen"
            )
        )
    )
    block_counts = blocks.selectExpr(
        "file_name", "format", "size(data) AS records", "record_count"
    )
    return (
        block_counts.unionByName(keys, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *exprs(
                "max(format) AS format",
                "sum(records) AS records",
                "max(record_count) AS stated_count",
                "count_if(has_record) AS n_keys",
                "count_if(NOT is_seen) AS missing_keys",
                "count_if(NOT has_record) AS orphan_keys",
            )
        )
    )


def salvage_checkpoint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover deals that exist only in older checkpoints and would be lost on restart.

    Each deal is taken from the newest file that contains it, and counts as lost if and only if that
    file is not its neighborhood's latest checkpoint.
    """
    files = filter_valid_names(read_parsed(spark, data_dir))
    records = with_key_hash(extract_records(files, "file_name", "block"))
    latest_records = first_per_key(
        records, DEAL_KEY, ("file_name DESC", "block", "record_num")
    )
    latest_files = get_latest_file_names(read_file_names(spark, data_dir)).select(
        "file_name"
    )
    recovered = lookup_join(latest_records, latest_files, ["file_name"], "left_anti")
    return recovered.select("neighborhood", "key_hash", "file_name", *FIELDS)


def repair_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a clean checkpoint directory from each neighborhood's latest readable file.

    Each new file keeps its source's name and first record per key, and uses the current format with
    recomputed keys and count. Returns, per neighborhood, the source file and the number of newer
    files skipped, records read back from the new file, and duplicates dropped.
    """
    output_dir = output_dir or new_scratch_path(spark, "repaired")
    if open_folder(spark, output_dir) == open_folder(spark, data_dir):
        raise ValueError(
            "repaired checkpoints would replace their sources; name another folder"
        )
    file_stats = stage(
        filter_valid_names(read_parsed(spark, data_dir))
        .groupBy("neighborhood", "file_name", "format")
        .agg(*exprs("sum(size(data)) AS stored"))
    )
    sources = file_stats.groupBy("neighborhood").agg(
        *exprs(
            f"max(struct(file_name, format, stored)) FILTER (WHERE {IS_READABLE}) AS source"
        )
    )
    source_names = sources.filter("source IS NOT NULL").select("source.file_name")
    source_files = filter_valid_names(read_parsed(spark, data_dir, source_names))
    records = with_key_hash(
        extract_records(source_files, "file_name", "block")
    ).selectExpr("* EXCEPT (block, record_num)", "array(block, record_num) AS place")
    entries = first_per_key(records, DEAL_KEY, ["place"]).unionByName(
        source_names, allowMissingColumns=True
    )
    repaired = write_checkpoints(entries, output_dir).all_or_raise()

    written = read_written_files(repaired, output_dir).groupBy("neighborhood")
    skipped_count_expr = (
        "count_if(source IS NULL OR file_name > source.file_name) AS skipped_files"
    )
    return (
        lookup_join(file_stats, sources, ["neighborhood"])
        .groupBy("neighborhood", "source")
        .agg(*exprs(skipped_count_expr))
        .join(written.agg(*exprs("sum(size(data)) AS records")), "neighborhood", "left")
        .selectExpr(
            "neighborhood",
            "source.file_name AS source_file",
            "source.format AS source_format",
            "skipped_files",
            "coalesce(records, 0) AS records",
            "coalesce(source.stored - records, 0) AS dropped",
        )
    )


def checkpoint_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cumulative checkpoints can be deleted without data loss, and their sizes.

    A neighborhood's latest readable file is its ``base``. Other readable files are ``needed`` if
    they contain keys missing from the base, and ``superseded`` otherwise. Nothing is deleted.
    """
    files = materialize(
        filter_valid_names(read_parsed(spark, data_dir)).selectExpr(
            "file_name",
            "neighborhood",
            "size AS size_bytes",
            f"{IS_READABLE} AS is_readable",
            f"array_distinct({RECORD_KEYS}) AS keys",
        )
    )
    bases = (
        files.filter("is_readable")
        .groupBy("neighborhood")
        .agg(*exprs("max(file_name) AS base"))
    )
    files = lookup_join(files, bases, ["neighborhood"], "left")
    keys = files.selectExpr("*", "explode(keys) AS key_hash")
    base_keys = keys.filter("file_name = base").select(*DEAL_KEY)
    extra_keys = keys.filter("file_name != base").join(
        base_keys, list(DEAL_KEY), "left_anti"
    )
    retention_status = """CASE
        WHEN NOT is_readable THEN 'unreadable'
        WHEN file_name = base THEN 'base'
        WHEN count IS NULL THEN 'superseded'
        ELSE 'needed'
    END"""
    counts = (
        extra_keys.select("file_name", "key_hash")
        .distinct()
        .groupBy("file_name")
        .count()
    )
    file_stats = files.drop("keys").distinct().join(counts, "file_name", "left")
    return file_stats.selectExpr(
        "file_name",
        "neighborhood",
        f"{retention_status} AS verdict",
        "CASE WHEN is_readable THEN coalesce(count, 0) END AS extra_keys",
        "size_bytes",
    )
