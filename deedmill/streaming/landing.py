"""Landing folders: Parquet files that arrive over time and are read as a stream."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from deedmill.schema import TABLE_SCHEMAS
from deedmill.sources.inputs import has_table, read_table, table_path
from deedmill.sources.storage import open_folder
from deedmill.workspace import new_scratch_path

BACKFILL_BATCHES = 3
_BACKFILL_FILES_PER_BATCH = 4

# Limits each micro-batch of a large backfill to about a terabyte at typical Parquet file sizes.
MAX_FILES_PER_BATCH = 10_000


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a landing folder as a stream, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files that are more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def open_stream(
    spark: SparkSession, data_dir: str, table: str, progress_dir: str
) -> DataFrame:
    """Stream ``table`` from ``data_dir``, or stream ``data_dir`` itself if it has no such table.

    A directory-backed table is read in place, so files added later are picked up. A single file
    cannot be monitored, so its rows are copied to a landing folder under ``progress_dir`` instead.
    """
    if not has_table(spark, data_dir, table):
        return read_landing(spark, data_dir, table)
    landing_dir = table_path(data_dir, table)
    parts_dir = f"{progress_dir}/pieces"
    if open_folder(spark, landing_dir).is_file or open_folder(spark, parts_dir).holds(
        ""
    ):
        _append_new_rows(read_table(spark, data_dir, table), parts_dir)
        landing_dir = parts_dir
    file_count = len(
        spark.read.schema(TABLE_SCHEMAS[table]).parquet(landing_dir).inputFiles()
    )
    files_per_batch = min(
        math.ceil(file_count / BACKFILL_BATCHES) or 1, MAX_FILES_PER_BATCH
    )
    return read_landing(spark, landing_dir, table, files_per_batch)


def _append_new_rows(df: DataFrame, parts_dir: str) -> None:
    """Append the rows missing from ``parts_dir``, split into enough files for several batches.

    If the source is replaced by an extended version, only the new rows are appended. An
    interrupted load is completed on the next run.
    """
    spark = df.sparkSession
    parts_folder = open_folder(spark, parts_dir)
    parts_folder.system.create_dir(parts_folder.path)
    if parts_folder.files():
        df = df.exceptAll(spark.read.schema(df.schema).parquet(parts_dir))
    if row_count := df.count():
        staging_dir = f"{parts_dir}/_drafts-{uuid.uuid4().hex}"
        rows_per_file = math.ceil(
            row_count / (BACKFILL_BATCHES * _BACKFILL_FILES_PER_BATCH)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
        staging_folder = open_folder(spark, staging_dir)
        for file in staging_folder.files():
            if file.extension == "parquet":
                parts_folder.system.move(
                    file.path, f"{parts_folder.path}/{file.base_name}"
                )
        staging_folder.system.delete_dir(staging_folder.path)


def resolve_stream_dirs(
    spark: SparkSession, label: str, output_dir: str | None, progress_dir: str | None
) -> tuple[str, str]:
    """Return a stream's output and progress folders. Progress defaults to an output subfolder."""
    output_dir = output_dir or new_scratch_path(spark, label)
    return output_dir, progress_dir or f"{output_dir}/progress"
