"""Incrementally update the combined dataset as neighborhood files arrive."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.operators import quarantine
from deedmill.schema import FIELDS_DDL
from deedmill.sources import exports
from deedmill.sources.table import Table
from deedmill.streaming.batches import Batch, run_batches
from deedmill.streaming.landing import resolve_stream_dirs, open_stream

_COMBINED_SCHEMA = f"file_path string, record_num bigint, city string, {FIELDS_DDL}, neighborhood string"


def run_exports_stream(
    files_df: DataFrame, output_dir: str, progress_dir: str
) -> DataFrame:
    """Append records from incoming CSV files to the ``combined`` table and return its contents.

    Files are deduplicated by path, and each is parsed using its own header. Rejected records are
    written to the ``quarantine`` table.
    """
    combined_table = Table(
        files_df.sparkSession, f"{output_dir}/combined", _COMBINED_SCHEMA
    )
    quarantine_table = Table(files_df.sparkSession, f"{output_dir}/quarantine")

    def append_records(batch: Batch) -> None:
        parsed_df = batch.rows.persist()
        try:
            batch.append_to(
                combined_table,
                exports.extract_deals(parsed_df, "file_path", "city", "neighborhood"),
            )
            batch.append_to(quarantine_table, quarantine.rejected_records(parsed_df))
        finally:
            parsed_df.unpersist()

    new_files_df = exports.select_archived_exports(files_df).dropDuplicates(
        ["file_path"]
    )
    run_batches(exports.parse(new_files_df), progress_dir, append_records)
    return combined_table.read()


def stream_combine_csvs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Update the combined dataset as CSV files arrive, without reprocessing earlier files."""
    output_dir, progress_dir = resolve_stream_dirs(
        spark, "combined", output_dir, progress_dir
    )
    files_df = open_stream(spark, data_dir, "csv_files", progress_dir)
    return run_exports_stream(files_df, output_dir, progress_dir)
