"""Jobs that export deduplicated deals to one file per neighborhood and read the files back."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.file_names import (
    TIMESTAMP_FORMAT,
    format_checkpoint_name,
    unescape_slashes,
)
from deedmill.functions.keys import record_key
from deedmill.functions.sql import exprs, literal, struct
from deedmill.operators.dedup import deduplicate_deals
from deedmill.schema import COLLECTION_ORDER, FIELDS
from deedmill.sources import checkpoints, exports
from deedmill.sources.inputs import read_table
from deedmill.workspace import new_scratch_path


def export_neighborhood_csvs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each neighborhood's deduplicated deals, in collection order, to ``NEIGHBORHOOD.csv``.

    The files open directly in a spreadsheet. Each file is fully overwritten, and files for other
    neighborhoods are left untouched. Returns the records read back from the files, unchanged except
    that empty strings become null.
    """
    output_dir = output_dir or new_scratch_path(spark, "exports")
    deals = deduplicate_deals(read_table(spark, data_dir, "deal_records"))
    deals = deals.selectExpr("*", f"{exports.NEIGHBORHOOD_FILE} AS path")
    files = exports.write_deal_files(deals, output_dir, COLLECTION_ORDER).all_or_raise()
    return exports.read_back(files, output_dir).selectExpr(
        f"{unescape_slashes('path')} AS file_name", "record_num", *FIELDS
    )


def export_checkpoints(
    spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Save each neighborhood's deduplicated deals as an initial checkpoint for resuming a run.

    Reads each file back and returns its record, key and non-null field counts, along with the keys
    of its first and last records.
    """
    checkpoint_dir = checkpoint_dir or new_scratch_path(spark, "checkpoints")
    timestamp = spark.sql(
        f"SELECT date_format(localtimestamp(), '{TIMESTAMP_FORMAT}')"
    ).first()[0]
    entries = deduplicate_deals(read_table(spark, data_dir, "deal_records")).selectExpr(
        "*",
        f"{format_checkpoint_name('neighborhood', literal(timestamp), '1')} AS file_name",
        f"{struct(*COLLECTION_ORDER)} AS place",
    )
    files = checkpoints.write_checkpoints(entries, checkpoint_dir).all_or_raise()

    field_count_expr = " + ".join(
        f"int(record.{field} IS NOT NULL)" for field in FIELDS
    )
    blocks = checkpoints.read_written_files(files, checkpoint_dir).selectExpr(
        "*",
        f"aggregate(data, 0L, (total, record) -> total + {field_count_expr}) AS fields",
        "CASE WHEN size(data) > 0 THEN block END AS data_block",
    )
    return blocks.groupBy("neighborhood", "file_name").agg(
        *exprs(
            "max(record_count) AS record_count",
            "sum(size(seen_hashes)) AS key_count",
            "sum(fields) AS field_count",
            f"min_by({record_key('try_element_at(data, 1)')}, data_block) AS first_key",
            f"max_by({record_key('try_element_at(data, -1)')}, data_block) AS last_key",
        )
    )
