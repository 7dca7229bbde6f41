"""Read input tables, each stored in the data directory as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.schema import TABLE_SCHEMAS
from deedmill.sources.storage import open_folder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists. Raise ``FileNotFoundError`` if ``data_dir`` is missing."""
    folder = open_folder(spark, data_dir)
    if not folder.holds(""):
        raise FileNotFoundError(f"no folder at {data_dir}")
    return folder.holds(f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
