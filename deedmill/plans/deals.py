"""Readers for the deduplicated, typed deals used by the analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.operators.cities import with_city
from deedmill.operators.dedup import deduplicate_deals
from deedmill.operators.typed import to_typed_deals
from deedmill.sources.inputs import read_table


def read_typed_deals(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read deduplicated, typed deals, dropping rows with a null in any of ``required_cols``."""
    return to_typed_deals(
        deduplicate_deals(read_table(spark, data_dir, "deal_records")), *required_cols
    )


def read_city_deals(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Return the result of ``read_typed_deals`` enriched with each deal's city."""
    deals = read_typed_deals(spark, data_dir, *required_cols)
    return with_city(deals, read_table(spark, data_dir, "neighborhoods"))
