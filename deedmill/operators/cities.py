"""Enrich rows with their city from the neighborhood lookup table."""

from pyspark.sql import DataFrame

from deedmill.joins import lookup_join

# Expands each row into one row per aggregation level: neighborhood, city and overall.
LEVELS = """stack(
    3,
    'neighborhood', city, neighborhood,
    'city', city, NULL,
    'all', NULL, NULL
) AS (level, city, neighborhood)"""


def with_city(df: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add a ``city`` column, using ``unknown`` for unlisted or deleted neighborhoods."""
    joined_df = lookup_join(
        df, neighborhoods.select("neighborhood", "city"), ["neighborhood"], "left"
    )
    return joined_df.selectExpr("* EXCEPT (city)", "coalesce(city, 'unknown') AS city")
