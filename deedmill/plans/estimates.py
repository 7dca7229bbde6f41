"""Jobs that compute approximate results in a single cheap pass, within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import exprs, comma_separated
from deedmill.functions.text import empty_as_null
from deedmill.operators.cities import LEVELS, with_city
from deedmill.operators.dedup import with_key_hash
from deedmill.operators.seen_filter import (
    FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from deedmill.plans.deals import read_city_deals
from deedmill.sources.inputs import read_table
from deedmill.sources.table import Table
from deedmill.workspace import new_scratch_path

# 2**13 HyperLogLog registers have a standard error of about one percent.
_SKETCH_BITS = 13

_PERCENTILES = (10, 25, 50, 75, 90)
_RANK_ACCURACY = 1_000


def approx_distinct_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct deal and property counts per neighborhood, per city and overall.

    HyperLogLog sketches of the raw records are built per neighborhood and then rolled up, so no deal
    key is shuffled and a deal listed in two neighborhoods counts once for its city.
    """
    sketches = (
        with_key_hash(read_table(spark, data_dir, "deal_records"))
        .groupBy("neighborhood")
        .agg(
            *exprs(
                "count(*) AS records",
                f"hll_sketch_agg(key_hash, {_SKETCH_BITS}) AS deals",
                f"hll_sketch_agg({empty_as_null('parcel')}, {_SKETCH_BITS}) AS parcels",
            )
        )
    )
    return (
        with_city(sketches, read_table(spark, data_dir, "neighborhoods"))
        .selectExpr(LEVELS, "records", "deals", "parcels")
        .groupBy("level", "city", "neighborhood")
        .agg(
            *exprs(
                "sum(records) AS records",
                "hll_sketch_estimate(hll_union_agg(deals)) AS approx_deals",
                "hll_sketch_estimate(hll_union_agg(parcels)) AS approx_parcels",
            )
        )
    )


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per city, property type and year, with at most 0.1% rank error."""
    quantiles = comma_separated(str(percentile / 100) for percentile in _PERCENTILES)
    group_key = ("city", "property_type", "deal_year")
    return (
        read_city_deals(spark, data_dir, "deal_date", "price")
        .selectExpr(
            "city",
            "coalesce(property_type, 'unknown') AS property_type",
            "year(deal_date) AS deal_year",
            "price",
        )
        .groupBy(*group_key)
        .agg(
            *exprs(
                "count(*) AS deals",
                f"percentile_approx(price, array({quantiles}), {_RANK_ACCURACY}) AS bands",
            )
        )
        .selectExpr(
            *group_key,
            "deals",
            *(
                f"bands[{i}] AS p{percentile}"
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_seen_filter(
    spark: SparkSession, data_dir: str, filter_dir: str | None = None
) -> DataFrame:
    """Check the collected deals against a Bloom filter built from the stored deals.

    ``maybe_seen`` is true for every stored deal, with a false positive rate of about 1 in 700. The
    filter uses three bytes per key and is saved as a table for reuse with
    ``operators.seen_filter.probe_bloom_filter``.
    """
    filter_table = Table(
        spark, filter_dir or new_scratch_path(spark, "seen-filter"), FILTER_SCHEMA
    )
    bloom_filter = filter_table.replace(
        build_bloom_filter(with_key_hash(read_table(spark, data_dir, "stored_deals")))
    )
    return probe_bloom_filter(
        with_key_hash(read_table(spark, data_dir, "deal_records")), bloom_filter
    )
