"""Jobs that deduplicate deals and audit the deduplication key for false and missed matches."""

import math

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import apply_to_columns, exprs, comma_separated, struct
from deedmill.functions.text import null_as_empty
from deedmill.joins import lookup_join, salt_hot_keys
from deedmill.operators.cities import with_city
from deedmill.operators.components import connected_components
from deedmill.operators.dedup import (
    first_per_key_with_aggregates,
    deduplicate_by_fields,
    with_key_hash,
)
from deedmill.operators.typed import PROPERTY_KEY
from deedmill.plans.deals import read_typed_deals
from deedmill.schema import COLLECTION_ORDER, DEAL_KEY, FIELDS, KEY_FIELDS, POSITION_KEY
from deedmill.sources.inputs import read_table
from deedmill.workspace import materialize

# Band width on a log scale. Prices within 1% of each other fall into the same or adjacent bands.
_PRICE_BAND = math.log(1.0101)
_BAND_DEALS_PER_SALT = 200


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per neighborhood and key, and count its duplicates at other positions.

    The first record is kept even if a later one is more complete. Redelivered rows count as one
    position. They are counted using only keys and positions, so full records are shuffled just once.
    """
    records = with_key_hash(
        read_table(spark, data_dir, "deal_records").select(*POSITION_KEY, *FIELDS)
    )
    redelivery_counts = (
        records.groupBy(*DEAL_KEY, *COLLECTION_ORDER)
        .count()
        .filter("count > 1")
        .groupBy(*DEAL_KEY)
        .agg(*exprs("sum(count - 1) AS copies"))
    )
    deals = first_per_key_with_aggregates(
        records, DEAL_KEY, COLLECTION_ORDER, "count(*) AS received"
    )
    return deals.join(redelivery_counts, list(DEAL_KEY), "left").selectExpr(
        *POSITION_KEY,
        *FIELDS,
        "key_hash",
        "received - coalesce(copies, 0) - 1 AS duplicates",
    )


def dedup_exact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each neighborhood's first record per exact address, date, price and parcel."""
    records = read_table(spark, data_dir, "deal_records")
    return deduplicate_by_fields(records).select(*POSITION_KEY, *FIELDS)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct records whose keys collide because their values contain the dash delimiter.

    ``kept`` flags the variant that deduplication retains. Collisions are rare, so they are detected
    on the distinct variants first, and only the matching records are processed. The number of
    variants per key is bounded by the number of ways to split the key text at three dashes.
    """
    variant_columns = (*KEY_FIELDS, "neighborhood")
    key_window = f"PARTITION BY {comma_separated(DEAL_KEY)}"
    records = read_table(spark, data_dir, "deal_records").selectExpr(
        *POSITION_KEY, *apply_to_columns(null_as_empty, KEY_FIELDS)
    )
    colliding_variants = (
        with_key_hash(records.select(*variant_columns).distinct())
        .selectExpr("*", f"count(*) OVER ({key_window}) AS variants")
        .filter("variants > 1")
    )
    return (
        lookup_join(records, colliding_variants, variant_columns)
        .selectExpr(
            "key_hash", *variant_columns, f"{struct(*COLLECTION_ORDER)} AS place"
        )
        .distinct()
        .groupBy("neighborhood", "key_hash", *KEY_FIELDS)
        .agg(*exprs("count(*) AS sightings", "min(place) AS first"))
        .selectExpr(
            "* EXCEPT (first)", f"first = min(first) OVER ({key_window}) AS kept"
        )
    )


def citywide_unique_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by city and key, collecting each deal's neighborhoods in ``listed_in``.

    Neighborhoods overlap at their boundaries, so a city's combined file counts some deals twice.
    """
    records = with_key_hash(
        read_table(spark, data_dir, "deal_records").select(*POSITION_KEY, *FIELDS)
    )
    records_with_city = with_city(records, read_table(spark, data_dir, "neighborhoods"))
    listed_in_expr = "sort_array(collect_set(neighborhood)) AS listed_in"
    deals = first_per_key_with_aggregates(
        records_with_city, ("key_hash", "city"), POSITION_KEY, listed_in_expr
    )
    return deals.select("city", "key_hash", "neighborhood", *FIELDS, "listed_in")


def near_duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of deals with the same neighborhood, property and date, and prices within 1%.

    Each pair is one sale that exact deduplication misses due to a spelling difference or a small
    correction. The self-join is blocked by narrow price band, so cost scales with the pairs found.
    """
    sale_key = (*PROPERTY_KEY, "deal_date", "neighborhood")
    deals = materialize(
        read_typed_deals(
            spark, data_dir, *PROPERTY_KEY, "deal_date", "price"
        ).selectExpr(
            *sale_key,
            f"floor(ln(price) / {_PRICE_BAND}D) AS band",
            "struct(price, key_hash, address) AS deal",
        )
    )
    salted_high, salted_low = salt_hot_keys(
        deals.withColumnRenamed("deal", "high"),
        deals.selectExpr(
            *sale_key, "explode(array(band, band + 1)) AS band", "deal AS low"
        ),
        (*sale_key, "band"),
        _BAND_DEALS_PER_SALT,
        spread_by="xxhash64(high.key_hash)",
    )
    return (
        salted_high.join(salted_low, [*sale_key, "band", "salt"])
        .filter("low < high AND 100 * (high.price - low.price) <= low.price")
        .selectExpr(
            "neighborhood",
            "least(low.key_hash, high.key_hash) AS key_a",
            "greatest(low.key_hash, high.key_hash) AS key_b",
            "deal_date",
            "high.price - low.price AS price_gap",
            "low.address <=> high.address AS same_address",
        )
    )


def overlapping_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighborhoods that share deals, directly or transitively.

    ``group_surplus`` is the number of duplicate rows in the union of the group's files. Records
    missing a date or parcel create no edges, as they may match by chance. Each listing of a deal is
    linked only to the deal's minimum neighborhood name, which connects them without a pairwise join.
    """
    linkable_key_expr = (
        "CASE WHEN deal_date != '' AND parcel != '' THEN key_hash END AS key_hash"
    )
    records = with_key_hash(read_table(spark, data_dir, "deal_records"))
    listings = materialize(
        records.selectExpr("neighborhood", linkable_key_expr).distinct()
    )
    shared_deals = (
        listings.filter("key_hash IS NOT NULL")
        .groupBy("key_hash")
        .agg(*exprs("min(neighborhood) AS anchor", "count(*) AS listings"))
        .filter("listings > 1")
        .drop("listings")
    )
    edges = materialize(
        lookup_join(listings, shared_deals, ["key_hash"], "left")
        .groupBy("neighborhood", "anchor")
        .agg(*exprs("count(anchor) AS deals"))
    )
    components = connected_components(
        edges.selectExpr("neighborhood AS a", "anchor AS b")
    )
    members = (
        edges.groupBy("neighborhood")
        .agg(
            *exprs(
                "sum(deals) AS shared_deals",
                "sum(if(anchor != neighborhood, deals, 0)) AS surplus",
            )
        )
        .join(
            components.withColumnRenamed("node", "neighborhood"), "neighborhood", "left"
        )
        .selectExpr("*", "coalesce(root, neighborhood) AS group_name")
    )
    group_stats = members.groupBy("group_name").agg(
        *exprs("count(*) AS group_size", "sum(surplus) AS group_surplus")
    )
    return lookup_join(members, group_stats, ["group_name"]).select(
        "neighborhood", "group_name", "group_size", "shared_deals", "group_surplus"
    )
