"""Jobs that analyze sales by property, identified nationwide by block, lot and unit."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import exprs
from deedmill.joins import lookup_join
from deedmill.operators.comparables import value_by_comparables
from deedmill.operators.components import connected_components
from deedmill.operators.resales import pair_sales, price_index
from deedmill.operators.typed import PARCEL_PART_LIMIT, PROPERTY_KEY
from deedmill.plans.deals import read_city_deals, read_typed_deals
from deedmill.workspace import materialize

_SALE_REQUIRED_COLUMNS = (*PROPERTY_KEY, "deal_date", "price")


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each property's consecutive sales and compute the holding period and price growth."""
    return pair_sales(read_typed_deals(spark, data_dir, *_SALE_REQUIRED_COLUMNS))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales price index per city, normalized to 100 in its latest year.

    Unlike a median, the index is unaffected by changes in the mix of properties sold. It is null for
    years that no chain of sale pairs connects to the latest year.
    """
    return price_index(
        pair_sales(read_city_deals(spark, data_dir, *_SALE_REQUIRED_COLUMNS), ["city"])
    )


def property_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per property with its latest non-null attributes, last price and sales summary.

    Uses a single aggregation. Its only ``collect_set`` is bounded by the number of distinct dates.
    """
    recency_rank_expr = (
        "struct(-unix_date(deal_date), -coalesce(price, 0), neighborhood, key_hash)"
    )
    attribute_columns = "neighborhood address property_type area_sqm rooms year_built last_price".split()
    return (
        read_typed_deals(spark, data_dir, *PROPERTY_KEY, "deal_date")
        .selectExpr("*", "price AS last_price", f"{recency_rank_expr} AS rank")
        .groupBy(*PROPERTY_KEY)
        .agg(
            *exprs(
                *(
                    f"min_by({name}, if({name} IS NULL, NULL, rank)) AS {name}"
                    for name in attribute_columns
                ),
                "min(deal_date) AS first_sold_on",
                "max(deal_date) AS last_sold_on",
                "bigint(size(collect_set(deal_date))) AS sale_days",
            )
        )
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deal's value from the five latest comparable sales in its block.

    Comparables have the same property type, an area within 25% of the deal's, and a sale date at most
    two years earlier. The estimate is the deal's area times their median price per square metre.
    """
    deals = read_typed_deals(
        spark, data_dir, *_SALE_REQUIRED_COLUMNS, "property_type", "area_sqm"
    )
    columns = (
        "neighborhood",
        "key_hash",
        "property_type",
        "deal_date",
        "price",
        "area_sqm",
    )
    return value_by_comparables(materialize(deals.select(*PROPERTY_KEY, *columns)))


def building_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the lots in each neighborhood that share an address, directly or transitively.

    A corner building has two addresses, and a large one spans several lots. Each lot is linked to
    the minimum lot ID at each of its addresses, which connects them without a pairwise join.
    """
    lot_addresses = materialize(
        read_typed_deals(spark, data_dir, "block", "lot")
        .selectExpr(
            "neighborhood", f"block * {PARCEL_PART_LIMIT} + lot AS node", "address"
        )
        .groupBy("neighborhood", "node", "address")
        .agg(*exprs("count(*) AS deals"))
    )
    address_anchors = lot_addresses.groupBy("neighborhood", "address").agg(
        *exprs("min(node) AS anchor")
    )
    lots_with_anchor = lookup_join(
        lot_addresses, address_anchors, ["neighborhood", "address"], "left"
    )
    edges = materialize(lots_with_anchor.drop("address"))
    components = connected_components(
        edges.selectExpr("neighborhood", "node AS a", "anchor AS b"), ["neighborhood"]
    )
    lots = (
        edges.groupBy("neighborhood", "node")
        .agg(*exprs("count_if(node = anchor) AS anchored", "sum(deals) AS own_deals"))
        .join(components, ["neighborhood", "node"], "left")
        .selectExpr("*", "coalesce(root, node) AS cluster")
    )
    cluster_stats = lots.groupBy("neighborhood", "cluster").agg(
        *exprs(
            "count(*) AS lots", "sum(anchored) AS addresses", "sum(own_deals) AS deals"
        )
    )
    return lookup_join(lots, cluster_stats, ["neighborhood", "cluster"]).selectExpr(
        "neighborhood",
        f"node DIV {PARCEL_PART_LIMIT} AS block",
        f"node % {PARCEL_PART_LIMIT} AS lot",
        f"cluster DIV {PARCEL_PART_LIMIT} AS cluster_block",
        f"cluster % {PARCEL_PART_LIMIT} AS cluster_lot",
        "lots",
        "addresses",
        "deals",
    )
