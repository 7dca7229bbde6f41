"""Deduplicate deals into sales across spelling variants, corrections and cross-listings."""

from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs, comma_separated
from deedmill.joins import lookup_join
from deedmill.operators.typed import PROPERTY_KEY

SALE_KEY = (*PROPERTY_KEY, "deal_date", "lowest_price")
SALE_ATTRIBUTES = tuple(
    "price address area_sqm property_type rooms floor year_built building_floors".split()
)

# Reason a typed deal cannot be matched to a sale; null for valid deals.
INVALID_REASON_EXPR = """CASE
    WHEN block IS NULL THEN 'no_parcel'
    WHEN deal_date IS NULL THEN 'no_date'
    WHEN price IS NULL THEN 'no_price'
END"""

# Band width on a log scale, chosen so that prices in one band are within 1% of each other.
_PRICE_BAND = 0.009


def with_sale_key(deals: DataFrame) -> DataFrame:
    """Add ``lowest_price``, which forms ``SALE_KEY`` together with the property and date.

    Deals for the same property and date are linked if their prices differ by at most 1%, and each
    connected cluster is one sale. Clusters can only split between adjacent sorted prices, so no
    pairwise comparison is needed. The window sorts price bands, which number a few thousand at most.
    """
    band_key = (*PROPERTY_KEY, "deal_date", "band")
    banded = deals.selectExpr("*", f"floor(ln(price) / {_PRICE_BAND}D) AS band")
    over_clause = f"OVER (PARTITION BY {comma_separated(band_key[:-1])} ORDER BY band)"
    cluster_start = "if(100 * (low - below) <= below, NULL, low)"
    clusters = (
        banded.groupBy(*band_key)
        .agg(*exprs("min(price) AS low", "max(price) AS high"))
        .selectExpr("*", f"lag(high) {over_clause} AS below")
        .selectExpr(*band_key, f"max({cluster_start}) {over_clause} AS lowest_price")
    )
    return lookup_join(banded, clusters, band_key).drop("band")


def merge_sales(deals: DataFrame) -> DataFrame:
    """Return one row per sale, with the most recently collected non-null value of each column."""
    sort_key = "struct(~last_run_id, neighborhood, key_hash)"
    agg_exprs = (
        f"min_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in ("neighborhood", "key_hash", *SALE_ATTRIBUTES)
    )
    return deals.groupBy(*SALE_KEY).agg(*exprs(*agg_exprs, "count(*) AS deals"))
