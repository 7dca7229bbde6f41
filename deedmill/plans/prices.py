"""Price statistics over the deduplicated deals. All medians are exact."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.values import extract_street_name
from deedmill.joins import lookup_join
from deedmill.operators.cities import LEVELS
from deedmill.operators.dedup import top_n_per_key
from deedmill.operators.medians import group_with_medians
from deedmill.operators.typed import UNIT_PRICE
from deedmill.plans.deals import read_city_deals, read_typed_deals
from deedmill.workspace import materialize, stage

MIN_PEERS = 8
MAX_SPREADS = 6
MIN_STREET_DEALS = 3
TOP_N_STREETS = 10

_UNIT_PRICE_REQUIRED_COLUMNS = ("deal_date", "price", "area_sqm")


def yearly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly deal counts, turnover and median prices per neighborhood, per city and overall.

    A deal listed in two neighborhoods counts twice, as in the combined file, so the levels add up.
    """
    deals = materialize(
        read_city_deals(spark, data_dir, "deal_date", "price").selectExpr(
            "city", "neighborhood", "year(deal_date) AS deal_year", "price", "area_sqm"
        )
    )
    return group_with_medians(
        deals.selectExpr(LEVELS, "deal_year", "price", "area_sqm"),
        ["level", "city", "neighborhood", "deal_year"],
        {"median_price": "price", "median_unit_price": UNIT_PRICE},
        "count(*) AS deals",
        "sum(price) AS turnover",
    )


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-month median price per square metre for each city and month.

    Months without deals are included, and ``year_ratio`` is the year-over-year ratio. Window
    partitions stay small: each holds one city's months, or 2,400 rows for two centuries.
    """
    deals = materialize(
        read_city_deals(spark, data_dir, *_UNIT_PRICE_REQUIRED_COLUMNS).selectExpr(
            "city",
            "12 * year(deal_date) + month(deal_date) - 1 AS deal_month",
            f"{UNIT_PRICE} AS unit_price",
        )
    )
    monthly_stats = group_with_medians(
        deals.selectExpr(
            "*", "explode(sequence(deal_month, deal_month + 11)) AS month"
        ),
        ["city", "month"],
        {"median_12m": "unit_price"},
        "count_if(month = deal_month) AS deals",
        "count(*) AS deals_12m",
    )
    city_window = "PARTITION BY city ORDER BY month"
    return (
        monthly_stats.selectExpr(
            "*",
            "max(month) OVER (PARTITION BY city) - 11 AS last_month",
            f"lead(month) OVER ({city_window}) AS next_month",
        )
        .filter("month <= last_month")
        .selectExpr(
            "*", "posexplode(sequence(month, next_month - 1)) AS (gap, calendar_month)"
        )
        .selectExpr(
            "city",
            "calendar_month AS month",
            "if(gap = 0, deals, 0) AS deals",
            "if(gap = 0, deals_12m, 0) AS deals_12m",
            "if(gap = 0, median_12m, NULL) AS median_12m",
        )
        .selectExpr(
            "city",
            "make_date(month DIV 12, month % 12 + 1, 1) AS month_start",
            "deals",
            "deals_12m",
            "median_12m",
            f"median_12m / lag(median_12m, 12) OVER ({city_window}) AS year_ratio",
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in price per square metre, such as partial-ownership sales or data entry errors.

    Each deal is compared with peers of the same neighborhood, property type and year. ``spread`` is
    the peer group's median absolute deviation (MAD), which is robust to the outliers themselves.
    """
    deals = materialize(
        read_typed_deals(spark, data_dir, *_UNIT_PRICE_REQUIRED_COLUMNS).selectExpr(
            "neighborhood",
            "coalesce(property_type, '') AS property_type",
            "year(deal_date) AS deal_year",
            "key_hash",
            f"{UNIT_PRICE} AS unit_price",
        )
    )
    peer_key = ["neighborhood", "property_type", "deal_year"]
    peer_medians = group_with_medians(
        deals, peer_key, {"peer_median": "unit_price"}, "count(*) AS peers"
    )
    deviations = lookup_join(
        deals, stage(peer_medians.filter(f"peers >= {MIN_PEERS}")), peer_key
    ).selectExpr("*", "abs(unit_price - peer_median) AS distance")
    peer_mads = group_with_medians(deviations, peer_key, {"spread": "distance"}).filter(
        "spread > 0"
    )
    return (
        lookup_join(deviations, peer_mads, peer_key)
        .filter(f"distance > {MAX_SPREADS} * spread")
        .selectExpr(
            "neighborhood",
            "key_hash",
            "unit_price",
            "peers",
            "peer_median",
            "spread",
            "if(unit_price < peer_median, 'low', 'high') AS side",
        )
    )


def street_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most expensive streets per city and year, among those with at least three deals.

    Median unit prices are compared in whole shekels so floating-point noise cannot affect the rank.
    """
    deals = materialize(
        read_city_deals(spark, data_dir, *_UNIT_PRICE_REQUIRED_COLUMNS).selectExpr(
            "city",
            "year(deal_date) AS deal_year",
            f"{extract_street_name('address')} AS street",
            f"{UNIT_PRICE} AS unit_price",
        )
    )
    street_stats = group_with_medians(
        deals.filter("street IS NOT NULL"),
        ["street", "city", "deal_year"],
        {"median_unit_price": "unit_price"},
        "count(*) AS deals",
    ).filter(f"deals >= {MIN_STREET_DEALS}")
    sort_order = ("round(median_unit_price) DESC", "street")
    return top_n_per_key(
        street_stats, ["city", "deal_year"], sort_order, TOP_N_STREETS
    ).selectExpr(
        "city", "deal_year", "rank AS place", "street", "deals", "median_unit_price"
    )
