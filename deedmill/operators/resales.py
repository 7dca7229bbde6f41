"""Repeat-sales pairs and the price index estimated from them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs, comma_separated
from deedmill.operators.typed import PROPERTY_KEY

DAYS_PER_YEAR = 365.25

# Outlier threshold: a larger change between sales indicates a partial-share sale or a typo.
MAX_PRICE_FACTOR = 10


def pair_sales(deals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pair each sale with the property's previous sale within each ``group_cols`` group.

    Same-day deals for a property are aggregated into one sale at the maximum price, so each window
    partition has at most one row per calendar day.
    """
    keys = (*group_cols, *PROPERTY_KEY)
    window_spec = f"PARTITION BY {comma_separated((*PROPERTY_KEY, *group_cols))} ORDER BY deal_date"
    return (
        deals.groupBy(*keys, "deal_date")
        .agg(*exprs("max(price) AS price"))
        .selectExpr(
            *keys,
            f"lag(deal_date) OVER ({window_spec}) AS bought_on",
            "deal_date AS sold_on",
            f"lag(price) OVER ({window_spec}) AS bought_for",
            "price AS sold_for",
        )
        .filter("bought_on IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(sold_on, bought_on) AS days_held",
            "sold_for / bought_for AS price_ratio",
        )
        .selectExpr(
            "*", f"ln(price_ratio) * {DAYS_PER_YEAR}D / days_held AS yearly_log_return"
        )
    )


def price_index(pairs: DataFrame) -> DataFrame:
    """Compute the OLS repeat-sales index (Bailey, Muth and Nourse, 1963) per city and year.

    The fit needs only the count and the sum of log price ratios for each pair of years. These are
    pre-aggregated, so each city's task receives at most 19,900 rows regardless of sales volume.
    """
    price_cols = "sold_for, bought_for"
    is_plausible = f"greatest({price_cols}) <= {MAX_PRICE_FACTOR} * least({price_cols})"
    return (
        pairs.filter(is_plausible)
        .selectExpr(
            "city", "year(bought_on) AS bought", "year(sold_on) AS sold", "price_ratio"
        )
        .filter("bought != sold")
        .groupBy("city", "bought", "sold")
        .agg(*exprs("count(*) AS pairs", "sum(ln(price_ratio)) AS growth"))
        .groupBy("city")
        .applyInArrow(
            _fit_city_index,
            "city string, deal_year int, pairs bigint, price_index double",
        )
    )


def _fit_city_index(spans: pa.Table) -> pa.Table:
    """Solve the normal equations for years connected to the base (latest) year by sale pairs."""
    year_pairs = np.stack([spans["bought"].to_numpy(), spans["sold"].to_numpy()])
    years = np.unique(year_pairs)
    bought_idx, sold_idx = np.searchsorted(years, year_pairs)
    counts, growth = np.zeros((2, len(years), len(years)))
    counts[bought_idx, sold_idx] = counts[sold_idx, bought_idx] = spans[
        "pairs"
    ].to_numpy()
    growth[bought_idx, sold_idx] = spans["growth"].to_numpy()

    is_connected = years == years[-1]
    for _ in years:
        is_connected |= counts[is_connected].any(axis=0)
    is_free = is_connected & (years != years[-1])
    normal_matrix = np.diag(counts.sum(axis=0)) - counts
    net_growth = growth.sum(axis=0) - growth.sum(axis=1)
    log_index = np.zeros(len(years))
    log_index[is_free] = np.linalg.solve(
        normal_matrix[np.ix_(is_free, is_free)], net_growth[is_free]
    )
    return pa.table(
        {
            "city": pa.repeat(spans["city"][0], len(years)),
            "deal_year": years,
            "pairs": counts.sum(axis=0).astype(np.int64),
            "price_index": pa.array(100 * np.exp(log_index), mask=~is_connected),
        }
    )
