"""Tests for the error bounds of approximate jobs and for the repeat-sales index fit."""

import math
from collections import Counter

import numpy as np
import pytest

from deedmill.operators.dedup import with_key_hash
from deedmill.operators.seen_filter import probe_bloom_filter
from deedmill.plans import estimates
from deedmill.plans.properties import repeat_sales_index
from deedmill.schema import DEAL_KEY
from deedmill.sources.inputs import read_table
from deedmill.sources.table import Table
from deedmill.statements import load_statement
from tests.support.builders import deal, records, write_tables
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_values


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""
        SELECT coalesce(city, 'unknown') AS place, neighborhood, count(*) AS records,
            count(DISTINCT concat(address, '-', deal_date, '-', price, '-', parcel)) AS deals,
            count(DISTINCT nullif(parcel, '')) AS parcels
        FROM deal_records LEFT JOIN neighborhoods USING (neighborhood)
        GROUP BY ROLLUP (place, neighborhood)
        """,
    )
    result = estimates.approx_distinct_deals(spark, data_dir).collect()
    rows_by_group = {(row.city, row.neighborhood): row for row in result}
    assert len(result) == len(exact_counts)
    for counts in exact_counts:
        row = rows_by_group[counts["place"], counts["neighborhood"]]
        assert row.records == counts["records"]
        assert row.approx_deals == pytest.approx(counts["deals"], rel=0.05, abs=1)
        assert row.approx_parcels == pytest.approx(counts["parcels"], rel=0.05, abs=1)


def test_approx_price_percentiles_are_within_rank_error(spark, data_dir):
    groups = {}
    for row in run_sql(data_dir, f"{load_statement('city_deals')} ORDER BY price"):
        if row["price"] and row["deal_year"]:
            group = row["city"], row["property_type"] or "unknown", row["deal_year"]
            groups.setdefault(group, []).append(row["price"])
    result = estimates.approx_price_bands(spark, data_dir).collect()
    group_sizes = {group: len(prices) for group, prices in groups.items()}
    assert {row[:3]: row.deals for row in result} == group_sizes
    for row in result:
        for percent in (10, 25, 50, 75, 90):
            ranks = [
                n
                for n, price in enumerate(groups[row[:3]], 1)
                if price == row[f"p{percent}"]
            ]
            assert (
                min(abs(n - row.deals * percent / 100) for n in ranks)
                <= row.deals / 100 + 1
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    stored = set(
        collect_sorted_values(
            run_sql(data_dir, load_statement("keyed_stored_deals")), *DEAL_KEY
        )
    )
    collected = set(
        collect_sorted_values(
            run_sql(data_dir, load_statement("keyed_records")), *DEAL_KEY
        )
    )
    result = estimates.approx_seen_filter(spark, data_dir, str(tmp_path))
    flagged = set(collect_sorted_values(result.filter("maybe_seen"), *DEAL_KEY))
    assert sorted(collect_sorted_values(result, *DEAL_KEY)) == sorted(collected)
    assert stored & collected <= flagged
    assert len(flagged - stored) <= 0.005 * len(collected - stored) + 2

    filter_df = Table(spark, str(tmp_path)).read()
    assert filter_df.count() * 8 * len(filter_df.columns) <= 4 * len(stored)
    assert_same_rows(
        probe_bloom_filter(
            with_key_hash(read_table(spark, data_dir, "deal_records")), filter_df
        ),
        result,
    )


def test_price_index_matches_least_squares_over_all_pairs(spark, sample_dir):
    pairs = run_sql(
        sample_dir,
        f"""
        SELECT city, lag(year(deal_date)) OVER sales AS bought, year(deal_date) AS sold,
            max(price) / lag(max(price)) OVER sales AS ratio
        FROM ({load_statement("city_deals")})
        WHERE block + price + deal_year IS NOT NULL
        GROUP BY city, block, lot, unit, deal_date
        WINDOW sales AS (PARTITION BY city, block, lot, unit ORDER BY deal_date)
        QUALIFY bought < sold AND ratio BETWEEN 0.1 AND 10
        """,
    )
    expected = []
    for city in {pair["city"] for pair in pairs}:
        city_pairs = [pair for pair in pairs if pair["city"] == city]
        counts = Counter(
            year for pair in city_pairs for year in (pair["bought"], pair["sold"])
        )
        years = sorted(counts)
        design = [
            [(y == pair["sold"]) - (y == pair["bought"]) for y in years]
            for pair in city_pairs
        ]
        log_levels = np.linalg.lstsq(
            design, [math.log(pair["ratio"]) for pair in city_pairs]
        )[0]
        connected_years = {years[-1]}
        for pair in city_pairs * len(years):
            if connected_years & (pair_years := {pair["bought"], pair["sold"]}):
                connected_years |= pair_years
        for year, log_level in zip(years, log_levels - log_levels[-1]):
            index = 100 * math.exp(log_level) if year in connected_years else None
            expected.append(
                {
                    "city": city,
                    "deal_year": year,
                    "pairs": counts[year],
                    "price_index": index,
                }
            )
    assert_same_rows(repeat_sales_index(spark, sample_dir), expected)


def test_price_index_is_null_for_years_disconnected_from_latest_year(spark, tmp_path):
    sales = [(1, 2000, 100), (1, 2001, 150), (2, 2010, 100), (2, 2020, 200)]
    sales += [(3, 2001, 1), (3, 2010, 11)]
    deals = [
        deal(n, deal_date=f"01/01/{year}", price=str(price)) for n, year, price in sales
    ]
    result = repeat_sales_index(
        spark, write_tables(tmp_path, deal_records=records(deals))
    )
    assert dict(collect_sorted_values(result, "deal_year", "price_index")) == {
        2000: None,
        2001: None,
        2010: pytest.approx(50),
        2020: 100,
    }
