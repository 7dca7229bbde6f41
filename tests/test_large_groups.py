"""Tests for the large-group and data skew code paths, triggered by lowering their thresholds."""

import random
from collections import Counter
from statistics import median

import pyarrow as pa
import pytest

from deedmill.functions.batches import rebatch_by_key
from deedmill.joins import lookup_join, salt_hot_keys
from deedmill.operators.comparables import value_by_comparables
from deedmill.operators.components import connected_components
from deedmill.operators.dedup import top_n_per_key
from deedmill.operators.medians import group_with_medians
from deedmill.plans import duplicates
from deedmill.plans.deals import read_typed_deals
from deedmill.statements import load_statement
from tests.support.builders import deal, records, write_tables
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    frame,
    run_sql,
    collect_sorted_values,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id END AS key"
    return spark.range(900, numPartitions=6).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_without_broadcast_matches_plain_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    result = lookup_join(skewed, lookup_df, ["key"], how, rows_per_salt=50)
    assert_same_rows(result, skewed.join(lookup_df, "key", how))
    assert "SortMergeJoin" in get_executed_plan(result)


def test_chained_lookup_joins_do_not_duplicate_input_in_plan(
    spark, skewed, as_if_large
):
    for i in range(5):
        lookup_df = spark.range(9).selectExpr("id AS key", f"id AS value_{i}")
        skewed = lookup_join(skewed, lookup_df, ["key"], "left", rows_per_salt=50)
    assert get_executed_plan(skewed).count("Range (0, 900") == 1


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [3, 4, 5])
    ]
    tables = rebatch_by_key(batches, "key")
    assert [table["key"].to_pylist() for table in tables] == [
        [1, 1, 1],
        [2, 2],
        [3, 3, 4],
        [5],
    ]


def test_salting_distributes_hot_key_evenly(spark, skewed):
    salted_df, replicated_df = salt_hot_keys(
        skewed, spark.range(3).toDF("key"), ["key"], rows_per_salt=50
    )
    assert max(Counter(collect_sorted_values(salted_df, "key", "salt")).values()) == 50
    assert Counter(row.key for row in replicated_df.collect()) == {0: 6, 1: 1, 2: 1}


def test_null_hot_key_is_salted(spark):
    df = spark.range(600, numPartitions=6).selectExpr("bigint(NULL) AS key")
    salted_df, _ = salt_hot_keys(df, df, ["key"], rows_per_salt=100)
    assert Counter(row.salt for row in salted_df.collect()) == dict.fromkeys(
        range(6), 100
    )


def test_large_top_n_applies_per_partition_limit_first(spark):
    df = spark.range(9_000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_key(df, ["key"], ["id DESC"], 1_001)
    assert sorted(row.id for row in top_df.collect()) == list(
        range(9_000 - 2_002, 9_000)
    )
    assert get_executed_plan(top_df).count("Window [") == 2


def test_medians_of_large_groups_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(14, 2) for _ in range(501)],
        "signed": [rng.gauss(0, 1) for _ in range(500)],
        "two camps": [1.0] * 100 + [1e12] * 100,
        "mostly ties": [7.0] * 300 + [rng.uniform(0, 14) for _ in range(100)],
        "nearly equal": [1e11 + n / 64 for n in range(400)],
        "mostly null": [None] * 100 + [2.0, 5.0],
        "all null": [None] * 100,
        "small": [3.0, 1.0, 2.0],
        None: [float(n) for n in range(100)],
    }
    df = frame(
        spark,
        ({"name": name, "x": x} for name, values in groups.items() for x in values),
    )
    result = group_with_medians(
        df,
        ["name"],
        {"middle": "x", "mirrored": "-x"},
        "max(x) AS largest",
        max_values=10,
    )
    non_null = {
        name: [x for x in values if x is not None] for name, values in groups.items()
    }
    assert {row[0]: row[1:] for row in result.collect()} == {
        name: (
            (max(values), median(values), -median(values))
            if values
            else (None, None, None)
        )
        for name, values in non_null.items()
    }


def test_connected_components_span_multiple_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    chain = random.Random(1).sample(range(40), 40)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("hub", 99, n) for n in range(5, 30)] * 2
    edges += [("pairs", 2, 1), ("pairs", 3, 4), ("pairs", 5, 5), ("pairs", 6, None)]
    df = frame(spark, (dict(zip(("graph", "a", "b"), edge)) for edge in edges))
    expected = [("chain", n, 0) for n in range(1, 40)]
    expected += [("hub", n, 5) for n in [*range(6, 30), 99]]
    actual = collect_sorted_values(
        connected_components(df, ["graph"]), "graph", "node", "root"
    )
    assert sorted(actual) == [*expected, ("pairs", 2, 1), ("pairs", 4, 3)]


def test_comparables_match_sql_for_skewed_block(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    dates = ["31/12/2017", "01/01/2018", "31/12/2019", "01/01/2020", "02/01/2020"]
    deals = [
        deal(
            number,
            parcel=f"7-1-{rng.choice([0, 0, 0, 1, rng.randrange(50)])}",
            deal_date=rng.choice(dates),
            area_sqm=rng.choice(["64", "80", "100", "100.5", "300"]),
            price=str(rng.randrange(10**6, 10**7)),
        )
        for number in range(800)
    ]
    data_dir = write_tables(tmp_path, deal_records=records(deals))
    result = value_by_comparables(read_typed_deals(spark, data_dir), rows_per_salt=60)
    assert_same_rows(result, run_sql(data_dir, load_statement("comparable_sales")))


def test_near_duplicates_match_sql_for_skewed_property(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(duplicates, "_BAND_DEALS_PER_SALT", 3)
    prices = [*range(1, 130), *range(10_000, 12_000, 20), *[500] * 20]
    deals = [
        deal(number, parcel="7-1-1", price=str(price))
        for number, price in enumerate(prices)
    ]
    data_dir = write_tables(tmp_path, deal_records=records(deals))
    expected = run_sql(data_dir, load_statement("near_duplicate_deals"))
    assert_same_rows(duplicates.near_duplicate_deals(spark, data_dir), expected)
