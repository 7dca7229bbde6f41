"""Tests for the models, with predictions evaluated on holdout deals."""

import math
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest

from deedmill.operators import price_effects
from deedmill.plans import models
from deedmill.plans.deals import read_city_deals
from deedmill.sources.table import Table
from deedmill.statements import load_statement
from tests.support.builders import deal, key_of, record, records, write_tables
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_values

HOLDOUT_PREFIXES = tuple("012")


def split(deals):
    holdout = [row for row in deals if row["key_hash"].startswith(HOLDOUT_PREFIXES)]
    return [
        row for row in deals if not row["key_hash"].startswith(HOLDOUT_PREFIXES)
    ], holdout


def test_price_model_beats_neighborhood_median_baseline(spark, sample_dir, tmp_path):
    deals = run_sql(
        sample_dir, f"{load_statement('city_deals')} WHERE deal_year + unit_price > 0"
    )
    training, holdout = split(deals)
    unit_prices = {}
    for row in training:
        for group in (row["neighborhood"], None):
            unit_prices.setdefault(group, []).append(row["unit_price"])
    medians = {group: median(values) for group, values in unit_prices.items()}
    baseline_error = median(
        abs(medians.get(row["neighborhood"], medians[None]) / row["unit_price"] - 1)
        for row in holdout
    )

    result = models.price_model(spark, sample_dir, str(tmp_path))
    columns = ("neighborhood", "key_hash", "price")
    model_error = median(
        abs(row.predicted_price / row.price - 1) for row in result.collect()
    )
    assert collect_sorted_values(result, *columns) == collect_sorted_values(
        holdout, *columns
    )
    assert model_error < 0.6 * baseline_error
    metrics = Table(spark, f"{tmp_path}/errors").read().first()
    assert metrics.model_error == pytest.approx(model_error)
    assert metrics.baseline_error == pytest.approx(baseline_error)

    unlabeled_df = read_city_deals(spark, sample_dir).drop("price", "price_per_sqm")
    scored_df = price_effects.predict_prices(
        unlabeled_df, Table(spark, f"{tmp_path}/model").read()
    )
    columns = ("neighborhood", "key_hash", "predicted_price")
    assert set(collect_sorted_values(result, *columns)) <= set(
        collect_sorted_values(scored_df, *columns)
    )


def test_price_model_handles_missing_features_and_unseen_neighborhoods(spark, tmp_path):
    null_features = dict.fromkeys(["parcel", "property_type", "floor", "year_built"])
    holdout = [deal(n, **null_features) for n in range(40)]
    holdout = [
        fields for fields in holdout if key_of(fields).startswith(HOLDOUT_PREFIXES)
    ]
    training = [
        fields
        for fields in map(deal, range(9))
        if not key_of(fields).startswith(HOLDOUT_PREFIXES)
    ]
    unseen = records(holdout, neighborhood="new")

    dir_with_training = write_tables(
        tmp_path / "a", deal_records=unseen + records(training)
    )
    result = models.price_model(spark, dir_with_training)
    assert [row.predicted_price for row in result.collect()] == pytest.approx(
        [1e6] * len(holdout)
    )
    assert models.price_model(
        spark, write_tables(tmp_path / "b", deal_records=unseen)
    ).isEmpty()


def test_type_classifier_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    deals = run_sql(sample_dir, load_statement("typed_deals"))
    training, holdout = split([row for row in deals if row["property_type"]])
    type_counts = Counter(row["property_type"] for row in training)
    result = models.fill_property_types(spark, sample_dir, str(tmp_path)).collect()
    test_rows = [row for row in result if row.role == "test"]
    accuracy = mean(row.predicted_type == row.property_type for row in test_rows)
    baseline = mean(
        row.property_type == max(type_counts, key=type_counts.get) for row in test_rows
    )

    assert (len(test_rows), len(result)) == (len(holdout), len(deals) - len(training))
    assert {row.predicted_type for row in result} <= set(type_counts)
    assert 1 - accuracy < 0.3 * (1 - baseline)
    assert Table(spark, str(tmp_path)).read().first()[1:] == pytest.approx(
        (accuracy, baseline)
    )


@pytest.mark.parametrize("stated", [None, "חנות"])
def test_type_classifier_handles_single_class_or_no_labels(spark, tmp_path, stated):
    deals = [deal(n, property_type=stated) for n in range(9)] + [dict.fromkeys(deal())]
    result = models.fill_property_types(
        spark, write_tables(tmp_path, deal_records=records(deals))
    )
    assert {row.predicted_type for row in result.collect()} == {stated}


def test_neighborhoods_are_assigned_to_nearest_centroid(spark, data_dir):
    result = models.neighborhood_segments(spark, data_dir)
    medians_query = f"""
        SELECT neighborhood, median(unit_price) AS unit_price, median(area_sqm) AS area_sqm,
            median(year_built) AS year_built, median(building_floors) AS building_floors
        FROM ({load_statement("city_deals")}) GROUP BY ALL
    """
    expected = [
        row for row in run_sql(data_dir, medians_query) if None not in row.values()
    ]
    assert_same_rows(result.drop("segment"), expected)

    matrix = np.array([row[1:] for row in result.collect()])
    features, segments = matrix[:, :-1], matrix[:, -1]
    scaled = (features - features.mean(0)) / np.where(
        features.std(0) > 0, features.std(0), 1
    )
    assert set(segments) == set(range(min(4, len(np.unique(scaled, axis=0)))))
    centroids = [
        scaled[segments == segment].mean(0) for segment in sorted(set(segments))
    ]
    nearest = [
        np.argmin([math.dist(point, centroid) for centroid in centroids])
        for point in scaled
    ]
    assert nearest == list(segments)


@pytest.mark.parametrize(
    ("areas", "count"), [([8, 8], 1), ([8, 8, 9], 2), ([1, 2, 3, 900], 4)]
)
def test_segment_count_matches_distinct_feature_vectors(spark, tmp_path, areas, count):
    rows = [
        record(deal(area_sqm=str(area)), neighborhood=str(n))
        for n, area in enumerate(areas)
    ]
    result = models.neighborhood_segments(
        spark, write_tables(tmp_path, deal_records=rows)
    )
    assert {row.segment for row in result.collect()} == set(range(count))


def test_type_classifier_learns_rarest_of_many_classes(spark, tmp_path):
    deals = [
        deal(
            100 * type_id + n,
            property_type=f"type {type_id}",
            area_sqm=str(20 + 5 * type_id),
        )
        for type_id in range(120)
        for n in range(10 if type_id == 60 else 30)
    ]
    unlabeled_deal = deal(99_999, property_type="", area_sqm=str(20 + 5 * 60))
    data_dir = write_tables(tmp_path, deal_records=records([*deals, unlabeled_deal]))
    result = models.fill_property_types(spark, data_dir)
    assert collect_sorted_values(
        result.filter("role = 'filled'"), "predicted_type"
    ) == [("type 60",)]
    assert result.filter("predicted_type != property_type").isEmpty()
