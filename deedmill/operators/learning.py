"""Spark ML models for property type classification and market segmentation."""

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.functions.sql import comma_separated

# Features for predicting the property type of a typed deal.
TYPE_FEATURES = """array(
    area_sqm, rooms, area_sqm / rooms, price / area_sqm,
    floor, building_floors, building_floors - floor, signum(unit)
)"""

# Lower than any real feature value, so that a tree split can isolate missing values.
_MISSING_SENTINEL = -10_000

_MAX_TREE_DEPTH = 30
_MAX_BINS = 1_024
_SEGMENT_SEEDS = range(20)


def predict_types(training: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``predicted_type`` from a decision tree and ``baseline_type``, the most frequent class.

    The tree uses the features in ``clues`` and is trained on every class, however rare. Both
    columns hold property types from ``training``, or null if it is empty.
    """
    class_counts = training.groupBy("property_type").count()
    num_classes, majority_class = class_counts.selectExpr(
        "count(*)", "min((-count, property_type)).property_type"
    ).first()
    deals = deals.withColumn("baseline_type", F.lit(majority_class).cast("string"))
    if num_classes < 2:
        return deals.withColumn("predicted_type", F.col("baseline_type"))

    imputed = F.expr(f"transform(clues, clue -> coalesce(clue, {_MISSING_SENTINEL}))")
    features = array_to_vector(imputed).alias("features")
    indexer = StringIndexer(inputCol="property_type", outputCol="label").fit(training)
    # More classes require more leaves and finer split thresholds.
    tree = DecisionTreeClassifier(
        maxDepth=min(max(2 * (num_classes - 1).bit_length() + 1, 7), _MAX_TREE_DEPTH),
        maxBins=min(max(4 * num_classes, 32), _MAX_BINS),
        impurity="entropy",
        minInstancesPerNode=3,
        seed=1,
        probabilityCol="",
        rawPredictionCol="",
    ).fit(indexer.transform(training.select(features, "property_type")))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    predictions = label_converter.transform(tree.transform(deals.select("*", features)))
    return predictions.select(*deals.columns, "predicted_type")


def with_segments(
    df: DataFrame, feature_columns: Sequence[str], num_segments: int
) -> DataFrame:
    """Add ``segment`` by running k-means on the standardized ``feature_columns``.

    No segment is empty, and there are fewer than ``num_segments`` only if there are fewer distinct
    feature vectors. ``df`` is scanned several times.
    """
    summary = df.selectExpr(
        f"count(DISTINCT {comma_separated(feature_columns)})",
        *(
            f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))"
            for c in feature_columns
        ),
    )
    distinct_count, *feature_stats = summary.first()
    k = min(num_segments, distinct_count)
    if k < 2:
        return df.selectExpr("*", "0 AS segment")

    z_scores = comma_separated(
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev, has_variance) in zip(feature_columns, feature_stats)
        if has_variance
    )
    features_df = df.withColumn(
        "features", array_to_vector(F.expr(f"array({z_scores})"))
    )
    for seed in _SEGMENT_SEEDS:
        model = KMeans(k=k, seed=seed, maxIter=100, predictionCol="segment").fit(
            features_df
        )
        if min(model.summary.clusterSizes) > 0:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means left one of {k} segments empty from every start")
