"""Jobs that train models on the deduplicated deals.

The train/test split is by deal key, so a deal listed in two neighborhoods cannot leak across it.
"""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import struct
from deedmill.operators import price_effects
from deedmill.operators.learning import TYPE_FEATURES, predict_types, with_segments
from deedmill.operators.medians import group_with_medians
from deedmill.operators.typed import UNIT_PRICE
from deedmill.plans.deals import read_city_deals, read_typed_deals
from deedmill.sources.table import Table
from deedmill.workspace import materialize, new_scratch_path

IS_HOLDOUT = "left(key_hash, 1) IN ('0', '1', '2')"
NUM_SEGMENTS = 4

_SEGMENT_FEATURES = {
    "unit_price": UNIT_PRICE,
    "area_sqm": "area_sqm",
    "year_built": "year_built",
    "building_floors": "building_floors",
}


def price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model that predicts sale price from location, size, type, age and sale date.

    Returns the actual and predicted price of each holdout deal. Writes two tables: ``model``, for
    ``operators.price_effects.predict_prices``, and ``errors``, with the median relative holdout
    error of the model and of a neighborhood-median baseline.
    """
    output_dir = output_dir or new_scratch_path(spark, "price-model")
    deals = read_city_deals(spark, data_dir, "deal_date", "price", "area_sqm")
    deals = materialize(deals.select(*price_effects.FEATURES, "key_hash", "price"))
    model = Table(spark, f"{output_dir}/model").replace(
        price_effects.fit(deals.filter(f"NOT {IS_HOLDOUT}"))
    )
    predictions = materialize(
        price_effects.predict_prices(deals.filter(IS_HOLDOUT), model).select(
            "neighborhood", "key_hash", "price", "predicted_price", "baseline_price"
        )
    )
    errors = group_with_medians(
        predictions.selectExpr("'held_out' AS sample", "*"),
        ["sample"],
        {
            "model_error": "abs(predicted_price - price) / price",
            "baseline_error": "abs(baseline_price - price) / price",
        },
        "count(*) AS deals",
    )
    Table(spark, f"{output_dir}/errors").replace(errors)
    return predictions.drop("baseline_price")


def fill_property_types(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Impute missing property types with a classifier trained on the labeled deals.

    Returns the imputed (``filled``) and holdout (``test``) deals. The report table contains the test
    accuracy of the model and of a majority-class baseline.
    """
    role_expr = f"CASE WHEN property_type IS NULL THEN 'filled' WHEN {IS_HOLDOUT} THEN 'test' END"
    deals = materialize(
        read_typed_deals(spark, data_dir).selectExpr(
            "neighborhood",
            "key_hash",
            f"{role_expr} AS role",
            "property_type",
            f"{TYPE_FEATURES} AS clues",
        )
    )
    predictions = predict_types(
        deals.filter("role IS NULL"), deals.filter("role IS NOT NULL")
    )
    accuracy = predictions.filter("role = 'test'").selectExpr(
        "count(*) AS deals",
        "avg(int(predicted_type = property_type)) AS model_accuracy",
        "avg(int(baseline_type = property_type)) AS baseline_accuracy",
    )
    Table(spark, report_dir or new_scratch_path(spark, "type-accuracy")).replace(
        accuracy
    )
    return predictions.select(
        "neighborhood", "key_hash", "role", "property_type", "predicted_type"
    )


def neighborhood_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighborhoods into four market segments by median unit price, size, age and height."""
    feature_exprs = (f"{expr} AS {name}" for name, expr in _SEGMENT_FEATURES.items())
    deals = materialize(
        read_typed_deals(spark, data_dir).selectExpr(
            "neighborhood", f"{struct(*feature_exprs)} AS deal"
        )
    )
    measures = {name: f"deal.{name}" for name in _SEGMENT_FEATURES}
    medians = group_with_medians(deals, ["neighborhood"], measures)
    return with_segments(
        materialize(medians.dropna()), list(_SEGMENT_FEATURES), NUM_SEGMENTS
    )
