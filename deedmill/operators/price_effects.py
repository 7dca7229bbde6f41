"""A hedonic price model that expresses the log price per square metre as a sum of effects.

Effects are fitted by median polish (Tukey, 1977). Each is the median of the residuals left by the
preceding effects, which makes it robust to partial-ownership sales and data entry errors. The model
is a table of (factor, level, effect), so it scales to one effect per building nationwide.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs, comma_separated
from deedmill.joins import lookup_join
from deedmill.operators.medians import group_with_medians
from deedmill.operators.typed import UNIT_PRICE
from deedmill.schema import DEAL_KEY
from deedmill.workspace import stage

# Model input columns. The site's price per square metre is excluded to prevent target leakage.
FEATURES = tuple(
    "city neighborhood block lot property_type area_sqm rooms floor year_built deal_date".split()
)

# Maps each factor to the SQL expressions that define its level.
_FACTORS = {
    "overall_median": "''",
    "neighborhood_median": "neighborhood",
    "year": "year(deal_date)",
    "kind": "property_type, rooms IS NULL",
    "neighborhood": "neighborhood",
    "size": "property_type, rooms IS NULL, round(3 * ln(area_sqm))",
    "floor": "floor DIV 2",
    "age": "floor((year(deal_date) - year_built) / 10)",
    "city_trend": "city, year(deal_date) DIV 3",
    "building": "neighborhood, block, lot",
}

_MEDIAN_FACTORS = ("neighborhood_median", "overall_median")

# Weakly correlated factors are fitted in the same pass over the deals.
_FITTING_PASSES = (
    ("year", "kind"),
    ("neighborhood", "size", "floor", "age"),
    ("city_trend", "building"),
)

# Shrinkage pseudo-count: treat each level as having this many extra deals with zero effect.
_PRIOR_DEALS = 2


def fit(training: DataFrame) -> DataFrame:
    """Fit the model on deduplicated deals with ``FEATURES``, date, area and price.

    ``training`` is scanned several times.
    """
    medians = group_with_medians(
        training.selectExpr(_stack_levels_expr(_MEDIAN_FACTORS), "*"),
        ["factor", "level"],
        {"unit_price": UNIT_PRICE},
    )
    model = stage(medians.selectExpr("factor", "level", "ln(unit_price) AS effect"))
    effect_expr = f"percentile_approx(residual, 0.5, 200) * count(*) / (count(*) + {_PRIOR_DEALS})"
    fitted_factors: list[str] = []
    for factors in _FITTING_PASSES:
        residuals = _apply_effects(training, model, fitted_factors).selectExpr(
            _stack_levels_expr(factors), f"ln({UNIT_PRICE}) - explained AS residual"
        )
        effects = residuals.groupBy("factor", "level").agg(
            *exprs(f"{effect_expr} AS effect")
        )
        model = model.union(stage(effects))
        fitted_factors += factors
    return model


def predict_prices(deals: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_price``, and a ``baseline_price`` based only on the neighborhood median.

    Levels not seen in training have zero effect. Returns no rows if the model is empty.
    """
    factors = [factor for factors in _FITTING_PASSES for factor in factors]
    return _apply_effects(deals, model, factors).selectExpr(
        *deals.columns,
        "area_sqm * exp(explained) AS predicted_price",
        "area_sqm * exp(baseline) AS baseline_price",
    )


def _apply_effects(
    deals: DataFrame, model: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Add the log unit prices ``baseline`` and ``explained`` (baseline plus factor effects).

    The baseline is the neighborhood median, or the overall median for an unseen neighborhood. Each
    deal's levels are unpivoted, so the model is joined once regardless of the number of factors.
    """
    all_factors = (*_MEDIAN_FACTORS, *factors)
    effect_exprs = {
        factor: f"max(effect) FILTER (WHERE factor = '{factor}')"
        for factor in all_factors
    }
    baseline = f"coalesce({comma_separated(effect_exprs[factor] for factor in _MEDIAN_FACTORS)})"
    explained = " + ".join(
        [baseline, *(f"coalesce({effect_exprs[factor]}, 0)" for factor in factors)]
    )
    effect_sums = (
        lookup_join(
            deals.selectExpr(*DEAL_KEY, _stack_levels_expr(all_factors)),
            model,
            ["factor", "level"],
        )
        .groupBy(*DEAL_KEY)
        .agg(*exprs(f"{baseline} AS baseline", f"{explained} AS explained"))
    )
    return deals.join(effect_sums, list(DEAL_KEY))


def _level_expr(factor: str) -> str:
    return f"concat_ws('|', {_FACTORS[factor]})"


def _stack_levels_expr(factors: Sequence[str]) -> str:
    pairs = comma_separated(f"'{factor}', {_level_expr(factor)}" for factor in factors)
    return f"stack({len(factors)}, {pairs}) AS (factor, level)"
