"""Compute exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. For large groups, this
module first uses a histogram to find a narrow range containing the middle values, then clamps all
values to that range. Clamping preserves the median and leaves few distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs, comma_separated, struct
from deedmill.joins import lookup_join
from deedmill.workspace import stage

MAX_GROUP_VALUES = 100_000

# Histogram buckets per natural-log unit for each pass. The last reaches double precision.
_RESOLUTIONS = (2**12, 2**24, 2**36, 2**48)


def group_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    *aggregates: str,
    max_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, then one column per entry in ``medians``.

    ``medians`` maps output column names to numeric expressions. Nulls are ignored, and an even
    count gives the mean of the two middle values. No task holds more than about ``max_values``
    values per group. ``df`` is scanned more than once and should be cheap to compute.
    """
    columns = list(medians)
    df = df.selectExpr(
        "*",
        f"{struct(*keys)} AS group_key",
        *(
            f"CAST({expression} AS double) AS {name}"
            for name, expression in medians.items()
        ),
    )
    group_sizes = df.groupBy(*keys).count()
    large_groups = group_sizes.filter(f"count > {max_values}").selectExpr(
        f"{struct(*keys)} AS group_key"
    )
    for resolution in _RESOLUTIONS:
        if large_groups.isEmpty():
            break
        large_group_rows = lookup_join(df, large_groups, ["group_key"], "left_semi")
        bounds = stage(_compute_median_bounds(large_group_rows, columns, resolution))
        df = _clamp_to_bounds(df, bounds, columns)
        large_groups = bounds.filter(f"values_left > {max_values}").select("group_key")
    median_exprs = (f"median({name}) AS {name}" for name in columns)
    return df.groupBy(*keys).agg(*exprs(*aggregates, *median_exprs))


def _compute_median_bounds(
    df: DataFrame, columns: Sequence[str], resolution: int
) -> DataFrame:
    """Return the range containing the one or two middle values of each column, per group."""
    bucket = f"signum(value) * floor(log1p(abs(value)) * {resolution})"
    histogram = (
        df.selectExpr(
            "group_key",
            f"posexplode(array({comma_separated(columns)})) AS (measure, value)",
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{bucket} AS bucket")
        .groupBy("group_key", "measure", "bucket")
        .agg(*exprs("count(*) AS n", "min(value) AS low", "max(value) AS high"))
    )
    median_buckets = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY group_key, measure ORDER BY bucket) AS up_to",
        "sum(n) OVER (PARTITION BY group_key, measure) AS total",
    ).filter("2 * up_to >= total AND 2 * (up_to - n) <= total")
    return (
        median_buckets.groupBy("group_key", "measure")
        .agg(
            *exprs(
                "min(low) AS low", "max(high) AS high", "sum(if(low < high, n, 1)) AS n"
            )
        )
        .groupBy("group_key")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(measure, struct(low, high)))) AS ranges",
                "max(n) AS values_left",
            )
        )
    )


def _clamp_to_bounds(
    df: DataFrame, bounds: DataFrame, columns: Sequence[str]
) -> DataFrame:
    clamped = (f"""CASE
            WHEN {name} < ranges[{index}].low THEN ranges[{index}].low
            WHEN {name} > ranges[{index}].high THEN ranges[{index}].high
            ELSE {name}
        END AS {name}""" for index, name in enumerate(columns))
    joined = lookup_join(df, bounds.drop("values_left"), ["group_key"], "left")
    return joined.selectExpr(f"* EXCEPT (ranges, {comma_separated(columns)})", *clamped)
