"""Find each sale's most recent comparable sales without a self-join on block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from deedmill.functions.batches import rebatch_by_key
from deedmill.functions.sql import comma_separated
from deedmill.joins import salt_hot_keys
from deedmill.operators.dedup import top_n_per_key
from deedmill.operators.typed import PARCEL_PART_LIMIT

COMPARABLES = 5
LOOKBACK_DAYS = 730

_SALES_PER_SALT = 50_000
_MARKET_KEYS = ("block", "neighborhood", "property_type")
_CELL_KEYS = (*_MARKET_KEYS, "period")
_NUMERIC_COLUMNS = ("day", "property_id", "area_sqm", "price", "is_evidence")
_RESULT_SCHEMA = pa.schema(
    {
        "neighborhood": pa.string(),
        "key_hash": pa.string(),
        "price": pa.int64(),
        "comparable_keys": pa.list_(pa.string()),
        "estimate": pa.float64(),
    }
)

# With this band ratio, areas within 25% of each other fall into the same or adjacent bands.
_AREA_BAND = 1.26


def value_by_comparables(
    deals: DataFrame, rows_per_salt: int = _SALES_PER_SALT
) -> DataFrame:
    """Return each typed deal's ``comparable_keys`` and the price ``estimate`` derived from them.

    Sales are partitioned into cells by block, property type and ``LOOKBACK_DAYS`` period, and each
    task searches its cells as NumPy arrays. The candidate set stays small even in a large cell:
    among sales with the same day and area, only the first five per property can be selected, and
    only the first ten of those. Skewed cells are therefore salted, with their candidates replicated
    to every salt.
    """
    sales = deals.selectExpr(
        *_MARKET_KEYS,
        "key_hash",
        "unix_date(deal_date) AS day",
        f"lot * {PARCEL_PART_LIMIT} + unit AS property_id",
        "area_sqm",
        "price",
    )
    group_keys = (*_MARKET_KEYS, "day", "area_sqm")
    top_per_property = top_n_per_key(
        sales, (*group_keys, "property_id"), ["key_hash"], COMPARABLES
    )
    top_per_group = top_n_per_key(
        top_per_property.drop("rank"), group_keys, ["key_hash"], 2 * COMPARABLES
    )
    period = f"floor(day / {LOOKBACK_DAYS})"
    targets, candidates = salt_hot_keys(
        sales.selectExpr("*", f"{period} AS period", "false AS is_evidence"),
        top_per_group.selectExpr(
            "* EXCEPT (rank)",
            f"explode(array({period}, {period} + 1)) AS period",
            "true AS is_evidence",
        ),
        _CELL_KEYS,
        rows_per_salt,
        spread_by="xxhash64(key_hash)",
    )
    cell_key = (
        f"concat_ws('|', {comma_separated(_CELL_KEYS)}, salt, length(neighborhood))"
    )
    return (
        targets.unionByName(candidates.drop("is_hot"))
        .selectExpr(
            f"{cell_key} AS cell", "neighborhood", "key_hash", *_NUMERIC_COLUMNS
        )
        .repartition("cell")
        .sortWithinPartitions(
            "cell",
            "day",
            "is_evidence",
            "key_hash",
            ascending=[True, True, True, False],
        )
        .mapInArrow(_value_batches, from_arrow_schema(_RESULT_SCHEMA))
    )


def _value_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "cell"):
        day, property_id, area, price, is_candidate = (
            table[name].to_numpy() for name in _NUMERIC_COLUMNS
        )
        cell_id = table["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
        targets = np.flatnonzero(~is_candidate)
        matches = _select_comparables(
            targets, np.flatnonzero(is_candidate), cell_id, day, property_id, area
        )

        counts = (matches >= 0).sum(axis=1)
        unit_prices = np.sort(
            np.where(matches >= 0, (price / area)[matches], np.inf), axis=1
        )
        median_indices = np.stack([(counts - 1) // 2, counts // 2], axis=1)
        estimates = area[targets] * np.take_along_axis(
            unit_prices, median_indices, axis=1
        ).mean(axis=1)
        keys = table["key_hash"].combine_chunks().take(matches[matches >= 0])
        key_lists = pa.ListArray.from_arrays(np.r_[0, counts.cumsum()], keys)
        yield from (
            table.select(["neighborhood", "key_hash", "price"])
            .take(targets)
            .append_column("comparable_keys", key_lists)
            .append_column("estimate", pa.array(estimates, mask=counts == 0))
            .to_batches()
        )


def _select_comparables(
    targets: np.ndarray,
    candidates: np.ndarray,
    cell_id: np.ndarray,
    day: np.ndarray,
    property_id: np.ndarray,
    area: np.ndarray,
) -> np.ndarray:
    """Return the row indices of each target's comparables, best first and padded with -1.

    ``targets`` and ``candidates`` are row indices. Rows must be sorted by cell and day, with each
    day's candidates last, from worst to best. Each candidate is indexed in a bucket for its own
    area band and both adjacent bands. A vectorized scan moves all targets backward through their
    buckets, skipping consecutive sales of the target's own property in one step.
    """
    band = np.floor(np.log(area) / np.log(_AREA_BAND)).astype(np.int64)
    bucket = cell_id.astype(np.int64) * (np.ptp(band) + 3) + band - band.min() + 1
    index_keys = np.sort(
        ((bucket[candidates] + [[-1], [0], [1]]) * len(day) + candidates).ravel()
    )
    index_buckets, index_rows = np.divmod(np.r_[-1, index_keys], len(day))
    is_run_start = np.diff(property_id[index_rows], prepend=-1) != 0
    skip_pointers = np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(index_rows)) - 1, 0)
    )

    matches = np.full((len(targets), COMPARABLES), -1)
    match_counts = np.zeros(len(targets), np.int64)
    active = np.arange(len(targets))
    cursor = np.searchsorted(index_keys, bucket[targets] * len(day) + targets)
    while len(active):
        target = targets[active]
        candidate = index_rows[cursor]
        in_range = (index_buckets[cursor] == bucket[target]) & (
            day[target] - day[candidate] <= LOOKBACK_DAYS
        )
        is_same_property = property_id[candidate] == property_id[target]
        is_similar_area = (4 * area[candidate] <= 5 * area[target]) & (
            4 * area[target] <= 5 * area[candidate]
        )
        is_match = in_range & is_similar_area & ~is_same_property
        matches[active[is_match], match_counts[active[is_match]]] = candidate[is_match]
        match_counts[active[is_match]] += 1
        still_active = in_range & (match_counts[active] < COMPARABLES)
        active = active[still_active]
        cursor = np.where(is_same_property, skip_pointers[cursor], cursor - 1)[
            still_active
        ]
    return matches
