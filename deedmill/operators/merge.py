"""Merge collected records into a stored dataset, matching on neighborhood and record key."""

from pyspark.sql import DataFrame

from deedmill.functions.sql import apply_to_columns, exprs, struct
from deedmill.functions.text import empty_as_null
from deedmill.joins import ROWS_PER_SALT, salt_hot_keys
from deedmill.operators.dedup import filter_unseen_deals, with_key_hash
from deedmill.schema import (
    COLLECTION_ORDER,
    DEAL_KEY,
    FIELDS,
    KEY_FIELDS,
    NON_KEY_FIELDS,
)


def get_deals_to_insert(target: DataFrame, records: DataFrame) -> DataFrame:
    """Return the first record of each deal that is not in ``target``.

    Empty strings are converted to null to match the stored data.
    """
    new_deals = filter_unseen_deals(records, target)
    return new_deals.selectExpr(
        "neighborhood", "key_hash", *apply_to_columns(empty_as_null, FIELDS)
    )


def get_latest_values(records: DataFrame) -> DataFrame:
    """Aggregate each deal's records into a ``source`` struct.

    Key fields come from the first record; other fields take their latest non-empty value.
    """
    sort_key = struct(*COLLECTION_ORDER)
    first_key_fields = f"min_by({struct(*KEY_FIELDS)}, {sort_key})"
    field_exprs = [f"{first_key_fields}.{field} AS {field}" for field in KEY_FIELDS] + [
        f"max_by({field}, {sort_key}) FILTER (WHERE {field} IS NOT NULL) AS {field}"
        for field in NON_KEY_FIELDS
    ]
    return (
        with_key_hash(records)
        .selectExpr(
            *DEAL_KEY, *COLLECTION_ORDER, *apply_to_columns(empty_as_null, FIELDS)
        )
        .groupBy(*DEAL_KEY)
        .agg(*exprs(f"{struct(*field_exprs)} AS source"))
    )


def upsert(
    target: DataFrame, source: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Upsert ``source`` (from ``get_latest_values``) into ``target``, adding an ``action`` column.

    The target may contain any number of duplicates of a deal, and adaptive query execution does not
    split skewed partitions in a full outer join, so hot keys are salted. A replicated source row
    with no match for its salt is not treated as an insert.
    """
    target, source = salt_hot_keys(
        target.selectExpr("*", "true AS is_stored"), source, DEAL_KEY, rows_per_salt
    )
    merged = {
        field: f"if(is_stored, {field}, source.{field})" for field in KEY_FIELDS
    } | {field: f"coalesce(source.{field}, {field})" for field in NON_KEY_FIELDS}
    is_unchanged = " AND ".join(
        f"{merged[field]} <=> {field}" for field in NON_KEY_FIELDS
    )
    action = f"""CASE
        WHEN is_stored IS NULL THEN 'inserted'
        WHEN {is_unchanged} THEN 'unchanged'
        ELSE 'updated'
    END"""
    return (
        target.join(source, [*DEAL_KEY, "salt"], "full")
        .filter("is_stored OR NOT is_hot")
        .selectExpr(
            "neighborhood",
            "key_hash",
            *(f"{merged[field]} AS {field}" for field in FIELDS),
            f"{action} AS action",
        )
    )
