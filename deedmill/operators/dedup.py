"""Deduplicate records, keeping the first occurrence of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmill.functions.keys import record_key
from deedmill.functions.sql import exprs, comma_separated, struct
from deedmill.schema import COLLECTION_ORDER, DEAL_KEY, KEY_FIELDS

# By default, Spark pushes a per-group limit below the shuffle only up to this rank.
_MAX_WINDOW_GROUP_LIMIT = 1_000


def with_key_hash(records: DataFrame) -> DataFrame:
    """Add each record's ``key_hash``."""
    return records.selectExpr("*", f"{record_key()} AS key_hash")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based ``rank``.

    Even a hot key shuffles at most ``n`` rows per input partition to the task that ranks it. Spark
    applies this limit itself for a small ``n``; a larger ``n`` needs an explicit pre-ranking step.
    """

    def rank_and_limit(candidates: DataFrame, *partition_by: str) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {comma_separated(partition_by)} ORDER BY {comma_separated(order_by)})"
        return candidates.selectExpr("*", f"{rank} AS rank").filter(f"rank <= {n}")

    if n > _MAX_WINDOW_GROUP_LIMIT:
        with_partition_id = df.selectExpr("*", "spark_partition_id() AS origin")
        df = rank_and_limit(with_partition_id, *keys, "origin").drop("origin", "rank")
    return rank_and_limit(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank")


def first_per_key_with_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return each key's first row by ascending ``order_by``, with aggregates over all its rows."""
    non_key_columns = [column for column in df.columns if column not in keys]
    first_row = f"min_by({struct(*non_key_columns)}, {struct(*order_by)}) AS first"
    aggregated = df.groupBy(*keys).agg(*exprs(first_row, *aggregates))
    return aggregated.selectExpr("first.*", "* EXCEPT (first)")


def deduplicate_deals(records: DataFrame) -> DataFrame:
    """Add ``key_hash`` and keep the first record per neighborhood and key, in collection order.

    A deal listed in two neighborhoods is kept in both.
    """
    return first_per_key(with_key_hash(records), DEAL_KEY, COLLECTION_ORDER)


def deduplicate_by_fields(
    records: DataFrame, order_by: Sequence[str] = COLLECTION_ORDER
) -> DataFrame:
    """Keep the first record per neighborhood and exact address, date, price and parcel.

    This is stricter than matching on the record key: nulls differ from empty strings, and dashes
    within values cannot be confused with the key delimiter.
    """
    return first_per_key(records, (*KEY_FIELDS, "neighborhood"), order_by)


def filter_unseen_deals(records: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Return deduplicated deals whose neighborhood and ``key_hash`` are not in ``seen_keys``."""
    return deduplicate_deals(records).join(
        seen_keys.select(*DEAL_KEY).distinct(), list(DEAL_KEY), "left_anti"
    )
