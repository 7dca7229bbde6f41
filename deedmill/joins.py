"""Joins that handle data skew by broadcasting or by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.functions.sql import exprs, struct
from deedmill.workspace import materialize, stage, get_task_count

ROWS_PER_SALT = 1_000

# More salts per shuffle partition would not distribute a key any more evenly.
_SALTS_PER_PARTITION = 4

# Cap the number of salted keys to bound the broadcast size. Any remaining key accounts for less
# than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

_BY_PARTITION = "spark_partition_id()"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame (the actual size for file sources)."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, using an inner, left, semi or anti join.

    The lookup table is broadcast only if it fits within ``spark.sql.autoBroadcastJoinThreshold``.
    The optimizer overestimates derived tables, so one that appears too large is staged to get its
    actual size. If it is still too large, a shuffle join is used with the hot keys of ``rows``
    salted. Lower ``rows_per_salt`` for very wide rows.
    """
    if not _fits_broadcast(lookup_df):
        lookup_df = stage(lookup_df)
        if not _fits_broadcast(lookup_df):
            rows, lookup_df = salt_hot_keys(rows, lookup_df, keys, rows_per_salt)
            return rows.join(lookup_df.drop("is_hot"), [*keys, "salt"], how).drop(
                "salt"
            )
    return rows.join(F.broadcast(lookup_df), list(keys), how)


def salt_hot_keys(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    spread_by: str = _BY_PARTITION,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both DataFrames, to use with ``keys`` in a join or grouping.

    When a key has more than ``rows_per_salt`` rows, they are distributed across several salts, and
    the matching rows of ``other_df`` are replicated per salt and flagged ``is_hot``. By default the
    salt is derived from the partition id, which distributes even exact duplicates and is stable
    across task retries.
    """
    hot_keys = HotKeys(rows, keys, rows_per_salt)
    return hot_keys.deal(rows, spread_by), hot_keys.copy(other_df)


class HotKeys:
    """The skewed keys of ``rows`` and their salt counts, reusable across multiple joins."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> None:
        max_salts = _SALTS_PER_PARTITION * get_task_count(rows.sparkSession)
        hot_keys_df = (
            rows.groupBy(*keys)
            .agg(
                *exprs(f"least(ceil(count(*) / {rows_per_salt}), {max_salts}) AS salts")
            )
            .filter("salts > 1")
            .selectExpr(f"{struct(*keys)} AS hot_key", "salts")
            .orderBy(F.desc("salts"), "hot_key")
            .limit(MAX_HOT_KEYS)
        )
        # Truncate the lineage, or every use would add more copies of ``rows`` to the query plan.
        self._salts = F.broadcast(materialize(hot_keys_df))
        # Compare as structs for null-safe equality, since a null key can also be hot.
        self._is_match = F.expr(f"{struct(*keys)} = hot_key")

    def deal(self, rows: DataFrame, spread_by: str = _BY_PARTITION) -> DataFrame:
        """Assign each row one of its key's salts."""
        salt_expr = f"coalesce(pmod({spread_by}, salts), 0) AS salt"
        return rows.join(self._salts, self._is_match, "left").selectExpr(
            *rows.columns, salt_expr
        )

    def copy(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once for each of its key's salts."""
        return other_df.join(self._salts, self._is_match, "left").selectExpr(
            *other_df.columns,
            "salts IS NOT NULL AS is_hot",
            "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt",
        )
