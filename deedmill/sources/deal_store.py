"""The persistent deal store: originally inserted rows plus a log of later corrections."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import exprs, struct
from deedmill.joins import lookup_join
from deedmill.schema import DEAL_KEY, FIELDS_DDL, FIELDS, NON_KEY_FIELDS
from deedmill.sources.partitioned import BUCKETS, PartitionedTable

_DEAL_KEY_DDL = "neighborhood string, key_hash string"
_CORRECTED_FIELDS_DDL = ", ".join(f"{field} string" for field in NON_KEY_FIELDS)


class DealStore:
    """A merge-on-read store of two append-only tables, so updates write only the changed rows."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.rows = PartitionedTable(
            spark, f"{location}/rows", f"{_DEAL_KEY_DDL}, {FIELDS_DDL}"
        )
        self._corrections = PartitionedTable(
            spark,
            f"{location}/corrections",
            f"{_DEAL_KEY_DDL}, {_CORRECTED_FIELDS_DDL}, revision bigint",
        )

    def read(self, buckets: Iterable[int] = BUCKETS) -> DataFrame:
        """Read the given partitions, applying the latest non-null correction to each field."""
        rows = self.rows.read(buckets)
        corrections = self._corrections.read(buckets)
        if not corrections.inputFiles():
            return rows
        latest_value_exprs = (
            f"max_by({field}, revision) FILTER (WHERE {field} IS NOT NULL) AS {field}"
            for field in NON_KEY_FIELDS
        )
        latest_corrections = corrections.groupBy(*DEAL_KEY).agg(
            *exprs(f"{struct(*latest_value_exprs)} AS fix")
        )
        field_exprs = (
            (
                f"coalesce(fix.{field}, {field}) AS {field}"
                if field in NON_KEY_FIELDS
                else field
            )
            for field in FIELDS
        )
        return lookup_join(rows, latest_corrections, DEAL_KEY, "left").selectExpr(
            "neighborhood", "key_hash", *field_exprs
        )

    def correct(self, updates: DataFrame, buckets: Iterable[int]) -> None:
        """Append ``updates`` as a new revision whose non-null values apply to all rows of each deal.

        All updated deals must belong to ``buckets``.
        """
        last_revision = (
            self._corrections.read(buckets).selectExpr("max(revision)").first()[0] or 0
        )
        self._corrections.append(
            updates.selectExpr(
                "neighborhood",
                "key_hash",
                *NON_KEY_FIELDS,
                f"{last_revision + 1}L AS revision",
            )
        )
