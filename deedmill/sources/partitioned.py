"""Parquet tables hash-partitioned by neighborhood, so updates touch only affected partitions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deedmill.sources.storage import open_folder
from deedmill.sources.table import empty_dataframe

# Neighborhood hash buckets, one per partition. Changing them requires rewriting existing tables.
BUCKETS = range(64)

_BUCKET_EXPR = f"pmod(hash(neighborhood), {len(BUCKETS)}) AS bucket"


def get_buckets(df: DataFrame) -> set[int]:
    """Return the bucket IDs of the neighborhoods in ``df``."""
    return {row.bucket for row in df.selectExpr(_BUCKET_EXPR).distinct().collect()}


class PartitionedTable:
    """An append-only table partitioned into ``bucket=N`` directories.

    Appends are not atomic, so an interrupted one may leave partial output. Writers should append
    only missing rows so that a retry completes the write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = schema
        self._folder = open_folder(spark, location)

    @property
    def is_set_up(self) -> bool:
        """Whether the initial write has completed."""
        return self._folder.holds("_SUCCESS")

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written yet, even by an interrupted attempt."""
        return not (self.is_set_up or self._paths(BUCKETS))

    def set_up(self, df: DataFrame) -> None:
        """Write the initial rows, or only the missing ones after an interrupted attempt."""
        self.append(df if self.is_new else df.exceptAll(self.read()))

    def read(self, buckets: Iterable[int] = BUCKETS) -> DataFrame:
        """Read the current rows of the given partitions without listing any others."""
        if paths := self._paths(buckets):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_dataframe(self._spark, self._schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, rebalancing to limit small files and split skewed partitions."""
        (
            df.selectExpr("*", _BUCKET_EXPR)
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
            # With committer v1, the next job would publish a killed job's completed task output.
            .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(self._location, mode="append")
        )

    def _paths(self, buckets: Iterable[int]) -> list[str]:
        partition_names = (f"bucket={bucket}" for bucket in sorted(buckets))
        return [
            f"{self._location}/{name}"
            for name in partition_names
            if self._folder.holds(name)
        ]
