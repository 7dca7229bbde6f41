"""Run streams in micro-batches, with exactly-once writes to the output tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs
from deedmill.session import session_defaults
from deedmill.sources.table import Table

# Seen keys are never evicted, so store state on executor disks rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of batches between compactions of a merge-on-read table.
MAX_APPENDS = 32

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``stream_id`` is stored in the streaming checkpoint and is unique to it."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def tag(self) -> str:
        """The commit tag for this batch's writes, stable across retries."""
        return f"{self.stream_id}-{self.number}"

    def append_to(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` idempotently, skipping the write if this batch was already committed.

        Only the streaming state tracks what the table contains, so a table written with a
        different streaming checkpoint is rejected.
        """
        last_commit = table.last_commit
        if last_commit and not last_commit.tag.startswith(self.stream_id):
            raise ValueError(
                "the table was written with other progress, and would get repeats"
            )
        if last_commit and int(last_commit.tag.rpartition("-")[2]) >= self.number:
            # The batch must still be evaluated to update the streaming state.
            rows.write.format("noop").mode("append").save()
        else:
            table.append(rows, self.tag)

    def merge_into(
        self, table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert into a merge-on-read table, whose readers apply ``merge_fn`` for one row per key.

        Each batch appends only its own rows. The table is compacted every ``MAX_APPENDS`` batches.
        """
        self.append_to(table, merge_fn(rows))
        if self.number and self.number % MAX_APPENDS == 0:
            table.replace(merge_fn(table.read()), self.tag)


def run_batches(
    stream_df: DataFrame,
    progress_dir: str,
    batch_handler: Callable[[Batch], None],
    one_batch: bool = False,
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Process all available micro-batches with ``batch_handler``, then return.

    With ``one_batch``, the query stops after exactly one batch; a very long trigger interval keeps
    a second from starting. ``defaults`` are Spark settings applied to this query unless already
    set on the session.
    """
    spark = stream_df.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(Batch(rows, batch_id, stream_id))

    trigger = {"processingTime": "36500 days"} if one_batch else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", progress_dir
    )
    # A query copies the session config on start, so the caller's settings can then be restored.
    with session_defaults(spark, {**_STATE_DEFAULTS, **(defaults or {})}):
        query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if one_batch and query.lastProgress and not query.status["isTriggerActive"]:
                break
    finally:
        query.stop()


def with_running_counts(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with one row per batch and key containing that key's ``running_count``.

    Use with ``aggregate_batch_keys``. Unlike ``dropDuplicates``, this aggregates before the shuffle
    and lets the batch handler choose which row to keep for a new key. State is one count per key.
    """
    counts_df = stream_df.groupBy(*keys).agg(*exprs("count(*) AS running_count"))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def aggregate_batch_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute ``received``, ``is_new`` and ``aggregates`` for each key in a micro-batch.

    ``rows`` must come from ``with_running_counts``. A key is new if all of its rows so far are in
    this batch. The aggregates also include the key's count row, whose other columns are null.
    """
    received_expr = "count_if(running_count IS NULL)"
    return rows.groupBy(*keys).agg(
        *exprs(
            f"{received_expr} AS received",
            f"{received_expr} = max(running_count) AS is_new",
            *aggregates,
        )
    )
