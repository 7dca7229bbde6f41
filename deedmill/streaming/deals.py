"""Streaming jobs that deduplicate deals against previously seen keys."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import exprs, struct
from deedmill.operators.dedup import filter_unseen_deals, with_key_hash
from deedmill.operators.rows import HistoryEnd, unnest_deals, with_outcome
from deedmill.schema import DEAL_KEY, FIELDS, POSITION_KEY, RECORD_DDL
from deedmill.sources.checkpoints import restore, extract_seen_keys
from deedmill.sources.partitioned import BUCKETS, PartitionedTable, get_buckets
from deedmill.sources.table import Table
from deedmill.streaming.batches import (
    Batch,
    aggregate_batch_keys,
    run_batches,
    with_running_counts,
)
from deedmill.streaming.landing import resolve_stream_dirs, open_stream

_DEAL_SCHEMA = f"{RECORD_DDL}, key_hash string"
_KEY_SCHEMA = "key_hash string, neighborhood string"
_METRICS_SCHEMA = (
    "batch_id bigint, neighborhood string, received bigint, added bigint, duplicates bigint,"
    " first_captured_at timestamp_ntz, last_captured_at timestamp_ntz"
)
_TIME_RANGE_AGGREGATES = (
    "min(first_captured_at) AS first_captured_at",
    "max(last_captured_at) AS last_captured_at",
)


def run_new_deals_stream(
    records_df: DataFrame, feed_dir: str, progress_dir: str
) -> DataFrame:
    """Append each deal to the feed once, in the batch where it first appears, and return the feed.

    Seen keys are stored in the streaming checkpoint, so a feed must keep the same ``progress_dir``.
    """
    feed_table = Table(
        records_df.sparkSession, feed_dir, f"{_DEAL_SCHEMA}, batch_id bigint"
    )

    def append_new_deals(batch: Batch) -> None:
        new_deals_df = aggregate_batch_keys(
            batch.rows, DEAL_KEY, "min(record) AS first"
        ).filter("is_new")
        batch.append_to(
            feed_table,
            new_deals_df.selectExpr(
                "first.*", "key_hash", f"{batch.number}L AS batch_id"
            ),
        )

    keyed_df = with_key_hash(records_df).selectExpr(
        *DEAL_KEY, f"{struct(*POSITION_KEY, *FIELDS)} AS record"
    )
    run_batches(with_running_counts(keyed_df, DEAL_KEY), progress_dir, append_new_deals)
    return feed_table.read()


def stream_new_deals(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Publish a deduplicated feed of incoming deals, emitting each when it is first seen."""
    feed_dir, progress_dir = resolve_stream_dirs(spark, "feed", feed_dir, progress_dir)
    records_df = open_stream(spark, data_dir, "deal_records", progress_dir)
    return run_new_deals_stream(records_df, feed_dir, progress_dir)


def run_metrics_stream(
    records_df: DataFrame, log_dir: str, progress_dir: str
) -> DataFrame:
    """Log received, new and duplicate counts per batch and neighborhood, and return the totals."""
    metrics_table = Table(records_df.sparkSession, log_dir, _METRICS_SCHEMA)

    def append_metrics(batch: Batch) -> None:
        deals_df = aggregate_batch_keys(batch.rows, DEAL_KEY, *_TIME_RANGE_AGGREGATES)
        metrics_df = deals_df.groupBy("neighborhood").agg(
            *exprs(
                "sum(received) AS received",
                "count_if(is_new) AS added",
                "sum(received) - count_if(is_new) AS duplicates",
                *_TIME_RANGE_AGGREGATES,
            )
        )
        batch.append_to(
            metrics_table, metrics_df.selectExpr(f"{batch.number}L AS batch_id", "*")
        )

    keyed_df = with_key_hash(records_df).selectExpr(
        *DEAL_KEY, "captured_at AS first_captured_at", "captured_at AS last_captured_at"
    )
    run_batches(with_running_counts(keyed_df, DEAL_KEY), progress_dir, append_metrics)
    sum_exprs = (
        f"sum({column}) AS {column}" for column in ("received", "added", "duplicates")
    )
    return (
        metrics_table.read()
        .groupBy("neighborhood")
        .agg(*exprs(*sum_exprs, *_TIME_RANGE_AGGREGATES))
    )


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Count received, new and duplicate records per neighborhood as they arrive."""
    log_dir, progress_dir = resolve_stream_dirs(spark, "metrics", log_dir, progress_dir)
    records_df = open_stream(spark, data_dir, "deal_records", progress_dir)
    return run_metrics_stream(records_df, log_dir, progress_dir)


class ResumableStore:
    """A deal table that is initialized from collection checkpoints and ingests rows idempotently.

    Known keys are the restored keys plus those of the stored deals. They are read from the tables
    rather than from streaming state, so they stay consistent with the deals and survive the loss
    of the streaming checkpoint.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.restored_keys = PartitionedTable(
            spark, f"{store_dir}/restored_keys", _KEY_SCHEMA
        )
        self.deals = PartitionedTable(spark, f"{store_dir}/deals", _DEAL_SCHEMA)

    def start_from(self, checkpoints_df: DataFrame) -> None:
        """Load seen keys from parsed checkpoints, unless the store is already initialized."""
        if not self.restored_keys.is_set_up:
            self.restored_keys.set_up(
                extract_seen_keys(checkpoints_df).select(*DEAL_KEY)
            )

    def follow(
        self, listing_rows_df: DataFrame, progress_dir: str, one_batch: bool = False
    ) -> None:
        """Append unseen deals from a stream of listing rows."""
        run_batches(listing_rows_df, progress_dir, self._append_unseen, one_batch)

    def keys(self) -> DataFrame:
        """Return each known key with its ``origin`` and its count of ``appended`` deals."""
        return (
            self._known_keys()
            .groupBy("neighborhood", "key_hash")
            .agg(
                *exprs(
                    "if(bool_or(is_restored), 'checkpoint', 'stream') AS origin",
                    "count_if(NOT is_restored) AS appended",
                )
            )
        )

    def _known_keys(self, buckets: Iterable[int] = BUCKETS) -> DataFrame:
        restored_df = self.restored_keys.read(buckets).selectExpr(
            *DEAL_KEY, "true AS is_restored"
        )
        return restored_df.union(
            self.deals.read(buckets).selectExpr(*DEAL_KEY, "false")
        )

    def _append_unseen(self, batch: Batch) -> None:
        """Append a batch's unseen deals, reading and writing only its neighborhoods' partitions."""
        records_df = unnest_deals(with_outcome(batch.rows), HistoryEnd.EMPTY_DATE)
        self.deals.append(
            filter_unseen_deals(records_df, self._known_keys(get_buckets(batch.rows)))
        )


def stream_resume_and_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a recovery test to show that stopping, restarting and replaying add no duplicates.

    A ``ResumableStore`` is initialized from the collection checkpoints and consumes the logged
    rows. The stream is stopped after its first batch and resumed from its streaming checkpoint.
    Once it finishes, all rows are replayed with a new checkpoint. Returns the store's keys.
    """
    store_dir, progress_dir = resolve_stream_dirs(spark, "drill", store_dir, None)
    store = ResumableStore(spark, store_dir)
    store.start_from(restore(spark, data_dir))
    listing_rows_df = open_stream(spark, data_dir, "listing_rows", progress_dir)
    store.follow(listing_rows_df, progress_dir, one_batch=True)
    store.follow(listing_rows_df, progress_dir)
    store.follow(listing_rows_df, f"{store_dir}/replays/{uuid.uuid4().hex}")
    return store.keys()
