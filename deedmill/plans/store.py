"""Jobs that maintain the persistent deal store and reconcile deals across sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import apply_to_columns, exprs, comma_separated
from deedmill.functions.text import empty_as_null
from deedmill.operators import quarantine
from deedmill.operators.dedup import first_per_key_with_aggregates, with_key_hash
from deedmill.operators.merge import get_deals_to_insert, get_latest_values, upsert
from deedmill.schema import COLLECTION_ORDER, DEAL_KEY, FIELDS
from deedmill.sources import checkpoints, exports
from deedmill.sources.deal_store import DealStore
from deedmill.sources.inputs import read_table
from deedmill.sources.partitioned import BUCKETS, get_buckets
from deedmill.sources.table import Table
from deedmill.workspace import materialize, run_concurrently, new_scratch_path


def _read_initial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a store's initial rows from ``stored_deals``, which is never modified."""
    stored_deals = with_key_hash(read_table(spark, data_dir, "stored_deals"))
    return stored_deals.select("neighborhood", "key_hash", *FIELDS)


def _open_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> DealStore:
    """Return a new or fully initialized store, completing any interrupted initial load."""
    store = DealStore(spark, store_dir or new_scratch_path(spark, "store"))
    if not (store.rows.is_new or store.rows.is_set_up):
        store.rows.set_up(_read_initial_rows(spark, data_dir))
    return store


def merge_new_deals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert collected deals that are not yet in the store, leaving existing rows unchanged.

    A new store is populated in a single write that includes ``stored_deals``; later runs append
    only new rows. Returns the store's resulting rows, each with this run's ``action``: ``kept`` or
    ``inserted``.
    """
    store = _open_store(spark, data_dir, store_dir)
    records = read_table(spark, data_dir, "deal_records")
    if store.rows.is_new:
        existing = _read_initial_rows(spark, data_dir)
        inserted = materialize(get_deals_to_insert(existing, records))
        store.rows.append(existing.union(inserted))
    else:
        existing = store.read()
        inserted = materialize(
            get_deals_to_insert(store.rows.read(get_buckets(records)), records)
        )
        store.rows.append(inserted)
    return existing.selectExpr("*", "'kept' AS action").union(
        inserted.selectExpr("*", "'inserted'")
    )


def upsert_corrected_deals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new deals into the store and update existing ones with later corrections and details.

    Blanks never overwrite existing values. Only the partitions of the collected neighborhoods are
    joined, and only new and changed deals are written. Returns the store's resulting rows, each
    with this run's ``action``: ``unchanged``, ``updated`` or ``inserted``.
    """
    store = _open_store(spark, data_dir, store_dir)

    def initialize_if_new() -> None:
        if store.rows.is_new:
            store.rows.set_up(_read_initial_rows(spark, data_dir))

    latest_values = get_latest_values(read_table(spark, data_dir, "deal_records"))
    source_rows, _ = run_concurrently(
        spark, lambda: materialize(latest_values), initialize_if_new
    )
    buckets = get_buckets(source_rows)
    merged = materialize(upsert(store.read(buckets), source_rows))
    updated_keys = merged.filter("action = 'updated'").select(*DEAL_KEY).distinct()
    corrections = source_rows.join(updated_keys, list(DEAL_KEY))
    run_concurrently(
        spark,
        lambda: store.rows.append(merged.filter("action = 'inserted'").drop("action")),
        lambda: store.correct(corrections.select(*DEAL_KEY, "source.*"), buckets),
    )
    return merged.union(
        store.read(set(BUCKETS) - buckets).selectExpr("*", "'unchanged'")
    )


def reconcile_csvs_with_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's exported deals with those of its latest checkpoint, by key.

    They differ if a run was interrupted between saving the checkpoint and writing the export.
    """
    checkpoint_records = checkpoints.extract_records(
        checkpoints.read_latest(spark, data_dir)
    )
    csv_files = exports.parse(exports.read_exports(spark, data_dir))
    exported_deals = exports.extract_deals(csv_files, "neighborhood")
    status_expr = """CASE
        WHEN in_both + csv_only = 0 THEN 'no_csv'
        WHEN in_both + checkpoint_only = 0 THEN 'no_checkpoint'
        WHEN csv_only + checkpoint_only = 0 THEN 'equal'
        WHEN csv_only = 0 THEN 'csv_behind'
        WHEN checkpoint_only = 0 THEN 'checkpoint_behind'
        ELSE 'diverged'
    END"""
    return (
        with_key_hash(exported_deals)
        .selectExpr(*DEAL_KEY, "true AS is_csv")
        .union(with_key_hash(checkpoint_records).selectExpr(*DEAL_KEY, "false"))
        .groupBy(*DEAL_KEY)
        .agg(
            *exprs("bool_or(is_csv) AS in_csv", "bool_or(NOT is_csv) AS in_checkpoint")
        )
        .groupBy("neighborhood")
        .agg(
            *exprs(
                "count_if(in_csv AND in_checkpoint) AS in_both",
                "count_if(NOT in_checkpoint) AS csv_only",
                "count_if(NOT in_csv) AS checkpoint_only",
            )
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def consolidate_deal_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge checkpoints, exports and collected records into one deal table with a flag per source.

    All of a deal's fields come from one record: the first in the checkpoint, falling back to the
    first in the exports, then the first in collection order. Overwrites the ``deals`` and
    ``quarantine`` tables in ``output_dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "consolidated")
    restored_checkpoints, csv_files = run_concurrently(
        spark,
        lambda: checkpoints.restore(spark, data_dir),
        lambda: materialize(exports.parse(exports.read_exports(spark, data_dir))),
    )
    exported_deals = exports.extract_deals(
        csv_files, "neighborhood", "file_path", "block"
    )
    sources = {
        "in_checkpoint": (
            checkpoints.extract_records(restored_checkpoints, "block"),
            "''",
            "block, record_num",
        ),
        "in_csv": (exported_deals, "file_path", "block, record_num"),
        "in_records": (
            read_table(spark, data_dir, "deal_records"),
            "''",
            comma_separated(COLLECTION_ORDER),
        ),
    }
    prioritized_sources = (
        with_key_hash(records).selectExpr(
            *DEAL_KEY,
            *FIELDS,
            f"{priority} AS source",
            f"{file_expr} AS file",
            f"array({sort_columns}) AS place",
        )
        for priority, (records, file_expr, sort_columns) in enumerate(sources.values())
    )
    deals = first_per_key_with_aggregates(
        reduce(DataFrame.union, prioritized_sources),
        DEAL_KEY,
        ("source", "file", "place"),
        *(
            f"bool_or(source = {priority}) AS {flag}"
            for priority, flag in enumerate(sources)
        ),
    ).selectExpr(
        "neighborhood", "key_hash", *apply_to_columns(empty_as_null, FIELDS), *sources
    )
    unreadable = quarantine.unreadable_checkpoints(restored_checkpoints)
    quarantined = unreadable.union(quarantine.rejected_records(csv_files))
    written_deals, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/deals").replace(deals),
        lambda: Table(spark, f"{output_dir}/quarantine").replace(quarantined),
    )
    return written_deals
