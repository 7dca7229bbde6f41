"""Streaming jobs over captured pages: deal collection and capture health metrics."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from deedmill.functions.markup import ROWS_TYPE, read_pages
from deedmill.functions.sql import exprs, struct
from deedmill.operators.cities import with_city
from deedmill.operators.dedup import first_per_key, with_key_hash
from deedmill.operators.pages import explode_rows
from deedmill.operators.rows import HistoryEnd, unnest_deals, with_outcome
from deedmill.schema import (
    COLLECTION_ORDER,
    DEAL_KEY,
    MAX_PAGES,
    PAGE_KEY,
    PAGE_DDL,
    RECORD_DDL,
    VISIT_KEY,
)
from deedmill.session import SMALL_BATCH_SETTINGS
from deedmill.sources.inputs import read_table
from deedmill.sources.partitioned import PartitionedTable, get_buckets
from deedmill.sources.table import Table
from deedmill.streaming.batches import (
    Batch,
    aggregate_batch_keys,
    run_batches,
    with_running_counts,
)
from deedmill.streaming.landing import resolve_stream_dirs, open_stream
from deedmill.workspace import materialize

# Stateful function output is batched by row count only, and each row here holds an entire page.
_PAGE_BATCH_SETTINGS = SMALL_BATCH_SETTINGS | {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500"
}
_MAX_TRACKED_PAGES = 10_000

_HEALTH_COUNTS = {
    "pages": "true",
    "visits_started": "page_num = 1",
    "failed": "is_failure",
    "over_cap": f"page_num > {MAX_PAGES}",
}
_HOUR_KEY = ("city", "hour_start")
_HEALTH_SCHEMA = "city string, hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in _HEALTH_COUNTS
)


def run_pages_stream(
    captures: DataFrame, store_dir: str, progress_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Extract deduplicated deals from pages as they arrive, and return the stored deals.

    Each page is buffered in its visit's state until all preceding pages have arrived. The store
    keeps each deal's first record in collection order, so a late page supersedes records that
    follow it in that order, and the result matches the batch job regardless of arrival order.
    """
    store = _open_page_store(captures.sparkSession, store_dir)
    accepted_pages = (
        captures.where(f"page_num BETWEEN 1 AND {max_pages}")
        .selectExpr(
            *PAGE_KEY,
            "next_enabled IS TRUE AS has_next",
            "if(loaded, html, NULL) AS html",
        )
        .mapInPandas(_read_distinct_pages, f"{PAGE_DDL}, has_next boolean, rows string")
        .groupBy(*VISIT_KEY)
        .applyInPandasWithState(
            _release_pages,
            f"{PAGE_DDL}, rows string",
            "expected_page int, waiting string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .where("rows IS NOT NULL")
        .selectExpr(*PAGE_KEY, f"from_json(rows, '{ROWS_TYPE}') AS rows")
    )
    page_rows = with_outcome(explode_rows(accepted_pages), max_pages)
    records = with_key_hash(unnest_deals(page_rows, HistoryEnd.EMPTY_DATE))
    run_batches(
        records,
        progress_dir,
        lambda batch: _append_earliest_records(store, batch.rows),
        defaults=_PAGE_BATCH_SETTINGS,
    )
    return read_collected(captures.sparkSession, store_dir)


def read_collected(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the deals stored by ``run_pages_stream``, excluding records superseded by late pages."""
    return first_per_key(
        _open_page_store(spark, store_dir).read(), DEAL_KEY, COLLECTION_ORDER
    )


def _open_page_store(spark: SparkSession, store_dir: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{store_dir}/deals", f"{RECORD_DDL}, key_hash string"
    )


def _append_earliest_records(store: PartitionedTable, records: DataFrame) -> None:
    """Append each deal's earliest record, unless the same or an earlier one is already stored.

    Only the partitions for the batch's neighborhoods are read, and no existing data is rewritten.
    """
    earliest = materialize(first_per_key(records, DEAL_KEY, COLLECTION_ORDER))
    deal_key = struct(*DEAL_KEY)
    sort_key = struct(*COLLECTION_ORDER)
    existing = store.read(get_buckets(earliest)).selectExpr(
        f"{deal_key} AS held", f"{sort_key} AS held_at"
    )
    store.append(
        earliest.join(
            existing, exprs(f"held = {deal_key}", f"held_at <= {sort_key}"), "left_anti"
        )
    )


def _read_distinct_pages(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse page HTML into JSON rows, deduplicating recently seen pages before the shuffle."""
    seen_keys = set()
    for chunk in chunks:
        if len(seen_keys) > _MAX_TRACKED_PAGES:
            seen_keys.clear()
        keys = list(zip(*(chunk[name] for name in PAGE_KEY)))
        pages = chunk.loc[[key not in seen_keys for key in keys]].drop_duplicates(
            list(PAGE_KEY)
        )
        seen_keys.update(keys)
        if rows_json := [
            json.dumps(table, ensure_ascii=False) for table in read_pages(pages["html"])
        ]:
            yield pages.drop(columns="html").assign(rows=rows_json)


def _release_pages(
    visit: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the visit's pages, with ``rows`` set for newly accepted pages and null for the rest.

    A worker holds all updated states until its output batch is full, so buffered pages must count
    towards that batch too. A finished visit has no expected page and an empty buffer.
    """
    expected_page, buffered_json = state.get if state.exists else (1, "[]")
    buffered_pages = {page_num: page for page_num, page in json.loads(buffered_json)}
    for chunk in chunks:
        buffered_pages.update(
            zip(chunk["page_num"], zip(chunk["has_next"], chunk["rows"]))
        )

    accepted_pages = {}
    while expected_page in buffered_pages:
        has_next, rows_json = buffered_pages[expected_page]
        has_table = rows_json != "null"
        if has_table:
            accepted_pages[expected_page] = rows_json
        expected_page = expected_page + 1 if has_table and has_next else None

    pending_pages = [
        item
        for item in buffered_pages.items()
        if expected_page and item[0] > expected_page
    ]
    state.update((expected_page, json.dumps(pending_pages, ensure_ascii=False)))
    pages = [
        (*visit, page_num, accepted_pages.get(page_num)) for page_num in buffered_pages
    ]
    yield pd.DataFrame(pages, columns=[*PAGE_KEY, "rows"])


def stream_collect_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Stream pages into a store of unique deals, handling late, duplicate and out-of-order pages."""
    store_dir, progress_dir = resolve_stream_dirs(
        spark, "store", store_dir, progress_dir
    )
    captures = open_stream(spark, data_dir, "page_captures", progress_dir)
    return run_pages_stream(captures, store_dir, progress_dir, max_pages)


def run_capture_health_stream(
    captures: DataFrame, neighborhoods: DataFrame, table_dir: str, progress_dir: str
) -> DataFrame:
    """Count pages, started visits and load failures per city and hour, and return the table.

    Each capture is counted once, in its event-time hour, even if it is late or duplicated.
    """
    table = Table(captures.sparkSession, table_dir, _HEALTH_SCHEMA)
    # Build from the date and hour because date_trunc would convert through the session time zone.
    hour_expr = "timestampadd(HOUR, hour(captured_at), CAST(date(captured_at) AS timestamp_ntz))"
    events = captures.selectExpr(
        *PAGE_KEY,
        f"{hour_expr} AS hour_start",
        "(loaded AND octet_length(html) > 0) IS NOT TRUE AS is_failure",
    )

    def count_new_captures(batch: Batch) -> None:
        new_captures = aggregate_batch_keys(batch.rows, events.columns).where("is_new")
        count_exprs = (
            f"bigint({condition}) AS {name}"
            for name, condition in _HEALTH_COUNTS.items()
        )
        increments = with_city(new_captures, neighborhoods).selectExpr(
            *_HOUR_KEY, *count_exprs
        )
        batch.merge_into(table, increments, _sum_hourly_counts)

    run_batches(
        with_running_counts(events, events.columns), progress_dir, count_new_captures
    )
    return _sum_hourly_counts(table.read()).selectExpr(
        "*", "failed / pages AS failure_rate"
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (f"sum({name}) AS {name}" for name in _HEALTH_COUNTS)
    return counts.groupBy(*_HOUR_KEY).agg(*exprs(*sum_exprs))


def stream_capture_health(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    progress_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Monitor collection by counting pages, visits and load failures per city and hour.

    Cities are read from ``data_dir``, as are captures unless ``landing_dir`` is given.
    """
    table_dir, progress_dir = resolve_stream_dirs(
        spark, "health", table_dir, progress_dir
    )
    captures = open_stream(
        spark, landing_dir or data_dir, "page_captures", progress_dir
    )
    neighborhoods = read_table(spark, data_dir, "neighborhoods")
    return run_capture_health_stream(captures, neighborhoods, table_dir, progress_dir)
