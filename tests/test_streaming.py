"""Streaming jobs match the batch result regardless of input arrival order or restarts."""

import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from deedmill.jobs import JOBS
from deedmill.schema import DEAL_KEY, FIELDS, POSITION_KEY
from deedmill.sources.partitioned import PartitionedTable
from deedmill.sources.table import Table
from deedmill.statements import load_statement
from deedmill.streaming import batches
from deedmill.streaming.deals import (
    ResumableStore,
    stream_new_deals,
    stream_resume_and_replay,
    stream_run_metrics,
)
from deedmill.streaming.exports import stream_combine_csvs
from deedmill.streaming.landing import read_landing
from deedmill.streaming.pages import (
    run_pages_stream,
    stream_capture_health,
    stream_collect_pages,
)
from tests.support import brute_force
from tests.support.builders import (
    NOON,
    capture,
    checkpoint_file,
    checkpoint_json,
    csv_file,
    deal,
    deals_csv,
    listing_row,
    neighborhood,
    record,
    records,
    write_rows,
    write_tables,
)
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_values


@pytest.fixture
def deliver(tmp_path):
    """Write rows to a new landing file whose mtime is a month before the previous file's."""
    file_counter = count()

    def add_file(table, rows):
        file_index = next(file_counter)
        path = tmp_path / "landing" / f"{file_index}.parquet"
        write_rows(path, table, rows)
        mtime = (NOON - timedelta(30 * file_index)).timestamp()
        os.utime(path, (mtime, mtime))
        return str(path.parent)

    return add_file


@pytest.fixture
def crash(monkeypatch):
    """Run a streaming job that fails after its first write, before Spark commits the batch."""

    def inject_failure(append):
        def append_and_fail(*args):
            append(*args)
            raise InterruptedError

        return append_and_fail

    def run(job, *job_args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            for table_cls in (Table, PartitionedTable):
                patch.setattr(table_cls, "append", inject_failure(table_cls.append))
            job(*job_args)

    return run


def finished_batches(progress_dir):
    return len(list(progress_dir.glob("commits/[0-9]*")))


# Maps each streaming job to its source table and a row builder for deal n in its own neighborhood.
GROWING_TABLES = {
    "stream_new_deals": (
        "deal_records",
        lambda n: record(deal(n), neighborhood=f"N{n}"),
    ),
    "stream_run_metrics": (
        "deal_records",
        lambda n: record(deal(n), neighborhood=f"N{n}"),
    ),
    "stream_resume_and_replay": (
        "listing_rows",
        lambda n: listing_row(deal(n), neighborhood=f"N{n}"),
    ),
    "stream_combine_csvs": (
        "csv_files",
        lambda n: csv_file(deals_csv([deal(n)]), f"City/N{n}.csv"),
    ),
    "stream_collect_pages": (
        "page_captures",
        lambda n: capture([deal(n)], neighborhood=f"N{n}"),
    ),
    "stream_capture_health": (
        "page_captures",
        lambda n: capture(
            [deal(n)], neighborhood=f"N{n}", captured_at=NOON - timedelta(n)
        ),
    ),
}


@pytest.mark.parametrize("files", [1, 2, 3])
@pytest.mark.parametrize("name", GROWING_TABLES)
def test_reads_source_file_added_after_first_run(
    spark, tmp_path, configure, name, files
):
    configure("spark.sql.shuffle.partitions", "1")
    (table, build_row), data_dir = GROWING_TABLES[name], write_tables(tmp_path / "data")
    table_path = tmp_path / "data" / f"{table}.parquet"
    table_path.unlink()
    for file_index in range(files):
        write_rows(table_path / f"{file_index}.parquet", table, [build_row(file_index)])
    JOBS[name](spark, data_dir, str(tmp_path / "out"))
    write_rows(table_path / "late.parquet", table, [build_row(files)])
    assert JOBS[name](spark, data_dir, str(tmp_path / "out")).count() == files + 1


def test_single_file_source_is_split_into_batches_and_can_grow_or_become_directory(
    spark, tmp_path
):
    def get_received_count():
        return (
            stream_run_metrics(spark, str(tmp_path), str(tmp_path / "log"))
            .first()
            .received
        )

    table_path = tmp_path / "deal_records.parquet"
    rows = records(map(deal, range(12)))
    write_rows(table_path, "deal_records", rows)
    assert (
        get_received_count() == 12
        and finished_batches(tmp_path / "log" / "progress") == 3
    )
    write_rows(table_path, "deal_records", [*rows, rows[0]])
    assert get_received_count() == 13
    table_path.unlink()
    write_rows(table_path / "old.parquet", "deal_records", [*rows, rows[0]])
    write_rows(table_path / "new.parquet", "deal_records", [record(deal(99), run_id=2)])
    assert get_received_count() == 14


@pytest.mark.parametrize("name", ["stream_collect_pages", "stream_resume_and_replay"])
def test_batch_accesses_only_its_neighborhood_partition(
    spark, tmp_path, deliver, watch, name
):
    def ingest(rows):
        stream_df = read_landing(spark, deliver(table, rows), table)
        if table == "page_captures":
            return run_pages_stream(
                stream_df, str(tmp_path / "store"), str(tmp_path / "progress")
            )
        return ResumableStore(spark, str(tmp_path / "store")).follow(
            stream_df, str(tmp_path / "progress")
        )

    table, build_row = GROWING_TABLES[name]
    ingest(map(build_row, range(10)))
    with watch(tmp_path / "store") as access_log:
        ingest([build_row(10) | {"neighborhood": "N3", "run_id": 2}])
    assert len(access_log.written) == 1
    assert next(filter(None, access_log.reads)) == access_log.written


def test_page_stream_keeps_first_record_per_deal(spark, data_dir, tmp_path):
    result_df = stream_collect_pages(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, brute_force.get_deduplicated_page_records(data_dir))
    assert finished_batches(tmp_path / "progress") >= 3


def test_buffered_pages_survive_restart_and_late_pages_upsert(
    spark, tmp_path, deliver, crash
):
    store_dir = str(tmp_path / "store")

    def collect_deals(landing_dir):
        deals_df = stream_collect_pages(spark, landing_dir, store_dir)
        return collect_sorted_values(deals_df, "parcel", "run_id", "page_num")

    early_pages = [
        capture([deal(2)], page_num=2, next_enabled=False),
        capture([deal(3)], page_num=3),
        capture([deal(2)], run_id=2),
    ]
    assert collect_deals(deliver("page_captures", early_pages)) == [("7-2-1", 2, 1)]

    crash(
        stream_collect_pages,
        spark,
        deliver("page_captures", [capture([deal(1)])] * 2),
        store_dir,
    )
    assert collect_deals(deliver("page_captures", early_pages)) == [
        ("7-1-1", 1, 1),
        ("7-2-1", 1, 2),
    ]
    assert (
        spark.read.parquet(f"{store_dir}/deals").count() == 3
    ), "the displaced record, and no repeat"


def test_feed_contains_one_source_record_per_deal(spark, data_dir):
    feed_df = stream_new_deals(spark, data_dir)
    source_df = run_sql(data_dir, load_statement("keyed_records"))
    assert sorted(collect_sorted_values(feed_df, *DEAL_KEY)) == sorted(
        set(collect_sorted_values(source_df, *DEAL_KEY))
    )
    columns = (*POSITION_KEY, *FIELDS, "key_hash")
    assert set(collect_sorted_values(feed_df, *columns)) <= set(
        collect_sorted_values(source_df, *columns)
    )
    assert len(set(collect_sorted_values(feed_df, "batch_id"))) >= 3


def test_published_deal_is_never_updated_or_duplicated(spark, tmp_path, deliver, crash):
    feed_dir = str(tmp_path / "feed")
    first_batch = [record(deal(1), run_id=10), record(deal(1), run_id=9)]
    crash(stream_new_deals, spark, deliver("deal_records", first_batch), feed_dir)
    second_batch = [
        record(deal(1), run_id=1),
        record(deal(1), run_id=1, neighborhood="B"),
    ]
    result_df = stream_new_deals(spark, deliver("deal_records", second_batch), feed_dir)
    assert collect_sorted_values(result_df, "neighborhood", "run_id", "batch_id") == [
        ("A", 9, 0),
        ("B", 1, 1),
    ]


def test_feed_rejects_mismatched_streaming_checkpoint(spark, tmp_path, deliver):
    landing_dir = deliver("deal_records", records([deal()]))
    feed_dir = str(tmp_path / "feed")
    stream_new_deals(spark, landing_dir, feed_dir)
    with pytest.raises(StreamingQueryException, match="other progress"):
        stream_new_deals(spark, landing_dir, feed_dir, str(tmp_path / "fresh"))
    assert Table(spark, feed_dir).read().count() == 1


def test_retried_batch_is_logged_once(spark, tmp_path, deliver, crash):
    log_dir = str(tmp_path / "log")
    crash(
        stream_run_metrics,
        spark,
        deliver("deal_records", records([deal(1)]) * 3),
        log_dir,
    )
    stream_run_metrics(
        spark, deliver("deal_records", records([deal(1), deal(2)])), log_dir
    )
    metrics = collect_sorted_values(
        Table(spark, log_dir).read(), "batch_id", "received", "added", "duplicates"
    )
    assert metrics == [(0, 3, 1, 2), (1, 2, 1, 1)]


def test_resume_and_replay_processes_all_rows_under_two_streaming_checkpoints(
    spark, tmp_path
):
    rows = [listing_row(deal(n % 4), row_idx=n) for n in range(1, 13)]
    checkpoint_files = [checkpoint_file(checkpoint_json([deal(0)]))]
    data_dir = write_tables(
        tmp_path, listing_rows=rows, checkpoint_files=checkpoint_files
    )
    keys_df = stream_resume_and_replay(spark, data_dir, str(tmp_path / "store"))
    assert collect_sorted_values(keys_df, "origin", "appended") == [
        ("checkpoint", 0),
        *[("stream", 1)] * 3,
    ]
    assert finished_batches(tmp_path / "store" / "progress") == 3

    rerun_df = stream_resume_and_replay(spark, data_dir, str(tmp_path / "store"))
    assert_same_rows(rerun_df, keys_df)
    assert list(map(finished_batches, (tmp_path / "store" / "replays").iterdir())) == [
        3,
        3,
    ]


def test_stream_can_stop_after_exactly_one_batch(spark, tmp_path, deliver):
    for deal_num in range(3):
        landing_dir = deliver("deal_records", records([deal(deal_num)]))
    stream_df = read_landing(spark, landing_dir, "deal_records", 1)
    processed = []
    for expected_ids in ([0], [0, 1], [0, 1, 2], [0, 1, 2]):
        batches.run_batches(
            stream_df, str(tmp_path / "progress"), processed.append, one_batch=True
        )
        assert [batch.number for batch in processed] == expected_ids


def test_completed_backfill_is_not_reprocessed(spark, tmp_path):
    data_dir = write_tables(tmp_path, deal_records=records([deal(1)]))
    for _ in range(2):
        totals_df = stream_run_metrics(spark, data_dir, str(tmp_path / "log"))
        assert collect_sorted_values(totals_df, "received", "added") == [(1, 1)]


def test_health_counts_survive_restart_and_include_late_captures(
    spark, tmp_path, deliver, crash, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_APPENDS", 1)
    data_dir = write_tables(tmp_path, neighborhoods=[neighborhood()])
    job_args = (spark, data_dir, str(tmp_path / "health"), None)
    crash(stream_capture_health, *job_args, deliver("page_captures", [capture()]))
    last_year = NOON - timedelta(365)
    captures = [
        capture(),
        capture(page_num=101, html=""),
        capture(run_id=0, captured_at=last_year),
    ]
    hourly_df = stream_capture_health(*job_args, deliver("page_captures", captures))
    assert sorted(map(tuple, hourly_df.collect())) == [
        ("City", last_year, 1, 1, 0, 0, 0.0),
        ("City", NOON, 2, 1, 1, 1, 0.5),
    ]


def test_restart_processes_each_file_exactly_once(spark, tmp_path, deliver, crash):
    output_dir = str(tmp_path / "combined")
    first_file = csv_file(deals_csv([deal(1) | {"extra": "x"}, deal(2)]), "City/A.csv")
    crash(stream_combine_csvs, spark, deliver("csv_files", [first_file]), output_dir)
    landing_dir = deliver(
        "csv_files", [first_file, csv_file(deals_csv([deal(3)]), "City/B.csv")]
    )
    result_df = stream_combine_csvs(spark, landing_dir, output_dir)
    assert collect_sorted_values(result_df, "neighborhood", "record_num", "parcel") == [
        ("A", 1, "7-2-1"),
        ("B", 1, "7-3-1"),
    ]
    quarantine_df = Table(spark, f"{output_dir}/quarantine").read()
    assert collect_sorted_values(quarantine_df, "location", "reason") == [
        ("City/A.csv", "too_many_fields")
    ]
