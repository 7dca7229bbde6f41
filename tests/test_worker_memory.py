"""Python worker memory usage stays bounded regardless of task size. All pages are synthetic."""

import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedmill.functions.batches import slice_by_bytes
from deedmill.functions.markup import page_rows, read_pages
from deedmill.plans.combine import combine_collected_folder
from deedmill.plans.pages import extract_page_rows
from deedmill.session import SMALL_BATCH_SETTINGS, session_defaults
from deedmill.sources import file_sink
from deedmill.streaming import pages as page_streams
from tests.support.builders import capture, deal, neighborhood, write_rows, write_tables
from tests.support.compare import collect_sorted_values

MB = 1024 * 1024


@pytest.mark.parametrize("step", ["parsing", "writing"])
def test_collect_and_combine_limit_arrow_batch_size(
    spark, tmp_path, configure, monkeypatch, step
):
    def check_batch_size(batch):
        if batch.nbytes > 5 * MB:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    @F.arrow_udf("string")
    def check_page_batch(pages: pa.Array) -> pa.Array:
        return check_batch_size(pages)

    original_write_parts = file_sink.FileWriter.write_parts

    class SizeCheckingWriter(file_sink.FileWriter):
        def write_parts(self, batches):
            return original_write_parts(self, map(check_batch_size, batches))

    if step == "parsing":
        monkeypatch.setattr(
            "deedmill.operators.pages.page_rows",
            lambda html: page_rows(check_page_batch(html)),
        )
    else:
        monkeypatch.setattr(file_sink, "FileWriter", SizeCheckingWriter)
    configure("spark.sql.shuffle.partitions", "1")
    deals = [deal(n, property_type="x" * (MB // 4)) for n in range(1, 41)]
    captures = [capture([fields], page_num=n) for n, fields in enumerate(deals, 1)]
    data_dir = write_tables(
        tmp_path, page_captures=captures, neighborhoods=[neighborhood()]
    )
    combined_df = combine_collected_folder(spark, data_dir)
    assert sorted(collect_sorted_values(combined_df, "record_num", *deals[0])) == [
        (n, *fields.values()) for n, fields in enumerate(deals, 1)
    ]


def test_session_defaults_apply_until_last_context_exits(spark):
    original_conf = spark.conf.getAll
    first_context = session_defaults(spark, SMALL_BATCH_SETTINGS)
    first_context.__enter__()
    with pytest.raises(InterruptedError), session_defaults(spark, SMALL_BATCH_SETTINGS):
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == original_conf | SMALL_BATCH_SETTINGS
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_session_defaults_do_not_override_explicit_batch_size(spark, configure):
    (key,) = SMALL_BATCH_SETTINGS
    configure(key, "1000")
    with session_defaults(spark, SMALL_BATCH_SETTINGS):
        assert spark.conf.get(key) == "1000"
    assert spark.conf.get(key) == "1000"


@pytest.mark.parametrize("step", ["_read_distinct_pages", "_release_pages"])
def test_page_stream_keeps_worker_memory_bounded(
    spark, tmp_path, configure, monkeypatch, step
):
    original_read = page_streams._read_distinct_pages
    original_release = page_streams._release_pages
    run_ids = range(1, 61)

    def check_chunk_size(chunk):
        if chunk["html"].str.len().sum() > 5 * MB:
            raise MemoryError(f"a chunk of {len(chunk)} pages")
        return chunk

    def read_with_limit(chunks):
        return original_read(map(check_chunk_size, chunks))

    def release_with_limit(visit_key, chunks, state):
        if visit_key[0] == run_ids[0]:
            tracemalloc.start()
        yield from original_release(visit_key, chunks, state)
        if visit_key[0] == run_ids[-1]:
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if not 0 < peak_bytes < 12 * MB:
                raise MemoryError(f"{peak_bytes} bytes held")

    def ingest_and_collect(page_numbers):
        pages = [
            page | {"run_id": run, "page_num": n}
            for run in run_ids
            for n in page_numbers
        ]
        write_rows(
            tmp_path / "landing" / f"{page_numbers[0]}.parquet", "page_captures", pages
        )
        df = page_streams.stream_collect_pages(
            spark, f"{tmp_path}/landing", f"{tmp_path}/store"
        )
        return collect_sorted_values(df, "parcel", "run_id", "page_num")

    wrappers = {
        "_read_distinct_pages": read_with_limit,
        "_release_pages": release_with_limit,
    }
    monkeypatch.setattr(page_streams, step, wrappers[step])
    configure("spark.sql.shuffle.partitions", "1")
    page = capture([deal(2, property_type="x" * 4000)])
    assert ingest_and_collect(range(2, 101)) == []
    page = capture([deal(1)])
    assert ingest_and_collect([1]) == [("7-1-1", 1, 1), ("7-2-1", 1, 2)]


def test_pages_are_deduplicated_across_chunks_before_shuffle():
    chunks = (pd.DataFrame([capture(), capture(page_num=n)]) for n in (1, 2, 2, 3))
    assert list(pd.concat(page_streams._read_distinct_pages(chunks))["page_num"]) == [
        1,
        2,
        3,
    ]


def test_large_page_batch_is_parsed_in_bounded_slices(spark, tmp_path, monkeypatch):
    def read_with_limit(pages):
        pages = list(pages)
        if sum(map(len, pages)) > MB:
            raise MemoryError(f"{len(pages)} pages at once")
        return read_pages(pages)

    monkeypatch.setattr("deedmill.functions.markup.read_pages", read_with_limit)
    pages = [
        capture([deal(n, property_type="x" * (MB // 8))], page_num=n) for n in range(30)
    ]
    captures = [*pages, capture(page_num=30, html=None), *pages]
    rows_df = extract_page_rows(spark, write_tables(tmp_path, page_captures=captures))
    parcels_df = rows_df.where("row_idx = 1").selectExpr(
        "page_num", "cells[5] AS parcel"
    )
    assert sorted(collect_sorted_values(parcels_df, "page_num", "parcel")) == [
        (n, f"7-{n}-1") for n in range(30)
    ]


def test_slice_by_bytes_splits_on_byte_size_and_preserves_values():
    batches = [
        pa.array(["longer", "אב", None, "a", "", "bcd", "e"]),
        pa.array([None], pa.string()),
    ]
    slices = [texts.to_pylist() for texts in slice_by_bytes(batches, 4)]
    assert slices == [["longer"], ["אב", None], ["a", "", "bcd"], ["e"], [None]]
