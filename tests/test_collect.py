"""End-to-end tests for the collection jobs, from page captures and checkpoints to output files."""

import json

import pytest

from deedmill.plans import collect
from deedmill.plans.checkpoints import checkpoint_audit
from deedmill.schema import FIELDS
from deedmill.sources.table import Table
from tests.support import brute_force
from tests.support.builders import (
    HEADERS,
    capture,
    checkpoint_file,
    checkpoint_json,
    deal,
    key_of,
    listing_row,
    neighborhood,
    page_html,
    read_csv,
    write_rows,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

ROUTES = {
    "id": (collect.collect_by_id, collect.collection_summary),
    "search": (collect.collect_by_search, collect.search_collection_summary),
}


def read_file_contents(directory, pattern):
    return {file.name: file.read_bytes() for file in directory.glob(pattern)}


@pytest.fixture
def session_dir(tmp_path):
    """Write the input tables for a session with three neighborhoods.

    A has a checkpoint and new deals, B's first page failed to load, and C's checkpoint is truncated.
    """
    rows = [
        listing_row(deal(1)),
        listing_row(deal(2)),
        listing_row(deal(3), has_arrow=False),
    ]
    return write_tables(
        tmp_path / "data",
        neighborhoods=map(neighborhood, "ABC"),
        page_captures=[
            capture(html=page_html(rows)),
            capture([deal(4)], page_num=2),
            capture([deal(5)], neighborhood="B", loaded=False),
            capture([deal(6)], neighborhood="C"),
        ],
        checkpoint_files=[
            checkpoint_file(
                checkpoint_json([deal(2, rooms="9")]), "A", "29991231_235959", 9
            ),
            checkpoint_file(checkpoint_json([deal(7)])[:-5], "C"),
        ],
    )


@pytest.mark.parametrize("route", ROUTES)
def test_collection_matches_sequential_reference(spark, data_dir, tmp_path, route):
    expected_records, expected_summary = brute_force.collect(
        data_dir, by_search=route == "search"
    )
    assert_same_rows(ROUTES[route][0](spark, data_dir, str(tmp_path)), expected_records)
    assert_same_rows(
        Table(spark, f"{tmp_path}/_reports/summary").read(), expected_summary
    )

    expected_files = {}
    for row in expected_records:
        line = [row[name] or "" for name in FIELDS]
        expected_files.setdefault(row["neighborhood"], [HEADERS]).append(line)
    assert sorted(map(read_csv, tmp_path.glob("*.csv"))) == sorted(
        expected_files.values()
    )
    for name in (name for name in expected_files if "/" not in name):
        assert read_csv(tmp_path / f"{name}.csv") == expected_files[name]


def test_page_without_deals_marks_neighborhood_empty_not_failed(spark, tmp_path):
    pages = [
        capture(html='<table class="mainTable"></table>'),
        capture(
            html=page_html([listing_row(deal(), has_arrow=False)]), neighborhood="B"
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        neighborhoods=map(neighborhood, "ABC"),
        page_captures=pages,
        checkpoint_files=[],
    )
    statuses = collect_sorted_values(
        collect.collection_summary(spark, data_dir), "neighborhood", "status"
    )
    assert dict(statuses) == {"A": "empty", "B": "empty", "C": "failed", None: "total"}


@pytest.mark.parametrize("route", ROUTES)
def test_summary_matches_sequential_reference(spark, odd_dir, route):
    _, expected_summary = brute_force.collect(odd_dir, by_search=route == "search")
    assert_same_rows(ROUTES[route][1](spark, odd_dir), expected_summary)


def test_session_writes_checkpoints_and_quarantines_skipped_input(
    spark, session_dir, tmp_path
):
    output_dir = tmp_path / "out"
    checkpoint_dir = tmp_path / "saved"
    output_dir.mkdir()
    (output_dir / "B.csv").write_text("earlier")
    result_df = collect.collect_by_id(
        spark, session_dir, str(output_dir), str(checkpoint_dir), max_pages=1
    )

    assert collect_sorted_values(
        result_df, "neighborhood", "parcel", "rooms", "origin"
    ) == [
        ("A", "7-1-1", "3", "page"),
        ("A", "7-2-1", "9", "checkpoint"),
        ("C", "7-6-1", "3", "page"),
    ]
    assert (output_dir / "B.csv").read_text() == "earlier"
    quarantine_df = Table(spark, f"{output_dir}/_reports/quarantine").read()
    assert collect_sorted_values(quarantine_df, "neighborhood", "reason") == [
        ("A", "no_arrow"),
        ("C", "unreadable"),
    ]
    audit_df = checkpoint_audit(spark, str(checkpoint_dir))
    assert collect_sorted_values(audit_df, "status", "records") == [
        ("ok", 1),
        ("ok", 2),
    ]
    assert (checkpoint_dir / "checkpoint_A_30000101_000000_10.json").exists()


@pytest.mark.parametrize("lost_step", [None, "write_deal_files", "extend_checkpoints"])
def test_restart_produces_same_files(
    spark, session_dir, tmp_path, monkeypatch, lost_step
):
    def run_collection():
        collect.collect_by_id(
            spark, session_dir, str(tmp_path), str(tmp_path / "saved")
        )

    def interrupt(*_):
        raise InterruptedError

    if lost_step:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(collect, lost_step, interrupt)
            run_collection()
    else:
        run_collection()
    run_collection()
    assert [line[4] for line in read_csv(tmp_path / "A.csv")[1:]] == [
        "7-2-1",
        "7-1-1",
        "7-4-1",
    ]
    assert sorted(read_file_contents(tmp_path, "*.csv")) == ["A.csv", "C.csv"]
    assert len(read_file_contents(tmp_path / "saved", "*.json")) == 2


def test_write_failure_does_not_block_other_neighborhoods(spark, session_dir, tmp_path):
    (tmp_path / "A.csv").mkdir()
    collect.collect_by_id(spark, session_dir, str(tmp_path))
    summary_df, quarantine_df = (
        Table(spark, f"{tmp_path}/_reports/{name}").read()
        for name in ("summary", "quarantine")
    )
    assert len(read_csv(tmp_path / "C.csv")) == 2
    assert ("A", "unwritable") in collect_sorted_values(
        summary_df, "neighborhood", "status"
    )
    assert ("A.csv", "unwritable") in collect_sorted_values(
        quarantine_df, "location", "reason"
    )


def test_initial_collection_does_not_require_checkpoint_table(spark, tmp_path):
    write_rows(tmp_path / "neighborhoods.parquet", "neighborhoods", [neighborhood()])
    write_rows(tmp_path / "page_captures.parquet", "page_captures", [capture([deal()])])
    summary_df = collect.collection_summary(spark, str(tmp_path))
    assert collect_sorted_values(summary_df, "status", "added") == [
        ("total", 1),
        ("written", 1),
    ]


def test_resume_collection_is_idempotent(spark, tmp_path):
    checkpoint_dir = tmp_path / "saved"
    checkpoint_dir.mkdir()
    for name, text in [("A", checkpoint_json([deal(1)], legacy=True)), ("A_B", "{")]:
        (checkpoint_dir / f"checkpoint_{name}_20240101_000000_4.json").write_text(
            text, encoding="utf-8"
        )
    files_before = read_file_contents(checkpoint_dir, "*.json")
    rows = [listing_row(deal(n), row_idx=n) for n in (1, 2)]
    data_dir = write_tables(tmp_path, listing_rows=rows)

    added_df = collect.resume_collection(spark, data_dir, str(checkpoint_dir))
    files_after = read_file_contents(checkpoint_dir, "*.json")
    (new_name,) = files_after.keys() - files_before.keys()
    checkpoint = json.loads(files_after[new_name])
    assert collect_sorted_values(added_df, "key_hash") == [(key_of(deal(2)),)]
    assert files_before.items() < files_after.items()
    assert new_name == f"checkpoint_A_{checkpoint['timestamp']}_5.json"
    assert checkpoint | {"timestamp": ""} == json.loads(
        checkpoint_json([deal(1), deal(2)])
    )

    assert collect.resume_collection(spark, data_dir, str(checkpoint_dir)).isEmpty()
    assert read_file_contents(checkpoint_dir, "*.json") == files_after
    quarantine_df = Table(spark, f"{checkpoint_dir}/_reports/quarantine").read()
    assert collect_sorted_values(quarantine_df, "neighborhood") == [("A_B",)]
