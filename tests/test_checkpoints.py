"""Tests for checkpoint job outputs beyond the rows covered by their SQL statements."""

from dataclasses import replace

import pytest

from deedmill.plans import checkpoints
from deedmill.plans.collect import resume_collection
from deedmill.schema import FIELDS
from deedmill.sources import checkpoints as source
from deedmill.sources.table import Table
from deedmill.statements import load_statement
from tests.support.builders import (
    checkpoint_file,
    checkpoint_json,
    deal,
    key_of,
    listing_row,
    write_tables,
)
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_values


def test_latest_checkpoint_is_lexicographic_max_with_no_fallback(spark, tmp_path):
    files = [
        checkpoint_file("[{", counter=9),
        checkpoint_file(checkpoint_json([deal()]), counter=10),
        checkpoint_file(checkpoint_json([deal()]), counter="final"),
    ]
    data_dir = write_tables(tmp_path, checkpoint_files=files)
    latest_df = checkpoints.latest_checkpoints(spark, data_dir, f"{tmp_path}/misnamed")
    assert collect_sorted_values(latest_df, "counter", "files") == [(9, 2)]
    restored_df = checkpoints.restore_checkpoint_records(
        spark, data_dir, f"{tmp_path}/unreadable"
    )
    assert restored_df.isEmpty()
    for report_name, file in [("misnamed", files[2]), ("unreadable", files[0])]:
        report_df = Table(spark, f"{tmp_path}/{report_name}").read()
        assert collect_sorted_values(report_df, "location") == [(file["file_name"],)]


def test_repaired_files_pass_audit_and_preserve_record_order(spark, odd_dir, tmp_path):
    report_df = checkpoints.repair_checkpoints(spark, odd_dir, str(tmp_path))
    source_files = {row.source_file for row in report_df.collect()} - {None}
    audit_df = checkpoints.checkpoint_audit(spark, str(tmp_path))
    assert dict(
        collect_sorted_values(audit_df, "file_name", "status")
    ) == dict.fromkeys(source_files, "ok")

    first_record_by_key = {}
    query = f"{load_statement('checkpoint_records')} ORDER BY neighborhood, record_num"
    for row in run_sql(odd_dir, query):
        if row["file_name"] in source_files:
            first_record_by_key.setdefault(
                (row["file_name"], row["key_hash"]), tuple(map(row.get, FIELDS))
            )
    restored_df = checkpoints.restore_checkpoint_records(spark, str(tmp_path))
    sorted_df = restored_df.orderBy("neighborhood", "record_num").select(*FIELDS)
    assert list(map(tuple, sorted_df.collect())) == list(first_record_by_key.values())


def test_repair_refuses_to_overwrite_source_files(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        checkpoints.repair_checkpoints(spark, str(tmp_path), f"file:{tmp_path}/")


@pytest.fixture(scope="module")
def large_files(tmp_path_factory):
    """Write the same indented checkpoints as files and as a table. The corruption is synthetic."""
    deals = [deal(number % 25, address='},\n    {"') for number in range(30)]
    files = [
        checkpoint_file(checkpoint_json([deal(77), *deals]), counter=1),
        checkpoint_file(
            checkpoint_json(deals, seen_hashes=[*map(key_of, deals[9:]), "0"]),
            counter=2,
        ),
        checkpoint_file(
            checkpoint_json(deals, legacy=True).replace("\n", "\r\n"), name="legacy"
        ),
        checkpoint_file(checkpoint_json(deals[:25]), name="cut", counter=1),
        checkpoint_file(checkpoint_json(deals)[:-900], name="cut", counter=2),
        checkpoint_file(checkpoint_json(deals), counter="final"),
    ]
    checkpoint_dir = tmp_path_factory.mktemp("files")
    for file in files:
        (checkpoint_dir / file["file_name"]).write_bytes(file["content"].encode())
    return str(checkpoint_dir), write_tables(
        tmp_path_factory.mktemp("table"), checkpoint_files=files
    )


@pytest.mark.parametrize(
    "job",
    [
        "checkpoint_audit",
        "restore_checkpoint_records",
        "restore_seen_keys",
        "salvage_checkpoint_records",
        "repair_checkpoints",
        "checkpoint_retention_plan",
    ],
)
def test_directory_read_in_blocks_matches_table_input(
    spark, large_files, monkeypatch, job
):
    checkpoint_dir, data_dir = large_files
    monkeypatch.setattr(source, "SPLITTING", replace(source.SPLITTING, block_bytes=600))
    assert (
        source.read_parsed(spark, checkpoint_dir)
        .selectExpr("max(size(data))")
        .first()[0]
        <= 4
    )
    assert_same_rows(
        getattr(checkpoints, job)(spark, checkpoint_dir),
        run_sql(data_dir, load_statement(job)),
    )


@pytest.mark.parametrize(
    ("stamp", "counter", "added_again"),
    [
        ("20991399_000000", 1, 0),
        ("20240101_000000", 10**18 - 1, 0),
        ("99999999_999999", 9, 1),
    ],
)
def test_new_checkpoint_becomes_latest_or_is_reported(
    spark, tmp_path, stamp, counter, added_again
):
    existing_files = [
        checkpoint_file(checkpoint_json([deal(1)]), stamp=stamp, counter=counter)
    ]
    data_dir = write_tables(
        tmp_path, checkpoint_files=existing_files, listing_rows=[listing_row(deal(2))]
    )
    added_counts = [
        resume_collection(spark, data_dir, f"{tmp_path}/saved").count()
        for _ in range(2)
    ]
    assert added_counts == [1, added_again]
    quarantine_df = Table(spark, f"{tmp_path}/saved/_reports/quarantine").read()
    assert (
        collect_sorted_values(quarantine_df, "raw")
        == [("no later name is left",)] * added_again
    )
