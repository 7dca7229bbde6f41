"""Tests for output tables and the jobs that maintain the deal store."""

import pytest
from pyspark.errors import PySparkException

from deedmill.operators.dedup import with_key_hash
from deedmill.operators.merge import get_latest_values, upsert
from deedmill.plans import store
from deedmill.plans.rows import validate_listing_rows
from deedmill.sources.deal_store import DealStore
from deedmill.sources.inputs import read_table
from deedmill.sources.partitioned import PartitionedTable
from deedmill.sources.table import Table
from deedmill.statements import load_statement
from tests.support.builders import deal, records, write_tables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_table_reads_latest_replace_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    assert ids(table) == []
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1), "a_tag")
    assert ids(table) == ids(Table(spark, str(tmp_path))) == [0, 10, 11]
    assert [commit.tag for commit in table.current()] == ["batch", "a_tag"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9, numPartitions=3).selectExpr("8 DIV (8 - id) AS id")
        )
    table.append(spark.range(1))
    assert ids(table) == [0, 0, 1]


def test_reading_unwritten_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    ("job", "action"),
    [(store.merge_new_deals, "kept"), (store.upsert_corrected_deals, "unchanged")],
)
def test_merge_and_upsert_are_idempotent(spark, odd_dir, tmp_path, job, action):
    first_run_rows = collect_rows(job(spark, odd_dir, str(tmp_path)).drop("action"))
    second_run_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        second_run_df, [row | {"action": action} for row in first_run_rows]
    )
    assert_same_rows(DealStore(spark, str(tmp_path)).read(), first_run_rows)


def test_upserts_accumulate_and_write_only_affected_partition(spark, tmp_path, watch):
    def upsert_corrections(*deals):
        collected = records(deals, neighborhood="N3")
        data_dir = write_tables(tmp_path, stored_deals=stored, deal_records=collected)
        return store.upsert_corrected_deals(spark, data_dir, str(tmp_path / "store"))

    stored = [
        deal(number) | {"neighborhood": f"N{number}"} for number in [*range(10), 3]
    ]
    upsert_corrections(deal(3, rooms="4", floor="9"))
    with watch(tmp_path / "store") as io_log:
        result = upsert_corrections(deal(3, rooms="5", floor=""), deal(10))
    assert len(io_log.written) == 1 and io_log.reads[0] == io_log.written
    assert collect_sorted_values(
        result.filter("action != 'unchanged'"), "action", "rooms", "floor"
    ) == [
        ("inserted", "3", "2"),
        *[("updated", "5", "9")] * 2,
    ]
    assert_same_rows(
        DealStore(spark, str(tmp_path / "store")).read(), result.drop("action")
    )


def test_interrupted_table_setup_completes_on_rerun(spark, tmp_path):
    df = spark.range(20).selectExpr("string(id % 5) AS neighborhood")
    table = PartitionedTable(spark, str(tmp_path), "neighborhood string")
    table.append(df.limit(7))
    (tmp_path / "_SUCCESS").unlink()
    assert not table.is_set_up
    table.set_up(df)
    assert table.is_set_up
    assert_same_rows(table.read(), df)


def test_interrupted_initial_merge_completes_on_rerun(spark, odd_dir, tmp_path):
    expected = collect_rows(
        store.merge_new_deals(spark, odd_dir, str(tmp_path)).drop("action")
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 1
    for path in [tmp_path / "rows" / "_SUCCESS", *files[::2]]:
        path.unlink()
    store.merge_new_deals(spark, odd_dir, str(tmp_path))
    assert_same_rows(DealStore(spark, str(tmp_path)).read(), expected)


def test_upsert_matches_sql_with_salted_hot_keys(spark, odd_dir, as_if_large):
    target_df = with_key_hash(read_table(spark, odd_dir, "stored_deals")).repartition(5)
    source_df = get_latest_values(read_table(spark, odd_dir, "deal_records"))
    result = upsert(target_df, source_df, rows_per_salt=1)
    assert_same_rows(result, run_sql(odd_dir, load_statement("upsert_corrected_deals")))


def test_consolidation_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = store.consolidate_deal_sources(spark, odd_dir, str(tmp_path))
    store.consolidate_deal_sources(spark, odd_dir, str(tmp_path))
    assert_same_rows(Table(spark, f"{tmp_path}/deals").read(), first_run_df)
    reasons = {
        row.reason for row in Table(spark, f"{tmp_path}/quarantine").read().collect()
    }
    assert reasons == {"unreadable", "unclosed_quote", "too_many_fields"}


def test_validation_writes_valid_rows_and_quarantines_skipped_rows(
    spark, odd_dir, tmp_path
):
    result = validate_listing_rows(spark, odd_dir, str(tmp_path))
    valid_df = result.filter("outcome IN ('complete', 'no_detail')")
    skipped_df = result.filter("outcome IN ('error', 'no_arrow')")
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(Table(spark, f"{tmp_path}/rows").read(), valid_df)
    assert collect_sorted_values(quarantine_df, "reason") == collect_sorted_values(
        skipped_df, "outcome"
    )
    assert not quarantine_df.filter(
        "contains(raw, 'cells') AND contains(raw, 'timed out')"
    ).isEmpty()
