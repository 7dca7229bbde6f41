"""Tests for combining neighborhood files into city datasets."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import count

import pytest

from deedmill.functions.text import MISSING_TOKENS
from deedmill.plans import combine
from deedmill.schema import FIELDS, NEIGHBORHOOD_HEADER
from deedmill.sources import exports
from deedmill.sources.table import Table
from deedmill.statements import load_statement
from tests.support import brute_force
from tests.support.builders import (
    HEADERS,
    NOON,
    capture,
    csv_file,
    csv_text,
    deal,
    deals_csv,
    neighborhood,
    read_csv,
    write_tables,
)
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_values

ADDRESS = HEADERS[0]
PRICE = HEADERS[3]
ROOMS = HEADERS[6]


def read_combined_rows(directory):
    """Yield the rows of every combined CSV in a directory, keeping only the known columns."""
    for file in directory.glob("*_combined.csv"):
        header, *lines = read_csv(file)
        for values in (dict(zip(header, line, strict=True)) for line in lines):
            fields = {
                name: values.get(header) or None
                for name, header in zip(FIELDS, HEADERS)
            }
            city = file.name.removesuffix("_combined.csv")
            yield {"city": city, **fields, "neighborhood": values[NEIGHBORHOOD_HEADER]}


def test_combined_files_match_returned_rows(spark, data_dir, tmp_path):
    result_df = combine.combine_city_csvs(spark, data_dir, str(tmp_path))
    assert_same_rows(read_combined_rows(tmp_path), result_df)
    report_df, rejected_df = (
        Table(spark, f"{tmp_path}/_reports/{name}").read()
        for name in ("combine", "rejected")
    )
    assert_same_rows(report_df, run_sql(data_dir, load_statement("combine_report")))
    expected = run_sql(
        data_dir, f"{load_statement('csv_records')} WHERE rejection IS NOT NULL"
    )
    assert collect_sorted_values(
        rejected_df, "location", "reason", "raw"
    ) == collect_sorted_values(expected, "file_path", "rejection", "line")


def test_directory_is_unioned_by_header_with_all_columns(spark, tmp_path):
    files = {
        "City/_a+b 100%.v2.csv": [
            [PRICE, "notes", ADDRESS, "notes"],
            ["1,200", "x", "NA", "y"],
        ],
        "City/B.csv": [
            [ROOMS, NEIGHBORHOOD_HEADER],
            ["3", "stale"],
            ["4"],
            ["5", "", "extra"],
        ],
        "City/C.CSV": [[ROOMS], ["6"]],
        "City/old/D.csv": [[ROOMS], ["7"]],
        "Empty/E.csv": [],
    }
    for path, lines in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(csv_text(lines).encode())
    (tmp_path / "City_combined.csv").write_text("from an earlier run\n" * 50)

    combine.combine_city_csvs(spark, str(tmp_path), str(tmp_path))
    assert read_csv(tmp_path / "City_combined.csv") == [
        [ADDRESS, PRICE, ROOMS, "notes", "notes.1", NEIGHBORHOOD_HEADER],
        ["", "", "3", "", "", "B"],
        ["", "", "4", "", "", "B"],
        ["", "1,200", "", "x", "y", "_a+b 100%.v2"],
    ]
    assert read_csv(tmp_path / "Empty_combined.csv") == [[NEIGHBORHOOD_HEADER]]


@pytest.mark.parametrize(
    "job", ["combine_city_csvs", "combine_report", "csv_column_types"]
)
def test_directory_read_in_blocks_matches_table_input(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    for file in run_sql(odd_dir, "FROM csv_files WHERE file_path NOT LIKE '/%'"):
        (tmp_path / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["file_path"]).write_bytes((file["content"] or "").encode())
    monkeypatch.setattr(
        exports,
        "read_listed_exports",
        partial(exports.read_listed_exports, block_bytes=400),
    )
    assert_same_rows(
        getattr(combine, job)(spark, str(tmp_path)),
        run_sql(odd_dir, load_statement(job)),
    )


def test_refresh_matches_collect_then_combine(spark, data_dir, tmp_path):
    city_by_neighborhood = dict(
        collect_sorted_values(
            run_sql(data_dir, "FROM neighborhoods"), "neighborhood", "city"
        )
    )
    refreshed_rows = [
        {"city": city_by_neighborhood[row["neighborhood"]]}
        | {
            name: None if row[name] in ("", *MISSING_TOKENS) else row[name]
            for name in FIELDS
        }
        | {"neighborhood": row["neighborhood"], "refreshed": True}
        for row in brute_force.collect(data_dir)[0]
    ]
    refreshed_keys = set(collect_sorted_values(refreshed_rows, "city", "neighborhood"))
    unchanged_rows = [
        row | {"refreshed": False}
        for row in run_sql(data_dir, load_statement("combine_city_csvs"))
        if (row["city"], row["neighborhood"]) not in refreshed_keys
    ]
    result_df = combine.refresh_city_datasets(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, refreshed_rows + unchanged_rows)
    assert_same_rows(read_combined_rows(tmp_path), result_df.drop("refreshed"))


def test_refresh_recovers_from_interruption_and_preserves_previous_output(
    spark, tmp_path, monkeypatch
):
    def refresh(run_name, neighborhood_name, deal_number):
        data_dir = write_tables(
            tmp_path / run_name,
            neighborhoods=map(neighborhood, "AB"),
            page_captures=[
                capture([deal(deal_number)], neighborhood=neighborhood_name)
            ],
            csv_files=[
                csv_file(deals_csv([deal(9)]), f"City/{name}.csv") for name in "ABC"
            ],
        )
        combine.refresh_city_datasets(
            spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/saved"
        )
        return collect_sorted_values(
            read_combined_rows(tmp_path / "out"), "neighborhood", "parcel"
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(combine, "write_combined", interrupt)
        refresh("stopped", "A", 1)
    assert refresh("restarted", "A", 1) == [
        ("A", "7-1-1"),
        ("B", "7-9-1"),
        ("C", "7-9-1"),
    ]
    assert refresh("later", "B", 2) == [("A", "7-1-1"), ("B", "7-2-1"), ("C", "7-9-1")]


def test_merge_deduplicates_deals_keeping_latest_export(spark, tmp_path):
    part_files = [
        csv_file(deals_csv([deal(1), deal(2)]), "City/A.csv"),
        csv_file(
            deals_csv([deal(2, rooms="4"), deal(3)]), "City/B.csv", NOON + timedelta(1)
        ),
    ]
    combine.merge_split_exports(
        spark, write_tables(tmp_path, csv_files=part_files), str(tmp_path)
    )
    assert read_csv(tmp_path / "City_merged.csv") == [
        [*HEADERS, NEIGHBORHOOD_HEADER],
        [*deal(1).values(), "A"],
        [*deal(2, rooms="4").values(), "B"],
        [*deal(3).values(), "B"],
    ]


def test_merge_groups_parts_by_neighborhood_and_keeps_unidentified_deals_separate(
    spark, tmp_path
):
    small_deal, large_deal = (
        deal(address="", parcel="", area_sqm=area) for area in ("50", "120")
    )
    placeholder_deal = deal(parcel="0-0-0")
    deals_by_path = {
        "City/A.csv": [small_deal, placeholder_deal],
        "City/A.v2.csv": [small_deal, deal(2, area_sqm="2")],
        "City/_B.csv": [large_deal, placeholder_deal],
        "City/C.1.part2.csv": [deal(2), deal(3, area_sqm="3")],
    }
    files = [csv_file(deals_csv(deals), path) for path, deals in deals_by_path.items()]
    merged_df = combine.merge_split_exports(
        spark, write_tables(tmp_path, csv_files=files)
    )
    assert collect_sorted_values(
        merged_df, "neighborhood", "area_sqm", "file_path", "copies"
    ) == [
        ("A", "2", "City/A.v2.csv", 2),
        ("A", "50", "City/A.csv", 2),
        ("A", "80", "City/A.csv", 1),
        ("B", "120", "City/_B.csv", 1),
        ("B", "80", "City/_B.csv", 1),
        ("C.1", "3", "City/C.1.part2.csv", 1),
    ]


def test_clears_stale_records_for_city_without_input_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "Foreign_combined.csv").write_text("not written by the job")
    for city in "YX":
        data_dir = write_tables(
            tmp_path, csv_files=[csv_file(deals_csv([deal()]), f"{city}/A.csv")]
        )
        combine.combine_city_csvs(spark, data_dir, str(output_dir))
    assert len(read_csv(output_dir / "X_combined.csv")) == 2
    assert read_csv(output_dir / "Y_combined.csv") == [[NEIGHBORHOOD_HEADER]]
    assert (output_dir / "Foreign_combined.csv").read_text() == "not written by the job"


def test_combine_collected_folder_matches_collected_records(
    spark, data_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "deedmill")
    collected_rows, summary = brute_force.collect(data_dir)
    record_counters = defaultdict(partial(count, 1))
    expected = [
        {
            name: None if row[name] in ("", *MISSING_TOKENS) else row[name]
            for name in FIELDS
        }
        | {
            "neighborhood": row["neighborhood"],
            "record_num": next(record_counters[row["neighborhood"]]),
        }
        for row in collected_rows
    ]
    city_dir = str(tmp_path / "Town")
    output_path = tmp_path / "all.csv"
    assert_same_rows(
        combine.combine_collected_folder(spark, data_dir, city_dir, str(output_path)),
        expected,
    )
    assert read_csv(output_path)[0] == [*HEADERS, NEIGHBORHOOD_HEADER]
    failed_count = sum(row["status"] == "failed" for row in summary)
    assert f"; {failed_count} neighborhoods failed" in caplog.text
    assert f"{len(record_counters)} files: {len(expected)} input records" in caplog.text

    city_df = combine.combine_city_csvs(spark, city_dir)
    assert collect_sorted_values(
        city_df, *FIELDS, "neighborhood"
    ) == collect_sorted_values(expected, *FIELDS, "neighborhood")
    assert set(collect_sorted_values(city_df, "city")) == {("Town",)}


def test_combined_file_is_overwritten_and_excluded_from_input(spark, tmp_path, caplog):
    args = (spark, str(tmp_path), str(tmp_path / "all.csv"))
    assert combine.combine_folder(*args).isEmpty()
    assert "no CSV files" in caplog.text
    for name in ("007.csv", "_NA.v2.csv", "NA.csv", "upper.CSV"):
        (tmp_path / name).write_bytes(deals_csv([deal(rooms="NaN")]).encode())
    for _ in range(2):
        actual = collect_sorted_values(
            combine.combine_folder(*args), "neighborhood", "record_num", "rooms"
        )
        assert actual == [("007", 1, None), ("NA", 1, None), ("_NA.v2", 1, None)]
