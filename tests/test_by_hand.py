"""Small boundary-case tests for each job, with hand-computed expected results."""

from datetime import date, datetime
from math import log
from uuid import uuid4

import pytest

from deedmill.jobs import JOBS
from deedmill.sources.table import Table
from tests.support.builders import (
    checkpoint_file,
    checkpoint_json,
    csv_file,
    deal,
    deals_csv,
    key_of,
    listing_row,
    neighborhood,
    record,
    records,
    write_tables,
)
from tests.support.compare import collect_sorted_values

NO_DETAILS = dict.fromkeys(["year_built", "price_per_sqm", "building_floors"])


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the given tables and collects the selected columns.

    Neighborhoods A and B belong to the same city.
    """
    root = tmp_path_factory.mktemp("by_hand")

    def run_job(job_name, columns, *args, **tables):
        case_dir = root / uuid4().hex
        data_dir = write_tables(
            case_dir, neighborhoods=map(neighborhood, "AB"), **tables
        )
        return collect_sorted_values(
            JOBS[job_name](spark, data_dir, *args), *columns.split()
        )

    return run_job


def make_visits(*runs, **position):
    """Build deal records from one list of deal numbers per run, with run IDs starting at 1."""
    return [
        row
        for run_id, deal_numbers in enumerate(runs, 1)
        for row in records(map(deal, deal_numbers), run_id=run_id, **position)
    ]


def test_run_metrics_count_duplicates_within_visit_but_ignore_duplicate_input_rows(run):
    rows = make_visits([1, 2, 2], [2, 3], [1]) * 2
    columns = "run_id records existing added duplicates total"
    assert run("run_metrics", columns, deal_records=rows) == [
        (1, 3, 0, 2, 1, 2),
        (2, 2, 2, 1, 1, 3),
        (3, 1, 3, 0, 1, 3),
    ]


def test_run_to_run_changes_distinguish_relisted_from_new_deals(run):
    rows = make_visits([1, 2, 3], [1], [], [1, 2, 4]) + make_visits(
        [1], neighborhood="B"
    )
    columns = "run_id previous_run_id stayed vanished first_seen came_back"
    assert run("run_to_run_changes", columns, deal_records=rows) == [
        (2, 1, 1, 2, 0, 0),
        (4, 2, 1, 0, 1, 1),
    ]


def test_deal_revisions_span_missed_runs_and_track_reverted_values(run):
    rooms_by_run = {1: None, 3: "", 4: "4", 5: None}
    rows = [
        record(deal(rooms=rooms), run_id=run_id)
        for run_id, rooms in rooms_by_run.items()
    ]
    rows += [
        record(deal(rooms="9"), row_idx=2),
        record(deal(rooms="9"), run_id=2, tx_idx=1),
    ]
    columns = "version rooms from_run_id to_run_id sightings"
    assert run("deal_revisions", columns, deal_records=rows) == [
        (1, "", 1, 4, 2),
        (2, "4", 4, 5, 1),
        (3, "", 5, None, 1),
    ]


def make_dated_deal(year, **overrides):
    return deal(year, deal_date=f"01/01/{year}", **overrides)


def make_listing(years, run_id):
    """Build a listing with one deal per year and ten rows per page."""
    return [
        record(
            make_dated_deal(year),
            run_id=run_id,
            page_num=index // 10 + 1,
            row_idx=index % 10 + 1,
        )
        for index, year in enumerate(years)
    ]


def test_deals_are_delisted_only_within_contiguous_ranges(run):
    years = range(2060, 2000, -1)
    delisted_years = {"at the top": 2060, "in a page": 2055, "between two pages": 2028}
    latest_rows = make_listing(
        [year for year in years if year not in delisted_years.values()], run_id=2
    )
    unread_positions = [(2, row) for row in range(1, 11)] + [(3, 5), (4, 10)]
    latest_rows = [
        row
        for row in latest_rows[:45]
        if (row["page_num"], row["row_idx"]) not in unread_positions
    ]
    actual = run(
        "delisted_deals",
        "deal_date missing_in_run_id",
        deal_records=make_listing(years, 1) + latest_rows,
    )
    assert actual == [(date(year, 1, 1), 2) for year in sorted(delisted_years.values())]


def test_historical_deal_is_delisted_only_if_details_were_read(run):
    def make_history_record(year, row_idx):
        return record(
            deal(year, deal_date=f"01/01/{year - 20}"), row_idx=row_idx, tx_idx=1
        )

    initial_rows = [
        *make_listing([2024, 2023, 2022, 2021], 1),
        make_history_record(2024, 1),
        make_history_record(2023, 2),
        make_history_record(2021, 4),
    ]
    latest_rows = records(
        [
            make_dated_deal(2024),
            make_dated_deal(2023, **NO_DETAILS),
            make_dated_deal(2022),
        ],
        run_id=2,
    )
    assert run(
        "delisted_deals", "deal_date", deal_records=initial_rows + latest_rows
    ) == [(date(2004, 1, 1),)]


def test_revisit_page_yield_counts_only_previously_read_pages(run):
    rows = make_visits([1], [1, 2, 3], [3]) + make_visits([], [4], [4], page_num=2)
    columns = "page_num rereads fruitful new_deals new_deals_per_read"
    assert run("revisit_page_yield", columns, deal_records=rows) == [
        (1, 2, 1, 2, 1),
        (2, 1, 0, 0, 0),
    ]


def test_row_loss_assigns_first_matching_outcome(run):
    rows = [
        listing_row(deal(), row_idx=0, error="ignored"),
        listing_row(deal(), ["01/01/2000", "5", "01/01/1999", "", "", "7"]),
        listing_row(deal(), row_idx=2, error="stale", has_arrow=False),
        listing_row(deal(), row_idx=3, has_arrow=None),
        listing_row(deal(), row_idx=4, detail_cells=None, page_num=100),
        listing_row(deal(), row_idx=0, page_num=101),
        listing_row(deal(), row_idx=0, run_id=2),
    ]
    columns = (
        "run_id pages rows_read out_of_range headers errors no_arrow no_detail complete"
    )
    assert run(
        "row_loss_report", f"{columns} records earlier_deals", listing_rows=rows * 2
    ) == [
        (1, 3, 6, 1, 1, 1, 1, 1, 1, 4, 2),
        (2, 1, 1, 0, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_page_with_exactly_half_its_rows_repeated_is_not_stalled(run):
    pages = {
        1: "1234",
        2: "1256",
        3: "1257",
        4: "1257",
        6: "1257",
        7: "1257",
        8: "7521",
    }
    rows = [
        listing_row(deal(number), page_num=page_num, row_idx=row_idx)
        for page_num, numbers in pages.items()
        for row_idx, number in enumerate(numbers, 1)
    ]
    rows += [listing_row(deal(), page_num=page_num, cells=[]) for page_num in (20, 21)]
    actual = run(
        "stalled_pages", "first_page last_page repeated_rows", listing_rows=rows * 2
    )
    assert actual == [(3, 4, 7), (7, 7, 4)]


def test_citywide_deals_deduplicate_per_city_keeping_earliest_run(run):
    rows = [
        record(deal(rooms="1"), neighborhood="A", run_id=2),
        record(deal(rooms="2"), neighborhood="B", page_num=9),
        record(deal(rooms="3"), neighborhood="elsewhere"),
    ]
    assert run(
        "citywide_unique_deals", "city neighborhood rooms listed_in", deal_records=rows
    ) == [
        ("City", "B", "2", ["A", "B"]),
        ("unknown", "elsewhere", "3", ["elsewhere"]),
    ]


def test_neighborhood_overlap_is_transitive_and_ignores_blank_parcels(run):
    listings = {"A": [1, 9], "B": [1, 2], "C": [2, 3], "D": [3]}
    rows = [
        row
        for name, numbers in listings.items()
        for row in make_visits(numbers, neighborhood=name)
    ]
    rows += [record(deal(parcel=""), neighborhood=name, run_id=2) for name in "AE"]
    columns = "neighborhood group_name group_size shared_deals group_surplus"
    assert run("overlapping_neighborhoods", columns, deal_records=rows) == [
        ("A", "A", 4, 1, 3),
        ("B", "A", 4, 2, 3),
        ("C", "A", 4, 2, 3),
        ("D", "A", 4, 1, 3),
        ("E", "E", 1, 0, 0),
    ]


def test_reconciliation_reports_each_status(run):
    cases = {
        "checkpoint_behind": ("12", "1", (1, 1, 0)),
        "csv_behind": ("1", "123", (1, 0, 2)),
        "diverged": ("1", "2", (0, 1, 1)),
        "equal": ("112", "21", (2, 0, 0)),
        "no_checkpoint": ("1", "", (0, 1, 0)),
        "no_csv": ("", "1", (0, 0, 1)),
    }
    assert run(
        "reconcile_csvs_with_checkpoints",
        "neighborhood status in_both csv_only checkpoint_only",
        csv_files=[
            csv_file(deals_csv(map(deal, exported)), f"City/{name}.csv")
            for name, (exported, _, _) in cases.items()
        ],
        checkpoint_files=[
            checkpoint_file(checkpoint_json(list(map(deal, checkpointed))), name)
            for name, (_, checkpointed, _) in cases.items()
        ],
    ) == [(name, name, *counts) for name, (_, _, counts) in cases.items()]


def test_salvage_uses_first_record_from_latest_file_containing_key(run):
    files = [
        checkpoint_file(checkpoint_json([deal(1), deal(2, rooms="old")]), counter=1),
        checkpoint_file(
            checkpoint_json([deal(2, rooms="first"), deal(2)], legacy=True), counter=2
        ),
        checkpoint_file(
            checkpoint_json([deal(1)], seen_hashes=[key_of(deal(2))]), counter=3
        ),
        checkpoint_file(checkpoint_json([deal(1)]), "B", counter=1),
        checkpoint_file("{", "B", counter=2),
    ]
    assert run(
        "salvage_checkpoint_records", "file_name parcel rooms", checkpoint_files=files
    ) == [
        (files[1]["file_name"], "7-2-1", "first"),
        (files[3]["file_name"], "7-1-1", "3"),
    ]


def test_field_profile_distinguishes_null_blank_and_invalid_values(run):
    areas = [None, "", " \N{RIGHT-TO-LEFT MARK}", "0", "big 🙂", "84", "84", "84.5"]
    rows = records(deal(number, area_sqm=area) for number, area in enumerate(areas))
    columns = "field absent blank unusable usable distinct_values max_length"
    actual = run(
        "field_quality_profile",
        columns,
        deal_records=[*rows, record(deal(0), run_id=2)],
    )
    assert len(actual) == 11 and ("area_sqm", 1, 2, 2, 3, 6, 5) in actual


def test_search_is_capped_only_above_1000_deals(run):
    rows = records(deal(number, deal_date="01/01/2010") for number in range(1_000))
    rows += records(map(deal, range(1_000, 2_001)), neighborhood="B")
    columns = "deals city_search_deals city_search_oldest split_search_deals capped_neighborhoods"
    actual = run("page_cap_coverage", columns, deal_records=rows)
    assert actual == [(2_001, 1_000, date(2020, 2, 1), 2_000, 1)]


def test_yearly_medians_are_computed_from_deals_at_every_rollup_level(run):
    rows = records(
        [deal(1, price="100", area_sqm="10"), deal(2, price="301", area_sqm="10")]
    )
    rows += records(
        [deal(3, price="900", area_sqm=""), deal(4, price="-")], neighborhood="B"
    )
    columns = "level neighborhood deals turnover median_price median_unit_price"
    assert run("yearly_price_stats", columns, deal_records=rows) == [
        ("all", None, 3, 1_301, 301, 20.05),
        ("city", None, 3, 1_301, 301, 20.05),
        ("neighborhood", "A", 2, 401, 200.5, 20.05),
        ("neighborhood", "B", 1, 900, 900, None),
    ]


def test_monthly_trend_fills_gaps_and_uses_12_month_rolling_window(run):
    prices_by_date = {"31/01/2020": "10", "01/12/2020": "30", "15/01/2022": "90"}
    rows = records(
        deal(deal_date=day, price=price, area_sqm="1")
        for day, price in prices_by_date.items()
    )
    columns = "month_start deals deals_12m median_12m year_ratio"
    stats_by_month = {
        f"{row[0]:%Y-%m}": row[1:]
        for row in run("monthly_price_trend", columns, deal_records=rows)
    }
    assert len(stats_by_month) == 25
    assert stats_by_month["2020-12"] == (1, 2, 20, None)
    assert stats_by_month["2021-01"] == (0, 1, 30, 3)
    assert stats_by_month["2021-12"] == (0, 0, None, None)
    assert stats_by_month["2022-01"] == (1, 1, 90, 3)


def test_street_ranking_requires_three_deals_and_ties_on_rounded_median(run):
    prices = {"b": 1_004, "a": 995, "c": 994} | {
        f"cheap {letter}": 10 for letter in "abcdefgh"
    }
    deals = [
        deal(address=f"{street}{suffix}", price=str(price), area_sqm="10")
        for street, price in prices.items()
        for suffix in (" 1", "  22א, rear", " (corner)")
    ]
    deals += [deal(address=f"dear {number}", price="9,999") for number in (1, 2)]
    actual = sorted(
        run(
            "street_price_ranking",
            "place street median_unit_price",
            deal_records=records(deals),
        )
    )
    assert actual[:3] == [(1, "a", 99.5), (2, "b", 100.4), (3, "c", 99.4)]
    assert actual[-1] == (10, "cheap g", 1)


def test_repeat_sales_use_max_daily_price_across_neighborhoods(run):
    sales = [("01/01/2016", "100"), ("01/01/2020", "150"), ("02/01/2020", "200")]
    rows = records(deal(deal_date=day, price=price) for day, price in sales)
    rows += records(
        [deal(parcel="07-1-1", deal_date="01/01/2020", price="200"), deal(2)],
        neighborhood="B",
    )
    columns = "bought_for sold_for days_held price_ratio yearly_log_return"
    assert run("repeat_sales", columns, deal_records=rows) == [
        (100, 200, 1_461, 2, pytest.approx(log(2) / 4)),
        (200, 200, 1, 1, 0),
    ]


def test_property_register_uses_highest_ranked_non_null_value_per_field(run):
    deals = [
        deal(deal_date="01/01/2010", price="900", rooms="2", year_built="1970"),
        deal(price="", rooms="4", area_sqm="70", year_built=""),
        deal(price="500", rooms="", area_sqm="75", year_built="0"),
        deal(deal_date="31/02/2021"),
    ]
    columns = (
        "area_sqm rooms year_built last_price first_sold_on last_sold_on sale_days"
    )
    assert run("property_register", columns, deal_records=records(deals)) == [
        (75, 4, 1970, 500, date(2010, 1, 1), date(2020, 2, 1), 2)
    ]


def test_deals_merge_transitively_when_prices_differ_by_at_most_one_percent(
    spark, run, tmp_path
):
    deals = [
        deal(price="10000", floor="1"),
        deal(price="10201", floor="3"),
        deal(price="10304"),
    ]
    rows = records([*deals, deal(price="0"), deal(parcel="0-0-0"), deal(deal_date="")])
    rows.append(
        record(deal(price="10,100", floor=""), neighborhood="elsewhere", run_id=3)
    )
    rows.append(record(deals[1], run_id=2))
    for _ in range(2):
        sales = run(
            "publish_clean_sales",
            "city price floor deals",
            f"{tmp_path}/out",
            deal_records=rows,
        )
        assert sales == [("City", 10_304, 2, 1), ("unknown", 10_100, 3, 3)]

    deal_sales_df, quarantine_df, report_df = (
        Table(spark, f"{tmp_path}/out/{name}").read()
        for name in ("deal_sales", "quarantine", "report")
    )
    assert collect_sorted_values(deal_sales_df, "sale_neighborhood") == [
        ("A",),
        *[("elsewhere",)] * 3,
    ]
    assert collect_sorted_values(quarantine_df, "reason") == [
        ("no_date",),
        ("no_parcel",),
        ("no_price",),
    ]
    assert report_df.collect() == [(7, 3, 2, 2)]


def test_late_arriving_sale_counts_as_due_but_not_known(run):
    deal_dates = ["01/01/2025", "30/01/2025", "31/01/2025", "01/03/2025", "02/03/2025"]
    oldest, thirty_days_old, late, same_day, future = (
        deal(deal_date=day) for day in deal_dates
    )
    rows = records(
        [same_day, thirty_days_old, oldest], captured_at=datetime(2025, 3, 2)
    )
    rows.append(record(late, tx_idx=1, captured_at=datetime(2025, 3, 1, 23, 59)))
    rows += records(
        [future, late, late | {"price": "1"}, oldest | {"parcel": "8-8-8"}], run_id=2
    )
    actual = run(
        "listing_completeness", "age_months due known completeness", deal_records=rows
    )
    assert actual == [(0, 2, 1, 0.5), (1, 1, 1, 1)]
