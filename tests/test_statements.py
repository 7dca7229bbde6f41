"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from deedmill.jobs import JOBS
from deedmill.statements import load_statement, list_statement_names
from tests.support.compare import assert_same_rows, collect_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]

JOBS_WITH_LOOKUPS = """
    collect_by_id collect_by_search collection_summary search_collection_summary resume_collection
    combine_city_csvs combine_collected_folder refresh_city_datasets csv_column_types
    export_neighborhood_csvs match_capture_requests key_collisions citywide_unique_deals
    overlapping_neighborhoods delisted_deals reconcile_csvs_with_checkpoints
    consolidate_deal_sources restore_checkpoint_records restore_seen_keys
    salvage_checkpoint_records repair_checkpoints checkpoint_retention_plan publish_clean_sales
    listing_completeness page_cap_coverage yearly_price_stats monthly_price_trend price_outliers
    street_price_ranking repeat_sales_index building_clusters approx_distinct_deals
    approx_price_bands price_model neighborhood_segments
""".split()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, load_statement(name))
    assert expected, "the data must give the job something to find"
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_output_is_unchanged_without_broadcast_joins(spark, odd_dir, request, name):
    def run_job():
        # Segment IDs are arbitrary cluster labels, so exclude them from the comparison.
        return collect_rows(JOBS[name](spark, odd_dir).drop("segment"))

    expected = (
        run_sql(odd_dir, load_statement(name)) if name in JOBS_WITH_SQL else run_job()
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(run_job(), expected)


def test_loading_unknown_statement_raises():
    with pytest.raises(KeyError):
        load_statement("no_such_job")
