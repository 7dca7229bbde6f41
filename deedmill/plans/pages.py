"""Jobs that parse and validate captured pages and plan the next run's requests."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.requests import (
    LISTING_URL,
    build_listing_url,
    extract_requested_id,
    search_text,
)
from deedmill.functions.sql import exprs
from deedmill.joins import lookup_join
from deedmill.operators.dedup import first_per_key
from deedmill.operators.pages import explode_rows, classify_captures, with_table_rows
from deedmill.schema import MAX_PAGES, PAGE_KEY, VISIT_KEY
from deedmill.sources.inputs import read_table


def extract_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table rows of every captured page, with their cell text and expanded details.

    Captures are not filtered by flag or page number, and null or malformed markup yields any rows
    that can be parsed. Captures are deduplicated after parsing to avoid shuffling the markup.
    """
    pages = with_table_rows(read_table(spark, data_dir, "page_captures")).select(
        *PAGE_KEY, "rows"
    )
    return explode_rows(pages.distinct())


def accepted_pages(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return each capture's acceptance status. A visit ends at its first failure, gap or last page."""
    captures = read_table(spark, data_dir, "page_captures")
    return classify_captures(captures, max_pages=max_pages).select(*PAGE_KEY, "status")


def match_capture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each capture to the neighborhood requested by its URL or search text.

    The verdict is ``ok`` if the match is the capture's recorded neighborhood, ``misfiled`` if it
    differs, and ``unknown`` if there is no exact match. Ties resolve to the name that sorts first.
    """
    requests = (
        read_table(spark, data_dir, "page_captures")
        .selectExpr(
            *PAGE_KEY,
            "if(search_text IS NULL, 'id', 'search') AS mode",
            f"coalesce(search_text, {extract_requested_id('url')}) AS requested",
        )
        .distinct()
    )
    request_modes_expr = (
        f"stack(2, 'id', site_id, 'search', {search_text('city', 'neighborhood')})"
    )
    neighborhood_lookup = (
        read_table(spark, data_dir, "neighborhoods")
        .selectExpr("neighborhood", f"{request_modes_expr} AS (mode, requested)")
        .groupBy("mode", "requested")
        .agg(*exprs("min(neighborhood) AS matched"))
    )
    verdict_expr = """CASE
        WHEN matched IS NULL THEN 'unknown'
        WHEN matched = neighborhood THEN 'ok'
        ELSE 'misfiled'
    END"""
    return lookup_join(
        requests, neighborhood_lookup, ["mode", "requested"], "left"
    ).selectExpr(
        *PAGE_KEY, "mode", "requested", "matched", f"{verdict_expr} AS verdict"
    )


def recollection_worklist(
    spark: SparkSession,
    data_dir: str,
    max_pages: int = MAX_PAGES,
    url_template: str = LISTING_URL,
) -> DataFrame:
    """Return each listed neighborhood's latest visit state and its request for the next run.

    Every state except ``complete`` needs a request. ``capped`` means that the results exceed the
    site's page limit, so the neighborhood should be split further.
    """
    pages = classify_captures(
        read_table(spark, data_dir, "page_captures"), max_pages=max_pages
    )
    visits = pages.groupBy(*VISIT_KEY).agg(
        *exprs(
            "count_if(status = 'accepted') AS accepted",
            "bool_or(status = 'accepted' AND next_enabled IS FALSE) AS saw_last_page",
        )
    )
    latest_visits = first_per_key(visits, ["neighborhood"], ["run_id DESC"])
    state_expr = f"""CASE
        WHEN run_id IS NULL THEN 'never'
        WHEN accepted = 0 THEN 'failed'
        WHEN saw_last_page THEN 'complete'
        WHEN accepted = {max_pages} THEN 'capped'
        ELSE 'unfinished'
    END"""
    request_expr = f"coalesce({build_listing_url('site_id', url_template)}, {search_text('city', 'neighborhood')})"
    return (
        read_table(spark, data_dir, "neighborhoods")
        .join(latest_visits, "neighborhood", "left")
        .selectExpr(
            "neighborhood",
            "run_id AS last_run_id",
            "coalesce(accepted, 0) AS pages",
            f"{state_expr} AS state",
            f"CASE WHEN saw_last_page IS NOT TRUE THEN {request_expr} END AS request",
        )
    )
