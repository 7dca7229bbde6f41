"""Jobs that track neighborhoods and deals across runs.

Records are aggregated first, so each window partition has at most one row per run.
"""

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import apply_to_columns, exprs, comma_separated, struct
from deedmill.functions.text import null_as_empty
from deedmill.functions.values import calendar_date, parcel_part
from deedmill.joins import lookup_join
from deedmill.operators.coverage import (
    LISTED_PROPERTY_EXPR,
    get_covered_date_ranges,
    extract_coverage_rows,
)
from deedmill.operators.dedup import (
    first_per_key,
    first_per_key_with_aggregates,
    deduplicate_deals,
    with_key_hash,
)
from deedmill.schema import (
    COLLECTION_ORDER,
    DEAL_KEY,
    PAGE_KEY,
    POSITION_KEY,
    VISIT_KEY,
)
from deedmill.sources.inputs import read_table
from deedmill.workspace import materialize, stage

_ATTRIBUTE_COLUMNS = ("area_sqm", "property_type", "rooms", "floor")
_VISIT_WINDOW = "PARTITION BY neighborhood ORDER BY run_id"
_DEAL_WINDOW = f"PARTITION BY {comma_separated(DEAL_KEY)} ORDER BY run_id"


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-visit counts of records read, duplicates, and existing, added and total deals."""
    records = read_table(spark, data_dir, "deal_records")
    records_read = (
        records.select(*POSITION_KEY)
        .distinct()
        .selectExpr(*VISIT_KEY, "false AS is_deal")
    )
    first_seen = (
        with_key_hash(records).groupBy(*DEAL_KEY).agg(*exprs("min(run_id) AS run_id"))
    )
    running_total = f"sum(added) OVER ({_VISIT_WINDOW})"
    return (
        records_read.union(first_seen.selectExpr(*VISIT_KEY, "true AS is_deal"))
        .groupBy(*VISIT_KEY)
        .agg(*exprs("count_if(NOT is_deal) AS records", "count_if(is_deal) AS added"))
        .selectExpr(
            *VISIT_KEY,
            "records",
            f"{running_total} - added AS existing",
            "added",
            "records - added AS duplicates",
            f"{running_total} AS total",
        )
    )


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each visit's retained, missing, new and reappearing deals against the previous visit."""
    observations = (
        with_key_hash(read_table(spark, data_dir, "deal_records"))
        .select(*DEAL_KEY, "run_id")
        .distinct()
        .selectExpr(*VISIT_KEY, f"lag(run_id) OVER ({_DEAL_WINDOW}) AS last_seen")
    )
    visits = (
        observations.groupBy(*VISIT_KEY, "last_seen")
        .agg(*exprs("count(*) AS n"))
        .groupBy(*VISIT_KEY)
        .agg(
            *exprs(
                "sum(n) AS deals",
                "sum(if(last_seen IS NULL, n, 0)) AS first_seen",
                "max(last_seen) AS nearest_run_id",
                "max_by(n, last_seen) AS from_nearest",
            )
        )
        .selectExpr(
            "*",
            f"lag(run_id) OVER ({_VISIT_WINDOW}) AS previous_run_id",
            f"lag(deals) OVER ({_VISIT_WINDOW}) AS previous_deals",
        )
    )
    retained_count = "if(nearest_run_id = previous_run_id, from_nearest, 0)"
    return visits.filter("previous_run_id IS NOT NULL").selectExpr(
        *VISIT_KEY,
        "previous_run_id",
        f"{retained_count} AS stayed",
        f"previous_deals - {retained_count} AS vanished",
        "first_seen",
        f"deals - first_seen - {retained_count} AS came_back",
    )


def deal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history (SCD type 2) of each deal's area, type, rooms and floor.

    Keep-first deduplication would hide these changes. Only a listing row's primary deal is used,
    since its historical deals just copy these fields. A version is valid from its first run until
    the next version starts, even if the deal is missing from runs in between.
    """
    primary_deals = with_key_hash(
        read_table(spark, data_dir, "deal_records").filter("tx_idx = 0")
    )
    attributes_expr = struct(*apply_to_columns(null_as_empty, _ATTRIBUTE_COLUMNS))
    observations = first_per_key(
        primary_deals, (*DEAL_KEY, "run_id"), COLLECTION_ORDER
    ).selectExpr(*DEAL_KEY, "run_id", f"{attributes_expr} AS description")
    version_starts = observations.selectExpr(
        "*",
        f"description <=> lag(description) OVER ({_DEAL_WINDOW}) AS is_unchanged",
        f"row_number() OVER ({_DEAL_WINDOW}) AS sighting",
        f"count(*) OVER (PARTITION BY {comma_separated(DEAL_KEY)}) + 1 AS past_the_last",
    ).filter("NOT is_unchanged")
    next_version_start = (
        f"coalesce(lead(sighting) OVER ({_DEAL_WINDOW}), past_the_last)"
    )
    return version_starts.selectExpr(
        "neighborhood",
        "key_hash",
        f"row_number() OVER ({_DEAL_WINDOW}) AS version",
        "description.*",
        "run_id AS from_run_id",
        f"lead(run_id) OVER ({_DEAL_WINDOW}) AS to_run_id",
        f"{next_version_start} - sighting AS sightings",
    )


def delisted_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals that were expected in a neighborhood's latest visit but are missing from it.

    The site has removed them or corrected their key fields, but keep-first deduplication retains
    them indefinitely. A primary deal (one with its own listing row) is expected only if its date
    falls in a range that the visit covered without gaps. A deal last seen in a property's history
    is expected only if the visit read that property's details. Neither is reported if the visit
    failed to read those details.
    """
    records = read_table(spark, data_dir, "deal_records")
    latest_visits = stage(
        records.groupBy("neighborhood").agg(*exprs("max(run_id) AS run_id"))
    )
    coverage_rows = materialize(
        extract_coverage_rows(
            lookup_join(records, latest_visits, VISIT_KEY, "left_semi")
        )
    )
    visit_coverage = get_covered_date_ranges(coverage_rows).join(
        latest_visits.withColumnRenamed("run_id", "missing_in_run_id"), "neighborhood"
    )
    properties = coverage_rows.groupBy("neighborhood", "property").agg(
        *exprs("bool_and(has_details) AS has_details")
    )

    observations = with_key_hash(records).selectExpr(
        *POSITION_KEY, "key_hash", "deal_date", f"{LISTED_PROPERTY_EXPR} AS property"
    )
    latest_observations = first_per_key_with_aggregates(
        observations,
        DEAL_KEY,
        ("~run_id", "tx_idx", "page_num", "row_idx"),
        "min(run_id) AS first_run_id",
    ).selectExpr("* EXCEPT (deal_date)", f"{calendar_date('deal_date')} AS deal_date")
    missing = lookup_join(latest_observations, visit_coverage, ["neighborhood"]).filter(
        "run_id < missing_in_run_id"
    )
    is_covered = (
        "exists(covered, days -> deal_date > days.after AND deal_date < days.before)"
    )
    candidates = missing.selectExpr("* EXCEPT (covered)", f"{is_covered} AS is_covered")
    is_expected = f"""if(tx_idx = 0,
        is_covered AND has_details IS NOT FALSE,
        has_details AND {parcel_part("property.parcel", "block")} IS NOT NULL)"""
    return (
        lookup_join(candidates, properties, ["neighborhood", "property"], "left")
        .filter(is_expected)
        .selectExpr(
            "neighborhood",
            "key_hash",
            "deal_date",
            "first_run_id",
            "run_id AS last_run_id",
            "missing_in_run_id",
        )
    )


def revisit_page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per page number, the new deals found on pages that an earlier visit already read.

    Every restart paginates from page 1. The result shows where rereading stops yielding new deals,
    and therefore how low the page limit of a refresh run can be set.
    """
    records = read_table(spark, data_dir, "deal_records")
    first_run_expr = "min(run_id) OVER (PARTITION BY neighborhood, page_num)"
    return (
        records.selectExpr(*PAGE_KEY, "false AS is_new")
        .union(deduplicate_deals(records).selectExpr(*PAGE_KEY, "true"))
        .groupBy(*PAGE_KEY)
        .agg(*exprs("count_if(is_new) AS added"))
        .selectExpr("*", f"run_id > {first_run_expr} AS is_reread")
        .filter("is_reread")
        .groupBy("page_num")
        .agg(
            *exprs(
                "count(*) AS rereads",
                "count_if(added > 0) AS fruitful",
                "sum(added) AS new_deals",
                "avg(added) AS new_deals_per_read",
            )
        )
    )
