"""Jobs that parse deduplicated deals into typed columns and measure their completeness."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import exprs, comma_separated, literal
from deedmill.functions.text import clean_text
from deedmill.operators.dedup import top_n_per_key, deduplicate_deals
from deedmill.operators.typed import FIELD_PARSERS
from deedmill.plans.deals import read_city_deals, read_typed_deals
from deedmill.schema import FIELDS, MAX_PAGES, ROWS_PER_PAGE
from deedmill.sources.inputs import read_table
from deedmill.sources.table import Table
from deedmill.workspace import materialize, new_scratch_path


def typed_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated deals to a table with parsed dates, numbers and parcel numbers.

    Malformed values become null; they never fail the job or cause a row to be dropped.
    """
    table = Table(spark, output_dir or new_scratch_path(spark, "typed"))
    return table.replace(read_typed_deals(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, blank, usable and unusable values per neighborhood and field, after deduplication.

    Values are grouped first, so each distinct value of a field is parsed once per neighborhood.
    """
    fields_by_parser = defaultdict(list)
    for field, parser in FIELD_PARSERS.items():
        fields_by_parser[parser].append(literal(field))
    is_usable = " OR ".join(
        f"{parser(f'if(field IN ({comma_separated(fields)}), text, NULL)')} IS NOT NULL"
        for parser, fields in fields_by_parser.items()
    )
    quality_expr = f"""CASE
        WHEN {is_usable} THEN 'usable'
        WHEN text IS NULL THEN 'absent'
        WHEN {clean_text("text")} = '' THEN 'blank'
        ELSE 'unusable'
    END"""
    count_exprs = (
        f"sum(if(quality = '{name}', count, 0)) AS {name}"
        for name in ("absent", "blank", "usable", "unusable")
    )
    return (
        deduplicate_deals(read_table(spark, data_dir, "deal_records"))
        .unpivot("neighborhood", list(FIELDS), "field", "text")
        .groupBy("neighborhood", "field", "text")
        .count()
        .selectExpr("*", f"{quality_expr} AS quality")
        .groupBy("neighborhood", "field")
        .agg(
            *exprs(
                *count_exprs,
                "count(text) AS distinct_values",
                "max(length(text)) AS max_length",
            )
        )
    )


def page_cap_coverage(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Compare the deal coverage of one search per city with that of one search per neighborhood.

    A search returns only the newest deals, up to the page limit. ``capped_neighborhoods`` counts the
    neighborhoods that exceed this limit on their own.
    """
    max_results = max_pages * ROWS_PER_PAGE
    sort_order = ("deal_date DESC NULLS LAST", "key_hash")
    deals = materialize(
        read_city_deals(spark, data_dir).select(
            "city", "neighborhood", "key_hash", "deal_date"
        )
    )
    city_deals = deals.groupBy("city", "key_hash").agg(
        *exprs("max(deal_date) AS deal_date")
    )
    totals = city_deals.groupBy("city").agg(*exprs("count(*) AS deals"))
    city_coverage = (
        top_n_per_key(city_deals, ["city"], sort_order, max_results)
        .groupBy("city")
        .agg(
            *exprs(
                "count(*) AS city_search_deals", "min(deal_date) AS city_search_oldest"
            )
        )
    )
    split_coverage = (
        top_n_per_key(deals, ["neighborhood"], sort_order, max_results)
        .groupBy("city")
        .agg(*exprs("count(DISTINCT key_hash) AS split_search_deals"))
    )
    capped_counts = (
        deals.groupBy("city", "neighborhood")
        .count()
        .groupBy("city")
        .agg(*exprs(f"count_if(count > {max_results}) AS capped_neighborhoods"))
    )
    return (
        totals.join(city_coverage, "city")
        .join(split_coverage, "city")
        .join(capped_counts, "city")
    )
