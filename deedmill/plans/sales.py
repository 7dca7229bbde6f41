"""Jobs on actual sales, each of which the site may list as several deals."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.sql import pushdown_barrier, exprs
from deedmill.functions.values import calendar_date, parcel_part
from deedmill.joins import lookup_join
from deedmill.operators import quarantine
from deedmill.operators.cities import with_city
from deedmill.operators.dedup import first_per_key_with_aggregates, with_key_hash
from deedmill.operators.sales import (
    SALE_ATTRIBUTES,
    SALE_KEY,
    INVALID_REASON_EXPR,
    merge_sales,
    with_sale_key,
)
from deedmill.operators.typed import PROPERTY_KEY, UNIT_PRICE, to_typed_deals
from deedmill.schema import COLLECTION_ORDER, DEAL_KEY, KEY_FIELDS, VISIT_KEY
from deedmill.sources.inputs import read_table
from deedmill.sources.table import Table
from deedmill.workspace import materialize, run_concurrently, new_scratch_path, stage

logger = logging.getLogger(__name__)

DAYS_PER_MONTH = 30


def publish_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the analytics dataset: one row per actual sale, with lineage to its source deals.

    Deals with the same property and date are merged into one sale, regardless of neighborhood, if
    each price is within 1% of the next. Each value comes from the most recently collected deal that
    has one. Writes ``sales`` (also returned), ``deal_sales`` (the deal-to-sale mapping),
    ``quarantine`` (deals without a parcel, date or price) and ``report``. A rerun overwrites these
    tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "sales")
    records = with_key_hash(
        read_table(spark, data_dir, "deal_records").drop("captured_at")
    )
    deduplicated = first_per_key_with_aggregates(
        records, DEAL_KEY, COLLECTION_ORDER, "max(run_id) AS last_run_id"
    )
    raw_deals = deduplicated.selectExpr(
        "*", f"struct({', '.join(KEY_FIELDS)}) AS as_listed"
    )
    typed_deals = to_typed_deals(raw_deals, carried=("last_run_id", "as_listed"))
    deals = stage(typed_deals).selectExpr("*", f"{INVALID_REASON_EXPR} AS reason")
    linked_deals = stage(
        with_sale_key(deals.filter("reason IS NULL").drop("as_listed", "reason"))
    )

    sales_with_city = with_city(
        merge_sales(linked_deals), read_table(spark, data_dir, "neighborhoods")
    )
    merged_sales = stage(sales_with_city.selectExpr("*", f"{UNIT_PRICE} AS unit_price"))
    id_columns = ("city", "neighborhood", "key_hash", *PROPERTY_KEY, "deal_date")
    sale_ids = merged_sales.selectExpr(
        *SALE_KEY, *(f"{name} AS sale_{name}" for name in DEAL_KEY)
    )
    tables = {
        "sales": merged_sales.select(
            *id_columns, *SALE_ATTRIBUTES, "unit_price", "deals"
        ),
        "deal_sales": lookup_join(linked_deals, sale_ids, SALE_KEY).select(
            "neighborhood", "key_hash", "sale_neighborhood", "sale_key_hash"
        ),
        "quarantine": quarantine.invalid_deals(deals),
        "report": _publication_counts(deals, merged_sales),
    }
    sales, _, _, report = run_concurrently(
        spark,
        *(
            lambda name=name: Table(spark, f"{output_dir}/{name}").replace(tables[name])
            for name in tables
        ),
    )
    logger.info("published: %s", report.first().asDict())
    return sales


def _publication_counts(deals: DataFrame, sales: DataFrame) -> DataFrame:
    combined = deals.select("reason").unionByName(
        sales.select("deals"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "count_if(deals IS NULL) AS deals_read",
        "count(reason) AS deals_set_aside",
        "coalesce(sum(deals - 1), 0) AS deals_merged",
        "count(deals) AS sales_written",
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sales already collected, by city and sale age in months.

    The site lists deals with a lag, so recent months are undercounted. For every visit except a
    neighborhood's latest, ``due`` counts the sales found by any visit that are dated after this
    visit's oldest sale and no later than the visit date. ``known`` counts those collected by this
    or an earlier run. Visits are joined to daily counts rather than individual sales, and only for
    the months they span.
    """
    sale_exprs = {
        part: parcel_part("if(tx_idx = 0, parcel, NULL)", part) for part in PROPERTY_KEY
    }
    sale_exprs["sold"] = (
        f"unix_date({calendar_date('if(tx_idx = 0, deal_date, NULL)')})"
    )
    observations = materialize(
        read_table(spark, data_dir, "deal_records")
        .selectExpr(
            *VISIT_KEY,
            "unix_date(date(captured_at)) AS day",
            pushdown_barrier(**sale_exprs),
        )
        .selectExpr("* EXCEPT (sold)", "if(block IS NULL, NULL, sold) AS sold")
    )
    daily_counts_by_month = (
        observations.filter("sold IS NOT NULL")
        .groupBy("neighborhood", *sale_exprs)
        .agg(*exprs("min(run_id) AS first_run_id"))
        .groupBy("neighborhood", "sold", "first_run_id")
        .agg(*exprs("count(*) AS sales"))
        .groupBy("neighborhood", *exprs(f"floor(sold / {DAYS_PER_MONTH}) AS month"))
        .agg(*exprs("collect_list(struct(sold, first_run_id, sales)) AS days"))
    )
    month_range_expr = (
        f"sequence(floor(oldest / {DAYS_PER_MONTH}), floor(day / {DAYS_PER_MONTH}))"
    )
    visits = (
        observations.groupBy(*VISIT_KEY)
        .agg(*exprs("min(day) AS day", "min(sold) AS oldest"))
        .selectExpr("*", "max(run_id) OVER (PARTITION BY neighborhood) AS last_run_id")
        .filter("run_id < last_run_id AND oldest < day")
    )
    visits_with_city = with_city(
        visits, read_table(spark, data_dir, "neighborhoods")
    ).repartition(*VISIT_KEY)
    visit_months = visits_with_city.selectExpr(
        "*", f"explode({month_range_expr}) AS month"
    )
    return (
        lookup_join(visit_months, daily_counts_by_month, ["neighborhood", "month"])
        .selectExpr("city", "run_id", "day", "oldest", "inline(days)")
        .filter("sold > oldest AND sold <= day")
        .groupBy(
            "city", *exprs(f"int((day - sold) DIV {DAYS_PER_MONTH}) AS age_months")
        )
        .agg(
            *exprs(
                "sum(sales) AS due",
                "sum(if(first_run_id <= run_id, sales, 0)) AS known",
            )
        )
        .selectExpr("*", "known / due AS completeness")
    )
