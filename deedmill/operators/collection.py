"""Incremental collection: append newly scraped deals to each neighborhood's checkpoint."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation

from deedmill.functions.file_names import (
    format_checkpoint_name,
    increment_counter,
    next_timestamp,
)
from deedmill.functions.requests import search_text
from deedmill.functions.sql import apply_to_columns, exprs, comma_separated
from deedmill.joins import lookup_join
from deedmill.operators.dedup import deduplicate_by_fields, filter_unseen_deals
from deedmill.operators.pages import explode_rows, classify_captures, with_table_rows
from deedmill.operators.rows import (
    IS_SKIPPED,
    HistoryEnd,
    history_length,
    unnest_deals,
    with_outcome,
)
from deedmill.schema import COLLECTION_ORDER, DEAL_KEY, FIELDS, PAGE_KEY
from deedmill.sources.checkpoints import (
    extract_seen_keys,
    extract_records,
    write_checkpoints,
)
from deedmill.sources.file_sink import WriteResult
from deedmill.workspace import materialize, run_concurrently, stage


@dataclass(frozen=True)
class CollectionMethod:
    """A method of navigating to a neighborhood's pages.

    ``covers`` is a SQL predicate for the neighborhoods that support the method, and ``captures``
    for the pages captured with it. ``typed`` is a SQL expression for the expected search text.
    """

    covers: str
    captures: str
    typed: str
    history_end: HistoryEnd


BY_ID = CollectionMethod(
    covers="site_id IS NOT NULL",
    captures="search_text IS NULL",
    typed="''",
    history_end=HistoryEnd.EMPTY_DATE,
)
BY_SEARCH = CollectionMethod(
    covers="true",
    captures="search_text IS NOT NULL",
    typed=search_text("city", "neighborhood"),
    history_end=HistoryEnd.EMPTY_PAIR,
)


@dataclass(frozen=True)
class Collection:
    """The intermediate DataFrames of a collection session, used to derive all its outputs.

    ``reached`` has the number of records read (``met``) per neighborhood, and ``skipped`` has the
    rows that produced no record because of an error. ``added`` has the records not yet seen in
    ``checkpoints``, and ``records`` has the full contents of the neighborhood output files.
    """

    neighborhoods: DataFrame
    checkpoints: DataFrame
    reached: DataFrame
    skipped: DataFrame
    added: DataFrame
    records: DataFrame


def select_pages_to_read(
    captures: DataFrame, method: CollectionMethod, max_pages: int
) -> DataFrame:
    """Return the accepted pages for ``method``, with their ``rows`` and search text (``typed``).

    Classification uses all pages of a visit, but only the matching pages are parsed. Parsing runs
    before any shuffle because the rows are much smaller than the HTML.
    """
    parse_condition = (
        f"{method.captures} AND loaded AND page_num BETWEEN 1 AND {max_pages}"
    )
    parsed = with_table_rows(captures, parse_condition)
    pages = classify_captures(
        parsed,
        "search_text",
        "rows",
        max_pages=max_pages,
        known_table="rows IS NOT NULL",
    )
    accepted = pages.filter("status = 'accepted' AND rows IS NOT NULL")
    return accepted.selectExpr(*PAGE_KEY, "rows", "coalesce(search_text, '') AS typed")


def collect(
    neighborhoods: DataFrame,
    checkpoints: DataFrame,
    pages: DataFrame,
    method: CollectionMethod,
    max_pages: int,
) -> Collection:
    """Build a collection from restored checkpoints and the output of ``select_pages_to_read``.

    Both inputs must be materialized. Only neighborhoods with a page appear in ``records``. A final
    exact-match deduplication removes rows only if a checkpoint had duplicates or missing keys.
    """
    requests = neighborhoods.selectExpr("neighborhood", f"{method.typed} AS typed")
    pages = lookup_join(pages, requests, ["neighborhood", "typed"], "left_semi")
    scraped_deals = unnest_deals(
        with_outcome(explode_rows(pages), max_pages), method.history_end
    )
    added, page_stats = run_concurrently(
        pages.sparkSession,
        lambda: materialize(
            filter_unseen_deals(scraped_deals, extract_seen_keys(checkpoints))
        ),
        lambda: stage(_aggregate_page_stats(pages, method.history_end, max_pages)),
    )
    reached = page_stats.filter("skipped IS NULL").select("neighborhood", "met")
    skipped = page_stats.filter("skipped IS NOT NULL").select("skipped.*")
    restored = lookup_join(
        checkpoints, reached, ["neighborhood"], "left_semi", rows_per_salt=1
    )
    combined = _union_restored_and_added(restored, added).drop("key_hash")
    records = materialize(deduplicate_by_fields(combined, ["place"]))
    return Collection(neighborhoods, checkpoints, reached, skipped, added, records)


def _aggregate_page_stats(
    pages: DataFrame, history_end: HistoryEnd, max_pages: int
) -> DataFrame:
    """Aggregate everything the reports need so that they do not rescan the pages.

    Returns one row per neighborhood with its record count (``met``), plus one per ``skipped`` row.
    """
    # Add a null header row to empty tables so that their neighborhoods count as reached.
    padded_pages = pages.selectExpr(
        *PAGE_KEY, "if(size(rows) > 0, rows, array(NULL)) AS rows"
    )
    return (
        with_outcome(explode_rows(padded_pages), max_pages)
        .selectExpr("*", f"CASE WHEN {IS_SKIPPED} THEN struct(*) END AS skipped")
        .groupBy("neighborhood", "skipped")
        .agg(*exprs(f"sum(if(is_usable, 1 + {history_length(history_end)}, 0)) AS met"))
    )


def _union_restored_and_added(checkpoints: DataFrame, added: DataFrame) -> DataFrame:
    """Union restored and added records, with their ``origin`` and a ``place`` sort key.

    Restored records sort first. Only added records have a ``key_hash``, because a checkpoint's keys
    cannot be derived from its records.
    """
    restored = extract_records(checkpoints, "block").selectExpr(
        "neighborhood",
        *FIELDS,
        "'checkpoint' AS origin",
        "array(0, block, record_num) AS place",
    )
    appended = added.selectExpr(
        *DEAL_KEY,
        *FIELDS,
        "'page' AS origin",
        f"array(1, {comma_separated(COLLECTION_ORDER)}) AS place",
    )
    return restored.unionByName(appended, allowMissingColumns=True)


def extend_checkpoints(
    checkpoints: DataFrame, added: DataFrame, checkpoint_dir: str
) -> WriteResult:
    """Write a full checkpoint with an incremented counter for each neighborhood with new records.

    Existing files are not modified. A restart loads the file whose name sorts last, so if the new
    name would not sort after the latest one, the write is skipped and reported as a failure.
    """
    name_expr = format_checkpoint_name(
        "neighborhood", next_timestamp("last.stamp"), increment_counter("last.counter")
    )
    previous = checkpoints.selectExpr(
        "neighborhood", "struct(file_name, stamp, counter) AS last"
    )
    naming_failures = Observation()
    file_names = stage(
        added.selectExpr("neighborhood", "true AS gained")
        .unionByName(previous, allowMissingColumns=True)
        .groupBy("neighborhood")
        .agg(*exprs("bool_or(gained) AS gained", "max(last) AS last"))
        .filter("gained")
        .selectExpr("neighborhood", f"{name_expr} AS file_name", "last")
        .selectExpr(
            "* EXCEPT (last)", "(file_name <= last.file_name) IS TRUE AS is_dead_end"
        )
        .observe(naming_failures, *exprs("count_if(is_dead_end) AS count"))
    )
    entries = _union_restored_and_added(checkpoints, added).unionByName(
        extract_seen_keys(checkpoints).select(*DEAL_KEY), allowMissingColumns=True
    )
    valid_names = file_names.filter("NOT is_dead_end")
    result = write_checkpoints(
        lookup_join(entries, valid_names, ["neighborhood"]), checkpoint_dir
    )
    skipped_files = file_names.filter("is_dead_end").selectExpr(
        "file_name", "NULL", "'no later name is left'"
    )
    return WriteResult(
        result.files.union(skipped_files),
        result.failed + naming_failures.get.get("count", 0),
    )


def summarize(
    collection: Collection, write_failures: DataFrame | None = None
) -> DataFrame:
    """Return the status and record counts per neighborhood, plus a row with status ``total``.

    ``records`` is ``existing + added - removed``, where ``removed`` counts rows dropped by the
    final deduplication. ``duplicates`` counts records that were read but already seen. The status
    is ``failed`` if a neighborhood has no accepted page, and ``unwritable`` if it is in
    ``write_failures`` because of a file system error.
    """
    counts = _count_by_neighborhood(
        {
            "listed": collection.neighborhoods,
            "reached": collection.reached,
            "existing": extract_records(collection.checkpoints),
            "met": collection.reached,
            "added": collection.added,
            "kept": collection.records,
            "unwritten": (
                collection.records.limit(0)
                if write_failures is None
                else write_failures
            ),
        }
    )
    status = """CASE
        WHEN reached = 0 THEN 'failed'
        WHEN kept = 0 THEN 'empty'
        WHEN unwritten > 0 THEN 'unwritable'
        ELSE 'written'
    END"""
    metrics = {
        "existing": "existing",
        "added": "added",
        "duplicates": "met - added",
        "removed": "if(reached = 0, 0, existing + added - kept)",
        "records": "if(reached = 0, existing, kept)",
    }
    summary_rows = counts.filter("listed > 0").selectExpr(
        f"stack(2, neighborhood, {status}, NULL, 'total') AS (neighborhood, status)",
        *apply_to_columns(metrics.get, metrics),
    )
    default_total = counts.sparkSession.sql("SELECT 'total' AS status")
    return (
        summary_rows.unionByName(default_total, allowMissingColumns=True)
        .groupBy("neighborhood", "status")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in metrics)))
    )


def _count_by_neighborhood(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per neighborhood in each source, returning a column named after each source.

    If a source already has that column, it is treated as pre-aggregated and the column is summed.
    """
    tagged = (
        df.selectExpr(
            "neighborhood",
            f"'{name}' AS source",
            f"{name if name in df.columns else '1L'} AS n",
        )
        for name, df in sources.items()
    )
    counts = exprs(*(f"sum(if(source = '{name}', n, 0)) AS {name}" for name in sources))
    return reduce(DataFrame.union, tagged).groupBy("neighborhood").agg(*counts)
