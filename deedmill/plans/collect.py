"""Collection jobs that build one CSV file per neighborhood from checkpoints and captured pages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deedmill.joins import lookup_join
from deedmill.operators import quarantine
from deedmill.operators.collection import (
    BY_ID,
    BY_SEARCH,
    Collection,
    CollectionMethod,
    collect,
    extend_checkpoints,
    select_pages_to_read,
    summarize,
)
from deedmill.operators.dedup import filter_unseen_deals
from deedmill.operators.rows import HistoryEnd, unnest_deals, with_outcome
from deedmill.schema import FIELDS, MAX_PAGES, POSITION_KEY
from deedmill.session import SMALL_BATCH_SETTINGS, session_defaults
from deedmill.sources.checkpoints import restore, extract_seen_keys
from deedmill.sources.exports import NEIGHBORHOOD_FILE, write_deal_files
from deedmill.sources.file_sink import WriteResult
from deedmill.sources.inputs import read_table
from deedmill.sources.table import Table
from deedmill.workspace import materialize, run_concurrently, new_scratch_path

logger = logging.getLogger(__name__)


def collect_by_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Collect the pages fetched by neighborhood ID into one CSV file per neighborhood.

    Each neighborhood resumes from its latest checkpoint and appends the unseen deals from its
    accepted pages. A new checkpoint is saved if any were added. A neighborhood with no accepted
    pages keeps its existing file. The job is idempotent: a rerun produces the same CSV files, even
    after an interruption. The ``_reports/summary`` and ``_reports/quarantine`` tables are written
    alongside them.

    Returns the exported records with their ``origin``: ``checkpoint`` or ``page``.
    """
    return _collect(spark, data_dir, BY_ID, output_dir, checkpoint_dir, max_pages)


def collect_by_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Like ``collect_by_id``, but for pages found by searching for the city and neighborhood name.

    This also covers neighborhoods without an ID, and continues parsing a property's deal history
    past an entry that is missing only its date.
    """
    return _collect(spark, data_dir, BY_SEARCH, output_dir, checkpoint_dir, max_pages)


def collection_summary(
    spark: SparkSession,
    data_dir: str,
    checkpoint_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the summary of a ``collect_by_id`` dry run, without writing any files."""
    return summarize(read_collection(spark, data_dir, BY_ID, checkpoint_dir, max_pages))


def search_collection_summary(
    spark: SparkSession,
    data_dir: str,
    checkpoint_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the summary of a ``collect_by_search`` dry run, without writing any files."""
    return summarize(
        read_collection(spark, data_dir, BY_SEARCH, checkpoint_dir, max_pages)
    )


def resume_collection(
    spark: SparkSession,
    data_dir: str,
    checkpoint_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Resume from the checkpoints, replay the logged rows and return the new deals.

    A restart begins at page 1, so most of its input has already been seen. Neighborhoods with new
    records get a new checkpoint, so resuming again adds nothing. Unreadable checkpoints are
    recorded in ``_reports/quarantine`` under the checkpoint directory.
    """
    checkpoint_dir = checkpoint_dir or new_scratch_path(spark, "checkpoints")
    checkpoints = restore(spark, data_dir, checkpoint_dir)
    rows = with_outcome(read_table(spark, data_dir, "listing_rows"), max_pages)
    replayed_deals = unnest_deals(rows, HistoryEnd.EMPTY_DATE)
    new_deals = materialize(
        filter_unseen_deals(replayed_deals, extract_seen_keys(checkpoints))
    )
    report = Table(spark, f"{checkpoint_dir}/_reports/quarantine")
    checkpoint_result, _ = run_concurrently(
        spark,
        lambda: extend_checkpoints(checkpoints, new_deals, checkpoint_dir),
        lambda: report.replace(quarantine.unreadable_checkpoints(checkpoints)),
    )
    _report_failures(report, checkpoint_result)
    return new_deals.select(*POSITION_KEY, *FIELDS, "key_hash")


def read_collection(
    spark: SparkSession,
    data_dir: str,
    route: CollectionMethod,
    checkpoint_dir: str | None,
    max_pages: int,
) -> Collection:
    """Compute the result of a collection run, parsing pages and checkpoints only once."""
    neighborhoods = read_table(spark, data_dir, "neighborhoods").filter(route.covers)
    captures = read_table(spark, data_dir, "page_captures")
    with session_defaults(spark, SMALL_BATCH_SETTINGS):
        checkpoints, pages = run_concurrently(
            spark,
            lambda: restore(spark, data_dir, checkpoint_dir),
            lambda: materialize(select_pages_to_read(captures, route, max_pages)),
        )
    return collect(neighborhoods, checkpoints, pages, route, max_pages)


def save_collection(
    collection: Collection,
    output_dir: str,
    checkpoint_dir: str,
    path: str = NEIGHBORHOOD_FILE,
) -> None:
    """Write the CSV files, checkpoints and reports of a collection run.

    ``path`` is a SQL expression for a neighborhood's file path relative to ``output_dir``. Files
    and checkpoints can be written in any order, because restarting from either the old or the new
    checkpoint produces the same records.
    """
    spark = collection.records.sparkSession
    paths = collection.neighborhoods.selectExpr("neighborhood", f"{path} AS path")
    deals = lookup_join(collection.records, paths, ["neighborhood"])
    summary = Table(spark, f"{output_dir}/_reports/summary")
    report = Table(spark, f"{output_dir}/_reports/quarantine")
    quarantined = quarantine.skipped_rows(collection.skipped).union(
        quarantine.unreadable_checkpoints(collection.checkpoints)
    )

    def write_files_and_summary() -> WriteResult:
        result = write_deal_files(deals, output_dir, ["place"])
        failed_writes = paths.join(result.failures(), "path") if result.failed else None
        counts = summary.replace(summarize(collection, failed_writes))
        _log_collection_totals(counts)
        return result

    export_result, checkpoint_result, _ = run_concurrently(
        spark,
        write_files_and_summary,
        lambda: extend_checkpoints(
            collection.checkpoints, collection.added, checkpoint_dir
        ),
        lambda: report.replace(quarantined),
    )
    _report_failures(report, export_result, checkpoint_result)


def _log_collection_totals(summary: DataFrame) -> None:
    totals = (
        f"max({name}) FILTER (WHERE status = 'total')"
        for name in ("records", "added", "duplicates", "removed")
    )
    logger.info(
        "collected %d unique records (%d new, %d duplicates, %d removed); %d neighborhoods failed",
        *summary.selectExpr(
            *totals, "count_if(status IN ('failed', 'unwritable'))"
        ).first(),
    )


def _report_failures(report: Table, *results: WriteResult) -> None:
    for result in results:
        if result.failed:
            logger.warning(
                "%d file(s) could not be written; see the quarantine", result.failed
            )
            report.append(quarantine.failed_writes(result.failures()))


def _collect(
    spark: SparkSession,
    data_dir: str,
    route: CollectionMethod,
    output_dir: str | None,
    checkpoint_dir: str | None,
    max_pages: int,
) -> DataFrame:
    checkpoint_dir = checkpoint_dir or new_scratch_path(spark, "checkpoints")
    collection = read_collection(spark, data_dir, route, checkpoint_dir, max_pages)
    save_collection(
        collection, output_dir or new_scratch_path(spark, "exports"), checkpoint_dir
    )
    return collection.records.select("neighborhood", *FIELDS, "origin")
