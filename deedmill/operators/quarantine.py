"""Map rejected data to the quarantine schema: source, neighborhood, location, reason, raw text."""

from pyspark.sql import DataFrame

from deedmill.functions.file_names import is_checkpoint_name
from deedmill.operators.rows import IS_SKIPPED
from deedmill.sources.checkpoints import IS_READABLE

QUARANTINE_COLUMNS = ("source", "neighborhood", "location", "reason", "raw")


def _to_quarantine_rows(df: DataFrame, **column_exprs: str) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS string) AS {name}"
            for name in QUARANTINE_COLUMNS
        )
    )


def skipped_rows(rows: DataFrame) -> DataFrame:
    """Quarantine listing rows that failed or cannot be opened, with their raw data as JSON."""
    raw_columns = ", ".join(
        name for name in ("cells", "detail_cells", "error") if name in rows.columns
    )
    return _to_quarantine_rows(
        rows.filter(IS_SKIPPED),
        source="'listing_row'",
        neighborhood="neighborhood",
        location="format_string('run %d, page %d, row %d', run_id, page_num, row_idx)",
        reason="outcome",
        raw=f"to_json(struct({raw_columns}))",
    )


def unreadable_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Quarantine parsed checkpoint files that could not be restored."""
    return _to_quarantine_rows(
        checkpoints.filter(f"NOT {IS_READABLE}"),
        source="'checkpoint'",
        neighborhood="neighborhood",
        location="file_name",
        reason="'unreadable'",
    )


def misnamed_checkpoints(files: DataFrame) -> DataFrame:
    """Quarantine misnamed files in the checkpoint directory, which are ignored on restart."""
    return _to_quarantine_rows(
        files.filter(f"NOT {is_checkpoint_name('file_name')}"),
        source="'checkpoint'",
        location="file_name",
        reason="'bad_name'",
    )


def rejected_records(files: DataFrame) -> DataFrame:
    """Quarantine records of parsed CSV files that do not match the header or are truncated."""
    return _to_quarantine_rows(
        files.selectExpr("*", "inline_outer(rejects)").filter("reason IS NOT NULL"),
        source="'csv_record'",
        neighborhood="neighborhood",
        location="file_path",
        reason="reason",
        raw="line",
    )


def invalid_deals(deals: DataFrame) -> DataFrame:
    """Quarantine deals with a rejection ``reason``, with their raw key fields (``as_listed``)."""
    return _to_quarantine_rows(
        deals.filter("reason IS NOT NULL"),
        source="'deal'",
        neighborhood="neighborhood",
        location="key_hash",
        reason="reason",
        raw="to_json(as_listed)",
    )


def failed_writes(failures: DataFrame) -> DataFrame:
    """Return quarantine rows for output files that failed with a file system error."""
    return _to_quarantine_rows(
        failures,
        source="'output_file'",
        location="path",
        reason="'unwritable'",
        raw="error",
    )
