"""Write web pages to WARC archives, and read archives of any size in parallel."""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deedmill.functions.sql import exprs
from deedmill.joins import lookup_join
from deedmill.llm.batches import text_slices
from deedmill.llm.rows import sanitize_utf8, utf8_bytes
from deedmill.llm.warc_format import (
    ArchiveReader,
    GzipMember,
    encode_record,
    split_message,
)
from deedmill.sources.file_source import list_files
from deedmill.sources.storage import Folder, open_folder
from deedmill.workspace import get_task_count

SUFFIX = ".warc.gz"
MIN_SPLIT_BYTES = 128 * 1024
MAX_SPLIT_BYTES = 64 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * 1024 * 1024
_PAGES_PER_SALT = 200
_RANGES_PER_TASK = 4
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> int:
    """Write ``pages`` (page_id, url, html) to WARC files and return the number of records written.

    ``location`` must not already contain archives. The payload is the UTF-8 encoded HTML, or empty
    if it is null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page_id
    gets a response record, and the others get revisit records that refer to it. Rows tied for the
    smallest ID each get a response record, and null IDs sort last.

    The ID is stored in the ``Page-ID`` header. A missing URL becomes ``about:blank``, and
    characters not allowed in a header are percent-encoded. Other columns are ignored. Payloads are
    never split across records, and empty input writes no files.

    Each task writes one file atomically, and a retried task overwrites its own file.
    """
    folder = open_folder(pages.sparkSession, location)
    if any(file.path.endswith(SUFFIX) for file in folder.files()):
        raise FileExistsError(f"there are already archives at {location}")
    folder.system.create_dir(folder.path)

    hashed_df = pages.select(
        "page_id",
        sanitize_utf8("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*exprs("min(page_id) AS original_id", "count(*) AS n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    counts_df = lookup_join(
        hashed_df, originals_df, ["digest"], "left", _PAGES_PER_SALT
    ).mapInArrow(partial(_write_file, folder, date, level), "n_records long")
    return counts_df.agg(F.sum("n_records")).first()[0] or 0


def read_warc(
    spark: SparkSession, location: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under ``location``. No index is required.

    Files are split into byte ranges of ``split_bytes``, by default small enough to give every task
    work. Each task scans its range for the gzip magic bytes, decodes candidates until it finds a
    valid record, and reads the records that start within the range.

    The output columns are ``path``, the gzip member's ``offset`` and ``length``, ``record_type``,
    ``headers``, ``http_headers`` and the raw ``payload`` as transferred. Both header maps have
    lowercase keys, and ``http_headers`` is null for non-HTTP records. Corrupt bytes produce a row
    of type ``damaged``, and reading resumes after them. Empty files and folders produce no rows.
    """
    folder = open_folder(spark, location)
    if not folder.holds(""):
        raise FileNotFoundError(f"no folder at {location}")
    files_df = list_files(spark, location, recursive=True).where(
        F.col("path").endswith(SUFFIX) & (F.col("size") > 0)
    )
    total_bytes = files_df.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(
        get_task_count(spark), total_bytes // (_RANGES_PER_TASK * MAX_SPLIT_BYTES) + 1
    )
    split_bytes = split_bytes or max(
        total_bytes // (_RANGES_PER_TASK * n_tasks), MIN_SPLIT_BYTES
    )
    splits_df = files_df.selectExpr(
        "path", f"explode(sequence(0, size - 1, {split_bytes})) AS start"
    )
    return splits_df.repartition(n_tasks).mapInArrow(
        partial(_read_ranges, folder, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_file(
    folder: Folder, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for batch_slice in text_slices(batch["payload"])
        for page in batch[batch_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    tmp_path = f"{folder.path}/.{uuid.uuid4().hex}.draft"
    n_records = 0
    with folder.system.open_output_stream(tmp_path, None, _BATCH_BYTES) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page(page, date, level))
            n_records += 1
    folder.system.move(
        tmp_path, f"{folder.path}/part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    )
    yield pa.record_batch({"n_records": [n_records]})


def _encode_page(page: dict, date: str, level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {page['digest']}').urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEAD % len(page["payload"])
    if is_revisit:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original_id"]),
        }
        return encode_record(fields | revisit_fields, http_header, level)
    return encode_record(fields, http_header + page["payload"], level)


def _read_ranges(
    folder: Folder, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        with folder.system.open_input_file(f"{folder.path}/{split['path']}") as file:
            for member in ArchiveReader(file).members(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_as_row(split["path"], member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _as_row(path: str, member: GzipMember) -> dict:
    row = {"path": path, "offset": member.start, "length": member.end - member.start}
    if member.fields is None:
        return row | {"record_type": "damaged"}
    is_http = member.fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(member.block) if is_http else (None, member.block)
    )
    return row | {
        "record_type": member.fields["warc-type"],
        "headers": member.fields,
        "http_headers": http_headers,
        "payload": payload,
    }
