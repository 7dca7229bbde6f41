"""Test lossless WARC round trips at any split boundary. All pages and corruption are synthetic."""

import gzip
import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from deedmill.llm.queries import archived_pages
from deedmill.llm.statements import ARCHIVED_PAGES
from deedmill.llm.warc import read_warc, write_warc
from deedmill.llm.warc_format import GZIP_MAGIC, ArchiveReader, encode_record
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_values

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EDGE_CASE_PAGES = [
    (1, "http://a.example/\r\nWARC-Type: forged", "é" * 50),
    (2, None, "é" * 50),
    (None, "http://a.example/ü", "é" * 50),
    (3, "", "x" * 99),
    (4, "", "x" * 99),
    (5, "http://b.example/", None),
    (6, "http://b.example/", ""),
    (7, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\x00" * 20),
    (7, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\x00" * 20),
    (8, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\x00" * 20),
    (9, "http://d.example/", random.Random(0).randbytes(1_500_000).hex()),
]


def make_page_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )


def make_warc_record(record_id, block, level=6):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{record_id}>",
        "WARC-Date": "2020",
    }
    return encode_record(fields, block, level)


def read_in_splits(content, split_bytes):
    return [
        member
        for start in range(0, len(content), split_bytes)
        for member in ArchiveReader(pa.BufferReader(content)).members(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 97, 10_000])
def test_records_are_read_exactly_once_despite_gzip_magic_in_payloads(split_bytes):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        make_warc_record(0, b"nested"),
        b"plain",
    ]
    members = [make_warc_record(i, block, level=0) for i, block in enumerate(blocks)]
    parsed_members = read_in_splits(b"".join(members), split_bytes)
    assert [member.block for member in parsed_members] == blocks
    assert [member.end for member in parsed_members] == list(
        accumulate(map(len, members))
    )


@pytest.mark.parametrize("split_bytes", [9_001, 65_536, 200_000])
def test_large_nested_archive_is_not_parsed_as_records(split_bytes):
    rng = random.Random(0)
    plain_blocks = [rng.randbytes(900) for _ in range(200)]
    nested_archive = b"".join(
        make_warc_record(i, rng.randbytes(900)) for i in range(300)
    )
    blocks = [*plain_blocks, nested_archive, *plain_blocks]
    content = b"".join(
        make_warc_record(i, block, level=0) for i, block in enumerate(blocks)
    )
    assert [member.block for member in read_in_splits(content, split_bytes)] == blocks


@pytest.mark.parametrize("split_bytes", [1, 50, 10_000])
def test_corruption_is_reported_once_and_reading_continues(split_bytes):
    a, b, c, d = (make_warc_record(i, b"block %d" % i) for i in range(4))
    wrong_checksum = b[:-8] + bytes(4) + b[-4:]
    content = b"noise" + a + wrong_checksum + c + d[:-9]
    parsed_members = read_in_splits(content, split_bytes)
    assert [member.fields and member.block for member in parsed_members] == [
        None,
        b"block 0",
        None,
        b"block 2",
        None,
    ]
    assert sum(member.end - member.start for member in parsed_members) == len(content)


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    pages_df = with_conflicting_columns(spark, make_page_table(EDGE_CASE_PAGES))
    assert write_warc(pages_df, str(tmp_path)) == len(EDGE_CASE_PAGES)
    unsplit_rows, split_rows = (
        read_warc(spark, str(tmp_path), size).collect() for size in (10**9, 40_000)
    )
    assert sorted(unsplit_rows) == sorted(split_rows)

    rows_by_id = {row.headers["warc-record-id"]: row for row in unsplit_rows}
    restored = [
        (
            row.headers.get("page-id"),
            rows_by_id.get(row.headers.get("warc-refers-to"), row).payload,
        )
        for row in unsplit_rows
    ]
    expected = [
        (page_id and str(page_id), (html or "").encode())
        for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    revisits = [
        row.headers.get("page-id")
        for row in unsplit_rows
        if row.record_type != "response"
    ]
    assert sorted(revisits, key=repr) == ["2", "8", None]
    for file in tmp_path.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_task_retry_does_not_write_duplicates(spark, tmp_path, configure):
    @F.udf("string", useArrow=False)
    def flaky_url_udf(page_id):
        if page_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return "http://a.example/"

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    pages_df = spark.range(1_000, numPartitions=2).selectExpr(
        "id AS page_id", "string(id) AS html"
    )
    write_warc(pages_df.withColumn("url", flaky_url_udf("page_id")), str(tmp_path))
    payloads = [int(row.payload) for row in read_warc(spark, str(tmp_path)).collect()]
    assert sorted(payloads) == list(range(1_000))


def test_reads_third_party_archives(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nWARC-Date: 2020\r\nWARC-Record-ID: <a:b>\r\n"
    with gzip.open(tmp_path / "_named.warc.gz", "wb") as file:
        file.write(header + b"Content-Length: 2\r\n\r\nhi\r\n\r\n")
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_values(
        records_df, "record_type", "http_headers", "payload"
    ) == [("warcinfo", None, b"hi")]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_match_sql_on_edge_cases(spark, tmp_path, rows):
    pq.write_table(make_page_table(rows), tmp_path / "pages.parquet")
    assert_same_rows(
        archived_pages(spark, str(tmp_path)), run_sql(tmp_path, "pages", ARCHIVED_PAGES)
    )


def test_archived_pages_match_sql_on_sample_corpus(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir), run_sql(sample_dir, "pages", ARCHIVED_PAGES)
    )
