"""Helpers for building small test corpora. All words and texts here are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row document words hashes start size rank position partition draw salt fingerprint found "
    "spans score copies shard slot list block digest payload run count a.b c`d"
).split()

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def random_words(seed, count):
    """Generate ``count`` random words with very few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_paragraphs(seed, num_lines=4):
    """Generate random text formatted as prose, with three sentences per line."""
    sentences = (
        " ".join(random_words(f"{seed} {n}", 6 + n % 7)).capitalize() + "."
        for n in range(3 * num_lines)
    )
    return "\n".join(
        " ".join(next(sentences) for _ in range(3)) for _ in range(num_lines)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_table(rows):
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(spark, table, num_partitions=3):
    """Convert an Arrow table to a DataFrame with extra columns to expose name collisions."""
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def make_documents_df(spark, rows, num_partitions=3):
    return with_conflicting_columns(spark, make_document_table(rows), num_partitions)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
