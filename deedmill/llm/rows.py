"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.workspace import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents with null or duplicate ids. Struct equality is null-safe.
DOCUMENT_KEY = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"

# to_json truncates timestamps to milliseconds by default, which would make distinct rows collide.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# monotonically_increasing_id() stores a row counter in this many low bits, below the partition id.
_POSITION_BITS = 33


def word_count(text: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the new columns to avoid name collisions.

    Use ``select("row.*")`` to restore the original rows.
    """
    new_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *new_columns)


def row_digest() -> Column:
    """Return a 128-bit hash of all columns, for identifying exact duplicate rows."""
    return F.substring(
        F.unhex(F.sha2(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS), 256)), 1, 16
    )


def split_into_chunks(counts_df: DataFrame, size: int) -> DataFrame:
    """Split each positive ``n_rows`` into counts of at most ``size``, indexed by ``chunk``."""
    chunks = counts_df.selectExpr(
        "*", f"explode(sequence(0, (n_rows - 1) DIV {size})) AS chunk"
    )
    return chunks.withColumn(
        "n_rows", F.expr(f"least(n_rows - chunk * {size}, {size})")
    )


def with_partition_position(df: DataFrame) -> DataFrame:
    """Add each row's ``partition`` id and its consecutive ``position`` within that partition.

    The result is materialized so downstream steps see the same values even if tasks are retried.
    """
    indexed = df.withColumn("place", F.monotonically_increasing_id()).selectExpr(
        "* EXCEPT (place)",
        f"int(shiftright(place, {_POSITION_BITS})) AS partition",
        f"place & {2**_POSITION_BITS - 1} AS position",
    )
    return stage(indexed, compression="zstd")


def uniform(*keys: str) -> str:
    """Build SQL that hashes ``keys`` to a deterministic pseudorandom number in the open range (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}D)"


def bounded_sample(
    df: DataFrame, key: str, size: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` of ``total_rows`` rows by hashing the unique column ``key``.

    Filtering before the limit avoids having every task send ``size`` rows.
    """
    rand = F.expr(uniform(str(seed), key))
    return (
        df.filter(rand < (2 * size + 64) / max(total_rows, 1))
        .orderBy(rand, key)
        .limit(size)
    )
