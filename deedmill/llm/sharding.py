"""Uniform random shuffling into exact-size shards, using only DataFrame operations."""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.joins import lookup_join
from deedmill.llm.hypergeometric import communication_matrix
from deedmill.llm.rows import split_into_chunks, pack_rows, row_digest, uniform
from deedmill.workspace import stage, get_task_count

# Broadcast the communication matrix up to this many cells (64 MB). Larger ones use a shuffle join.
MAX_BROADCAST_CELLS = 8_000_000

_BUCKETS_PER_TASK = 16


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    The n rows are split into about sqrt(n) partitions. Each is permuted locally and divided into
    one range per shard, with sizes sampled from the hypergeometric distribution. The ranges are
    exchanged and each shard is permuted again, so every row order is equally likely and shard sizes
    differ by at most one row. Shards are sorted in buckets, so no task holds an entire shard.

    Partitioning is by content hash, so the result depends only on the rows and the seed, regardless
    of cluster or retries. Nulls, long texts and duplicate rows are supported, and duplicates are
    placed independently. With fewer rows than shards, the last shards are empty. All columns are
    preserved, except that an existing ``shard`` or ``slot`` is replaced. ``df`` is read twice and
    must be deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = pack_rows(df.drop("shard", "slot"), digest=row_digest())
    digest_counts = stage(hashed.groupBy("digest").agg(F.count("*").alias("n_rows")))
    total_rows, max_copies = digest_counts.agg(F.sum("n_rows"), F.max("n_rows")).first()
    n_partitions = isqrt(total_rows or 0) + 1
    n_tasks = get_task_count(df.sparkSession)
    partition_expr = f"int(pmod(xxhash64(digest, chunk), {n_partitions})) AS partition"

    chunks = split_into_chunks(digest_counts, n_partitions)
    partition_sizes = chunks.groupBy(F.expr(partition_expr)).agg(
        F.sum("n_rows").alias("n_rows")
    )
    matrix = stage(communication_matrix(stage(partition_sizes), shards, seed))
    buckets_per_shard = -(-_BUCKETS_PER_TASK * n_tasks // shards)
    bucket_offsets = (
        matrix.repartition(n_tasks)
        .selectExpr("*", f"explode(sequence(0, bounds[{shards}] - 1)) AS position")
        .transform(_assign_shards, shards, buckets_per_shard, seed)
        .groupBy("shard", "piece")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY shard ORDER BY piece) - count AS base"
        )
    )

    if (max_copies or 0) > n_partitions:
        chunked = _split_skewed_duplicates(hashed, digest_counts, n_partitions)
    else:
        chunked = hashed.selectExpr("*", "0L AS chunk")
    can_broadcast = n_partitions * shards <= MAX_BROADCAST_CELLS
    bucket_window = "PARTITION BY shard, piece ORDER BY draw, partition, position"
    # Every row matches, but an inner join would recompute the digest for its not-null filter.
    return (
        _permute_within_partitions(chunked.selectExpr("*", partition_expr), seed)
        .join(F.broadcast(matrix) if can_broadcast else matrix, "partition", "left")
        .transform(_assign_shards, shards, buckets_per_shard, seed)
        .selectExpr(
            "row", "shard", "piece", f"row_number() OVER ({bucket_window}) - 1 AS rank"
        )
        .join(stage(bucket_offsets), ["shard", "piece"], "left")
        .selectExpr("row.*", "shard", "base + rank AS slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows to new ``shard=N`` Parquet partitions, with file names sorting in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _split_skewed_duplicates(
    hashed: DataFrame, digest_counts: DataFrame, size: int
) -> DataFrame:
    """Add ``chunk``. Rows with over ``size`` copies are deduplicated, then replicated per chunk."""
    hot_keys = stage(digest_counts.filter(F.col("n_rows") > size))
    hot_rows = lookup_join(hashed, hot_keys, ["digest"]).dropDuplicates(["digest"])
    return (
        split_into_chunks(hot_rows, size)
        .repartition(get_task_count(hashed.sparkSession), "digest", "chunk")
        .selectExpr("*", "explode(sequence(1, n_rows))")
        .select("row", "digest", "chunk")
        .unionByName(
            lookup_join(hashed, hot_keys, ["digest"], "left_anti").selectExpr(
                "*", "0L AS chunk"
            )
        )
    )


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add a consecutive ``position`` within each partition, in random order.

    Duplicate rows are numbered first so they hash independently.
    """
    row_key = "digest, chunk, copy"
    copy_expr = (
        "row_number() OVER (PARTITION BY partition, digest, chunk ORDER BY chunk)"
    )
    random_window = (
        f"PARTITION BY partition ORDER BY xxhash64({seed}, {row_key}), {row_key}"
    )
    return (
        df.repartition("partition")
        .selectExpr("*", f"{copy_expr} AS copy")
        .selectExpr(
            "row", "partition", f"row_number() OVER ({random_window}) - 1L AS position"
        )
    )


def _assign_shards(places: DataFrame, shards: int, pieces: int, seed: int) -> DataFrame:
    """Add each position's ``shard``, random sort key (``draw``) and sort bucket (``piece``).

    The shard is found by binary search over ``bounds``. Each bucket covers a range of sort keys.
    """
    steps = ", ".join(str(2**power) for power in reversed(range(shards.bit_length())))
    shard_expr = f"""aggregate(array({steps}), 0,
        (low, step) -> if(get(bounds, low + step) <= position, low + step, low))"""
    sort_key = uniform(str(seed), "partition", "position")
    assigned = places.selectExpr(
        "* EXCEPT (bounds)", f"{shard_expr} AS shard", f"{sort_key} AS draw"
    )
    return assigned.selectExpr("*", f"int(draw * {pieces}) AS piece")
