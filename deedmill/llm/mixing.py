"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmill.functions.sql import exprs
from deedmill.joins import lookup_join
from deedmill.llm.rows import (
    split_into_chunks,
    with_partition_position,
    pack_rows,
    row_digest,
    uniform,
)
from deedmill.workspace import stage, get_task_count

# Rows that need more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get weight 0, or a
    sequence cycled over the sources in code point order, nulls last. The target size, ``budget``
    times the input size, is split among the sources by weight. Each source is capped at
    ``max_copies`` times its own size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(self.budget, self.max_copies, *weights) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``allocate_copies`` count, preserving all columns.

    Only sizes are sorted. Full rows are shuffled once, keyed by digest, after map-side
    deduplication. ``docs`` is read twice, so it must be deterministic.
    """
    allocations = _allocate(docs, size, config, row_digest()).filter("copies > 0")
    copy_counts = stage(allocations.groupBy("key").agg(F.sum("copies").alias("n_rows")))
    sampled = (
        pack_rows(docs, key=row_digest())
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    if not copy_counts.filter(F.col("n_rows") > COPIES_PER_TASK).isEmpty():
        n_tasks = get_task_count(docs.sparkSession)
        sampled = split_into_chunks(sampled, COPIES_PER_TASK).repartition(
            n_tasks, "key", "chunk"
        )
    return sampled.selectExpr("row", "explode(sequence(1, n_rows))").select("row.*")


def allocate_copies(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    A document's expected copy count is ``target / source_size``. These counts are accumulated per
    source from a random offset, and a document gets one copy for each integer that the cumulative
    sum crosses at its row. Documents are sorted by size, so a source's sampled size differs from
    its target by at most the size of its largest document. Ranking uses range partitioning, so it
    scales to sources of any size, and the result is independent of the input partitioning.

    A null source is treated as a separate source, null or negative sizes count as 0, and a source
    of size 0 gets no copies. Rows with null ids and duplicate rows each count as a document. Ties
    on size are broken by a hash of the id. Other columns are ignored. Empty input returns no rows.
    """
    return _allocate(docs, size, config, F.col("doc_id")).selectExpr(
        "key AS doc_id", "run.source", "size", "source_size", "target", "copies"
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` to a DataFrame with one ``source`` and its ``source_size`` per row.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Each saturated
    source raises the budget per unit weight for the rest, until a source stays below its cap. The
    maximum budget per unit weight is therefore the final one.
    """
    window_prefix = "ORDER BY try_divide(most, weight) NULLS LAST, source ROWS BETWEEN"
    remaining_budget = f"""{config.budget}D * sum(source_size) OVER ()
        - coalesce(sum(most) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    return (
        sources.withColumn("weight", _source_weight(config.weights))
        .withColumn("most", F.col("source_size") * float(config.max_copies))
        .selectExpr(
            "*", f"try_divide({remaining_budget}, {remaining_weight}) AS per_weight"
        )
        .selectExpr(
            "source",
            "source_size",
            "least(most, weight * coalesce(max(per_weight) OVER (), 0)) AS target",
        )
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]


def _allocate(
    docs: DataFrame, size: Column, config: MixConfig, key: Column
) -> DataFrame:
    """Compute ``copies`` per row. Only ``key`` is passed through, and it also breaks ties."""
    doc_sizes = stage(
        docs.select(
            F.col("source").cast("string"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(config.seed), "doc_id").alias("draw"),
            key.alias("key"),
        )
    )
    # Rows that still tie are interchangeable, so salt by input partition to spread them over tasks.
    sorted_docs = with_partition_position(
        doc_sizes.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*doc_sizes.columns, "origin")
        .sortWithinPartitions(*doc_sizes.columns)
        .select("key", "source", "size")
    ).selectExpr("key", "size", "position", "struct(source, partition) AS run")

    # The expected count is constant within a source, so its prefix sum is a product. This avoids
    # accumulating rounding error.
    return (
        lookup_join(
            sorted_docs, _summarize_partition_runs(sorted_docs, config), ["run"]
        )
        .selectExpr(
            "*",
            "(rank_shift + position) * expected + offset AS sum_before",
            "(rank_shift + position + 1) * expected + offset AS sum_after",
        )
        .selectExpr(
            "*",
            "int(least(floor(sum_after) - floor(sum_before), ceil(expected))) AS copies",
        )
    )


def _summarize_partition_runs(sorted_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling parameters and position-to-rank offset for each (source, partition)."""
    runs = stage(
        sorted_docs.groupBy("run").agg(
            *exprs("count(*) AS n_rows", "min(position) AS first", "sum(size) AS size")
        )
    )
    sources = runs.groupBy("run.source").agg(F.sum("size").alias("source_size"))
    cumulative_rows = "sum(n_rows) OVER (PARTITION BY source ORDER BY run.partition)"
    return runs.join(
        compute_source_targets(sources, config), F.expr("run.source <=> source")
    ).selectExpr(
        "run",
        "source_size",
        "target",
        "coalesce(try_divide(target, source_size), 0) AS expected",
        f"{uniform(str(config.seed), 'source')} AS offset",
        f"{cumulative_rows} - n_rows - first AS rank_shift",
    )
