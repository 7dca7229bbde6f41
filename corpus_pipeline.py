"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. All stages except the last preserve their input columns, regardless
of column names. No stage truncates text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from deedmill.llm.decontamination import drop_contaminated
from deedmill.llm.mixing import mix_sources
from deedmill.llm.near_duplicates import drop_near_duplicates
from deedmill.llm.quality import drop_low_quality
from deedmill.llm.queries import (
    MIX_CONFIG,
    SHARDS,
    fit_quality_model,
    read_corpus_table,
)
from deedmill.llm.rows import word_count
from deedmill.llm.sharding import shuffle_into_shards
from deedmill.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including those with null or blank text.

    Only the text is evaluated, so duplicate rows get the same result and other columns may be null.
    """
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of near-duplicates.

    Documents are linked when their fingerprints differ by at most 4 bits. Identical rows count as
    duplicates, texts without words form one cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words matches its configured weight.

    Upsampled rows keep their doc_id. Null counts as a separate source, and null text as zero words.
    """
    return mix_sources(docs, word_count("text"), MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, unfiltered, into equal-sized shards, adding ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output.

    Each stage's output is staged as Parquet in the shared directory and read by the next stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
