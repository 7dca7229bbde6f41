"""Jobs that run each corpus operator on a data directory with its production parameters.

The directory holds ``NAME.parquet`` for ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html). Each job requires only the tables it reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.joins import lookup_join
from deedmill.llm.decontamination import find_contamination
from deedmill.llm.mixing import MixConfig, allocate_copies
from deedmill.llm.near_duplicates import cluster_near_duplicates
from deedmill.llm.neighbors import search
from deedmill.llm.personal_data import PII_TYPES, find_personal_data
from deedmill.llm.quality import MIN_SCORE, QualityModel, train_quality_model
from deedmill.llm.rows import utf8_bytes, word_count
from deedmill.llm.sharding import shuffle_into_shards
from deedmill.llm.substrings import deduplicate_substrings
from deedmill.llm.tokens import SENTENCES, Vocabulary, count_section_tokens
from deedmill.llm.vector_index import build_index
from deedmill.llm.warc import read_warc, write_warc
from deedmill.sources.inputs import table_path
from deedmill.workspace import new_scratch_path, stage

SHARDS = 40
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)

# Bytes per record in a shard file, excluding the text.
RECORD_OVERHEAD_BYTES = 16

# Selects the 20% of documents held out to evaluate the quality model.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the directory's labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find each query vector's ``k`` nearest neighbors by inner product, excluding itself.

    The queries are the vectors whose id is a multiple of ``query_every``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents, with the matched benchmark item, its position and similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it is in the holdout set."""
    assessment = fit_quality_model(spark, data_dir).assess("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", assessment.alias("found")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "found.score",
        f"int(found.score >= {MIN_SCORE}D) AS predicted",
        "found.good_share",
        "size(found.line_scores) AS n_lines",
        "size(filter(found.line_scores, good -> good < 0.5)) AS n_bad_lines",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's record metadata.

    Revisit records take their payload size and digest from the response they refer to.
    """
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = stage(
        read_warc(spark, output_dir).selectExpr(
            "bigint(headers['page-id']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
        )
    )
    responses = records.filter("record_type != 'revisit'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def sentence_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_section_tokens(docs, Vocabulary.load(vocabulary), SENTENCES)


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum.

    ``law`` is always ``rows``: shard sizes differ by at most one row. Changing the shard count
    reshuffles all documents, so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return deduplicate_substrings(docs, length).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, and its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return allocate_copies(docs, word_count("text"), MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the unobfuscated ones."""

    def format_spans_sql(spans_col: str) -> str:
        formatted = (
            f"transform({spans_col}, it -> concat_ws(':', it.kind, it.start, it.end))"
        )
        return f"array_join({formatted}, ',')"

    pii_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return pii_df.selectExpr(
        "*", "filter(spans, it -> NOT it.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, it -> it.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )
