"""Cross-document substring deduplication using partitioned suffix trees.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011), each prefix is extended until the suffixes that share it fit in memory, and each
group is built as a separate subtree. See ``suffix_tree`` for suffix selection and repeat detection.
Branches that occur in only one document are pruned before any text is shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.functions.batches import rebatch_by_key
from deedmill.functions.sql import pushdown_barrier, exprs
from deedmill.joins import HotKeys, lookup_join
from deedmill.llm.batches import text_slices
from deedmill.llm.rows import WORD_PATTERN, sanitize_utf8
from deedmill.llm.suffix_tree import PATH_PREFIXES, select_suffixes, find_repeated_spans
from deedmill.workspace import stage, get_task_count

# Leaves per subtree. The maximum takes about 60 MB to build; smaller groups keep all tasks busy.
MIN_GROUP_SIZE = 250
MAX_GROUP_SIZE = 20_000
_GROUPS_PER_TASK = 4

_LAST_RANK = 2**63 - 1
_DOCUMENT_COLUMNS = ["rank", "has_id", "text_hash"]
_DOCUMENT_SCHEMA = "rank long, has_id boolean, text_hash long"
_LEAF_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, path long, start int, lead int, n_words int, echoes int"
)
_SPAN_SCHEMA = f"{_DOCUMENT_SCHEMA}, start int, end int, source long"
_REMOVED_SPAN_TYPE = pa.struct(
    {"start_word": pa.int32(), "end_word": pa.int32(), "source_id": pa.int64()}
)
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "removed": pa.list_(_REMOVED_SPAN_TYPE),
        "text": pa.binary(),
    }
)
_REMOVAL_SQL_TYPE = """n_words long, removed array<struct<start_word int, end_word int, source_id long>>,
    text binary"""


def deduplicate_substrings(
    docs: DataFrame, length: int = 50, group_size: int | None = None
) -> DataFrame:
    """Remove each sequence of ``length`` words that also occurs in a document with a lower doc_id.

    Returns, per row: ``doc_id``, the original ``n_words``, ``n_removed``, the remaining ``text``,
    and ``removed``, the maximal duplicate spans as (start_word, end_word, source_id). The end is
    exclusive and the source is the earliest document containing part of the span. Words are split
    on ASCII whitespace and compared exactly. Duplicates are detected against the original input.
    Each span is removed with its trailing whitespace; all other text is unchanged.

    Null text has no words and stays null. Repeats within a document or between rows with the same
    id are not removed. Rows with a null id rank last. Other columns are ignored. Texts are never
    truncated, and empty input returns an empty DataFrame. ``group_size`` limits the leaves per
    subtree and does not affect the result.
    """
    if length < 1:
        raise ValueError("a repeat must have at least one word")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_RANK)).alias("rank"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    text_bytes = sanitize_utf8("text").cast("binary")
    leaves = stage(
        texts.select(*_DOCUMENT_COLUMNS, text_bytes.alias("text")).mapInArrow(
            partial(_select_batch_suffixes, length), _LEAF_SCHEMA
        )
    )
    groups, has_hot_prefixes = partition_by_prefix(leaves, group_size)

    # Both joins need every column of texts, so they reuse this shuffle.
    hot_keys = HotKeys(texts, _DOCUMENT_COLUMNS)
    texts = hot_keys.deal(texts).repartition(*_DOCUMENT_COLUMNS, "salt")

    def aggregate_and_join(df: DataFrame, agg_expr: str, how: str) -> DataFrame:
        per_document = hot_keys.copy(
            df.groupBy(*_DOCUMENT_COLUMNS).agg(F.expr(agg_expr))
        )
        return texts.join(per_document, [*_DOCUMENT_COLUMNS, "salt"], how)

    leaves_agg = "collect_set(struct(prefix, start, lead, n_words, echoes)) AS leaves"
    leaf_words = _with_words(
        aggregate_and_join(lookup_join(leaves, groups, ["path"]), leaves_agg, "inner")
    )
    spans = _find_subtree_spans(leaf_words.filter("prefix IS NOT NULL"), length)
    if has_hot_prefixes:
        spans = spans.union(
            _find_hot_prefix_spans(leaf_words.filter("prefix IS NULL"), length)
        )
    return (
        aggregate_and_join(
            spans,
            "sort_array(collect_set(struct(start, end, source))) AS spans",
            "left",
        )
        .select(
            "*",
            F.arrow_udf(_remove_spans_in_batch, _REMOVAL_SQL_TYPE)(
                text_bytes, "spans"
            ).alias("cut"),
        )
        .selectExpr(
            "if(has_id, rank, NULL) AS doc_id",
            "cut.n_words",
            "aggregate(cut.removed, 0L, (n, it) -> n + it.end_word - it.start_word) AS n_removed",
            "coalesce(string(cut.text), text) AS text",
            "cut.removed",
        )
    )


def partition_by_prefix(
    leaves: DataFrame, group_size: int | None
) -> tuple[DataFrame, bool]:
    """Map each multi-document ``path`` to its shortest ``prefix`` that fits in ``group_size``.

    ``prefix`` is null for a hot prefix: a full stem with more than ``group_size`` leaves. Returns
    the mapping and whether any hot prefixes exist.
    """
    pending = stage(
        leaves.groupBy("path")
        .agg(*exprs("count(*) AS n_leaves", "min(rank) < max(rank) AS is_shared"))
        .filter("is_shared")
        .select("path", "n_leaves")
    )
    if group_size is None:
        total_leaves = pending.agg(F.sum("n_leaves")).first()[0] or 0
        target_size = total_leaves // (
            _GROUPS_PER_TASK * get_task_count(leaves.sparkSession)
        )
        group_size = min(max(target_size, MIN_GROUP_SIZE), MAX_GROUP_SIZE)

    assigned = []
    for level in range(1, len(PATH_PREFIXES) + 1):
        prefix_expr = (
            f"xxhash64({level}, shiftrightunsigned(path, {64 - 8 * level})) AS prefix"
        )
        pending = pending.selectExpr("path", "n_leaves", prefix_expr)
        sizes = pending.groupBy("prefix").agg(F.sum("n_leaves").alias("size"))
        oversized = stage(sizes.filter(F.col("size") > group_size).select("prefix"))
        if oversized.isEmpty():
            break
        assigned.append(lookup_join(pending, oversized, ["prefix"], "left_anti"))
        pending = stage(lookup_join(pending, oversized, ["prefix"], "left_semi"))
        hot_paths = pending.filter(F.col("n_leaves") > group_size)
        assigned.append(hot_paths.withColumn("prefix", F.lit(None).cast("long")))
        pending = pending.filter(F.col("n_leaves") <= group_size)
    groups = stage(
        reduce(DataFrame.unionByName, [*assigned, pending]).select("path", "prefix")
    )
    return groups, not groups.filter("prefix IS NULL").isEmpty()


def _select_batch_suffixes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            if leaves := select_suffixes(batch["text"][part].to_pylist(), length):
                doc_keys = (
                    batch[part].select(_DOCUMENT_COLUMNS).take(leaves.pop("text"))
                )
                yield pa.record_batch(
                    dict(zip(_DOCUMENT_COLUMNS, doc_keys.columns)) | leaves
                )


def _with_words(texts: DataFrame) -> DataFrame:
    """Explode ``leaves`` and attach each leaf's ``words``, splitting each text only once."""
    words_expr = f"regexp_extract_all(make_valid_utf8(text), r'{WORD_PATTERN}', 0)"
    return (
        texts.selectExpr(
            *_DOCUMENT_COLUMNS, "leaves", pushdown_barrier(words=words_expr)
        )
        .selectExpr(*_DOCUMENT_COLUMNS, "words", "inline(leaves)")
        .withColumn("words", F.expr("slice(words, start + 1, n_words)"))
    )


def _find_subtree_spans(leaves: DataFrame, length: int) -> DataFrame:
    return (
        leaves.withColumn("words", F.concat_ws(" ", "words"))
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(partial(_search_subtrees, length), _SPAN_SCHEMA)
    )


def _search_subtrees(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in each prefix group, batching small groups together."""
    for batch in rebatch_by_key(batches, "prefix"):
        leaves = batch.sort_by("rank")
        spans = find_repeated_spans(leaves, length)
        doc_keys = leaves.select(_DOCUMENT_COLUMNS).take(spans.pop("leaf"))
        yield from pa.table(
            dict(zip(_DOCUMENT_COLUMNS, doc_keys.columns)) | spans
        ).to_batches()


def _find_hot_prefix_spans(leaves: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans for stems with too many leaves to fit in one subtree.

    Leaves are exploded into windows, and each window's hash identifies a tree node. Only the
    earliest document per node is needed, so the minimum rank is computed with a salted two-stage
    aggregation that avoids sending all of a node's leaves to one task.
    """
    window_text = f"concat_ws(' ', slice(words, skip + 1, {length}))"
    suffixes = leaves.selectExpr(
        "*", f"explode(sequence(0, n_words - {length})) AS skip"
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "start + skip AS start",
        f"start + skip + {length} + if(skip = lead, echoes, 0) AS end",
        f"unhex(sha2({window_text}, 256)) AS node",
        f"pmod(hash(rank, text_hash), {get_task_count(leaves.sparkSession)}) AS salt",
    )
    sources = (
        suffixes.groupBy("node", "salt")
        .agg(F.min("rank").alias("rank"))
        .selectExpr("node", "salt", "min(rank) OVER (PARTITION BY node) AS source")
    )
    duplicates = suffixes.join(sources, ["node", "salt"]).filter("source < rank")
    return duplicates.select(*_DOCUMENT_COLUMNS, "start", "end", "source")


def _remove_spans_in_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            _remove_spans(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, spans)
        ),
        _REMOVAL_ARROW_TYPE,
    )


def _remove_spans(
    text: bytes, spans: pa.ListScalar
) -> tuple[int, list[tuple], bytes | None]:
    """Merge the sorted spans and remove them from the text.

    Returns the original word count, the merged spans and the remaining text (None if unchanged).
    """
    if not spans.is_valid:
        return len(text.split()), [], None
    start, end, source = (column.to_numpy() for column in spans.values.flatten())
    max_end = np.maximum.accumulate(end)
    group_starts = np.flatnonzero(np.concatenate([[True], start[1:] > max_end[:-1]]))
    start = start[group_starts]
    end = np.maximum.reduceat(end, group_starts)

    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    kept_ranges = zip([0, *offsets[end]], [*offsets[start], len(text)])
    removed = zip(
        start.tolist(), end.tolist(), np.minimum.reduceat(source, group_starts).tolist()
    )
    return (
        len(offsets) - 1,
        list(removed),
        b"".join(text[lo:hi] for lo, hi in kept_ranges),
    )
