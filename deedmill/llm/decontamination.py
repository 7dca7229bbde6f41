"""Detect benchmark contamination in documents using only DataFrame operations.

1. Compute SimHash fingerprints for sliding windows over each document, sized to match the items.
2. Use multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
   2012) to find every item window within the Hamming radius. Document windows are never shuffled.
3. Compare the passage aligned with the full item against that item using weighted shingles.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.functions.sql import pushdown_barrier, comma_separated
from deedmill.joins import lookup_join
from deedmill.llm.rows import DOCUMENT_KEY, pack_rows
from deedmill.llm.window_simhash import window_fingerprints
from deedmill.workspace import stage

# Windows start at every fourth word of a document but at every word of an item, and are three to
# six words shorter than the item. A copy at any offset therefore has a window in the index.
STRIDE = 4

# Items too short for the minimum window use windows of their exact length with a stride of 1.
# Items longer than the maximum window are indexed in segments of that length.
MIN_STRIDED_WINDOW = 8
MAX_WINDOW = 60

# The index is broadcast in chunks of about this many rows (roughly 150 MB), one chunk per pass.
MAX_INDEX_ROWS = 2_000_000

_BLOCKS = 4
_BLOCK_BITS = 16

# Normalize to uppercase, which also folds letters that have two lowercase forms.
_WORDS = r"regexp_extract_all(upper(coalesce(text, '')), '[\\p{L}\\p{M}\\p{N}]+', 0)"
_HASHES = "transform(words, word -> xxhash64(word)) AS hashes"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (item_id, text).

    The output has ``doc_id``, ``text_hash`` and ``item_id``, plus these columns for the most
    similar passage (earliest on ties): ``similarity``, ``start_word``, ``end_word`` (exclusive) and
    ``distance``, the minimum Hamming distance between its windows and the item's.

    Words are case-insensitive runs of letters and digits. Similarity is the weighted Jaccard index
    of the two shingle sets. Shingles that occur in many items are down-weighted, so a shared prompt
    is weak evidence. Verbatim copies are always detected. Edited copies are detected if they have
    a window within ``radius`` bits and meet ``min_similarity``.

    Null text or text with no words never matches, on either side, and items shorter than a shingle
    only match verbatim. Duplicate rows produce one result, null ids are reported as null, and other
    columns are ignored. Texts are never truncated. The result is empty if either input is empty.
    """
    if not 0 <= radius < 16:
        raise ValueError("the radius must be from 0 to 15 bits")
    items = stage(
        benchmark.selectExpr("item_id", pushdown_barrier(words=_WORDS))
        .filter("size(words) > 0")
        .groupBy("words")
        .agg(F.expr("collect_set(struct(item_id)) AS ids"))
        .selectExpr("xxhash64(words) AS item", "ids", "words", "size(words) AS length")
    )
    passages = _find_candidates(docs, items, radius, max_index_rows)
    return (
        _with_similarity(passages, items, shingle_words)
        .filter(F.col("similarity") >= min_similarity)
        .selectExpr("*", "inline(ids)")
        .groupBy("document", "item_id")
        .agg(
            F.expr(
                "min(struct(-similarity AS rank, start_word, end_word, distance)) AS best"
            )
        )
        .selectExpr(
            "document.*", "item_id", "-best.rank AS similarity", "best.* EXCEPT (rank)"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    matches = find_contamination(docs, benchmark, **options)
    contaminated = stage(
        matches.selectExpr("struct(doc_id, text_hash) AS document").distinct()
    )
    keyed_docs = pack_rows(docs, document=F.expr(DOCUMENT_KEY))
    return keyed_docs.join(contaminated, "document", "left_anti").select("row.*")


def _find_candidates(
    docs: DataFrame, items: DataFrame, radius: int, max_index_rows: int
) -> DataFrame:
    """Return each candidate ``passage``, aligned to an item by a window within the radius.

    Passages are extracted in the task that matches the window, so the corpus is read once per pass
    and never shuffled.
    """
    index = stage(_build_lsh_index(_item_windows(items), radius))
    tokenized = docs.selectExpr(f"{DOCUMENT_KEY} AS document", f"{_WORDS} AS words")
    stride_stats = (
        index.groupBy("stride").agg(F.collect_set("size"), F.count("*")).collect()
    )

    pass_results = []
    for stride, window_sizes, index_rows in stride_stats or [(STRIDE, [1], 1)]:
        probes = (
            window_fingerprints(
                tokenized.selectExpr("*", _HASHES), window_sizes, stride
            )
            .selectExpr("*", f"explode(sequence(0, {_BLOCKS - 1})) AS block")
            .selectExpr("* EXCEPT (size, block)", f"{_block_key('fingerprint')} AS key")
        )
        n_chunks = -(-index_rows // max_index_rows)
        for i in range(n_chunks):
            chunk = index.filter(
                f"stride = {stride} AND pmod(hash(item, offset), {n_chunks}) = {i}"
            )
            hits = (
                probes.join(F.broadcast(chunk), "key")
                .selectExpr("*", "bit_count(fingerprint ^ wanted) AS distance")
                .filter(f"distance <= {radius}")
            )
            # Materialize before the next pass so executors hold only one index chunk at a time.
            pass_results.append(stage(_extract_passages(hits)))
    return reduce(DataFrame.union, pass_results)


def _extract_passages(hits: DataFrame) -> DataFrame:
    """Extract the word span aligned with the full item, clipped to the document boundaries."""
    passage = (
        "concat_ws(' ', slice(words, start_word + 1, end_word - start_word)) AS passage"
    )
    return (
        hits.selectExpr(
            "*",
            "greatest(start - offset, 0) AS start_word",
            "least(start - offset + length, size(words)) AS end_word",
        )
        .groupBy("document", "item", "start_word", "end_word", F.expr(passage))
        .agg(F.min("distance").alias("distance"))
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """Return each item's window fingerprints with their ``offset`` in the item."""
    strided_size = (
        f"least(int((length - {STRIDE - 1}) DIV {STRIDE}) * {STRIDE}, {MAX_WINDOW})"
    )
    is_strided = f"{strided_size} >= {MIN_STRIDED_WINDOW}"
    set_bit_count = "size(filter(hashes, hash -> getbit(hash, bit) = 1))"
    fingerprint = f"""aggregate(sequence(0, 63), 0L,
        (bits, bit) -> if(2 * {set_bit_count} > size, bits | shiftleft(1L, bit), bits))"""
    offsets = (
        f"filter(sequence(0, length - size), offset -> offset % size < {2 * STRIDE})"
    )
    windows = f"""transform({offsets},
        at -> struct(at AS offset, slice(words, at + 1, size) AS words))"""
    return (
        items.selectExpr(
            "*",
            f"if({is_strided}, {strided_size}, length) AS size",
            f"if({is_strided}, {STRIDE}, 1) AS stride",
        )
        .selectExpr("* EXCEPT (words)", f"inline({windows})")
        .selectExpr("* EXCEPT (words)", _HASHES)
        .selectExpr("* EXCEPT (hashes)", pushdown_barrier(wanted=fingerprint))
    )


def _build_lsh_index(windows: DataFrame, radius: int) -> DataFrame:
    """Index each fingerprint by every block value within ``radius // 4`` bits of its own.

    Two fingerprints within ``radius`` must be that close in at least one of the four blocks.
    """
    flip_masks = (
        mask for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= radius // _BLOCKS
    )
    return (
        windows.selectExpr("*", f"explode(sequence(0, {_BLOCKS - 1})) AS block")
        .selectExpr(
            "*", f"explode(array({comma_separated(map(str, flip_masks))})) AS flip"
        )
        .selectExpr("* EXCEPT (block, flip)", f"{_block_key('wanted')} ^ flip AS key")
    )


def _block_key(fingerprint: str) -> str:
    """Return SQL that packs the window size, block index and block bits into one join key."""
    bits = f"shiftrightunsigned({fingerprint}, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    return f"(shiftleft(size * {_BLOCKS} + block, {_BLOCK_BITS}) | ({bits}))"


def _with_similarity(
    passages: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each passage's ``similarity`` to its item, and the item's ``ids``.

    An item's shingles are grouped into tiers of equal weight, so each passage is scored within a
    single row. Integer weights keep the sums exact.
    """
    n_items = items.count()

    def idf_weight(item_frequency: str) -> str:
        return f"bigint(1000 * ln(1 + {n_items} / {item_frequency}))"

    shingles = f"""array_distinct(transform(
        sequence(1, greatest(size(words) - {shingle_words - 1}, 1)),
        first -> array_join(slice(words, first, {shingle_words}), ' ')))"""
    item_shingles = items.selectExpr("item", f"explode({shingles}) AS shingle")
    shared_shingles = item_shingles.groupBy("shingle").count().filter("count > 1")
    weighted_items = (
        lookup_join(item_shingles, shared_shingles, ["shingle"], "left")
        .groupBy("item", F.expr(f"{idf_weight('coalesce(count, 1)')} AS weight"))
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(F.expr("collect_list(struct(weight, shingles)) AS tiers"))
        .join(items.select("item", "ids"), "item")
    )

    def sum_weights(tier_shingles: str) -> str:
        return f"aggregate(tiers, 0L, (total, tier) -> total + tier.weight * size({tier_shingles}))"

    intersection_weight = sum_weights("array_intersect(tier.shingles, own)")
    passage_only_weight = (
        f"{idf_weight('1')} * size(array_except(own, flatten(tiers.shingles)))"
    )
    union_weight = f"{sum_weights('tier.shingles')} + {passage_only_weight}"
    return (
        lookup_join(passages, weighted_items, ["item"])
        .selectExpr("*", "split(passage, ' ') AS words")
        .selectExpr("*", pushdown_barrier(own=shingles))
        .selectExpr(
            "*", pushdown_barrier(shared=intersection_weight, either=union_weight)
        )
        .selectExpr("*", "shared / either AS similarity")
    )
