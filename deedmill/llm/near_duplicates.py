"""Near-duplicate detection using SimHash and exact radius search over vantage-point trees.

The top levels of one tree partition the distinct fingerprints into shards, and each shard builds
its own subtree. A fingerprint is queried against its own shard and the shards its radius overlaps.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deedmill.joins import lookup_join
from deedmill.llm.batches import list_array
from deedmill.llm.rows import DOCUMENT_KEY, bounded_sample, pack_rows, utf8_bytes
from deedmill.llm.vantage_tree import VantageTree
from deedmill.operators.components import connected_components
from deedmill.workspace import stage, get_task_count

HASH_SEED = 42

# Fingerprints per shard. Each extra shard adds cross-shard queries, so use only enough shards to
# keep all tasks busy and fit each tree in memory.
MIN_SHARD_SIZE = 8_192
MAX_SHARD_SIZE = 2_000_000

# Fingerprints sampled per shard to choose shard boundaries, which only affect load balancing.
SAMPLE_PER_SHARD = 64

_LEAF_SIZE = 48
_QUERY_BATCH_SIZE = 32_768
_LINK_BATCH_SIZE = 250_000
_SHINGLE_BATCH_SIZE = 65_535
_ROUTED_SCHEMA = "shard int, visiting boolean, points array<long>, bounds array<byte>"


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a bigint.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in the XXH64 of more than half of the space-joined shingles, including duplicates. Text
    shorter than a shingle counts as one shingle. Null text or text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash_udf(utf8_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest doc_id in the connected component. Null text or text with no
    words has fingerprint 0, which links like any other. Duplicate rows each get a result. Rows with
    null ids still link other rows, and ``component_id`` is null only if every id in the component
    is null. Other columns are ignored. Texts are never truncated. Empty input returns no rows.
    """
    doc_fingerprints, representatives = _build_clusters(
        docs, shingle_words, max_distance
    )
    return lookup_join(doc_fingerprints, representatives, ["fingerprint"]).selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, preserving all columns.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by a hash of the text,
    then arbitrarily.
    """
    _, representatives = _build_clusters(docs, shingle_words, max_distance)
    keys_to_keep = representatives.selectExpr("first AS document").distinct()
    # Match the join key's type exactly so the join reuses the deduplication shuffle.
    join_key = F.expr(DOCUMENT_KEY).cast(keys_to_keep.schema["document"].dataType)
    deduplicated = pack_rows(docs, document=join_key).dropDuplicates(["document"])
    return deduplicated.join(keys_to_keep, "document", "left_semi").select("row.*")


def link_fingerprints(
    points: DataFrame,
    max_distance: int,
    shard_size: int | None = None,
    spanning: bool = True,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct, non-null values of ``fingerprint``.

    Every pair within ``max_distance`` bits is found once. The number of pairs is quadratic in the
    size of a dense cluster, so tasks emit only star edges that preserve connectivity, unless
    ``spanning`` is False.
    """
    spark = points.sparkSession
    n_points = points.count()
    shard_size = shard_size or min(
        max(n_points // get_task_count(spark), MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    samples_per_shard = min(SAMPLE_PER_SHARD, shard_size)
    points = points.select("fingerprint")
    sample_size = samples_per_shard * n_points // shard_size
    sample = bounded_sample(
        points, "fingerprint", sample_size, n_points, HASH_SEED
    ).toArrow()
    subtree_depth = (shard_size // _LEAF_SIZE).bit_length()
    top = VantageTree(
        _as_uint64(sample["fingerprint"]), samples_per_shard, levels_below=subtree_depth
    )
    # Tasks only need the shard boundaries, so drop the sampled points.
    top.leaves.clear()
    return (
        points.mapInArrow(partial(_route_to_shards, top, max_distance), _ROUTED_SCHEMA)
        .repartition(get_task_count(spark), "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(
            partial(_search_shards, top, max_distance, spanning), "a long, b long"
        )
    )


def _build_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Map documents to fingerprints, and fingerprints to cluster representatives (``first``)."""
    doc_fingerprints = stage(
        docs.select(
            F.expr(DOCUMENT_KEY).alias("document"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    min_doc_key = "min(struct(document.doc_id IS NULL, document)).document"
    points = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.expr(f"{min_doc_key} AS document")
        )
    )
    components = connected_components(stage(link_fingerprints(points, max_distance)))
    clustered = stage(
        points.join(components, F.expr("fingerprint = node"), "left").selectExpr(
            "fingerprint", "document", "coalesce(root, fingerprint) AS root"
        )
    )
    representatives = clustered.groupBy("root").agg(F.expr(f"{min_doc_key} AS first"))
    return doc_fingerprints, lookup_join(clustered, representatives, ["root"]).select(
        "fingerprint", "first"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _route_to_shards(
    top: VantageTree, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route fingerprints, packed in lists, to their own shard and any others they must query.

    Cross-shard queries carry their distance bound, so the shard only searches the remaining radius.
    """
    for batch in batches:
        points = _as_uint64(batch["fingerprint"])
        owner_shards = np.empty(len(points), np.int64)
        for shard, local_idx, _ in top.reach(points, 0):
            owner_shards[local_idx] = shard
        for shard, nearby_idx, bounds in top.reach(points, max_distance):
            owner = owner_shards[nearby_idx]
            # Query each pair of shards in one direction only, chosen by parity to balance the load.
            is_remote_query = (owner != shard) & (
                (owner < shard) == ((owner + shard) % 2 == 0)
            )
            groups = np.flatnonzero(owner == shard), np.flatnonzero(is_remote_query)
            routed = np.concatenate(groups)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard, shard], pa.int32()),
                    "visiting": [False, True],
                    "points": list_array(
                        map(len, groups), points[nearby_idx[routed]].view(np.int64)
                    ),
                    "bounds": list_array(map(len, groups), bounds[routed]),
                }
            )


def _search_shards(
    top: VantageTree,
    max_distance: int,
    spanning: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_arrays(
        _find_close_pairs(top, max_distance, batches), _LINK_BATCH_SIZE
    ):
        a, b = (_to_star_edges(edges) if spanning else edges).view(np.int64)
        yield pa.record_batch({"a": a, "b": b})


def _find_close_pairs(
    top: VantageTree, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Build each shard's tree from its local points, which sort first, then stream its queries."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (shard, is_remote), group in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        chunks = (
            np.stack(
                [_as_uint64(points.values), bounds.values.to_numpy().astype(np.uint64)]
            )
            for _, _, points, bounds in group
        )
        if not is_remote:
            local_points = np.concatenate([points for points, _ in chunks])
            tree = VantageTree(local_points, _LEAF_SIZE, top.used_bits[shard])
            chunks = (np.stack([leaf, np.zeros_like(leaf)]) for leaf in tree.leaves)
        for queries, bounds in _coalesce_arrays(chunks, _QUERY_BATCH_SIZE):
            for pairs in tree.matches(queries, max_distance, bounds):
                yield pairs if is_remote else pairs[:, pairs[0] < pairs[1]]


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate along the last axis into batches of at least ``min_size``, plus any remainder."""
    buffer, length = [], 0
    for array in arrays:
        buffer.append(array)
        length += array.shape[-1]
        if length >= min_size:
            yield np.concatenate(buffer, axis=-1)
            buffer, length = [], 0
    if length:
        yield np.concatenate(buffer, axis=-1)


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each fingerprint to the smallest in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
