"""Approximate nearest neighbors by inner product, with an adaptive scan of each probed list."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deedmill.joins import lookup_join
from deedmill.llm.batches import list_array
from deedmill.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    TopKHits,
    to_column_blocks,
    compute_critical_ratios,
    prune_candidate_pairs,
)
from deedmill.llm.vector_index import (
    IndexLayout,
    VectorIndex,
    as_matrix,
    normalize_vectors,
    select_valid_vectors,
)
from deedmill.workspace import stage, get_task_count

# A shard is replicated once for each block of about this many queries that probe it.
QUERIES_PER_BLOCK = 16_384

_QUERY_BATCH_SIZE = 2_048
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    significance: float = 0.001,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: query_id, rank, vec_id and score.

    Each query probes enough of its nearest inverted lists to meet the target ``recall``, and always
    enough for ``k`` results. Within a list, a candidate is pruned once its partial distance shows,
    at the given ``significance`` level, that it cannot beat the query's current k-th best score.
    Remaining candidates are scored on the original vectors in double precision. Ranks start at 1,
    and ties are broken by the smaller vec_id.

    ``queries`` must have ``vec_id`` and ``embedding`` and is filtered by ``select_valid_vectors``.
    Other columns are ignored. The result is empty if there are no queries or no indexed vectors.
    """
    n_probes = index.probes_for(k, recall)
    return _search(index, queries, k, n_probes, significance, skip_own_id)


def search_exact(
    index: VectorIndex, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Run a brute-force ``search`` that probes every list and never prunes a true neighbor."""
    return _search(index, queries, k, len(index.layout.centroids), 0.0, skip_own_id)


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbors in ``results``, or 1 if there are none."""
    n_expected = ground_truth.count()
    n_hits = ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
    return n_hits / n_expected if n_expected else 1.0


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    significance: float,
    skip_own_id: bool,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    layout = index.layout

    @F.arrow_udf("cutoff double, lists array<int>")
    def route_udf(embeddings: pa.Array) -> pa.Array:
        return _select_probe_lists(layout, n_probes, k + 1, embeddings)

    first = layout.shard_at("0")
    last = layout.shard_at("-1")
    shards = f"array_distinct(flatten(transform(route.lists, list -> sequence({first}, {last}))))"
    routed = stage(
        select_valid_vectors(queries).withColumn("route", route_udf("embedding"))
    ).selectExpr("vec_id", "embedding", "route.cutoff", f"explode({shards}) AS shard")
    block_counts = stage(
        routed.groupBy("shard").agg(
            F.expr(f"ceil(count(*) / {QUERIES_PER_BLOCK}) AS n_blocks")
        )
    )
    salted_queries = lookup_join(routed, block_counts, ["shard"]).selectExpr(
        "* EXCEPT (n_blocks)", "pmod(xxhash64(vec_id), n_blocks) AS block"
    )
    pages = lookup_join(index.pages, block_counts, ["shard"]).selectExpr(
        "* EXCEPT (n_blocks)", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    n_tasks = get_task_count(queries.sparkSession)
    salted_queries, pages = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (salted_queries, pages)
    )
    ratios = compute_critical_ratios(layout.dimensions, significance)
    hits = salted_queries.cogroup(pages).applyInArrow(
        partial(_scan_shard, layout, k, ratios, skip_own_id),
        from_arrow_schema(_HITS_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_probe_lists(
    layout: IndexLayout, n_probes: int, min_candidates: int, embeddings: pa.Array
) -> pa.Array:
    """Return each query's centroid similarity cutoff and the non-empty lists to probe."""
    cutoffs, routes = [], []
    for unit_query in normalize_vectors(as_matrix(embeddings, layout.dimensions))[0]:
        similarities = layout.centroids @ unit_query
        order = np.argsort(-similarities).astype(np.int32)
        min_probes = (
            np.searchsorted(np.cumsum(layout.list_sizes[order]), min_candidates) + 1
        )
        probed = order[: max(n_probes, min_probes)]
        routes.append(probed[layout.list_sizes[probed] > 0])
        cutoffs.append(similarities[probed[-1]] - 1e-9)
    probe_lists = list_array(map(len, routes), np.concatenate(routes))
    return pa.StructArray.from_arrays(
        [pa.array(cutoffs), probe_lists], ["cutoff", "lists"]
    )


def _scan_shard(
    layout: IndexLayout,
    k: int,
    shares: np.ndarray,
    skip_own_id: bool,
    queries: pa.Table,
    pages: pa.Table,
) -> pa.Table:
    """Return the top ``k`` hits in one shard for each query in a block."""
    sorted_pages = sorted(
        pages.to_struct_array(), key=lambda page: page["ids"][0].as_py()
    )
    batches = queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
    hits = [
        _scan_pages(layout, k, shares, skip_own_id, batch, sorted_pages)
        for batch in batches
    ]
    return pa.Table.from_batches(hits, _HITS_SCHEMA)


def _scan_pages(
    layout: IndexLayout,
    k: int,
    shares: np.ndarray,
    skip_own_id: bool,
    queries: pa.RecordBatch,
    pages: list[pa.StructScalar],
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    cutoffs = queries["cutoff"].to_numpy()
    query_vectors = as_matrix(queries["embedding"], layout.dimensions)
    unit_queries, norms = normalize_vectors(query_vectors)
    rotated = to_column_blocks(unit_queries @ layout.rotation)
    columns = query_vectors.T.copy()
    top_k = TopKHits(len(query_ids), k)

    for page in pages:
        active_idx = np.flatnonzero(
            unit_queries @ layout.centroids[page["list"].as_py()] >= cutoffs
        )
        ids = page["ids"].values.to_numpy()
        vectors = as_matrix(page["embeddings"].values, layout.dimensions)
        blocks = np.frombuffer(page["blocks"].as_py(), np.float32)
        blocks = blocks.reshape(-1, BLOCK_DIMENSIONS, len(ids))

        # Inner product = |q| |x| (1 - d / 2), where d is the squared distance of the unit vectors.
        with np.errstate(over="ignore"):
            min_cosines = (top_k.scores[active_idx, -1] / norms[active_idx])[
                :, None
            ] / normalize_vectors(vectors)[1]
            max_dist = 2 - 2 * min_cosines
        query_idx, cand_idx = prune_candidate_pairs(
            rotated[:, :, active_idx], blocks, max_dist, shares
        )
        query_idx = active_idx[query_idx]
        if skip_own_id:
            not_self_match = query_ids[query_idx] != ids[cand_idx]
            query_idx, cand_idx = query_idx[not_self_match], cand_idx[not_self_match]

        # Sum in dimension order so that equal vectors get bit-identical scores.
        scores = sum(
            left[query_idx] * right[cand_idx] for left, right in zip(columns, vectors.T)
        )
        top_k.offer(query_idx, ids[cand_idx], scores)

    has_hit = top_k.scores > -np.inf
    return pa.record_batch(
        {
            "query_id": query_ids[np.nonzero(has_hit)[0]],
            "vec_id": top_k.ids[has_hit],
            "score": top_k.scores[has_hit],
        }
    )
