"""Test nearest-neighbor search against brute-force pairwise inner products."""

import numpy as np
import pyarrow as pa
import pytest

from deedmill.llm.dimension_scan import (
    to_column_blocks,
    compute_critical_ratios,
    prune_candidate_pairs,
)
from deedmill.llm.neighbors import measure_recall, search, search_exact
from deedmill.llm.queries import nearest_neighbors
from deedmill.llm.vector_index import VectorIndex, build_index, normalize_vectors
from tests.llm.corpus import read_rows, with_conflicting_columns

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return with_conflicting_columns(spark, table)


def brute_force_neighbors(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32)
    neighbors = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[ids == query_id], axis=1)[
            :, -1
        ]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbors += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbors


def recall(actual, exact):
    hits = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    return np.mean(
        [(query_id, vec_id, score) in hits for query_id, _, vec_id, score in exact]
    )


def test_recall_on_sample_vectors(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    exact = brute_force_neighbors(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = sorted(nearest_neighbors(spark, sample_dir).collect())
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in exact]
    assert recall(actual, exact) >= 0.95


def test_recall_on_clusters_with_varying_norms_and_many_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("deedmill.llm.neighbors.QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=4_000)]
    vectors = (vectors + 0.4 * rng.normal(size=vectors.shape)) * rng.lognormal(
        0, 0.3, (4_000, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, rows)
    index = build_index(df, sample_size=3_000, shard_size=500)
    queries = df.filter("vec_id < 200")
    assert index.layout.list_sizes.sum() == 4_000
    assert index.probes_for(10, 0.98) < len(index.layout.centroids) / 4

    actual = search(index, queries, 10)
    exact = search_exact(index, queries, 10)
    assert sorted(map(tuple, exact.collect())) == brute_force_neighbors(
        rows, range(200), 10
    )
    assert measure_recall(actual, exact) == pytest.approx(
        recall(actual.collect(), exact.collect())
    )
    assert measure_recall(actual, exact) >= 0.95


def test_reloaded_index_returns_same_neighbors(spark, tmp_path):
    df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(0).normal(size=(300, 20)).tolist())
    )
    index = build_index(df, shard_size=100)
    queries = df.filter("vec_id < 20")
    index.save(str(tmp_path))
    actual = sorted(
        search(VectorIndex.load(spark, str(tmp_path)), queries, 5).collect()
    )
    assert len(actual) == 100 and actual == sorted(search(index, queries, 5).collect())


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (3, [-1, 0]),
        (4, [3]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, np.nan]),
        (10, [np.inf, 1]),
    ]
    df = make_embeddings_df(spark, [*rows, (None, [9, 9])])
    actual = search(build_index(df), df.filter("vec_id NOT BETWEEN 1 AND 4"), 20)
    assert sorted(actual.collect()) == [
        (0, 1, 4, 3),
        (0, 2, 1, 2),
        (0, 3, 2, 2),
        (0, 4, 3, -1),
    ]


@pytest.mark.parametrize("indexed, asking", [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_neighbors(spark, indexed, asking):
    df = make_embeddings_df(spark, [(0, [1.0])])
    assert search(build_index(df.limit(indexed)), df.limit(asking), 5).collect() == []


def test_partial_distances_prune_far_candidates_and_keep_most_near_ones():
    unit_vectors = normalize_vectors(np.random.default_rng(0).normal(size=(600, 128)))[
        0
    ]
    distances = 2 - 2 * unit_vectors[:300] @ unit_vectors[300:].T
    queries = to_column_blocks(unit_vectors[:300])
    candidates = to_column_blocks(unit_vectors[300:])
    critical_ratios = compute_critical_ratios(128, 0.001)
    retained_at_threshold, _ = prune_candidate_pairs(
        queries, candidates, distances, critical_ratios
    )
    retained_after_quarter_scan, _ = prune_candidate_pairs(
        queries, candidates, distances / 3, critical_ratios[:2]
    )
    assert 0.99 < len(retained_at_threshold) / distances.size < 1
    assert len(retained_after_quarter_scan) / distances.size < 0.05
