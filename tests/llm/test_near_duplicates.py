"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from deedmill.llm.near_duplicates import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from deedmill.llm.queries import simhash_classes
from deedmill.llm.vantage_tree import VantageTree
from tests.llm.corpus import make_documents_df, random_words, read_rows, split_words
from tests.support.compare import get_executed_plan, collect_sorted_values

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def find_close_pairs(points, max_distance):
    points = np.array(sorted(points), np.uint64)
    a, b = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return list(zip(points[a].tolist(), points[b].tolist()))


def find_components(points, edges):
    components = {point: {point} for point in points}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {point: min(component) for point, component in components.items()}


def expected_classes(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    points = {simhash for _, simhash in fingerprints}
    roots = find_components(points, find_close_pairs(points, 4))
    cluster_ids = {}
    for doc_id, simhash in sorted(row for row in fingerprints if row[0] is not None):
        cluster_ids.setdefault(roots[simhash], doc_id)
    return [
        (doc_id, simhash, cluster_ids.get(roots[simhash]))
        for doc_id, simhash in fingerprints
    ]


@pytest.fixture(scope="module")
def points():
    """Generate random fingerprints, chains with steps of up to six bits, and one dense cluster."""
    rng = np.random.default_rng(0)

    def flip_bits(simhash, count):
        return simhash ^ sum(
            1 << int(bit) for bit in rng.choice(64, count, replace=False)
        )

    fingerprints = rng.integers(2**64, size=1_500, dtype=np.uint64).tolist()
    for _ in range(1_500):
        fingerprints.append(flip_bits(fingerprints[-1], rng.integers(1, 7)))
    return {
        0,
        2**64 - 1,
        *fingerprints,
        *(flip_bits(0, rng.integers(1, 4)) for _ in range(600)),
    }


@pytest.mark.parametrize("distance, shard_size", [(4, 150), (4, 10_000), (1, 150)])
def test_link_fingerprints_finds_each_close_pair_once(
    spark, points, distance, shard_size
):
    table = pa.table({"fingerprint": np.array(list(points), np.uint64).view(np.int64)})
    df = spark.createDataFrame(table).repartition(3)
    expected = find_close_pairs(points, distance)
    pairs, spanning_edges = (
        sorted(
            tuple(sorted((a % 2**64, b % 2**64)))
            for a, b in link_fingerprints(df, distance, shard_size, spanning).collect()
        )
        for spanning in (False, True)
    )
    assert pairs == expected
    assert find_components(points, spanning_edges) == find_components(points, expected)
    assert len(spanning_edges) <= min(len(pairs), 3 * len(points))


def test_triangle_inequality_prunes_most_leaves():
    random_points = np.random.default_rng(1).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    tree = VantageTree(random_points, 48)
    leaf_visits = sum(
        len(queries) for _, queries, _ in tree.reach(random_points[:500], 4)
    )
    assert leaf_visits < 0.25 * 500 * len(tree.leaves)


def test_search_cost_is_sublinear_in_tree_size():
    random_points = np.random.default_rng(1).integers(
        2**64, size=640_000, dtype=np.uint64
    )
    small_tree_visits, large_tree_visits = (
        sum(
            len(queries)
            for _, queries, _ in VantageTree(subset, 48).reach(random_points[:100], 4)
        )
        for subset in (random_points[:40_000], random_points)
    )
    assert large_tree_visits < 6.5 * small_tree_visits


@pytest.mark.parametrize("distance", [0, 4, 9])
@pytest.mark.parametrize("used_bits", [0, 59, 64])
@pytest.mark.parametrize("varying", [2**64 - 1, 0x3FF << 40])
def test_tree_search_is_exact_with_exhausted_or_constant_bits(
    points, distance, used_bits, varying
):
    masked_points = np.unique(np.array(list(points), np.uint64) & np.uint64(varying))
    tree = VantageTree(masked_points, 4, used_bits)
    a, b = np.concatenate(list(tree.matches(masked_points, distance)), axis=1)
    assert sorted(zip(a[a < b].tolist(), b[a < b].tolist())) == find_close_pairs(
        masked_points, distance
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = expected_classes(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert sorted(map(tuple, simhash_classes(spark, sample_dir).collect())) == [
        (doc_id, f"{simhash:016x}", cluster_id)
        for doc_id, simhash, cluster_id in expected
    ]


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark, as_if_large):
    long_text = " ".join(random_words(1, 70_000))
    unique_rows = [
        (1, None),
        (4, "A b"),
        (6, "É b"),
        (7, "é b"),
        (8, long_text),
        (None, "no id at all"),
    ]
    unique_rows += [(10, "twice the very same row"), (10, "same id"), (11, "a\xa0b")]
    duplicates = [
        (2, ""),
        (3, " \t\n"),
        (5, "a\x0bB "),
        (9, f"{long_text} more"),
        (None, "a b"),
        unique_rows[6],
    ]
    docs = make_documents_df(spark, unique_rows + duplicates)
    actual = [
        (doc_id, simhash % 2**64, cluster_id)
        for doc_id, simhash, cluster_id in cluster_near_duplicates(docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_classes(unique_rows + duplicates), key=repr
    )
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert collect_sorted_values(deduped_docs, "doc_id", "text") == sorted(
        unique_rows, key=repr
    )


def test_text_column_is_shuffled_once(spark, sample_dir, as_if_large):
    deduped_docs = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan_above_scan = get_executed_plan(deduped_docs).split("FileScan")[0]
    assert "text" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
