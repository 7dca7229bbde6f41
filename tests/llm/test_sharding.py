"""Test that shuffling produces exact shard sizes and a uniformly random permutation."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from deedmill.llm.hypergeometric import communication_matrix, hypergeometric
from deedmill.llm.queries import shard_manifest
from deedmill.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import make_documents_df, read_rows
from tests.support.compare import collect_sorted_values


def assert_exact_shards(assignments, num_shards):
    base_size, remainder = divmod(len(assignments), num_shards)
    sizes = [base_size + (shard < remainder) for shard in range(num_shards)]
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def sample_hypergeometric(spark, population, num_successes, num_draws, num_samples):
    sample_expr = hypergeometric(
        f"{population}L", f"{num_successes}L", f"{num_draws}L", "id"
    )
    return [
        row[0] for row in spark.range(num_samples).selectExpr(sample_expr).collect()
    ]


@pytest.mark.parametrize(
    "population, marked, taken", [(20, 7, 12), (10, 9, 8), (5, 0, 3), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, taken):
    observed = Counter(sample_hypergeometric(spark, population, marked, taken, 20_000))
    for successes in range(taken + 1):
        combinations = comb(marked, successes) * comb(
            population - marked, taken - successes
        )
        expected = 20_000 * combinations / comb(population, taken)
        assert abs(observed[successes] - expected) <= 4 * expected**0.5


def test_samples_from_trillion_rows_have_expected_mean_and_stddev(spark):
    samples = np.array(sample_hypergeometric(spark, 10**12, 10**11, 10**4, 1_000))
    assert samples.mean() == pytest.approx(1_000, abs=4)
    assert samples.std() == pytest.approx(30, rel=0.1)


def test_communication_matrix_has_exact_margins_and_expected_variance(spark):
    sizes = {3 * i: 200 + 13 * i for i in range(70)}
    sizes_df = spark.createDataFrame(list(sizes.items()), "partition int, n_rows long")
    bounds = dict(communication_matrix(sizes_df, 9, seed=1).collect())
    matrix = np.diff([bounds[partition] for partition in sizes])
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == list(sizes.values())
    assert np.ptp(matrix.sum(axis=0)) <= 1
    expected = np.outer(matrix.sum(axis=1), matrix.sum(axis=0)) / matrix.sum()
    assert ((matrix - expected) ** 2 / expected).sum() == pytest.approx(69 * 8, rel=0.2)


def test_shuffle_is_independent_of_input_order_and_deterministic_per_seed(
    spark, configure
):
    df = spark.range(0, 6_001, numPartitions=5)
    baseline, reseeded = (
        np.array(sorted(shuffle_into_shards(df, 7, seed).collect())) for seed in (1, 2)
    )
    configure("spark.sql.shuffle.partitions", "3")
    repartitioned = np.array(
        sorted(shuffle_into_shards(df.repartition(2), 7, 1).collect())
    )
    assert_exact_shards(
        [tuple(assignment) for assignment in baseline[:, 1:].tolist()], 7
    )
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.05
    assert (np.diff(baseline[:, 1]) == 0).mean() == pytest.approx(1 / 7, abs=0.02)
    assert (baseline == repartitioned).all()
    assert (baseline[:, 1] == reseeded[:, 1]).mean() == pytest.approx(1 / 7, abs=0.02)


def test_edge_case_and_duplicate_rows_get_unique_slots(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("deedmill.llm.sharding.MAX_BROADCAST_CELLS", 0)
    docs_df = make_documents_df(
        spark, [(None, None), (1, ""), (2, "long " * 200_000)] + [(3, "copy")] * 60
    )
    sharded_df = shuffle_into_shards(docs_df, 4)
    assert sharded_df.columns == [
        *docs_df.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    assert collect_sorted_values(
        sharded_df, "doc_id", "text", "a.b"
    ) == collect_sorted_values(docs_df, "doc_id", "text", "a.b")
    assert_exact_shards(collect_sorted_values(sharded_df, "shard", "slot"), 4)


def test_duplicate_rows_are_sharded_independently(spark):
    pairs_df = shuffle_into_shards(spark.range(4_000).selectExpr("id DIV 2 AS id"), 4)
    num_colocated = 4_000 - len(set(collect_sorted_values(pairs_df, "id", "shard")))
    assert num_colocated == pytest.approx(2_000 / 4, rel=0.15)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = collect_sorted_values(
        shuffle_into_shards(spark.range(count), 5), "shard", "slot"
    )
    assert assignments == [(shard, 0) for shard in range(count)]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot for file in files for (slot,) in read_rows(file.parent, file.stem, "slot")
    ]
    assert slots == list(range(50))


def test_manifest_describes_every_document(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert_exact_shards([(row.shard, row.slot) for row in manifest], 40)
