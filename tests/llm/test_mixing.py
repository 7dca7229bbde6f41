"""Test that mixing meets per-source targets and expected per-document copy counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deedmill.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_sources,
    compute_source_targets,
)
from deedmill.llm.queries import MIX_CONFIG, source_mix
from deedmill.llm.rows import word_count
from tests.llm.corpus import make_documents_df, read_rows, split_words
from tests.support.compare import collect_rows, collect_sorted_values


def compute_expected_targets(sizes):
    """Compute the production mix targets by repeatedly capping sources and redistributing excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_recipe(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        rate = target / sizes[source] if sizes[source] else 0
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert abs(row["copies"] - rate) < 1
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


def test_sample_corpus_matches_mix_config(spark, sample_dir, as_if_large):
    rows = collect_rows(source_mix(spark, sample_dir))
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    assert {row["doc_id"]: row["size"] for row in rows} == {
        k: len(split_words(t)) for k, t in texts
    }
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_matches_recipe(rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = [("a", 10), ("b", 100), ("c", 890), (None, 0), ("unnamed", 0)]
    config = MixConfig({"a": 8, "b": 1, "c": 1, None: 3}, budget=1.0, max_copies=2)
    targets = compute_source_targets(
        spark.createDataFrame(sizes, "source string, source_size long"), config
    )
    assert dict(collect_sorted_values(targets, "source", "target")) == {
        "a": 20,
        "b": 200,
        "c": 780,
        None: 0,
        "unnamed": 0,
    }


def test_edge_case_mix_is_independent_of_partitioning(spark, configure, monkeypatch):
    rows = [(n, "w " * (n % 17), ["é", "Z", "a", None, ""][n % 5]) for n in range(200)]
    rows += [(7, "same row", "a")] * 150 + [
        (None, None, "a"),
        (None, "w", "a"),
        (1, "", "empty"),
    ]
    rows += [
        (900, "long " * 50_000, "Z"),
        (901, "one two", "é"),
        (901, "three four", "é"),
    ]
    allocations = collect_rows(
        allocate_copies(
            make_documents_df(spark, rows, 1), word_count("text"), MIX_CONFIG
        )
    )
    assert len(allocations) == len(rows)
    assert_matches_recipe(allocations)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("deedmill.llm.mixing.COPIES_PER_TASK", 7)
    docs = make_documents_df(spark, rows[::-1], 7)
    mixed_docs = mix_sources(docs, word_count("text"), MIX_CONFIG)
    assert mixed_docs.columns == docs.columns
    sampled_rows = collect_sorted_values(mixed_docs, "doc_id", "text", "source")
    assert set(sampled_rows) <= set(rows)
    assert Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in sampled_rows
    ) == Counter(
        (row["doc_id"], row["size"])
        for row in allocations
        for _ in range(row["copies"])
    )


def test_quarter_budget_samples_every_fourth_document_by_size(spark, as_if_large):
    docs = spark.range(1, 401).selectExpr("id AS doc_id", "'only' AS source")
    mixed_docs = mix_sources(docs, F.col("doc_id"), MixConfig([1], budget=0.25))
    sampled_ids = sorted(row.doc_id for row in mixed_docs.collect())
    assert (
        sampled_ids == list(range(sampled_ids[0], 401, 4)) and len(sampled_ids) == 100
    )


def test_empty_input_produces_empty_mix(spark):
    assert (
        mix_sources(
            make_documents_df(spark, []), word_count("text"), MIX_CONFIG
        ).count()
        == 0
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig([1, -1])
