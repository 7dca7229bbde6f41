"""Test suffix-tree substring deduplication against a brute-force sliding-window comparison."""

import random

import numpy as np
import pytest

from deedmill.llm.queries import repeated_passages
from deedmill.llm.statements import REPEATED_PASSAGES
from deedmill.llm.substrings import partition_by_prefix, deduplicate_substrings
from deedmill.llm.suffix_tree import Subtree
from tests.llm.corpus import make_documents_df, random_words, run_sql, split_words
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows


def brute_force_dedup(rows, min_length):
    """Return (doc_id, word count, removed word count, remaining words) for each row."""
    ranked = [
        (float("inf") if key is None else key, key, split_words(text))
        for key, text in rows
    ]
    min_rank_by_ngram, results = {}, []
    for rank, doc_id, words in sorted(ranked, key=lambda row: row[0]):
        removed_indices = set()
        for start in range(len(words) - min_length + 1):
            if (
                min_rank_by_ngram.setdefault(
                    tuple(words[start : start + min_length]), rank
                )
                < rank
            ):
                removed_indices.update(range(start, start + min_length))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return sorted(results, key=repr)


def assert_equals_brute_force(spark, rows, min_length, group_size=None):
    result = deduplicate_substrings(
        make_documents_df(spark, rows), min_length, group_size
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted(actual, key=repr) == brute_force_dedup(rows, min_length)


def make_overlapping_texts(min_length):
    """Yield (doc_id, text) rows mixing shared passages, word runs, periodic patterns and noise."""
    rng = random.Random(min_length)
    passages = [random_words(n, 4 * min_length) for n in range(3)]
    passages += [
        ["la"] * 4 * min_length,
        ["tick", "tock"] * 2 * min_length,
        rng.choices("ab", k=4 * min_length),
    ]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(2 * min_length)
            words += rng.choice(passages)[
                start : start + rng.randint(min_length - 1, 2 * min_length)
            ]
            words += random_words(rng.random(), rng.randint(0, 3))
        yield rng.choice([None, *range(-20, 100)]), rng.choice([" ", "\n", " \t"]).join(
            words
        )


@pytest.mark.parametrize(
    "length, group_size", [(50, None), (50, 25), (7, 40), (1, None)]
)
def test_overlapping_texts_match_brute_force(spark, length, group_size):
    assert_equals_brute_force(
        spark, list(make_overlapping_texts(length)), length, group_size
    )


def test_edge_case_rows_and_heavy_duplication_match_brute_force(spark, as_if_large):
    long_text = " ".join(random_words("long", 120_000))
    short_text = " ".join(random_words("short", 60))
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, long_text),
        (4, f"x {long_text}"),
        (None, short_text),
        (None, None),
    ]
    rows += [
        (5, short_text),
        (5, short_text),
        *((n, f"{n} {short_text}") for n in range(6, 1_200)),
    ]
    assert_equals_brute_force(spark, rows + [(7, short_text)] * 2_500, 50)


def test_removed_spans_record_source_and_remaining_text_is_unchanged(spark):
    rows = [
        (1, "a b c d"),
        (2, "x  y\na b\tc d\n\nz a b "),
        (3, "p q r p q r"),
        (4, "y a b c"),
    ]
    result = {
        row["doc_id"]: row
        for row in collect_rows(
            deduplicate_substrings(make_documents_df(spark, rows), 3)
        )
    }
    assert [result[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        rows[0][1],
        "x  y\nz a b ",
        rows[2][1],
        "",
    ]
    assert result[2]["removed"] == [{"start_word": 2, "end_word": 6, "source_id": 1}]
    assert result[4]["removed"] == [{"start_word": 0, "end_word": 4, "source_id": 1}]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_match_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", REPEATED_PASSAGES)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_texts_are_shuffled_once(spark, sample_dir, as_if_large):
    plan = get_executed_plan(repeated_passages(spark, sample_dir))
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_prefixes_are_extended_only_until_groups_fit_size_limit(spark):
    rare_paths = [1 << 56 | suffix for suffix in range(3)]
    frequent_paths = [
        2 << 56 | second_byte << 48 | suffix
        for second_byte in range(4)
        for suffix in range(5)
    ]
    leaves = [(path, rank) for path in rare_paths + frequent_paths for rank in (1, 2)]
    leaves += [(-1, rank) for rank in range(11)] + [(7, 1), (7, 1)]
    groups_df, has_hot_keys = partition_by_prefix(
        spark.createDataFrame(leaves, "path long, rank long"), 10
    )
    prefixes = dict(groups_df.collect())
    assert has_hot_keys and prefixes[-1] is None and 7 not in prefixes
    assert [
        len({prefixes[path] for path in paths})
        for paths in (rare_paths, frequent_paths)
    ] == [1, 4]


def test_subtree_has_one_node_per_prefix():
    words = np.random.default_rng(0).integers(3, size=(200, 6), dtype=np.int32)
    tree = Subtree(words)
    for depth in range(7):
        prefixes = [tuple(row[:depth]) for row in words]
        nodes = tree.nodes_at(depth)
        assert len(set(prefixes)) == len(set(nodes)) == len(set(zip(prefixes, nodes)))
