"""Test benchmark item detection at any offset and full LSH index recall within the radius."""

import math
import random
from collections import Counter

import pytest

from deedmill.llm import decontamination
from deedmill.llm.decontamination import drop_contaminated, find_contamination
from deedmill.llm.queries import benchmark_leaks
from deedmill.llm.window_simhash import window_fingerprints
from tests.llm.corpus import make_documents_df, random_words, read_rows
from tests.support.compare import collect_rows, collect_sorted_values


def make_benchmark_df(spark, items):
    rows = [(item_id, words and " ".join(words), "extra") for item_id, words in items]
    return spark.createDataFrame(rows, "item_id long, text string, words string")


def bitwise_majority(hashes):
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


@pytest.mark.parametrize("sizes, stride", [([1, 2, 3, 7, 10], 1), ([8, 12, 32, 60], 4)])
def test_window_fingerprints_match_bitwise_majority(spark, sizes, stride):
    rng = random.Random(0)
    hash_rows = [
        (n, [rng.getrandbits(64) - 2**63 for _ in range(n)]) for n in (0, 1, 8, 61, 100)
    ]
    windows = window_fingerprints(
        spark.createDataFrame(hash_rows, "n int, hashes array<long>"), sizes, stride
    )
    assert {
        (n, start, size): simhash % 2**64
        for n, start, size, simhash in windows.collect()
    } == {
        (n, start, size): bitwise_majority(hashes[start : start + size])
        for n, hashes in hash_rows
        for size in sizes
        for start in range(0, n - size + 1, stride)
    }


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_lsh_index_matches_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    target = -0x1234_5678_9ABC_DEF
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2_000)
    ]
    neighbors = {((target ^ mask) + 2**63) % 2**64 - 2**63 for mask in masks}
    index = decontamination._build_lsh_index(
        spark.sql(f"SELECT {target}L AS wanted, 12 AS size"), radius
    )
    probes = (
        spark.createDataFrame(
            [(simhash, 12) for simhash in neighbors], "fingerprint long, size int"
        )
        .selectExpr("*", "explode(sequence(0, 3)) AS block")
        .selectExpr(
            "fingerprint", f"{decontamination._block_key('fingerprint')} AS key"
        )
    )
    assert {row.fingerprint for row in probes.join(index, "key").collect()} == neighbors


def test_finds_verbatim_items_of_any_length_at_any_offset(spark):
    lengths = [2, 4, 5, 10, 11, 12, 13, 14, 15, 37, 63, 64, 70, 500]
    items = [(length, random_words(length, length)) for length in lengths]
    rows = [(-1, " ".join(random_words("clean", 2_000)))]
    expected = []
    for length, words in items:
        for offset in range(5):
            text = " ".join(
                random_words("before", offset)
                + words
                + random_words("after", offset % 2)
            )
            rows.append(
                (
                    10 * length + offset,
                    text.upper().replace(" ", ",\n") if offset == 4 else text,
                )
            )
            expected.append(
                (10 * length + offset, length, 1.0, offset, offset + length, 0)
            )
    matches = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        max_index_rows=4_000,
    )
    columns = "doc_id", "item_id", "similarity", "start_word", "end_word", "distance"
    assert sorted(collect_sorted_values(matches, *columns)) == expected


def test_computes_exact_weighted_similarity_for_edited_copies(spark, as_if_large):
    prompt = random_words("prompt", 30)
    items = [(n, prompt + random_words(n, 70)) for n in range(6)]
    passages = {
        n: [*words[: 10 + 15 * n], "changed", *words[11 + 15 * n :]]
        for n, words in items
    }
    suffix = random_words("after", 30)
    rows = [
        (n, " ".join(random_words("before", n) + words + suffix))
        for n, words in passages.items()
    ]
    rows += [
        (10, " ".join(prompt + random_words("other", 70))),
        (11, " ".join(items[0][1][::-1])),
    ]

    def get_shingles(words):
        return set(zip(*(words[offset:] for offset in range(5))))

    def weighted_jaccard(item, passage):
        doc_freq = Counter(s for _, words in items for s in get_shingles(words) & item)
        weights = {
            s: int(1000 * math.log(1 + 6 / max(doc_freq[s], 1))) for s in item | passage
        }
        return sum(weights[s] for s in item & passage) / sum(weights.values())

    matches = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), radius=11
    )
    assert collect_sorted_values(matches, "doc_id", "item_id", "similarity") == [
        (n, n, weighted_jaccard(get_shingles(words), get_shingles(passages[n])))
        for n, words in items
    ]


def test_drops_only_contaminated_edge_case_rows(spark):
    words = random_words("item", 30)
    item_text = " ".join(words)
    items = make_benchmark_df(
        spark, [(1, words), (1, words), (None, words), (2, None), (3, ["?!"])]
    )
    clean = [
        (1, "same id, other text"),
        (None, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
    ]
    contaminated = [
        (1, item_text),
        (None, item_text),
        (4, item_text),
        (4, item_text),
        (5, "filler " * 200_000 + item_text),
    ]
    docs = make_documents_df(spark, clean + contaminated)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_values(clean_docs, "doc_id", "text") == sorted(
        clean, key=repr
    )
    assert collect_sorted_values(
        find_contamination(docs, items), "doc_id", "item_id"
    ) == sorted(
        ((doc_id, item_id) for doc_id in (1, None, 4, 5) for item_id in (1, None)),
        key=repr,
    )


def test_empty_documents_or_benchmark_produce_no_matches(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    items = make_benchmark_df(spark, [(1, ["a", "b"])])
    assert drop_contaminated(docs, items.limit(0)).count() == 1
    assert find_contamination(docs.limit(0), items).count() == 0


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
        for item_id, item_text in items
        if item_text.upper() in text.upper()
    }
    matches = collect_rows(benchmark_leaks(spark, sample_dir))
    assert expected and {(row["doc_id"], row["item_id"]) for row in matches} == expected
