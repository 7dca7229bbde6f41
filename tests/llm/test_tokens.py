"""Test token attribution against a reference tokenizer's offsets and brute-force counts."""

import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedmill.llm.queries import sentence_token_counts
from deedmill.llm.tokens import (
    LINES,
    RULES,
    SENTENCES,
    OffsetEncoder,
    Vocabulary,
    allocate_tokens,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.corpus import make_documents_df, read_rows

TEXTS = st.lists(
    st.sampled_from(
        [
            "the",
            " ",
            "  ",
            "\n",
            ".",
            "?! ",
            "ing",
            "é",
            "漢",
            "🙂",
            "7",
            "<|endoftext|>",
        ]
    )
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return OffsetEncoder(vocabulary)


@pytest.fixture(scope="module")
def offsets():
    """Provide reference token spans from Hugging Face ``tokenizers`` with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_counts(token_spans, sections, rule):
    counts = [0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for token_start, token_end in token_spans:
        overlaps = {
            n: min(token_end, end) - max(token_start, start)
            for n, (start, end) in enumerate(sections)
        }
        matches = {
            section_idx: overlap
            for section_idx, overlap in overlaps.items()
            if overlap > 0
        }
        n_crossing += len(matches) > 1
        n_outside += not matches
        for section_idx, overlap in matches.items():
            section_by_rule = {
                "first": min(matches),
                "last": max(matches),
                "majority": max(matches, key=matches.get),
            }
            share = overlap / sum(matches.values())
            counts[section_idx] += (
                section_idx == section_by_rule[rule]
                if rule in section_by_rule
                else share
            )
    return pytest.approx(counts), n_crossing, n_outside


@given(TEXTS, st.lists(st.integers(0, 40), max_size=12), st.sampled_from(RULES))
def test_spans_and_allocation_match_reference(encoder, offsets, text, boundaries, rule):
    token_spans = encoder.spans(text)
    assert list(zip(*token_spans)) == offsets(text)
    boundaries = sorted(boundaries + boundaries[::3])
    sections = list(zip(boundaries[::2], boundaries[1::2]))
    counts, *other_counts = allocate_tokens(
        token_spans, *np.array(sections, int).reshape(-1, 2).T, rule
    )
    assert (counts.tolist(), *other_counts) == brute_force_counts(
        offsets(text), sections, rule
    )


@given(TEXTS, st.sampled_from([LINES, SENTENCES]))
def test_line_and_sentence_splitting_is_lossless(text, pattern):
    parts = re.findall(pattern, text)
    assert "".join(parts) == text and all(parts)


def test_sentence_token_counts_sum_to_document_totals(spark, sample_dir, offsets):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    rows = sentence_token_counts(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_spans = offsets(texts[row.doc_id])
        counts = [section.tokens for section in row.sections]
        assert row.n_tokens == len(token_spans) == sum(counts)
        if len(token_spans) < 200:
            expected = brute_force_counts(
                token_spans, [section[:2] for section in row.sections], "majority"
            )
            assert (counts, row.n_crossing, row.n_outside) == expected


@pytest.mark.parametrize(
    "rule, shares",
    [
        ("first", [1, 0]),
        ("last", [0, 1]),
        ("majority", [0, 1]),
        ("proportional", [0.4, 0.6]),
    ],
)
def test_token_spanning_two_fields_is_allocated_by_rule(
    spark, vocabulary, rule, shares
):
    records_df = spark.sql(
        "SELECT 1 AS doc_id, 'he' AS spans, string(NULL) AS gap, 'llo' AS text"
    )
    result = count_field_tokens(
        records_df, vocabulary, ["spans", "gap", "text"], "", rule
    ).first()
    assert (result.n_tokens, result.n_crossing) == (1, 1)
    assert result.field_tokens == pytest.approx(
        {"spans": shares[0], "gap": 0, "text": shares[1]}
    )


def test_invalid_section_spans_are_clipped(spark, vocabulary):
    spans = [(-5, 3), None, (2, 7), (None, 9), (13, 99)]
    schema = "doc_id long, text string, spans array<struct<start long, end long>>"
    docs_df = spark.createDataFrame(
        [(1, "one two three four", spans), (2, "one", None)], schema
    )
    first, second = sorted(
        count_section_tokens(docs_df, vocabulary, F.col("spans")).collect()
    )
    assert first == (
        1,
        4,
        0,
        1,
        [(0, 3, 1), (3, 3, 0), (3, 7, 1), (7, 7, 0), (13, 18, 1)],
    )
    assert second == (2, 1, 0, 1, [])


def test_edge_case_rows_are_counted_without_truncation(spark, vocabulary, offsets):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "twice\n"), (3, "twice\n")]
    rows += [
        (4, "line\n" * 100_000),
        (5, "a" * 1_100_000),
        (6, "a" + " " * 1_100_000 + "b"),
    ]
    result = count_section_tokens(make_documents_df(spark, rows), vocabulary).collect()
    assert sorted(((row.doc_id, row.n_tokens) for row in result), key=repr) == sorted(
        ((doc_id, len(offsets(text))) for doc_id, text in rows), key=repr
    )
    assert (
        count_section_tokens(make_documents_df(spark, []), vocabulary).collect() == []
    )
