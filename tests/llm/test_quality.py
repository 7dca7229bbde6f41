"""Test the CRF against brute-force enumeration and the classifier against held-out labels."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedmill.llm import quality
from deedmill.llm.crf import fit_crf, forward_backward
from deedmill.llm.quality import QualityModel, drop_low_quality, train_quality_model
from deedmill.llm.queries import quality_scores
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    random_paragraphs,
    random_words,
    read_rows,
)
from tests.support.compare import collect_sorted_values


def random_boilerplate(seed, num_lines=4):
    """Generate synthetic navigation boilerplate."""
    return "\n".join(
        " | ".join(random_words(f"{seed} {line}", 20)) + " |"
        for line in range(num_lines)
    )


TRAINING_DOCUMENTS = [
    (
        n,
        (
            random_paragraphs(n)
            if n % 3
            else f"{random_paragraphs(n, n % 2)}\n{random_boilerplate(n)}"
        ),
    )
    for n in range(150)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(150)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def assess(spark, model, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return [
        assessment
        for _, assessment in sorted(
            docs_df.select("doc_id", model.assess("text")).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [
        (None, "no id"),
        (200, None),
        (201, ""),
        (202, "disputed"),
        TRAINING_DOCUMENTS[0],
    ]
    edge_case_labels = [
        (None, 1),
        (200, 1),
        (201, 1),
        (202, 0),
        (202, 1),
        (203, 1),
        (1, None),
        LABELS[0],
    ]
    docs_df = make_documents_df(spark, TRAINING_DOCUMENTS + edge_case_docs)
    return train_quality_model(docs_df, labels(spark, LABELS + edge_case_labels))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    counts = np.array([1, 0, 7, 2, 4])
    scores = 3 * rng.normal(size=counts.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in np.split(scores, np.cumsum(counts)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain))), int)
        weights = np.exp(
            [path @ chain + transitions[path[:-1], path[1:]].sum() for path in paths]
        )
        marginals += list(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(scores, transitions, counts),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("shift", [1, -1])
def test_crf_learns_labels_from_neighboring_features(shift):
    signal = np.random.default_rng(0).choice([-1.0, 1.0], size=(200, 10))
    targets = (np.roll(signal, shift, axis=1) > 0).astype(int)
    targets[:, [0, -1]] = 0
    features = np.stack([np.ones(2_000), signal.ravel()], axis=1)
    counts = np.full(200, 10)
    marginals = fit_crf(features, counts, targets.ravel(), 0.1).marginals(
        features, counts
    )
    assert ((marginals > 0.5) == targets.ravel()).all()


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = f"{random_paragraphs('new', 3)}\n\n{random_boilerplate('new', 3)}"
    (assessment,) = assess(spark, model, [text])
    assert [score > 0.5 for score in assessment.line_scores] == [True] * 3 + [False] * 3
    lengths = [len(line) for line in text.split("\n") if line]
    assert assessment.good_share == pytest.approx(
        np.average(assessment.line_scores, weights=lengths)
    )


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    texts = [random_boilerplate("new"), random_paragraphs("new"), None]
    path = str(tmp_path / "model")
    model.save(spark, path)
    assert assess(spark, QualityModel.load(spark, path), texts) == assess(
        spark, model, texts
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    clean_text = random_paragraphs("clean")
    good_rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, random_paragraphs("long", 5_000)),
    ]
    bad_rows = [
        (1, random_boilerplate(1)),
        (3, None),
        (4, ""),
        (5, " \n\t"),
        (6, f"{clean_text}\n{random_boilerplate(6, 5_000)}"),
    ]
    docs_df = make_documents_df(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_values(filtered_df, "doc_id", "text") == sorted(
        good_rows, key=repr
    )
    assert [tuple(assessment) for assessment in assess(spark, model, [None, ""])] == [
        (0, 0, [])
    ] * 2
    assert drop_low_quality(docs_df.limit(0), model).count() == 0


def test_training_without_labels_gives_neutral_scores(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, TRAINING_DOCUMENTS), labels(spark, [])
    )
    assert [
        assessment.score
        for assessment in assess(
            spark, untrained_model, [random_boilerplate(0), "A word."]
        )
    ] == [0.5, 0.5]


def test_training_sample_respects_size_limits(spark):
    docs_df = make_documents_df(spark, TRAINING_DOCUMENTS)
    labels_df = labels(spark, LABELS)
    assert (
        len(quality._sample_training_lines(docs_df, labels_df, 20, 1_000)[0].counts)
        == 20
    )
    assert (
        45
        < len(quality._sample_training_lines(docs_df, labels_df, 20, 50)[0].lengths)
        <= 50
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for flip in (0, 1):
        data_dir = tmp_path / str(flip)
        data_dir.mkdir()
        label_values = [
            label ^ (flip * (crc32(str(doc_id).encode()) % 5 == 0))
            for doc_id, label in LABELS
        ]
        pq.write_table(
            make_document_table(TRAINING_DOCUMENTS), data_dir / "documents.parquet"
        )
        pq.write_table(
            pa.table({"doc_id": range(150), "quality": label_values}),
            data_dir / "labels.parquet",
        )
        results.append(sorted(quality_scores(spark, str(data_dir)).collect()))
    assert results[0] == results[1]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_by_id = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).collect()
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
