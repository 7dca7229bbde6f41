"""Test the corpus pipeline stages, both chained together and in isolation."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from deedmill.workspace import stage
from tests.llm.corpus import make_document_table, make_documents_df, random_paragraphs
from tests.llm.test_quality import LABELS, TRAINING_DOCUMENTS
from tests.llm.test_sharding import assert_exact_shards
from tests.support.compare import collect_sorted_values

BENCHMARK_ITEM = random_paragraphs("benchmark", 2)


def write_data_dir(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(
        pa.table(list(zip(*LABELS)), ["doc_id", "quality"]), folder / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    extra_rows = [
        (200, None),
        (201, ""),
        (202, random_paragraphs(1).replace(" ", "  ", 1)),
        TRAINING_DOCUMENTS[2],
    ]
    extra_rows += [
        (203, f"{random_paragraphs('host')} {BENCHMARK_ITEM}"),
        (None, random_paragraphs("no id")),
    ]
    rows = [
        (doc_id, text, ["a", "b", None][len(text or "") % 3])
        for doc_id, text in TRAINING_DOCUMENTS + extra_rows
    ]
    data_dir, docs, ids_by_stage = (
        write_data_dir(tmp_path, rows),
        make_documents_df(spark, rows),
        {},
    )
    columns = docs.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    clean_ids = Counter([None, *(doc_id for doc_id, label in LABELS if label)])
    assert ids_by_stage["quality"] == clean_ids + Counter([2, 202, 203])
    assert ids_by_stage["near_duplicates"] == clean_ids + Counter([203])
    assert ids_by_stage["decontamination"] == clean_ids
    assert ids_by_stage["mixing"] <= clean_ids + clean_ids
    assert ids_by_stage["mixing"].total() == pytest.approx(
        1.5 * clean_ids.total(), abs=4
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert_exact_shards(collect_sorted_values(docs, "shard", "slot"), 40)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [3, 3, 4]),
        ("near_duplicates", [1, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("mixing", [3, 3, 3, 3]),
        ("sharding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, expected):
    rows = [
        (None, None, None),
        (1, None, None),
        (2, "", None),
        *[(3, random_paragraphs(1), "a")] * 2,
    ]
    docs = make_documents_df(spark, [*rows, (4, random_paragraphs("long", 4_000), "b")])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_data_dir(tmp_path, TRAINING_DOCUMENTS)
    )
    output_ids = [doc_id for (doc_id,) in collect_sorted_values(result, "doc_id")]
    assert output_ids in (
        [[*expected, 4], [*expected, 4, 4]] if name == "mixing" else [expected]
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, write_data_dir(tmp_path, []))
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert result.count() == 0
