"""Tests for writing and reading CSV and checkpoint files. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from dataclasses import replace
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext

from deedmill.plans.export import export_checkpoints, export_neighborhood_csvs
from deedmill.schema import COLLECTION_ORDER, FIELD_HEADERS, FIELDS
from deedmill.sources import checkpoints, exports, file_sink
from deedmill.sources.csv_blocks import (
    is_quoted_after,
    read_csv_block,
    read_csv_files,
    survey_block,
)
from deedmill.sources.file_sink import FileWriter, FileLayout, write_files
from deedmill.sources.file_source import list_files
from deedmill.sources.storage import Folder
from deedmill.statements import load_statement
from tests.support.builders import (
    BOM,
    checkpoint_json,
    deal,
    key_of,
    records,
    write_tables,
)
from tests.support.compare import (
    assert_same_rows,
    frame,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

CSV_TOKENS = ["a", "ב", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\r"]
EDGE_CASE_DEALS = [
    deal(1, address=' רש"י 4,\r\nאגף\rב ', rooms="NA", floor=None),
    deal(2, address='#\n,{"', area_sqm="", price="007"),
    *map(deal, range(3, 200)),
]
FIRST_CHECKPOINT = "checkpoint_A_20240101_000000_1.json"


def parse_with_stdlib_csv(text):
    return [
        line
        for line in csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))
        if line
    ]


def group_by_neighborhood(data_dir):
    groups = {}
    query = (
        f"{load_statement('dedup_first_wins')} ORDER BY {', '.join(COLLECTION_ORDER)}"
    )
    for row in run_sql(data_dir, query):
        groups.setdefault(row["neighborhood"], []).append(row)
    return groups


def write_large_checkpoint(spark, output_dir):
    entries = [
        fields
        | {"file_name": FIRST_CHECKPOINT, "place": position, "key_hash": key_of(fields)}
        for position, fields in enumerate(EDGE_CASE_DEALS)
    ]
    checkpoints.write_checkpoints(
        frame(spark, entries[::-1]), str(output_dir)
    ).all_or_raise()
    return output_dir / FIRST_CHECKPOINT


def test_csv_parsing_matches_stdlib(spark):
    rng = random.Random(1)
    texts = [
        rng.choice(["", BOM]) + "".join(rng.choices(CSV_TOKENS, k=rng.randrange(25)))
        for _ in range(2000)
    ]
    parsed_df = exports.parse(
        frame(spark, ({"text": text, "content": text} for text in texts))
    )
    for file in parsed_df.collect():
        header, *lines = parse_with_stdlib_csv(file.text) or [[]]
        is_truncated = parse_with_stdlib_csv(file.text + "\nend")[-1] != ["end"]
        valid = [
            line
            for line in lines[: len(lines) - is_truncated]
            if len(line) <= len(header)
        ]
        assert (file.header, file.records) == (header, valid)
        assert len(file.rejects) == len(lines) - len(valid)


@settings(max_examples=1500)
@given(
    st.lists(st.sampled_from(CSV_TOKENS), min_size=20, max_size=120), st.integers(4, 30)
)
def test_csv_block_parsing_matches_whole_file_parsing(tokens, block_bytes):
    text = f'{BOM}x,"y\n"\r\n' + "".join(tokens)
    file = pa.BufferReader(text.encode())
    transitions = (
        survey_block(block_bytes, file, n)
        for n in range(1, -(-file.size() // block_bytes))
    )
    quote_states = accumulate(transitions, is_quoted_after, initial=False)
    blocks = [
        read_csv_block(block_bytes, file, *block) for block in enumerate(quote_states)
    ]
    parsed = [
        parse_with_stdlib_csv(block.decode()) for block in blocks if block is not None
    ]
    assert {tuple(lines[0]) for lines in parsed} == {("x", "y\n")}
    assert [line for lines in parsed for line in lines[1:]] == parse_with_stdlib_csv(
        text
    )[1:]


def test_quoted_and_unquoted_csv_files_are_split_into_small_blocks(spark, tmp_path):
    texts = {
        "plain": "x,y\r\n" + "".join(f"{n},b\r\n" for n in range(2_000)),
        "only_line_breaks": "x,y\n" + '"\n\n\n",",\n"\n' * 1_000,
        "mixed": "x,y\n" + "".join(random.Random(2).choices(CSV_TOKENS, k=10_000)),
        "small": "x,y\n1,2",
        "empty": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    blocks_df = read_csv_files(
        list_files(spark, str(tmp_path)), str(tmp_path), block_bytes=301
    )
    blocks = sorted(blocks_df.collect(), key=lambda row: row.block)
    assert max(len(row.content) for row in blocks) < 600
    assert {row.path for row in blocks} == texts.keys()
    for name, text in texts.items():
        parsed = [
            parse_with_stdlib_csv(row.content)[1:] for row in blocks if row.path == name
        ]
        assert sum(parsed, []) == parse_with_stdlib_csv(text)[1:]


def test_csv_written_by_multiple_tasks_matches_pandas_bytes(
    spark, tmp_path, as_if_large
):
    deals = [
        fields | {"path": "A.csv", "place": n}
        for n, fields in enumerate(EDGE_CASE_DEALS, 1)
    ]
    files_df = exports.write_deal_files(
        frame(spark, deals[::-1]), str(tmp_path), ["place"]
    ).files

    pandas_df = pd.DataFrame(EDGE_CASE_DEALS).rename(columns=FIELD_HEADERS)
    expected = pandas_df.to_csv(index=False, lineterminator="\r\n").encode("utf-8-sig")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "A.csv": expected
    }

    reloaded_df = exports.read_back(files_df, str(tmp_path), block_bytes=700)
    assert sorted(collect_sorted_values(reloaded_df, "record_num", *FIELDS)) == [
        (fields["place"], *(fields[name] or None for name in FIELDS))
        for fields in deals
    ]


def test_checkpoint_written_by_multiple_tasks_is_valid_json_and_restores_in_blocks(
    spark, tmp_path, as_if_large
):
    text = write_large_checkpoint(spark, tmp_path).read_text(encoding="utf-8")
    expected = [
        {k: v for k, v in fields.items() if v is not None} for fields in EDGE_CASE_DEALS
    ]
    assert json.loads(text) == json.loads(
        checkpoint_json(expected, timestamp="20240101_000000")
    )
    assert "כתובת" in text

    split_config = replace(checkpoints.SPLITTING, block_bytes=1500)
    blocks_df = checkpoints.restore(
        spark, checkpoint_dir=str(tmp_path), splitting=split_config
    )
    restored_df = checkpoints.extract_records(blocks_df, "block").orderBy(
        "block", "record_num"
    )
    assert blocks_df.count() > 20
    assert collect_rows(restored_df.select(*FIELDS)) == EDGE_CASE_DEALS
    keys = [row.key_hash for row in checkpoints.extract_seen_keys(blocks_df).collect()]
    assert sorted(keys) == sorted(map(key_of, EDGE_CASE_DEALS))


def test_truncated_large_checkpoint_restores_no_records(spark, tmp_path):
    file = write_large_checkpoint(spark, tmp_path)
    file.write_bytes(file.read_bytes()[:20_000])
    split_config = replace(checkpoints.SPLITTING, block_bytes=1500)
    blocks_df = checkpoints.restore(
        spark, checkpoint_dir=str(tmp_path), splitting=split_config
    )
    assert collect_sorted_values(blocks_df, "file_name", "format", "data") == [
        (FIRST_CHECKPOINT, None, [])
    ]


def test_unwritable_path_does_not_block_other_writes(spark, tmp_path):
    (tmp_path / "out" / "folder").mkdir(parents=True)
    invalid_paths = ["../escaped", "folder", "nul\0", "x" * 300]
    df = frame(
        spark, ({"path": path, "line": "text"} for path in [*invalid_paths, "sub/fine"])
    )
    result = write_files(df, str(tmp_path / "out"), ["line"], "line")

    assert sorted(row.path for row in result.failures().collect()) == invalid_paths
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [
        tmp_path / "out/sub/fine"
    ]
    with pytest.raises(OSError, match="4 file"):
        result.all_or_raise()


@pytest.mark.parametrize("texts", [["whole"], ["first ", "second"]])
def test_publish_is_idempotent(tmp_path, texts):
    parts = []
    for part_num, text in enumerate(texts):
        (tmp_path / f"part{part_num}").write_text(text)
        parts.append({"name": f"part{part_num}", "spans": [[0, len(text), 1]]})
    staging = Folder(LocalFileSystem(), str(tmp_path))
    target = Folder(LocalFileSystem(), str(tmp_path / "out"))
    writer = FileWriter(staging, target, FileLayout())
    assert writer.publish("file", parts) == writer.publish("file", parts)
    assert (tmp_path / "out" / "file").read_text() == "".join(texts)


def test_task_retries_after_write_produce_complete_file(
    spark, tmp_path, as_if_large, monkeypatch
):
    def fail_first_attempt(method):
        def wrapper(writer, batches):
            yield from method(writer, batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")

        return wrapper

    class FlakyWriter(FileWriter):
        write_parts = fail_first_attempt(FileWriter.write_parts)
        publish_files = fail_first_attempt(FileWriter.publish_files)

    expected = write_large_checkpoint(spark, tmp_path / "calm").read_bytes()
    monkeypatch.setattr(file_sink, "FileWriter", FlakyWriter)
    file = write_large_checkpoint(spark, tmp_path / "unlucky")
    assert list(file.parent.iterdir()) == [file]
    assert file.read_bytes() == expected


def test_csv_export_round_trips(spark, data_dir):
    expected = [
        {"file_name": f"{name}.csv", "record_num": n}
        | {field: row[field] or None for field in FIELDS}
        for name, rows in group_by_neighborhood(data_dir).items()
        for n, row in enumerate(rows, 1)
    ]
    assert_same_rows(export_neighborhood_csvs(spark, data_dir), expected)


def test_export_overwrites_only_its_target_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    for name in ("A.csv", "B.csv"):
        (output_dir / name).write_text("earlier\n" * 500)
    data_dir = write_tables(tmp_path, deal_records=records([deal()]))
    assert export_neighborhood_csvs(spark, data_dir, str(output_dir)).count() == 1
    assert {
        file.name: b"earlier" in file.read_bytes() for file in output_dir.iterdir()
    } == {
        "A.csv": False,
        "B.csv": True,
    }


def test_checkpoint_export_round_trips_records_and_keys(spark, data_dir, tmp_path):
    groups = group_by_neighborhood(data_dir)
    expected = [
        {
            "neighborhood": name,
            "record_count": len(rows),
            "key_count": len(rows),
            "field_count": sum(
                row[field] is not None for row in rows for field in FIELDS
            ),
            "first_key": rows[0]["key_hash"],
            "last_key": rows[-1]["key_hash"],
        }
        for name, rows in groups.items()
    ]
    assert_same_rows(
        export_checkpoints(spark, data_dir, str(tmp_path)).drop("file_name"), expected
    )

    restored_df = checkpoints.restore(spark, checkpoint_dir=str(tmp_path))
    deals = [
        row | {"record_num": n}
        for rows in groups.values()
        for n, row in enumerate(rows, 1)
    ]
    for actual_df, columns in [
        (
            checkpoints.extract_records(restored_df),
            ("neighborhood", "record_num", *FIELDS),
        ),
        (checkpoints.extract_seen_keys(restored_df), ("neighborhood", "key_hash")),
    ]:
        assert collect_sorted_values(actual_df, *columns) == collect_sorted_values(
            deals, *columns
        )
    assert set(collect_sorted_values(restored_df, "counter")) == {(1,)}
