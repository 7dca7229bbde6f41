"""Tests for invariants shared by all jobs, the main physical plans, and the CLI."""

from types import SimpleNamespace

import pytest

from deedmill import cli
from deedmill.jobs import JOBS
from deedmill.workspace import get_shared_folder
from tests.support.builders import capture, write_tables
from tests.support.compare import get_executed_plan, collect_sorted_values


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_preserves_session_config(spark, empty_dir, name):
    original_conf = spark.conf.getAll
    rows = JOBS[name](spark, empty_dir).collect()
    assert rows == (
        [(None, "total", 0, 0, 0, 0, 0)] if name.endswith("_summary") else []
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("name", "shuffles", "present", "absent"),
    [
        ("dedup_exact_fields", 1, "1, Partial", "captured_at"),
        ("accepted_pages", 1, "partial_collect_set", "Python"),
        ("extract_page_rows", 1, "ArrowEvalPython", "url"),
        ("deals_with_history", 1, "Generate", "Python"),
        ("history_rule_gap", 1, "partial_min_by", "Join"),
        ("match_capture_requests", 2, "BroadcastHashJoin", "html"),
        ("checkpoint_audit", 0, "from_json(StructField(current", "Python"),
        ("latest_checkpoints", 1, "partial_max", "content"),
    ],
)
def test_plan_shape(spark, sample_dir, name, shuffles, present, absent):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert plan.count("ShuffleQueryStage") == shuffles
    assert plan.count(present) == 1
    assert absent not in plan


def test_row_filters_are_pushed_down_to_scan(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(JOBS["deals_with_history"](spark, sample_dir))
    pushed_filters = plan.split("PushedFilters")[1]
    assert (
        "LessThanOrEqual(page_num,100)" in pushed_filters
        and "IsNull(error)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["checkpoint_audit", "combine_city_csvs", "stream_new_deals"]
)
def test_missing_input_directory_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        JOBS[name](spark, str(tmp_path / "missing"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job_with_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, page_captures=[capture(page_num=n) for n in (1, 2)]
    )
    cli.main(
        [
            "accepted_pages",
            data_dir,
            "--max-pages",
            "1",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_values(result, "page_num", "status") == [
        (1, "accepted"),
        (2, "out_of_range"),
    ]


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
