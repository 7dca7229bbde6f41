"""Intermediate results, persisted to shared cluster storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        checkpoint_dir = context.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="deedmill-")
        if checkpoint_dir is None:
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/deedmill/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet so that the planner gets accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost cannot be estimated from its input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
