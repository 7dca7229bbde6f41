"""Save and load a fitted model's small arrays on any storage that Spark can write to."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write a new Parquet dataset with each array's ``name`` and its ``content`` in NPY format."""
    serialized = []
    for array in arrays.values():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        serialized.append(buffer.getvalue())
    spark.createDataFrame(
        pa.table({"name": list(arrays), "content": serialized})
    ).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by ``write_arrays``, keyed by name."""
    rows = spark.read.parquet(path).collect()
    return {row.name: np.load(io.BytesIO(row.content)) for row in rows}
