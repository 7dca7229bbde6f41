"""An inverted file (IVF) index. Vectors are clustered, rotated and stored in column blocks."""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.llm.batches import list_array
from deedmill.llm.dimension_scan import BLOCK_DIMENSIONS, to_column_blocks
from deedmill.llm.fitted import read_arrays, write_arrays
from deedmill.llm.rows import bounded_sample
from deedmill.workspace import stage

_PAGE_SCHEMA = (
    "shard int, list int, ids array<long>, blocks binary, embeddings array<{}>"
)
_VECTORS_PER_PAGE = 256
_SAMPLE_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_TRIAL_QUERIES = 256
_VECTOR_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class IndexLayout:
    """Metadata for assigning vectors to inverted lists and shards.

    Its size is bounded by the sample, so it is small enough to serialize with each task. The lists
    are concatenated and split into shards of ``shard_size`` vectors, so a large list spans several
    shards.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    shard_size: int

    @property
    def dimensions(self) -> int:
        """The vector dimensionality after padding."""
        return len(self.rotation)

    def shard_at(self, position: str) -> str:
        """Return SQL for the shard at ``position`` in the row's ``list``, modulo the list size."""
        start, size = (
            f"array({', '.join(f'{value}L' for value in values)})[list]"
            for values in (
                np.cumsum(self.list_sizes) - self.list_sizes,
                self.list_sizes,
            )
        )
        return f"int(({start} + pmod({position}, {size})) DIV {self.shard_size})"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index and its training ``sample``. Each row of ``pages`` holds part of one list."""

    layout: IndexLayout
    pages: DataFrame
    sample: np.ndarray

    def save(self, path: str) -> None:
        """Write the index to a new directory so later sessions can load it without rebuilding."""
        self.pages.write.parquet(f"{path}/pages")
        arrays = vars(self.layout) | {"sample": self.sample}
        write_arrays(self.pages.sparkSession, f"{path}/fitted", **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by ``save``. Pages are read lazily."""
        arrays = read_arrays(spark, f"{path}/fitted")
        sample = arrays.pop("sample")
        shard_size = int(arrays.pop("shard_size"))
        layout = IndexLayout(**arrays, shard_size=shard_size)
        return cls(layout, spark.read.parquet(f"{path}/pages"), sample)

    def probes_for(self, k: int, recall: float) -> int:
        """Estimate how many lists a query must probe to reach the target ``recall`` at ``k``.

        Recall is measured against a brute-force search of the sample. Neighbors in the full dataset
        are closer than those in the sample, so this tends to overestimate the number of probes.
        """
        centroids = self.layout.centroids
        unit_vectors = normalize_vectors(self.sample)[0]
        list_ids = _nearest_lists(unit_vectors, centroids)
        required_probes = [1]
        for query_idx in range(min(_TRIAL_QUERIES, len(self.sample))):
            neighbors = np.argsort(-(self.sample @ self.sample[query_idx]))[: k + 1]
            list_ranks = (
                np.argsort(np.argsort(-(centroids @ unit_vectors[query_idx]))) + 1
            )
            required_probes.extend(
                list_ranks[list_ids[neighbors[neighbors != query_idx][:k]]]
            )
        return int(np.quantile(required_probes, recall, method="higher"))


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the minimum ``embedding``.

    A row is invalid if its ID is null, or if its vector is null, is all zeros, or has a null or
    non-finite component.
    """
    is_finite = "x -> coalesce(abs(x) < double('inf'), false)"
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter(f"vec_id IS NOT NULL AND forall(embedding, {is_finite})")
        .filter("exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    df: DataFrame, sample_size: int = 20_000, shard_size: int = 8_192, seed: int = 0
) -> VectorIndex:
    """Build an index over the (``vec_id``, ``embedding``) rows kept by ``select_valid_vectors``.

    The centroids are fitted on at most ``sample_size`` vectors. Each task searches about
    ``shard_size`` vectors at a time. Shorter vectors are zero-padded.
    """
    vectors_df = stage(select_valid_vectors(df))
    n_vectors, max_length = vectors_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    dimensions = -(-(max_length or 1) // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    rng = np.random.default_rng(seed)
    raw_sample = bounded_sample(
        vectors_df, "vec_id", sample_size, n_vectors, seed
    ).toArrow()["embedding"]
    sample = rng.permutation(np.unique(as_matrix(raw_sample, dimensions), axis=0))
    n_lists = min(isqrt(n_vectors), len(sample) // _SAMPLE_PER_LIST)
    centroids = _fit_centroids(normalize_vectors(sample)[0], max(n_lists, 1))

    @F.arrow_udf("int")
    def assign_list_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(_nearest_lists(as_matrix(embeddings, dimensions), centroids))

    assigned_df = stage(vectors_df.withColumn("list", assign_list_udf("embedding")))
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in assigned_df.groupBy("list").count().collect():
        list_sizes[list_id] = size
    n_shards = -(-n_vectors // shard_size)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions))).Q
    layout = IndexLayout(
        rotation, centroids, list_sizes, -(-n_vectors // n_shards) if n_vectors else 1
    )

    def paginate(group: pa.Table) -> pa.Table:
        return _paginate(layout, group)

    pages_df = (
        assigned_df.selectExpr("*", f"{layout.shard_at('xxhash64(vec_id)')} AS shard")
        .groupBy("shard", "list")
        .applyInArrow(
            paginate, _PAGE_SCHEMA.format(dict(vectors_df.dtypes)["embedding"])
        )
    )
    return VectorIndex(layout, stage(pages_df), sample)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncating or zero-padding rows to ``dimensions``."""
    truncated = pc.list_slice(embeddings, 0, dimensions)
    lengths = pc.list_value_length(truncated).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        truncated
    ).to_numpy()
    return matrix


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows remain zero."""
    norms = np.maximum(np.hypot.reduce(vectors, axis=1), np.finfo(float).tiny)
    return vectors / norms[:, None], norms


def _nearest_lists(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    list_ids = np.zeros(len(vectors), np.int32)
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        batch_slice = slice(start, start + _VECTOR_BATCH_SIZE)
        list_ids[batch_slice] = (vectors[batch_slice] @ centroids.T).argmax(axis=1)
    return list_ids


def _fit_centroids(unit_vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first rows."""
    centroids = np.resize(unit_vectors, (n_clusters, unit_vectors.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_lists(unit_vectors, centroids), unit_vectors)
        centroids = np.where(
            sums.any(axis=1)[:, None], normalize_vectors(sums)[0], centroids
        )
    return centroids


def _paginate(layout: IndexLayout, group: pa.Table) -> pa.Table:
    group = group.sort_by("vec_id")
    vectors = as_matrix(group["embedding"], layout.dimensions)
    pages = np.array_split(vectors, -(-len(vectors) // _VECTORS_PER_PAGE))
    blocks = (
        to_column_blocks(normalize_vectors(page)[0] @ layout.rotation) for page in pages
    )
    return pa.table(
        {
            "shard": group["shard"][: len(pages)],
            "list": group["list"][: len(pages)],
            "ids": list_array(map(len, pages), group["vec_id"].to_numpy()),
            "blocks": [block.tobytes() for block in blocks],
            "embeddings": list_array(
                map(len, pages), group["embedding"].combine_chunks()
            ),
        }
    )
