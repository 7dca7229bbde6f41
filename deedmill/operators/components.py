"""Connected components for graphs with paths of any length.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It takes about log n iterations even for one long chain,
never increases the edge count, and never collects a node's neighbors: each step is a grouped
minimum and a join.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs
from deedmill.joins import lookup_join
from deedmill.workspace import stage


def connected_components(links: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node of its component.

    ``links`` has the columns ``a`` and ``b`` plus ``group_keys``; each group is a separate graph.
    Root nodes have no row of their own in the result.
    """
    edges = links.filter("a != b").selectExpr(
        *group_keys, "greatest(a, b) AS node", "least(a, b) AS root"
    )
    partitioned_edges = edges.distinct().repartitionByRange(*group_keys, "root", "node")
    edges = stage(partitioned_edges.mapInArrow(_compress_paths, edges.schema))
    while not _has_converged(edges, group_keys):
        edges = stage(_small_star(stage(_large_star(edges, group_keys)), group_keys))
    return edges


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each Arrow batch, which avoids most passes over the full edge set."""
    for batch in batches:
        parents = {}
        for *group, node, root in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            roots = _find_root(parents, (*group, node)), _find_root(
                parents, (*group, root)
            )
            if roots[0] != roots[1]:
                parents[max(roots)] = min(roots)
        star_edges = [(*node, _find_root(parents, node)[-1]) for node in parents]
        if star_edges:
            yield pa.record_batch(list(zip(*star_edges)), schema=batch.schema)


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _has_converged(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether the edges form stars, with every non-root node in exactly one edge."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy(*group_keys, "node").agg(
        *exprs("count(*) AS n", "max(has_root) AS has_root")
    )
    return degrees.filter("has_root AND n > 1").isEmpty()


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbors to its smallest neighbor."""
    min_neighbors = edges.groupBy(*group_keys, "node").agg(
        *exprs("min(root) AS smallest")
    )
    joined = lookup_join(
        edges,
        min_neighbors.withColumnRenamed("node", "root"),
        [*group_keys, "root"],
        "left",
    )
    return joined.selectExpr(*group_keys, "node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy(*group_keys, "node").agg(
        *exprs("min(root) AS smallest")
    )
    return (
        lookup_join(edges, min_neighbors, [*group_keys, "node"])
        .selectExpr(
            *group_keys, "if(root = smallest, node, root) AS node", "smallest AS root"
        )
        .distinct()
    )
