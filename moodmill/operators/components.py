"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).

Edges are stored as (`node`, `parent`), where `parent` is the smaller endpoint. Each iteration redirects edges
toward smaller nodes while preserving connectivity, until every component is a star centred on its minimum
node. The number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.joins import lookup_join
from moodmill.session import ship_package
from moodmill.storage import WorkFolder, checkpoint, store

EDGES_PER_MERGE = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `component`, identified by the minimum reachable node.

    `input_edges` has two columns of the same type. Edge direction, duplicates and self-loops are ignored.
    Each iteration is materialised as a table. A checkpoint would retain Spark's size estimate, which
    squares with every self-join until query planning hangs.
    """
    ship_package(input_edges.sparkSession)
    valid_edges = input_edges.toDF("one", "other").filter("one != other")
    num_partitions = 1 + valid_edges.count() // EDGES_PER_MERGE
    edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    with WorkFolder(input_edges.sparkSession, "components") as scratch:
        for iteration in count():
            edges = store(
                _merge_within_partitions(edges.distinct().coalesce(num_partitions)),
                f"pass-{iteration}",
                scratch,
            )
            if _is_star_forest(edges):
                return checkpoint(_candidate_components(edges))
            edges = _small_star(checkpoint(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined = lookup_join(edges.withColumnRenamed("parent", "via"), min_parents, ["via"])
    return joined.selectExpr("node", "coalesce(least, via) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
    )
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _candidate_components(edges: DataFrame) -> DataFrame:
    """Return all distinct (`node`, `component`) assignments, treating each parent as a component root."""
    return edges.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, component)"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    return (
        _candidate_components(edges)
        .groupBy("node")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, in bounded chunks, to reduce the number of iterations."""
    flush_threshold = EDGES_PER_MERGE

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= flush_threshold:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(merge, edges.schema)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find: link each root to its minimum adjacent root and compress paths until no edge spans two trees."""
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
        .unique()
        .sort()
    )
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "parent": nodes.take(root[leaves])}
    )
