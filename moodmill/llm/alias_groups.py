"""DataFrame-only connected components, using the large-star/small-star algorithm of Kiveris et al. (2014).

Each edge points from a `node` to a smaller `parent`. Each iteration redirects edges toward smaller nodes until every
component is a star centred on its minimum node. The number of iterations is logarithmic in the longest path. Minima
are aggregated and joined back with a salted join to handle skew from high-degree nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.frames import salted_join, scratch_space
from moodmill.storage import store


def alias_groups(links: DataFrame) -> DataFrame:
    """Map each `node` in the two-column edge list `links` to its `component`, the smallest node reachable from it.

    Edge direction, duplicates and cycles do not affect the result. Self-loops and edges with a null endpoint are
    dropped. Every step is written to storage, so losing an executor only requires recomputing the current step.
    """
    valid_links = links.toDF("one", "other").filter("one != other")
    edges = valid_links.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    with scratch_space(links.sparkSession, "aliases") as scratch_dir:
        for iteration in count():
            edges = store(edges.distinct(), f"small-{iteration}", scratch_dir)
            assignments = edges.selectExpr(
                "stack(2, node, parent, parent, parent) AS (node, component)"
            ).distinct()
            if assignments.groupBy("node").count().filter("count > 1").isEmpty():
                return store(assignments, "aliases")
            edges = _small_star(
                store(_large_star(edges).distinct(), f"large-{iteration}", scratch_dir)
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return salted_join(edges, min_neighbours, "parent", "node", "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = salted_join(edges, min_neighbours, "node", "parent")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
