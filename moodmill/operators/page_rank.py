"""PageRank (Page, Brin, Motwani and Winograd, 1999) using a fixed number of power iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.joins import HotKeys, broadcast_if_few
from moodmill.session import estimate_num_partitions
from moodmill.storage import cached, checkpoint_with_metric

_EDGES_PER_PARTITION = (50_000, 5_000_000)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute `in_degree` and `rank` for each `node` from distinct (source, target) `edges`. Ranks sum to 1.

    Each rank is `base_rank * (1 + bonus)`, where `base_rank` is shared by all nodes and `bonus` comes from
    incoming edges. Rank not propagated along edges, including that of dangling nodes, forms the next base rank.
    Each iteration therefore takes one join and one aggregation, and the edges are shuffled only once overall.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges, edge_count = checkpoint_with_metric(edges, F.count("*"))
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, sends)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(sends) AS out_degree"), F.expr("count_if(!sends) AS in_degree")
    )
    nodes, node_count = checkpoint_with_metric(degrees, F.count("*"))
    hot_keys = HotKeys.among(edges, ["source"])

    def build_source_lookup(df: DataFrame) -> DataFrame:
        return broadcast_if_few(
            hot_keys.copy(df.withColumnRenamed("node", "source")),
            node_count + hot_keys.extra_copies,
        )

    links = hot_keys.deal(edges).join(
        build_source_lookup(nodes.drop("in_degree")), hot_keys.join_keys
    )
    partitioned = links.repartition(
        estimate_num_partitions(edges.sparkSession, edge_count, _EDGES_PER_PARTITION),
        *hot_keys.join_keys,
    )
    base_rank = 1 / max(node_count, 1)
    bonuses = nodes.selectExpr("node", "0D AS bonus")
    with cached(partitioned.sortWithinPartitions(*hot_keys.join_keys)) as links:
        for _ in range(iterations if node_count else 0):
            by_target = links.join(
                build_source_lookup(bonuses), hot_keys.join_keys, "left"
            ).groupBy("target")
            contributions = by_target.agg(
                F.expr("sum((1 + coalesce(bonus, 0)) / out_degree) AS inflow")
            )
            inflows, total_inflow = checkpoint_with_metric(
                contributions, F.sum("inflow")
            )
            prev_base_rank, base_rank = (
                base_rank,
                (1 - damping * base_rank * total_inflow) / node_count,
            )
            bonuses = inflows.select(
                "target", F.col("inflow") * (damping * prev_base_rank / base_rank)
            ).toDF("node", "bonus")
    ranked = nodes.join(bonuses, "node", "left").fillna({"bonus": 0.0})
    return ranked.select(
        "node", "in_degree", (base_rank * (1 + F.col("bonus"))).alias("rank")
    )
