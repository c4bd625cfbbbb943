"""Distributed approximate maximum inner product search (MIPS).

Vectors are hash-partitioned by id into shards, and queries into blocks. Both have bounded size, so duplicate vectors
cause no skew. Each task indexes one shard and searches it for one block of queries (`projected_search`); Spark merges
the per-shard results. Nothing is broadcast or collected.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from moodmill.llm.arrays import list_offsets
from moodmill.llm.frames import deduplicate_by_key
from moodmill.llm.projected_search import NO_NEIGHBOUR, ProjectedIndex
from moodmill.session import estimate_num_partitions, ship_package

_MIN_QUERIES_PER_BLOCK = 64
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchOptions:
    """Options for a search in `projections` dimensions that finds each true neighbour with probability >= `confidence`.

    A confidence of 1 scores every vector, which makes the search exact. A shard holds about `shard_values` values,
    and a block at most about `block_values`.
    """

    projections: int = 16
    confidence: float = 0.97
    shard_values: int = 1 << 22
    block_values: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.confidence <= 1
            or min(self.projections, self.shard_values, self.block_values) < 1
        ):
            raise ValueError(
                f"confidence must be above 0 and at most 1, and the sizes must be positive: {self}"
            )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Return the approximate `k` nearest `vectors` for each query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. The score is the inner product
    of the original vectors in double precision, with ties broken by the smaller id. A query never matches its own id,
    and returns all other vectors if there are fewer than `k`.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are dropped, as are rows with a
    null id. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. The result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    spark = vectors.sparkSession
    ship_package(spark)
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    shape_aggs = [F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))]
    (num_queries, query_dim), (num_vectors, dim) = (
        queries.agg(*shape_aggs).first(),
        vectors.agg(*shape_aggs).first(),
    )
    dim = max(dim, query_dim)
    values_per_row = max(dim, 2 * options.projections, 2 * k)
    num_shards = max(1, math.ceil(num_vectors * values_per_row / options.shard_values))
    num_blocks = max(
        math.ceil(num_queries * values_per_row / options.block_values),
        math.ceil(
            estimate_num_partitions(
                spark, num_queries, (_MIN_QUERIES_PER_BLOCK, max(1, num_queries))
            )
            / num_shards
        ),
    )

    def group_by_cell(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        """Give each (shard, block) cell its own task. AQE would coalesce cells by byte size, ignoring compute cost."""
        bucketed_df = df.withColumn(
            bucket_column, F.pmod(F.hash("vec_id"), num_buckets)
        )
        replicated_df = bucketed_df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        cells_df = replicated_df.select(
            "vec_id",
            "embedding",
            (F.col("shard") * num_blocks + F.col("block")).alias("cell"),
        )
        return cells_df.repartitionById(num_shards * num_blocks, "cell").groupBy("cell")

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(block, shard.sort_by("vec_id"), dim, k, options)

    query_groups = group_by_cell(queries, "block", num_blocks, "shard", num_shards)
    vector_groups = group_by_cell(vectors, "shard", num_shards, "block", num_blocks)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    candidates_df = query_groups.cogroup(vector_groups).applyInArrow(
        search_cell, _RESULT_SCHEMA
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def measure_recall(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    options: SearchOptions = SearchOptions(),
) -> float | None:
    """Return recall@k for these `options` against an exact search, or None if there are no true neighbours."""
    approx_df = nearest_neighbours(queries, vectors, k, options)
    exact_df = nearest_neighbours(
        queries, vectors, k, replace(options, confidence=1)
    ).select("query_id", "vec_id")
    return (
        exact_df.join(approx_df, exact_df.columns, "left")
        .agg(F.avg(F.isnotnull("rank").cast("int")))
        .first()[0]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    valid_df = df.where(f"{all_finite} AND exists(embedding, value -> value != 0)")
    return deduplicate_by_key(
        valid_df.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < np.diff(list_offsets(embeddings))[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _search(
    block: pa.Table, shard: pa.Table, dim: int, k: int, options: SearchOptions
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    if not len(query_ids) or not len(vec_ids):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.zeros(0)}
        )
    projections = np.random.default_rng(options.seed).normal(
        size=(dim + 1, options.projections)
    )
    index = ProjectedIndex(_to_embedding_matrix(shard, dim), projections)
    nearest = index.search(
        _to_embedding_matrix(block, dim),
        pd.Index(vec_ids).get_indexer(query_ids),
        k,
        options.confidence,
    )
    is_match = nearest.members != NO_NEIGHBOUR
    matched_query_ids = query_ids[np.nonzero(is_match)[0]]
    neighbour_ids = vec_ids[nearest.members[is_match]]
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": neighbour_ids,
            "score": nearest.scores[is_match],
        }
    )
