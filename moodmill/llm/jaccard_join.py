"""Cluster near duplicates with an exact Jaccard join on word shingles, using prefix filters under several orderings.

Under any global ordering, two sufficiently similar sets share a shingle in their prefixes (Rong et al., "Efficient
and Scalable Processing of String Similarity Join", 2013). The first ordering is by ascending frequency, and its
prefixes determine which documents are co-located in a task. Within a task, a candidate pair is verified only if its
prefixes also overlap under every other ordering. All orderings start with the shingles that occur only once.

Candidate pairs are never materialised. Identical sets are merged up front, and documents already known to be connected
are not compared. Oversized groups are hash-partitioned into blocks twice, which is enough to connect a cluster of
near-identical documents. Any that remain disconnected are compared block against block, so no match is missed.

Shingles are compared by 64-bit hash, and texts are never truncated. Null, empty and blank texts have no shingles and
match nothing. Rows with a null `doc_id` are dropped, and rows sharing one are deduplicated to the row with the maximum
text. Empty input produces empty output. Columns other than the integer `doc_id` and `text` are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import to_list_array, to_byte_buffer, salt, mix64
from moodmill.llm.frames import (
    broadcast_or_salted_join,
    deduplicate_by_key,
    salted_join,
    scratch_space,
    exclude_ids,
)
from moodmill.llm.shared_shingles import compute_shingle_stats, shared_shingles
from moodmill.llm.tasks import sanitise_text, with_arrow_columns
from moodmill.operators.components import connected_components
from moodmill.storage import store


@dataclass(frozen=True)
class SimilarityOptions:
    """Join options: documents match if the Jaccard similarity of their `width`-word shingles is at least `percent`%.

    The other fields affect only performance: the number of prefix filter orderings (`orders`) and the block size.
    """

    width: int = 5
    percent: int = 75
    orders: int = 3
    block_documents: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.orders, self.block_documents, self.block_shingles)
            < 1
        ):
            raise ValueError(
                f"percent must lie in 1 to 100, and the other fields must be positive: {self}"
            )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component."""
    deduped = deduplicate_by_key(documents.select("doc_id", "text"))
    texts = deduped.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    with scratch_space(documents.sparkSession, "jaccard") as scratch:
        stats = store(
            compute_shingle_stats(texts, similarity.width), "measures", scratch
        )
        exact_groups = store(_group_identical_sets(stats), "classes")
        representatives = exclude_ids(texts, exact_groups.filter("doc_id != first_id"))
        sets = shared_shingles(representatives, stats, similarity.width).join(
            exact_groups.drop("first_id"), "doc_id"
        )
        min_overlap = f"(n_shingles * {similarity.percent} + 99) DIV 100"
        sets = sets.withColumn("n_shared", F.expr("length(shingles) DIV 8"))
        sets = sets.withColumn(
            "prefix", F.expr(f"n_shared - {min_overlap} + 1")
        ).filter("prefix > 0")
        components = _find_components(
            store(sets, "sets", scratch), similarity, scratch
        ).toDF("first_id", "component")
    labelled = salted_join(exact_groups, components, "first_id", "doc_id", "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(documents, similarity)
    return exclude_ids(
        deduplicate_by_key(documents), groups.filter("doc_id != component_id")
    )


def _group_identical_sets(stats: DataFrame) -> DataFrame:
    """Map each document to `first_id`, the minimum id with an identical shingle set. Empty sets are not grouped."""
    digests = stats.select("doc_id", "n_shingles", "set_digest")
    first_ids = (
        digests.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    joined = salted_join(digests, first_ids, "set_digest", "doc_id", "left")
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
    )


def _find_components(
    sets: DataFrame, similarity: SimilarityOptions, scratch: str
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one match."""
    hub_prefixes = store(
        _assign_hubs(store(_prefixes(sets, similarity), "prefixes", scratch)),
        "placed",
        scratch,
    )
    members = store(hub_prefixes.drop("shingle").distinct(), "members", scratch)
    hubs = store(
        members.groupBy("hub").agg(
            _block_count(F.lit(True), similarity).alias("blocks")
        ),
        "hubs",
        scratch,
    )
    cell_exprs = [
        F.col("blocks") * seed + F.pmod(F.hash("doc_id", "hub", F.lit(seed)), "blocks")
        for seed in range(2)
    ]
    cells = F.when(F.col("blocks") > 1, F.array(*cell_exprs)).otherwise(
        F.array(cell_exprs[0])
    )
    assignments = salted_join(members, hubs, "hub", "doc_id").withColumn(
        "cell", F.explode(cells)
    )
    cell_members = assignments.select(
        "hub", "cell", "doc_id", F.col("doc_id").alias("label")
    ).join(sets, "doc_id")
    components = connected_components(
        store(_links(cell_members, similarity), "links", scratch)
    )

    skewed_hubs = hubs.filter("blocks > 1").select("hub")
    if not (n_skewed := skewed_hubs.count()):
        return components
    unresolved = _unresolved_documents(
        broadcast_or_salted_join(
            hub_prefixes, skewed_hubs, n_skewed, "hub", "doc_id"
        ).drop("hub"),
        components,
        scratch,
    )
    if unresolved.isEmpty():
        return components
    cell_members = salted_join(
        store(_assign_block_pairs(unresolved, similarity), "seats", scratch),
        sets,
        "doc_id",
        "cell",
    )
    extra_edges = store(_links(cell_members, similarity), "missed", scratch)
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _prefixes(sets: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    """Explode each document's prefix under the first ordering into one row per `shingle`.

    `reach` is the size of the largest set the document can match if this is their first common shingle.
    """

    def unpack_shingles(packed: pa.Array) -> list[pa.Array]:
        buffer, offsets = to_byte_buffer(packed)
        return [to_list_array(offsets // 8, buffer.view(np.int64))]

    unpacked = with_arrow_columns(
        sets,
        F.expr("substring(shingles, 1, 8 * prefix)"),
        unpack_shingles,
        "leading array<long>",
    )
    exploded = unpacked.select("*", F.posexplode("leading").alias("place", "shingle"))
    max_match_size = f"(n_shared - place) * {100 + similarity.percent} DIV {similarity.percent} - n_shingles"
    return exploded.withColumn("reach", F.expr(max_match_size)).drop(
        "shingles", "leading", "place"
    )


def _assign_hubs(prefixes: DataFrame) -> DataFrame:
    """Keep the prefix rows that could produce a match and assign each shingle a `hub`, its documents' grouping key.

    The key is derived from the document with the longest prefix. The shingles of near-identical documents tend to get
    the same key, so a set is shuffled once or twice instead of once per shingle.
    """
    hub_key = F.shiftleft("prefix", 32) + F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    shingles = prefixes.groupBy("shingle").agg(
        F.max(hub_key).alias("hub"),
        F.count("*").alias("documents"),
        F.expr("min(n_shingles) FILTER (WHERE n_shingles <= reach)").alias("smallest"),
    )
    candidate_shingles = shingles.filter("documents > 1 AND smallest IS NOT NULL").drop(
        "documents"
    )
    hub_prefixes = salted_join(
        prefixes.drop("n_shingles"), candidate_shingles, "shingle", "doc_id"
    )
    return hub_prefixes.filter("reach >= smallest").select(
        "shingle", "hub", "doc_id", "n_shared"
    )


def _block_count(condition: Column, similarity: SimilarityOptions) -> Column:
    """Build an aggregate for the number of blocks needed by the hub members that satisfy `condition`.

    The sum is exact, so the result is deterministic across retries.
    """
    load = F.greatest(
        "n_shared", F.lit(similarity.block_shingles // similarity.block_documents)
    )
    return F.least(
        F.ceil(F.sum(F.when(condition, load).otherwise(0)) / similarity.block_shingles),
        F.count_if(condition),
    )


def _unresolved_documents(
    prefixes: DataFrame, components: DataFrame, scratch: str
) -> DataFrame:
    """Return documents with a prefix shingle that still spans multiple components, with their component as `label`.

    The new `hub` is the shingle's largest component, and `stray` flags the documents outside it.
    """
    joined = prefixes.join(components.toDF("doc_id", "label"), "doc_id", "left")
    labelled = store(
        joined.withColumn("label", F.coalesce("label", "doc_id")), "labelled", scratch
    )
    label_counts = labelled.groupBy("shingle", "label").count()
    shingles = label_counts.groupBy("shingle").agg(
        F.expr("max((count, label)).label AS hub"), F.count("*").alias("labels")
    )
    members = salted_join(
        labelled, shingles.filter("labels > 1"), "shingle", "doc_id"
    ).drop("shingle", "labels")
    return store(
        members.distinct().withColumn("stray", F.expr("label != hub")),
        "unsettled",
        scratch,
    )


def _assign_block_pairs(members: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    """Assign a `cell` to each pair of blocks in a hub where at least one block contains `stray` documents."""
    n_unmatched_blocks = _block_count(F.col("stray"), similarity)
    block_counts = members.groupBy("hub").agg(
        n_unmatched_blocks.alias("strays"),
        (n_unmatched_blocks + _block_count(~F.col("stray"), similarity)).alias(
            "blocks"
        ),
    )
    block_expr = "if(stray, pmod(hash(doc_id), strays), strays + pmod(hash(doc_id), blocks - strays))"
    return (
        salted_join(members, block_counts, "hub", "doc_id")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(stray, blocks, strays) - 1))")
        )
        .selectExpr(
            "hub",
            "least(block, other) * blocks + greatest(block, other) AS cell",
            "doc_id",
            "label",
        )
    )


def _links(seated: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    """Return enough edges between different `label`s to connect all matching documents in each (`hub`, `cell`) group."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        edges = np.array(
            list(spanning_links(cell.to_pylist(), similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    return seated.groupBy("hub", "cell").applyInArrow(
        find_cell_edges, "one long, other long"
    )


def spanning_links(
    documents: Sequence[dict], similarity: SimilarityOptions
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between the documents of one cell, skipping pairs that are already connected.

    The posting lists of the prefix indexes and the members of each group are stored as integer bitsets.
    """
    sets = [np.frombuffer(document["shingles"], np.uint64) for document in documents]
    inverted_indexes: list[dict[int, int]] = [{} for _ in range(similarity.orders)]
    groups = _DisjointSets([document["label"] for document in documents])
    for doc_idx, (document, shingles) in enumerate(zip(documents, sets)):
        candidates = ~groups.members(doc_idx)
        doc_bit = 1 << doc_idx
        for order, index in enumerate(inverted_indexes):
            ordered = np.sort(mix64(shingles + salt(order))) if order else shingles
            prefix_matches = 0
            for shingle in ordered[: document["prefix"]].tolist():
                postings = index.get(shingle, 0)
                index[shingle] = postings | doc_bit
                prefix_matches |= postings
            candidates &= prefix_matches
        while candidates:
            candidate_idx = (candidates & -candidates).bit_length() - 1
            candidates ^= 1 << candidate_idx
            total_size = document["n_shingles"] + documents[candidate_idx]["n_shingles"]
            min_overlap = -(
                -similarity.percent * total_size // (100 + similarity.percent)
            )
            if min(len(shingles), len(sets[candidate_idx])) < min_overlap:
                continue
            if (
                len(np.intersect1d(shingles, sets[candidate_idx], assume_unique=True))
                >= min_overlap
            ):
                yield document["doc_id"], documents[candidate_idx]["doc_id"]
                groups.unite(doc_idx, candidate_idx)
                candidates &= ~groups.members(doc_idx)


class _DisjointSets:
    """Union-find over a cell's documents. Documents with the same label start in the same set."""

    def __init__(self, labels: Sequence[int]):
        root_by_label: dict[int, int] = {}
        self._parent = [
            root_by_label.setdefault(label, doc_idx)
            for doc_idx, label in enumerate(labels)
        ]
        self._bits = [0] * len(labels)
        for doc_idx, root in enumerate(self._parent):
            self._bits[root] |= 1 << doc_idx

    def members(self, number: int) -> int:
        return self._bits[self._root(number)]

    def unite(self, one: int, other: int) -> None:
        one, other = self._root(one), self._root(other)
        self._parent[one] = other
        self._bits[other] |= self._bits[one]

    def _root(self, number: int) -> int:
        while self._parent[number] != number:
            self._parent[number] = self._parent[self._parent[number]]
            number = self._parent[number]
        return number
