"""Mix sources according to target weights into balanced, shuffled output shards.

Each source's documents are put in pseudo-random order and repeated as often as its target requires. This sequence is
split into blocks, which gives every source an exact block quota. A binary tree over the shards splits the quotas: each
node assigns a multivariate hypergeometric sample of its blocks to its left child, so every shard has the same
distribution as under a uniform shuffle of all blocks. Each shard then gets a range of each source's permuted blocks
and shuffles them independently.

A document's size is its word count. Documents are never split, regardless of length. Those at the end of a sequence
are chosen to fit, so a source usually misses its target by a few words, and never by more than half of one document.

Null and empty texts have size 0 and are never sampled. A null source is treated as a regular source. Rows with a null
`doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the greatest text. Empty input produces empty
output. Sampling depends only on `seed`, not on partitioning, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    salt,
    mix64,
)
from moodmill.llm.frames import (
    WHITE_SPACE,
    deduplicate_by_key,
    shuffle_partitions,
    unique_column_name,
)
from moodmill.session import ship_package
from moodmill.storage import store

Source = str | None
# A mapping from source to weight, or a function from the sources (in code point order, null last) to their weights.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 200_000
# NumPy's hypergeometric sampler requires a population below one billion.
_MAX_BLOCKS = 500_000_000
_FEISTEL_STEPS = 4
# Approximate minimum number of documents per section, so there are enough sizes to choose from where a sequence ends.
_MIN_SECTION_DOCUMENTS = 256


@dataclass(frozen=True)
class MixOptions:
    """Options for a mix of `budget` times the corpus word count, using each source at most `max_repeats` times.

    The block size exceeds `block_words` only if there would otherwise be more than 500 million blocks.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 2_048
    blocks_per_shard: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.seed < 0
            or min(self.max_repeats, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                f"budget and seed must not be negative, and the other options must be positive: {self}"
            )


@dataclass(frozen=True)
class Mix:
    """A sampling plan. `sizes` has one row per document; `draws` has `doc_id`, `shard` and `position` per sample."""

    corpus: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and `source`, with that source's `source_size` and `target`.

        `taken` is the number of words sampled from the document, and `shards` lists the shard of each sampled copy.
        """
        shards_df = self.draws.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        joined_df = self.sizes.join(shards_df, "doc_id", "left").withColumn(
            "shards", F.coalesce("shards", F.array())
        )
        sampled_words = F.col("size") * F.size("shards")
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            "shards",
        )

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return the mixed dataset: one corpus row per sample, partitioned by shard and sorted within each shard.

        The output has exactly the corpus columns, plus the shard number as `shard_column` if specified.
        """
        draw_column = unique_column_name(self.corpus, "_draw")
        draws_df = self.draws.select(
            F.struct("doc_id", "shard", "position").alias(draw_column)
        )
        sampled_df = self.corpus.join(
            draws_df, F.col("doc_id") == F.col(draw_column)["doc_id"]
        )
        shard = F.col(draw_column)["shard"]
        partitioned_df = sampled_df.repartitionById(
            shuffle_partitions(sampled_df.sparkSession), shard.cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            shard, F.col(draw_column)["position"]
        )
        return (
            sorted_df.withColumn(shard_column, shard) if shard_column else sorted_df
        ).drop(draw_column)


def mix_sources(
    documents: DataFrame, weights: Weights, options: MixOptions = MixOptions()
) -> Mix:
    """Plan a weighted mix of `documents` by `source`. Sources missing from a `weights` mapping get weight 0."""
    spark = documents.sparkSession
    corpus_df = deduplicate_by_key(documents)
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)
    ).cast("long")
    word_counts_df = store(
        corpus_df.select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        ),
        "sizes",
    )
    sources = _source_targets(word_counts_df, weights, options)
    targets = sources["target"].to_numpy()
    block_words = max(options.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    sizes_df = word_counts_df.join(
        F.broadcast(spark.createDataFrame(sources)), F.expr("source <=> name")
    )

    # Force a sort-merge join. Spark would estimate the blocks' size from the few input shard ids and broadcast them.
    blocks_df = assign_blocks_to_shards(
        spark, np.ceil(targets / block_words).astype(np.int64), options
    ).hint("merge")
    copies_df = _assign_word_offsets(sizes_df, options).withColumn(
        "block", F.expr(f"start DIV {block_words}")
    )
    position = F.col("slot") * block_words + F.col("start") % block_words
    draws_df = copies_df.join(blocks_df, ["source_number", "block"]).select(
        "doc_id", "shard", position.alias("position")
    )
    return Mix(corpus_df, sizes_df, draws_df)


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    if len(weights) != len(sizes) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("every source needs a finite weight that is not negative")
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining * shares[source] / remaining_weight, max_repeats * sizes[source]
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - shares[source],
        )
    return targets


def approximate_subset_sum(sizes: np.ndarray, target: float) -> np.ndarray:
    """Return a boolean mask selecting a subset of the positive `sizes` whose sum is close to `target`.

    Greedily selects the items that fit, in order, then adds, removes or swaps one at a time while the error decreases.
    """
    selected = np.cumsum(sizes) <= target
    residual = target - sizes[selected].sum()
    for i in np.flatnonzero(~selected & (sizes <= residual)):
        if sizes[i] <= residual:
            selected[i], residual = True, residual - sizes[i]
    while True:
        selected_sizes = np.union1d(sizes[selected], 0)
        unselected_sizes = np.union1d(sizes[~selected], 0)
        swap_sizes = unselected_sizes[
            np.searchsorted(
                (unselected_sizes[1:] + unselected_sizes[:-1]) / 2,
                selected_sizes + residual,
            )
        ]
        residuals = residual + (selected_sizes - swap_sizes)
        best = np.abs(residuals).argmin()
        if abs(residuals[best]) >= abs(residual):
            return selected
        remove_idx = np.flatnonzero(selected & (sizes == selected_sizes[best]))[-1:]
        add_idx = np.flatnonzero(~selected & (sizes == swap_sizes[best]))[:1]
        selected[remove_idx], selected[add_idx], residual = False, True, residuals[best]


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, options: MixOptions
) -> DataFrame:
    """Return one row per `source_number` and `block` within its quota, with its `shard` and `slot` in that shard."""
    ship_package(spark)
    num_shards = math.ceil(quotas.sum() / options.blocks_per_shard)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = shard_quotas(quotas, shard, num_shards, options.seed)
                source = parent_indices(counts)
                block = permute_ranks(
                    concat_ranges(starts, counts),
                    quotas[source],
                    source.astype(np.uint64) + salt(options.seed),
                )
                slot = np.random.default_rng(
                    [options.seed, shard, shard + 1]
                ).permutation(len(block))
                yield pa.record_batch(
                    {
                        "source_number": source,
                        "block": block,
                        "shard": np.full(len(block), shard),
                        "slot": slot,
                    }
                )

    shard_ids_df = spark.range(
        0, num_shards, 1, max(1, min(num_shards, shuffle_partitions(spark)))
    )
    return shard_ids_df.mapInArrow(
        sample_blocks, "source_number int, block long, shard long, slot long"
    )


def shard_quotas(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to `shard`.

    Only the path from the root to this shard is traversed. Each node's sample is seeded by its shard range, so all
    shards under it compute the same split.
    """
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            starts = starts + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return starts, quotas


def permute_ranks(ranks: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each rank through the pseudo-random permutation of `range(size)` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is back in range.
    """
    values = ranks.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = np.ceil(np.log2(sizes + 1) / 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                mix64(right + keys[pending] * salt(round_idx)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _source_targets(
    word_counts_df: DataFrame, weights: Weights, options: MixOptions
) -> pa.Table:
    """Return each source's target word count, sorted by `name`. The `MAX_SOURCES` limit keeps it safe to broadcast."""
    num_sections = F.ceil(
        F.least(F.sqrt(F.count("*")), F.count("*") / _MIN_SECTION_DOCUMENTS)
    )
    totals_df = word_counts_df.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), num_sections.alias("sections")
    )
    sources = totals_df.limit(MAX_SOURCES + 1).toArrow().sort_by("name")
    if sources.num_rows > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    names = sources["name"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        sizes, source_weights, options.budget * sum(sizes), options.max_repeats
    )
    indexed_sources = sources.append_column(
        "source_number", pa.array(range(len(names)), pa.int32())
    )
    return indexed_sources.append_column("target", pa.array(targets, pa.float64()))


def _assign_word_offsets(sizes_df: DataFrame, options: MixOptions) -> DataFrame:
    """Return each document copy whose midpoint is within its source's target, with its word offset as `start`.

    The cumulative sum is computed in two levels, so no group is much larger than the square root of a large source's
    document count.
    """
    section = F.pmod(F.xxhash64("doc_id", F.lit(options.seed)), "sections")
    docs_df = (
        sizes_df.filter("size > 0")
        .withColumn("section", section)
        .drop("source", "name", "sections")
    )
    source_window = Window.partitionBy("source_number").orderBy("section")
    sections_df = docs_df.groupBy("source_number", "section").agg(
        F.sum("size").alias("words")
    )
    sections_df = sections_df.withColumn(
        "offset", F.sum("words").over(source_window) - F.col("words")
    ).drop("words")
    sort_key = F.hash("doc_id", F.lit(options.seed))
    joined_df = docs_df.join(sections_df, ["source_number", "section"]).withColumn(
        "luck", sort_key
    )
    offsets_df = joined_df.groupBy("source_number", "section").applyInArrow(
        _assign_offsets_in_section, joined_df.schema
    )
    copies_df = offsets_df.withColumn(
        "lap",
        F.explode(
            F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))
        ),
    )
    copies_df = copies_df.withColumn("start", F.expr("lap * source_size + offset"))
    return copies_df.filter("start + size / 2 <= target").select(
        "doc_id", "source_number", "start"
    )


def _assign_offsets_in_section(section: pa.Table) -> pa.Table:
    """Replace the section's `offset` with per-document offsets.

    If the source's target falls in this section, the documents that best fit the remaining words come first.
    """
    (first_row,) = section.slice(0, 1).to_pylist()
    shuffled = section.sort_by([("luck", "ascending"), ("doc_id", "ascending")])
    selected = approximate_subset_sum(
        shuffled["size"].to_numpy(),
        first_row["target"] % first_row["source_size"] - first_row["offset"],
    )
    reordered = shuffled.take(np.argsort(~selected, kind="stable"))
    offsets = (
        first_row["offset"] + lengths_to_offsets(reordered["size"].to_numpy())[:-1]
    )
    return reordered.set_column(
        reordered.column_names.index("offset"), "offset", pa.array(offsets)
    )
