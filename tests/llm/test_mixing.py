"""Tests for per-source targets, shard quota allocation and source mixing."""

import numpy as np
import pytest

from moodmill.llm.jobs import alternating_weights
from moodmill.llm.mixing import (
    MixOptions,
    capped_targets,
    approximate_subset_sum,
    mix_sources,
    permute_ranks,
    shard_quotas,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert capped_targets([1, 8, 91, 0], [5, 2, 1, 5], 100, 3) == [3, 24, 73, 0]
    assert capped_targets([50, 50, 9], [3, 1, 0], 100, 3) == [75, 25, 0]
    with pytest.raises(ValueError):
        capped_targets([1], [-1], 1, 3)


@pytest.mark.parametrize(
    ("room", "expected"),
    [
        (-5, []),
        (9, []),
        (11, [20]),
        (80, [50, 30]),
        (69, [50, 20]),
        (905, [900]),
        (5_000, [50, 900, 30, 20]),
    ],
)
def test_subset_sum_skips_oversized_items_and_swaps_for_closer_fit(room, expected):
    sizes = np.array([50, 900, 30, 20])
    assert sizes[approximate_subset_sum(sizes, room)].tolist() == expected


def test_subset_sum_cannot_be_improved_by_adding_or_removing_one_item():
    rng = np.random.default_rng(0)
    for _ in range(500):
        sizes = np.ceil(rng.lognormal(4, 2, rng.integers(1, 12))).astype(np.int64)
        target = rng.uniform(0, sizes.sum())
        is_selected = approximate_subset_sum(sizes, target)
        residual = target - sizes[is_selected].sum()
        assert abs(residual) <= sizes[is_selected == (residual < 0)].min() / 2


def test_small_source_meets_target_despite_very_long_document(spark):
    rows = [
        (n, "w " * (3_000 if n < 12 else 20 + n), f"source {n % 12:02}")
        for n in range(240)
    ]
    mix = mix_sources(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        lambda sources: [1] * len(sources),
        MixOptions(budget=0.3),
    )
    for _, target, sampled_size in (
        mix.report().groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.01)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permute_ranks_returns_each_rank_once(size):
    assert sorted(
        permute_ranks(np.arange(size), np.full(size, size), np.full(size, 7, np.uint64))
    ) == list(range(size))


def test_shard_quotas_are_exact_and_disjoint_with_hypergeometric_variance():
    quotas = np.array([30_000, 0, 9_999, 1, 20_003])
    num_shards = 601
    offsets, counts = map(
        np.array,
        zip(
            *(
                shard_quotas(quotas, shard, num_shards, seed=1)
                for shard in range(num_shards)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {99, 100}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.5 * 0.5, rel=0.2)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 14 + ["é", "é", "Z", None, None, None]
    rows = [(n, "w " * (1 + n % 9), sources[n % 20]) for n in range(2_000)]
    df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    options = MixOptions(block_words=16, blocks_per_shard=50)
    report_df = mix_sources(df, alternating_weights, options).report()
    sizes = {
        source: sum(1 + n % 9 for n, _, name in rows if name == source)
        for source in ["Z", "hot", "é", None]
    }
    targets = dict(
        zip(
            sizes,
            capped_targets(list(sizes.values()), [5, 2, 1, 5], sum(sizes.values()), 3),
        )
    )
    assert targets["Z"] == 3 * sizes["Z"] and report_df.count() == 2_000
    for source, size, target, sampled_size in (
        report_df.groupBy("source", "source_size", "target").sum("taken").collect()
    ):
        assert (size, target) == (sizes[source], targets[source]) and abs(
            sampled_size - target
        ) <= 0.5
    assert report_df.filter("taken > 3 * size OR taken % size != 0").isEmpty()
    assert to_multiset(
        mix_sources(df.repartition(5), alternating_weights, options).report()
    ) == to_multiset(report_df)


def test_shards_are_balanced_in_size_and_source_mix(spark):
    df = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, "one two", "ab"[n < 500]) for n in range(2_000)],
    )
    mix = mix_sources(
        df, {"a": 1, "b": 1}, MixOptions(block_words=4, blocks_per_shard=250)
    )
    rows = mix.documents("shard").collect()
    assignments_df = mix.report().selectExpr("doc_id", "explode(shards)")
    assert len(rows) == 2_000 and to_multiset(assignments_df) == to_multiset(
        (row.doc_id, row.shard) for row in rows
    )
    for shard in range(4):
        source_order = "".join(row.source for row in rows if row.shard == shard)
        assert (
            len(source_order) == 500
            and 200 < source_order.count("a") < 300
            and source_order.count("ab") > 30
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "x", "s"),
        (2, None, "s"),
        (3, " ", "blank"),
    ]
    rows += [(4, "w\v" * 10**6, "s")]
    df = with_conflicting_columns(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        "size",
        "shard",
        "position",
        "target",
    )
    mix = mix_sources(df, alternating_weights, MixOptions(budget=2))
    assert to_multiset(mix.report().select("doc_id", "taken")) == to_multiset(
        [(1, 4), (2, 0), (3, 0), (4, 2 * 10**6)]
    )
    assert mix.documents().columns == df.columns
    assert to_multiset(mix.documents().select("doc_id", "shard")) == to_multiset(
        [(1, "mine"), (4, "mine")] * 2
    )
