"""Test operators against brute-force Python implementations, including code paths used only for large inputs."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from moodmill.functions.patterns import extract_entity_sentences
from moodmill.operators import components, joins, lexicon, mentions, timeline
from moodmill.operators.batching import BatchLimits, flatten_batches, pack_batches
from moodmill.operators.page_rank import page_rank
from moodmill.operators.ranking import top_per_group
from moodmill.plans.networks.vocabulary import lexicon_expansion
from moodmill.plans.selection.periods import posts_outside_periods
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import read_table
from tests.support import at, to_multiset, create_df, get_physical_plan


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so small inputs join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_lookup_join_distributes_skewed_key_across_partitions(shuffling, hot_key):
    skewed_df = shuffling.range(900_000).selectExpr(
        "id", f"if(id < 300000, {hot_key}, id div 2) AS key"
    )
    lookup_df = (
        skewed_df.select("key")
        .distinct()
        .selectExpr("key", "coalesce(key, 0) + 1 AS value")
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"])
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("count_if(value = coalesce(key, 0) + 1)")
    )
    _, partition_sizes, match_counts = zip(*partition_stats_df.collect())
    assert joined_df.columns == ["id", "key", "value"]
    assert sum(partition_sizes) == sum(match_counts) == 900_000
    assert max(partition_sizes) < 900_000 / 5


def test_skips_broadcast_above_row_threshold(spark, shuffling, odd_dir, monkeypatch):
    expected = to_multiset(posts_outside_periods(spark, odd_dir))
    assert "Broadcast" in get_physical_plan(posts_outside_periods(shuffling, odd_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    shuffled_df = posts_outside_periods(shuffling, odd_dir)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert to_multiset(shuffled_df) == expected


def test_lexicon_expansion_gives_same_result_without_broadcast(
    spark, shuffling, odd_dir, monkeypatch
):
    expected = to_multiset(lexicon_expansion(spark, odd_dir, iterations=2))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    assert to_multiset(lexicon_expansion(shuffling, odd_dir, iterations=2)) == expected


@pytest.mark.parametrize("toward_entity", [False, True])
def test_large_lexicon_uses_join_and_matches_inline_scores(
    spark, odd_dir, monkeypatch, toward_entity
):
    entries = [
        ("bagus", 1),
        ("élok", 2),
        ("buruk", -1),
        ("kartu", 0),
        ("猫", -1),
        ("it's", 1),
        ("${x}\\", 1),
        ("", 1),
    ]
    lexicon_df = create_df(spark, "word string, polarity int", entries)
    posts_df = read_table(spark, odd_dir, "twitter_posts").select("text", "entity")
    passage = extract_entity_sentences() if toward_entity else "text"
    inline_df = lexicon.LexiconScorer(lexicon_df, passage).explain(posts_df)
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", 3)
    joined_df = lexicon.LexiconScorer(lexicon_df, passage).explain(posts_df)
    assert "Join" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(inline_df)
    assert joined_df.dtypes == inline_df.dtypes and to_multiset(
        joined_df
    ) == to_multiset(inline_df)


def test_lexicon_scorer_does_not_truncate_long_text(spark, odd_dir):
    scorer = lexicon_scorer(spark, odd_dir)
    texts_df = create_df(
        spark,
        "text string",
        [("kata " * 200_000 + "buruk",), ("bagus " * 3 + "buruk " * 2,)],
    )
    assert [row[1:] for row in scorer.score(texts_df).collect()] == [
        ("negatif", -1.0),
        ("netral", 0.2),
    ]


@pytest.mark.parametrize("names_per_pass", [100, 4])
def test_entity_mentions_match_python_regex_search(spark, monkeypatch, names_per_pass):
    monkeypatch.setattr(mentions, "MAX_NAMES_PER_PASS", names_per_pass)
    names = [
        "Abc",
        "abc",
        "Bank Abc",
        "bcd",
        "Éco",
        "straße",
        "a.c|xyz",
        "(?<!bank )abc",
        "ΟΔΟΣ",
    ]
    texts = ["BANK ABCD", "abc ÉCO", "a-c", "STRASSE", "Straße", "οδος", "*bad", ""]
    entities_df = create_df(
        spark, "entity string", [(name,) for name in (*names, "*bad", None)]
    )
    texts_df = create_df(spark, "text string", [(text,) for text in (*texts, None)])
    mentions_df = texts_df.select(
        "text", F.explode(mentions.find_mentioned_entities("text", entities_df))
    )
    assert to_multiset(mentions_df) == to_multiset(
        (text, name)
        for text in texts
        for name in names
        if re.search(name, text, re.IGNORECASE)
    )


@pytest.mark.parametrize("edges_per_merge", [1, 1_000])
def test_connected_components_of_chain_star_and_cycle(
    shuffling, monkeypatch, edges_per_merge
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", edges_per_merge)
    shuffling.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_merge)
    shuffling.conf.set("spark.sql.shuffle.partitions", 3)
    nodes = [f"n{i}" for i in range(90)] + ["😡", "￮", "😭"]
    Random(1).shuffle(chain := nodes[:60])
    star, cycle = nodes[60:90], nodes[90:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    dirty_edges = [*edges * 2, ("x", "x"), ("y", None)]
    components_df = components.connected_components(
        create_df(shuffling, "a string, b string", dirty_edges)
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(group)) for group in (chain, star, cycle) for node in group
    )


def test_long_chain_converges_to_one_component_over_multiple_passes(
    shuffling, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", 20)
    shuffling.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    components_df = components.connected_components(
        shuffling.range(8_000).selectExpr("id", "id + 1")
    )
    assert to_multiset(components_df.groupBy("component").count()) == to_multiset(
        [(0, 8_001)]
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_page_rank_handles_high_out_degree_and_dangling_nodes(
    shuffling, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
        monkeypatch.setattr(joins, "ROWS_PER_PIECE", 50)
    rng = Random(2)
    edges = {(0, node) for node in range(1, 900)} | {
        (rng.randrange(99), rng.randrange(150)) for _ in range(400)
    }
    out_degree = Counter(source for source, _ in edges)
    ranks = [1 / 900] * 900
    for _ in range(3):
        dangling_mass = sum(
            rank for node, rank in enumerate(ranks) if not out_degree[node]
        )
        previous_ranks, ranks = ranks, [(0.15 + 0.85 * dangling_mass) / 900] * 900
        for source, target in edges:
            ranks[target] += 0.85 * previous_ranks[source] / out_degree[source]
    actual_df = page_rank(
        create_df(shuffling, "source int, target int", edges),
        iterations=3,
        damping=0.85,
    )
    assert [row.rank for row in sorted(actual_df.collect())] == pytest.approx(
        ranks, rel=1e-12
    )


def test_page_rank_broadcast_size_includes_replicated_hot_nodes(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 50)
    monkeypatch.setattr(
        "moodmill.operators.page_rank.broadcast_if_few",
        lambda df, n: row_counts.append(n) or df,
    )
    page_rank(
        spark.range(1, 2_000).selectExpr("0L AS source", "id AS target"),
        iterations=1,
        damping=0.85,
    )
    assert min(row_counts) > 2_000


def test_trailing_counts_across_time_buckets(spark):
    rng = Random(3)
    events = [
        (
            event_id,
            rng.randrange(2),
            rng.randrange(-40, 40) / 1000,
            rng.choice([True, None]),
        )
        for event_id in range(150)
    ]
    events_df = create_df(
        spark,
        "id int, key int, time timestamp, flag boolean",
        [(*e[:2], at(e[2]), e[3]) for e in events],
    )
    expected = []
    for event_id, key, event_time, _ in events:
        for window_ms in (1, 10):
            preceding = [
                other
                for other in events
                if other[1] == key
                and 0 < round((event_time - other[2]) * 1000) <= window_ms
            ]
            expected.append(
                (
                    event_id,
                    window_ms,
                    len(preceding),
                    sum(bool(other[3]) for other in preceding),
                )
            )
    counts_df = timeline.trailing_counts(events_df, "key", "time", "flag", (1, 10))
    assert to_multiset(
        counts_df.select("id", "window_ms", "earlier", "earlier_flagged")
    ) == to_multiset(expected)


def test_consecutive_runs_are_merged_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(timeline, "TICKS_PER_BLOCK", 4)
    runs = [
        range(-6, 11),
        range(12, 13),
        range(14, 16),
        range(17, 19),
        range(20, 24),
        range(27, 29),
    ]
    actual_df = timeline.with_run_start(
        create_df(spark, "tick bigint", [(tick,) for run in runs for tick in run]),
        "tick",
    )
    assert to_multiset(actual_df) == to_multiset(
        (tick, run.start) for run in runs for tick in run
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(0, 1_000, 1, 70).selectExpr("id", "id < 3 AS few"),
        ["few"],
        [F.desc("id")],
        4,
    )
    assert to_multiset(top_df.select("id", "place")) == to_multiset(
        [(2, 1), (1, 2), (0, 3), (999, 1), (998, 2), (997, 3), (996, 4)]
    )
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(top_df))


@pytest.mark.parametrize(
    ("count", "limits"),
    [(3, (5, 20)), (21, (5, 20)), (2_001, (5, 20)), (2_001, (19, 20))],
)
def test_batches_respect_size_limits_and_preserve_distinct_rows(spark, count, limits):
    input_df = spark.range(count).selectExpr("id", "if(id % 2 = 0, NULL, 'x') AS text")
    batches_df = pack_batches(input_df.union(input_df), BatchLimits(*limits))
    assert get_physical_plan(batches_df).count("Exchange") == 1
    flattened_rows = flatten_batches(batches_df).collect()
    batch_sizes = Counter(row.batch_id for row in flattened_rows)
    assert to_multiset(row[:2] for row in flattened_rows) == to_multiset(input_df)
    assert all(
        row.batch_size == batch_sizes[row.batch_id] <= limits[1]
        for row in flattened_rows
    )
    assert sum(size < limits[0] for size in batch_sizes.values()) <= -(
        -len(batch_sizes) // 10
    )


def test_slow_consumer_gets_smaller_batches(monkeypatch):
    now, batch_sizes = [0.0], []
    monkeypatch.setattr("moodmill.operators.batching.monotonic", lambda: now[0])
    for batch in BatchLimits(2, 50, max_duration_secs=10).cut(range(30)):
        batch_sizes.append(len(batch))
        now[0] += len(batch)
    assert batch_sizes == [2, 10, 10, 8]
