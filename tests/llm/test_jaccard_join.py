"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm import jaccard_join, postings, shared_shingles
from moodmill.llm.jaccard_join import (
    SimilarityOptions,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_links,
)
from moodmill.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def brute_force_clusters(texts, similarity=SimilarityOptions()):
    width, shingles = similarity.width, []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, min(len(words), 1)))
            }
        )
    component_ids = list(range(len(shingles)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if (
            a
            and component_ids[i] != component_ids[j]
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return zip(range(len(shingles)), map(len, shingles), component_ids)


def edited(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choices("uvw", k=rng.randint(0, 1))
    return " ".join(words)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
def test_shingles_are_independent_of_arrow_string_type_and_offset(kind):
    texts = [random_text(seed, 20) for seed in range(5)]
    actual = shingle_sets(pa.array(texts, kind)[2:], 5)
    expected = shingle_sets(pa.array(texts[2:]), 5)
    assert all(map(np.array_equal, actual, expected))


def test_clustering_handles_edge_cases_exact_threshold_and_transitive_matches(spark):
    words = random_text(1, 400).split()
    long_text = random_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "É b",
        "é b",
        "a b c d",
        "a b c d a",
    ]
    texts += [long_text, f"new start {long_text[100:]}"]
    texts += [" ".join(words[:count]) for count in (34, 44, 58)]
    texts += [" ".join(words[start : start + 100]) for start in range(290, 100, -13)]
    assert to_multiset(near_duplicate_groups(documents(spark, texts))) == to_multiset(
        brute_force_clusters(texts)
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityOptions(),
        SimilarityOptions(block_documents=6),
        SimilarityOptions(width=2, percent=88, block_shingles=700),
    ],
    ids=["one block", "small blocks", "pairs of words"],
)
def test_matches_brute_force_with_many_pairs_near_threshold(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(shared_shingles, "MAX_HOT_SHINGLES", 250)
    rng, passage = Random(3), random_text(9, 60)
    texts = [
        edited(random_text(seed % 2, 80), rng, rng.randint(1, 5)) for seed in range(200)
    ]
    texts += [edited(text, rng, 2) for text in texts[::3]]
    texts += [
        f"{passage} {random_text(100 + seed, rng.randint(5, 14))}" for seed in range(60)
    ]
    rng.shuffle(texts)
    assert to_multiset(
        near_duplicate_groups(documents(spark, texts), similarity)
    ) == to_multiset(brute_force_clusters(texts, similarity))


def test_multi_stage_shuffle_routes_shingles_to_correct_buckets(spark, monkeypatch):
    monkeypatch.setattr(postings, "FAN_OUT", 3)
    monkeypatch.setattr(shared_shingles, "SHINGLES_PER_BUCKET", (500, 500))
    rng = Random(4)
    texts = [edited(random_text(seed % 40, 80), rng, 2) for seed in range(100)]
    assert to_multiset(near_duplicate_groups(documents(spark, texts))) == to_multiset(
        brute_force_clusters(texts)
    )


def test_large_clusters_avoid_pairwise_block_comparison_despite_partial_overlaps(
    spark, monkeypatch
):
    row_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda df, options: row_counts.append(df.count())
        or original_links(df, options),
    )
    text_a = random_text(1, 60)
    text_b = random_text(2, 60)
    texts = [f"{(text_a, text_b)[i % 2]} {i % 4_000}" for i in range(6_000)]
    texts += [f"{text_a} {text_b}", text_a[:200], text_b[200:]]
    clusters = near_duplicate_groups(
        documents(spark, texts), SimilarityOptions(block_documents=50)
    )
    expected = [(0, 3_000), (1, 3_000), (6_000, 1), (6_001, 1), (6_002, 1)]
    assert (
        to_multiset(clusters.groupBy("component_id").count()) == to_multiset(expected)
        and sum(row_counts) < 6 * 4_000
    )


def test_additional_shingle_orderings_reduce_candidate_verifications(monkeypatch):
    calls, original_intersect = [], np.intersect1d
    monkeypatch.setattr(
        np,
        "intersect1d",
        lambda *args, **_: calls.append(num_orders) or original_intersect(*args),
    )
    packed_shingles = [
        np.append(0, np.arange(1, 40) + 100 * i).astype(np.uint64).tobytes()
        for i in range(30)
    ]
    docs = [
        {"doc_id": i, "label": i, "n_shingles": 40, "prefix": 11, "shingles": shingles}
        for i, shingles in enumerate(packed_shingles)
    ]
    for num_orders in (1, 3):
        assert not list(spanning_links(docs, SimilarityOptions(orders=num_orders)))
    assert calls.count(1) == 30 * 29 / 2 > 4 * calls.count(3)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 50)
    rows = [
        (5, text),
        (5, text),
        (-2, f"{text} more"),
        (None, "lost"),
        (7, None),
        (8, None),
    ]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "component_id"
    )
    deduped = drop_near_duplicates(df)
    assert deduped.columns == df.columns and sorted(
        row.doc_id for row in deduped.collect()
    ) == [-2, 7, 8]
