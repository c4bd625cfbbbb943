"""Tests for exact deduplication against a pure Python reference, and for its fuse filters and snapshots."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from moodmill.llm import exact_dedup
from moodmill.llm.exact_dedup import (
    Snapshot,
    check_batch,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from moodmill.llm.fuse_filter import FuseFilter
from moodmill.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        yield from (
            (
                n,
                ids[0],
                len(ids),
                n == ids[0],
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for n in ids
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(2**60, size=size + 50_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert (
        fuse_filter.may_hold(keys[:size]).all()
        and fuse_filter.may_hold(keys[size:]).mean() < 0.006
    )
    assert size < 200_000 or len(fuse_filter.table) < 1.2 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_finds_duplicates_within_and_across_batches(spark, batches):
    long_text = random_text(1, 200_000)
    texts = [
        long_text,
        *EDGE_CASE_TEXTS,
        "a  b",
        " a b",
        *["hot", "hot", "hot\n"] * 700,
    ]
    texts += ["a\r\nb", "A b", *EDGE_CASE_TEXTS, long_text, long_text + "."]
    assert to_multiset(
        find_exact_duplicates(documents(spark, texts), batches)
    ) == to_multiset(brute_force_dedup(texts))


def test_byte_comparison_resolves_key_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEY_HEX_DIGITS", 1)
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = [str(i % 70) for i in range(100)]
    assert to_multiset(find_exact_duplicates(documents(spark, texts))) == to_multiset(
        brute_force_dedup(texts)
    )


def test_byte_comparison_resolves_full_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digests", lambda df: df.selectExpr("doc_id", "X'ABCD' AS digest")
    )
    result = find_exact_duplicates(documents(spark, ["one", "other", "one"]), batches=3)
    assert to_multiset(result.select("doc_id", "keep_id", "group_size")) == to_multiset(
        [(0, 0, 2), (1, 1, 1), (2, 0, 2)]
    )


def test_deduplicates_new_batch_against_saved_snapshot(spark, out):
    previous_docs = create_df(
        spark,
        "doc_id long, text string",
        [(7_000, "seen  before"), (7_001, "seen before")],
    )
    check_batch(previous_docs).snapshot().save(out)
    snapshot = Snapshot.load(spark, out)
    batch = check_batch(
        documents(spark, ["seen\tbefore", "seen before", *map(str, range(2_000))]),
        [snapshot],
    )
    assert to_multiset(
        batch.verdicts().filter("NOT kept").select("doc_id", "keep_id")
    ) == to_multiset([(0, 7_000), (1, 7_000)])
    assert snapshot.texts.count() == 1 and snapshot.screen(batch.groups).count() < 20
    assert batch.snapshot().entries.count() == 2_000


def test_drops_duplicates_and_null_ids_and_preserves_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "a"), (None, "c"), (3, None), (4, "")]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "kept", "keep_id"
    )
    deduped = drop_exact_duplicates(df)
    assert deduped.columns == df.columns
    assert to_multiset(deduped.select("doc_id", "text", "kept")) == to_multiset(
        [(1, "a", "mine"), (2, "b", "mine"), (3, None, "mine")]
    )
