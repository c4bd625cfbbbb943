"""Test downstream reports against brute-force Python results computed from their upstream jobs' plain SQL."""

import re
from collections import Counter, defaultdict
from itertools import groupby
from statistics import fmean

from moodmill.functions.sentiment import LABELS
from moodmill.plain_sql import plain_sql
from moodmill.plans.networks.accounts import (
    copied_text_author_groups,
    mention_influence,
)
from moodmill.plans.reports.audiences import (
    influence_weighted_sentiment,
    organic_sentiment,
)
from moodmill.plans.reports.causes import rival_mentions
from tests.support import POLARITIES, to_multiset, exact, query_duckdb

SENTIMENT_SIGNS = {"positif": 1, "negatif": -1, "netral": 0}


def get_sentiment_signs_by_entity(
    data_dir: str, account_expr: str
) -> dict[str, list[tuple[str, int]]]:
    """Return the (account, sentiment sign) pair of each Twitter post, grouped by entity."""
    query = f"""SELECT DISTINCT entity, {account_expr}, sentiment, post_id, text
        FROM scorable JOIN text_scores USING (text) WHERE platform = 'twitter' AND entity IS NOT NULL"""
    signs_by_entity = defaultdict(list)
    for entity, account, sentiment, _, _ in exact(data_dir, query):
        signs_by_entity[entity].append((account, SENTIMENT_SIGNS[sentiment]))
    return signs_by_entity


def test_sentiment_is_weighted_by_account_influence(spark, odd_dir):
    influence = {
        handle: value
        for handle, _, value in query_duckdb(odd_dir, plain_sql(mention_influence))[1]
    }
    expected = []
    for entity, posts in get_sentiment_signs_by_entity(
        odd_dir, "lower(author.username)"
    ).items():
        signs_and_weights = [
            (sign, influence[handle]) for handle, sign in posts if handle in influence
        ]
        weighted_mean = fmean(*zip(*signs_and_weights)) if signs_and_weights else None
        expected.append(
            (
                entity,
                len(posts),
                fmean(sign for _, sign in posts),
                len(signs_and_weights),
                weighted_mean,
            )
        )
    assert to_multiset(influence_weighted_sentiment(spark, odd_dir)) == to_multiset(
        expected
    )


def test_organic_sentiment_excludes_coordinated_authors(spark, odd_dir):
    coordinated_authors = {
        row[0]
        for row in query_duckdb(odd_dir, plain_sql(copied_text_author_groups))[1]
        if row[2] >= 3
    }
    expected = []
    for entity, posts in get_sentiment_signs_by_entity(odd_dir, "author_id").items():
        organic_signs = [
            sign for author, sign in posts if author not in coordinated_authors
        ]
        organic_stats = (
            len(posts) - len(organic_signs),
            fmean(organic_signs) if organic_signs else None,
        )
        expected.append(
            (entity, len(posts), fmean(sign for _, sign in posts), *organic_stats)
        )
    assert coordinated_authors and to_multiset(
        organic_sentiment(spark, odd_dir)
    ) == to_multiset(expected)


def has_rival_match_outside_entity(
    text: str, rival_pattern: re.Pattern, entity: str
) -> bool:
    """Return whether `rival_pattern` has a match that is not fully contained in a match of `entity`."""
    try:
        entity_spans = [
            match.span() for match in re.finditer(entity.strip(), text, re.IGNORECASE)
        ]
    except re.error:
        entity_spans = []
    rival_spans = (match.span() for match in rival_pattern.finditer(text))
    return any(
        all(
            start < entity_start or entity_end < end
            for entity_start, entity_end in entity_spans
        )
        for start, end in rival_spans
    )


def test_rival_sentiment_uses_only_sentences_mentioning_rival(spark, odd_dir):
    valid_entities_sql = "SELECT DISTINCT entity FROM reporting_periods WHERE NOT try(regexp_matches('', entity))"
    rival_patterns = {
        name: re.compile(name, re.IGNORECASE)
        for (name,) in exact(odd_dir, valid_entities_sql)
    }
    counts_by_pair = defaultdict(Counter)
    for entity, text in exact(odd_dir, "SELECT entity, text FROM scored_posts"):
        for rival, pattern in rival_patterns.items():
            if (
                has_rival_match_outside_entity(text, pattern, entity)
                and rival.strip().lower() != entity.strip().lower()
            ):
                passage = " ".join(
                    sentence
                    for sentence in re.split("[.!?\n]", text)
                    if has_rival_match_outside_entity(sentence, pattern, entity)
                )
                tokens = (
                    "".join(chars).lower() for _, chars in groupby(passage, str.isalpha)
                )
                score = fmean(
                    [POLARITIES[token] for token in tokens if token in POLARITIES]
                    or [0]
                )
                counts_by_pair[entity, rival][
                    (
                        "positif"
                        if score > 0.2
                        else "negatif" if score < -0.2 else "netral"
                    )
                ] += 1
    expected = [
        (*pair, counts.total(), *(counts[label] for label in LABELS))
        for pair, counts in counts_by_pair.items()
    ]
    assert to_multiset(rival_mentions(spark, odd_dir)) == to_multiset(expected)
