"""Lexicon-based sentiment scoring that runs entirely in the JVM."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName, digest, evaluate_once
from moodmill.functions.sentiment import score_to_label
from moodmill.functions.text import letter_runs, words
from moodmill.operators.joins import lookup_join

MAX_INLINE_WORDS = 20_000


def collect_small_lexicon(lexicon: DataFrame) -> dict[str, int] | None:
    """Collect the lexicon as a word-to-polarity dict, or return None if it exceeds `MAX_INLINE_WORDS`.

    Entries containing digits, spaces or punctuation are dropped, since they can never match a letter-only token.
    """
    entries = lexicon.select("word", "polarity").take(MAX_INLINE_WORDS + 1)
    if len(entries) > MAX_INLINE_WORDS:
        return None
    return {
        word: polarity
        for word, polarity in entries
        if word and all(map(_may_be_letter, word))
    }


class LexiconScorer:
    """Scores `text_col` as the mean polarity of its words found in the lexicon, or 0 if none match.

    A small lexicon is inlined into the query plan as a hash set, which avoids a join and a shuffle.
    A larger one is joined to the tokens of the deduplicated texts.
    """

    def __init__(self, lexicon: DataFrame, text_col: ColumnOrName = "text"):
        self._lexicon = lexicon
        self._passage = F.col(text_col) if isinstance(text_col, str) else text_col
        self._polarities = collect_small_lexicon(lexicon)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` and `score` columns."""
        return self.explain(df).drop("positive_hits", "negative_hits")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` and `score` along with the underlying `positive_hits` and `negative_hits` counts."""
        scored = (
            self._tally_by_join(df)
            if self._polarities is None
            else self._tally_inline(df)
        )
        return scored.withColumn(
            "sentiment", score_to_label(F.col("score"))
        ).selectExpr("* EXCEPT (score)", "score")

    def _tally_inline(self, df: DataFrame) -> DataFrame:
        min_word_length = min(
            (sum(map(str.isalpha, word)) for word in self._polarities), default=1
        )
        tokenised = df.withColumn(
            "_runs", letter_runs(self._passage, max(min_word_length, 1))
        )
        return tokenised.withColumn(
            "_hits", evaluate_once(self._polarities_of("_runs"))
        ).selectExpr(
            "* EXCEPT (_runs, _hits)",
            "bigint(size(filter(_hits, polarity -> polarity > 0))) AS positive_hits",
            "bigint(size(filter(_hits, polarity -> polarity < 0))) AS negative_hits",
            "aggregate(_hits, 0L, (total, polarity) -> total + polarity) / greatest(size(_hits), 1) AS score",
        )

    def _polarities_of(self, tokens_col: str) -> Column:
        """Return the polarities of the lexicon words in an array column, built as one SQL string to limit JVM calls."""
        if not self._polarities:
            return F.expr("cast(array() AS array<int>)")
        by_polarity = defaultdict(list)
        for word, polarity in self._polarities.items():
            by_polarity[polarity].append(word)
        matched_tokens = (
            f"filter({tokens_col}, run -> {_build_in_predicate(self._polarities)})"
        )
        cases = " ".join(
            f"WHEN {_build_in_predicate(group)} THEN {polarity}"
            for polarity, group in by_polarity.items()
        )
        return F.expr(
            f"coalesce(transform({matched_tokens}, run -> CASE {cases} END), array())"
        )

    def _tally_by_join(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_passage", self._passage).withColumn(
            "_passage_key", digest("_passage")
        )
        distinct_texts = keyed.select("_passage_key", "_passage").distinct()
        tokens = distinct_texts.select(
            "_passage_key", F.posexplode(words("_passage")).alias("position", "word")
        )
        text_scores = (
            lookup_join(tokens, self._lexicon, ["word"], "inner")
            .groupBy("_passage_key")
            .agg(
                F.expr("count_if(polarity > 0) AS positive_hits"),
                F.expr("count_if(polarity < 0) AS negative_hits"),
                F.expr("avg(polarity) AS score"),
            )
        )
        scored = lookup_join(
            keyed.drop("_passage"), text_scores, ["_passage_key"]
        ).drop("_passage_key")
        return scored.fillna(0, subset=["positive_hits", "negative_hits", "score"])


def _may_be_letter(character: str) -> bool:
    return character.isalpha() or not character.isascii()


def _build_in_predicate(lexicon_words: Iterable[str]) -> str:
    """Build a SQL IN predicate. No escaping is needed: `collect_small_lexicon` excludes quotes and backslashes."""
    return "lower(run) IN (" + ", ".join(f"'{word}'" for word in lexicon_words) + ")"
