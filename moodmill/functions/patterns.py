"""Match texts against entity names, which are treated as case-insensitive regular expressions.

Names are entered manually, so some are invalid patterns. Those match nothing and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName, let
from moodmill.functions.text import sentences

# Case-insensitive (i) with Unicode case folding (u); the dot treats only a line feed as a line terminator (d).
_FLAGS = "(?iud)"
_REGEX_METACHARACTERS = r"[\\()\[\]{}*+?]"


def is_valid_pattern(entity: ColumnOrName) -> Column:
    """Return whether `entity` compiles as a Java regex, or null for null input. Plain names skip compilation."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), entity)
    has_metacharacters = F.regexp_like(entity, F.lit(_REGEX_METACHARACTERS))
    return F.when(has_metacharacters, F.isnotnull(compiled)).when(
        F.isnotnull(entity), True
    )


def contains_pattern(text: ColumnOrName, valid_pattern: ColumnOrName) -> Column:
    """Return whether `text` contains a match of an already validated pattern, ignoring Unicode case.

    Unlike `regexp_like`, `regexp_instr` caches the compiled pattern until it changes between rows.
    """
    return F.regexp_instr(text, F.concat(F.lit(_FLAGS), valid_pattern)) > 0


def mentions_entity(text: str = "text", entity: str = "entity") -> Column:
    """Return whether `text` contains a match of `entity`. Never null; an empty entity matches every text."""
    return F.coalesce(
        contains_pattern(text, _valid_pattern_or_null(entity)), F.lit(False)
    )


def mentions_entity_literally(text: str = "text", entity: str = "entity") -> Column:
    """Return whether `text` contains `entity` as a literal substring, after lower-casing both."""
    return F.coalesce(F.contains(F.lower(text), F.lower(entity)), F.lit(False))


def extract_entity_sentences(text: str = "text", entity: str = "entity") -> Column:
    """Return the sentences in `text` that mention `entity`, one per line, or an empty string if there are none."""

    def filter_sentences(pattern: Column) -> Column:
        return F.filter(
            sentences(text), lambda sentence: contains_pattern(sentence, pattern)
        )

    return F.array_join(let(_valid_pattern_or_null(entity), filter_sentences), "\n")


def mentions_other_entity(text: ColumnOrName, other: str, entity: str) -> Column:
    """Return whether `text` has a match of the valid pattern `other` that is not nested in a match of `entity`."""

    def find_matches(source: ColumnOrName, pattern: ColumnOrName) -> Column:
        return F.regexp_extract_all(source, F.concat(F.lit(_FLAGS), pattern), 0)

    nested_matches = F.flatten(
        F.transform(
            find_matches(text, _valid_pattern_or_null(entity)),
            lambda m: find_matches(m, other),
        )
    )
    return contains_pattern(text, other) & ~find_matches(text, other).eqNullSafe(
        nested_matches
    )


def _valid_pattern_or_null(entity: str) -> Column:
    return F.when(is_valid_pattern(entity), F.col(entity))
