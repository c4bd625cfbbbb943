"""Column expressions that tokenise text into the terms used as model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName, let
from moodmill.functions.patterns import contains_pattern
from moodmill.functions.text import sentences, words

# Indonesian words that negate the following word.
NEGATIONS = ("tidak", "tak", "kurang", "bukan", "belum", "gak", "nggak")

_LINK_OR_HANDLE = r"https?://\S+|@\w+"
_WORD_WITH_OPTIONAL_NEGATION = rf"(?:(?:{'|'.join(NEGATIONS)}) )?\p{{javaLetter}}+"


def sentiment_terms(text: ColumnOrName = "text") -> Column:
    """Tokenise `text` into lowercase words, keeping a negation and the following word as one term."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_WITH_OPTIONAL_NEGATION), 0)


def entity_terms() -> Column:
    """Return the `sentiment_terms` of the sentences in `text` that mention `entity`, each prefixed with @.

    Matching ignores spacing and punctuation in the name, so hashtags also match. A standalone @ term indicates
    a match. If no sentence matches, falls back to the unprefixed terms of the full text.
    """

    def prefix_terms(sentence: Column) -> Column:
        return F.transform(
            F.array_append(sentiment_terms(sentence), ""),
            lambda term: F.concat(F.lit("@"), term),
        )

    def extract_terms(entity_sentences: Column) -> Column:
        return F.when(
            F.size(entity_sentences) > 0,
            F.flatten(F.transform(entity_sentences, prefix_terms)),
        ).otherwise(sentiment_terms())

    entity_pattern = F.regexp_replace(
        "entity", r"[^\p{L}\p{N}|]+", r"[^\\p{L}\\p{N}]*+"
    )
    entity_sentences = let(
        entity_pattern,
        lambda pattern: F.filter(
            sentences("text"), lambda sentence: contains_pattern(sentence, pattern)
        ),
    )
    return let(entity_sentences, extract_terms)


def subject_words() -> Column:
    """Return the distinct words in `text`, excluding URLs and account mentions."""
    return F.array_distinct(words(F.regexp_replace("text", _LINK_OR_HANDLE, " ")))
