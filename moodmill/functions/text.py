"""Tokenise post texts into words, sentences and account mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName

SENTENCE_END = r"[.!?\n]"
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def letter_runs(text: ColumnOrName, min_length: int = 1) -> Column:
    """Extract maximal runs of at least `min_length` Unicode letters, preserving case, order and duplicates."""
    return F.regexp_extract_all(text, F.lit(rf"\p{{javaLetter}}{{{min_length},}}"), 0)


def words(text: ColumnOrName) -> Column:
    """Return the lower-cased `letter_runs` of `text`.

    Runs are extracted first because lower-casing can turn a letter into a letter
    plus a combining mark, which would split the word.
    """
    return F.transform(letter_runs(text), lambda word: F.lower(word))


def sentences(text: ColumnOrName) -> Column:
    """Split `text` on full stops, exclamation marks, question marks and line feeds."""
    return F.split(text, SENTENCE_END)


def mentioned_handles(text: ColumnOrName) -> Column:
    """Extract lower-cased handles from @mentions, ignoring e-mail addresses."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(MENTION), 1), lambda handle: F.lower(handle)
    )
