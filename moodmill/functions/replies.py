"""Parse sentiment labels and scores from model replies.

Post texts are inserted into prompts verbatim, so replies are untrusted. Malformed replies never raise an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName
from moodmill.functions.sentiment import LABELS
from moodmill.functions.strict_json import number_field, string_field
from moodmill.functions.text import words

ANSWER_KEYS = ("sentiment", "score")

_NUMBER_AND_PERCENT_SIGN = r"(-?[0-9]+(?:[.,][0-9]+)?)(%?)"


def parse_structured_answer(parsed_col: str) -> Column:
    """Convert a parsed extract reply to a struct of `is_object`, `sentiment`, `score` and `score_is_quoted`.

    `sentiment` and `score` are not normalised, and are null if missing or of the wrong type.
    """
    return F.struct(
        F.isnotnull(parsed_col).alias("is_object"),
        string_field(parsed_col, "sentiment").alias("sentiment"),
        number_field(parsed_col, "score").alias("score"),
        F.isnotnull(string_field(parsed_col, "score")).alias("score_is_quoted"),
    )


def extract_label(reply: ColumnOrName) -> Column:
    """Return the first sentiment label in a free-text reply, or null if there is none."""
    return F.get(F.filter(words(reply), lambda word: word.isin(*LABELS)), 0)


def extract_score(reply: ColumnOrName) -> Column:
    """Return the first number in a free-text reply, or null if there is none. Accepts decimal commas and percentages."""
    digits = F.translate(F.regexp_extract(reply, _NUMBER_AND_PERCENT_SIGN, 1), ",", ".")
    is_percentage = F.regexp_extract(reply, _NUMBER_AND_PERCENT_SIGN, 2) == "%"
    return F.nullif(digits, F.lit("")).cast("double") / F.when(
        is_percentage, 100
    ).otherwise(1)
