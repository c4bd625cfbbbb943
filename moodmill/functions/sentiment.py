"""Sentiment labels and how they relate to scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName

# Labels requested by the prompts, plus an error label for records with no usable answer.
POSITIVE = "positif"
NEGATIVE = "negatif"
NEUTRAL = "netral"
INFERENCE_ERROR = "inference_error"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Scores range from -1 to 1; those within this distance of zero (inclusive) are neutral.
NEUTRAL_BAND = 0.2

# SQL expression over the `sentiment_counts` columns. Divide by the post count to get net sentiment.
NET_SENTIMENT = f"({POSITIVE} - {NEGATIVE})"


def score_to_label(score: Column) -> Column:
    """Map a score to its sentiment label."""
    return (
        F.when(score > NEUTRAL_BAND, POSITIVE)
        .when(score < -NEUTRAL_BAND, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def normalise_label(label: ColumnOrName) -> Column:
    """Trim and lower-case a label from a person or a model."""
    return F.lower(F.trim(label))


def valid_label_or_null(label: ColumnOrName) -> Column:
    """Return the normalised label if it is in `LABELS`, otherwise null."""
    normalised = normalise_label(label)
    return F.when(normalised.isin(*LABELS), normalised)


def count_label(label: str, alias: str) -> Column:
    """Return an aggregate named `alias` that counts the rows whose `sentiment` equals `label`."""
    return F.expr(f"count_if(sentiment = '{label}') AS {alias}")


def sentiment_counts() -> list[Column]:
    """Return aggregates for the total row count (`posts`) and one count per label."""
    return [
        F.expr("count(*) AS posts"),
        *(count_label(label, label) for label in LABELS),
    ]
