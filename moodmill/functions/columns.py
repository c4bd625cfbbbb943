"""Small helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression in an optimiser barrier so downstream filters do not recompute it."""
    return F.explode(F.array(value))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive `struct` into one column per field in a `select`, evaluating it only once."""
    return F.inline(F.array(struct))


def digest(*column_names: str) -> Column:
    """Hash the named columns into a 32-byte SHA-256 surrogate key for joins, state and saved answers.

    Values are length-prefixed, so nulls, empty strings and shifted column boundaries all produce different keys.
    """
    values = [f"cast(`{name}` AS string)" for name in column_names]
    parts = ", ".join(
        f"cast(coalesce(octet_length({value}), -1) AS string), {value}"
        for value in values
    )
    return F.expr(f"unhex(sha2(concat_ws(':', {parts}), 256))")
