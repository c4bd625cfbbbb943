"""Serialise rows to JSON inside the JVM, matching the format of Python's `json.dumps`.

`to_json` omits spaces after separators and writes upper-case escapes, so it is only used for scalar
values. Doubles keep their value, but the exponent format may differ from Python's (1.0E-5 instead of 1e-05).
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from moodmill.functions.columns import column_named

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_PLAIN_RUN_OR_SPECIAL = r"[^\\\x7f]+|\\u....|\\.|\x7f"
_DELETE = "\x7f"


def to_spaced_json(
    fields: Iterable[StructField], get_column: Callable[[str], Column] = column_named
) -> Column:
    """Serialise `fields` as a JSON object, keeping nulls and adding a space after each separator."""
    parts = [F.lit("{")]
    for field in fields:
        separator = ", " if len(parts) > 1 else ""
        parts += [
            F.lit(f"{separator}{json.dumps(field.name)}: "),
            _serialise_value(get_column(field.name), field.dataType),
        ]
    return F.concat(*parts, F.lit("}"))


def normalise_escapes(line: Column) -> Column:
    """Lower-case the escape sequences in `to_spaced_json` output and escape DEL like other control characters."""

    def normalise_token(token: Column) -> Column:
        return (
            F.when(token.startswith("\\"), F.lower(token))
            .when(token == _DELETE, r"\u007f")
            .otherwise(token)
        )

    tokens = F.transform(
        F.regexp_extract_all(line, F.lit(_PLAIN_RUN_OR_SPECIAL), 0), normalise_token
    )
    return F.when(
        line.contains(r"\u") | line.contains(_DELETE), F.array_join(tokens, "")
    ).otherwise(line)


def _serialise_value(value: Column, dtype: DataType) -> Column:
    match dtype:
        case IntegralType():
            serialised = value.cast("string")
        case StructType():
            serialised = F.when(
                value.isNotNull(), to_spaced_json(dtype, value.getField)
            )
        case ArrayType():
            serialised = _enclose(
                "[",
                F.transform(
                    value, lambda element: _serialise_value(element, dtype.elementType)
                ),
                "]",
            )
        case MapType():
            serialised = _enclose(
                "{",
                F.transform(
                    F.map_entries(value),
                    lambda entry: _serialise_map_entry(entry, dtype),
                ),
                "}",
            )
        case _:
            json_array = F.to_json(F.array(value), JSON_OPTIONS).cast("binary")
            return F.substring(json_array, 2, F.length(json_array) - 2).cast("string")
    return F.coalesce(serialised, F.lit("null"))


def _serialise_map_entry(entry: Column, map_type: MapType) -> Column:
    key = _serialise_value(entry["key"].cast("string"), StringType())
    return F.concat(
        key, F.lit(": "), _serialise_value(entry["value"], map_type.valueType)
    )


def _enclose(prefix: str, elements: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), F.array_join(elements, ", "), F.lit(suffix))
