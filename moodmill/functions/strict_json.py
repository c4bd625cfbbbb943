"""Strict parsing of untrusted JSON.

By default, `from_json` coerces numbers to strings, returns partial results on errors and ignores trailing content.
This module reads values as variants, which preserve their JSON type, and rejects the whole input on any error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from moodmill.functions.columns import let

_JSON_OBJECT_START = r"\A[ \t\r\n]*\{"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_SEAL, _ERROR = "_sealed_with", "_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def with_json_object(
    df: DataFrame,
    json_col: str,
    output_col: str,
    key_types: Mapping[str, DataType | None],
) -> DataFrame:
    """Add `output_col`, a struct with one variant per key, or null unless `json_col` is exactly one JSON object.

    A key mapped to a struct type must contain an object or null, and is parsed recursively. Keys not in `key_types`
    are only checked for syntax, so they may be duplicated. If a requested key is duplicated, its last value is used.

    The input is parsed between two sentinel objects containing its hash, to verify that it has no extra content.
    """
    element_schema = _variant_schema(key_types).add(_SEAL, LongType())
    wrapper_schema = StructType(
        [
            StructField("list", ArrayType(element_schema)),
            StructField(_ERROR, StringType()),
        ]
    )
    sentinel = F.concat(
        F.lit(f'{{"{_SEAL}":'), F.xxhash64(json_col).cast("string"), F.lit("}")
    )
    wrapped_json = F.concat(
        F.lit('{"list":['),
        sentinel,
        F.lit(","),
        json_col,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        sentinel_checks = [
            F.get(parsed["list"], i)[_SEAL] == F.xxhash64(json_col) for i in (0, 2)
        ]
        return F.when(
            parsed[_ERROR].isNull() & sentinel_checks[0] & sentinel_checks[1],
            F.get(parsed["list"], 1),
        )

    document = let(
        F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
        validate_and_unwrap,
    )
    return df.withColumn(
        output_col, F.when(F.col(json_col).rlike(_JSON_OBJECT_START), document)
    )


def string_field(parsed_col: str, key: str) -> Column:
    """Return the top-level value for `key` if it is a JSON string, otherwise null."""
    value = F.col(parsed_col)[key]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_field(parsed_col: str, key: str) -> Column:
    """Return the top-level value for `key` as a double if it is a quoted or unquoted JSON number, otherwise null."""
    return F.regexp_extract(
        F.col(parsed_col)[key].try_cast("string"), _JSON_NUMBER, 0
    ).try_cast("double")


def _variant_schema(key_types: Mapping[str, DataType | None]) -> StructType:
    def to_variant_type(dtype: DataType | None) -> DataType:
        if isinstance(dtype, StructType):
            return _variant_schema({field.name: field.dataType for field in dtype})
        return VariantType()

    return StructType(
        [StructField(key, to_variant_type(dtype)) for key, dtype in key_types.items()]
    )
