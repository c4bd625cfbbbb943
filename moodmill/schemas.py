"""Schemas of the input tables and of the records that the scoring job publishes."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PLATFORMS = ("facebook", "twitter", "tiktok", "instagram")
DEFAULT_PLATFORM = "twitter"
# Post ids are not unique across platforms.
POST_KEY = ("platform", "post_id")


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


POST_SCHEMA = _struct(
    post_id=StringType(),
    text=StringType(),
    entity=StringType(),
    keyword=StringType(),
    search_term=StringType(),
    author=_struct(id=StringType(), username=StringType(), followers=LongType()),
    post_timestamp=LongType(),
    scraped_at=TimestampType(),
)

# Scraper dumps store the scrape time in epoch seconds. Scoring only needs the author's id,
# but lines merged into the post tables must also have a correctly typed author profile.
_DUMP_FIELD_TYPES = {field.name: field.dataType for field in POST_SCHEMA[:-1]} | {
    "scrape_timestamp": LongType()
}
DUMP_POST_SCHEMA = _struct(**_DUMP_FIELD_TYPES | {"author": _struct(id=StringType())})
DUMP_POST_WITH_PROFILE_SCHEMA = _struct(**_DUMP_FIELD_TYPES)

REPORTING_PERIOD_SCHEMA = _struct(
    entity=StringType(), date_from=DateType(), date_to=DateType()
)

LEXICON_SCHEMA = _struct(word=StringType(), polarity=IntegerType())

MODEL_CALL_SCHEMA = _struct(
    call_id=LongType(),
    request_id=LongType(),
    worker_id=LongType(),
    platform=StringType(),
    post_id=StringType(),
    entity=StringType(),
    prompt_kind=StringType(),
    step=StringType(),
    attempt=IntegerType(),
    requested_at=TimestampType(),
    latency_ms=IntegerType(),
    status_code=IntegerType(),
    throttled_secs=IntegerType(),
    prompt_tokens=IntegerType(),
    reply_tokens=IntegerType(),
    reply=StringType(),
)

POST_LABEL_SCHEMA = _struct(
    label_id=LongType(),
    platform=StringType(),
    post_id=StringType(),
    entity=StringType(),
    overall_label=StringType(),
    entity_label=StringType(),
    labeled_at=TimestampType(),
)

BUCKET_LINE_SCHEMA = _struct(
    object_path=StringType(),
    bucket_name=StringType(),
    line_no=LongType(),
    raw_line=StringType(),
)

SERVICE_RESPONSE_SCHEMA = _struct(
    response_id=LongType(),
    prompt=StringType(),
    attempt=IntegerType(),
    status_code=IntegerType(),
    reply=StringType(),
)

# A record is the unit that gets scored: one post as found by one search for one entity.
RECORD_COLUMNS = ("post_id", "text", "entity", "keyword", "search_term", "author_id")
RECORD_SCHEMA = _struct(**dict.fromkeys(RECORD_COLUMNS, StringType()))

# (stored, declared) type pairs that Spark converts losslessly on read. Timestamps without a zone are treated as UTC.
_COMPATIBLE_TYPES = {(IntegerType(), LongType()), (TimestampNTZType(), TimestampType())}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise `SchemaMismatch` listing every missing or mistyped column. Extra columns are allowed."""
    mismatches = _find_schema_mismatches(actual_schema, expected_schema, parent="")
    if mismatches:
        raise SchemaMismatch(
            f"{source} does not fit its declared schema: {'; '.join(mismatches)}"
        )


def _find_schema_mismatches(
    actual_schema: StructType, expected_schema: StructType, parent: str
) -> list[str]:
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = []
    for field in expected_schema:
        name = parent + field.name
        expected = field.dataType
        actual = actual_types.get(field.name)
        if actual is None:
            mismatches.append(f"{name} is missing")
        elif isinstance(expected, StructType) and isinstance(actual, StructType):
            mismatches += _find_schema_mismatches(actual, expected, parent=f"{name}.")
        elif actual != expected and (actual, expected) not in _COMPATIBLE_TYPES:
            mismatches.append(
                f"{name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    return mismatches
