"""Readers for scraper dumps: text files in a bucket, expected to contain one JSON object per line."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from moodmill.functions.columns import expand_struct, evaluate_once
from moodmill.functions.strict_json import with_json_object
from moodmill.schemas import DUMP_POST_SCHEMA
from moodmill.storage import FileSystemClient, glob_literal

# The characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# The type of a JSON null, also used for missing keys.
_VOID_TYPE = "VOID"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


@dataclass(frozen=True)
class BucketPrefix:
    """Reads the objects in a bucket whose keys start with `prefix`. Keys have the form FOLDER/PLATFORM/DAY/NAME.

    `bucket` is a URI such as `s3a://landing`, or a directory used in place of a bucket.
    """

    bucket: str
    prefix: str = ""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every non-blank `line` with its `platform`. Only objects under the prefix are listed."""
        paths = (
            [self._pattern]
            if FileSystemClient(spark, self._pattern).has_match(self._pattern)
            else []
        )
        return self._lines(
            spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        )

    def read_stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Like `read`, but stream each new object once. `options` are passed to Spark's file source."""
        reader = spark.readStream.options(**options)
        return self._lines(
            reader.text(self._pattern, lineSep="\n", recursiveFileLookup=True)
        )

    @property
    def _pattern(self) -> str:
        return glob_literal(f"{self.bucket}/{self.prefix}") + "*"

    def _platform(self, spark: SparkSession) -> Column:
        depth = len(
            re.findall(
                "[^/]+", FileSystemClient(spark, self.bucket).absolute(self.bucket)
            )
        )
        encoded_platform = F.regexp_extract(
            "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth + 1}}}([^/]++)/", 1
        )
        return _url_decode(F.nullif(encoded_platform, F.lit("")))

    def _lines(self, text_df: DataFrame) -> DataFrame:
        platform = self._platform(text_df.sparkSession)
        return text_df.filter("trim(value) != ''").select(
            platform.alias("platform"), F.col("value").alias("line")
        )


@dataclass(frozen=True, kw_only=True)
class MaterializedPrefix(BucketPrefix):
    """Reads a prefix from the files that `materialize_dumps` wrote to `store`. Here `bucket` is a bucket name."""

    store: str

    @property
    def _pattern(self) -> str:
        bucket, prefix = (
            _escape_partition_value(name) for name in (self.bucket, self.prefix)
        )
        return f"{glob_literal(self.store)}/delivery=*/{glob_literal(f'bucket={bucket}/object={prefix}')}*"

    def _platform(self, spark: SparkSession) -> Column:
        """Extract the platform from the object key, which is encoded twice: as a partition value, then in the URI."""
        object_key = _url_decode(
            _url_decode(F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)))
        )
        return F.get(F.split(object_key, "/", 3), 1)


def select_prefix_lines(
    bucket_lines_df: DataFrame, bucket_name: str, prefix: str
) -> DataFrame:
    """Select every non-blank `line` under a bucket prefix from a table of lines instead of files."""
    prefix_df = bucket_lines_df.filter(
        (F.col("bucket_name") == bucket_name) & F.col("object_path").startswith(prefix)
    )
    return prefix_df.filter("trim(raw_line) != ''").selectExpr("raw_line AS line")


def materialize_dumps(
    bucket_lines_df: DataFrame, store_dir: str, num_deliveries: int = 1
) -> None:
    """Write a table of lines to `store_dir` as text files, partitioned as `delivery=NUMBER/bucket=NAME/object=NAME`.

    Each task writes its part of an object directly to the final location, so a large object needs no shuffle
    or single writer, and no files have to be moved.
    """
    # Readers strip a byte order mark at the start of a file, so prepend a newline to lines that begin with one.
    lines_df = bucket_lines_df.selectExpr(
        f"pmod(hash(object_path), {num_deliveries}) AS delivery",
        "bucket_name AS bucket",
        "object_path AS object",
        "if(startswith(raw_line, '\ufeff'), '\n' || raw_line, raw_line)",
    )
    lines_df.write.partitionBy("delivery", "bucket", "object").text(
        store_dir, lineSep="\n"
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, integers_as_text: bool = True
) -> DataFrame:
    """Parse each JSON `line` into additional columns, with a `fits` flag for whether it matches `schema`.

    A line is valid if it is a single strict JSON object in which each declared field is missing, null or of its
    declared type: string, 64-bit integer or object. `author.id` is flattened to `author_id`. Scrapers write
    some IDs as numbers, so with `integers_as_text` a string field also accepts an integer of any length.
    """
    fields = dict(_iter_leaf_fields(schema))
    type_cols = [
        F.coalesce(F.schema_of_variant(_value_at(path)), F.lit(_VOID_TYPE)).alias(path)
        for path in fields
    ]
    parsed_df = with_json_object(
        lines_df, "line", "_document", {field.name: field.dataType for field in schema}
    )
    typed_df = parsed_df.withColumn("_kinds", evaluate_once(F.struct(*type_cols)))
    value_cols = []
    checks = [F.isnotnull("_document")]
    for path, expected_type in fields.items():
        actual_type = F.col("_kinds")[path]
        col_name = path.replace(".", "_")
        value_cols.append(
            _value_if_valid(path, actual_type, expected_type, integers_as_text).alias(
                col_name
            )
        )
        checks.append((actual_type == _VOID_TYPE) | F.isnotnull(col_name))
    flattened_df = typed_df.select("*", expand_struct(F.struct(*value_cols)))
    return flattened_df.withColumn("fits", reduce(and_, checks)).drop(
        "_document", "_kinds"
    )


def dumped_posts(lines_df: DataFrame) -> DataFrame:
    """Parse dump lines into scraped post rows ready for selection, dropping malformed lines."""
    valid_df = parse_lines(lines_df, DUMP_POST_SCHEMA).filter("fits")
    return valid_df.withColumn(
        "author", F.expr("named_struct('id', author_id)")
    ).select(*DUMP_POST_SCHEMA.names)


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _value_at(path: str) -> Column:
    return F.col(f"_document.{path}")


def _value_if_valid(
    path: str, actual_type: Column, expected_type: DataType, integers_as_text: bool
) -> Column:
    """Return the value if valid, else null. Integers read as text use the raw line: variants keep only 38 digits."""
    value = F.when(
        actual_type == expected_type.simpleString().upper(),
        _value_at(path).cast(expected_type),
    )
    if not (integers_as_text and expected_type == StringType()):
        return value
    return value.when(
        actual_type != _VOID_TYPE,
        F.regexp_substr(
            F.get_json_object("line", f"$.{path}"), F.lit(_INTEGER_PATTERN)
        ),
    )


def _escape_partition_value(value: str) -> str:
    return re.sub(
        _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
