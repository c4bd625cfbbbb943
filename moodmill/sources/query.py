"""SQL source for queries that the built-in selections do not cover."""

from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.joins import broadcast_if_small
from moodmill.sources.tables import TABLE_SCHEMAS, read_table

_MANUALLY_MAINTAINED_TABLES = {"reporting_periods", "sentiment_lexicon"}


def read_query(
    spark: SparkSession, data_dir: str, sql: str, **parameters: Any
) -> DataFrame:
    """Run a Spark SQL query that references input tables in braces, as in `FROM {twitter_posts}`.

    Only the referenced tables are read, and no views are left in the session. `parameters` bind the
    statement's `:name` markers; literal braces must be escaped by doubling them.
    """
    table_names = {name for _, name, _, _ in Formatter().parse(sql) if name is not None}
    unknown_tables = sorted(table_names - TABLE_SCHEMAS.keys())
    if unknown_tables:
        raise ValueError(
            f"unknown tables {unknown_tables}; choose from {sorted(TABLE_SCHEMAS)}"
        )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    tables.update(
        {
            name: broadcast_if_small(tables[name])
            for name in table_names & _MANUALLY_MAINTAINED_TABLES
        }
    )
    return spark.sql(sql, args=parameters, **tables)
