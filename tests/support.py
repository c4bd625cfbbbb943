"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.plain_sql import with_shared_ctes
from moodmill.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 1, 15, tzinfo=UTC)
POLARITIES = {"bagus": 1, "cepat": 1, "élok": 1, "buruk": -1, "lambat": -1}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_post(
    post_id: str | None, text: str | None, entity: str | None = "Abc", **others
) -> dict:
    author = {"id": "a1", "username": "ann", "followers": 1}
    row = {
        "post_id": post_id,
        "text": text,
        "entity": entity,
        "keyword": "k",
        "search_term": "s",
        "author": author,
    }
    return (
        row | {"post_timestamp": int(START.timestamp()), "scraped_at": START} | others
    )


def make_call(
    call_id: int, step: str = "extract", status_code: int | None = 200, **others
) -> dict:
    row = {
        "call_id": call_id,
        "request_id": 1,
        "worker_id": 1,
        "platform": "facebook",
        "post_id": "p1",
        "attempt": 1,
    }
    row |= {
        "prompt_kind": "overall",
        "step": step,
        "status_code": status_code,
        "throttled_secs": 0,
    }
    return row | {"requested_at": at(call_id)} | others


def make_dump_lines(
    *lines: str | dict, path: str = "posts/twitter/day/a.json", bucket: str = "landing"
) -> list[dict]:
    raw_lines = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return [
        {
            "object_path": path,
            "bucket_name": bucket,
            "line_no": line_no,
            "raw_line": line,
        }
        for line_no, line in enumerate(raw_lines, 1)
    ]


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table. Omitted tables are empty, except the lexicon, which defaults to `POLARITIES`."""
    rows_by_table.setdefault(
        "sentiment_lexicon",
        [{"word": word, "polarity": value} for word, value in POLARITIES.items()],
    )
    for name in TABLE_SCHEMAS.keys() | rows_by_table.keys():
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`. Using Arrow avoids Python worker tasks, which makes tests much faster."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding doubles to nine significant digits and normalizing timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` against the input tables in DuckDB and return the column names and rows."""
    with closing(duckdb.connect()) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def exact(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. The query may use the CTEs shared by the jobs' reference SQL."""
    return query_duckdb(data_dir, with_shared_ctes(sql))[1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input record count of each scan stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    input_counts = []
    sc.addJobTag(tag)
    try:
        yield input_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    input_counts += filter(
        None,
        (
            jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        ),
    )


def list_data_files(directory: str) -> list[Path]:
    """List the files under `directory` that Spark reads, excluding markers, checksums and superseded versions."""
    root = Path(directory.removeprefix("file:"))
    files = (path for path in root.rglob("[!._]*") if path.is_file())
    return sorted(
        path
        for path in files
        if all(part[0] != "_" or "=" in part for part in path.relative_to(root).parts)
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return 0.0 if abs(value) < 1e-12 else float(f"{value:.9g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
