"""Tests for the JSON Lines sink that inspect the output files directly."""

import bz2
import gzip
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.functions.json_lines import to_spaced_json, normalise_escapes
from moodmill.plans.exports import shards
from moodmill.schemas import RECORD_SCHEMA
from moodmill.sinks.jsonl import SHARD_TEMPLATE, JsonLinesSink, read_json_lines
from moodmill.sources.posts import read_records
from moodmill.storage import FileSystemClient
from tests.support import to_multiset, list_data_files, create_df

EDGE_CASE_FRAGMENTS = st.sampled_from(['"', "\\", "\\u00C9", "\x7f", "]", '":', "/"])
EDGE_CASE_TEXT = st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5)).map("".join)


@pytest.fixture
def rows(spark):
    return spark.range(0, 300, 1, 3).selectExpr(
        "id", "repeat('é', int(id * id % 97)) AS text"
    )


def read_lines(path: Path) -> list[bytes]:
    return path.read_bytes().splitlines(keepends=True)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | EDGE_CASE_TEXT, st.none() | st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=20,
    )
)
def test_arbitrary_text_serialises_like_json_dumps(spark, values):
    df = create_df(spark, "text string, number bigint", values)
    lines_df = df.select(normalise_escapes(to_spaced_json(df.schema)))
    expected = [json.dumps({"text": text, "number": number}) for text, number in values]
    assert [row[0] for row in lines_df.collect()] == expected


def test_nested_values_and_special_field_names_serialise_like_json_dumps(spark, out):
    record = {
        "a.b": [{"é": 0.5, "ok": True}, None],
        "tags": {"É": [], "n": None},
        "none": None,
    }
    schema = "`a.b` array<struct<`é`: double, ok: boolean>>, tags map<string, array<int>>, none struct<x: int>"
    JsonLinesSink().write(create_df(spark, schema, [tuple(record.values())]), out)
    assert [path.read_text() for path in list_data_files(out)] == [
        json.dumps(record) + "\n"
    ]


def test_fixed_shard_names_follow_template(spark, rows, out):
    JsonLinesSink("day", ".jsonl", "_SS_N", num_shards=4).write(rows, out)
    assert {path.name for path in Path(out).glob("[!.]*")} == {
        "_SUCCESS",
        *(f"day_0{n}_4.jsonl" for n in range(4)),
    }
    assert to_multiset(read_json_lines(spark, [out], rows.schema)) == to_multiset(rows)


def test_writes_all_shards_with_fewer_rows_than_shards(rows, out):
    JsonLinesSink(num_shards=5).write(rows.filter("id < 2"), out)
    line_counts = [len(read_lines(path)) for path in list_data_files(out)]
    assert (len(line_counts), sum(line_counts)) == (5, 2)


@pytest.mark.parametrize("template", [None, SHARD_TEMPLATE])
def test_shard_rolls_over_after_reaching_byte_limit(spark, out, template):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(0, 120, 1, 1).selectExpr(
        "id", "repeat('x', if(id = 50, 5000, int(id * id % 97))) AS text"
    )
    JsonLinesSink(shard_template=template, max_bytes_per_shard=1_000).write(df, out)
    line_sizes_by_shard = [
        list(map(len, read_lines(path))) for path in list_data_files(out)
    ]
    assert all(sum(line_sizes[:-1]) < 1_000 for line_sizes in line_sizes_by_shard)
    assert sum(sum(line_sizes) < 1_000 for line_sizes in line_sizes_by_shard) <= 1
    assert to_multiset(read_json_lines(spark, [out], df.schema)) == to_multiset(df)


@pytest.mark.parametrize(
    ("sink", "decompress"),
    [
        (JsonLinesSink(suffix=".json.gz"), gzip.decompress),
        (JsonLinesSink(suffix=".json.bz2"), bz2.decompress),
        (JsonLinesSink(compression="gzip"), gzip.decompress),
        (JsonLinesSink(suffix=".gz", compression="none"), bytes),
    ],
)
def test_compression_is_inferred_from_suffix_unless_specified(
    rows, out, sink, decompress
):
    sink.write(rows, out)
    assert (
        sum(
            decompress(path.read_bytes()).count(b'{"id": ')
            for path in list_data_files(out)
        )
        == 300
    )


def test_empty_input_writes_one_empty_shard_unless_skip_if_empty(rows, out):
    JsonLinesSink(suffix=".json.gz").write(rows.filter("id < 0"), f"{out}/kept")
    JsonLinesSink(skip_if_empty=True, num_shards=2).write(
        rows.filter("id < 0"), f"{out}/skipped"
    )
    assert [
        gzip.decompress(path.read_bytes()) for path in list_data_files(f"{out}/kept")
    ] == [b""]
    assert not list_data_files(f"{out}/skipped")


def test_routed_rows_are_sharded_per_directory(rows, out):
    routed_df = rows.withColumn("side", F.expr("if(id < 100, 'low', 'high')"))
    sink = JsonLinesSink(
        shard_template=SHARD_TEMPLATE, max_records_per_shard=60, skip_if_empty=True
    )
    sink.write_routed(
        routed_df, "side", {side: f"{out}/{side}" for side in ("none", "low", "high")}
    )
    assert Counter(path.parent.name for path in list_data_files(out)) == {
        "low": 2,
        "high": 4,
    }
    assert json.loads(
        read_lines(Path(out, "low", "part-00000-of-00002.json"))[0]
    ).keys() == {"id", "text"}
    with pytest.raises(Exception, match="no folder for side high"):
        sink.write_routed(routed_df, "side", {"low": f"{out}/only_low"})


def test_does_not_overwrite_unmanaged_files(rows, tmp_path):
    (tmp_path / "part.json").write_text("mine")
    with pytest.raises(FileExistsError):
        JsonLinesSink(shard_template="", num_shards=1).write(rows, str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


@pytest.mark.parametrize("limit", ["max_records_per_shard", "max_bytes_per_shard"])
def test_publish_filesystem_calls_are_independent_of_shard_count(
    spark, rows, out, monkeypatch, limit
):
    call_counts = Counter()
    original_glob = FileSystemClient.glob
    original_rename = FileSystemClient._rename

    def spy_glob(*args):
        matches = original_glob(*args)
        call_counts[shard_size] += 1 + len(matches)
        return matches

    def spy_rename(*args):
        call_counts[shard_size] += 1
        original_rename(*args)

    monkeypatch.setattr(FileSystemClient, "glob", spy_glob)
    monkeypatch.setattr(FileSystemClient, "_rename", spy_rename)
    for shard_size in (2, 10**6) * 2:
        JsonLinesSink(**{limit: shard_size}).write(
            rows.filter("id % 4 = 0"), f"{out}/{shard_size}"
        )
    assert (
        len(list_data_files(f"{out}/2")) > 10 * len(list_data_files(f"{out}/{10**6}"))
        and call_counts[2] == call_counts[10**6]
    )
    assert to_multiset(spark.read.json(f"{out}/2").select("id", "text")) == to_multiset(
        rows.filter("id % 4 = 0")
    )


@pytest.mark.parametrize(
    "options",
    [
        {"num_shards": -1},
        {"max_bytes_per_shard": 0},
        {"num_shards": 2, "max_records_per_shard": 5},
        {"shard_template": ""},
        {"prefix": "../up"},
        {"compression": "zip"},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        JsonLinesSink(**options)


def test_export_matches_json_dumps_byte_for_byte(spark, odd_dir, out):
    posts = (
        pq.read_table(f"{odd_dir}/instagram_posts.parquet")
        .drop("scraped_at")
        .to_pylist()
    )
    exported_df = shards.jsonl_export_job(spark, odd_dir, output_dir=out)
    assert to_multiset(exported_df) == to_multiset(
        (row["post_id"], json.dumps(row)) for row in posts
    )
    written_lines = Counter(
        line for path in list_data_files(out) for line in read_lines(path)
    )
    assert written_lines == Counter(f"{json.dumps(row)}\n".encode() for row in posts)


def test_fixed_shard_export_is_idempotent(spark, odd_dir, out):
    shards.jsonl_fixed_shards(spark, odd_dir, output_dir=out)
    exported_df = shards.jsonl_fixed_shards(spark, odd_dir, output_dir=out)
    assert len(list_data_files(out)) == 8
    assert to_multiset(exported_df.drop("file_name")) == to_multiset(
        read_records(spark, odd_dir, "twitter")
    )
    assert {row.file_name for row in exported_df.collect()} == {
        f"inference-0000{n}-of-00008.json" for n in range(8)
    }


def test_record_limit_is_enforced_and_counts_are_reported(spark, odd_dir, out):
    exported_df = shards.jsonl_max_records(
        spark, odd_dir, max_records_per_shard=40, output_dir=out
    )
    line_counts = {path.name: len(read_lines(path)) for path in list_data_files(out)}
    assert to_multiset(exported_df.select(*RECORD_SCHEMA.names)) == to_multiset(
        read_records(spark, odd_dir, "twitter")
    )
    assert {
        row.file_name: row.file_records for row in exported_df.collect()
    } == line_counts
    assert max(line_counts.values()) == 40


def test_byte_limit_is_enforced_and_sizes_are_reported(spark, odd_dir, out):
    exported_df = shards.jsonl_max_bytes(
        spark, odd_dir, max_bytes_per_shard=8_000, output_dir=out
    )
    file_names = {
        path: f"{path.parent.name}/{path.name}" for path in list_data_files(out)
    }
    sizes = [
        (name, len(line), path.stat().st_size)
        for path, name in file_names.items()
        for line in read_lines(path)
    ]
    assert to_multiset(exported_df.select(*RECORD_SCHEMA.names)) == to_multiset(
        read_records(spark, odd_dir, "facebook")
    )
    assert to_multiset(
        exported_df.select("file_name", "line_bytes", "file_bytes")
    ) == to_multiset(sizes)
    assert all(
        sum(map(len, read_lines(path)[:-1])) < 8_000 for path in list_data_files(out)
    )


def test_gzip_archive_round_trips_all_columns(spark, odd_dir, out):
    shards.jsonl_gzip_archive(spark, odd_dir, output_dir=out)
    original_df = spark.read.parquet(f"{odd_dir}/tiktok_posts.parquet")
    restored_df = spark.read.json(f"{out}/tiktok/*", schema=original_df.schema)
    assert to_multiset(
        restored_df.select("author.*", "*").drop("author")
    ) == to_multiset(original_df.select("author.*", "*").drop("author"))
