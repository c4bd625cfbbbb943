"""Tests for table and publication contents after commits, replacements and failures."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodmill.schemas import RECORD_SCHEMA
from moodmill.sinks import tables as stored_tables
from moodmill.sinks.jsonl import JsonLinesSink
from moodmill.sinks.published import Publication, PublishStats, result_folder
from moodmill.sinks.tables import AppendTable, KeyedTable
from moodmill.storage import (
    FileSystemClient,
    WorkFolder,
    checkpoint,
    shared_folder,
    store,
)
from tests.support import to_multiset, list_data_files, create_df, get_physical_plan

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, out):
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    keyed_table.commit(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 5), ("b", 5), (None, 5)])
    )
    keyed_table.commit(
        create_df(spark, KEY_VALUE_SCHEMA, [("b", None), (None, 1), ("c", 1)])
    )
    return keyed_table


def make_scored_df(spark, *results):
    schema = (
        ", ".join(f"{name} string" for name in (*RECORD_SCHEMA.names, "sentiment"))
        + ", score double"
    )
    return create_df(
        spark,
        schema,
        [("p", "é", None, None, None, None, *result) for result in results],
    ).coalesce(1)


def test_keyed_table_returns_latest_version_per_key(table):
    assert to_multiset(table.read_versioned()) == to_multiset(
        [("a", 5, 0), ("b", None, 1), (None, 1, 1), ("c", 1, 1)]
    )


def test_read_ignores_failed_and_incomplete_commits(spark, table, out):
    rows_before = to_multiset(table.read())
    with pytest.raises(Exception, match="disk full"):
        table.commit(
            spark.range(8).selectExpr(
                "'a' AS key", "if(id < 7, 9, raise_error('disk full')) AS value"
            )
        )
    no_marker_writer = create_df(spark, KEY_VALUE_SCHEMA, [("a", 9)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{out}/00000002-00000002-died")
    assert to_multiset(table.read()) == rows_before


def test_auto_compaction_preserves_rows_and_versions(spark, table, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_LIVE_COMMITS", 2)
    table.commit(create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    assert (len(table.commits.live()), len(table.commits.superseded())) == (1, 3)
    table.commit(create_df(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert to_multiset(table.read_versioned()) == to_multiset(
        [("a", 2, 2), ("b", None, 1), (None, 1, 1), ("c", 3, 3)]
    )
    table.compact()
    assert (
        len(table.commits.live()),
        len(table.commits.superseded()),
        table.read().count(),
    ) == (1, 2, 4)


def test_auto_compaction_skips_large_base_commit(spark, out, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_LIVE_COMMITS", 2)
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], buckets=2)
    keyed_table.commit(
        spark.range(20_000).selectExpr("string(id) AS key", "0 AS value")
    )
    (base_commit,) = keyed_table.commits.live()
    for value in (1, 2):
        keyed_table.commit(create_df(spark, KEY_VALUE_SCHEMA, [("7", value)]))
    assert (
        len(keyed_table.commits.live()) == 2
        and keyed_table.commits.live()[0] == base_commit
    )
    assert to_multiset(
        keyed_table.read().agg(F.count("*"), F.sum("value"))
    ) == to_multiset([(20_000, 2)])


def test_incoming_rows_are_aggregated_and_joined_to_stored_values(spark, table):
    incoming_df = create_df(
        spark, "key string, added int", [("a", 1), ("a", 2), (None, 4), ("new", 8)]
    )
    joined_df = table.meet(incoming_df, F.sum("added").alias("added")).select(
        "key", "added", "stored.value"
    )
    assert to_multiset(joined_df) == to_multiset(
        [("a", 3, 5), (None, 4, 1), ("new", 8, None)]
    )
    assert re.search(r"DataFilters: \[.*file_name", get_physical_plan(joined_df))


@pytest.mark.parametrize("buckets", [1, 4])
def test_large_load_does_not_shuffle_stored_rows(spark, out, buckets):
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], buckets)
    for value in (1, 2):
        keyed_table.commit(
            spark.range(0, 50_000, value).selectExpr(
                "string(id) AS key", f"{value} AS value"
            )
        )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    reopened_table = KeyedTable(session, out, KEY_VALUE_SCHEMA, ["key"])
    joined_df = reopened_table.meet(
        session.range(250_000).selectExpr("string(id) AS key"), F.count("*")
    )
    assert to_multiset(
        joined_df.agg(F.count("*"), F.sum("stored.value"))
    ) == to_multiset([(250_000, 75_000)])
    assert "Exchange" not in get_physical_plan(joined_df).partition("Scan ExistingRDD")[
        2
    ] + get_physical_plan(reopened_table.read())
    assert get_physical_plan(joined_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(joined_df)


def test_writer_caches_commit_listing_but_detects_other_writers(
    spark, out, monkeypatch
):
    writer = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    other_writer = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    df = create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    writer.commit(df)
    with monkeypatch.context() as patch:
        patch.setattr(FileSystemClient, "glob", pytest.fail)
        writer.commit(df)
    other_writer.commit(df)
    writer.commit(df)
    assert sorted(row.version for row in other_writer.read_versioned().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_append_table_keeps_duplicates(spark, out):
    append_table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    assert append_table.read().isEmpty()
    for _ in range(2):
        append_table.commit(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    append_table.compact()
    assert to_multiset(append_table.read()) == to_multiset([("a", 1)] * 2)


def test_null_score_is_published_as_empty_string(spark, out):
    publication = Publication(spark, out)
    assert publication.replace(
        make_scored_df(spark, ("positif", 1.0), ("inference_error", None))
    ) == PublishStats(2, 1)
    base_record = dict.fromkeys(RECORD_SCHEMA.names) | {"post_id": "p", "text": "é"}
    expected_records = [
        base_record | {"sentiment": "positif", "score": 1.0},
        base_record | {"sentiment": "inference_error", "score": ""},
    ]
    assert [path.read_text() for path in list_data_files(out)] == [
        "".join(f"{json.dumps(record)}\n" for record in expected_records)
    ]
    assert to_multiset(publication.read().select("score")) == to_multiset(
        [(1.0,), (None,)]
    )


def test_publishing_empty_input_with_fixed_shards_reports_zero_counts(spark, out):
    empty_df = (
        make_scored_df(spark, ("netral", 0.0))
        .repartition(2)
        .filter("rand() > 1 + score")
    )
    assert Publication(spark, out, JsonLinesSink(num_shards=2)).replace(
        empty_df
    ) == PublishStats(0, 0)


def test_replace_archives_previous_shards_and_keeps_unrelated_files(spark, out, caplog):
    Publication(spark, out, JsonLinesSink(num_shards=3)).replace(
        make_scored_df(spark, ("first run", 0.0))
    )
    Path(out, "notes.txt").write_text("mine")
    Publication(spark, out).replace(make_scored_df(spark, ("second run", 0.0)))
    assert [path.name for path in list_data_files(out)] == [
        "inference-00000-of-00001.json",
        "notes.txt",
    ]
    assert to_multiset(
        spark.read.json(out, pathGlobFilter="*.json").select("sentiment")
    ) == to_multiset([("second run",)])
    (archive_dir,) = Path(out, "_superseded").iterdir()
    assert (
        to_multiset(spark.read.json(str(archive_dir)).select("sentiment"))
        == to_multiset([("first run",)])
        and str(archive_dir) in caplog.text
    )


def test_replace_cleans_up_partial_output_from_crashed_run(spark, out, monkeypatch):
    original_rename = FileSystemClient._rename

    def fail_on_second_shard(fs, source, target):
        if target.endswith("00001-of-00003.json"):
            raise OSError("power cut")
        original_rename(fs, source, target)

    Publication(spark, out).replace(make_scored_df(spark, ("first run", 0.0)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystemClient, "_rename", fail_on_second_shard)
        Publication(spark, out, JsonLinesSink(num_shards=3)).replace(
            make_scored_df(spark, ("second run", 0.0))
        )
    assert not Path(out, "_SUCCESS").exists()
    Publication(spark, out).replace(make_scored_df(spark, ("third run", 0.0)))
    assert [
        json.loads(path.read_text())["sentiment"] for path in list_data_files(out)
    ] == ["third run"]


def test_failed_replace_preserves_previous_records(spark, out):
    publication = Publication(spark, out)
    publication.replace(make_scored_df(spark, ("netral", 0.0)))
    failing_df = make_scored_df(spark, ("positif", 1.0)).withColumn(
        "text", F.expr("string(raise_error('disk full'))")
    )
    with pytest.raises(Exception, match="disk full"):
        publication.replace(failing_df)
    assert to_multiset(publication.read().select("sentiment")) == to_multiset(
        [("netral",)]
    )
    assert {path.name for path in Path(out).glob("[!.]*")} == {
        "_SUCCESS",
        "inference-00000-of-00001.json",
    }


@pytest.mark.parametrize("name", ["", "..", "a/b", "_x", "a:b"])
def test_result_folder_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        result_folder(name)


@pytest.mark.parametrize("name", ["x+y", "fb,ig", "*", "{a} 100%"])
def test_result_folder_accepts_safe_special_characters(spark, out, name):
    publication = Publication(spark, f"{out}/{result_folder(name)}")
    publication.replace(make_scored_df(spark, ("netral", 0.0)))
    assert (
        publication.read().count()
        == len(list_data_files(f"{out}/{name}/alt/inference"))
        == 1
    )


def test_store_does_not_overwrite_existing_table(spark, out):
    store(spark.range(1), "numbers", out)
    with pytest.raises(Exception, match="already exists"):
        store(spark.range(2), "numbers", out)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    with WorkFolder(spark, "scratch") as scratch_dir:
        store(spark.range(1), "numbers", scratch_dir)
        assert scratch_dir.startswith(checkpoint_dir) and list_data_files(scratch_dir)
    assert not Path(scratch_dir).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
