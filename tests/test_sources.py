"""Test reading tables, SQL queries and scraper dumps. All dump lines, including malformed ones, are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmill.plans.storing.dumps import bucket_prefix_ingest
from moodmill.schemas import DUMP_POST_SCHEMA, POST_SCHEMA, SchemaMismatch
from moodmill.sources.dumps import BucketPrefix, materialize_dumps, parse_lines
from moodmill.sources.query import read_query
from moodmill.sources.tables import read_table
from moodmill.storage import FileSystemClient
from tests.support import (
    START,
    to_multiset,
    list_data_files,
    make_dump_lines,
    create_df,
    make_post,
)


def test_schema_mismatch_reports_all_differences(spark, tmp_path):
    pq.write_table(
        pa.table({"post_id": [1], "author": [{"name": "x"}]}),
        tmp_path / "twitter_posts.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="post_id is bigint, not string; text is missing.*author.id is missing",
    ):
        read_table(spark, str(tmp_path), "twitter_posts")


def test_undeclared_columns_are_dropped(spark, tables):
    path = Path(tables(twitter_posts=[make_post("p1", "a")])) / "twitter_posts.parquet"
    pq.write_table(pq.read_table(path).add_column(0, "likes", [[3]]), path)
    assert read_table(spark, str(path.parent), "twitter_posts").schema == POST_SCHEMA


def test_narrower_integers_and_naive_timestamps_are_cast_to_declared_types(
    spark, tables
):
    path = (
        Path(tables(twitter_posts=[make_post("p1", "a", post_timestamp=7)]))
        / "twitter_posts.parquet"
    )
    table = pq.read_table(path)
    for column, stored_type in (
        ("post_timestamp", pa.int32()),
        ("scraped_at", pa.timestamp("us")),
    ):
        table = table.drop(column).append_column(
            column, table[column].cast(stored_type)
        )
    pq.write_table(table, path)
    posts_df = read_table(spark, str(path.parent), "twitter_posts")
    assert posts_df.schema == POST_SCHEMA and to_multiset(
        posts_df.select("post_timestamp", "scraped_at")
    ) == to_multiset([(7, START)])


def test_query_resolves_table_placeholders_and_binds_parameters(spark, tables):
    data_dir = tables(twitter_posts=[make_post("p1", "a"), make_post("p2", "it's")])
    actual_df = read_query(
        spark,
        data_dir,
        "SELECT post_id FROM {twitter_posts} WHERE text = :text",
        text="it's",
    )
    assert to_multiset(actual_df) == to_multiset([("p2",)])
    with pytest.raises(ValueError, match="unknown tables"):
        read_query(spark, data_dir, "SELECT * FROM {tweets}")


def test_line_is_valid_only_if_declared_fields_match_schema(spark):
    cases = {
        "{}": True,
        '{"post_id": null, "author": null, "other": 1.5}': True,
        '{"author": {"followers": "many"}, "post_timestamp": -9223372036854775808}': True,
        '{"x": 1, "x": {"a": 1, "a": 2}, "author": {"y": 1, "y": 2}}': True,
        '{"x": [1,], "text": "a"}': False,
        '{"author": {"x": tru}, "text": "a"}': False,
        '{"post_id": 1.0}': False,
        '{"post_id": 1e3}': False,
        '{"text": false}': False,
        '{"text": [1]}': False,
        '{"author": []}': False,
        '{"author": ""}': False,
        '{"author": {"id": {}}}': False,
        '{"post_timestamp": "1"}': False,
        '{"scrape_timestamp": 9223372036854775808}': False,
    }
    parsed_df = parse_lines(
        create_df(spark, "line string", [(line,) for line in cases]), DUMP_POST_SCHEMA
    )
    assert {row.line: row.fits for row in parsed_df.collect()} == cases


def test_numeric_ids_are_parsed_without_precision_loss(spark):
    ids = ["-7", "9300000000000017961", "1" + "0" * 45]
    lines_df = create_df(
        spark,
        "line string",
        [(f'{{"author": {{"id": {author_id}}}}}',) for author_id in ids],
    )
    assert [
        row.author_id for row in parse_lines(lines_df, DUMP_POST_SCHEMA).collect()
    ] == ids
    assert (
        parse_lines(lines_df, DUMP_POST_SCHEMA, integers_as_text=False)
        .filter("fits")
        .isEmpty()
    )


def test_bucket_objects_are_filtered_by_name_prefix(spark, tmp_path):
    for object_name in (
        "posts/tik tok/d1/a.json",
        "posts/twitter/d1/b.json",
        "posts_old/twitter/d1/c.json",
    ):
        path = tmp_path / "the [bucket]" / object_name
        path.parent.mkdir(parents=True)
        path.write_bytes(f"{path.stem}\r\n\n  \n".encode())

    def read_lines(prefix):
        return to_multiset(
            BucketPrefix(str(tmp_path / "the [bucket]"), prefix).read(spark)
        )

    assert read_lines("posts/") == to_multiset([("tik tok", "a\r"), ("twitter", "b\r")])
    assert read_lines("posts/twitter/d1/b") == to_multiset([("twitter", "b\r")])
    assert len(read_lines("posts")) == len(read_lines("")) == 3
    assert not read_lines("nothing/")
    ingested_df = bucket_prefix_ingest(
        spark, "unused", scheme="file", bucket_name=str(tmp_path / "the [bucket]")
    )
    assert to_multiset(ingested_df.select("platform", "bad_line")) == read_lines(
        "posts/"
    )


def test_ingest_handles_special_object_names_without_listing_or_moving_files(
    spark, tables, out, monkeypatch
):
    monkeypatch.setattr(FileSystemClient, "glob", pytest.fail)
    monkeypatch.setattr(FileSystemClient, "move", pytest.fail)
    platforms = ["_hidden", "..", "a:b", "100%41", "a+b c", "x=1", "猫*", "007"]
    rows = [
        line
        for platform in platforms
        for line in make_dump_lines(
            "\ufeff{}", "{}", path=f"posts/{platform}/d/.a.json.gz"
        )
    ]
    ingested_df = bucket_prefix_ingest(spark, tables(bucket_lines=rows), output_dir=out)
    expected = [
        (platform, *outcome)
        for platform in platforms
        for outcome in (("ok", None), ("malformed", "\ufeff{}"))
    ]
    assert to_multiset(
        ingested_df.select("platform", "status", "bad_line")
    ) == to_multiset(expected)
    assert {path.parent.parent.name for path in list_data_files(out)} == {
        "status=ok",
        "status=malformed",
    }


def test_materialize_dumps_prevents_path_traversal(spark, tables, out):
    lines_df = read_table(
        spark,
        tables(bucket_lines=make_dump_lines("{}", path="../../x", bucket="..")),
        "bucket_lines",
    )
    materialize_dumps(lines_df, f"{out}/store")
    (output_path,) = list_data_files(out)
    assert output_path.resolve().is_relative_to(f"{out}/store")
