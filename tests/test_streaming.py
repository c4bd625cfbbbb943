"""Tests for streaming jobs across micro-batches: late data, restarts and batch replay."""

from pathlib import Path

import pytest

from moodmill.inference.scorer import ModelScorer
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import read_table, read_table_stream
from moodmill.streaming.calls import call_pairs_stream, current_pairs
from moodmill.streaming.dumps import quarantine_table, stream_bucket_sentiment
from moodmill.streaming.job import StreamJob
from moodmill.streaming.posts import (
    hourly_counts_stream,
    period_totals_stream,
    scoring_stream,
)
from tests.models import ScriptedModel
from tests.support import (
    at,
    to_multiset,
    make_call,
    make_dump_lines,
    make_post,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to a source table, runs `job` on the new data and returns its output."""

    def append_and_process(job: StreamJob, table_name: str, *rows: dict):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        write_rows(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            table_name,
            list(rows),
        )
        job.catch_up(read_table_stream(spark, str(tmp_path), table_name))
        return job.output.read()

    return append_and_process


def test_late_duplicate_is_not_rescored(spark, deliver, tmp_path, out):
    model = ScriptedModel(tmp_path)
    job = scoring_stream(spark, out, "twitter", ModelScorer(model))
    assert deliver(job, "twitter_posts", *[make_post("p1", "bagus")] * 3).count() == 1
    scored_df = deliver(
        job,
        "twitter_posts",
        make_post("p1", "bagus", scraped_at=at(10**8)),
        make_post("p2", "buruk"),
    )
    assert to_multiset(scored_df.select("post_id", "sentiment")) == to_multiset(
        [("p1", "positif"), ("p2", "negatif")]
    )
    assert model.asked() == {"bagus": 1, "buruk": 1}


def test_crash_between_output_commit_and_checkpoint_does_not_double_count(
    spark, deliver, odd_dir, out, monkeypatch
):
    job = hourly_counts_stream(spark, out, "twitter", lexicon_scorer(spark, odd_dir))
    original_commit = job.output.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(job.output, "commit", commit_and_crash)
        deliver(job, "twitter_posts", make_post("p1", "bagus"))
    counts_df = deliver(
        job, "twitter_posts", make_post("p1", "bagus"), make_post("p2", "buruk")
    )
    assert to_multiset(counts_df) == to_multiset([("Abc", at(0), 2, 1, 1, 0)])


def test_batch_advances_state_when_no_rows_match(spark, deliver, odd_dir, out):
    empty_periods_df = read_table(spark, odd_dir, "reporting_periods").filter("false")
    job = period_totals_stream(
        spark, out, "twitter", lexicon_scorer(spark, odd_dir), empty_periods_df
    )
    for i in range(2):
        assert deliver(job, "twitter_posts", make_post(f"p{i}", "bagus")).isEmpty()


def test_rejects_mismatched_output_and_checkpoint(spark, deliver, tmp_path, out):
    job = call_pairs_stream(spark, out)
    for _ in range(2):
        job.output.commit(job.output.read())
    with pytest.raises(Exception, match="its output expects batch 2"):
        deliver(job, "model_calls", make_call(1, "classify"))


def test_calls_are_paired_across_restarts_in_either_arrival_order(spark, deliver, out):
    def restart_and_get_pairs(*calls):
        output_df = deliver(call_pairs_stream(spark, out), "model_calls", *calls)
        return to_multiset(
            current_pairs(output_df).select(
                "classify_call_id", "extract_call_id", "gap_ms"
            )
        )

    classify_call = make_call(1, "classify")
    early_extract_call = make_call(4, request_id=2)
    assert restart_and_get_pairs(
        classify_call, early_extract_call, make_call(10**7, request_id=3)
    ) == to_multiset([(1, None, None)])
    second_batch = [
        classify_call,
        make_call(601),
        make_call(602),
        make_call(3, "classify", request_id=2),
    ]
    assert restart_and_get_pairs(*second_batch) == to_multiset(
        [(1, 601, 600_000), (3, 4, 1_000)]
    )


def test_quarantines_invalid_dump_lines_and_preserves_session_config(
    spark, tables, out
):
    # Synthetic dump lines; all but the first are intentionally invalid.
    lines = [
        '{"post_id": "p", "text": "bagus", "scrape_timestamp": 1, "author": 3}',
        '{"post_id": 7}',
        "<p>",
    ]
    original_conf = spark.conf.getAll
    latest_df = stream_bucket_sentiment(
        spark, tables(bucket_lines=make_dump_lines(*lines)), output_dir=out
    )
    assert to_multiset(latest_df) == to_multiset(
        [("twitter", "p", "bagus", 1, "positif", 1.0)]
    )
    assert to_multiset(quarantine_table(spark, out).read()) == to_multiset(
        ("twitter", line) for line in lines[1:]
    )
    assert spark.conf.getAll == original_conf
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("deliveries-*"))
