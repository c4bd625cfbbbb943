"""Call log edge cases that random data rarely covers, and the partitioning of job outputs."""

from pathlib import Path

import pytest

from moodmill.plans.calls.reliability import retry_passes, service_outages
from moodmill.plans.calls.replies import score_contract_check
from moodmill.plans.calls.requests import classify_prompts, request_batches
from moodmill.plans.scoring.recorded import scoring_backlog
from moodmill.schemas import RECORD_SCHEMA
from moodmill.sources.posts import read_records
from tests.support import at, to_multiset, make_call


def values_by_folder(spark, table_path: str, column: str) -> dict[str, set]:
    folders = Path(table_path).glob("*=*")
    return {
        folder.name: {row[column] for row in spark.read.parquet(str(folder)).collect()}
        for folder in folders
    }


def test_retries_stop_at_first_non_retryable_attempt(spark, tables, out):
    statuses = {
        1: {1: 429, 2: 200, 3: 200},
        2: dict.fromkeys(range(1, 8), 503),
        3: {1: 429, 3: 200},
        4: {1: None},
    }
    calls = [
        make_call(
            request_id * 10 + attempt,
            "extract",
            status,
            request_id=request_id,
            attempt=attempt,
        )
        for request_id, attempts in statuses.items()
        for attempt, status in attempts.items()
    ]
    outcomes_df = retry_passes(spark, tables(model_calls=calls * 2), output_dir=out)
    assert to_multiset(outcomes_df) == to_multiset(
        [
            (1, 2, "ok", 2, 1, 5),
            (2, 6, "exhausted", 6, 1, 155),
            (3, 2, "pending", 1, 1, 5),
            (4, 1, "failed", 1, 0, 0),
        ]
    )
    queues = values_by_folder(spark, f"{out}/requests", "request_id")
    assert queues == {
        "queue=ok": {1},
        "queue=pending": {3},
        "queue=dead_letter": {2, 4},
    }


def test_outage_spans_midnight_and_ends_at_minute_without_calls(spark, tables):
    calls = [
        make_call(
            minute * 10 + i,
            status_code=status,
            request_id=i,
            requested_at=at(minute * 60 + i),
        )
        for minute in (-1, 0, 2)
        for i, status in enumerate([503, 200, 200, None])
    ]
    outages_df = service_outages(spark, tables(model_calls=calls))
    assert to_multiset(outages_df) == to_multiset(
        [(at(-60), at(60), 8, 2, 1), (at(120), at(180), 4, 1, 1)]
    )


def test_only_contract_violations_are_quarantined_with_raw_reply(spark, odd_dir, out):
    score_contract_check(spark, odd_dir, output_dir=out)
    findings = values_by_folder(spark, f"{out}/checked_answers", "finding")
    assert findings == {
        "shelf=clean": {"ok"},
        "shelf=quarantine": {
            "no_label",
            "bad_label",
            "no_score",
            "out_of_range",
            "band_mismatch",
        },
    }
    assert (
        "[]"
        in values_by_folder(spark, f"{out}/checked_answers", "raw_reply")[
            "shelf=quarantine"
        ]
    )


def test_backlog_work_partition_contains_failed_and_unsent_posts(
    spark, sample_dir, out
):
    scoring_backlog(spark, sample_dir, output_dir=out)
    states = values_by_folder(spark, f"{out}/backlog", "state")
    assert states == {
        "list=work": {"failed", "never_sent"},
        "list=settled": {"answered", "not_due"},
    }


def test_written_requests_include_temperature(spark, odd_dir, out):
    classify_prompts(spark, odd_dir, output_dir=out)
    assert {row.temperature for row in spark.read.json(out).collect()} == {0.2}


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_stored_batches_flatten_to_source_records(spark, request, data, out):
    data_dir = request.getfixturevalue(data)
    flattened_df = request_batches(spark, data_dir, output_dir=out)
    batch_sizes = {
        row.batch_id: len(row.records)
        for row in spark.read.parquet(f"{out}/batches").collect()
    }
    assert to_multiset(flattened_df.select(*RECORD_SCHEMA.names)) == to_multiset(
        read_records(spark, data_dir, "twitter")
    )
    assert {
        row.batch_id: row.batch_size for row in flattened_df.collect()
    } == batch_sizes
    assert 50 <= min(batch_sizes.values()) <= max(batch_sizes.values()) <= 1000
