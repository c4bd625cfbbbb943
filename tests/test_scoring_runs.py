"""End-to-end tests of scoring runs, from the CLI to the output files."""

import gzip
import json
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from moodmill import cli
from moodmill.functions.prompts import EXTRACT_PROMPT, OVERALL_PROMPT
from moodmill.inference.hosted import HostedModel
from moodmill.inference.model import ENTITY_SENTIMENT
from moodmill.inference.scorer import CallPolicy, ModelFailure, ModelScorer
from moodmill.plans.scoring import runs
from moodmill.plans.scoring.flags import platform_flag_entry
from moodmill.plans.scoring.responses import bulk_responses_job
from moodmill.plans.scoring.retractions import (
    find_deleted_posts,
    retract,
    retract_deleted_posts,
)
from moodmill.plans.selection.records import select_posts
from moodmill.schemas import SERVICE_RESPONSE_SCHEMA
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import read_posts, read_table
from tests.models import ScriptedModel, chat_service
from tests.support import at, to_multiset, list_data_files, make_post, rows_scanned


def read_published_records(output_dir: str) -> list[dict]:
    def read_content(path: Path) -> bytes:
        return (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )

    return [
        json.loads(line)
        for path in list_data_files(output_dir)
        for line in read_content(path).splitlines()
    ]


def test_failed_call_keeps_record_as_inference_error(spark, tables, tmp_path, out):
    data_dir = tables(
        facebook_posts=[make_post("p1", "bagus"), make_post("p2", "buruk")]
    )
    scorer = ModelScorer(ScriptedModel(tmp_path, {"buruk": [403]}))
    runs.facebook_sentiment_job(spark, data_dir, output_dir=out, scorer=scorer)
    records = read_published_records(f"{out}/facebook/alt/inference")
    assert {
        record["post_id"]: (record["sentiment"], record["score"]) for record in records
    } == {
        "p1": ("positif", 1.0),
        "p2": ("inference_error", ""),
    }


def test_batched_job_publishes_nothing_on_failed_call(spark, tables, tmp_path, out):
    data_dir = tables(
        facebook_posts=[make_post("p1", "bagus"), make_post("p2", "buruk")]
    )
    scorer = ModelScorer(
        ScriptedModel(tmp_path, {"buruk": [403]}),
        ENTITY_SENTIMENT,
        policy=runs.BATCHED_POLICY,
    )
    with pytest.raises(ModelFailure):
        runs.entity_sentiment_batched_job(
            spark, data_dir, output_dir=out, scorer=scorer
        )
    assert not Path(out).exists()


def test_model_requests_are_deduplicated_across_platforms(spark, tables, tmp_path):
    data_dir = tables(
        facebook_posts=[make_post("p1", "abc bagus")],
        tiktok_posts=[make_post("p1", "abc bagus")],
    )
    model = ScriptedModel(tmp_path)
    scored_df = runs.all_platforms_sentiment_job(
        spark, data_dir, scorer=ModelScorer(model)
    )
    assert to_multiset(scored_df.select("platform", "sentiment")) == to_multiset(
        [("facebook", "positif"), ("tiktok", "positif")]
    )
    assert model.asked() == {"abc bagus": 1}


def test_rerun_removes_stale_files_and_preserves_other_platforms(spark, odd_dir, out):
    def snapshot_files():
        return {(path, path.stat().st_mtime_ns) for path in list_data_files(out)}

    scored_df = lexicon_scorer(spark, odd_dir).score(select_posts(spark, odd_dir))
    runs.PlatformResults(spark, out).replace(scored_df)
    files_before = snapshot_files()
    results = runs.PlatformResults(spark, out)
    results.replace(scored_df.filter("false"), ["twitter"])
    assert files_before & snapshot_files() == {
        entry for entry in files_before if "twitter" not in entry[0].parts
    }
    assert to_multiset(results.read()) == to_multiset(
        scored_df.filter("platform != 'twitter'")
    )


def test_run_with_large_lexicon_checkpoints_and_resumes(spark, tables, out):
    lexicon = [
        {"word": "".join(letters), "polarity": -1}
        for letters in product("abcdefgh", repeat=5)
    ]
    data_dir = tables(
        twitter_posts=[make_post("p1", "aaaaa"), make_post("p2", "hhhhh")],
        sentiment_lexicon=lexicon,
    )
    command = [
        "score",
        "--data_dir",
        data_dir,
        "--output_dir",
        out,
        "--instalments",
        "2",
        "--stop_after",
        "1",
    ]
    assert cli.main(command, spark) == cli.EXIT_STOPPED_EARLY and list_data_files(
        f"{out}/twitter/answers"
    )
    assert to_multiset(
        runs.resume_stopped_job(spark, data_dir).select("score", "scored_in_run")
    ) == to_multiset([(-1, 1), (-1, 2)])


def test_hosted_run_isolates_refusals_and_errors_per_row(spark, tables, out):
    data_dir = tables(
        twitter_posts=[
            make_post("p", text) for text in ("fine", "refuse", "break", "also fine")
        ]
    )
    model = HostedModel("https://model.invalid/chat", "made-up", transport=chat_service)
    for _ in range(2):
        scored_df = runs.run_hosted_model(
            spark, data_dir, model, output_dir=out, policy=CallPolicy(throttle_delay=0)
        )
        scores = dict(scored_df.select("text", "score").collect())
        assert scores == {"fine": 0.9, "also fine": 0.9, "refuse": None, "break": None}
        assert len(read_published_records(f"{out}/twitter")) == 4


def test_cli_calls_configured_endpoint(spark, tables, out, monkeypatch):
    monkeypatch.setitem(HostedModel.__init__.__kwdefaults__, "transport", chat_service)
    data_dir = tables(twitter_posts=[make_post("p1", "buruk")])
    command = [
        "score",
        "--data_dir",
        data_dir,
        "--output_dir",
        out,
        "--endpoint",
        "https://model.invalid",
    ]
    assert cli.main(command, spark) == 0
    assert [
        record["score"] for record in read_published_records(f"{out}/twitter/alt")
    ] == [0.9]


def test_bulk_responses_job_applies_retry_policy(spark, tables):
    # Mock responses: (status, reply) keyed by attempt number.
    overall_responses = {
        "at once": {1: (200, "yes")},
        "retried": {1: (429, None), 2: (200, "yes"), 3: (200, "yes")},
    }
    overall_responses |= {
        "gap": {1: (500, None), 3: (200, "yes")},
        "refused": {1: (400, None), 2: (200, "yes")},
        "unsent": {},
    }
    extract_responses = {
        1: (200, '{"sentiment": "positif", "score": 1}'),
        2: (503, None),
        3: (200, '{"sentiment": "netral"}'),
    }
    attempts_by_prompt = {
        OVERALL_PROMPT.format(text=text): attempts
        for text, attempts in overall_responses.items()
    }
    attempts_by_prompt[EXTRACT_PROMPT.format(text="yes")] = extract_responses
    rows = [
        (prompt, attempt, *response)
        for prompt, attempts in attempts_by_prompt.items()
        for attempt, response in attempts.items()
    ]
    rows.append((OVERALL_PROMPT.format(text="at once"), 1, 400, None))
    responses = [
        dict(zip(SERVICE_RESPONSE_SCHEMA.names, (i, *row)))
        for i, row in enumerate(rows)
    ]
    data_dir = tables(
        twitter_posts=[make_post("p", text) for text in overall_responses],
        service_responses=responses,
    )
    scored_df = bulk_responses_job(spark, data_dir)
    errors = dict.fromkeys(["gap", "refused", "unsent"], "inference_error")
    assert dict(scored_df.select("text", "sentiment").collect()) == {
        "at once": "positif",
        "retried": "netral",
        **errors,
    }


def test_rerun_scores_rows_appended_to_catalog_table(spark, tables, out):
    data_dir = tables(tiktok_posts=[make_post("p1", "bagus"), make_post("p2", "buruk")])
    posts_df = read_table(spark, data_dir, "tiktok_posts")
    command = [
        "score",
        "--data_dir",
        data_dir,
        "--output_dir",
        out,
        "--table",
        "default.scraped",
    ]
    for batch_df, expected in (
        (posts_df.filter("post_id = 'p1'"), [1]),
        (posts_df, [-1, 1]),
    ):
        batch_df.write.saveAsTable("default.scraped", mode="append")
        assert cli.main(command, spark) == 0
        assert (
            sorted(
                record["score"]
                for record in read_published_records(f"{out}/twitter/alt")
            )
            == expected
        )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_retracts_only_posts_whose_latest_scrapes_have_null_text(
    spark, tables, out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "moodmill.plans.scoring.retractions.MAX_BROADCAST_ROWS", broadcast_limit
    )
    scrapes = {
        "gone": ["a", "b", None],
        "back": [None, "a"],
        "emptied": [""],
        None: ["a", None],
    }
    posts = [
        make_post(post_id, text, scraped_at=at(i))
        for post_id, texts in scrapes.items()
        for i, text in enumerate(texts)
    ]
    data_dir = tables(
        twitter_posts=[*posts, make_post("tie", "a"), make_post("tie", None)],
        facebook_posts=[make_post("gone", "a")],
    )
    retained_df = retract_deleted_posts(spark, data_dir, output_dir=out).select(
        "platform", "post_id"
    )
    assert to_multiset(retained_df) == to_multiset(
        [
            ("facebook", "gone"),
            *(("twitter", post_id) for post_id in ("back", "emptied", None, "tie")),
        ]
    )
    assert to_multiset(spark.read.parquet(f"{out}/retractions/*/posts")) == to_multiset(
        [("twitter", "gone", 2)]
    )
    assert retract(find_deleted_posts(read_posts(spark, data_dir)), out).isEmpty()
    assert [
        path.parts[-5] for path in Path(out).glob("*/alt/inference/_superseded/*")
    ] == ["twitter"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["score", "--data_dir", "d", "--output_dir", "o", "--throttle_delay", "2.5"],
        ["run", "no_such_job", "--data_dir", "d"],
        ["run", "select_posts", "--data_dir", "d", "--set", "limit=3"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments, monkeypatch):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_unknown_platform_falls_back_to_twitter_but_sets_output_dir(
    spark, tables, out, capsys
):
    data_dir = tables(twitter_posts=[make_post("p1", "bagus")])
    Path(data_dir, "facebook_posts.parquet").write_text("not to be read")
    flags = ["--query_socmed", "Facebook", "--suffix", ".json.gz", "--num_shards", "2"]
    assert (
        cli.main(["score", "--data_dir", data_dir, "--output_dir", out, *flags], spark)
        == 0
    )
    output_dir = capsys.readouterr().out.strip()
    assert output_dir == f"{out}/Facebook/alt/inference"
    assert [path.name for path in list_data_files(output_dir)] == [
        f"inference-0000{shard}-of-00002.json.gz" for shard in (0, 1)
    ]
    assert [record["sentiment"] for record in read_published_records(output_dir)] == [
        "positif"
    ]


def test_platform_flag_run_scans_responses_only_for_join(spark, tables):
    posts = [
        make_post("p1", "bagus"),
        make_post("p1", "bagus"),
        make_post(None, "bagus"),
        make_post("p1", ""),
        make_post("p2", None),
    ]
    with rows_scanned(spark) as scan_row_counts:
        counts_df = platform_flag_entry(
            spark, tables(twitter_posts=posts), platform_flags=[None]
        )
    record_count = 3
    request_count = 2
    response_count = 2
    _lexicon_count, _post_count, *intermediate_counts = scan_row_counts
    assert intermediate_counts == [
        record_count,
        request_count,
        response_count,
        record_count,
    ]
    assert to_multiset(counts_df.select("sentiment", "records")) == to_multiset(
        [("positif", 2), ("netral", 1)]
    )


def test_cli_scores_dumps_directly_from_bucket(spark, tables, tmp_path, out):
    data_dir = tables(
        reporting_periods=[
            {
                "entity": "Abc",
                "date_from": date(1970, 1, 1),
                "date_to": date(1970, 1, 1),
            }
        ]
    )
    # Synthetic dump lines; the last one is intentionally truncated.
    lines = [
        json.dumps(
            {
                "text": "Abc buruk. bagus",
                "entity": "Abc",
                "author": {"id": 7},
                "post_timestamp": 0,
            }
        )
    ]
    lines += [
        json.dumps({"text": "too late", "entity": "Abc", "post_timestamp": 86_400}),
        '{"text": "cut',
    ]
    for object_name in (
        "posts/twitter/d/a.json",
        "posts/tiktok/d/a.json",
        "trial/twitter/d/a.json",
    ):
        Path(tmp_path, "landing", object_name).parent.mkdir(parents=True)
        Path(tmp_path, "landing", object_name).write_text(
            "\n".join(lines).replace("bagus", f"bagus {object_name}")
        )
    flags = [
        "--bucket_name",
        f"{tmp_path}/landing",
        "--prefix",
        "posts/",
        "--in_periods",
        "--toward_entity",
    ]
    assert (
        cli.main(["score", "--data_dir", data_dir, "--output_dir", out, *flags], spark)
        == 0
    )
    assert [
        (record["author_id"], record["score"])
        for record in read_published_records(f"{out}/twitter/inference")
    ] == [("7", -1.0)]


def test_cli_scores_query_in_resumable_batches(spark, tables, out):
    data_dir = tables(tiktok_posts=[make_post("p1", "bagus"), make_post("p2", "buruk")])
    query = "SELECT *, author.id AS author_id FROM {tiktok_posts}"
    command = [
        "score",
        "--data_dir",
        data_dir,
        "--output_dir",
        out,
        "--query",
        query,
        "--instalments",
        "2",
    ]
    assert cli.main([*command, "--stop_after", "1"], spark) == cli.EXIT_STOPPED_EARLY
    assert not Path(out, "twitter/alt").exists()
    assert cli.main(command, spark) == 0
    assert sorted(
        record["score"] for record in read_published_records(f"{out}/twitter/alt")
    ) == [-1, 1]


def test_cli_lists_and_runs_jobs_with_options(spark, odd_dir, out, capsys):
    assert cli.main(["list"]) == 0
    assert "top_negative_authors" in capsys.readouterr().out
    command = [
        "run",
        "top_negative_authors",
        "--data_dir",
        odd_dir,
        "--set",
        "limit=2",
        "--save_to",
        out,
    ]
    assert cli.main(command, spark) == 0
    assert {row.place for row in spark.read.parquet(out).collect()} == {1, 2}
