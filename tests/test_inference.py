"""Tests for model inference: requests, retries and error handling."""

import io
import json
import urllib.error
from itertools import count

import pyarrow.parquet as pq
import pytest

from moodmill.inference import hosted, throttle
from moodmill.inference.hosted import HostedModel
from moodmill.inference.model import (
    OVERALL_SENTIMENT,
    ENTITY_SENTIMENT,
    ModelOptions,
    Reply,
    Request,
)
from moodmill.inference.offline import OfflineModel
from moodmill.inference.scorer import CallPolicy, ModelFailure, ModelScorer, RunStopped
from moodmill.operators.batching import BatchLimits
from moodmill.operators.joins import MAX_BROADCAST_ROWS, ROWS_PER_PIECE
from moodmill.session import session_settings
from moodmill.storage import store
from tests.models import (
    PermanentFailureModel,
    TransientFailureModel,
    EchoModel,
    ScriptedModel,
)
from tests.support import (
    POLARITIES,
    to_multiset,
    list_data_files,
    create_df,
    get_physical_plan,
    rows_scanned,
)

NO_DELAY_OPTIONS = {"throttle_delay": 0, "first_backoff": 0}
ENDPOINT = "https://model.invalid/chat"


def texts(spark, *values):
    return create_df(spark, "id int, text string", enumerate(values))


def results(scored_df):
    return {row.text: (row.sentiment, row.score) for row in scored_df.collect()}


def test_model_is_called_twice_per_distinct_text_across_multiple_actions(
    spark, tmp_path
):
    model = ScriptedModel(tmp_path)
    scorer = ModelScorer(model)
    scored_df = scorer.score(texts(spark, *["bagus"] * 50, "Bagus", "", None))
    assert scored_df.count() == 53
    assert results(scored_df) == {
        "bagus": ("positif", 1.0),
        "Bagus": ("positif", 1.0),
        "": ("netral", 0.0),
        None: ("inference_error", None),
    }
    assert model.asked() == {"bagus": 1, "Bagus": 1, "": 1}
    assert scorer.counters["calls"] == 6


def test_entity_sentiment_requests_are_deduplicated_by_text_and_entity(spark, tmp_path):
    entities = ["Abc", "Abc", "xyz", None, "*bad"]
    df = create_df(
        spark,
        "text string, entity string",
        [("Abc bagus. Xyz buruk", entity) for entity in entities],
    )
    model = ScriptedModel(tmp_path)
    scores = {
        row.entity: row.score
        for row in ModelScorer(model, ENTITY_SENTIMENT).score(df).collect()
    }
    assert scores == {"Abc": 1, "xyz": -1, None: 0, "*bad": 0}
    assert model.asked().total() == 4


def test_staged_rows_are_zstd_compressed_and_omit_digests(spark):
    scored_df = ModelScorer(EchoModel()).score(texts(spark, "a", "b"))
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in scored_df.inputFiles()
        if "/rows-" in path
    ]
    assert {tuple(footer.schema.names) for footer in footers} == {("id", "text")}
    assert {
        footer.row_group(0).column(1).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_large_skewed_join_is_salted_and_shuffles_each_side_once(spark):
    num_unique = MAX_BROADCAST_ROWS + 1
    num_skewed = 3 * ROWS_PER_PIECE
    df = spark.range(num_unique + num_skewed).selectExpr(
        "id", f"if(id < {num_unique}, 'bagus ' || id, 'buruk') AS text"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = ModelScorer(OfflineModel(POLARITIES)).score(df)
        assert get_physical_plan(scored_df).count(
            "Exchange hashpartitioning"
        ) == 2 and "_salt" in get_physical_plan(scored_df)
        counts_df = scored_df.groupBy(scored_df.id < num_unique, "score").count()
        assert to_multiset(counts_df) == to_multiset(
            [(True, 1.0, num_unique), (False, -1.0, num_skewed)]
        )


@pytest.mark.parametrize("copies", [2, 2 * ROWS_PER_PIECE])
@pytest.mark.parametrize("question", [OVERALL_SENTIMENT, ENTITY_SENTIMENT])
def test_shuffle_join_handles_duplicates_and_nulls_across_runs(
    spark, tmp_path, out, monkeypatch, question, copies
):
    monkeypatch.setattr("moodmill.inference.answers.MAX_BROADCAST_ROWS", 0)
    expected = [(i, "Abc bagus", "Abc", "positif", 1.0, 1) for i in range(copies)]
    expected += [
        (None, "Abc buruk", "Abc", "negatif", -1.0, 2),
        (1, "", None, "netral", 0.0, 1),
    ] * 2
    expected += [
        (2, None, "Abc", "inference_error", None, None),
        (3, "refused", "", "inference_error", None, None),
    ]
    df = create_df(
        spark, "id int, text string, entity string", [row[:3] for row in expected]
    )
    model = ScriptedModel(tmp_path, {"Abc buruk": [400], "refused": [400, 400]})
    ModelScorer(model, question, answers_dir=out).score(df)
    scored_df = ModelScorer(model, question, answers_dir=out).score_with_run(df)
    assert to_multiset(scored_df) == to_multiset(expected)
    assert ("_salt" in get_physical_plan(scored_df)) == (copies > ROWS_PER_PIECE)


def test_cached_answers_count_toward_broadcast_limit(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr("moodmill.inference.answers.MAX_BROADCAST_ROWS", 2)
    scorer = ModelScorer(ScriptedModel(tmp_path), answers_dir=out)
    assert "BroadcastHashJoin" in get_physical_plan(
        scorer.score(texts(spark, "bagus", "bagus", "", None))
    )
    assert "SortMergeJoin" in get_physical_plan(scorer.score(texts(spark, "buruk")))


def test_texts_equal_only_under_collation_are_each_scored(spark, tmp_path):
    df = texts(spark, "bagus", "BAGUS").selectExpr("text COLLATE UTF8_LCASE AS text")
    assert to_multiset(
        ModelScorer(ScriptedModel(tmp_path)).score(df).select("score")
    ) == to_multiset([(1.0,), (1.0,)])


def test_retries_only_rate_limits_and_server_errors_up_to_five_times(
    spark, tmp_path, monkeypatch
):
    backoff_delays = []
    monkeypatch.setattr("moodmill.inference.scorer.sleep", backoff_delays.append)
    failures = {
        "bagus": [429, 500, 503, 599, 429],
        "exhausted": [429] * 6,
        "refused": [400],
        "silent": [None],
    }
    model = ScriptedModel(tmp_path, failures)
    scored_df = ModelScorer(model, policy=CallPolicy(throttle_delay=0)).score(
        texts(spark, "buruk", *failures)
    )
    errors = dict.fromkeys(
        ["exhausted", "refused", "silent"], ("inference_error", None)
    )
    assert results(scored_df) == {
        "buruk": ("negatif", -1.0),
        "bagus": ("positif", 1.0),
        **errors,
    }
    assert model.asked() == {
        "buruk": 1,
        "bagus": 6,
        "exhausted": 6,
        "refused": 1,
        "silent": 1,
    }
    assert backoff_delays == [5, 10, 20, 40, 80]


def test_malformed_replies_and_exceptions_fall_back_to_defaults(spark):
    # Synthetic replies, some deliberately malformed.
    expected = {
        '{"sentiment": "Campuran", "score": "7"}': ("Campuran", 7.0),
        '{"score": -0.7}': ("inference_error", -0.7),
        '{"sentiment": "netral"}': ("netral", None),
        **dict.fromkeys(['{"sentiment": "net', "", "raise"], ("inference_error", None)),
    }
    scorer = ModelScorer(EchoModel(), policy=CallPolicy(**NO_DELAY_OPTIONS))
    assert results(scorer.score(texts(spark, *expected))) == expected
    assert (
        "no route"
        in scorer.attempts(spark).read().filter("text = 'raise'").first().reply
    )


@pytest.mark.parametrize("statuses", [[400], [503, 503]])
def test_fail_on_error_raises_on_client_error_or_exhausted_retries(
    spark, tmp_path, statuses
):
    policy = CallPolicy(fail_on_error=True, retries=1, **NO_DELAY_OPTIONS)
    with pytest.raises(ModelFailure):
        ModelScorer(ScriptedModel(tmp_path, {"buruk": statuses}), policy=policy).score(
            texts(spark, "bagus", "buruk")
        )


def test_task_initialises_model_once_and_batches_requests(spark, tmp_path):
    model = ScriptedModel(tmp_path)
    policy = CallPolicy(
        batch=BatchLimits(50, 1000), max_callers=1, requests_per_task=5_000
    )
    ModelScorer(model, policy=policy).score(
        spark.range(2_030).selectExpr("string(id) AS text")
    )
    assert len(model.batches("session")) == 1
    assert (
        sorted(map(len, model.batches("classify")))
        == sorted(map(len, model.batches("extract")))
        == [30, 1000, 1000]
    )


def test_task_retry_repeats_only_its_own_calls_without_duplicating_rows(
    spark, tmp_path
):
    model = TransientFailureModel(tmp_path)
    df = spark.range(0, 24_000, 1, 1).selectExpr("'bagus ' || id AS text")
    scored_df = ModelScorer(
        model, policy=CallPolicy(BatchLimits(), max_callers=4, requests_per_task=6_000)
    ).score(df)
    assert (
        scored_df.count()
        == scored_df.filter("sentiment = 'positif'").distinct().count()
        == 24_000
    )
    assert model.asked().total() == pytest.approx(24_000 * 5 / 4, abs=10)


def test_answers_from_completed_tasks_are_reused_after_failed_run(spark, tmp_path, out):
    num_tasks = spark.sparkContext.defaultParallelism
    df = spark.range(200 * num_tasks).selectExpr("'bagus ' || id AS text")
    failing_model = PermanentFailureModel(tmp_path, out, others=num_tasks - 1)
    rerun_model = ScriptedModel(tmp_path)
    with pytest.raises(Exception, match="task lost for good"):
        ModelScorer(failing_model, answers_dir=out).score(df)
    assert (
        ModelScorer(rerun_model, answers_dir=out).score(df).filter("score = 1").count()
        == 200 * num_tasks
    )
    assert rerun_model.asked().total() == pytest.approx(200, abs=num_tasks)
    assert not failing_model.asked() & rerun_model.asked()


def test_tasks_and_instalments_are_sized_by_request_count(spark, tmp_path):
    model = ScriptedModel(tmp_path)
    policy = CallPolicy(
        batch=BatchLimits(1, 1_000), max_callers=2, requests_per_task=200
    )
    assert (
        ModelScorer(model, policy=policy)
        .score(spark.range(1_200).selectExpr("string(id) AS text"))
        .count()
        == 1_200
    )
    assert (
        len(model.batches("session")) == 6
        and max(map(len, model.batches("classify"))) < 240
    )


def test_requests_are_scanned_once_regardless_of_task_count(spark, tmp_path):
    model = ScriptedModel(tmp_path)
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    num_requests = 10 * num_tasks
    expected = [(i, f"bagus {i}", "positif", 1.0) for i in range(num_requests - 1)]
    expected += [(None, "", "netral", 0.0)] * 2
    df = create_df(spark, "id int, text string", [row[:2] for row in expected])
    with rows_scanned(spark) as scan_counts:
        scored_df = ModelScorer(model, policy=CallPolicy(requests_per_task=10)).score(
            df
        )
    assert scan_counts == [len(expected), num_requests]
    assert list(map(len, model.batches("classify"))) == [10] * num_tasks
    assert to_multiset(scored_df) == to_multiset(expected)


def test_fail_on_error_stops_model_calls_after_failed_instalment(spark, tmp_path):
    failures = {
        str(i): [400] for i in range(12 * spark.sparkContext.defaultParallelism)
    }
    model = ScriptedModel(tmp_path, failures)
    with pytest.raises(ModelFailure):
        ModelScorer(
            model, policy=CallPolicy(fail_on_error=True, requests_per_task=1)
        ).score(texts(spark, *failures))
    assert model.asked().total() < len(failures)


def test_answers_are_saved_incrementally_with_non_default_commit_protocol(
    spark, tmp_path, out
):
    df = spark.range(50 * spark.sparkContext.defaultParallelism).selectExpr(
        "string(id) AS text"
    )
    protocol = "org.apache.spark.internal.io.HadoopMapReduceCommitProtocol"
    with session_settings(spark, {"spark.sql.sources.commitProtocolClass": protocol}):
        ModelScorer(
            ScriptedModel(tmp_path),
            policy=CallPolicy(requests_per_task=10),
            answers_dir=out,
        ).score(df)
    assert len({path.parent for path in list_data_files(out)}) == 2


def test_request_exception_does_not_fail_other_requests(spark):
    replies = [json.dumps({"sentiment": "netral", "score": i}) for i in range(319)]
    scored_df = ModelScorer(EchoModel(), policy=CallPolicy(**NO_DELAY_OPTIONS)).score(
        texts(spark, "raise", *replies)
    )
    assert [
        row.text for row in scored_df.filter("sentiment != 'netral'").collect()
    ] == ["raise"]


def test_warns_when_safety_option_has_no_effect(caplog):
    ModelScorer(HostedModel(ENDPOINT, "m", unfiltered_fields={"safe": False}))
    assert not caplog.messages
    ModelScorer(HostedModel(ENDPOINT, "m"))
    assert "safety filters" in caplog.text


def test_rerun_sends_only_uncached_requests(spark, tmp_path, out):
    df = texts(spark, *"abcdefgh")
    model = ScriptedModel(tmp_path)
    with pytest.raises(RunStopped):
        ModelScorer(
            model, policy=CallPolicy(instalments=3, stop_after=2), answers_dir=out
        ).score(df)
    first_run_texts = set(model.asked())
    scored_rows = ModelScorer(model, answers_dir=out).score_with_run(df).collect()
    assert model.asked() == dict.fromkeys("abcdefgh", 1)
    assert {
        row.text for row in scored_rows if row.scored_in_run == 1
    } == first_run_texts
    assert {row.scored_in_run for row in scored_rows} == {1, 2}


@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [(0, "SortMergeJoin"), (100, "BroadcastHashJoin")]
)
def test_rerun_stages_only_pending_requests(
    spark, tmp_path, out, monkeypatch, broadcast_limit, join
):
    plans = {}

    def capture_plan_and_store(df, name, *args, **kwargs):
        plans[name] = get_physical_plan(df)
        return store(df, name, *args, **kwargs)

    expected = [
        (1, "bagus", "positif", 1.0, 1),
        (None, "", "netral", 0.0, 1),
        (1, "buruk", "negatif", -1.0, 2),
    ] * 2
    expected += [(2, None, "inference_error", None, None)]
    input_df = create_df(spark, "id int, text string", [row[:2] for row in expected])
    model = ScriptedModel(tmp_path, {"buruk": [400]})
    ModelScorer(model, answers_dir=out).score(input_df)
    monkeypatch.setattr("moodmill.inference.scorer.store", capture_plan_and_store)
    monkeypatch.setattr("moodmill.operators.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), rows_scanned(spark) as scan_counts:
        scored_df = ModelScorer(model, answers_dir=out).score_with_run(input_df)
    assert scan_counts[-1] == 1 and join in plans["waiting"]
    assert to_multiset(scored_df) == to_multiset(expected)
    assert to_multiset(
        ModelScorer(model, answers_dir=out).score_with_run(input_df)
    ) == to_multiset(expected)
    assert model.asked() == {"bagus": 1, "": 1, "buruk": 2}


def test_cache_misses_on_failed_requests_or_changed_options(spark, tmp_path, out):
    df = texts(spark, "bagus", "buruk")
    model = ScriptedModel(tmp_path, {"buruk": [400]})
    ModelScorer(model, answers_dir=out).score(df)
    assert results(ModelScorer(model, answers_dir=out).score(df))["buruk"] == (
        "negatif",
        -1.0,
    )
    ModelScorer(model, options=ModelOptions(temperature=1), answers_dir=out).score(df)
    assert model.asked() == {"bagus": 2, "buruk": 3}


@pytest.mark.parametrize(("status_code", "retryable"), [(429, 12), (None, 0)])
def test_rate_limits_and_timeouts_trigger_throttling(
    spark, tmp_path, status_code, retryable
):
    failures = {str(i): [status_code] for i in range(12)}
    policy = CallPolicy(
        batch=BatchLimits(1, 1), throttle_delay=0.001, retries=0, max_callers=1
    )
    scorer = ModelScorer(ScriptedModel(tmp_path, failures), policy=policy)
    scorer.score(texts(spark, *failures))
    assert (
        scorer.counters["retryable"] == retryable
        and scorer.counters["throttled_secs"] > 0
    )


def test_throttle_waits_until_rejections_expire_from_window(monkeypatch):
    delays = []
    monkeypatch.setattr(throttle, "sleep", delays.append)
    monkeypatch.setattr(throttle, "monotonic", lambda: sum(delays))
    monkeypatch.setattr(throttle, "random", lambda: 0.0)
    limiter = throttle.Throttle(delay_secs=5)
    limiter.record(calls=4, accepted=2)
    assert limiter.wait() == 0
    limiter.record(calls=5, accepted=0)
    assert limiter.probability() == (9 - 2 * 2) / (9 + 1)
    assert limiter.wait() == next(
        secs for secs in count(0, 5) if secs > throttle.WINDOW_SECS
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: ModelOptions(temperature=-1),
        lambda: CallPolicy(throttle_delay=-1),
        lambda: CallPolicy(instalments=0),
        lambda: BatchLimits(10, 5),
        lambda: HostedModel("file:///etc/hosts", "m"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_hosted_model_sends_options_and_parses_text_and_tool_call_replies(monkeypatch):
    # The API key and service responses are fake test data.
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    message = {
        "content": "positif",
        "tool_calls": [{"function": {"arguments": '{"score": 1}'}}],
    }
    sent_requests = []

    def fake_transport(url, headers, body):
        sent_requests.append((headers["Authorization"], json.loads(body)))
        return Reply(200, json.dumps({"choices": [{"message": message}]}))

    model = HostedModel(
        ENDPOINT,
        "m",
        api_key_variable="MODEL_KEY",
        unfiltered_fields={"safe": False},
        transport=fake_transport,
    )
    request = Request(OVERALL_SENTIMENT.template, "bagus")
    with model.session() as client:
        assert client.classify([request], ModelOptions()) == [Reply(200, "positif")]
        assert client.extract([request], ModelOptions(safety_filters=True)) == [
            Reply(200, '{"score": 1}')
        ]
    (auth_header, classify_payload), (_, extract_payload) = sent_requests
    assert auth_header == "Bearer made-up-key" and "made-up-key" not in repr(
        vars(model)
    )
    assert classify_payload.pop("messages") == [
        {"role": "user", "content": request.prompt}
    ]
    assert classify_payload == {"model": "m", "temperature": 0.2, "safe": False}
    assert "safe" not in extract_payload
    assert extract_payload["tools"][0]["function"]["parameters"][
        "properties"
    ].keys() == {"sentiment", "score"}


@pytest.mark.parametrize(
    "body", ["<html>", "{}", '{"choices": []}', '{"choices": [{"message": null}]}']
)
def test_response_without_message_returns_reply_without_body(body):
    model = HostedModel(ENDPOINT, "m", transport=lambda *_: Reply(200, body))
    assert model.classify(
        [Request(OVERALL_SENTIMENT.template, "a")], ModelOptions()
    ) == [Reply(200)]


@pytest.mark.parametrize(
    ("error", "status_code"),
    [
        (urllib.error.HTTPError(ENDPOINT, 429, "slow down", None, io.BytesIO()), 429),
        (TimeoutError(), None),
    ],
)
def test_http_failures_are_returned_as_replies(monkeypatch, error, status_code):
    def raise_error(*_, **__):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", raise_error)
    assert hosted.post_json(ENDPOINT, {}, b"{}").status_code == status_code
