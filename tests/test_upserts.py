"""Tests that upserts modify only the rows that need updating, regardless of load order."""

from pyspark.sql import functions as F

from moodmill.inference.scorer import ModelScorer
from moodmill.operators.scoring import CachedScorer
from moodmill.plans.scoring.recorded import score_distinct_texts
from moodmill.plans.storing.dumps import (
    search_hits_table,
    merge_scraped_posts,
    merge_scrapes,
)
from moodmill.plans.storing.sentiment import (
    current_sentiment_table,
    labels_table,
    repair_failures,
    rescore_failed_merge,
    upsert_scrapes,
)
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import read_table
from tests.models import ScriptedModel
from tests.support import START, at, to_multiset, make_dump_lines, create_df, make_post


def test_only_new_or_edited_texts_are_scored(spark, tmp_path, out):
    table = current_sentiment_table(spark, out)

    def run_upsert(*scrapes):
        model = ScriptedModel(tmp_path)
        rows = [
            (post_id, "Abc", text, at(offset_secs))
            for post_id, text, offset_secs in scrapes
        ]
        scrapes_df = create_df(
            spark,
            "post_id string, entity string, text string, scraped_at timestamp",
            rows,
        )
        changed_df = upsert_scrapes(table, scrapes_df, ModelScorer(model))
        return {row.post_id for row in changed_df.collect()}, set(model.asked())

    first_batch = [
        ("edited", "bagus", 5),
        ("seen again", "cepat", 5),
        ("stale", "élok", 5),
    ]
    assert run_upsert(*first_batch) == (
        {"edited", "seen again", "stale"},
        {"bagus", "cepat", "élok"},
    )
    assert run_upsert(
        ("edited", "buruk", 9), ("seen again", "cepat", 9), ("stale", "lambat", 1)
    )[1] == {"buruk"}
    assert run_upsert(*first_batch) == (set(), set())
    assert to_multiset(table.read().drop("entity", "score")) == to_multiset(
        [
            ("edited", "buruk", "negatif", at(5), at(9)),
            ("seen again", "cepat", "positif", at(5), at(9)),
            ("stale", "élok", "positif", at(1), at(5)),
        ]
    )


def test_cached_scorer_calls_model_only_on_cache_miss(spark, tables, tmp_path):
    cached_scores_df = score_distinct_texts(
        spark, tables(twitter_posts=[make_post("p1", "bagus")])
    )
    model = ScriptedModel(tmp_path)
    input_df = create_df(
        spark, "id int, text string", enumerate(["bagus", "bagus", "buruk"])
    )
    scored_df = CachedScorer(cached_scores_df, ModelScorer(model)).score(input_df)
    assert to_multiset(scored_df) == to_multiset(
        [
            (0, "bagus", "positif", 1),
            (1, "bagus", "positif", 1),
            (2, "buruk", "negatif", -1),
        ]
    )
    assert model.asked() == {"buruk": 1}


def test_repair_is_idempotent(spark, odd_dir, out):
    repaired_rows = to_multiset(rescore_failed_merge(spark, odd_dir, output_dir=out))
    table = labels_table(spark, out)
    scorer = lexicon_scorer(spark, odd_dir)
    assert {origin for _, _, origin in repaired_rows} == {"model", "lexicon", "none"}
    assert repair_failures(
        table, read_table(spark, odd_dir, "facebook_posts"), scorer, "lexicon"
    ).isEmpty()
    assert to_multiset(table.read()) == repaired_rows


def test_merge_quarantines_invalid_lines_and_is_idempotent(spark, tables, out):
    def make_dump_record(post_id, offset_secs):
        search_hit = {
            "post_id": post_id,
            "text": "new",
            "entity": "Abc",
            "keyword": "k",
            "search_term": "s",
        }
        return search_hit | {"scrape_timestamp": int(START.timestamp()) + offset_secs}

    # Synthetic dump lines; the last two are intentionally invalid.
    lines = make_dump_lines(
        make_dump_record("later", 1),
        make_dump_record("same time", 0),
        make_dump_record("unknown", -9),
        make_dump_record("far off", 2**62),
        "<p>",
    )
    data_dir = tables(
        twitter_posts=[make_post("later", "a"), make_post("same time", "a")],
        bucket_lines=lines,
    )
    merged_df = merge_scraped_posts(spark, data_dir, output_dir=out)
    assert to_multiset(merged_df.select("post_id", "text", "outcome")) == to_multiset(
        [
            ("later", "new", "updated"),
            ("same time", "a", "kept"),
            ("unknown", "new", "inserted"),
        ]
    )
    assert (
        spark.read.parquet(f"{out}/load-*/lines/status=quarantined")
        .filter("bad_line IS NOT NULL")
        .count()
        == 2
    )
    rerun_df = merge_scrapes(
        search_hits_table(spark, f"{out}/finds"),
        spark.read.parquet(f"{out}/load-*/lines/status=ok"),
    )
    assert to_multiset(rerun_df) == to_multiset(
        merged_df.withColumn("outcome", F.lit("kept"))
    )
