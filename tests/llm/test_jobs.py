"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from moodmill.llm import jobs, statements
from moodmill.llm.tokenizer_files import tokenizer_path
from moodmill.storage import store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    emptied,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

ALL_JOBS = [
    jobs.encoded_documents,
    jobs.toxicity_scores,
    jobs.token_counts,
    jobs.near_duplicates,
    jobs.main_texts,
    jobs.source_mix,
    jobs.similar_embeddings,
    jobs.exact_copies,
    jobs.url_verdicts,
    jobs.document_languages,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, job):
    assert not job(spark, emptied(sample_dir, tmp_path)).collect()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, statements.EXACT_DUPLICATES),
        (jobs.near_duplicates, statements.NEAR_DUPLICATES),
        (jobs.url_verdicts, statements.URL_RULE_VERDICTS),
    ],
    ids=["exact", "near", "urls"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        assert to_multiset(job(spark, sample_dir)) == to_multiset(expected.fetchall())


def test_token_id_and_decoded_text_hashes_match_reference_tokenizer(
    spark, sample_dir, sample
):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.ENCODING_TOKENIZER))
    expected = []
    for doc_id, row in sample.items():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids, False)),
            )
        )
    assert to_multiset(jobs.encoded_documents(spark, sample_dir)) == to_multiset(
        expected
    )


def test_counts_tokens_and_flags_documents_over_context_limit(
    spark, sample_dir, sample
):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    counts = {
        doc_id: len(tokenizer.encode(row["text"])) for doc_id, row in sample.items()
    }
    expected = [(doc_id, count, count > 4096) for doc_id, count in counts.items()]
    assert to_multiset(
        jobs.token_counts(spark, sample_dir).drop("n_bytes")
    ) == to_multiset(expected)


def test_detects_held_out_toxic_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    scored_df = jobs.toxicity_scores(spark, sample_dir)
    predicted = {
        row.doc_id: row.predicted for row in scored_df.filter("held_out").collect()
    }
    confusion = Counter(
        (row["toxic"], predicted[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predicted
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predicted)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.8
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in predicted)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scored_df
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample):
    held_out = jobs.document_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in sample if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == sample[row.doc_id]["lang"] for row in held_out])
        > 0.98
    )


def test_main_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        cleaned_blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned_blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(jobs.main_texts(spark, sample_dir)) == to_multiset(expected)


def test_similarity_search_meets_recall_threshold(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    }
    expected = {
        (query_id, vec_id)
        for query_id in vectors.keys() & range(0, max(vectors) + 1, 20)
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: -vectors[query_id] @ vectors[vec_id],
        )[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.similar_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_source_mix_size_matches_corpus_size(spark, sample_dir, sample):
    report = jobs.source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(row["text"].encode().split()) for doc_id, row in sample.items()
    }
    assert {row.doc_id: row.size for row in report} == sizes
    assert sum(row.taken for row in report) == pytest.approx(
        sum(row.size for row in report), rel=0.02
    )


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, sample, out):
    corpus_pipeline.run(spark, sample_dir, out)
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    identified, exact_deduped, near_deduped, mixed, encoded = (
        to_multiset(df.select("doc_id")) for df in stage_dfs
    )
    assert all(df.columns == list(sample[0]) for df in stage_dfs[:-1])
    assert (
        len(identified) > 0.99 * len(sample)
        and identified > exact_deduped > near_deduped
    )
    assert (
        mixed.keys() < near_deduped.keys()
        and 1 < max(mixed.values()) <= 3
        and encoded == mixed
    )


def test_stages_handle_edge_case_rows(spark):
    text = random_text(1, 100)
    long_text = random_text(2, 50_000)
    rows = [
        (1, text, "aa", None),
        (1, text, "aa", None),
        (2, text.replace(" ", "\n"), None, None),
    ]
    rows += [(3, f"{text} x", "aa", None), (4, long_text, None, None)]
    rows += [
        (5, None, "aa", "s"),
        (6, "", "aa", "s"),
        (None, "abc", "aa", "s"),
        (None,) * 4,
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "score", "size", "n_tokens"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, "unused"), name)
    encoded_df = docs_df.filter("n_tokens > 100")
    assert to_multiset(encoded_df.select("doc_id", "text", "score")) == to_multiset(
        [(1, text, "mine"), (4, long_text, "mine")]
    )
