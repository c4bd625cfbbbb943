"""Span-level language identification.

For each word, languages that do not use its script are excluded, and the rest are scored by naive Bayes over its
character n-grams. Viterbi decoding then labels all words of a text jointly, with a penalty for each language switch,
so that a quotation gets its own span but an isolated loanword does not.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
    run_offsets,
    text_slices,
)
from moodmill.llm.frames import unique_column_name
from moodmill.llm.tasks import (
    BATCH_BYTES,
    SLICE_BYTES,
    prepare_tasks,
    sanitise_text,
    with_arrow_columns,
)
from moodmill.llm.words import SCRIPT_COUNT, Words, features

UNDETERMINED = "und"
MAX_LANGUAGES = 255
SWITCH_PENALTY = 12.0

_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 18
_SMOOTHING = 0.05
_MIN_SCRIPT_SHARE = 0.002
# Caps how much a single word can count against a language that uses its script.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4
_SCORES_PER_BATCH = 8 << 20
_OUTPUT_SCHEMA = "lang_pred string, score double, recognised double, spans array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log `weights` of hashed features and supported `scripts` per language, ordered by descending document count."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a (language, distinct word) score matrix, normalised so that each word's best language scores 0.

        A word in a script that no language uses gets the same low score for every language.
        """
        scores = np.zeros((len(self.languages), len(words.lengths)), np.float32)
        for hashes, offsets in features(words, _NGRAM_SIZES):
            indices = _feature_indices(hashes)
            for row, weights in zip(scores, self.weights):
                row += reduce_rows(np.add, weights[indices], offsets)
        script_mask = self.scripts[:, words.scripts()]
        scores = np.where(script_mask, scores / len(_NGRAM_SIZES), -np.inf)
        unknown_script = ~script_mask.any(axis=0)
        scores[:, unknown_script] = -_MAX_WORD_EVIDENCE
        clipped = np.maximum(
            scores - np.where(unknown_script, 0, scores.max(axis=0)),
            -_MAX_WORD_EVIDENCE,
        )
        return np.where(np.isfinite(scores), clipped, np.float32(_EXCLUDED_SCORE))


def train_language_model(
    examples: DataFrame, documents_per_language: int = 2_500
) -> LanguageModel:
    """Train on `text` and `lang`, using a hash-based sample of about `documents_per_language` examples per language.

    Examples with a null in either column are skipped, and duplicates count once. With no examples, the model has no
    languages. Features are counted on the executors, one task per language; the model takes 1 MB per language.
    """
    spark = examples.sparkSession
    prepare_tasks(spark)
    labelled = examples.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    )
    text_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_sizes = (
        text_counts.orderBy(F.desc("texts"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    )
    if lang_sizes.num_rows > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    sample = labelled.join(
        F.broadcast(spark.createDataFrame(lang_sizes)), "lang"
    ).filter(uniform_hash * F.col("texts") < documents_per_language)
    by_language = (
        sample.select("lang", "text")
        .distinct()
        .repartitionByRange(max(1, lang_sizes.num_rows), "lang")
    )
    packed_counts = (
        by_language.mapInArrow(_count_features, "lang string, counts binary")
        .toArrow()
        .to_pydict()
    )
    counts = {
        lang: np.frombuffer(row, np.float32)
        for lang, row in zip(*packed_counts.values())
    }

    languages = [
        lang
        for lang in lang_sizes["lang"].to_pylist()
        if lang in counts and counts[lang].any()
    ]
    count_matrix = np.array([counts[lang] for lang in languages], np.float32).reshape(
        -1, SCRIPT_COUNT + (1 << _FEATURE_BITS)
    )
    script_counts = count_matrix[:, :SCRIPT_COUNT]
    feature_counts = count_matrix[:, SCRIPT_COUNT:]
    weights = np.log(
        feature_counts / feature_counts.sum(axis=1, keepdims=True)
        + _SMOOTHING / feature_counts.shape[1]
    )
    return LanguageModel(
        languages,
        weights,
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add language predictions for the `text` column, without truncating long texts or triggering a shuffle.

    - `spans` cover the text without gaps as [`start`, `stop`) code point ranges, each with its `lang`.
    - `lang_pred` is the language with the most words in its spans; ties go to the one with more training examples.
    - `score`, from 0 to 1, is that language's fraction of the words, weighted by the model's confidence in each span.
    - `recognised` is the same fraction summed over all languages, so it is also high for multilingual texts.

    A word in an unknown script does not vote or count as recognised, and adds a uniform probability to `score`.
    Null texts, texts without letters, and all texts under a model with no languages get `und`, zeros and no spans.
    Returns one row per input row, including duplicates. Input columns are preserved unless replaced by the four above.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        df,
        sanitise_text(),
        lambda texts: _identify(texts, broadcast_model.value, switch_penalty),
        _OUTPUT_SCHEMA,
        BATCH_BYTES,
    )


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep documents with at least `min_share` of their words recognised in any language, preserving all columns."""
    row_col = unique_column_name(documents, "_row")
    predictions = identify_languages(
        documents.select(F.struct("*").alias(row_col), "text"), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("recognised") >= min_share)
    ).select(f"{row_col}.*")


def viterbi(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language on its text's best path. `word_ids` index columns of `scores`; `offsets` delimit texts.

    Decoding is vectorised across texts, one word per step. Texts are sorted longest first, so active ones form a prefix.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = list(
        zip(lengths_to_offsets(active_counts).tolist(), active_counts.tolist())
    )
    order = offsets[longest_first][concat_ranges(0, active_counts)] + parent_indices(
        active_counts
    )

    # After its step, each column holds the best path score per language, relative to the overall best.
    path_scores = scores.take(word_ids[order], axis=1)
    previous = np.zeros((len(scores), len(lengths)), np.float32)
    for start, count in steps:
        current = path_scores[:, start : start + count]
        current += np.maximum(previous[:, :count], -penalty)
        current -= current.max(axis=0)
        previous = current

    labels = path_scores.argmax(axis=0).astype(np.uint8)
    keep_language = path_scores >= -penalty
    positions = np.arange(len(order))
    for (start, _), (next_start, count) in zip(steps[-2::-1], steps[::-1]):
        next_labels = labels[next_start : next_start + count]
        step_slice = slice(start, start + count)
        np.copyto(
            labels[step_slice],
            next_labels,
            where=keep_language[next_labels, positions[step_slice]],
        )
    ordered_labels = np.empty_like(labels)
    ordered_labels[order] = labels
    return ordered_labels


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's script counts followed by its feature counts. Each word is counted once per text."""
    totals = defaultdict(lambda: np.zeros(SCRIPT_COUNT + (1 << _FEATURE_BITS)))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            total = totals[lang.as_py()]
            for rows in text_slices(texts, SLICE_BYTES):
                words = Words.of(texts[rows])
                doc_freqs = np.bincount(words.presence()[1])
                total[:SCRIPT_COUNT] += np.bincount(
                    words.scripts(), doc_freqs, SCRIPT_COUNT
                )
                for hashes, offsets in features(words, _NGRAM_SIZES):
                    total += np.bincount(
                        SCRIPT_COUNT + _feature_indices(hashes),
                        doc_freqs.repeat(np.diff(offsets)),
                        len(total),
                    )
    for lang, total in totals.items():
        yield pa.record_batch(
            {"lang": [lang], "counts": [total.astype(np.float32).tobytes()]}
        )


def _identify(texts: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    if not model.languages:
        texts = pa.repeat("", len(texts))
        model = LanguageModel(
            [UNDETERMINED],
            np.zeros((1, 1), np.float32),
            np.zeros((1, SCRIPT_COUNT), bool),
        )
    slice_bytes = 4 * _SCORES_PER_BATCH // len(model.languages)
    predictions = [
        _predict_slice(texts[rows], model, penalty)
        for rows in text_slices(texts, slice_bytes)
    ]
    return [pa.concat_arrays(column) for column in zip(*predictions)]


def _score_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Return the word score matrix, each word occurrence's column index and start position, and per-text offsets."""
    scores = []
    word_ids = []
    starts = []
    counts = []
    id_offset = 0
    for rows in text_slices(texts, SLICE_BYTES):
        words = Words.of(texts[rows])
        scores.append(model.word_scores(words))
        word_ids.append(words.ids + id_offset)
        starts.append(words.starts)
        counts.append(np.diff(words.offsets))
        id_offset += len(words.lengths)
    return (
        np.hstack(scores),
        np.hstack(word_ids),
        np.hstack(starts),
        lengths_to_offsets(np.hstack(counts)),
    )


def _predict_slice(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> list[pa.Array]:
    scores, word_ids, starts, offsets = _score_words(texts, model)
    labels = viterbi(scores, word_ids, offsets, penalty)
    span_offsets = np.union1d(offsets, run_offsets(labels))
    text_span_offsets = np.searchsorted(span_offsets, offsets)
    span_text_idx = parent_indices(np.diff(text_span_offsets))
    span_label = labels[span_offsets[:-1]]

    known_script_counts = reduce_rows(
        np.add, (scores.max(axis=0) == 0).astype(np.int32)[word_ids], span_offsets
    )
    span_scores = np.array(
        [reduce_rows(np.add, row[word_ids], span_offsets) for row in scores], np.float64
    )
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[span_label, np.arange(len(span_label))] / likelihoods.sum(
        axis=0
    )
    votes, weighted_votes = np.zeros((2, len(texts), len(scores)))
    np.add.at(votes, (span_text_idx, span_label), known_script_counts)
    np.add.at(
        weighted_votes, (span_text_idx, span_label), known_script_counts * confidence
    )
    predicted_label = votes.argmax(axis=1)
    word_counts = np.diff(offsets)
    uniform_votes = (word_counts - votes.sum(axis=1)) / len(scores)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    has_words = word_counts > 0
    span_start = starts[span_offsets[:-1]]
    span_stop = np.roll(span_start, -1)
    span_start[text_span_offsets[:-1][has_words]] = 0
    span_stop[text_span_offsets[1:][has_words] - 1] = pc.utf8_length(texts).to_numpy()[
        has_words
    ]
    spans = pa.StructArray.from_arrays(
        [span_start, span_stop, lang_codes.take(span_label)], ["start", "stop", "lang"]
    )
    return [
        lang_codes.take(np.where(has_words, predicted_label, len(model.languages))),
        pa.array(
            (weighted_votes[np.arange(len(texts)), predicted_label] + uniform_votes)
            / np.maximum(word_counts, 1)
        ),
        pa.array(weighted_votes.sum(axis=1) / np.maximum(word_counts, 1)),
        to_list_array(text_span_offsets, spans),
    ]
