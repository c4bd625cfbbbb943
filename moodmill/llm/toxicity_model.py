"""Toxicity model: a recurrent network over sliding windows of word and subword embeddings.

A text's score is its maximum window score. Labels are per text, so training alternates between selecting each
text's highest-scoring window and fitting the network and embeddings to those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from moodmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
    text_slices,
)
from moodmill.llm.gru import PADDING, Adam, AttentiveGru, sigmoid
from moodmill.llm.words import Words, features

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_NGRAM_SIZES = (4,)
_STEM_LETTERS = (3, 7)
_EMBEDDING_WIDTH = 4
_UNITS = 8
_INFERENCE_BATCH_WINDOWS = 512

_TRAINING_SLICE_BYTES = 1 << 20
_MIN_TOXIC_OCCURRENCES = 2
_EVIDENCE_PENALTY = 0.35
_EVIDENCE_STEPS = 80
_PHASES = 3
_STEPS_PER_PHASE = 120
_BATCH_WINDOWS = 96
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Inputs:
    """Texts encoded as model inputs.

    `windows` has one column of word ids per window, grouped by text via `window_offsets`. `rows` holds embedding
    indices, grouped by word via `row_offsets`. Each embedding has a whole-word half and a subword half.
    """

    windows: np.ndarray
    window_offsets: np.ndarray
    rows: np.ndarray
    row_offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pd.Index) -> "Inputs":
        rows, row_word_ids = [], []
        for hashes, offsets in _features(words):
            vocab_indices = vocabulary.get_indexer(hashes)
            rows.append(vocab_indices[vocab_indices >= 0].astype(np.int32))
            row_word_ids.append(parent_indices(np.diff(offsets))[vocab_indices >= 0])
        row_word_ids = np.concatenate(row_word_ids)
        row_offsets = lengths_to_offsets(
            np.bincount(row_word_ids, minlength=len(words.lengths))
        )
        starts, stops, window_offsets = sliding_windows(words.offsets)
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        windows = np.where(
            positions < stops, words.ids[np.minimum(positions, stops - 1)], PADDING
        )
        return cls(
            windows,
            window_offsets,
            np.concatenate(rows)[np.argsort(row_word_ids, kind="stable")],
            row_offsets,
        )

    @classmethod
    def stacked(cls, chunks: list["Inputs"]) -> "Inputs":
        word_id_offsets = lengths_to_offsets(
            [len(chunk.row_offsets) - 1 for chunk in chunks]
        )
        return cls(
            np.hstack(
                [
                    np.where(chunk.windows == PADDING, PADDING, chunk.windows + n)
                    for chunk, n in zip(chunks, word_id_offsets)
                ]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(chunk.window_offsets) for chunk in chunks])
            ),
            np.concatenate([chunk.rows for chunk in chunks]),
            lengths_to_offsets(
                np.concatenate([np.diff(chunk.row_offsets) for chunk in chunks])
            ),
        )

    def only(self, window_indices: np.ndarray) -> "Inputs":
        """Return the selected windows as separate texts, keeping only the words they reference."""
        windows = self.windows[:, window_indices]
        word_ids, windows[windows != PADDING] = np.unique(
            windows[windows != PADDING], return_inverse=True
        )
        counts = self.row_offsets[word_ids + 1] - self.row_offsets[word_ids]
        rows = self.rows[concat_ranges(self.row_offsets[word_ids], counts)]
        return Inputs(
            windows,
            np.arange(len(window_indices) + 1),
            rows,
            lengths_to_offsets(counts),
        )

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's first highest-scoring window, skipping texts without windows."""
        counts = np.diff(self.window_offsets)
        return np.lexsort([-scores, parent_indices(counts)])[
            self.window_offsets[:-1][counts > 0]
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `vocabulary` holds word, n-gram and stem hashes; unknown features embed as zero."""

    vocabulary: pd.Index
    embeddings: np.ndarray
    network: AttentiveGru

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score and its top window's start and stop in code points (all 0 if it has no words)."""
        words = Words.of(texts)
        inputs = Inputs.of(words, self.vocabulary)
        logits = self.logits(inputs)
        top_windows, (starts, stops, _) = inputs.worst_windows(logits), sliding_windows(
            words.offsets
        )
        last_words = stops[top_windows] - 1
        has_words = np.diff(words.offsets) > 0
        scores = np.zeros(len(texts))
        spans = np.zeros((2, len(texts)), np.int32)
        scores[has_words] = sigmoid(logits[top_windows].astype(np.float64))
        spans[:, has_words] = (
            words.starts[starts[top_windows]],
            words.starts[last_words] + words.lengths[words.ids[last_words]],
        )
        return scores, *spans

    def vectors(self, inputs: Inputs) -> np.ndarray:
        """Return each word's embedding concatenated with the sum of its n-gram and stem embeddings."""
        return reduce_rows(
            np.add, self.embeddings.take(inputs.rows, axis=1), inputs.row_offsets
        ).T

    def logits(self, inputs: Inputs) -> np.ndarray:
        """Compute the logit for each window."""
        projected = self.network.project(self.vectors(inputs))
        batches = np.hsplit(
            inputs.windows,
            range(
                _INFERENCE_BATCH_WINDOWS,
                inputs.windows.shape[1],
                _INFERENCE_BATCH_WINDOWS,
            ),
        )
        return np.concatenate(
            [self.network.logits(projected, batch) for batch in batches]
        )


def sliding_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, stops and per-text offsets of overlapping windows covering every word of each text."""
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - WINDOW_WORDS, 0)
    counts = np.where(lengths > 0, -(-last_start // WINDOW_STRIDE) + 1, 0)
    text_ids = parent_indices(counts)
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(0, counts) * WINDOW_STRIDE, last_start[text_ids]
    )
    return (
        starts,
        np.minimum(starts + WINDOW_WORDS, offsets[text_ids + 1]),
        lengths_to_offsets(counts),
    )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, clean_weight: float = 1.0, seed: int = 0
) -> ToxicityModel:
    """Train on labelled `texts`. `clean_weight` is the sampling weight of a clean text relative to a toxic one."""
    rng = np.random.default_rng(seed)
    vocabulary, is_word = _build_vocabulary(texts.filter(is_toxic))
    chunks, text_word_pairs, labels = [], [], []
    for rows, words in _iter_word_slices(texts):
        chunks.append(Inputs.of(words, vocabulary))
        text_word_pairs.append([column.astype(np.int32) for column in words.presence()])
        labels.append(is_toxic[rows])

    embedding_mask = np.repeat([is_word, ~is_word], _EMBEDDING_WIDTH, axis=0)
    embeddings = np.zeros(embedding_mask.shape, np.float32)
    embeddings[::_EMBEDDING_WIDTH] = _fit_noisy_or(
        chunks, text_word_pairs, labels, len(vocabulary), clean_weight
    )
    embeddings *= embedding_mask
    model = ToxicityModel(
        vocabulary, embeddings, AttentiveGru.random(len(embeddings), _UNITS, rng)
    )
    targets = np.concatenate(
        [
            label[np.diff(chunk.window_offsets) > 0]
            for chunk, label in zip(chunks, labels)
        ]
    )
    if not targets.any():
        model.network.bias -= np.inf
        return model

    optimiser = Adam(model.network.parameters())
    for phase in range(_PHASES):
        examples = Inputs.stacked(
            [
                chunk.only(
                    chunk.worst_windows(_window_ranking_scores(model, chunk, phase))
                )
                for chunk in chunks
            ]
        )
        for _ in range(_STEPS_PER_PHASE):
            batch_indices = rng.integers(len(targets), size=_BATCH_WINDOWS)
            batch = examples.only(batch_indices)
            network_grads, vector_grads = model.network.gradients(
                model.vectors(batch), batch.windows, targets[batch_indices]
            )
            optimiser.step(network_grads, _NETWORK_LEARNING_RATE / 2**phase)
            embedding_grads = (
                vector_grads.T.repeat(np.diff(batch.row_offsets), axis=1)
                * embedding_mask[:, batch.rows]
            )
            for dimension, gradient in zip(embeddings, embedding_grads):
                np.subtract.at(
                    dimension, batch.rows, _EMBEDDING_LEARNING_RATE * gradient
                )
    model.network.bias -= np.log(clean_weight)
    return model


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield from features(words, _NGRAM_SIZES)
    yield words.stems(*_STEM_LETTERS)


def _iter_word_slices(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    for rows in list(text_slices(texts, _TRAINING_SLICE_BYTES)) or [slice(0, 0)]:
        yield rows, Words.of(texts[rows])


def _window_ranking_scores(
    model: ToxicityModel, inputs: Inputs, phase: int
) -> np.ndarray:
    """Score windows by network logit, or by summed embeddings in phase 0 while the network is still untrained."""
    if phase:
        return model.logits(inputs)
    return np.append(model.vectors(inputs).sum(axis=1), 0)[inputs.windows].sum(axis=0)


def _build_vocabulary(toxic_texts: pa.Array) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes of features that recur in toxic texts, and a mask of the whole-word features."""
    feature_stats = []
    for _, words in _iter_word_slices(toxic_texts):
        frequencies = np.bincount(words.presence()[1])
        for feature_type, (hashes, offsets) in enumerate(_features(words)):
            codes, unique_hashes = pd.factorize(hashes)
            counts = np.bincount(codes, frequencies.repeat(np.diff(offsets)))
            feature_stats.append(
                (unique_hashes, counts, np.full(len(unique_hashes), feature_type == 0))
            )
    hashes, frequencies, is_word = map(np.concatenate, zip(*feature_stats))
    unique_hashes, first_indices, codes = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    is_frequent = np.bincount(codes, frequencies) >= _MIN_TOXIC_OCCURRENCES
    return pd.Index(unique_hashes[is_frequent]), is_word[first_indices[is_frequent]]


def _fit_noisy_or(
    chunks: list[Inputs],
    text_word_pairs: list[list[np.ndarray]],
    labels: list[np.ndarray],
    vocab_size: int,
    clean_weight: float,
) -> np.ndarray:
    """Fit per-feature rates to initialise the embeddings. Without them, the network would overfit the toxic texts.

    The rates come from a noisy-OR model in which a text is clean with probability exp(-sum of its rates).
    An L1 penalty keeps the few predictive features and drives the remaining rates to zero.
    """

    def sum_by_feature(
        chunk: Inputs, word_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        word_totals = np.bincount(word_ids, weights, len(chunk.row_offsets) - 1)
        return np.bincount(
            chunk.rows, word_totals.repeat(np.diff(chunk.row_offsets)), vocab_size
        )

    cost = np.full(
        vocab_size, _EVIDENCE_PENALTY * np.sqrt(1 + sum(map(np.sum, labels)))
    )
    toxic_chunks = []
    for chunk, (text_ids, word_ids), is_toxic in zip(chunks, text_word_pairs, labels):
        cost += clean_weight * sum_by_feature(chunk, word_ids, ~is_toxic[text_ids])
        if is_toxic.any():
            toxic_chunks.append(
                (
                    chunk,
                    text_ids[is_toxic[text_ids]],
                    word_ids[is_toxic[text_ids]],
                    is_toxic,
                )
            )
    weighted_clean_count = clean_weight * sum((~is_toxic).sum() for is_toxic in labels)

    rates, background_rate = 0.01 / cost, 0.01
    for _ in range(_EVIDENCE_STEPS):
        gain, background_gain = np.zeros(vocab_size), 0.0
        for chunk, text_ids, word_ids, is_toxic in toxic_chunks:
            word_rates = reduce_rows(np.add, rates[chunk.rows], chunk.row_offsets)
            clean_odds = 1 / np.expm1(
                np.minimum(
                    background_rate
                    + np.bincount(text_ids, word_rates[word_ids], len(is_toxic)),
                    50,
                )
            )
            gain += sum_by_feature(chunk, word_ids, clean_odds[text_ids])
            background_gain += clean_odds[is_toxic].sum()
        rates *= (gain / cost) ** 0.4
        background_rate = max(
            1e-4,
            background_rate * (background_gain / (weighted_clean_count + 1)) ** 0.4,
        )
    return rates
