"""Topic modelling for short texts: a mixture of unigrams fitted by expectation-maximisation (EM).

Posts are too short for the per-document topic mixture that LDA assumes. Each post has a single topic (Nigam et al.,
2000), and most of its words come from a shared background distribution (Zhai and Lafferty, 2001).
Each iteration is one Spark job: tasks assign their documents to topics, and Spark aggregates the word counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.session import ship_package

# Mixture weight: the assumed fraction of a document's words drawn from its topic rather than the background.
_TOPIC_SHARE = 0.25
_SMOOTHING = 0.01
# Splitting counts between a topic and the background needs no data scan, so it is refined several times per pass.
_STEPS_PER_PASS = 5


@dataclass(frozen=True)
class TopicModel:
    """Word distributions over `vocabulary` for the `background` and the `topics` (one column per topic)."""

    vocabulary: list[int]
    background: np.ndarray
    topics: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        frequencies: dict[int, int],
        num_topics: int,
        iterations: int,
        seed: int,
    ) -> "TopicModel":
        """Fit on the `words` column, which holds IDs from a fixed range. IDs not in `frequencies` are ignored."""
        ship_package(docs.sparkSession)
        background = _normalise_columns(
            np.array(list(frequencies.values()), float)[:, None]
        )
        noise = np.random.default_rng(seed).exponential(
            size=(len(frequencies), num_topics)
        )
        model = cls(
            list(frequencies), background, _normalise_columns(background * noise)
        )
        for _ in range(iterations if frequencies else 0):
            model = model._improved(docs.select("words"))
        return model

    def topic_of(self, words_column: str) -> Column:
        """Return the most likely topic for each word list, or null if none of its words are in the vocabulary."""

        @F.arrow_udf("int")
        def predict_topic(docs: pa.Array) -> pa.Array:
            doc_indices, _, posteriors = self._assign(docs)
            return pa.array(
                posteriors.argmax(axis=1),
                pa.int32(),
                mask=np.bincount(doc_indices, minlength=len(docs)) == 0,
            )

        return predict_topic(words_column)

    def typical_words(self, num_words: int) -> list[list[int]]:
        """Return each topic's top words, ranked by contribution to its KL divergence from the background."""
        salience = self.topics * np.log(self.topics / self.background)
        return [
            [self.vocabulary[i] for i in np.argsort(-column)[:num_words]]
            for column in salience.T
        ]

    def without_repeats(self, docs: DataFrame, num_words: int) -> "TopicModel":
        """Deduplicate topics by recursively merging those that share at least half of their top `num_words` words."""
        top_words = list(map(set, self.typical_words(num_words)))
        groups = []
        for topic, words in enumerate(top_words):
            matching_group = next(
                (
                    group
                    for group in groups
                    if 2 * len(words & top_words[group[0]]) >= len(words)
                ),
                None,
            )
            if matching_group is None:
                groups.append([topic])
            else:
                matching_group.append(topic)
        if len(groups) == len(top_words) or not self.vocabulary:
            return self
        merged = replace(
            self,
            topics=np.column_stack(
                [self.topics[:, group].mean(axis=1) for group in groups]
            ),
        )
        return merged._improved(docs.select("words")).without_repeats(docs, num_words)

    @property
    def _blend(self) -> np.ndarray:
        return _TOPIC_SHARE * self.topics + (1 - _TOPIC_SHARE) * self.background

    def _improved(self, docs: DataFrame) -> "TopicModel":
        partial_counts = docs.mapInArrow(self._count_words, "cell int, expected double")
        flat_indices, expected_counts = (
            partial_counts.groupBy("cell").sum("expected").toArrow().columns
        )
        counts = np.bincount(
            flat_indices.to_numpy(), expected_counts.to_numpy(), self.topics.size
        ).reshape(self.topics.shape)
        model = self
        for _ in range(_STEPS_PER_PASS):
            model = replace(
                model,
                topics=_normalise_columns(
                    counts * _TOPIC_SHARE * model.topics / model._blend + _SMOOTHING
                ),
            )
        return model

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the expected word counts per topic for one partition."""
        counts = np.zeros_like(self.topics)
        for batch in batches:
            doc_indices, word_indices, posteriors = self._assign(batch["words"])
            counts += _sum_by(word_indices, posteriors[doc_indices], len(counts))
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": flat_indices.astype(np.int32),
                "expected": counts.ravel()[flat_indices],
            }
        )

    def _assign(self, docs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document and vocabulary indices of each known word, and each document's topic posteriors."""
        matches = pc.index_in(docs.flatten(), pa.array(self.vocabulary, pa.int32()))
        doc_indices = pc.list_parent_indices(docs).filter(matches.is_valid()).to_numpy()
        word_indices = matches.drop_null().to_numpy()
        log_likelihoods = _sum_by(
            doc_indices, np.log(self._blend)[word_indices], len(docs)
        )
        likelihood_ratios = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return (
            doc_indices,
            word_indices,
            likelihood_ratios / likelihood_ratios.sum(axis=1, keepdims=True),
        )


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
