"""Document toxicity scoring with a recurrent network (`toxicity_model`) trained on labelled examples."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.tasks import sanitise_text, with_arrow_columns
from moodmill.llm.toxicity_model import ToxicityModel, fit
from moodmill.storage import WorkFolder, store

THRESHOLD = 0.3

# Short texts localise toxic content better, so the sampling probability decreases above this size.
_TYPICAL_BYTES = 2_000


@dataclass(frozen=True)
class SampleBounds:
    """Per-class limits on distinct texts and bytes in the in-memory training sample. Texts are never truncated."""

    toxic_documents: int = 2_500
    toxic_bytes: int = 5 << 20
    clean_documents: int = 7_500
    clean_bytes: int = 12 << 20


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on the `text` of `documents` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Spark draws a hash-based stratified sample within `bounds` without shuffling any text, and training runs in
    NumPy. Null ids and other label values are skipped. Identical texts are deduplicated and treated as toxic if any
    copy is labelled toxic. With no toxic examples, the model scores everything 0.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", sanitise_text().alias("text")).withColumn(
        "digest", F.xxhash64("text", F.lit(seed))
    )
    valid_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(int(toxic) = 1) AS toxic"))
    )
    labelled = texts.select(
        "doc_id", "digest", F.octet_length("text").alias("size")
    ).join(valid_labels, "doc_id")
    deduplicated = labelled.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.bool_or("toxic").alias("toxic")
    )
    sampling_key = (
        F.shiftrightunsigned("digest", 11)
        / 2.0**53
        * F.greatest("size", F.lit(_TYPICAL_BYTES))
    )

    with WorkFolder(spark, "toxicity") as scratch:
        examples = store(deduplicated, "examples", scratch)
        class_counts = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()

        def sample_class(
            is_toxic: bool, max_documents: int, max_bytes: int
        ) -> DataFrame:
            eligible = examples.filter(
                (F.col("toxic") == is_toxic) & (F.col("size") <= max_bytes)
            )
            candidates = (
                eligible.orderBy(sampling_key, "digest").limit(max_documents).toArrow()
            )
            return spark.createDataFrame(
                candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
            )

        sampled_ids = sample_class(True, bounds.toxic_documents, bounds.toxic_bytes)
        sampled_ids = sampled_ids.union(
            sample_class(False, bounds.clean_documents, bounds.clean_bytes)
        )
    sampled_texts = (
        texts.join(F.broadcast(sampled_ids), ["doc_id", "digest"])
        .select("toxic", "digest", "text")
        .distinct()
    )
    sample = sampled_texts.toArrow().sort_by(
        [("toxic", "descending"), ("digest", "ascending")]
    )
    toxic_mask = sample["toxic"].to_numpy()
    class_weights = np.maximum(class_counts, 1) / np.maximum(
        [toxic_mask.sum(), (~toxic_mask).sum()], 1
    )
    return fit(
        sample["text"].combine_chunks(),
        toxic_mask,
        class_weights[1] / class_weights[0],
        seed,
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add toxicity columns to `df`, scoring each `text` in full regardless of length. Does not shuffle.

    `score` (0 to 1) is the maximum over the text's overlapping windows. The highest-scoring window spans code points
    `worst_start` to `worst_stop` (exclusive). `predicted` is 1 if `score >= threshold`, else 0. Null texts and texts
    without letters score 0. All rows are preserved, including duplicates, as are all input columns except those
    overwritten by the four new ones.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    output_schema = "score double, worst_start int, worst_stop int"
    scored = with_arrow_columns(
        df,
        sanitise_text(),
        lambda texts: list(broadcast_model.value.score(texts)),
        output_schema,
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
