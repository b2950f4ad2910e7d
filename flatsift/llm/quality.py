"""An interpretable quality classifier: an additive model of text statistics, with lookup tables to inspect."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod

from flatsift.distributed.scratch import scratch_table
from flatsift.llm.additive_model import AdditiveModel, fit_additive_model
from flatsift.llm.arrays import list_array
from flatsift.llm.batches import (
    apply_arrow_batches,
    filter_by_annotation,
    hash_key_column,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from flatsift.llm.text_statistics import FEATURES, text_features

MAX_EXAMPLES = 50_000


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train a model to predict the 0/1 column `label` of `labels` from document text alone, joining on `key`.

    The model is fitted on at most `max_examples` labelled documents, sampled by key hash. This bounds the size of both
    the broadcast keys and the feature table; the texts stay on the executors. Null keys and labels are ignored.
    Multiple labels for a document are resolved by majority vote, with ties resolved to 1.
    """
    texts_df = documents.select(
        col(key).alias("key"), text_or_empty(text).alias("text")
    )
    votes_df = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("vote")
    ).dropna()
    majority_labels_df = votes_df.groupBy("key").agg(
        (avg("vote") >= 0.5).cast("int").alias("label")
    )
    labelled_df = scratch_table(majority_labels_df.join(texts_df, "key", "left_semi"))
    # Without the filter, every task would send `max_examples` rows to the single task that applies the global limit.
    bucket = pmod(hash_key_column("key"), lit(labelled_df.count() + 1))
    sample_df = (
        labelled_df.filter(bucket < 2 * max_examples + 100)
        .orderBy(bucket, "key")
        .limit(max_examples)
    )

    def extract_features(batch: pa.Array) -> pa.Array:
        return list_array(
            text_features(batch).ravel(), np.arange(len(batch) + 1) * len(FEATURES)
        )

    features = apply_arrow_batches(
        extract_features, "array<double>", col("text")
    ).alias("features")
    features_df = texts_df.join(broadcast(sample_df), "key").select(
        "key", "label", features
    )
    examples = (
        features_df.groupBy("key", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def with_quality(
    documents: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the full text has label 1, and `predicted`: 1 if `score` >= 0.5, else 0.

    Null text is scored as empty text, and identical texts get the same score. A model trained without labels always
    scores 0.5 and so rejects nothing. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(text_features(texts))
        return struct_array(
            score=probabilities, predicted=(probabilities >= 0.5).astype(np.int32)
        )

    return with_struct_fields(
        documents,
        apply_arrow_batches(
            score_batch, "score double, predicted int", text_or_empty(text)
        ),
    )


def filter_by_quality(
    documents: DataFrame,
    model: AdditiveModel,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the documents whose `with_quality` score is at least `min_score`, preserving the input schema."""
    return filter_by_annotation(
        documents, text, lambda df: with_quality(df, model), col("score") >= min_score
    )
