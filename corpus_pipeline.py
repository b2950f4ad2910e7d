"""Pipeline from raw documents to training tokens: language ID, quality filter, deduplication, decontamination, encoding.

Each stage takes a session, the previous stage's output, and the corpus folder containing the labels and the benchmark.
All stages but the last only filter rows and preserve the schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flatsift.distributed.scratch import scratch_table
from flatsift.llm.decontamination import drop_contaminated
from flatsift.llm.jaccard import keep_one_per_component
from flatsift.llm.language_id import filter_by_language, train_language_profiles
from flatsift.llm.piece_sampling import Pieces, encode_and_verify
from flatsift.llm.quality import filter_by_quality, train_quality_model
from flatsift.llm.queries import read_table, read_texts


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the `lang` column."""
    return filter_by_language(docs, train_language_profiles(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop documents scoring below 0.5. Without labels, keep all rows."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 5-word shingles and keep one row each, with the lowest `doc_id`."""
    return keep_one_per_component(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `piece_ids`, token count and round-trip check result. Null text yields null ids."""
    return encode_and_verify(docs, Pieces.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's `documents`, materializing each result in the shared checkpoint folder."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
