"""Queries that run each operator with typical parameters over its full input table in a corpus folder.

A corpus folder contains Parquet tables named `<table>.parquet`: `documents` (doc_id, text, lang, source, n_chars),
`pages` (page_id, url, html), `labels` (doc_id, quality) and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from flatsift import files
from flatsift.llm.decontamination import DEFAULT_WINDOW, find_contamination
from flatsift.llm.jaccard import Similarity, near_duplicate_components
from flatsift.llm.language_id import train_language_profiles, with_language
from flatsift.llm.page_differencing import extract_main_text
from flatsift.llm.piece_sampling import Pieces, encode_and_verify
from flatsift.llm.quality import MAX_EXAMPLES, train_quality_model, with_quality
from flatsift.llm.sharding import shard_of, with_shards
from flatsift.llm.syncmers import with_fingerprints
from flatsift.llm.token_counts import with_token_counts, load_word_pieces
from flatsift.llm.url_filter import Rule, apply_url_rules

__all__ = [
    "benchmark_overlap",
    "document_fingerprints",
    "document_languages",
    "document_quality",
    "document_shards",
    "near_duplicates",
    "page_texts",
    "sampled_pieces",
    "token_counts",
    "url_verdicts",
]

SITE_RULES = (
    Rule.for_site("allow", "com"),
    Rule.for_site("block", "example.com", "/en/"),
    Rule.for_site("allow", "www.example.com", "/en/"),
    Rule.for_site("block", "net", "/es/"),
    Rule.for_site("block", "net", "/fr/"),
)
# Storage overhead per document, on top of its text: eight bytes each for the id and the length.
_RECORD_OVERHEAD_BYTES = 16
# Default Parquet row group size. A row group is the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table without repartitioning."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table partitioned to spread expensive text processing across all cores.

    A single file no larger than a row group may not be splittable, so it is repartitioned by id (the first
    column). Any other table is split by file and row group, without a shuffle.
    """
    df = read_table(spark, folder, name)
    paths = df.inputFiles()
    if (
        len(paths) == 1
        and files.total_bytes(spark, f"{folder}/{name}.parquet") <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_texts(spark, folder, "pages"))


def near_duplicates(
    spark: SparkSession, folder: str, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return near_duplicate_components(
        read_texts(spark, folder), Similarity(width, percent)
    )


def token_counts(
    spark: SparkSession, folder: str, *, vocabulary: str = ""
) -> DataFrame:
    """Count the words and word pieces in each document, for planning a training budget."""
    counts_df = with_token_counts(
        read_texts(spark, folder), load_word_pieces(vocabulary)
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def document_shards(
    spark: SparkSession, folder: str, *, n_shards: int = 40
) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, plus its shard with `n_shards + 1` shards."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = octet_length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return with_shards(metadata_df, n_shards).withColumn(
        "grown_shard", shard_of("doc_id", n_shards + 1)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and the matching site rule for each page's URL."""
    verdicts_df = apply_url_rules(read_table(spark, folder, "pages"), SITE_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_quality(
    spark: SparkSession, folder: str, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents for evaluation."""
    documents = read_texts(spark, folder)
    is_held_out = _in_fold(1, of=3)
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    scored_df = with_quality(
        documents,
        train_quality_model(documents, train_labels, max_examples=max_examples),
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(
    spark: SparkSession, folder: str, *, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item ids."""
    overlap_df = find_contamination(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        window,
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's syncmer anchors and fingerprint."""
    return with_fingerprints(read_texts(spark, folder)).select(
        "doc_id", "anchors", "fingerprint"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to evaluate the profiles."""
    documents = read_texts(spark, folder)
    is_held_out = _in_fold(2, of=4)
    predictions_df = with_language(
        documents, train_language_profiles(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sampled_pieces(
    spark: SparkSession, folder: str, *, model: str = "", seed: int = 0
) -> DataFrame:
    """Return a sampled SentencePiece encoding of each document and whether it decodes to the original text."""
    encoded_df = encode_and_verify(read_texts(spark, folder), Pieces.load(model), seed)
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "lossless")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
