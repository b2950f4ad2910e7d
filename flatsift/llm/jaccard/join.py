"""Cluster and deduplicate near-duplicate documents with a Jaccard similarity self-join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, zeroifnull

from flatsift.distributed.components import connected_components
from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import scratch_table
from flatsift.llm.batches import (
    bounded_slices,
    apply_arrow_batches,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from flatsift.llm.jaccard.allocation import allocate, filter_candidate_sets
from flatsift.llm.jaccard.segments import ShingleSets, Similarity
from flatsift.llm.jaccard.verification import verify_candidates

_DEFAULT_SIMILARITY = Similarity()


def near_duplicate_components(
    documents: DataFrame,
    similarity: Similarity = _DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer `key`, `n_shingles`, `component_id` and `n_links`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set holds the distinct shingles of its full
    text; a text shorter than the shingle width forms a single shingle. Similar documents are linked with no false
    negatives. `component_id` is the minimum key in the connected component; `n_links` counts directly linked rows.

    A null or blank text has an empty set and no links. A row with a null key has no links and no component. Duplicate
    rows are all retained and count as copies; different texts must not share a key. Other columns are ignored.
    `documents` is scanned twice. Identical sets are deduplicated first, so exact duplicates add almost no cost.
    """
    texts_df = documents.select(
        col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )

    def compute_digests(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, similarity.width)
        return struct_array(
            n_shingles=np.diff(shingle_sets.offsets),
            digest=pa.array(shingle_sets.digests(), pa.binary()),
        )

    hashed_df = with_struct_fields(
        texts_df,
        apply_arrow_batches(
            compute_digests, "n_shingles long, digest binary", col("text")
        ),
    )
    doc_digests_df = scratch_table(hashed_df.drop("text"))
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)
    aggregations = F.min("id").alias("id"), count("*").alias("copies")
    sets_df = scratch_table(
        doc_digests_df.filter(is_eligible)
        .groupBy("digest", "n_shingles")
        .agg(*aggregations)
    )

    set_texts_df = _deduplicate_sets_per_task(texts_df.dropna(), similarity.width)
    candidates_df = scratch_table(
        filter_candidate_sets(set_texts_df, _total_shingles(sets_df), similarity).join(
            sets_df, "digest"
        )
    )
    allocated_df = scratch_table(
        allocate(candidates_df, _total_shingles(candidates_df), similarity)
    )
    verified_df = scratch_table(verify_candidates(allocated_df, similarity))

    link_counts_df = verified_df.groupBy("digest", "id").agg(
        F.sum("links").alias("links")
    )
    labelled_df = link_counts_df.join(
        _min_id_per_component(verified_df.select("id", "root")), "id", "left"
    ).drop("id")
    components_df = sets_df.join(labelled_df, "digest", "left").select(
        "digest",
        coalesce("lowest", "id").alias("lowest"),
        (col("copies") - 1 + zeroifnull("links")).alias("links"),
    )
    return lookup_join(
        doc_digests_df, components_df.filter(col("links") > 0), ["digest"], "left"
    ).select(
        col("id").alias(key),
        "n_shingles",
        coalesce(when(is_eligible, col("lowest")), "id").alias("component_id"),
        zeroifnull(when(is_eligible, col("links"))).alias("n_links"),
    )


def keep_one_per_component(
    documents: DataFrame,
    similarity: Similarity = _DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove near duplicates, keeping one row with the minimum key per component and preserving all columns.

    Documents with no links are retained, including those with a blank text or a null key.
    """
    components_df = near_duplicate_components(documents, similarity, key, text).toDF(
        "id", "size", "lowest", "links"
    )
    aggregations = F.min("lowest").alias("lowest"), count("*").alias("rows")
    row_counts_df = (
        components_df.filter(col("links") > 0).groupBy("id").agg(*aggregations)
    )
    is_canonical = col("id") == col("lowest")
    is_repeated = col("rows") > 1
    duplicate_lookup = SkewAwareLookup(
        row_counts_df.filter(~is_canonical | is_repeated).select(
            "id", is_canonical.alias("stays_once")
        )
    )

    keyed_df = documents.select(
        col(key).cast("long").alias("id"), struct("*").alias("document")
    )
    deduplicated_df = duplicate_lookup.join_to(keyed_df, ["id"], "left_anti")
    if not duplicate_lookup.table.filter("stays_once").isEmpty():
        repeated_df = (
            duplicate_lookup.join_to(keyed_df, ["id"])
            .filter("stays_once")
            .drop("stays_once")
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_df.dropDuplicates(["id"])
        )
    return deduplicated_df.select("document.*")


def _deduplicate_sets_per_task(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the `digest` and `text` of each non-empty set at most once per task, to avoid shuffling duplicates."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                shingle_sets = ShingleSets.of(batch["text"][row_slice], width)
                digests, non_empty_rows = (
                    shingle_sets.digests(),
                    np.flatnonzero(np.diff(shingle_sets.offsets)).tolist(),
                )
                unseen = {
                    digests[row]: row
                    for row in non_empty_rows
                    if digests[row] not in seen
                }
                seen.update(unseen)
                unseen_texts = batch["text"][row_slice].take(
                    pa.array(list(unseen.values()), pa.int64())
                )
                yield pa.record_batch(
                    {
                        "digest": pa.array(list(unseen), pa.binary()),
                        "text": unseen_texts,
                    }
                )

    return texts_df.select("text").mapInArrow(
        deduplicate_partition, "digest binary, text string"
    )


def _total_shingles(sets_df: DataFrame) -> int:
    return sets_df.agg(F.sum("n_shingles")).first()[0] or 0


def _min_id_per_component(edges_df: DataFrame) -> DataFrame:
    """Return each vertex `id` in `edges_df` with the minimum id of its connected component as `lowest`."""
    labels_df = scratch_table(connected_components(edges_df).toDF("id", "component"))
    min_ids_df = labels_df.groupBy("component").agg(F.min("id").alias("lowest"))
    return lookup_join(labels_df, min_ids_df, ["component"]).drop("component")
