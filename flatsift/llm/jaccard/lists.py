"""Compute posting list lengths: the number of sets in the corpus that have each signature.

There is about one signature per word of the corpus, too many to shuffle as rows, so sets are processed in chunks of
bounded size. Each chunk pre-aggregates its signatures and sends one block of arrays to each signature bucket. Buckets
merge the counts and return only those of signatures shared by several sets. Even a hot signature thus costs one entry
per chunk. Only a 32-bit key is shuffled with the bucket id: a rare hash collision can only overestimate a list's
length, which may add a comparison but never loses a link.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from flatsift.llm.arrays import list_array, lengths_to_offsets
from flatsift.session import get_shuffle_partitions

# Target maximum and minimum number of signatures per chunk or bucket.
CHUNK_SIGNATURES = 750_000
_MIN_SIGNATURES = 50_000
_AGGREGATIONS = [("wholes", "sum"), ("deletions", "sum"), ("first", "min")]
_BLOCK_SCHEMA = "chunk int, bucket int, key array<int>, wholes array<long>, deletions array<long>, first array<long>"


class PostingListStats:
    """Corpus-wide posting list statistics for the signatures in one chunk."""

    def __init__(self, stats_blocks: pa.Table, n_buckets: int):
        entries = _unpack(stats_blocks, "bucket")
        self._n_buckets = n_buckets
        buckets = entries["bucket"].to_numpy().astype(np.int64)
        keys = entries["key"].to_numpy().view(np.uint32)
        self._shared = pd.Index(buckets << 32 | keys)
        defaults = {"wholes": 0, "deletions": 0, "first": np.iinfo(np.int64).max}
        self._tallies = [
            np.append(entries[name].to_numpy(), value)
            for name, value in defaults.items()
        ]

    def look_up(self, signatures: np.ndarray) -> list[np.ndarray]:
        """Return the whole-segment count, deletion count and minimum set id for each signature.

        Both counts are 0 unless the signature is a whole segment of one set and also occurs in another.
        """
        indices = self._shared.get_indexer(_bucketed_keys(signatures, self._n_buckets))
        return [values[indices] for values in self._tallies]


def assign_chunks(sets_df: DataFrame, n_signatures: int) -> tuple[DataFrame, int]:
    """Hash-partition `sets_df` by `digest` into chunks that fit in task memory; return it with the chunk count."""
    n_tasks = min(
        get_shuffle_partitions(sets_df.sparkSession),
        n_signatures // _MIN_SIGNATURES + 1,
    )
    n_chunks = n_tasks * max(1, math.ceil(n_signatures / CHUNK_SIGNATURES / n_tasks))
    return (
        _repartition_evenly(
            sets_df.withColumn("chunk", pmod(F.hash("digest"), n_chunks)),
            "chunk",
            n_chunks,
        ),
        n_chunks,
    )


def map_with_posting_lists(
    chunked_df: DataFrame,
    n_buckets: int,
    emit_postings: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
    map_chunk: Callable[[pa.Table, PostingListStats], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Aggregate the postings of all chunks, then apply `map_chunk` to each chunk with the resulting statistics.

    `emit_postings` returns a chunk's signatures, a mask of the whole-segment ones, and each signature's set id.
    """

    def pre_aggregate(chunk: pa.Table) -> pa.Table:
        signatures, is_whole, ids = emit_postings(chunk)
        entries = {
            "wholes": is_whole.view(np.int8),
            "deletions": (~is_whole).view(np.int8),
            "first": ids,
        }
        aggregated = _aggregate_by(
            pa.table({"address": _bucketed_keys(signatures, n_buckets), **entries}),
            "address",
        )
        bucketed_keys = aggregated["address"].to_numpy()
        keyed = aggregated.set_column(
            0, "key", pa.array(bucketed_keys.astype(np.int32))
        )
        bucket_ids, blocks = _pack(keyed, bucketed_keys >> 32)
        return pa.table(
            {
                "chunk": pa.repeat(chunk["chunk"][0], len(bucket_ids)),
                "bucket": bucket_ids,
                **blocks,
            }
        )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        entries = _unpack(bucket, "chunk")
        segment_count = pc.field("wholes")
        deletion_count = pc.field("deletions")
        shared = _aggregate_by(entries, "key").filter(
            (segment_count > 0) & (segment_count + deletion_count > 1)
        )
        indices = pc.index_in(entries["key"], shared["key"].combine_chunks())
        chunk_ids, blocks = _pack(
            shared.take(indices.drop_null()),
            entries["chunk"].filter(indices.is_valid()).to_numpy(),
        )
        return pa.table(
            {
                "chunk": chunk_ids,
                "bucket": pa.repeat(bucket["bucket"][0], len(chunk_ids)),
                **blocks,
            }
        )

    def map_with_stats(chunk: pa.Table, stats_blocks: pa.Table) -> pa.Table:
        return map_chunk(chunk, PostingListStats(stats_blocks, n_buckets))

    partial_stats_df = _repartition_evenly(
        chunked_df.groupBy("chunk").applyInArrow(pre_aggregate, _BLOCK_SCHEMA),
        "bucket",
        n_buckets,
    )
    stats_df = _repartition_evenly(
        partial_stats_df.groupBy("bucket").applyInArrow(merge_bucket, _BLOCK_SCHEMA),
        "chunk",
        n_buckets,
    )
    return (
        chunked_df.groupBy("chunk")
        .cogroup(stats_df.groupBy("chunk"))
        .applyInArrow(map_with_stats, output_schema)
    )


def _repartition_evenly(df: DataFrame, group_col: str, count: int) -> DataFrame:
    """Spread the `count` group ids in `group_col` evenly across partitions. Hash partitioning would be uneven."""
    return df.repartitionById(
        min(count, get_shuffle_partitions(df.sparkSession)), group_col
    )


def _bucketed_keys(signatures: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each signature to an int64 with the bucket id in the high 32 bits and the in-bucket key in the low 32."""
    return (signatures % np.uint64(n_buckets << 32)).view(np.int64)


def _aggregate_by(entries: pa.Table, key: str) -> pa.Table:
    aggregated = entries.group_by(key, use_threads=False).aggregate(_AGGREGATIONS)
    return pa.table(
        {
            key: aggregated[key],
            **{name: aggregated[f"{name}_{agg}"] for name, agg in _AGGREGATIONS},
        }
    )


def _pack(
    entries: pa.Table, target_ids: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct `target_ids` and each target's entries, packed as one list per column."""
    sizes = np.bincount(target_ids)
    sorted_entries = entries.take(pc.array_sort_indices(pa.array(target_ids)))
    offsets = lengths_to_offsets(sizes[sizes > 0])
    blocks = {
        name: list_array(sorted_entries[name].combine_chunks(), offsets)
        for name in entries.column_names
    }
    return np.flatnonzero(sizes).astype(np.int32), blocks


def _unpack(blocks: pa.Table, source_col: str) -> pa.Table:
    """Flatten `blocks` to one row per entry, each with its block's `source_col` value."""
    entries = {
        name: pc.list_flatten(blocks[name])
        for name in ("key", "wholes", "deletions", "first")
    }
    source_ids = np.repeat(
        blocks[source_col].to_numpy(), pc.list_value_length(blocks["key"]).to_numpy()
    )
    return pa.table({source_col: source_ids, **entries})
