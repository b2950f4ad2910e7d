"""Find cliques (cores) in large clusters of near duplicates without pairwise comparisons.

Take any set C as the centre. If A is missing m of C's shingles and has e extra ones, and B likewise m' and e', their
intersection has at least |C| - m - m' shingles and their union at most |C| + e + e'. Sets that each use at most half of
the threshold's tolerance are therefore pairwise similar. They form the core, whose links are derived from counts alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatsift.distributed.lookup import lookup_join
from flatsift.llm.arrays import distinct_per_row, row_sums
from flatsift.llm.jaccard.segments import Similarity
from flatsift.llm.words import Words, shingle_ids


def find_cores(clusters_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `digest`, `id`, `copies` and `leader` of the sets in each leader's core.

    `clusters_df` must also have `text` and `part` columns, with parts of bounded size. The centre consists of the
    majority shingles of the first part. It only affects the core's size, as each set is checked against it exactly.
    """

    def compute_centre(first_part: pa.Table) -> pa.Table:
        centre = _majority_shingles(
            first_part["text"].combine_chunks(), similarity.width
        )
        return pa.table(
            {
                "leader": first_part["leader"][:1],
                "centre": pa.array([centre], pa.list_(pa.string())),
            }
        )

    def filter_core_members(part: pa.Table, centre_table: pa.Table) -> pa.Table:
        texts = part["text"].combine_chunks()
        centre = centre_table["centre"].combine_chunks().flatten()
        return part.select(["digest", "id", "copies", "leader"]).filter(
            is_near_centre(texts, centre, similarity)
        )

    grouped_first_parts = (
        clusters_df.filter(col("part") == 0).select("leader", "text").groupBy("leader")
    )
    centres_df = grouped_first_parts.applyInArrow(
        compute_centre, "leader long, centre array<string>"
    )
    part_centres_df = lookup_join(
        clusters_df.select("leader", "part").distinct().toDF("leader", "part"),
        centres_df,
        ["leader"],
    )
    grouped_parts = clusters_df.select(
        "digest", "id", "copies", "leader", "part", "text"
    ).groupBy("leader", "part")
    output_schema = "digest binary, id long, copies long, leader long"
    return grouped_parts.cogroup(
        part_centres_df.groupBy("leader", "part")
    ).applyInArrow(filter_core_members, output_schema)


def build_core_links(cores_df: DataFrame) -> DataFrame:
    """Return each set's `digest`, `id`, `root` (its core's minimum id) and count of `links` to the rest of its core."""
    totals_df = cores_df.groupBy("leader").agg(
        F.min("id").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return (
        lookup_join(cores_df, totals_df, ["leader"])
        .select("digest", "id", "root", link_count)
        .filter(col("links") > 0)
    )


def is_near_centre(
    texts: pa.Array, centre: pa.Array, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the `texts` close enough to `centre` (one string per shingle) to be pairwise similar."""
    words = Words.of(pa.concat_arrays([texts, centre.cast(texts.type)]))
    shingles, offsets, _ = distinct_per_row(*shingle_ids(words, similarity.width))
    offsets = offsets[: len(texts) + 1]
    n_shared = row_sums(np.isin(shingles, shingles[offsets[-1] :]), offsets)
    n_missing = len(centre) - n_shared
    n_extra = np.diff(offsets) - n_shared
    return 2 * (100 * n_missing + similarity.percent * n_extra) <= (
        100 - similarity.percent
    ) * len(centre)


def _majority_shingles(texts: pa.Array, width: int) -> list[str]:
    """Return the distinct shingles that occur in more than half of `texts`, as strings."""
    words = Words.of(texts)
    shingles, offsets = shingle_ids(words, width)
    is_majority = 2 * np.bincount(distinct_per_row(shingles, offsets)[0]) > len(texts)
    positions = np.unique(shingles, return_index=True)[1][is_majority]
    rows = offsets.searchsorted(positions, "right") - 1
    starts = words.offsets[rows] + positions - offsets[rows]
    lengths = np.minimum(np.diff(words.offsets)[rows], width)
    return [
        phrase.decode()
        for phrase in map(words.phrase, starts.tolist(), lengths.tolist())
    ]
