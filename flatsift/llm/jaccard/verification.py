"""Verify candidates by exact Jaccard similarity, without materializing a row per document pair.

Sets with the same leader form a cell, and two cells are compared if one probes a posting list containing the other.
A comparison is one matrix product and emits one row per linked set. Cells and comparison batches are split to fit in
memory, so a huge cluster becomes many balanced tasks. Its closest duplicates form a core, with no internal comparisons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import scratch_table
from flatsift.llm.arrays import distinct_per_row, offsets_to_row_indices
from flatsift.llm.jaccard.cores import find_cores, build_core_links
from flatsift.llm.jaccard.segments import Similarity
from flatsift.llm.words import Words, shingle_ids

# Approximate maximum number of shingles and sets per cell, and per batch of guest cells compared against it.
CELL_SHINGLES = 256_000
MAX_SETS_PER_CELL = 1_000
_COLUMN_BATCH_SIZE = 4096


def verify_candidates(allocated_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return rows with a set's `digest` and `id`, a `root` id reachable from it, and a partial count of `links`.

    The (`id`, `root`) edges have the same connected components as the full similarity graph. A set's `links` sum to
    the number of documents in the other sets that are similar to it.
    """
    weighted_df = allocated_df.withColumn(
        "weight", greatest("n_shingles", lit(CELL_SHINGLES // MAX_SETS_PER_CELL))
    )
    large_clusters_df = _split_groups_by_weight(
        weighted_df, "leader", col("weight"), member="digest"
    ).filter(col("n_parts") > 1)
    cores_df = scratch_table(find_cores(large_clusters_df, similarity))
    flagged_df = SkewAwareLookup(cores_df.select("digest"), is_stored=True).flag(
        weighted_df, ["digest"], "is_core"
    )
    keyed_df = flagged_df.withColumn(
        "family", struct("leader", col("is_core").isNotNull().alias("is_core"))
    )
    split_df = _split_groups_by_weight(
        keyed_df, "family", col("weight"), member="digest"
    )
    # Put the weight first so that, in each pair, the smaller cell (guest) is shuffled to the larger one (host).
    cell_sets_df = split_df.withColumn(
        "cell", struct("part_weight", "family.*", "n_parts", "part")
    ).drop("part")

    pairs_df = scratch_table(_candidate_cell_pairs(cell_sets_df))
    batched_pairs_df = _split_groups_by_weight(
        pairs_df, "host", col("guest.part_weight"), member="guest"
    )
    batch_cells_df = (
        batched_pairs_df.select(
            "host", "part", "guest", explode(array("host", "guest")).alias("cell")
        )
        .groupBy("host", "part", "cell")
        .agg(bool_or(col("cell") == col("guest")).alias("is_guest"))
        .withColumn("is_host", col("cell") == col("host"))
    )

    def verify_batch(batch: pa.Table) -> pa.Table:
        return _verify(batch, similarity)

    # Shuffle each cell as a single row: its texts are very similar, so they compress well together.
    members_df = cell_sets_df.groupBy("cell").agg(
        collect_list(struct("digest", "id", "copies", "text")).alias("members")
    )
    batch_members_df = batch_cells_df.join(members_df, "cell").drop("cell")
    verified_df = batch_members_df.groupBy("host", "part").applyInArrow(
        verify_batch, "digest binary, id long, root long, links long"
    )
    return verified_df.unionByName(build_core_links(cores_df))


def _candidate_cell_pairs(cell_sets_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of cells to compare, as `host` and `guest`.

    A core is indexed as a single cell and never paired with itself, so pairs of its own parts are never generated.
    """
    cell = col("cell")
    indexed_cell = when(
        cell["is_core"], cell.withField("part", lit(0).cast("long"))
    ).otherwise(cell)

    def explode_postings(column: str) -> DataFrame:
        return cell_sets_df.select(
            explode(column).alias("list"), indexed_cell.alias(column)
        ).distinct()

    pair_columns = greatest("probes", "entries").alias("host"), least(
        "probes", "entries"
    ).alias("guest")
    pairs_df = (
        explode_postings("probes")
        .join(explode_postings("entries"), "list")
        .select(*pair_columns)
        .distinct()
    )
    pairs_df = pairs_df.filter(~col("host.is_core") | (col("host") != col("guest")))
    for side_name in ("host", "guest"):
        side = col(side_name)
        last_part = when(side["is_core"], side["n_parts"] - 1).otherwise(side["part"])
        pairs_df = pairs_df.withColumn(
            "part", explode(sequence(side["part"], last_part))
        )
        pairs_df = pairs_df.withColumn(
            side_name, side.withField("part", col("part"))
        ).drop("part")
    return pairs_df


def _split_groups_by_weight(
    df: DataFrame, group_col: str, weight: Column, member: str
) -> DataFrame:
    """Salt each group by its total weight, adding `part`, `n_parts` and `part_weight` (at most `CELL_SHINGLES`)."""
    totals_df = df.groupBy(group_col).agg(F.sum(weight).alias("total"))
    n_parts = ceil(col("total") / CELL_SHINGLES)
    part_columns = {
        "part": pmod(xxhash64(lit(group_col), member), n_parts),
        "part_weight": ceil(col("total") / n_parts),
    }
    return (
        lookup_join(df, totals_df, [group_col])
        .withColumns({"n_parts": n_parts, **part_columns})
        .drop("total")
    )


def _verify(batch: pa.Table, similarity: Similarity) -> pa.Table:
    cells = batch["members"].combine_chunks()
    digests, ids, copies, texts = cells.flatten().flatten()
    is_host, is_guest = (
        np.repeat(batch[name].to_numpy(), cells.value_lengths())
        for name in ("is_host", "is_guest")
    )
    shingles, offsets, _ = distinct_per_row(
        *shingle_ids(Words.of(texts), similarity.width)
    )
    host_idx = np.flatnonzero(is_host)
    guest_idx = np.flatnonzero(is_guest)
    sizes = np.diff(offsets)
    overlaps = _intersection_sizes(
        shingles, offsets_to_row_indices(offsets), is_host, is_guest
    )
    is_similar = 100 * overlaps >= similarity.percent * (
        sizes[host_idx, None] + sizes[guest_idx] - overlaps
    )
    # When a cell is compared with itself, drop self-pairs and mirrored duplicates.
    rows, columns = np.nonzero(
        is_similar & (~is_host[guest_idx] | (host_idx[:, None] < guest_idx))
    )
    src = np.append(host_idx[rows], guest_idx[columns])
    dst = np.append(guest_idx[columns], host_idx[rows])

    link_counts = np.bincount(src, copies.to_numpy()[dst], len(ids)).astype(np.int64)
    roots = ids.to_numpy().copy()
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, src, roots[dst])
    return pa.table(
        {"digest": digests, "id": ids, "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _intersection_sizes(
    shingles: np.ndarray, set_idx: np.ndarray, is_host: np.ndarray, is_guest: np.ndarray
) -> np.ndarray:
    """Return the host-by-guest matrix of shared shingle counts. Entries for self-pairs are not meaningful."""
    in_hosts, in_guests = (
        np.bincount(shingles, side_mask[set_idx]) > 0
        for side_mask in (is_host, is_guest)
    )
    is_shared = in_hosts & in_guests & (np.bincount(shingles) > 1)
    set_idx, columns = (
        set_idx[is_shared[shingles]],
        (is_shared.cumsum() - 1)[shingles[is_shared[shingles]]],
    )
    overlaps = np.zeros((is_host.sum(), is_guest.sum()), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(is_host), min(_COLUMN_BATCH_SIZE, is_shared.sum() - start)), np.float32
        )
        incidence[set_idx[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[is_host] @ incidence[is_guest].T).astype(np.int64)
    return overlaps
