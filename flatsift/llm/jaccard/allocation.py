"""Cost-based probe allocation: select the posting lists that each set probes for candidate matches.

Probing a whole segment finds the sets that match it exactly; all others differ in that segment by at least one shingle.
Also probing its 1-deletion neighbourhood finds the sets that differ by one; all others differ by at least two. A set
that may differ from a match by H shingles therefore needs H + 1 probe steps across its segments, and uses the cheapest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatsift.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from flatsift.llm.jaccard.lists import (
    PostingListStats,
    map_with_posting_lists,
    assign_chunks,
)
from flatsift.llm.jaccard.segments import Segments, Similarity


def filter_candidate_sets(
    sets_df: DataFrame, n_shingles: int, similarity: Similarity
) -> DataFrame:
    """Deduplicate `sets_df` (`digest`, `text`) and keep the sets that may have a match.

    Most sets have H + 1 whole segments that no other set shares in each of their size bands, so they cannot match.
    Pruning them here keeps them out of the much larger deletion index.
    """

    def emit_postings(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signatures = Segments(chunk["text"].combine_chunks(), similarity).wholes
        return (
            signatures,
            np.ones(len(signatures), bool),
            np.zeros(len(signatures), np.int64),
        )

    def filter_chunk(chunk: pa.Table, stats: PostingListStats) -> pa.Table:
        segments = Segments(chunk["text"].combine_chunks(), similarity)
        n_unique = row_sums(stats.look_up(segments.wholes)[0] == 0, segments.offsets)
        return chunk.select(["digest", "text"]).take(
            np.unique(segments.set_of[n_unique <= segments.most_differences])
        )

    chunked_df, n_chunks = assign_chunks(
        sets_df, n_signatures=n_shingles * 50 // similarity.percent
    )
    deduplicated_df = chunked_df.dropDuplicates(["chunk", "digest"])
    return map_with_posting_lists(
        deduplicated_df,
        n_chunks,
        emit_postings,
        filter_chunk,
        "digest binary, text string",
    )


def allocate(sets_df: DataFrame, n_shingles: int, similarity: Similarity) -> DataFrame:
    """Index the segment and deletion signatures of `sets_df` (`digest`, `id`, `text`) and add these columns:

    - `entries`: the posting lists that the set shares with other sets.
    - `probes`: the posting lists to probe. Every match of equal or greater size has one of them in its `entries`.
    - `leader`: the minimum id in the probed lists, usually the same across a cluster of near duplicates.
    """
    columns = sets_df.columns

    def emit_postings(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segments = Segments(chunk["text"].combine_chunks(), similarity)
        ids = chunk["id"].to_numpy()[
            segments.set_of[offsets_to_row_indices(segments.offsets)]
        ]
        signatures = np.append(segments.wholes, segments.deletions())
        return (
            signatures,
            np.arange(len(signatures)) < len(ids),
            np.append(ids, ids[segments.segment_of]),
        )

    def allocate_chunk(chunk: pa.Table, stats: PostingListStats) -> pa.Table:
        plan = _plan_allocation(
            Segments(chunk["text"].combine_chunks(), similarity),
            stats,
            chunk["id"].to_numpy(),
        )
        return pa.table({name: chunk[name] for name in columns} | plan)

    chunked_df, n_chunks = assign_chunks(
        sets_df, n_signatures=n_shingles * 160 // similarity.percent
    )
    output_schema = f"{sets_df.schema.toDDL()}, entries array<long>, probes array<long>, leader long"
    return map_with_posting_lists(
        chunked_df, n_chunks, emit_postings, allocate_chunk, output_schema
    )


def _plan_allocation(
    segments: Segments, stats: PostingListStats, ids: np.ndarray
) -> dict[str, pa.Array]:
    segment_sigs = segments.wholes
    deletion_sigs = segments.deletions()
    segment_idx = segments.segment_of
    n_exact, n_supersets, min_ids = stats.look_up(segment_sigs)
    n_subsets, _, subset_min_ids = stats.look_up(deletion_sigs)
    exact_cost = np.maximum(n_exact - 1, 0)
    deletion_cost = n_supersets + np.bincount(
        segment_idx, n_subsets, len(segment_sigs)
    ).astype(np.int64)
    steps = _cheapest_steps(segments, exact_cost, deletion_cost)

    # Whole-segment posting lists are keyed by signature, and deletion posting lists by its bitwise complement.
    set_idx = segments.set_of[offsets_to_row_indices(segments.offsets)]
    probe_exact = (steps > 0) & (exact_cost > 0)
    probe_supersets = (steps == 2) & (n_supersets > 0)
    probe_subsets = (steps[segment_idx] == 2) & (n_subsets > 0)
    leaders = ids.copy()
    np.minimum.at(
        leaders,
        set_idx[probe_exact | probe_supersets],
        min_ids[probe_exact | probe_supersets],
    )
    np.minimum.at(
        leaders, set_idx[segment_idx[probe_subsets]], subset_min_ids[probe_subsets]
    )

    def collect_keys_by_set(
        *selections: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> pa.Array:
        keys = np.concatenate(
            [signatures[mask] for signatures, _, mask in selections]
        ).view(np.int64)
        rows = np.concatenate([indices[mask] for _, indices, mask in selections])
        return list_array(
            keys[np.argsort(rows, kind="stable")],
            lengths_to_offsets(np.bincount(rows, minlength=len(ids))),
        )

    # A set with H + 1 zero-cost steps in a band has no match there, so it needs no index entries for that band.
    zero_cost_steps = row_sums(
        (exact_cost == 0) * (1 + (deletion_cost == 0)), segments.offsets
    )
    may_match = np.repeat(
        zero_cost_steps <= segments.most_differences, np.diff(segments.offsets)
    )
    deletion_set_idx = set_idx[segment_idx]
    return {
        "entries": collect_keys_by_set(
            (segment_sigs, set_idx, may_match & (n_exact > 0)),
            (
                ~deletion_sigs,
                deletion_set_idx,
                may_match[segment_idx] & (n_subsets > 0),
            ),
        ),
        "probes": collect_keys_by_set(
            (segment_sigs, set_idx, probe_exact),
            (~segment_sigs, set_idx, probe_supersets),
            (deletion_sigs, deletion_set_idx, probe_subsets),
        ),
        "leader": pa.array(leaders),
    }


def _cheapest_steps(
    segments: Segments, exact_cost: np.ndarray, deletion_cost: np.ndarray
) -> np.ndarray:
    """Return the probe steps (0, 1 or 2) per segment, greedily taking the H + 1 cheapest in each set's own band."""
    own_band_idx = np.flatnonzero(segments.is_own_band)
    n_segments = np.diff(segments.offsets)[own_band_idx]
    eligible = concat_ranges(segments.offsets[own_band_idx], n_segments)
    # The deletion step requires the exact-match step, so it must never rank as cheaper.
    costs = np.column_stack(
        [exact_cost[eligible], np.maximum(exact_cost, deletion_cost)[eligible]]
    ).ravel()
    step_offsets = lengths_to_offsets(2 * n_segments)
    cost_order = np.lexsort((costs, offsets_to_row_indices(step_offsets)))
    selected_steps = cost_order[
        concat_ranges(step_offsets[:-1], segments.most_differences[own_band_idx] + 1)
    ]
    return np.bincount(eligible[selected_steps // 2], minlength=len(exact_cost))
