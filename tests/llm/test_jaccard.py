import random
import re
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest

from flatsift.llm import queries
from flatsift.llm.jaccard import (
    Similarity,
    keep_one_per_component,
    lists,
    near_duplicate_components,
    verification,
)
from flatsift.llm.jaccard.allocation import allocate, filter_candidate_sets
from flatsift.llm.jaccard.cores import is_near_centre
from flatsift.llm.jaccard.segments import Segments
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_named_sql,
    collect_sorted_by_id,
    prose,
    random_words,
)


def brute_force_clusters(texts, similarity):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    links, components = [0] * len(sets), list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], links[doc_id])
        for doc_id in range(len(sets))
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
        edited[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 2)
        )
    return edited


def generate_near_duplicates(seed):
    """Generate chains of edited copies of varying size, with pairs on both sides of the threshold and band edges."""
    rng, texts = random.Random(seed), []
    passage = random_words(rng, 60)
    for size in (3, 6, 8, 9, 12, 19, 20, 35, 36, 67, 70, 131, 133, 260):
        variants = [random_words(rng, size)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 40)
                )
            )
        texts += [" ".join(variant) for variant in variants] + [
            " ".join(passage + random_words(rng, size // 3))
        ]
    return rng.sample(texts, len(texts)) + EDGE_CASE_TEXTS * 2


def make_shingle_sets_df(spark, texts):
    rows = [
        (str(doc_id).encode(), doc_id, len(text.split()) - 4, 1, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_inline_table(
        spark, rows, "digest binary, id long, n_shingles long, copies long, text string"
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(width=2, percent=45)])
def test_components_and_link_counts_match_brute_force(documents_of, similarity):
    texts = generate_near_duplicates(seed=similarity.percent)
    assert collect_sorted_by_id(
        near_duplicate_components(documents_of(texts), similarity)
    ) == brute_force_clusters(texts, similarity)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splitting_skewed_groups_into_chunks_and_cells_preserves_links(
    documents_of, monkeypatch
):
    monkeypatch.setattr(lists, "CHUNK_SIGNATURES", 3_000)
    monkeypatch.setattr(verification, "CELL_SHINGLES", 2_000)
    rng = random.Random(3)
    original = random_words(rng, 80)
    texts = generate_near_duplicates(seed=4) + [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 3)))
        for _ in range(300)
    ]
    assert collect_sorted_by_id(
        near_duplicate_components(documents_of(texts))
    ) == brute_force_clusters(texts, Similarity())


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    eight_words = "a b c d e f g h"
    rows = [
        (7, eight_words),
        (3, f"{eight_words} i"),
        (9, "p q r s t u v"),
        (8, "p q r s t u v w"),
        (1, None),
        (2, None),
    ]
    rows += [(5, "twice"), (5, "twice"), (None, "twice")]
    documents = create_inline_table(
        spark, [(*row, "x") for row in rows], "doc_id int, text string, id string"
    )
    deduplicated_df = keep_one_per_component(documents)
    assert deduplicated_df.dtypes == [
        ("doc_id", "int"),
        ("text", "string"),
        ("id", "string"),
    ]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        2,
        3,
        5,
        8,
        9,
        None,
    ]


def test_every_band_has_more_segments_than_differences():
    texts = pa.array(" ".join(map(str, range(size))) for size in range(1, 300))
    segments = Segments(texts, Similarity(width=1))
    assert (np.diff(segments.offsets) > segments.most_differences).all()
    assert list(segments.most_differences[segments.is_own_band]) == [
        size // 4 for size in range(1, 300)
    ]


def test_passage_shared_by_all_documents_produces_no_candidates(spark):
    rng = random.Random(5)
    passage = prose(rng, 100)
    sets_df = make_shingle_sets_df(
        spark, [f"{passage} {prose(rng, 200)}" for _ in range(200)]
    )
    assert (
        filter_candidate_sets(
            sets_df.select("digest", "text"), 60_000, Similarity()
        ).count()
        == 0
    )


def test_deletion_neighbourhoods_reduce_probes_when_shared_passage_dominates(spark):
    rng = random.Random(6)
    passage = prose(rng, 760)
    sets_df = make_shingle_sets_df(
        spark, [f"{passage} {prose(rng, 260)}" for _ in range(30)]
    )
    assert (
        filter_candidate_sets(
            sets_df.select("digest", "text"), 30_000, Similarity()
        ).count()
        == 30
    )
    # With only whole-segment signatures, each set would probe about 70 of the shared passage's posting lists.
    assert all(
        len(row.probes) < 40
        for row in allocate(sets_df, 30_000, Similarity()).collect()
    )


def test_verification_emits_one_row_per_set_instead_of_per_pair(spark):
    original = prose(random.Random(7), 150)
    sets_df = make_shingle_sets_df(spark, [f"{original} {i}" for i in range(400)])
    verified = verification.verify_candidates(
        allocate(sets_df, 60_000, Similarity()), Similarity()
    ).collect()
    assert [(row.root, row.links) for row in verified] == [(0, 399)] * 400


@pytest.mark.parametrize("percent", [45, 80, 100])
def test_sets_near_centre_are_pairwise_similar(percent):
    rng = random.Random(percent)
    similarity = Similarity(width=1, percent=percent)
    centre = [f"w{i}" for i in range(50)]
    edit_counts = [
        (n_missing, n_extra) for n_missing in range(16) for n_extra in range(8)
    ] * 2
    texts = [
        " ".join(
            rng.sample(centre, 50 - n_missing)
            + [f"{doc_id}-{i}" for i in range(n_extra)]
        )
        for doc_id, (n_missing, n_extra) in enumerate(edit_counts)
    ]
    near_texts = list(
        compress(texts, is_near_centre(pa.array(texts), pa.array(centre), similarity))
    )
    assert 1 < len(near_texts) < len(texts)
    assert {links for *_, links in brute_force_clusters(near_texts, similarity)} == {
        len(near_texts) - 1
    }


def test_dense_cluster_skips_comparisons_between_parts(spark, monkeypatch):
    monkeypatch.setattr(verification, "CELL_SHINGLES", 3_000)
    original = prose(random.Random(8), 150)
    sets_df = make_shingle_sets_df(spark, [f"{original} {i}" for i in range(400)])
    verified = verification.verify_candidates(
        allocate(sets_df, 60_000, Similarity()), Similarity()
    ).collect()
    # Comparing the 20 parts pairwise would emit many rows per set.
    assert [(row.root, row.links) for row in verified] == [(0, 399)] * 400


def test_near_duplicates_matches_reference_sql(spark, sample):
    assert_matches_named_sql(
        queries.near_duplicates(spark, sample("sf0.01")),
        sample("sf0.01"),
        "near_duplicates",
    )
