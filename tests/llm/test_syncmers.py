import random

import pytest
from pyspark.sql import functions as F

from flatsift.llm.syncmers import (
    anchors,
    likeness,
    matching_positions,
    with_fingerprints,
)
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import collect_sorted_by_id, prose, random_words


def score_pairs(spark, score_fn, pairs):
    df = create_inline_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id long, a string, b string",
    )
    return [
        row[1]
        for row in collect_sorted_by_id(
            df.select("id", score_fn(anchors(df.a), anchors(df.b)))
        )
    ]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (9, 1)])
def test_anchors_are_closed_syncmers(spark, documents_of, k, s):
    words = random_words(random.Random(1), 400) + ["same"] * 12
    smers_df = create_inline_table(
        spark,
        [(i, words[i : i + s]) for i in range(len(words))],
        "at long, words array<string>",
    )
    hashes = [
        row[1] for row in collect_sorted_by_id(smers_df.select("at", F.hash("words")))
    ]
    windows = [hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]

    [row] = with_fingerprints(documents_of([" ".join(words)]), k=k, s=s).collect()
    assert [anchor.position for anchor in row.anchors] == [
        i for i, w in enumerate(windows) if min(w) in (w[0], w[-1])
    ]
    assert row.fingerprint == "".join(
        f"{value:08X}" for value in sorted({anchor.hash for anchor in row.anchors})
    )


def test_shared_seven_word_passage_matches_at_correct_offset_in_any_context(spark):
    rng = random.Random(2)
    passages = [prose(rng, 7) for _ in range(100)]
    pairs = [
        (f"{passage} x y", f"{prose(rng, 13, 'bl')} {passage} {prose(rng, 5, 'bl')}")
        for passage in passages
    ]
    for matches in score_pairs(spark, matching_positions, pairs):
        assert {match.right - match.left for match in matches} == {13}


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(3)
    first, second, third = (prose(rng, 3000) for _ in range(3))
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
    pairs = [
        (first, first.replace(" ", "\n ")),
        (f"{first} {second}", f"{first} {third}"),
        (second, third),
    ]
    pairs += [
        (cjk_text[:2000], cjk_text[1000:]),
        (None, " "),
        (None, "a"),
        ("a b", "a b"),
        ("a b", "a c"),
    ]
    assert score_pairs(spark, likeness, pairs) == pytest.approx(
        [1, 1 / 3, 0, 1 / 3, 1, 0, 1, 0], abs=0.03
    )


def test_blank_text_has_empty_fingerprint_and_short_text_has_one_anchor(documents_of):
    rows = collect_sorted_by_id(
        with_fingerprints(documents_of([None, "", " \n", "one", "one two three four"]))
    )
    assert [len(row.fingerprint) for row in rows] == [0, 0, 0, 8, 8]
