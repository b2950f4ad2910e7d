import random

import numpy as np
import pytest

from flatsift.llm import queries
from flatsift.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from flatsift.llm.words import Words
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_named_sql,
    collect_sorted_by_id,
    write_corpus,
)

# These benchmark items are synthetic.
BENCHMARK_ITEMS = [
    (10, "a b c d e f g h i j k"),
    (9, "Été, 42!"),
    (9, "Été 42"),
    (None, "orphan"),
    (3, "..."),
    (4, None),
]
EXPECTED_MATCHES = {
    "x A-b c d e f g h i J y": (12, 10, [(1, 11)], ["10"], "x  y"),
    "a b c d e f g h i": (9, 0, [], [], "a b c d e f g h i"),
    "j k (Été 42) b c d e f g h i j k. été 42": (
        16,
        12,
        [(2, 14)],
        ["10", "9"],
        "j k (. été 42",
    ),
    "an orphan, no orphans, orphan": (5, 2, [(1, 2), (4, 5)], [], "an , no orphans, "),
    "orphan": (1, 1, [(0, 1)], [], ""),
    None: (0, 0, [], [], ""),
}


@pytest.fixture(scope="module")
def items(spark):
    return create_inline_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def documents(spark):
    """Return the documents in one ordered batch to catch n-gram windows that cross document boundaries."""
    return create_inline_table(
        spark, enumerate(EXPECTED_MATCHES), "doc_id long, text string"
    ).coalesce(1)


def test_hits_spans_and_clean_text_match_expected_values(documents, items):
    assert [
        row[2:]
        for row in collect_sorted_by_id(remove_contaminated_spans(documents, items))
    ] == list(EXPECTED_MATCHES.values())
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_contaminated(documents, items))
    ] == [1, 5]


def test_benchmark_over_broadcast_limit_gives_same_result(documents, items):
    result_df = find_contamination(documents, items, max_broadcast_bytes=15)
    assert [row[2:] for row in collect_sorted_by_id(result_df)] == [
        expected[:-1] for expected in EXPECTED_MATCHES.values()
    ]


def test_hash_collisions_cause_no_false_positives(documents, items, monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts) - 1, np.uint64)
    )
    result_df = find_contamination(documents, items)
    assert [row[2:] for row in collect_sorted_by_id(result_df)] == [
        expected[:-1] for expected in EXPECTED_MATCHES.values()
    ]


def test_benchmark_overlap_matches_reference_sql(spark, tmp_path, sample):
    rng = random.Random(1)

    def make_rows(count, max_words):
        random_texts = [
            " ".join(rng.choices("aB", k=rng.randint(7, max_words)))
            for _ in range(count)
        ]
        return list(enumerate(EDGE_CASE_TEXTS + random_texts))

    for folder in (
        write_corpus(
            tmp_path, documents=make_rows(200, 60), benchmark=make_rows(12, 14)[5:]
        ),
        sample("sf0.01"),
    ):
        assert_matches_named_sql(
            queries.benchmark_overlap(spark, folder), folder, "benchmark_overlap"
        )
