import math
import random
from collections import Counter

import pytest

from flatsift.llm import queries
from flatsift.llm.piece_sampling import Pieces, decode, encode
from flatsift.llm.vocabulary import load_model
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, prose


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load()


def enumerate_segmentations(data, piece_to_id):
    if not data:
        return [()]
    prefix_matches = [
        (piece_to_id[data[:size]], data[size:])
        for size in range(1, len(data) + 1)
        if data[:size] in piece_to_id
    ]
    return [
        (piece_id, *rest)
        for piece_id, suffix in prefix_matches
        for rest in enumerate_segmentations(suffix, piece_to_id)
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.2, 30.0])
def test_segmentations_are_sampled_in_proportion_to_weight(documents_of, pieces, alpha):
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces.spellings)
        if not pieces.is_fallback[piece_id]
    }
    paths = enumerate_segmentations(" thére".encode(), piece_to_id)
    weights = [
        math.exp(alpha * sum(pieces.log_probabilities[piece_id] for piece_id in path))
        for path in paths
    ]
    sample_counts = Counter(
        tuple(row.piece_ids)
        for row in encode(documents_of(["thére"] * 20_000), pieces, alpha).collect()
    )
    assert len(paths) > 10
    assert set(sample_counts) <= set(paths)
    assert [sample_counts[path] / 20_000 for path in paths] == pytest.approx(
        [w / sum(weights) for w in weights], abs=0.012
    )


def test_round_trip_is_lossless_and_matches_sentencepiece_decoding(
    documents_of, pieces
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("  \n\tab▁é語😀\x00\ufeff\U0001fae8", k=rng.randrange(30)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 3000,
        "語" * 3000,
        "\U0001fae8" * 700,
    ]
    rows = collect_sorted_by_id(decode(encode(documents_of(texts), pieces), pieces))
    model = load_model()
    assert [row.decoded for row in rows] == texts
    assert [row.piece_ids for row in rows[:2]] == [None, []]
    assert [model.decode(row.piece_ids) for row in rows[2:]] == texts[2:]
    assert not any(map(model.is_byte, rows[-2].piece_ids))


def test_sampling_depends_only_on_key_and_seed(documents_of, pieces):
    documents = documents_of([prose(random.Random(2), 100)] * 20)
    baseline = collect_sorted_by_id(encode(documents, pieces))
    assert len({tuple(row.piece_ids) for row in baseline}) == 20
    assert (
        collect_sorted_by_id(
            encode(documents.filter("doc_id >= 5").repartition(7), pieces)
        )
        == baseline[5:]
    )
    assert collect_sorted_by_id(encode(documents, pieces, seed=1))[0] != baseline[0]


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(spark, pieces):
    word_id = pieces.spellings.index(b" the")
    invalid_byte_id = pieces.spellings.index(b"\xff")
    encoded_df = create_inline_table(
        spark,
        enumerate([[1, word_id, None, -5, 10**6, 2], [invalid_byte_id]]),
        "id long, piece_ids array<int>",
    )
    assert [
        row.decoded for row in collect_sorted_by_id(decode(encoded_df, pieces))
    ] == ["the", "\ufffd"]


def test_sampled_pieces_is_lossless_on_sample_data(spark, sample):
    rows = queries.sampled_pieces(spark, sample("sf0.001")).collect()
    assert rows and all(
        row.lossless and row.n_pieces == len(row.piece_ids) for row in rows
    )
