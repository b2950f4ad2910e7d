from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from flatsift.llm import queries
from flatsift.llm.token_counts import PieceCounter, with_token_counts, load_word_pieces
from tests.llm.corpora import collect_sorted_by_id

VOCABULARIES = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


def greedy_token_count(word, pieces):
    count = 0
    while word:
        prefix = "##" if count else ""
        length = max(
            (
                size
                for size in range(1, len(word) + 1)
                if prefix + word[:size] in pieces
            ),
            default=0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@given(VOCABULARIES, VOCABULARIES, st.lists(st.text("abc", max_size=9), min_size=10))
def test_piece_counter_matches_naive_greedy_search(
    initial_pieces, continuation_pieces, words
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    counter = PieceCounter(pieces)
    assert [counter.count(word) for word in words] == [
        greedy_token_count(word, pieces) for word in words
    ]


def test_token_counts_match_hand_computed_values(documents_of, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n", encoding="utf-8"
    )
    texts = ["abcdz", " abcdx,abcd\u2003a!", None, " \n", "a" + "b" * 1_000_000]
    counts_df = with_token_counts(
        documents_of(texts), load_word_pieces(str(tmp_path / "vocab.txt"))
    )
    assert [row[2:] for row in collect_sorted_by_id(counts_df)] == [
        (1, 4, 0),
        (5, 5, 2),
        (0, 0, 0),
        (0, 0, 0),
        (1, 1_000_001, 0),
    ]


def test_token_counts_query_matches_wordpiece_tokenizer(spark, sample):
    vocabulary = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *load_word_pieces()])
    }
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, sample("sf0.001"), "documents")
        )
    ]
    expected = [
        (len(encoded.ids), encoded.ids.count(0))
        for encoded in map(tokenizer.encode, texts)
    ]
    assert [
        (row.n_tokens, row.n_unknown)
        for row in collect_sorted_by_id(queries.token_counts(spark, sample("sf0.001")))
    ] == expected
