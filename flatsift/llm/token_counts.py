"""Linear-time WordPiece token counting (LinMaxMatch, Song et al., EMNLP 2021).

Naive greedy longest-match tokenization tries successively shorter substrings, which is quadratic in word length.
Here each node of the vocabulary trie stores a precomputed failure link and the number of tokens to emit on a
mismatch. Each character is read once, and tokens are never materialized.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flatsift.llm.arrays import row_sums
from flatsift.llm.batches import (
    BATCH_BYTES,
    apply_arrow_batches,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from flatsift.llm.vocabulary import WORD_START, load_model, text_pieces

CONTINUATION_PREFIX = "##"
# As in BERT, each Unicode punctuation mark and ASCII symbol is treated as a separate word.
_PUNCTUATION_PATTERN = r"[\p{P}[:punct:]]"
_FIRST, _LATER, _NOWHERE = 0, 1, -1


def load_word_pieces(path: str = "") -> list[str]:
    """Load a WordPiece vocabulary from a `.txt` file (one piece per line) or a SentencePiece model.

    Continuation pieces are prefixed with `##`. In a SentencePiece model, these are the pieces without a leading
    word-start marker; single-character pieces may also start a word.
    """
    if path.endswith(".txt"):
        return Path(path).read_text(encoding="utf-8").split()
    pieces = text_pieces(load_model(path)).values()
    initial_pieces = {
        piece.lstrip(WORD_START)
        for piece in pieces
        if piece.startswith(WORD_START) or len(piece) == 1
    }
    continuations = {
        CONTINUATION_PREFIX + piece
        for piece in pieces
        if not piece.startswith(WORD_START)
    }
    return sorted(
        {
            piece
            for piece in initial_pieces
            if piece and not piece.startswith(CONTINUATION_PREFIX)
        }
        | continuations
    )


class PieceCounter:
    """WordPiece trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, pieces: Iterable[str]):
        children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in pieces:
            node = _LATER if piece.startswith(CONTINUATION_PREFIX) else _FIRST
            for character in piece.removeprefix(CONTINUATION_PREFIX):
                if character not in children[node]:
                    children[node][character] = len(children)
                    children.append({})
                node = children[node][character]
            terminal_nodes.add(node)

        failure_links = [_NOWHERE] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _LATER, 1
                    continue
                fallback = failure_links[parent]
                count = pop_counts[parent]
                while fallback != _NOWHERE and character not in children[fallback]:
                    fallback, count = (
                        failure_links[fallback],
                        count + pop_counts[fallback],
                    )
                if fallback != _NOWHERE:
                    failure_links[node], pop_counts[node] = (
                        children[fallback][character],
                        count,
                    )
        self._children = children
        self._failure = failure_links
        self._popped = pop_counts

    def count(self, word: str) -> int:
        """Return the number of greedy longest-match tokens in `word`, or 0 if it cannot be tokenized."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _FIRST, 0
        for character in word:
            while character not in children[node]:
                node, count = failure_links[node], count + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][character]
        while node != _LATER:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NOWHERE:
                return 0
        return count


def with_token_counts(
    df: DataFrame, pieces: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns using the vocabulary `pieces`, without a shuffle.

    Text is split on whitespace and punctuation, with case preserved and no limit on text or word length. A word that
    cannot be tokenized counts as one unknown token. Null or empty text gets zero counts, and duplicate rows get
    identical counts.
    """
    counter = PieceCounter(pieces)

    def count_tokens(texts: pa.Array) -> pa.Array:
        # Dictionary-encode whitespace-delimited chunks, then words, to process each distinct value once per batch.
        chunks = pc.utf8_split_whitespace(texts)
        encoded_chunks = chunks.flatten().dictionary_encode()
        words = pc.utf8_split_whitespace(
            pc.replace_substring_regex(
                encoded_chunks.dictionary, _PUNCTUATION_PATTERN, r" \0 "
            )
        )
        encoded_words = words.flatten().dictionary_encode()

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            chunk_sums = row_sums(
                word_values[encoded_words.indices.to_numpy()], words.offsets.to_numpy()
            )
            return row_sums(
                chunk_sums[encoded_chunks.indices.to_numpy()], chunks.offsets.to_numpy()
            )

        token_counts = np.fromiter(
            map(counter.count, encoded_words.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        is_word = pc.binary_length(encoded_words.dictionary).to_numpy() > 0
        n_unknown = sum_per_text(is_word & (token_counts == 0))
        return struct_array(
            n_words=sum_per_text(is_word),
            n_tokens=sum_per_text(token_counts) + n_unknown,
            n_unknown=n_unknown,
        )

    schema = "n_words long, n_tokens long, n_unknown long"
    return with_struct_fields(
        df,
        apply_arrow_batches(
            count_tokens, schema, text_or_empty(text_col), max_bytes=8 * BATCH_BYTES
        ),
    )
