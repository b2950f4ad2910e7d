"""SentencePiece encoding with sampled segmentations (subword regularization, Kudo, ACL 2018), and lossless decoding.

The possible segmentations of a word form a lattice. A forward pass sums the path weights up to each byte.
A backward pass then samples one piece at a time, selecting each path in exact proportion to its weight.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from flatsift.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    utf8_bytes,
)
from flatsift.llm.batches import (
    apply_arrow_batches,
    hash_key_column,
    struct_array,
    with_struct_fields,
)
from flatsift.llm.vocabulary import WORD_START, load_model, text_pieces

# Longer runs without a space are encoded in chunks of this many bytes to bound the lattice depth.
CHUNK_BYTES = 1024
# Log weight of a byte fallback piece, low enough that it is used only where no other piece matches.
_BYTE_FALLBACK_SCORE = -1e4
_NO_PIECE = -1
_SPACE = ord(" ")
_PIECE_IDS_SCHEMA = "piece_ids array<int>"


@dataclass(frozen=True)
class Pieces:
    """Vocabulary indexed by piece id: each piece's bytes (empty for control pieces) and log probability."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    is_fallback: np.ndarray

    @classmethod
    def load(cls, path: str = "") -> "Pieces":
        """Load a SentencePiece model, which must have byte fallback.

        Unigram model scores are log probabilities. BPE scores are only ranks, so BPE probabilities are estimated
        with Zipf's law: inversely proportional to the piece's rank in the vocabulary.
        """
        model = load_model(path)
        ids = range(model.get_piece_size())
        texts = text_pieces(model)
        is_fallback = np.array([model.is_byte(piece_id) for piece_id in ids])
        if is_fallback.sum() != 256:
            raise ValueError("a model without byte fallback cannot encode every text")
        piece_bytes = [
            texts.get(piece_id, "").replace(WORD_START, " ").encode()
            for piece_id in ids
        ]
        for value in range(256):
            piece_bytes[model.piece_to_id(f"<0x{value:02X}>")] = bytes([value])
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, np.rint(scores)):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf[list(texts)].sum())
        return cls(piece_bytes, scores, is_fallback)


def encode(
    documents: DataFrame,
    pieces: Pieces,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `piece_ids`, a segmentation of the full text sampled in proportion to its probability raised to `alpha`.

    Sampling depends only on the text, `key` and `seed`, so task retries and duplicate rows give the same result, and
    a new seed per epoch gives new segmentations. Null keys are treated like any other key. Text is not normalised,
    apart from the standard leading space. Null text yields null and empty text yields no ids. No shuffle is required.
    """
    lattice = _Lattice(pieces, alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return struct_array(piece_ids=lattice.sample(texts, seeds))

    return with_struct_fields(
        documents,
        apply_arrow_batches(
            encode_batch,
            _PIECE_IDS_SCHEMA,
            make_valid_utf8(text),
            hash_key_column(key, seed),
        ),
    )


def decode(
    encoded_df: DataFrame, pieces: Pieces, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Add `decoded`, the text decoded from `piece_ids`. The output of `encode` round-trips exactly.

    Null input yields null. Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _PieceDecoder(pieces)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return struct_array(decoded=decoder.spell(id_lists))

    return with_struct_fields(
        encoded_df,
        apply_arrow_batches(
            decode_batch, "decoded string", col(piece_ids).cast("array<int>")
        ),
    )


def encode_and_verify(
    documents: DataFrame,
    pieces: Pieces,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode as in `encode`, adding `n_pieces` and `lossless` (whether the text round-trips) in the same pass."""
    lattice = _Lattice(pieces, alpha)
    decoder = _PieceDecoder(pieces)

    def encode_and_verify_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = lattice.sample(texts, seeds)
        lossless = pc.equal(decoder.spell(ids), texts).fill_null(True)
        return struct_array(
            piece_ids=ids,
            n_pieces=ids.value_lengths().cast(pa.int64()),
            lossless=lossless,
        )

    schema = f"{_PIECE_IDS_SCHEMA}, n_pieces long, lossless boolean"
    return with_struct_fields(
        documents,
        apply_arrow_batches(
            encode_and_verify_batch,
            schema,
            make_valid_utf8(text),
            hash_key_column(key, seed),
        ),
    )


class _PieceDecoder:
    def __init__(self, pieces: Pieces):
        self._spellings = pa.array([*pieces.spellings, b""], pa.large_binary())

    def spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy().astype(np.uint32)
        data, piece_offsets = utf8_bytes(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        text_bytes = binary_array(
            data,
            piece_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())


class _Lattice:
    """Samples segmentations, using a trie of reversed pieces to find the pieces that end at each byte.

    All other matches are suffixes of the longest one, so `_shorter` links each piece to its next-longest suffix.
    """

    def __init__(self, pieces: Pieces, alpha: float):
        self._lengths = np.array([len(piece_bytes) for piece_bytes in pieces.spellings])
        self._weights = np.where(
            pieces.is_fallback, _BYTE_FALLBACK_SCORE, alpha * pieces.log_probabilities
        )
        self._shorter = np.full(len(pieces.spellings), _NO_PIECE)
        edges: dict[int, int] = {}
        longest_match = [_NO_PIECE]
        # Insert shortest first so a new node inherits its parent's piece. For identical bytes, the likeliest is last.
        for piece in np.lexsort((self._weights, self._lengths)).tolist():
            parent = node = 0
            for byte in reversed(pieces.spellings[piece]):
                parent = node
                node = edges.setdefault(node << 8 | byte, len(longest_match))
                if node == len(longest_match):
                    longest_match.append(longest_match[parent])
            if node:
                longest_match[node], self._shorter[piece] = piece, longest_match[parent]
        self._edges = pd.Index(list(edges))
        self._longest = np.array(longest_match)

    def sample(self, texts: pa.Array, seeds: pa.Array) -> pa.ListArray:
        """Sample one path per text, with one forward pass per distinct word and a new sample per occurrence."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            "",
            pc.binary_join_element_wise("", texts.cast(pa.string()), " "),
        )
        data, offsets = utf8_bytes(prefixed.fill_null(""))
        boundaries = _word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        distinct_data, distinct_offsets = utf8_bytes(words.dictionary)
        # A word of n bytes has n + 1 nodes: a start node and one after each byte.
        start_nodes = distinct_offsets[:-1] + np.arange(len(words.dictionary))
        lengths = np.diff(distinct_offsets)
        longest_match = self._longest_pieces(distinct_data, start_nodes, lengths)
        forward = self._filter_forward(longest_match, start_nodes, lengths)

        row_indices = offsets_to_row_indices(boundaries.searchsorted(offsets))
        rng_state = (
            seeds.to_numpy().astype(np.uint64)
            - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        )[row_indices]
        start, end = boundaries[:-1], boundaries[1:]
        node = (start_nodes + lengths)[words.indices.to_numpy()]
        sampled_ids = np.full(len(data), _NO_PIECE, np.int32)
        while len(node):
            uniform = (
                mix64(rng_state + end.astype(np.uint64) * GOLDEN_GAMMA) >> 11
            ).astype(np.int64) * 2.0**-53
            piece = self._draw_backward(longest_match, forward, node, uniform)
            node = node - self._lengths[piece]
            end = end - self._lengths[piece]
            sampled_ids[end] = piece
            active = np.flatnonzero(end > start)
            node = node[active]
            start = start[active]
            end = end[active]
            rng_state = rng_state[active]
        piece_starts = np.flatnonzero(sampled_ids != _NO_PIECE)
        row_offsets = pa.array(piece_starts.searchsorted(offsets), pa.int32())
        return pa.ListArray.from_arrays(
            row_offsets, sampled_ids[piece_starts], mask=texts.is_null()
        )

    def _longest_pieces(
        self, data: np.ndarray, start_nodes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece that ends at each node without crossing a word boundary."""
        nodes = concat_ranges(start_nodes + 1, lengths)
        # Start nodes have no preceding byte, so trie traversal cannot cross them.
        prev_byte = np.full(len(data) + len(start_nodes), _NO_PIECE, np.int16)
        prev_byte[nodes] = data
        deepest_state = np.zeros(len(prev_byte), np.int32)
        state, depth = np.zeros(len(nodes), np.int64), 0
        while len(nodes):
            state = self._edges.get_indexer(state << 8 | prev_byte[nodes - depth]) + 1
            active = np.flatnonzero(state > 0)
            nodes = nodes[active]
            state = state[active]
            depth = depth + 1
            deepest_state[nodes] = state
        return self._longest[deepest_state]

    def _filter_forward(
        self, longest_match: np.ndarray, start_nodes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node from its word's start node."""
        forward = np.zeros(len(longest_match))
        for depth in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero(lengths >= depth)
            start_nodes = start_nodes[active]
            lengths = lengths[active]
            nodes = start_nodes + depth
            piece = longest_match[nodes]
            total = self._through(piece, nodes, forward)
            indices = np.arange(len(nodes))
            while len(pending := np.flatnonzero(self._shorter[piece] != _NO_PIECE)):
                indices = indices[pending]
                piece = self._shorter[piece[pending]]
                total[indices] = _log_add(
                    total[indices], self._through(piece, nodes[indices], forward)
                )
            forward[nodes] = total
        return forward

    def _draw_backward(
        self,
        longest_match: np.ndarray,
        forward: np.ndarray,
        nodes: np.ndarray,
        uniform: np.ndarray,
    ) -> np.ndarray:
        """Sample the piece ending at each of `nodes` by inverse CDF on `uniform`, trying the longest piece first."""
        sampled_ids = longest_match[nodes]
        indices = np.arange(len(nodes))
        piece = sampled_ids
        while len(indices):
            uniform = uniform - np.exp(
                self._through(piece, nodes, forward) - forward[nodes]
            )
            suffix = self._shorter[piece]
            pending = np.flatnonzero((uniform >= 0) & (suffix != _NO_PIECE))
            indices = indices[pending]
            nodes = nodes[pending]
            uniform = uniform[pending]
            piece = suffix[pending]
            sampled_ids[indices] = piece
        return sampled_ids

    def _through(
        self, piece: np.ndarray, nodes: np.ndarray, forward: np.ndarray
    ) -> np.ndarray:
        """Return the log weight of the paths that reach `nodes` via `piece`."""
        return forward[nodes - self._lengths[piece]] + self._weights[piece]


def _log_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` for finite values using SIMD-vectorized NumPy functions."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word start offsets plus the final end offset. Like pieces, words include their leading spaces."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for word in np.flatnonzero(np.diff(boundaries) > CHUNK_BYTES).tolist():
        chunk_starts = np.arange(
            boundaries[word] + CHUNK_BYTES, boundaries[word + 1], CHUNK_BYTES
        )
        while (is_continuation_byte := data[chunk_starts] & 0xC0 == 0x80).any():
            chunk_starts -= is_continuation_byte
        is_boundary[chunk_starts] = True
    return np.flatnonzero(is_boundary)
