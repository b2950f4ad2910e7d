"""Vectorized word tokenization and hashing for batches of text, without creating a Python string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flatsift.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

# Word separator bytes. All are ASCII, so they never occur inside a multi-byte UTF-8 character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. `data` holds each word with A-Z lowercased, followed by one separator.

    Word `i` starts at byte `starts[i]`, and text `t` spans words `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split `texts` on runs of `separators`. The input must not contain nulls."""
        delimiter = separators[0]
        translation_table = bytes(
            delimiter if code in separators else code
            for code in bytes(range(256)).lower()
        )
        raw, text_offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", chr(delimiter))
        )
        raw = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = raw != delimiter
        prev_in_word = np.roll(in_word, 1)
        data = raw[in_word | prev_in_word]
        offsets = np.flatnonzero(prev_in_word & ~in_word).searchsorted(text_offsets)
        return cls(data, np.append(0, np.flatnonzero(data == delimiter) + 1), offsets)

    def phrase(self, start: int, n_words: int) -> bytes:
        """Return the normalized bytes of `n_words` consecutive words, beginning at word index `start`."""
        return self.data[self.starts[start] : self.starts[start + n_words]].tobytes()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches. Words are read in 8-byte blocks."""
        lengths = np.diff(self.starts)
        block_counts = (lengths + 7) >> 3
        block_offsets = lengths_to_offsets(block_counts)
        block_indices = concat_ranges(0, block_counts)
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        blocks = uint64_view[
            np.repeat(self.starts[:-1], block_counts) + (block_indices << 3)
        ]
        blocks[block_offsets[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
        prefix_sums = np.append(
            np.uint64(0),
            mix64(blocks + block_indices.astype(np.uint64) * GOLDEN_GAMMA).cumsum(),
        )
        return mix64(np.diff(prefix_sums[block_offsets]))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as positive IDs. Within this batch, IDs are equal if and only if words are."""
        return (
            binary_array(self.data, self.starts).dictionary_encode().indices.to_numpy()
            + 1
        )


def shingles(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `values` per shingle of `width` words, along with each text's row offset.

    A non-empty text with fewer than `width` words produces a single zero-padded row.
    """
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1] + width, values.dtype)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = values
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return sliding_window_view(padded, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def shingle_ids(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, but return one ID per shingle. IDs are dictionary-encoded to rule out hash collisions."""
    shingle_rows, offsets = shingles(words.numbers(), words.offsets, width)
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(shingle_rows.itemsize * width),
        len(shingle_rows),
        [None, pa.py_buffer(shingle_rows.tobytes())],
    )
    return shingle_bytes.dictionary_encode().indices.to_numpy(), offsets


def hash_shingles(shingle_rows: np.ndarray) -> np.ndarray:
    """Combine each row of word hashes into a single order-sensitive hash."""
    hashes = np.zeros(len(shingle_rows), np.uint64)
    for column in shingle_rows.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return mix64(hashes)
