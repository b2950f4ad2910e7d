"""Language-agnostic quality features over the full text: character, word, line and repetition statistics."""

import unicodedata

import numpy as np
import pyarrow as pa

from flatsift.llm.arrays import (
    code_points,
    distinct_per_row,
    map_characters,
    offsets_to_row_indices,
    row_sums,
)
from flatsift.llm.words import Words, hash_shingles, shingles

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "stops",
    "exclamations",
    "pauses",
    "symbols",
)
FEATURES = (
    *_CHARACTER_CLASSES,
    "n_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "letterless_words",
    "distinct_words",
    "word_concentration",
    "stuttered_words",
    "distinct_trigrams",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Most are ratios, which are 0 when the denominator is 0."""
    codes, offsets = code_points(texts)
    class_ids = map_characters(
        codes,
        lambda character: _CHARACTER_CLASSES.index(_classify_character(character)),
    )
    bin_indices = offsets_to_row_indices(offsets) * len(_CHARACTER_CLASSES) + class_ids
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHARACTER_CLASSES)
    ).reshape(len(texts), -1)
    features = dict(
        zip(
            _CHARACTER_CLASSES,
            class_counts.T / np.maximum(np.diff(offsets), 1),
            strict=True,
        )
    )

    words = Words.of(texts)
    hashes = words.hashes()
    lengths = np.diff(words.starts) - 1
    n_words = np.diff(words.offsets)
    first_bytes = words.data[words.starts[:-1]]
    _, distinct_offsets, word_counts = distinct_per_row(hashes, words.offsets)
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.offsets] = False
    trigrams, trigram_offsets = shingles(hashes, words.offsets, 3)
    lines = Words.of(texts, b"\n\r")
    features |= {
        "n_words": n_words,
        "mean_word_bytes": _row_means(lengths, words.offsets),
        "short_words": _row_means(lengths <= _SHORT_WORD_BYTES, words.offsets),
        "long_words": _row_means(lengths >= _LONG_WORD_BYTES, words.offsets),
        "letterless_words": _row_means(
            (first_bytes < ord("a")) | (first_bytes > ord("z")) & (first_bytes < 128),
            words.offsets,
        ),
        "distinct_words": np.diff(distinct_offsets) / np.maximum(n_words, 1),
        "word_concentration": row_sums(
            word_counts * (word_counts - 1), distinct_offsets
        )
        / np.maximum(n_words, 1) ** 2,
        "stuttered_words": _row_means(repeats_previous, words.offsets),
        "distinct_trigrams": _distinct_ratio(hash_shingles(trigrams), trigram_offsets),
        "words_per_line": n_words / np.maximum(np.diff(lines.offsets), 1),
        "distinct_lines": _distinct_ratio(lines.numbers(), lines.offsets),
        "finished_lines": _row_means(
            np.isin(lines.data[lines.starts[1:] - 2], list(b'.?!"')), lines.offsets
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper_case" if character.isupper() else "lower_case"
    if category[0] == "N":
        return "digits"
    if character.isspace():
        return "spaces"
    if character in ".。":
        return "stops"
    if character in "!?¡¿！？":
        return "exclamations"
    return (
        "pauses"
        if character in ",;:'\"，、" or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else "symbols"
    )


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _distinct_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(distinct_per_row(values, offsets)[1]) / np.maximum(
        np.diff(offsets), 1
    )
