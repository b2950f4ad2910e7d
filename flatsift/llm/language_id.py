"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. A trigram's vector is the element-wise product of its letters' vectors,
each rotated by its distance from the trigram's end. A text or language is the weighted sum of its trigram vectors, so
the model is one vector per language regardless of corpus size. Texts are classified by highest cosine similarity.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
)

from flatsift.llm.arrays import (
    code_points,
    distinct_per_row,
    map_characters,
    mix64,
    offsets_to_row_indices,
)
from flatsift.llm.batches import (
    BATCH_BYTES,
    bounded_slices,
    apply_arrow_batches,
    filter_by_annotation,
    struct_array,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
_NGRAM_SIZE = 3
_CODE_BITS = 21
_WORD_SEPARATOR = ord(" ")
_NGRAM_BATCH_SIZE = 512
_INFORMATIVE_LENGTH = 200


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained `languages` in alphabetical order, with a unit-norm prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_profiles(
    documents: DataFrame, dimensions: int = 2048, text: str = "text", lang: str = "lang"
) -> LanguageProfiles:
    """Train one prototype per language from all rows with a non-null `lang` and at least one letter of text.

    Trigrams are weighted by the square root of their per-language document frequency, so long or heavily duplicated
    texts do not dominate. Counts are pre-aggregated before the shuffle; encoding is spread by trigram, not by language.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _split_by_language(batch):
                texts = rows["text"]
                counts = pa.concat_tables(
                    _Trigrams.of(texts[row_slice]).text_counts()
                    for row_slice in bounded_slices(texts)
                )
                aggregated = counts.group_by("gram", use_threads=False).aggregate(
                    [("texts", "sum")]
                )
                yield from aggregated.append_column(
                    "lang", pa.repeat(language, len(aggregated))
                ).to_batches()

    def build_partial_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _split_by_language(batch):
                offsets = np.array([0, len(rows)])
                trigrams = _Trigrams(
                    rows["gram"].to_numpy(),
                    np.arange(len(rows)),
                    offsets,
                    rows["texts"].to_numpy(),
                )
                vector = trigrams.bundles(dimensions, np.float64)[0].astype(np.int64)
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled_df = documents.select(
        col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    counts_df = labelled_df.dropna().mapInArrow(
        count_trigrams, "gram long, texts_sum long, lang string"
    )
    frequencies_df = counts_df.groupBy("lang", "gram").agg(
        F.sum("texts_sum").alias("texts")
    )
    partial_vectors_df = frequencies_df.mapInArrow(
        build_partial_vectors, "lang string, vector array<long>"
    )
    vectors_by_language = _sum_vectors(partial_vectors_df)
    vectors = np.array(list(vectors_by_language.values()), np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles(
        list(vectors_by_language),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def with_language(
    documents: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity between the full text and that language, clipped at 0.

    Texts that are null or have no letters get 'und' and 0, as do all texts if `profiles` has no languages. Ties are
    broken alphabetically, and duplicate rows get the same prediction. No shuffle is required.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_language(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(profiles.languages))
        scores = np.zeros(len(texts))
        vectors = (
            _Trigrams.of(texts)
            .bundles(profiles.prototypes.shape[1], np.float32)
            .astype(np.float64)
        )
        norms = np.linalg.norm(vectors, axis=1)
        if profiles.languages:
            is_nonzero = norms > 0
            cosines = np.round(
                vectors[is_nonzero] @ profiles.prototypes.T / norms[is_nonzero, None], 9
            )
            label_idx[is_nonzero], scores[is_nonzero] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
        return struct_array(lang_pred=labels.take(label_idx), score=scores)

    output_schema = "lang_pred string, score double"
    return with_struct_fields(
        documents,
        apply_arrow_batches(
            predict_language,
            output_schema,
            text_or_empty(text),
            max_bytes=BATCH_BYTES // 2,
        ),
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] = (),
    min_score: float = 0.1,
    text: str = "text",
) -> DataFrame:
    """Keep documents predicted as one of `languages` (default: any) with at least `min_score`, preserving the schema.

    Text in a script unseen in training scores about 0, with noise of about `dimensions ** -0.5`. Short texts score low
    in every language, so the threshold scales down linearly below 200 characters. If `profiles` has no languages,
    nothing can be scored and all documents are returned.
    """
    if not profiles.languages:
        return documents
    threshold = min_score * least(length("text") / _INFORMATIVE_LENGTH, lit(1))
    is_match = col("lang_pred").isin(*languages or profiles.languages) & (
        col("score") >= threshold
    )
    return filter_by_annotation(
        documents, text, lambda texts_df: with_language(texts_df, profiles), is_match
    )


@dataclass(frozen=True)
class _Trigrams:
    """CSR trigram counts: text `t` has `counts[i]` of `grams[numbers[i]]`, for `offsets[t] <= i < offsets[t + 1]`."""

    grams: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Trigrams":
        """Extract the lowercased trigram centred on each letter. All but letters and combining marks become spaces."""
        codes, offsets = code_points(texts)
        signed_codes = map_characters(codes, _signed_code_point)
        letter_positions = np.flatnonzero(signed_codes > 0)
        symbols = np.abs(signed_codes)
        prev_symbols = np.append(_WORD_SEPARATOR, symbols)
        next_symbols = np.append(symbols, _WORD_SEPARATOR)
        prev_symbols[offsets], next_symbols[offsets] = _WORD_SEPARATOR, _WORD_SEPARATOR
        packed = (
            prev_symbols[:-1] << _CODE_BITS | symbols
        ) << _CODE_BITS | next_symbols[1:]
        trigram_ids, trigrams = pd.factorize(
            packed[letter_positions], size_hint=1 << 14
        )
        return cls(
            trigrams,
            *distinct_per_row(
                trigram_ids.astype(np.int32), letter_positions.searchsorted(offsets)
            )
        )

    def text_counts(self) -> pa.Table:
        return pa.table(
            {
                "gram": self.grams,
                "texts": np.bincount(self.numbers, minlength=len(self.grams)),
            }
        )

    def bundles(self, dimensions: int, dtype: type) -> np.ndarray:
        """Return each text's vector. Weights are integers, so sums are exact and independent of batching."""
        weights = np.ceil(np.sqrt(self.counts))
        rows = offsets_to_row_indices(self.offsets)
        block_ids, columns = np.divmod(self.numbers, _NGRAM_BATCH_SIZE)
        bit_sums = np.zeros((len(self.offsets) - 1, dimensions), dtype)
        for block_id, start in enumerate(range(0, len(self.grams), _NGRAM_BATCH_SIZE)):
            bits = _encode_trigrams(
                self.grams[start : start + _NGRAM_BATCH_SIZE], dimensions
            )
            indices = np.flatnonzero(block_ids == block_id)
            dense_weights = np.zeros((len(bit_sums), len(bits)), dtype)
            dense_weights[rows[indices], columns[indices]] = weights[indices]
            bit_sums += dense_weights @ bits.astype(dtype)
        return (
            np.bincount(rows, weights, len(bit_sums)).astype(dtype)[:, None]
            - 2 * bit_sums
        )


def _signed_code_point(character: str) -> int:
    """Return the character's normalized code point, negated for non-letters."""
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        -ord(character)
        if unicodedata.category(character).startswith("M")
        else -_WORD_SEPARATOR
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit vector in which a set bit represents -1, so multiplication becomes XOR.

    Letter vectors are hashed from code points, which covers every script without a lookup table.
    """
    word_idx = np.arange(dimensions // 64)
    packed_bits = np.zeros((len(trigrams), len(word_idx)), "<u8")
    for position in range(_NGRAM_SIZE):
        letters = trigrams >> position * _CODE_BITS & (1 << _CODE_BITS) - 1
        packed_bits ^= mix64(letters[:, None] << 32 | np.roll(word_idx, position))
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    encoded = batch["lang"].dictionary_encode()
    for index, language in enumerate(encoded.dictionary.to_pylist()):
        yield language, batch.filter(encoded.indices.to_numpy() == index)


def _sum_vectors(vectors_df: DataFrame) -> dict[str, list[int]]:
    """Sum the vectors of each language, grouping by dimension so that no language is aggregated in a single task."""
    sums_df = (
        vectors_df.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    summed_vector = sort_array(collect_list(struct("pos", "total")))["total"]
    return dict(sorted(sums_df.groupBy("lang").agg(summed_vector).collect()))
