import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from flatsift.llm import queries
from flatsift.llm.arrays import mix64
from flatsift.llm.language_id import (
    filter_by_language,
    train_language_profiles,
    with_language,
)
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import collect_sorted_by_id, prose, write_corpus

RNG = random.Random(1)
EXAMPLES = [(prose(RNG, 40, language), language) for language in ("bl", "ka") * 20]


@pytest.fixture(scope="module")
def profiles(spark):
    ignored_rows = [("zzz", None), (None, "xx"), ("123", "yy")]
    return train_language_profiles(
        create_inline_table(
            spark, EXAMPLES + ignored_rows, "text string, lang string"
        ).repartition(3)
    )


def extract_trigrams(text):
    return [
        f" {word} "[i : i + 3]
        for word in re.findall("[a-z]+", text.lower())
        for i in range(len(word))
    ]


def unit_vector(counts):
    def encode_letter(character):
        return 1 - 2 * np.unpackbits(
            mix64(ord(character) << 32 | np.arange(32)).view(np.uint8)
        ).astype(int)

    trigram_vectors = {
        gram: np.roll(encode_letter(gram[0]), 128)
        * np.roll(encode_letter(gram[1]), 64)
        * encode_letter(gram[2])
        for gram in counts
    }
    weighted_sum = sum(
        math.ceil(math.sqrt(count)) * trigram_vectors[gram]
        for gram, count in counts.items()
    )
    return weighted_sum / np.linalg.norm(weighted_sum)


def test_score_is_cosine_similarity_of_trigram_hypervectors(profiles, documents_of):
    text = "Karu, MITO-karu 7 shina karu"
    prototype = unit_vector(
        Counter(
            gram
            for example, lang in EXAMPLES
            if lang == "ka"
            for gram in {*extract_trigrams(example)}
        )
    )
    [row] = with_language(documents_of([text]), profiles).collect()
    assert profiles.languages == ["bl", "ka"]
    assert (row.lang_pred, row.score) == (
        "ka",
        pytest.approx(unit_vector(Counter(extract_trigrams(text))) @ prototype),
    )


def test_texts_without_letters_are_undetermined_and_unseen_scripts_are_rejected(
    profiles, documents_of
):
    cyrillic_text = "бу это совсем другой язык " * 9
    documents = documents_of(
        [None, "", "12 ... \u0301", cyrillic_text, "karu mito", "blorest gleing"]
    )
    assert [
        row[2:] for row in collect_sorted_by_id(with_language(documents, profiles))[:3]
    ] == [("und", 0.0)] * 3
    assert [
        row.doc_id
        for row in collect_sorted_by_id(filter_by_language(documents, profiles))
    ] == [4, 5]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            filter_by_language(documents, profiles, languages=["bl"])
        )
    ] == [5]


def test_predicts_language_of_held_out_documents(spark, sample):
    folder = sample("sf0.01")
    predictions_df = queries.document_languages(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in predictions_df.filter("held_out").collect()
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    def predict_languages(documents):
        return collect_sorted_by_id(
            queries.document_languages(
                spark, write_corpus(tmp_path_factory.mktemp("c"), documents=documents)
            )
        )

    baseline = predict_languages(
        [(doc_id, *example) for doc_id, example in enumerate(EXAMPLES)]
    )
    relabelled = [
        (row.doc_id, text, "xx" if row.held_out else lang)
        for row, (text, lang) in zip(baseline, EXAMPLES)
    ]
    assert any(row.held_out for row in baseline)
    assert predict_languages(relabelled) == baseline
