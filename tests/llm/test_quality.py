import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from flatsift.llm import quality, queries
from flatsift.llm.additive_model import fit_additive_model
from flatsift.llm.text_statistics import FEATURES, text_features
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, write_corpus


def test_text_features_match_expected_values():
    actual = dict(
        zip(
            FEATURES,
            text_features(pa.array(["Go go | 12.\nGo go | 12.\nlonger,"]))[0],
            strict=True,
        )
    )
    expected = {
        "upper_case": 2 / 31,
        "digits": 4 / 31,
        "symbols": 2 / 31,
        "n_words": 9,
        "distinct_words": 4 / 9,
    }
    expected |= {
        "stuttered_words": 2 / 9,
        "distinct_trigrams": 5 / 7,
        "distinct_lines": 2 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS for _ in range(2)]
    assert (
        text_features(pa.array(texts))
        == np.vstack([text_features(pa.array([text])) for text in texts])
    ).all()


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(1).random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(model):
        return ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean()

    interaction_model, main_effects_model = (
        fit_additive_model(features[:3000], labels[:3000], n_pairs=n_pairs)
        for n_pairs in (1, 0)
    )
    assert (1, 3) in interaction_model.tables
    assert accuracy(interaction_model) > 0.95
    assert accuracy(main_effects_model) < 0.6


def test_held_out_recall_is_high_for_both_classes(spark, sample):
    folder = sample("sf0.01")
    scored_df = queries.document_quality(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = collect_sorted_by_id(
        scored_df.filter("held_out").groupBy("quality").agg(avg(is_correct))
    )
    assert [recall > 0.9 for _, recall in recalls] == [True, True]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rng = random.Random(2)
    documents = [
        (doc_id, prose(rng, 30) + " $$$" * (doc_id % 2)) for doc_id in range(60)
    ]

    def score_documents(labels):
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        return collect_sorted_by_id(queries.document_quality(spark, folder))

    baseline = score_documents([(doc_id, 1 - doc_id % 2) for doc_id in range(60)])
    assert [row.predicted for row in baseline] == [1, 0] * 30
    assert (
        score_documents(
            [(row.doc_id, row.predicted ^ row.held_out) for row in baseline]
        )
        == baseline
    )


def test_training_examples_are_capped_and_deduplicated(
    spark, documents_of, monkeypatch
):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, labels: labels.tolist()
    )
    documents = documents_of(["a", None, "c", "d"])
    label_rows = [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (None, 1),
        (99, 1),
    ]
    labels = create_inline_table(spark, label_rows, "doc_id long, quality int")
    assert quality.train_quality_model(documents.union(documents), labels) == [0, 1, 0]
    assert len(quality.train_quality_model(documents, labels, max_examples=2)) == 2


def test_model_trained_without_labels_accepts_all_documents(spark, documents_of):
    documents = documents_of(EDGE_CASE_TEXTS)
    model = quality.train_quality_model(
        documents, create_inline_table(spark, [], "doc_id long, quality int")
    )
    assert {
        (row.score, row.predicted)
        for row in quality.with_quality(documents, model).collect()
    } == {(0.5, 1)}
