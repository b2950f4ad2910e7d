"""Tests that every operator handles nulls, duplicate rows, very long texts, column name collisions and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from flatsift.llm import piece_sampling
from flatsift.llm.decontamination import remove_contaminated_spans
from flatsift.llm.jaccard import near_duplicate_components
from flatsift.llm.language_id import train_language_profiles, with_language
from flatsift.llm.page_differencing import extract_main_text
from flatsift.llm.quality import train_quality_model, with_quality
from flatsift.llm.queries import SITE_RULES
from flatsift.llm.sharding import with_shards
from flatsift.llm.syncmers import with_fingerprints
from flatsift.llm.token_counts import with_token_counts
from flatsift.llm.url_filter import apply_url_rules
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose


def score_quality(rows):
    return with_quality(
        rows,
        train_quality_model(
            rows, rows.select("doc_id", (rows.doc_id % 2).alias("quality"))
        ),
    )


def decontaminate(rows):
    return remove_contaminated_spans(
        rows, rows.filter("doc_id < 8").select(rows.doc_id.alias("item_id"), "text")
    )


# Maps each operator name to its callable and the space-separated output columns it adds.
OPERATORS = {
    "page_differencing": (
        lambda rows: extract_main_text(rows, key="doc_id", html="text"),
        "n_chars n_shared_lines",
    ),
    "jaccard_join": (near_duplicate_components, "n_shingles component_id n_links"),
    "token_counts": (
        lambda rows: with_token_counts(rows, ["a", "l", "##a"]),
        "n_words n_tokens n_unknown",
    ),
    "sharding": (lambda rows: with_shards(rows, 3), "shard slot"),
    "url_filter": (
        lambda rows: apply_url_rules(rows, SITE_RULES),
        "host path rule verdict",
    ),
    "quality": (score_quality, "score predicted"),
    "decontamination": (decontaminate, "n_words n_hit spans item_ids clean_text"),
    "syncmers": (with_fingerprints, "anchors fingerprint"),
    "language_id": (
        lambda rows: with_language(rows, train_language_profiles(rows)),
        "lang_pred score",
    ),
    "pieces": (
        lambda rows: piece_sampling.encode_and_verify(
            rows, piece_sampling.Pieces.load()
        ),
        "piece_ids lossless",
    ),
}
INTERNAL_COLUMN_NAMES = "id key row count label digest chunk lines gram key_range is_guest argument_0 a.b".split()
COLUMNS = "doc_id long, text string, lang string, url string"


@pytest.fixture(scope="module")
def odd_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(1), 200_000), "x" * 300_000]
    rows = [
        (i, text, ["ka", "bl", None][i % 3], f"http://a.com/{i}")
        for i, text in enumerate(texts)
    ]
    return create_inline_table(
        spark,
        [*rows, rows[0], rows[5], rows[5], (None, "no id", None, None), (None,) * 4],
        COLUMNS,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_is_invariant_to_column_collisions_and_partitioning(
    odd_rows, name
):
    operator = OPERATORS[name][0]
    output_columns = OPERATORS[name][1].split()
    colliding_columns = [
        lit("clash").alias(column)
        for column in (*map(str.upper, output_columns), *INTERNAL_COLUMN_NAMES)
    ]
    expected, actual = (
        Counter(map(repr, operator(df).select("doc_id", *output_columns).collect()))
        for df in (odd_rows, odd_rows.select("*", *colliding_columns).repartition(5))
    )
    assert expected.total() == odd_rows.count()
    assert actual == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_columns = OPERATORS[name]
    assert (
        operator(create_inline_table(spark, [], COLUMNS))
        .select(*output_columns.split())
        .collect()
        == []
    )
