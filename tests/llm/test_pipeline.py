"""Tests for the corpus pipeline. All documents are synthetic."""

import random

import pytest
from pyspark.sql.functions import input_file_name, lit

import corpus_pipeline
from flatsift.llm.queries import read_table, read_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, write_corpus

RNG = random.Random(1)
CLEAN_DOCS = [
    (doc_id, prose(RNG, 150, lang), lang)
    for doc_id, lang in enumerate(("ka", "bl") * 30)
]
BENCHMARK_ITEM = prose(RNG, 20)
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "ka"),
        (101, "12 34", "ka"),
        (102, "это совсем другой язык " * 9, None),
    ],
    "quality_classifier": [
        (doc_id, prose(RNG, 150).replace(" ", "### "), "ka")
        for doc_id in range(200, 220)
    ],
    "jaccard_join": [
        (300, CLEAN_DOCS[0][1], "ka"),
        (301, f"{CLEAN_DOCS[1][1]} blor", "bl"),
    ],
    "decontamination": [(400, f"{prose(RNG, 130)} {BENCHMARK_ITEM}", "ka")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    documents = CLEAN_DOCS + [
        row for rows in BAD_DOCS_BY_STAGE.values() for row in rows
    ]
    labels = [(doc_id, 1) for doc_id in range(40)] + [
        (doc_id, 0) for doc_id in range(200, 212)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_exactly_its_bad_documents(spark, folder, tmp_path):
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        output_df, bad_ids = spark.read.parquet(str(tmp_path / name)), {
            row[0] for row in BAD_DOCS_BY_STAGE[name]
        }
        assert output_df.schema == docs.schema
        assert collect_sorted_by_id(output_df) == [
            row for row in collect_sorted_by_id(docs) if row.doc_id not in bad_ids
        ]
        docs = output_df


def test_full_pipeline_encodes_clean_documents(spark, folder):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    assert [(row.doc_id, row.lossless) for row in rows] == [
        (row[0], True) for row in CLEAN_DOCS
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_edge_case_rows_and_preserve_colliding_columns(
    spark, tmp_path, stage
):
    edge_case_docs = [
        (500 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(RNG, 200_000)])
    ]
    folder = write_corpus(
        tmp_path,
        documents=CLEAN_DOCS + edge_case_docs + edge_case_docs[:6] + [(None,)],
        labels=[(0, 1), (1, None)],
    )
    colliding_columns = (
        "score predicted lang_pred n_hit spans component_id id row document".split()
    )
    docs = read_table(spark, folder, "documents").withColumns(
        dict.fromkeys(colliding_columns, lit("mine"))
    )
    output_rows = (
        stage(spark, docs, folder).select("doc_id", *colliding_columns).collect()
    )
    assert {row[1:] for row in output_rows} == {("mine",) * len(colliding_columns)}
    assert {row.doc_id for row in output_rows} >= {
        row[0] for row in CLEAN_DOCS + edge_case_docs[-1:]
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_read_texts_repartitions_only_single_file_input(spark, folder, tmp_path):
    repartitioned_df = read_texts(spark, folder)
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_by_id(repartitioned_df) == collect_sorted_by_id(
        read_table(spark, folder, "documents")
    )

    repartitioned_df.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        read_texts(spark, str(tmp_path)).select(input_file_name()).distinct().count()
        == 2
    )
