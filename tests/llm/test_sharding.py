import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from flatsift.llm import queries
from flatsift.llm.sharding import jump_hash, with_shards, write_shards
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, write_corpus


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 40, 41, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    keys_df = create_inline_table(spark, zip(keys), "key long")
    for key, *shards in keys_df.select(
        "key", *[jump_hash(keys_df.key, count) for count in shard_counts]
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_manifest_metadata_and_minimal_rebalancing_when_adding_a_shard(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + ["same"] * 8000
    rows = collect_sorted_by_id(
        queries.document_shards(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        )
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded_texts
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert_contiguous_slots(rows)
    reassignments = [row.grown_shard for row in rows if row.grown_shard != row.shard]
    assert set(reassignments) == {40}
    assert len(reassignments) == pytest.approx(len(rows) / 41, rel=0.2)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_maps_to_one_shard_but_spreads_across_tasks(spark):
    skewed_df = spark.range(6000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    sharded = (
        with_shards(skewed_df, 4, key="source")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.shard for row in sharded}) == 1
    assert len({row.task for row in sharded}) > 5
    assert_contiguous_slots(sharded)


def test_write_shards_writes_each_row_exactly_once(spark, documents_of, target):
    documents_df = documents_of(EDGE_CASE_TEXTS * 5)
    write_shards(documents_df, target, 3)
    stored_df = spark.read.parquet(target).select("doc_id", "text", "shard", "slot")
    assert collect_sorted_by_id(stored_df) == collect_sorted_by_id(
        with_shards(documents_df, 3)
    )


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.document_fingerprints]
)
def test_query_plan_has_no_python_operators(spark, sample, capsys, query):
    query(spark, sample("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
