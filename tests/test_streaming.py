"""Tests that streaming jobs match the batch SQL results for out-of-order input across micro-batches and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from flatsift import jobs, streaming
from flatsift.plain_sql import build_sql
from flatsift.sources.tables import Table
from flatsift.streaming.running import deduplicate_stream, read_input_stream
from tests.comparing import assert_matches_sql
from tests.deliveries import (
    REGION_RULES,
    add_input_file,
    make_change,
    make_listing,
    generate_dirty_tables,
)

SQL_NAME_BY_JOB = {
    streaming.stream_base_listings: "build_base_listings",
    streaming.stream_clean_listings: "clean_listings",
    streaming.stream_weekly_supply: "weekly_supply",
    streaming.stream_repost_sessions: "repost_sessions",
    streaming.stream_listing_states: "listing_states",
    streaming.stream_quick_withdrawals: "quick_withdrawals",
}


@pytest.fixture
def arriving(deliver):
    """Return an input directory with a third of the dirty rows and a function that appends the next third."""
    tables = generate_dirty_tables(seed=17)
    batches = (
        {name: tables[name][offset::3] for name in ("raw_listings", "listing_changes")}
        for offset in range(3)
    )
    input_dir = deliver(**tables | next(batches))

    def add_next_batch():
        for name, rows in next(batches).items():
            add_input_file(input_dir, name, rows)

    return input_dir, add_next_batch


@pytest.mark.parametrize("stream", SQL_NAME_BY_JOB)
def test_restart_does_not_lose_or_duplicate_rows(spark, arriving, target, stream):
    input_dir, add_next_batch = arriving
    add_next_batch()
    stream(spark, input_dir, target=target, files_per_batch=1)
    add_next_batch()
    assert_matches_sql(
        stream(spark, input_dir, target=target),
        input_dir,
        build_sql(SQL_NAME_BY_JOB[stream]),
    )


@pytest.mark.parametrize(
    "stream",
    [
        stream
        for stream in SQL_NAME_BY_JOB
        if stream is not streaming.stream_listing_states
    ],
)
def test_stream_resumes_when_region_rules_exceed_single_expression_limit(
    spark, arriving, target, stream
):
    input_dir, add_next_batch = arriving
    stream(spark, input_dir, target=target)
    extra_rules = [
        {**REGION_RULES[1], "rule_id": 100 + i, "match_text": f"<{i}>"}
        for i in range(1_001)
    ]
    add_input_file(input_dir, "region_rules", extra_rules)
    add_next_batch()
    add_next_batch()
    assert_matches_sql(
        stream(spark, input_dir, target=target),
        input_dir,
        build_sql(SQL_NAME_BY_JOB[stream]),
    )


@pytest.mark.parametrize(
    ("stream", "last_step"),
    [
        (streaming.stream_base_listings, "store_batch"),
        (streaming.stream_clean_listings, "merge"),
        (streaming.stream_clean_listings, "append"),
        (streaming.stream_repost_sessions, "upsert"),
    ],
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, arriving, target, monkeypatch, stream, last_step
):
    input_dir, add_next_batch = arriving
    stream(spark, input_dir, target=target)
    add_next_batch()
    original_write = getattr(Table, last_step)

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, last_step, write_and_fail)
        stream(spark, input_dir, target=target)
    assert_matches_sql(
        stream(spark, input_dir, target=target),
        input_dir,
        build_sql(SQL_NAME_BY_JOB[stream]),
    )


def test_most_duplicates_are_dropped_before_the_stateful_operator(
    spark, deliver, target
):
    input_dir = deliver(
        raw_listings=[make_listing("robot")] * 30_000 + [make_listing("a")]
    )
    ids_df = deduplicate_stream(
        read_input_stream(spark, input_dir, "raw_listings").select("id"), "id"
    )
    query = ids_df.writeStream.trigger(availableNow=True).start(
        f"{target}/ids", checkpointLocation=f"{target}/progress"
    )
    query.awaitTermination()
    assert sorted(row.id for row in spark.read.parquet(f"{target}/ids").collect()) == [
        "a",
        "robot",
    ]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_ingests_files_regardless_of_age(spark, deliver, target):
    input_dir = deliver(raw_listings=[make_listing("a")])
    streaming.stream_base_listings(spark, input_dir, target=target)
    os.utime(
        add_input_file(
            input_dir, "raw_listings", [make_listing("restored from a backup")]
        ),
        (10**9, 10**9),
    )
    assert streaming.stream_base_listings(spark, input_dir, target=target).count() == 2


def test_late_listing_merges_two_sessions(spark, deliver, target):
    input_dir = deliver(
        raw_listings=[
            make_listing("a", posted="2021-01-01"),
            make_listing("c", posted="2021-03-02"),
        ]
    )
    assert (
        streaming.stream_repost_sessions(spark, input_dir, target=target).count() == 2
    )
    add_input_file(input_dir, "raw_listings", [make_listing("b", posted="2021-01-31")])
    [session] = streaming.stream_repost_sessions(
        spark, input_dir, target=target
    ).collect()
    assert (str(session.first_date), str(session.last_date), session.listings) == (
        "2021-01-01",
        "2021-03-02",
        3,
    )


def test_restart_with_more_salts_does_not_lose_withdrawals(spark, deliver, target):
    input_dir = deliver(raw_listings=[make_listing("a")])
    streaming.stream_quick_withdrawals(spark, input_dir, target=target, salts=1)
    add_input_file(
        input_dir,
        "listing_changes",
        [make_change(i, "delete", "2021-02-11", {"id": "a"}) for i in range(20)],
    )
    assert (
        streaming.stream_quick_withdrawals(
            spark, input_dir, target=target, salts=8
        ).count()
        == 20
    )


def test_stream_reads_single_file_table(spark, sample):
    input_dir = sample("sf0.001")
    assert_matches_sql(
        streaming.stream_base_listings(spark, input_dir),
        input_dir,
        build_sql("build_base_listings"),
    )


def test_stream_rejects_main_table_built_by_batch_job(spark, deliver, target):
    input_dir = deliver(raw_listings=[make_listing("a")])
    jobs.clean_listings(spark, input_dir, target=target)
    with pytest.raises(ValueError, match="not built by this stream"):
        streaming.stream_clean_listings(spark, input_dir, target=target)
