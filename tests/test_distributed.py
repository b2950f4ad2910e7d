"""Compare the skew-resistant operations with their standard equivalents on data with a hot key."""

import random
import statistics
from collections import defaultdict
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.components import connected_components
from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.medians import rank_values, summarize
from flatsift.distributed.scratch import scratch_table
from flatsift.distributed.sliced_window import SLICE_COLUMN, SlicedWindow
from flatsift.distributed.votes import mode_per_group
from flatsift.sources.inline import create_inline_table
from tests.comparing import assert_same_rows


def largest_group_share(df, group_col):
    sizes = [
        size
        for _, size in df.withColumn("group", group_col)
        .groupBy("group")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 100)
    return spark.range(num_rows, numPartitions=64).withColumn("key", key)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    paths = scratch_table(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths
    assert all(
        urlparse(path).path.startswith(urlparse(checkpoint_dir).path) for path in paths
    )


def test_with_columns_once_uses_original_column_values(spark):
    swapped_df = with_columns_once(
        create_inline_table(spark, [(1, None)], "a int, b int"),
        {"a": col("b"), "b": col("a")},
    )
    assert [row.asDict() for row in swapped_df.collect()] == [{"a": None, "b": 1}]


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    assert SkewAwareLookup(spark.range(1_000)).fits_broadcast
    assert not SkewAwareLookup(
        spark.range(100).withColumn("text", repeat(lit("x"), 1_000_000))
    ).fits_broadcast


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    df = make_skewed_df(spark, 2_000)
    lookup_df = spark.range(90).select(
        (col("id") % 60).alias("key"), col("id").alias("fact")
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_distributes_identical_rows_across_partitions(spark):
    joined_df = lookup_join(
        make_skewed_df(spark, 20_000).select("key"),
        spark.range(100).toDF("key"),
        ["key"],
    )
    assert largest_group_share(joined_df, spark_partition_id()) < 0.25


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sliced_window_matches_standard_window_and_splits_hot_key(spark):
    df = make_skewed_df(spark, 3_000).dropna().withColumn("value", F.hash("id"))
    window = SlicedWindow(["key"], ["value", "id"])
    value = col("value")
    sliced_df = window.slice(df)
    assert largest_group_share(sliced_df, col(SLICE_COLUMN)) < 0.25

    result_df = window.with_lead(
        window.with_lag(window.with_row_number(sliced_df, "n"), "before", value),
        "after",
        value,
    )
    standard_window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = df.select(
        "id",
        *[
            expr.over(standard_window)
            for expr in (row_number(), lag(value), lead(value))
        ],
    )
    assert_same_rows(
        result_df.select("id", "n", "before", "after").collect(), expected_df.collect()
    )


def test_summary_statistics_are_exact(spark):
    rng = random.Random(5)
    samplers = [
        lambda: None,
        lambda: 0.0,
        lambda: 5.0,
        lambda: rng.uniform(-9, 9),
        lambda: 1e15 + rng.randrange(9),
    ]
    keys = ["hot"] * 600 + [None] * 7 + [f"k{rng.randrange(120)}" for _ in range(400)]
    rows = [(key, rng.choice(samplers)(), 100 + rng.random()) for key in keys]
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)

    def compute_stats(values):
        non_null = [value for value in values if value is not None]
        return (
            (len(non_null), statistics.fmean(non_null), statistics.median(non_null))
            if non_null
            else (None,) * 3
        )

    df = create_inline_table(spark, rows, "key string, x double, y double")
    result_df = summarize(df, ["key"], a=col("x"), b=col("y")).select(
        "key", "a.*", "b.*"
    )
    expected = [
        (key, *compute_stats(x for x, _ in pairs), *compute_stats(y for _, y in pairs))
        for key, pairs in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_summarize_and_rank_values_each_evaluate_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = (
        make_skewed_df(spark, 1_000)
        .coalesce(2)
        .mapInArrow(count_rows, "id bigint, key bigint")
    )
    summarize(df, ["key"], x=col("id")).join(
        rank_values(df, ["key"], "id"), "key"
    ).collect()
    assert row_counter.value == 2_000


def test_rank_values_distinguishes_bigints_beyond_double_precision(spark):
    values = [-3, 0, 0, 7, 7, 7, 2**62, 2**62 + 1]
    ranked_df = rank_values(
        create_inline_table(
            spark, [("k", value) for value in values], "key string, x bigint"
        ),
        ["key"],
        "x",
    )
    assert_same_rows(
        ranked_df.collect(),
        [("k", value, values.index(value), len(values)) for value in set(values)],
    )


def test_mode_per_group_ignores_nulls_and_breaks_ties_by_value(spark):
    rows = [
        ("k", None),
        ("k", None),
        ("k", None),
        ("k", "b"),
        ("k", "b"),
        ("k", "B"),
        ("k", "B"),
        ("k", "A"),
    ]
    mode_df = mode_per_group(
        create_inline_table(spark, rows, "key string, value string"), ["key"], "value"
    )
    assert_same_rows(mode_df.collect(), [("k", "B", 2)])


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = [(node, node + 1) for node in range(500)]
    star = [(node, 1_000) for node in range(1_001, 3_000)]
    degenerate = [(-1, -2), (-2, -1), (-1, -2), (-5, -5), (-6, None)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_inline_table(spark, chain + star + degenerate, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(range(501)),
        set(range(1_000, 3_000)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
