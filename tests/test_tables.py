from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import LongType

from flatsift import files, schemas
from flatsift.distributed import lookup
from flatsift.session import overridden
from flatsift.sources import tables
from flatsift.sources.inline import create_inline_table
from flatsift.sources.tables import BY_POSTING_YEAR, Table
from tests.comparing import assert_same_rows, get_parquet_mtimes

COLUMNS = schemas.CLEAN_LISTINGS[:2]


@pytest.fixture
def rows(spark):
    return lambda **year_by_id: create_inline_table(
        spark, [(key, date(year, 1, 1)) for key, year in year_by_id.items()], COLUMNS
    )


@pytest.fixture
def table(spark, target, rows):
    return Table(spark, target, "listings").replace(
        rows(a=2020, b=2021, c=2021, d=2022), BY_POSTING_YEAR
    )


def read_ids_and_years(table):
    return sorted((row.Id, row.Date.year) for row in table.read().collect())


def test_replace_removes_stale_partitions_in_dynamic_overwrite_mode(spark, table, rows):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert read_ids_and_years(table.replace(rows(z=2024), BY_POSTING_YEAR)) == [
            ("z", 2024)
        ]


def test_empty_table_preserves_schema(table, rows):
    stored_df = table.replace(rows(), BY_POSTING_YEAR).read()
    assert (stored_df.schema, stored_df.count()) == (COLUMNS, 0)


def test_failed_replace_does_not_modify_or_create_table(spark, table, rows):
    rows_before = read_ids_and_years(table)
    new_table = Table(spark, table.target, "new")
    for target_table in (table, new_table):
        with pytest.raises(Exception, match="stopped"):
            target_table.replace(
                rows(z=2024)
                .repartition(2)
                .withColumn("x", raise_error(lit("stopped")).cast("int"))
            )
    assert read_ids_and_years(table) == rows_before
    with pytest.raises(FileNotFoundError):
        new_table.read()


WRITE_OPERATIONS = {
    "merge": lambda table, rows: table.merge(rows(a=1, b=1).select("Id"), rows(a=2022)),
    "replace_year": lambda table, rows: table.replace_year(2021, rows(c=2021, e=2021)),
    "replace": lambda table, rows: table.replace(rows(a=2022, z=2023), BY_POSTING_YEAR),
}


@pytest.mark.parametrize("name", WRITE_OPERATIONS)
def test_operation_is_atomic_and_retryable_on_failure_after_any_write(
    spark, target, rows, monkeypatch, name
):
    def create_table(table_name):
        return Table(spark, target, table_name).replace(
            rows(a=2020, b=2021, c=2021, d=2022).coalesce(1), BY_POSTING_YEAR
        )

    def inject_failure(original_write, remaining_writes):
        def write_and_maybe_fail(*args):
            original_write(*args)
            if next(remaining_writes) <= 0:
                raise RuntimeError("stopped")

        return write_and_maybe_fail

    reference_table = create_table("undisturbed")
    rows_before = read_ids_and_years(reference_table)
    WRITE_OPERATIONS[name](reference_table, rows)
    for allowed_writes in count():
        table, remaining_writes = create_table(f"after_{allowed_writes}"), count(
            allowed_writes, -1
        )
        with monkeypatch.context() as patch, suppress(RuntimeError):
            patch.setattr(
                tables,
                "_overwrite",
                inject_failure(tables._overwrite, remaining_writes),
            )
            patch.setattr(
                files, "write_json", inject_failure(files.write_json, remaining_writes)
            )
            WRITE_OPERATIONS[name](table, rows)
            break
        assert read_ids_and_years(table) in (
            rows_before,
            read_ids_and_years(reference_table),
        )
        WRITE_OPERATIONS[name](table, rows)
        parquet_rows = sorted(
            (row.Id, row.year) for row in spark.read.parquet(table.path).collect()
        )
        assert (
            read_ids_and_years(table)
            == parquet_rows
            == read_ids_and_years(reference_table)
        )
    assert allowed_writes >= 3


def test_append_matches_columns_by_name_and_casts_them(spark, table):
    table.recreate(COLUMNS).append(
        create_inline_table(spark, [("2019-1-01", 7)], "Date string, Id int")
    )
    assert read_ids_and_years(table.create_if_absent(COLUMNS)) == [("7", 2019)]


def test_add_column_is_idempotent_and_defaults_to_null(table):
    mtimes_before = get_parquet_mtimes(table.path)
    evolved_df = table.add_column("n", LongType()).add_column("n", LongType()).read()
    assert evolved_df.columns == ["Id", "Date", "n"]
    assert [row.n for row in evolved_df.collect()] == [None] * 4
    assert get_parquet_mtimes(table.path) == mtimes_before
    assert sorted(
        row.n for row in table.update({"n": F.year("Date")}).read().collect()
    ) == [2020, 2021, 2021, 2022]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table, rows):
    mtimes_before = get_parquet_mtimes(f"{table.path}/year=2020")
    insert_df = rows(b=2023)
    keys_df = rows(b=1, d=1, unknown=1).select("Id")
    assert table.merge(delete=keys_df, insert=insert_df) == 2
    table.merge(delete=keys_df, insert=insert_df)
    assert read_ids_and_years(table) == [("a", 2020), ("b", 2023), ("c", 2021)]
    assert get_parquet_mtimes(f"{table.path}/year=2020") == mtimes_before


def test_failed_update_leaves_table_unchanged(table):
    rows_before = read_ids_and_years(table)
    with pytest.raises(Exception, match="stopped"):
        table.update(
            {
                "Id": when(col("Id") == "d", raise_error(lit("stopped"))).otherwise(
                    "changed"
                )
            }
        )
    assert read_ids_and_years(table) == rows_before


def test_replace_year_with_no_matching_rows_empties_partition(table, rows):
    assert read_ids_and_years(table.replace_year(2021, rows(elsewhere=2020))) == [
        ("a", 2020),
        ("d", 2022),
    ]


def test_single_row_upsert_rewrites_one_file_in_partition(spark, target):
    df = spark.range(800, numPartitions=8).select(
        col("id").alias("Id"), lit(date(2021, 1, 1)).alias("Date")
    )
    table = Table(spark, target, "listings").replace(df, BY_POSTING_YEAR)
    mtimes_before = get_parquet_mtimes(table.path)
    table.upsert(df.filter("Id = 5"), ["Id"])
    mtimes_after = get_parquet_mtimes(target)
    assert (len(mtimes_before), len(mtimes_before.items() & mtimes_after.items())) == (
        8,
        7,
    )
    assert {Path(path).parent for path in mtimes_after} == {
        Path(path).parent for path in mtimes_before
    }
    assert table.read().count() == 800


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_upsert_avoids_full_table_shuffle_and_file_fragmentation(
    spark, target, monkeypatch
):
    df = spark.range(8_000, numPartitions=8).select(
        col("id").alias("Id"), lit(date(2021, 1, 1)).alias("Date")
    )
    table = Table(spark, target, "listings").replace(df, BY_POSTING_YEAR)
    shuffled_row_counts = []
    original_join = lookup._salted_join

    def spy_join(stored_df, *args):
        shuffled_row_counts.append(stored_df.count())
        return original_join(stored_df, *args)

    monkeypatch.setattr(lookup, "_salted_join", spy_join)
    table.upsert(df.filter("Id % 10 = 0"), ["Id"])
    assert_same_rows(table.read().collect(), df.collect())
    assert 800 <= max(shuffled_row_counts) < 1_000
    assert len(get_parquet_mtimes(table.path)) <= 3 * 8


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_merge_handles_null_duplicate_and_narrower_typed_keys(spark, target):
    df = create_inline_table(
        spark,
        [(key, date(2021, 1, 1)) for key in (1, 1, 2, 2, None, None)],
        "Id bigint, Date date",
    )
    table = Table(spark, target, "listings").replace(df.coalesce(1), BY_POSTING_YEAR)
    keys_df = create_inline_table(spark, [(1,), (1,), (None,), (9,)], "Id int")
    assert (
        table.merge(keys_df.limit(0)),
        table.merge(keys_df),
        table.merge(keys_df),
    ) == (0, 2, 0)
    assert_same_rows(
        table.read().select("Id").collect(), [(2,), (2,), (None,), (None,)]
    )
