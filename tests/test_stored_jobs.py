"""What the batch jobs leave in the target, and how they behave when run again."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatsift import jobs
from flatsift.jobs.build import UNDATED_TABLE
from flatsift.jobs.publish import read_dashboard_folder
from flatsift.plain_sql import build_sql
from flatsift.settings import DEFAULT_SETTINGS
from flatsift.sources.delivery import SchemaError
from flatsift.sources.tables import MAIN_TABLE, Table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    open_delivery,
)
from tests.deliveries import (
    add_input_file,
    make_change,
    make_listing,
    generate_dirty_tables,
)


def test_rebuilding_twice_doubles_nothing(spark, sample, target):
    folder = sample("sf0.001")
    jobs.rebuild_all_tables(spark, folder, target=target)
    assert_matches_sql(
        jobs.rebuild_all_tables(spark, folder, target=target),
        folder,
        build_sql("rebuild_all_tables"),
    )


def test_a_delivery_that_lacks_a_column_is_refused_before_anything_is_written(
    spark, deliver, target
):
    folder = deliver(raw_listings=[make_listing("a")])
    pq.write_table(
        pa.table({"KRAJ": ["x"], "rok": [2021]}),
        f"{folder}/raw_wages.parquet/part-0000.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="raw_wages lacks sledovane_obdobi_mesicni_mzda:string, rok:string",
    ):
        jobs.rebuild_all_tables(spark, folder, target=target)
    assert not Path(target).exists()


def test_undated_rows_are_set_aside_and_the_delivery_is_unchanged(
    spark, deliver, target
):
    folder = deliver(
        raw_listings=[
            make_listing("a"),
            make_listing("b", posted="včera"),
            make_listing("c", posted=None),
        ]
    )
    before = get_parquet_mtimes(folder)
    assert [
        row.Id
        for row in jobs.build_base_listings(spark, folder, target=target).collect()
    ] == ["a"]
    assert sorted(
        row.id for row in Table(spark, target, UNDATED_TABLE).read().collect()
    ) == ["b", "c"]
    assert get_parquet_mtimes(folder) == before


def test_staged_cleaning_keeps_finished_stages_and_redoes_a_half_written_one(
    spark, messy, target
):
    jobs.clean_in_stages(spark, messy, target=target, last_stage=3)
    finished = get_parquet_mtimes(f"{target}/stages")
    spark.range(5).write.parquet(f"{target}/stages/repaired")

    summary = jobs.clean_in_stages(spark, messy, target=target)
    assert [row.run_no for row in summary.orderBy("stage_no").collect()] == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert finished.items() <= get_parquet_mtimes(f"{target}/stages").items()
    assert_matches_sql(
        Table(spark, target, MAIN_TABLE).read(), messy, build_sql("clean_listings")
    )


def test_staged_cleaning_starts_over_when_the_settings_change(spark, deliver, target):
    folder = deliver(raw_listings=[make_listing("a")])
    stricter = replace(DEFAULT_SETTINGS, min_sale_price=9_000_000)
    assert (
        jobs.clean_in_stages(spark, folder, target=target, last_stage=1)
        .first()
        .row_count
        == 1
    )
    assert (
        jobs.clean_in_stages(
            spark, folder, target=target, last_stage=1, settings=stricter
        )
        .first()
        .row_count
        == 0
    )


def test_refreshing_as_the_feed_grows_equals_a_rebuild(spark, deliver, target):
    tables = generate_dirty_tables(seed=11)
    feed = tables.pop("listing_changes")
    folder = deliver(**tables, listing_changes=feed[:160])
    jobs.refresh_clean_listings(spark, folder, target=target)
    add_input_file(folder, "listing_changes", feed[160:])
    refreshed = jobs.refresh_clean_listings(spark, folder, target=target)
    assert_matches_sql(refreshed, folder, build_sql("refresh_clean_listings"))


@pytest.mark.parametrize(
    "job", [jobs.refresh_clean_listings, jobs.merge_listing_changes]
)
def test_a_repeated_feed_rewrites_nothing_and_late_or_altered_raw_files_are_taken_in(
    spark, deliver, target, job
):
    def run():
        assert_matches_sql(
            job(spark, folder, target=target), folder, build_sql(job.__name__)
        )
        return {
            path: written
            for path, written in get_parquet_mtimes(target).items()
            if "/versions/" not in path
        }

    feed = [
        make_change(1, "delete", "2021-06-01", {"id": "b"}),
        make_change(2, "delete", "2021-06-01", {"id": "late"}),
    ]
    folder = deliver(
        raw_listings=[make_listing("a"), make_listing("b", posted="2021-05-01")],
        listing_changes=feed,
    )
    stored = run()
    assert run() == stored
    add_input_file(
        folder,
        "listing_changes",
        [*feed, make_change(3, "upsert", "2021-07-01", make_listing("a"))],
    )
    assert run() == stored

    late = add_input_file(
        folder,
        "raw_listings",
        [
            make_listing("c", posted="2022-01-01"),
            make_listing("late", posted="2021-05-02"),
        ],
    )
    assert stored.items() < run().items()
    pq.write_table(pa.Table.from_pylist([make_listing("d", posted="2021-12-01")]), late)
    run()


def test_merging_changes_searches_the_log_once(spark, messy, target, log_scans):
    assert_matches_sql(
        jobs.merge_listing_changes(spark, messy, target=target),
        messy,
        build_sql("merge_listing_changes"),
    )
    assert len(log_scans) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merging_changes_copes_with_nulls_repeated_ids_and_empty_rows(
    spark, deliver, target
):
    twins = [
        make_listing(key, title=title)
        for key in ("edited", "withdrawn", "left")
        for title in ("A", "A", None)
    ]
    feed = [
        make_change(1, "upsert", "2021-06-01", make_listing("edited", title="B")),
        make_change(2, "delete", "2021-06-01", {"id": "withdrawn"}),
        make_change(3, "upsert", "2021-06-01", {"id": "blank"}),
        make_change(4, "delete", "2021-06-01", {"id": None}),
        make_change(5, "upsert", "2021-06-01", make_listing(None)),
        make_change(6, None, "2021-06-01", {"id": "left"}),
    ]
    folder = deliver(raw_listings=[*twins, {}, {}], listing_changes=feed * 2)
    merged = jobs.merge_listing_changes(spark, folder, target=target).select(
        "id", "data_title"
    )
    assert_same_rows(
        merged.collect(),
        [("edited", "B"), ("left", "A"), ("left", None), ("blank", None), (None, None)],
    )


def test_an_edit_of_equal_size_restarts_staged_cleaning(spark, deliver, target):
    folder, other = (
        deliver(raw_listings=[make_listing("a", price=price)])
        for price in (5_400_000, 6_400_000)
    )
    raw, edited = (
        Path(at, "raw_listings.parquet/part-0000.parquet") for at in (folder, other)
    )
    jobs.clean_in_stages(spark, folder, target=target, last_stage=3)
    assert raw.stat().st_size == raw.write_bytes(edited.read_bytes())
    jobs.clean_in_stages(spark, folder, target=target)
    assert Table(spark, target, MAIN_TABLE).read().first().Price == 6_400_000


def test_backfill_can_empty_a_year_and_leaves_the_files_of_others(
    spark, deliver, target
):
    rows = [
        make_listing("a", posted="2021-05-01"),
        make_listing("b", posted="2022-05-01"),
    ]
    withdrawals = [
        make_change(number, "delete", "2023-01-01", {"id": key})
        for number, key in enumerate("ab")
    ]
    folder = deliver(raw_listings=rows, listing_changes=withdrawals)
    jobs.clean_listings(spark, folder, target=target)
    before = get_parquet_mtimes(f"{target}/{MAIN_TABLE}/year=2021")
    assert [
        row.Id
        for row in jobs.backfill_listing_year(spark, folder, target=target).collect()
    ] == ["a"]
    assert get_parquet_mtimes(f"{target}/{MAIN_TABLE}/year=2021") == before


@pytest.mark.usefixtures("as_on_a_cluster")
def test_published_lists_keep_their_order_across_files(spark, messy, target):
    summary = jobs.publish_review_reports(spark, messy, target=target)
    assert_matches_sql(summary, messy, build_sql("publish_review_reports"))
    files = sorted(get_parquet_mtimes(f"{target}/review/report_unit_prices"))
    stored = [key for path in files for key in pq.read_table(path)["Id"].to_pylist()]
    assert len(files) > 1
    assert stored == [
        row[0]
        for row in open_delivery(messy).sql(build_sql("report_unit_prices")).fetchall()
    ]


def test_a_new_export_leaves_no_stale_folder(spark, deliver, target):
    jobs.export_dashboard_folders(
        spark,
        deliver(raw_listings=[make_listing("gone", posted="2020-01-01")]),
        target=target,
    )
    folder = deliver(
        raw_listings=[make_listing("a"), make_listing("b", district="Praha")]
    )
    jobs.export_dashboard_folders(spark, folder, target=target)

    folders = sorted(
        str(Path(path).parent.relative_to(target)).rpartition("-")[0]
        for path in get_parquet_mtimes(target)
    )
    assert folders == [
        f"dashboard/year=2021/region_key={name}"
        for name in ("hlavni-mesto-praha", "jihomoravsky-kraj")
    ]
    shown = read_dashboard_folder(spark, target, 2021, "Hlavní město Praha")
    assert [(row.Id, row.Region) for row in shown.collect()] == [
        ("b", "Hlavní město Praha")
    ]
