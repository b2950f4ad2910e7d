"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from flatsift import reports
from flatsift.jobs import ingest
from flatsift.operators.reposts import get_superseded_listings
from flatsift.plain_sql import build_sql
from flatsift.plans.cleaning import Cleaning
from flatsift.plans.market import MarketData
from flatsift.session import overridden
from tests.comparing import assert_matches_sql, get_shuffle_row_counts
from tests.deliveries import make_listing


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_scans_and_shuffles_listings_once_without_python_udfs(
    spark, messy, plan_of
):
    plan = plan_of(Cleaning(spark, messy).cleaned)
    assert plan.count("raw_listings.parquet") == 1
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len([keys for keys in shuffle_keys if not keys.startswith("id#")]) == 1
    assert "Python" not in plan


def test_reposts_are_partially_deduplicated_before_shuffle(spark, messy, plan_of):
    pre_shuffle_plan = plan_of(Cleaning(spark, messy).deduplicated).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_filters_are_pushed_down_to_scan(spark, messy, plan_of):
    plan = plan_of(reports.report_listings_on_date(spark, messy))
    for pushed_filter in (
        "GreaterThanOrEqual(createdat,2019-01-01)",
        "GreaterThanOrEqual(createdat,2021)",
        "LessThanOrEqual(createdat,2021-13)",
        "In(data_offertype",
    ):
        assert pushed_filter in plan


def test_descriptions_are_shuffled_only_when_selected(spark, messy, plan_of):
    post_shuffle_plan = plan_of(
        Cleaning(spark, messy).cleaned.drop("Description")
    ).partition("Exchange")[0]
    assert "Description" not in post_shuffle_plan


def test_codegen_methods_are_below_jit_size_limit(spark, messy, capsys):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        Cleaning(spark, messy).cleaned.explain("codegen")
        Cleaning(spark, messy).cleaned.select("Region", "PricePerM2").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_downstream_filters_do_not_duplicate_area_regexes(spark, messy, plan_of):
    filtered_df = Cleaning(spark, messy).assessed.filter(
        "layout OR undersized OR PricePerM2 > 1000"
    )
    assert plan_of(filtered_df).count("regexp_extract(") == 3


def test_unused_columns_are_pruned(spark, messy, plan_of):
    assert "data_url" not in plan_of(
        Cleaning(spark, messy).cleaned.select("Region", "District", "PricePerM2")
    )


@pytest.fixture
def mostly_ordinary(deliver):
    """Create 2,000 valid listings, duplicates of 10 of them, and 20 listings that need an area repair."""
    valid = [make_listing(f"a{i}", title=i) for i in range(2_000)]
    undersized = [
        make_listing(f"b{i}", title=i, area=5, description="3 m², 50 m²")
        for i in range(20)
    ]
    exemptions = [{"id": "b0", "repair_name": "undersized"}]
    return deliver(
        raw_listings=valid + undersized + valid[:10], repair_exemptions=exemptions
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_repair_candidates_are_reshuffled_without_broadcasts(
    spark, mostly_ordinary
):
    cleaned_df = Cleaning(spark, mostly_ordinary).cleaned
    assert_matches_sql(cleaned_df, mostly_ordinary, build_sql("clean_listings"))
    assert get_shuffle_row_counts(cleaned_df, carrying="Description") == [20, 2_020]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_reports_do_not_shuffle_unique_listings(spark, mostly_ordinary):
    cleaning = Cleaning(spark, mostly_ordinary)
    assert (
        20
        <= sum(
            get_shuffle_row_counts(
                get_superseded_listings(cleaning.base), carrying="Description"
            )
        )
        < 60
    )
    assert (
        20
        <= sum(
            get_shuffle_row_counts(
                ingest._flag_suspect_rows(cleaning.raw), carrying="data_description"
            )
        )
        < 60
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sliced_row_numbering_of_hot_offers_matches_sql(spark, messy):
    assert_matches_sql(
        get_superseded_listings(Cleaning(spark, messy).base, hot_offer_rows=2),
        messy,
        build_sql("report_duplicates"),
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.report_unresolved_area,
        reports.report_oversized_area,
        reports.report_undersized_area,
        reports.report_layout_mismatch,
        reports.report_huge_apartments,
        reports.report_unit_prices,
        reports.report_overpriced_sales,
        reports.report_overpriced_rents,
        reports.report_listings_on_date,
        lambda spark, folder: MarketData(spark, folder).apartments,
    ],
)
def test_apartment_type_filter_is_pushed_down_to_scan(spark, messy, plan_of, job):
    assert "StringStartsWith(data_type,apartment)" in plan_of(job(spark, messy))


def test_other_property_type_with_colliding_fingerprint_supersedes_apartment(
    spark, deliver
):
    overpriced = {"price": 50_000_000, "area": 54}
    colliding_type = "apartment-sale-54-50000000-2021-Brno-Brno-Jihomoravský kraj"
    superseded = make_listing(
        "a", title="sale-54-50000000-2021-Brno-Brno-Jihomoravský kraj-x", **overpriced
    )
    rows = [
        superseded,
        make_listing(
            "b", kind=colliding_type, title="x", posted="2021-03-01", **overpriced
        ),
        make_listing("c", **overpriced),
    ]
    assert [
        row.Id
        for row in reports.report_overpriced_sales(
            spark, deliver(raw_listings=rows)
        ).collect()
    ] == ["c"]
