"""Tests for reports with no single SQL equivalent: approximations, sampling and sensitivity analysis."""

import pytest

from flatsift import reports
from flatsift.plain_sql import build_sql
from flatsift.reports.delivery_quality import OFFER_SKETCHES_TABLE
from flatsift.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_same_rows, open_delivery
from tests.deliveries import add_input_file, make_listing, generate_dirty_tables


def test_price_floor_sensitivity_matches_cleaning_per_floor(spark, deliver):
    tables = generate_dirty_tables(seed=13)
    # Synthetic listings whose fingerprints collide although their prices differ; the cheaper one is newer.
    tables["raw_listings"] += [
        make_listing(
            "dear", kind="x", price=2_600_000, city="c-sale-54-1600000-2021-Brno"
        ),
        make_listing(
            "cheap",
            kind="x-sale-54-2600000-2021-c",
            price=1_600_000,
            posted="2021-03-01",
        ),
    ]
    input_dir = deliver(**tables)
    floors_sql = "WHEN 'rent' THEN 4000 WHEN 'sale' THEN 2000000 END"
    assert floors_sql in build_sql("clean_listings")
    floor_queries = [
        f"""SELECT {percent} AS floor_percent, offerType, Region, count(*) AS listings,
                median(PricePerM2::DOUBLE) AS median_unit_price
            FROM ({build_sql("clean_listings").replace(floors_sql, f"{floors_sql} * {percent} / 100")}) GROUP BY ALL"""
        for percent in (50, 75, 100, 125, 150)
    ]
    assert_matches_sql(
        reports.price_floor_sensitivity(spark, input_dir),
        input_dir,
        " UNION ALL ".join(floor_queries),
    )


def test_distinct_offers_are_estimated_from_stored_sketches(spark, sample, target):
    input_dir = sample("sf0.1")
    exact_counts = open_delivery(input_dir, "numbered_reposts").sql("""
        SELECT 'portal', year("Date"), coalesce(Source, ''), count(*), count(DISTINCT calculated)
        FROM numbered_reposts GROUP BY ALL
        UNION ALL SELECT 'all', year("Date"), '', count(*), count(DISTINCT calculated)
        FROM numbered_reposts GROUP BY ALL
    """)
    estimated_df = reports.approx_distinct_offers(spark, input_dir, target=target)
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.03) for row in exact_counts.fetchall()
    }
    assert {row[:4]: row[4] for row in estimated_df.collect()} == expected
    assert (
        max(
            len(row.sketch)
            for row in Table(spark, target, OFFER_SKETCHES_TABLE).read().collect()
        )
        < 17_000
    )


def test_finds_frequent_addresses_in_high_cardinality_data(spark, deliver):
    input_dir = deliver()
    for part in range(4):
        frequent = ["Brno"] * 1_000 + [" ŽLUTÁ 1", "žlutá 1 "] * 4 + ["Vzácná 1"] * 7
        rare = [f"Ulice {part}/{i}" for i in range(4_000 - len(frequent))]
        addresses = [*frequent, *rare, " ", "", None]
        add_input_file(
            input_dir,
            "raw_listings",
            [make_listing(str(address), address=address) for address in addresses],
        )
    assert_same_rows(
        reports.approx_frequent_addresses(spark, input_dir).collect(),
        [("brno", 4_000), ("žlutá 1", 32)],
    )


def test_review_sample_is_stratified_and_deterministic_per_seed(spark, messy, deliver):
    db = open_delivery(messy, "explain_listing_outcomes")
    population = db.sql("""
        SELECT o.Id, outcome, data_title, count(*) OVER (PARTITION BY outcome)
        FROM explain_listing_outcomes o JOIN (SELECT DISTINCT id, data_title FROM raw_listings) USING (Id)
    """).fetchall()
    sampled_rows = {tuple(row) for row in reports.review_sample(spark, messy).collect()}
    assert sampled_rows <= set(population)
    for outcome, stratum_size in {(row[1], row[3]) for row in population}:
        assert len({row[0] for row in sampled_rows if row[1] == outcome}) == min(
            stratum_size, 20
        )

    tables = generate_dirty_tables(seed=7)
    reordered_dir = deliver(
        **tables | {"raw_listings": tables["raw_listings"][::-1] * 2}
    )
    assert {
        tuple(row) for row in reports.review_sample(spark, reordered_dir).collect()
    } == sampled_rows
    assert {
        tuple(row) for row in reports.review_sample(spark, messy, seed=1).collect()
    } != sampled_rows


def test_profile_raw_columns_handles_empty_table(spark, deliver):
    profile_df = reports.profile_raw_columns(spark, deliver()).drop("column_name")
    assert_same_rows(profile_df.collect(), [(0, 0, 0, 0, None, None, 0)] * 16)
