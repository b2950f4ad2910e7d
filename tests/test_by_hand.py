"""Check analyses and reports against hand-computed values on small sets of listings."""

import math
from datetime import date, datetime

import pytest

from flatsift import analytics, jobs, reports, schemas
from flatsift.jobs.currencies import CONVERTED_TABLE
from flatsift.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.deliveries import make_change, make_listing, write_delivery

SOUTH = "Jihomoravský kraj"
PRAGUE = "Hlavní město Praha"


def table(name, rows):
    return [
        dict(zip(schemas.INPUT_SCHEMAS[name].names, row, strict=True)) for row in rows
    ]


def feed(*events):
    """Build a change feed from (timestamp, row) pairs. A full row is an upsert and a bare ID is a delete."""
    return [
        (
            make_change(i, "delete", ts, {"id": row})
            if isinstance(row, str)
            else make_change(i, "upsert", ts, row)
        )
        for i, (ts, row) in enumerate(events)
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write a dataset of 50 m² apartments. The wage is 40,000 in 2019, 44,000 in 2020 and unknown in 2021."""
    offers = [
        ("a", "sale", "2019-01-01", 3_000_000, "1+kk"),
        ("b", "sale", "2019-01-02", 4_200_000, "2+kk"),
        ("c", "sale", "2020-01-10", 5_400_000, "5+1"),
        ("d", "sale", "2021-01-10", 8_100_000, "atypický"),
        ("r", "rent", "2019-01-05", 12_000, "2+kk"),
        ("s", "rent", "2019-01-06", 18_000, "2+kk"),
        ("t", "rent", "2021-01-06", 27_000, "3+kk"),
    ]
    wages = [
        ("39000", 2019),
        ("41000", 2019),
        ("41000", 2019),
        ("44000", 2020),
        ("x", 2021),
    ]
    inflation = [
        ("2019-1-01", 2019, 1, 2.0, 1.0),
        ("2020-1-01", 2020, 1, 3.0, 1.2),
        ("2020-2-01", 2020, 2, 5.0, 1.3),
    ]
    return write_delivery(
        tmp_path_factory.mktemp("market"),
        raw_listings=[
            make_listing(
                listing_id,
                offer=offer,
                posted=posted,
                price=price,
                layout=layout,
                area=50,
                title="Byt",
            )
            for listing_id, offer, posted, price, layout in offers
        ],
        raw_wages=table(
            "raw_wages",
            [("Jihomoravský_kraj", wage, f"rok_{year}") for wage, year in wages],
        ),
        raw_inflation=table("raw_inflation", inflation),
    )


# Expected rows for each analysis on the `market` fixture, excluding the Region column.
EXPECTED = {
    analytics.enrich_wages_and_inflation: [
        ("a", date(2019, 1, 1), 3_000_000, 40_000.0, 1.0, 3e6, 60_000.0, 75.0),
        ("b", date(2019, 1, 2), 4_200_000, 40_000.0, 1.0, 4.2e6, 84_000.0, 105.0),
        ("c", date(2020, 1, 10), 5_400_000, 44_000.0, 1.2, 4.5e6, 90_000.0, 1350 / 11),
        ("d", date(2021, 1, 10), 8_100_000, None, None, None, None, None),
        ("r", date(2019, 1, 5), 12_000, 40_000.0, 1.0, 12_000.0, 240.0, 0.3),
        ("s", date(2019, 1, 6), 18_000, 40_000.0, 1.0, 18_000.0, 360.0, 0.45),
        ("t", date(2021, 1, 6), 27_000, None, None, None, None, None),
    ],
    analytics.purchase_affordability: [
        (2019, "apartment", 2, 3.6e6, 72_000.0, 40_000.0, 7.5, 1.8),
        (2020, "apartment", 1, 5.4e6, 108_000.0, 44_000.0, 450 / 44, 108 / 44),
        (2021, "apartment", 1, 8.1e6, 162_000.0, None, None, None),
    ],
    analytics.rent_burden: [
        (2019, 2, 15_000.0, 40_000.0, 0.375, 1, 50.0),
        (2021, 1, 27_000.0, None, None, None, None),
    ],
    analytics.price_and_wage_growth: [
        ("sale", 2019, 72_000.0, None, None, None, 2.0),
        ("sale", 2020, 108_000.0, 1.5, 1.1, 15 / 11, 4.0),
        ("sale", 2021, 162_000.0, 1.5, None, None, None),
        ("rent", 2019, 300.0, None, None, None, 2.0),
        ("rent", 2021, 540.0, None, None, None, None),
    ],
    analytics.regional_monthly_prices: [
        ("sale", "apartment", date(2019, 1, 1), 2, 72_000.0, 72_000.0, 3.6e6, 72_000.0),
        (
            "sale",
            "apartment",
            date(2020, 1, 1),
            1,
            108_000.0,
            108_000.0,
            5.4e6,
            90_000.0,
        ),
        ("sale", "apartment", date(2021, 1, 1), 1, 162_000.0, 162_000.0, 8.1e6, None),
        ("rent", "apartment", date(2019, 1, 1), 2, 300.0, 300.0, 15_000.0, 300.0),
        ("rent", "apartment", date(2021, 1, 1), 1, 540.0, 540.0, 27_000.0, None),
    ],
    analytics.gross_rental_yield: [
        ("Brno", 2019, 2, 2, 300.0, 72_000.0, 0.05),
        ("Brno", 2020, 0, 1, None, 108_000.0, None),
        ("Brno", 2021, 1, 1, 540.0, 162_000.0, 0.04),
    ],
    analytics.layout_price_matrix: [
        ("sale", 2019, 2, 3e6, 4.2e6, None, None, None),
        ("sale", 2020, 1, None, None, None, 5.4e6, None),
        ("sale", 2021, 1, None, None, None, None, 8.1e6),
        ("rent", 2019, 2, None, 15_000.0, None, None, None),
        ("rent", 2021, 1, None, None, 27_000.0, None, None),
    ],
    analytics.mix_adjusted_price_index: [
        ("sale", date(2019, 1, 1), 1, 2, 100.0),
        ("sale", date(2020, 1, 1), 1, 1, 150.0),
        ("sale", date(2021, 1, 1), 1, 1, 225.0),
        ("rent", date(2019, 1, 1), 1, 2, 100.0),
        ("rent", date(2021, 1, 1), 1, 1, 180.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_analysis_returns_expected_rows_for_small_market(spark, market, job):
    assert_same_rows(job(spark, market).drop("Region").collect(), EXPECTED[job])


def test_summary_cube_totals_each_offer_type(spark, market):
    cube_df = analytics.market_summary_cube(spark, market)
    totals_df = cube_df.filter(
        "coalesce(Region, string(year), propertyType) IS NULL"
    ).drop("Region", "year", "propertyType")
    assert_same_rows(
        totals_df.collect(),
        [("sale", 4, 5_175_000.0, 50.0, 96_000.0), ("rent", 3, 19_000.0, 50.0, 360.0)],
    )


def test_rolling_window_includes_listing_after_89_days_but_not_90(spark, market):
    sales_df = (
        analytics.rolling_unit_price(spark, market)
        .filter("offerType = 'sale'")
        .drop("Region", "offerType")
    )
    boundary_df = sales_df.filter("day BETWEEN '2019-03-31' AND '2019-12-31'")
    assert_same_rows(
        boundary_df.collect(),
        [(date(2019, 3, 31), 2, 72_000.0), (date(2019, 4, 1), 1, 84_000.0)],
    )


def test_mix_adjusted_index_ignores_shift_towards_expensive_apartments(spark, deliver):
    apartments = [
        (2019, 30, 100_000),
        *[(2019, 100, 50_000)] * 3,
        *[(2020, 30, 110_000)] * 5,
        (2020, 100, 60_000),
    ]
    rows = [
        make_listing(str(i), title=i, posted=f"{y}-02-01", area=a, price=a * p)
        for i, (y, a, p) in enumerate(apartments)
    ]
    index_df = analytics.mix_adjusted_price_index(spark, deliver(raw_listings=rows))
    expected = [
        ("sale", date(2019, 1, 1), 2, 4, 100.0),
        ("sale", date(2020, 1, 1), 2, 6, 116.0),
    ]
    assert_same_rows(index_df.collect(), expected)


def test_price_history_keeps_zero_length_periods_and_skips_unchanged_prices(
    spark, deliver
):
    updates = [
        ("2021-03-01", 100),
        ("2021-03-02", 100),
        ("2021-03-03", 90),
        ("2021-03-03", 80),
    ]
    changes = feed(
        *[(ts, make_listing("a", price=price)) for ts, price in updates],
        ("2021-03-04", "a"),
    )
    march_1, march_3, march_4 = (datetime(2021, 3, day) for day in (1, 3, 4))
    expected = [
        ("a", 1, march_1, march_3, False, 100, None),
        ("a", 2, march_3, march_3, False, 90, -10),
        ("a", 3, march_3, march_4, False, 80, -10),
        ("a", 4, march_4, None, True, None, None),
    ]
    assert_same_rows(
        analytics.listing_price_history(
            spark, deliver(listing_changes=changes)
        ).collect(),
        expected,
    )


def test_price_cuts_exclude_earlier_changes_placeholder_prices_and_other_currencies(
    spark, deliver
):
    changes = feed(
        ("2021-03-01", make_listing("restored", price=4_860_000)),
        ("2021-04-01", make_listing("restored")),
        ("2021-02-10", make_listing("same day", price=3_780_000, currency="Kč")),
        ("2021-02-09", make_listing("earlier", price=4_000_000)),
        ("2021-03-01", make_listing("in euros", price=216_000, currency="EUR")),
        ("2021-03-01", make_listing("in zlotys", price=960_000, currency="PLN")),
        ("2021-03-01", make_listing("on request", price=1)),
    )
    keys = [
        "restored",
        "same day",
        "earlier",
        "in euros",
        "in zlotys",
        "on request",
        "unedited",
        "unedited too",
    ]
    input_dir = deliver(
        raw_listings=[make_listing(key, title=key) for key in keys],
        listing_changes=changes,
    )
    assert_same_rows(
        analytics.price_cut_summary(spark, input_dir).collect(),
        [(SOUTH, "sale", 2021, 8, 0.25, 0.2)],
    )


def test_delete_before_posting_does_not_mask_later_delete(spark, deliver):
    changes = feed(
        ("2021-01-01", "a"),
        ("2021-03-12", "a"),
        ("2021-01-01", "b"),
        ("2021-06-01", "c"),
    )
    rows = [make_listing(key, title=key) for key in "abc"] + [
        make_listing("seen for 60 days", posted="2021-04-02")
    ]
    summary_df = analytics.time_on_market(
        spark, deliver(raw_listings=rows, listing_changes=changes)
    )
    assert_same_rows(summary_df.collect(), [(SOUTH, "sale", 4, 2, 0.75, 0.75, 0.375)])


def test_inventory_tracks_postings_updates_deletes_and_expiry(spark, deliver):
    rows = [
        make_listing("lasts 90 days", posted="2021-01-30"),
        make_listing("a day older", posted="2021-01-29"),
        make_listing("moves", posted="2021-02-01", price=3_000_000),
    ]
    relocated_listing = make_listing(
        "moves", posted="2021-02-01", district="Praha", price=2_000_000
    )
    changes = feed(
        ("2021-03-05", "moves"),
        ("2021-03-31T23:59", relocated_listing),
        ("2021-05-01", "moves"),
    )
    inventory_df = analytics.monthly_market_inventory(
        spark, deliver(raw_listings=rows * 2, listing_changes=changes)
    )
    expected = [
        (1, SOUTH, 2, 1, 5.4e6, 2, 0),
        (2, SOUTH, 3, 2, 5.4e6, 1, 0),
        (3, SOUTH, 2, 1, 5.4e6, 0, 1),
        (4, SOUTH, 1, 1, 5.4e6, 0, 1),
        (5, SOUTH, 0, 0, None, 0, 1),
        (3, PRAGUE, 1, 1, 2e6, 1, 0),
        (4, PRAGUE, 1, 1, 2e6, 0, 0),
        (5, PRAGUE, 0, 0, None, 0, 1),
    ]
    expected_with_dates = [(date(2021, month, 1), *rest) for month, *rest in expected]
    assert_same_rows(inventory_df.drop("offerType").collect(), expected_with_dates)


def test_currency_conversion_uses_latest_valid_rate_of_posting_month(
    spark, deliver, target
):
    rates = [
        (1, "EUR", 25.0),
        (2, "EUR", 24.345),
        (3, "EUR", math.nan),
        (4, "EUR", 0.0),
        (5, "VND", 9.5e-4),
    ]
    cases = {
        ("eur ", 200_000, "02"): (24.345, 4_869_000, "offer_or_price", "kept", 97_380),
        ("EUR", 100, "02"): (24.345, 2435, "offer_or_price", "offer_or_price", None),
        ("EUR", -100, "02"): (24.345, -2435, "offer_or_price", "offer_or_price", None),
        ("EUR", 10**18, "02"): (24.345, None, "overpriced", "offer_or_price", None),
        ("EUR", 3_000_000, "03"): (None, None, "kept", "offer_or_price", None),
        ("VND", 4 * 10**9, "02"): (9.5e-4, 3_800_000, "overpriced", "kept", 76_000),
        ("Kč", 4_869_000, "01"): (1.0, 4_869_000, "kept", "repost", None),
        (None, None, "02"): (1.0, None, "offer_or_price", "offer_or_price", None),
    }
    rows = [
        make_listing(
            str(i), currency=currency, price=price, posted=f"2021-{month}-10", area=50
        )
        for i, (currency, price, month) in enumerate(cases)
    ]
    rate_rows = table(
        "exchange_rates",
        [(rate_id, code, 2021, 2, rate) for rate_id, code, rate in rates],
    )
    report_df = jobs.convert_currencies(
        spark, deliver(raw_listings=rows * 2, exchange_rates=rate_rows), target=target
    )
    assert_same_rows(
        [row[4:] for row in report_df.orderBy("Id").collect()],
        cases.values(),
        ordered=True,
    )
    stored_df = Table(spark, target, CONVERTED_TABLE).read().select("Price", "Currency")
    assert_same_rows(stored_df.collect(), [(4_869_000, "CZK"), (3_800_000, "CZK")])


def test_portal_reports(spark, deliver):
    rows = [
        make_listing("old", posted="2021-02-01"),
        make_listing("new", posted="2021-02-04"),
        make_listing("no area", posted="2021-02-08", area=None),
        make_listing("euros", posted="2021-02-08", currency="EUR", price=3_000_000),
        make_listing("land", posted="2021-02-09", kind="land"),
        make_listing(
            "auction",
            posted="2021-02-06",
            offer="auction",
            url="https://m.beta.example/",
        ),
    ]
    input_dir = deliver(raw_listings=rows + rows[:2])
    expected_scores = [
        ("alpha", 5, 4, 1, 1, 2, 1, 0.4),
        ("beta", 1, 0, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(
        reports.portal_quality_scorecard(spark, input_dir).collect(), expected_scores
    )
    gaps_df = reports.portal_scrape_gaps(spark, input_dir)
    assert_same_rows(
        gaps_df.collect(), [("alpha", date(2021, 2, 5), date(2021, 2, 7), 3)]
    )


def test_location_reports(spark, deliver):
    rows = [make_listing(key, title=key) for key in "ab"] + [
        make_listing("north", lat=50.2),
        make_listing("c", address="Hlavní 5"),
    ]
    input_dir = deliver(
        raw_listings=[
            *rows,
            make_listing("d", district="Lhota"),
            make_listing("e", district=None, city="Ves"),
        ]
    )
    expected_conflicts = [("Brno", PRAGUE, "Hlavní", SOUTH, 1)]
    expected_unrecognized = [("Lhota", "Brno", 1, SOUTH, 3), ("Ves", "Ves", 1, None, 0)]
    expected_misplaced = [("north", "Brno", 16.6, 49.2, 6371 * math.pi / 180)]
    assert_same_rows(
        reports.region_rule_conflicts(spark, input_dir).collect(), expected_conflicts
    )
    assert_same_rows(
        reports.unrecognized_locations(spark, input_dir).collect(),
        expected_unrecognized,
    )
    assert_same_rows(
        reports.misplaced_coordinates(spark, input_dir).collect(), expected_misplaced
    )


def test_rule_overlap_and_exemption_audit_reports(spark, deliver):
    rows = [
        make_listing("a", area=12, description="3 m², 45,5 m²"),
        make_listing("land", kind="land"),
    ]
    rows += [
        make_listing("both", kind="land", price=1),
        make_listing("old", posted="2018-12-31"),
    ]
    exemptions = [
        ("a", "undersized"),
        ("a", "layout"),
        ("a", "typo"),
        ("land", "layout"),
        ("nobody", "layout"),
    ]
    input_dir = deliver(
        raw_listings=rows, repair_exemptions=table("repair_exemptions", exemptions)
    )
    overlap_df = reports.eligibility_rule_overlap(spark, input_dir).filter(
        "failing_rows > 0"
    )
    assert_same_rows(
        overlap_df.collect(),
        [("too_old", 1, 1), ("offer_or_price", 1, 0), ("property_type", 2, 1)],
    )
    findings = [
        ("in_effect", 12, 46),
        ("not_needed", 12, None),
        ("unknown_repair", 12, None),
    ]
    findings += [("removed_earlier", None, None), ("unknown_listing", None, None)]
    audit_rows = reports.audit_repair_exemptions(spark, input_dir).collect()
    assert_same_rows(
        audit_rows,
        [
            (*exemption, *finding)
            for exemption, finding in zip(exemptions, findings, strict=True)
        ],
    )
