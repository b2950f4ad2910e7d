"""Check the cleaning rules against hand-computed results on handwritten listings."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from flatsift import PriceCeiling, Settings, clean, jobs, plans, schemas
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS
from flatsift.sources.inline import create_inline_table
from tests.deliveries import NBSP, REGION_RULES, make_listing

DROPPED = None

# Declared area, title, description, and expected area after cleaning.
AREA_CASES = [
    ("54.5", "Byt 2+kk", "Cihla", 55),
    ("", "Byt 3+1 75 m²", "Cihla", 75),
    ("0", "Byt 45,5 M2", "Cihla", 46),
    (None, f"Byt 2+1 61{NBSP}m²", "Cihla", 61),
    ("", "Prodej 1 250 m²", "Cihla", DROPPED),
    ("", "Byt Praha 5 68 m²", "Plocha 68 m²", 68),
    ("", "Byt 2+kk", "Sklep 3 m², plocha 62 m²", 62),
    ("", "Byt 8 m²", "Cihla", DROPPED),
    ("", "Prodej (1 250 m²)", "Plocha 90 m²", 90),
    ("", "Byt 1+kk", "Balkon 4,25 m²", 25),
    ("", "Byt 00,4 m²", "Plocha 40 m²", 40),
    ("", "Byt", "Cihla. " * 5_000 + "Plocha 77 m²", 77),
    ("650", "Byt 2+kk", "Plocha 65 m²", 65),
    ("400", "Byt 4+kk", "Terasa 12 m²", 12),
    ("350", "Byt 4+1", "Terasa 12 m²", 350),
    ("5", "Byt 2+kk", "Sklep 3 m², plocha 62 m²", 62),
    ("3", "Byt 2+kk", "Sklep 3 m², plocha 62 m²", DROPPED),
    ("-45", "Byt 2+kk 50 m²", "Plocha 45 m²", 45),
    ("15", "Byt 1+kk", "Plocha 30 m²", 30),
    ("16", "Byt 1+kk", "Plocha 30 m²", 16),
    ("250", "Byt 4+kk", "Plocha 120 m²", 120),
    ("250", "Byt 5+1", "Terasa 70 m²", 250),
    ("250", f"Byt 6{NBSP}pokojů", "Terasa 70 m²", 250),
    ("250", "Byt 2+kk", "Plocha 48 m²", 48),
    ("250", "Atypický byt", "Terasa 20 m²", 20),
    ("250", None, "Plocha 110 m²", 250),
    ("200", "Byt 2+kk", "Plocha 48 m²", 200),
    ("9", "Byt 1+kk", "", 9),
    ("370", "Byt 6+1", "Cihla", 370),
    ("371", "Byt 6+1", "Cihla", DROPPED),
    ("54", "Byt 2+1", "Obývací POKOJ s krbem", DROPPED),
    ("54", "Byt 2+1", None, DROPPED),
]

# Offer type, property type, price, area, and expected price per square metre after cleaning.
PRICE_CASES = [
    ("rent", "apartment", "3999", 40, DROPPED),
    ("rent", "apartment", "3999.5", 40, 100),
    ("rent", "apartment", "10020", 40, 251),
    ("rent", "apartment", "150000", 50, 3_000),
    ("rent", "apartment", "150001", 119, DROPPED),
    ("rent", "apartment", "250000", 120, 2_083),
    ("rent", "apartment", "250001", 120, DROPPED),
    ("sale", "apartment", "1999999", 50, DROPPED),
    ("sale", "apartment", "2000000", 50, 40_000),
    ("sale", "apartment", "dohodou", 50, DROPPED),
    ("sale", "apartment", "40000000", 50, 800_000),
    ("sale", "apartment", "40000001", 119, DROPPED),
    ("sale", "apartment", "85000000", 125, 680_000),
    ("sale", "apartment", "85000001", 125, DROPPED),
    ("sale", "house", "85000001", 1000, 85_000),
    ("sale", "Land", "3000000", 50, 60_000),
    ("sale", "", "3000000", 50, 60_000),
    ("sale", "land", "3000000", 50, DROPPED),
    ("sale", None, "3000000", 50, DROPPED),
    ("auction", "apartment", "3000000", 50, DROPPED),
]


def cleaned(spark, input_dir, column, settings=DEFAULT_SETTINGS):
    return dict(
        Cleaning(spark, input_dir, settings).cleaned.select("Id", column).collect()
    )


def test_areas_are_filled_repaired_and_range_checked(spark, deliver):
    rows = [
        make_listing(
            str(i), area=area, title=title, description=description, price=3_000_000 + i
        )
        for i, (area, title, description, _) in enumerate(AREA_CASES)
    ]
    areas = cleaned(spark, deliver(raw_listings=rows), "livingArea")
    assert [areas.get(str(i)) for i in range(len(rows))] == [
        case[-1] for case in AREA_CASES
    ]


def test_price_floors_and_ceilings(spark, deliver):
    rows = [
        make_listing(str(i), offer=offer, kind=property_type, price=price, area=area)
        for i, (offer, property_type, price, area, _) in enumerate(PRICE_CASES)
    ]
    prices = cleaned(spark, deliver(raw_listings=rows), "PricePerM2")
    assert [prices.get(str(i)) for i in range(len(rows))] == [
        case[-1] for case in PRICE_CASES
    ]


def test_exemption_skips_only_the_named_repair(spark, deliver):
    cases = {
        "a": (15, "undersized"),
        "b": (15, "layout"),
        "c": (250, "layout"),
        "d": (400, "oversized"),
    }
    input_dir = deliver(
        raw_listings=[
            make_listing(key, area=area, title=key, description="30 m²")
            for key, (area, _) in cases.items()
        ],
        repair_exemptions=[
            {"id": key, "repair_name": repair} for key, (_, repair) in cases.items()
        ]
        * 2,
    )
    assert cleaned(spark, input_dir, "livingArea") == {
        "a": 15,
        "b": 30,
        "c": 250,
        "d": 30,
    }


def test_deduplication_removes_only_reposts(spark, deliver):
    other_address = {"address": "Lhota, Zlínský kraj"}
    # Overrides for two otherwise identical listings (a, b), and which remain after deduplication.
    cases = [
        ({"posted": "2021-03-01"}, {"posted": "2021-09-01"}, "b"),
        ({"posted": "2021-12-31"}, {"posted": "2022-01-01"}, "ab"),
        ({"posted": "2021-03-01T01:00"}, {"posted": "2021-03-01T23:00"}, "a"),
        (
            {},
            {
                "url": "x",
                "address": "Dlouhá 2",
                "currency": "EUR",
                "description": "Panel",
            },
            "a",
        ),
        ({"title": None}, {"title": ""}, "a"),
        ({"title": "54 m²"}, {"title": f"54{NBSP}m²"}, "ab"),
        ({"area": None}, {"area": 0}, "ab"),
        (
            {"city": "A-B", "district": "C", **other_address},
            {"city": "A", "district": "B-C", **other_address},
            "a",
        ),
    ]
    rows = [
        make_listing(f"{i}{suffix}", price=3_000_000 + i, **overrides)
        for i, (first, second, _) in enumerate(cases)
        for suffix, overrides in (("b", second), ("a", first))
    ]
    deduped_ids = sorted(
        row.Id
        for row in plans.dedupe_listings(
            spark, deliver(raw_listings=rows + rows[:2])
        ).collect()
    )
    assert deduped_ids == [
        f"{i}{suffix}"
        for i, (_, _, suffixes) in enumerate(cases)
        for suffix in suffixes
    ]


def test_rejecting_latest_listing_does_not_restore_older_duplicate(spark, deliver):
    older = make_listing(
        "older", posted="2021-01-01", area=400, description="Plocha 40 m²"
    )
    assert (
        cleaned(
            spark,
            deliver(raw_listings=[older, make_listing("newer", area=400)]),
            "livingArea",
        )
        == {}
    )


def test_delete_by_id_removes_all_copies_of_duplicate_row(spark, deliver):
    rows = [
        make_listing("twice"),
        make_listing("twice"),
        make_listing("older", posted="2021-01-01"),
        make_listing("once", area=60),
    ]
    assert [
        row.Id
        for row in jobs.delete_reposts_by_id(
            spark, deliver(raw_listings=rows)
        ).collect()
    ] == ["once"]


def test_settings_override_default_rules(spark, deliver):
    rows = [
        make_listing("old", posted="2017-05-01"),
        make_listing("cheap", price=900_000),
        make_listing("plot", kind="land"),
        make_listing("living room", description="Obývací pokoj", area=55),
        make_listing("shared", description="SPOLUBYDLENÍ", area=56),
        make_listing("dear", price=7_000_000),
    ]
    settings = Settings(
        posted_since=date(2017, 1, 1),
        min_sale_price=500_000,
        excluded_types=(),
        room_keywords=("spolubydlení",),
        sale_ceiling=PriceCeiling(6_000_000, 9_000_000),
    )
    input_dir = deliver(raw_listings=rows)
    assert set(cleaned(spark, input_dir, "Price")) == {"shared", "dear"}
    assert set(cleaned(spark, input_dir, "Price", settings)) == {
        "old",
        "cheap",
        "plot",
        "living room",
    }


def test_settings_override_rule_table_paths(spark, deliver):
    rule = {
        "rule_id": 1,
        "priority": 1,
        "region_name": "Morava",
        "match_on": "district",
        "match_text": "Brno",
    }
    rules_dir = deliver(
        region_rules=[rule],
        repair_exemptions=[{"id": "a", "repair_name": "undersized"}],
    )
    settings = Settings(
        **{
            name: f"{rules_dir}/{name}.parquet"
            for name in ("region_rules", "repair_exemptions")
        }
    )
    input_dir = deliver(raw_listings=[make_listing("a", area=15, description="30 m²")])
    [row] = jobs.clean_listings(spark, input_dir, settings=settings).collect()
    assert (row.Region, row.livingArea) == ("Morava", 15)


def test_clean_resolves_column_names_case_insensitively(spark):
    raw_df = create_inline_table(
        spark,
        [make_listing("a", area=540, description="54 m²").values()],
        schemas.RAW_LISTINGS,
    )
    rules_df = create_inline_table(
        spark, [rule.values() for rule in REGION_RULES], schemas.REGION_RULES
    )
    mixed_case_df = raw_df.withColumnsRenamed(
        {"createdat": "createdAt", "data_offertype": "data_offerType"}
    )
    [row] = clean(
        mixed_case_df,
        rules_df,
        create_inline_table(spark, [], schemas.REPAIR_EXEMPTIONS),
    ).collect()
    assert (row.Region, row.livingArea, row.PricePerM2) == (
        "Jihomoravský kraj",
        54,
        100_000,
    )


def test_strict_areas_raises_on_unparseable_area(spark, deliver):
    input_dir = deliver(
        raw_listings=[make_listing("a", area=None, title="Prodej (1 250 m²)")]
    )
    with pytest.raises(SparkRuntimeException, match=r"unreadable floor area: \(1250"):
        cleaned(
            spark, input_dir, "livingArea", replace(DEFAULT_SETTINGS, strict_areas=True)
        )


def test_strict_areas_ignores_rows_removed_by_deduplication(spark, deliver):
    common_fields = {"area": None, "title": "Byt"}
    rows = [make_listing("old", description="9" * 30 + " m²", **common_fields)]
    strict_settings = replace(DEFAULT_SETTINGS, strict_areas=True)
    with pytest.raises(SparkRuntimeException, match="unreadable floor area"):
        cleaned(spark, deliver(raw_listings=rows), "livingArea", strict_settings)
    input_dir = deliver(
        raw_listings=[
            *rows,
            make_listing(
                "new", posted="2021-03-01", description="50 m²", **common_fields
            ),
        ]
    )
    assert cleaned(spark, input_dir, "livingArea", strict_settings) == {"new": 50}
