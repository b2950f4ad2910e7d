import random

import pytest

from flatsift import schemas
from flatsift.operators.regions import BY_ADDRESS, NOT_RECOGNIZED, RegionRules
from flatsift.sources import czech_lookups
from flatsift.sources.inline import create_inline_table

LOCATION_SCHEMA = "District string, Address string"


def test_czech_rules_apply_by_priority_regardless_of_match_type(spark):
    expected = {
        ("Brno", "Krátká 1"): "Jihomoravský kraj",
        ("Tábor", None): "Jihočeský kraj",
        ("Praha-východ", "Krátká 1"): "Středočeský kraj",
        ("Praha-východ", "Říčany, okres Praha-východ"): "Hlavní město Praha",
        ("Opava", "HLAVNÍ 12"): "Hlavní město Praha",
        ("Opava", "Hlavni 12"): "Moravskoslezský kraj",
        (None, "Lhota, Zlínský kraj"): "Zlínský kraj",
        ("BRNO", "Krátká 1"): NOT_RECOGNIZED,
        (None, None): NOT_RECOGNIZED,
    }
    rules_df = czech_lookups.region_rules(spark)
    with_region_df = RegionRules(rules_df).with_region(
        create_inline_table(spark, expected, LOCATION_SCHEMA)
    )
    assert {
        (district, address): region
        for district, address, region in with_region_df.collect()
    } == expected
    assert rules_df.select("region_name").distinct().count() == 14


def test_czech_inflation_index_compounds_year_over_year(spark):
    index_by_date = {
        row.date_text: row.inflationindex
        for row in czech_lookups.raw_inflation(spark).collect()
    }
    assert len(index_by_date) == 64
    assert [
        index_by_date[day]
        for day in ("2019-1-01", "2021-2-01", "2023-3-01", "2024-4-01")
    ] == [1, 1.0609, 1.3115, 1.4035]


def test_inline_rules_compile_at_max_rule_count(spark):
    address_rules = [
        (rule_id, 1, "R", "address", f"<{rule_id}>") for rule_id in range(1_000)
    ]
    region_rules = RegionRules(
        create_inline_table(spark, address_rules, schemas.REGION_RULES)
    )
    assert region_rules.is_inline
    with_region_df = region_rules.with_region(
        create_inline_table(
            spark, [(None, "a <999>"), (None, "<1000>")], LOCATION_SCHEMA
        )
    )
    assert [row.Region for row in with_region_df.collect()] == ["R", NOT_RECOGNIZED]


@pytest.mark.parametrize("max_inline", [1_000, 0], ids=["inline", "joined"])
def test_inline_and_join_strategies_match_brute_force_reference(spark, max_inline):
    rng = random.Random(3)

    def random_word(min_length, max_length):
        return "".join(rng.choices("aAžŽ%", k=rng.randint(min_length, max_length)))

    match_types = ["district", "address", "address", "postcode"]
    rules = [
        (
            rule_id,
            rng.randrange(5),
            f"R{rng.randrange(6)}",
            rng.choice(match_types),
            random_word(3, 8),
        )
        for rule_id in range(60)
    ]
    rules.append((60, 9, "anywhere", "address", ""))
    districts = [None, "other", *(rule[4] for rule in rules)]
    locations = [
        (
            rng.choice(districts),
            rng.choice([None, random_word(0, 30), random_word(0, 5)]),
        )
        for _ in range(400)
    ]

    def find_first_match(district, address):
        matching_rules = [
            rule
            for rule in rules
            if (rule[3] == "district" and rule[4] == district)
            or (
                rule[3] == "address"
                and address is not None
                and rule[4].lower() in address.lower()
            )
        ]
        return min(
            matching_rules,
            key=lambda rule: (rule[1], rule[0]),
            default=(0, 0, NOT_RECOGNIZED, None, None),
        )

    region_rules = RegionRules(
        create_inline_table(spark, rules, schemas.REGION_RULES), max_inline
    )
    with_region_df = region_rules.with_region(
        create_inline_table(spark, locations, LOCATION_SCHEMA)
    )
    rows = region_rules.with_first_match(
        with_region_df, "fragment", "match_text", [BY_ADDRESS]
    ).collect()
    assert len(rows) == len(locations)
    for district, address, region, fragment in rows:
        assert (region, fragment) == (
            find_first_match(district, address)[2],
            find_first_match(None, address)[4],
        )
