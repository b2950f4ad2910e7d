"""Builders for small test deliveries. All listings, hosts and figures are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flatsift import schemas

NBSP = "\N{NO-BREAK SPACE}"

_COLUMN_ALIASES = "id posted title description layout offer kind price currency area url lon lat address city district".split()
_DEFAULT_LISTING = {
    "posted": "2021-02-10T08:15:00.000Z",
    "title": "Byt 2+kk",
    "description": "Cihla",
    "layout": "2+kk",
    "offer": "sale",
    "kind": "apartment",
    "price": "5400000",
    "currency": "CZK",
    "area": "54",
    "url": "https://www.alpha.example/1",
    "lon": "16.6",
    "lat": "49.2",
    "address": "Krátká 1",
    "city": "Brno",
    "district": "Brno",
}
_RULES = [
    (1, 1, "Hlavní město Praha", "district", "Praha"),
    (2, 1, "Hlavní město Praha", "address", "Hlavní"),
    (3, 2, "Jihomoravský kraj", "district", "Brno"),
    (4, 3, "Zlínský kraj", "district", "Zlín"),
    (5, 3, "Zlínský kraj", "address", "Zlínský"),
]
REGION_RULES = [
    dict(zip(schemas.REGION_RULES.names, rule, strict=True)) for rule in _RULES
]


def make_listing(listing_id: str, **overrides) -> dict:
    """Build a raw listing that passes cleaning by default, applying `overrides` keyed by column alias."""
    values = {"id": listing_id, **_DEFAULT_LISTING, **overrides}
    assert list(values) == _COLUMN_ALIASES
    string_values = [None if value is None else str(value) for value in values.values()]
    return dict(zip(schemas.RAW_COLUMNS, string_values, strict=True))


def make_change(change_id: int, op: str | None, changed_at: str, row: dict) -> dict:
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": datetime.fromisoformat(changed_at).replace(tzinfo=UTC),
        **row,
    }


def add_input_file(folder: str | Path, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUT_SCHEMAS[table_name])),
        path,
    )
    return path


def write_delivery(folder: Path, **tables: list[dict]) -> str:
    """Write every input table. Omitted tables are empty, except `region_rules`, which defaults to `REGION_RULES`."""
    for name in schemas.INPUT_SCHEMAS:
        add_input_file(
            folder, name, {"region_rules": REGION_RULES, **tables}.get(name, [])
        )
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate listings, changes and exemptions from a few, often invalid, values to cover every rule and tie."""
    rng = random.Random(seed)

    def pick_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else common_values)

    def random_date() -> date:
        return date(2021, 1, 1) + timedelta(days=10 * rng.randrange(100))

    def random_offer() -> dict:
        offer_type = rng.choice(["rent", "sale"])
        prices = (
            [3999.5, 4500, 150001, 20000]
            if offer_type == "rent"
            else [2e6, 2400000, "4.35e6", 50000000]
        )
        return {
            "offer": pick_value([offer_type], ["auction", "Sale", None]),
            "price": pick_value(prices, ["dohodou", "4 500", 3000, 1500000, None]),
            "kind": pick_value(
                ["apartment", "apartment", "house"], ["", "land", "Land", None]
            ),
            "area": rng.choice(
                [54, 54, 54.5, 120, 0, None, "54 m²", -45, 5, 15, 250, 400, 650]
            ),
            "title": rng.choice(
                [
                    "Byt 2+kk 54 m²",
                    f"Byt 2+kk 54{NBSP}m²",
                    "Byt 5+1",
                    "Blok 4 59 M2",
                    "",
                    None,
                ]
            ),
            "city": pick_value(["Brno", "Zlín"], ["", " ", None]),
            "district": pick_value(["Brno", "Zlín"], [" Zlín ", "  ", "Lhota", None]),
        }

    offers = [random_offer() for _ in range(150)]
    descriptions = [
        "Cihla",
        "",
        "Sklep 3 m², plocha 62,5 m²",
        "Terasa 12 m2",
        "Plocha 120 m²",
        "Kout 00,3 m²",
    ]

    def random_listing(listing_id: str) -> dict:
        return make_listing(
            listing_id,
            posted=pick_value(
                [random_date()],
                ["2018-12-31T23:59:59Z", "2021-02-30", "10.02.2021", None],
            ),
            description=pick_value(
                descriptions, ["Obývací POKOJ", "Pronájem, pokoj", None]
            ),
            url=pick_value(
                ["https://www.alpha.example/1", "https://m.beta.example:1/2"],
                ["gamma", None],
            ),
            address=pick_value(
                ["Krátká 1", " KRÁTKÁ 1"], ["HLAVNÍ 12", "Lhota, Zlínský kraj", None]
            ),
            currency=pick_value(["CZK"], ["EUR", None]),
            lon=pick_value(
                ["16.6", "16.610000", "16.6004"], ["16,6", "0", "-0.001", "200", None]
            ),
            **rng.choice(offers),
        )

    ids = [f"{rng.choice('aBž')}{number}" for number in range(600)]
    listings = [random_listing(listing_id) for listing_id in ids[:550]]
    changes = []
    for change_id in range(300):
        op, listing_id = pick_value(
            ["upsert", "upsert", "delete"], ["UPSERT", None]
        ), rng.choice(ids[400:])
        row = {"id": listing_id} if op == "delete" else random_listing(listing_id)
        changes.append(make_change(change_id, op, f"{random_date()}T23:30", row))
    # Add deletes on and just outside both boundaries of a listing's first 30 days.
    listings[0] = make_listing(ids[0], posted="2021-02-10")
    for number, changed_at in enumerate(
        ["2021-02-09T23:59", "2021-02-10T00:00", "2021-03-12T23:59", "2021-03-13T00:00"]
    ):
        changes[number] = make_change(number, "delete", changed_at, {"id": ids[0]})
    return {
        "raw_listings": rng.sample(listings + listings[:40] + listings[:10], 600),
        "listing_changes": rng.sample(changes + changes[:30], 330),
        "repair_exemptions": [
            {
                "id": rng.choice(ids),
                "repair_name": pick_value(["undersized", "layout"], ["oversized"]),
            }
            for _ in range(300)
        ],
    }
