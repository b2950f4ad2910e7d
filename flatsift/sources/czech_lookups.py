"""Default Czech region rules and inflation data, used when a delivery does not include its own."""

from pyspark.sql import DataFrame, SparkSession

from flatsift import schemas
from flatsift.sources.inline import create_inline_table

# District names and address substrings for the 14 regions. The official region order is also the match priority.
_REGIONS = {
    "Hlavní město Praha": {
        "district": ["Praha", "Hlavní město Praha"],
        "address": ["praha", "hlavní"],
    },
    "Středočeský kraj": {
        "district": [
            "Benešov",
            "Beroun",
            "Kladno",
            "Kolín",
            "Kutná Hora",
            "Mělník",
            "Mladá Boleslav",
            "Nymburk",
            "Praha-východ",
            "Praha-západ",
            "Příbram",
            "Rakovník",
        ],
        "address": ["Středoč", "Kladno"],
    },
    "Jihočeský kraj": {
        "district": [
            "České Budějovice",
            "Český Krumlov",
            "Tábor",
            "Písek",
            "Strakonice",
            "Prachatice",
            "Jindřichův Hradec",
        ],
        "address": ["Jihočeský"],
    },
    "Plzeňský kraj": {
        "district": [
            "Plzeň",
            "Plzeň-město",
            "Plzeň-jih",
            "Plzeň-sever",
            "Klatovy",
            "Domažlice",
            "Tachov",
            "Rokycany",
        ],
        "address": ["Plzeň"],
    },
    "Karlovarský kraj": {
        "district": ["Karlovy Vary", "Cheb", "Sokolov"],
        "address": ["Karlovarský"],
    },
    "Ústecký kraj": {
        "district": [
            "Ústí nad Labem",
            "Chomutov",
            "Teplice",
            "Děčín",
            "Litoměřice",
            "Louny",
            "Most",
        ],
        "address": ["Ústecký", "Teplice"],
    },
    "Liberecký kraj": {
        "district": ["Liberec", "Jablonec nad Nisou", "Česká Lípa", "Semily"],
        "address": ["Liberecký"],
    },
    "Královéhradecký kraj": {
        "district": [
            "Hradec Králové",
            "Rychnov nad Kněžnou",
            "Náchod",
            "Jičín",
            "Trutnov",
        ],
        "address": ["Královéhradecký"],
    },
    "Pardubický kraj": {
        "district": ["Pardubice", "Chrudim", "Svitavy", "Ústí nad Orlicí"],
        "address": ["Pardubic"],
    },
    "Kraj Vysočina": {
        "district": [
            "Jihlava",
            "Havlíčkův Brod",
            "Pelhřimov",
            "Třebíč",
            "Žďár nad Sázavou",
        ],
        "address": ["Vysočina"],
    },
    "Jihomoravský kraj": {
        "district": [
            "Brno",
            "Brno-město",
            "Brno-venkov",
            "Znojmo",
            "Vyškov",
            "Blansko",
            "Břeclav",
            "Hodonín",
        ],
        "address": ["Jihomoravský", "Brno", "Břeclav"],
    },
    "Olomoucký kraj": {
        "district": ["Olomouc", "Prostějov", "Přerov", "Šumperk", "Jeseník"],
        "address": ["Olomoucký"],
    },
    "Zlínský kraj": {
        "district": ["Zlín", "Uherské Hradiště", "Kroměříž", "Vsetín"],
        "address": ["Zlínský"],
    },
    "Moravskoslezský kraj": {
        "district": [
            "Ostrava",
            "Ostrava-město",
            "Opava",
            "Karviná",
            "Frýdek-Místek",
            "Nový Jičín",
            "Bruntál",
        ],
        "address": ["Moravskoslezský"],
    },
}

# Annual inflation rate in percent for each month, starting in January.
_INFLATION_RATES = {
    2019: (2.2, 2.3, 2.4, 2.4, 2.5, 2.5, 2.6, 2.6, 2.6, 2.7, 2.7, 2.8),
    2020: (2.9, 3.0, 3.1, 3.1, 3.1, 3.1, 3.2, 3.2, 3.3, 3.3, 3.2, 3.2),
    2021: (3.0, 2.9, 2.8, 2.8, 2.8, 2.8, 2.8, 2.8, 3.0, 3.2, 3.5, 3.8),
    2022: (4.5, 5.2, 6.1, 7.0, 8.1, 9.4, 10.6, 11.7, 12.7, 13.5, 14.4, 15.1),
    2023: (15.7, 16.2, 16.4, 16.2, 15.8, 15.1, 14.3, 13.6, 12.7, 12.1, 11.4, 10.7),
    2024: (9.4, 8.2, 7.1, 6.3),
}
# Price index for the same months (January 2019 = 1).
_PRICE_LEVELS = {
    2019: (
        1.0,
        1.001,
        1.002,
        1.002,
        1.0029,
        1.0029,
        1.0039,
        1.0039,
        1.0039,
        1.0049,
        1.0049,
        1.0059,
    ),
    2020: (
        1.029,
        1.031,
        1.033,
        1.033,
        1.034,
        1.034,
        1.036,
        1.036,
        1.037,
        1.0381,
        1.037,
        1.0381,
    ),
    2021: (
        1.0599,
        1.0609,
        1.0619,
        1.0619,
        1.063,
        1.063,
        1.065,
        1.065,
        1.0682,
        1.0713,
        1.0733,
        1.0775,
    ),
    2022: (
        1.1076,
        1.1161,
        1.1267,
        1.1363,
        1.1491,
        1.1629,
        1.1779,
        1.1897,
        1.2038,
        1.2159,
        1.2279,
        1.2402,
    ),
    2023: (
        1.2815,
        1.2969,
        1.3115,
        1.3204,
        1.3306,
        1.3385,
        1.3464,
        1.3515,
        1.3567,
        1.363,
        1.3679,
        1.3729,
    ),
    2024: (1.4019, 1.4032, 1.4046, 1.4035),
}


def region_rules(spark: SparkSession) -> DataFrame:
    """Return the default rules as a `region_rules` table."""
    rules = [
        (priority, region, match_on, pattern)
        for priority, (region, patterns_by_field) in enumerate(
            _REGIONS.items(), start=1
        )
        for match_on, patterns in patterns_by_field.items()
        for pattern in patterns
    ]
    return create_inline_table(
        spark,
        [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)],
        schemas.REGION_RULES,
    )


def raw_inflation(spark: SparkSession) -> DataFrame:
    """Return the default inflation rates and price levels as a `raw_inflation` table."""
    monthly_rows = [
        (f"{year}-{month}-01", year, month, *metrics)
        for year, rates in _INFLATION_RATES.items()
        for month, metrics in enumerate(
            zip(rates, _PRICE_LEVELS[year], strict=True), start=1
        )
    ]
    return create_inline_table(spark, monthly_rows, schemas.RAW_INFLATION)
