import math
import random
import re
import time
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from flatsift.functions import areas, dates, numbers, text
from flatsift.session import overridden
from flatsift.sources.inline import create_inline_table
from tests.deliveries import NBSP


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each input and returns an input-to-output dict."""

    def apply(column_fn, inputs, data_type="string"):
        df = create_inline_table(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        return dict(
            zip(
                inputs,
                [row[0] for row in df.select(column_fn(col("value"))).collect()],
                strict=True,
            )
        )

    return apply


def random_texts(tokens, count=20_000, longest=8):
    rng = random.Random(1)
    return sorted(
        {"".join(rng.choices(tokens, k=rng.randint(1, longest))) for _ in range(count)}
    )


def test_parse_whole_number_rounds_half_away_from_zero_within_bigint_range(evaluate):
    expected = {
        "54": 54,
        " 3999.5\t": 4000,
        "-6.5": -7,
        "0.4999999999999999999999999999999999999999999": 0,
        "5.": 5,
        ".5": 1,
        "+4.35e6": 4_350_000,
        "0" * 60 + "7": 7,
        "0e999": 0,
        "1e-999999999": 0,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.5": None,
        "1e999999999": None,
        **dict.fromkeys(
            [
                "",
                ".",
                "1,5",
                "4 500",
                "NaN",
                "Infinity",
                "1d",
                "0x10",
                "٥",
                f"5{NBSP}",
                "5\0",
                None,
            ]
        ),
    }
    assert evaluate(numbers.parse_whole_number, expected) == expected


def test_parse_whole_number_matches_decimal_arithmetic(evaluate):
    def parse_with_decimal(raw_value):
        try:
            value = Decimal(raw_value).to_integral_value(ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return int(value) if -(2**63) <= value < 2**63 else None

    inputs = random_texts("004559.e-+ ")
    assert evaluate(numbers.parse_whole_number, inputs) == {
        raw_value: parse_with_decimal(raw_value) for raw_value in inputs
    }


def test_rounded_quotient_is_exact(spark):
    values = [1, 2, 3, 7, 40, 60, 10_020, 12_030, 2**53 + 1, 2**63 - 1]
    signed = [*values, *(-value for value in values)]
    pairs_df = create_inline_table(
        spark,
        [(a, b) for a in signed for b in [*signed, 0, -(2**63)]],
        "a bigint, b bigint",
    )
    for a, b, quotient in pairs_df.select(
        "a", "b", numbers.rounded_quotient(col("a"), col("b"))
    ).collect():
        sign = 1 if a * b > 0 else -1
        assert quotient == (
            sign * math.floor(abs(Fraction(a, b)) + Fraction(1, 2)) if b else None
        )


def test_date_parsing_rejects_invalid_dates_and_ignores_utc_offset(evaluate):
    expected = {
        "2021-02-10T23:59:00-08:00": date(2021, 2, 10),
        "2020-02-29": date(2020, 2, 29),
        "2021-02-10junk": date(2021, 2, 10),
        **dict.fromkeys(
            [
                "2021-02-29",
                "2021-2-10",
                "10.02.2021",
                " 2021-02-10",
                "0000-01-01",
                "2021",
                "",
                None,
            ]
        ),
    }
    assert evaluate(dates.leading_iso_date, expected) == expected
    expected_unpadded = {
        "2019-1-01": date(2019, 1, 1),
        "2019-13-01": None,
        "2019-1": None,
        "2019-1-01 x": None,
    }
    assert evaluate(dates.unpadded_date, expected_unpadded) == expected_unpadded


def test_utc_date_ignores_session_time_zone(spark, evaluate):
    timestamps = [
        datetime(2021, 2, 10, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(dates.utc_date, timestamps, "timestamp") == {
            ts: ts.date() for ts in timestamps
        }


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            areas.TITLE_AREA_PATTERN,
            {
                "3+1 82 m²": 82,
                "blok 4 59 M2": 459,
                f"Dům 1 250{NBSP}m²": 1250,
                "Loft (2 130 m²)": None,
            },
        ),
        (
            areas.MAIN_AREA_PATTERN,
            {
                "Sklep 3 m², plocha 62,5 m2": 62.5,
                "3,75 m²": 75,
                "9" * 30 + " m²": None,
                None: None,
            },
        ),
        (
            areas.FIRST_AREA_PATTERN,
            {"Sklep 3 m², plocha 62 m²": 3, "3,75 m²": 3.75, "300 m daleko": None},
        ),
    ],
)
def test_extracts_area_from_text(evaluate, pattern, expected):
    assert (
        evaluate(
            lambda column: areas.parse_area_value(
                areas.extract_area_text(column, pattern)
            ),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern",
    [areas.TITLE_AREA_PATTERN, areas.MAIN_AREA_PATTERN, areas.FIRST_AREA_PATTERN],
)
def test_backtracking_guards_preserve_matches_and_keep_search_linear(evaluate, pattern):
    unguarded_pattern = re.sub(
        r"(?<=[+*?])\+",
        "",
        pattern.replace(r"(?!(?<=\d)\d)", "").replace(r"(?<!\d\d)", ""),
    )
    inputs = random_texts(
        ["1", "2", "34", " ", " ", ",", ".", "+", "x", "m", "m2", "M²"], longest=10
    )
    matches = evaluate(lambda column: areas.extract_area_text(column, pattern), inputs)
    assert matches == evaluate(
        lambda column: areas.extract_area_text(column, unguarded_pattern), inputs
    )

    # Synthetic input on which the unguarded patterns would backtrack catastrophically and run for days.
    long_input = "7" * 200_000 + " x, 54 m²"
    start_time = time.monotonic()
    assert evaluate(
        lambda column: areas.extract_area_text(column, pattern), [long_input]
    ) == {long_input: "54"}
    assert time.monotonic() - start_time < 20


def test_portal_is_second_hostname_label(evaluate):
    expected = {
        "https://www.alpha.example/1": "alpha",
        "https://m.Beta.example:8443": "Beta",
        "https://gamma.example/a.b/c": "example",
        "https://localhost/a.b": "",
        "not-a-url": "",
        None: None,
    }
    assert evaluate(text.portal_of, expected) == expected


def test_contains_any_ignore_case_is_accent_sensitive_and_matches_literally(evaluate):
    expected = {
        "Obývací POKOJE": True,
        "ŽLUTÝ (DŮM)": True,
        "zluty (dum)": False,
        "žlutý dům": False,
        None: None,
    }
    assert (
        evaluate(
            lambda column: text.contains_any_ignore_case(
                column, ["pokoj", "žlutý (dům)"]
            ),
            expected,
        )
        == expected
    )
    assert evaluate(
        lambda column: text.contains_any_ignore_case(column, []), ["pokoj", None]
    ) == {"pokoj": False, None: None}


def test_room_count_uses_first_layout(evaluate):
    expected = {
        "Byt 2+KK, dříve 3+1": 2,
        "0+1": None,
        "4+2": None,
        "": None,
        None: None,
    }
    assert evaluate(text.room_count, expected) == expected


def test_folding_normalizes_spelling_variants(evaluate):
    spellings = [
        "Žďár nad Sázavou",
        f" ŽĎÁR{NBSP}NAD  SÁZAVOU ",
        "Z\u030cd\u030ca\u0301r-nad-Sa\u0301zavou",
    ]
    assert set(evaluate(text.folded, spellings).values()) == {"zdar nad sazavou"}
