"""Test the models against simple baselines on held-out listings, and with insufficient training data."""

import math
import random
from datetime import date, timedelta
from unittest import TestCase

import numpy as np
import pytest

from flatsift import models
from flatsift.models.valuation import train_price_model, predict_apartment_prices
from flatsift.plans.market import MarketData
from tests.comparing import assert_same_rows, open_delivery
from tests.deliveries import NBSP, make_listing


@pytest.fixture(scope="module")
def measure(spark, sample):
    """Return a helper that runs a model on the large sample and queries its output as the `result` view."""
    folder = sample("sf0.1")
    database = open_delivery(
        folder, "clean_listings", "clean_apartments", "explain_listing_outcomes"
    )

    def evaluate_model(model, sql):
        with TestCase().assertNoLogs("flatsift", "WARNING"):
            database.register("result", model(spark, folder).toArrow())
        return database.sql(sql).fetchall()

    return evaluate_model


def test_valuation_outperforms_previous_year_median_unit_price(measure):
    metrics = measure(
        models.predict_asking_price,
        """SELECT median(abs(predicted_price / Price - 1)) / median(abs(livingArea * usual / Price - 1)),
               count(*) - count(predicted_price)
           FROM (FROM clean_apartments WHERE "year" >= 2024) FULL JOIN result USING (Id, offerType, Price)
           JOIN (SELECT offerType, median(PricePerM2) AS usual FROM clean_apartments WHERE "year" = 2023 GROUP BY 1)
           USING (offerType) GROUP BY offerType""",
    )
    assert [
        (error_ratio < 0.6, missing_count) for error_ratio, missing_count in metrics
    ] == [(True, 0)] * 2


def test_valuation_has_no_target_leakage(spark, deliver):
    def get_predictions(price):
        holdout = make_listing(
            "new",
            posted="2024-03-01",
            price=price,
            layout=None,
            city="Nová",
            description="",
        )
        rental = make_listing("rental", posted="2024-03-01", offer="rent", price=9_000)
        folder = deliver(
            raw_listings=[make_listing("old", description=""), holdout, rental]
        )
        return dict(
            models.predict_asking_price(spark, folder)
            .select("Id", "predicted_price")
            .collect()
        )

    assert (
        get_predictions(3_000_000)
        == get_predictions(30_000_000)
        == {"new": pytest.approx(5_400_000), "rental": None}
    )


def test_saved_model_scores_apartments_without_price_columns(spark, deliver, target):
    apartments_df = MarketData(
        spark, deliver(raw_listings=[make_listing("a")])
    ).apartments
    train_price_model(apartments_df, target)
    predictions_df = predict_apartment_prices(
        apartments_df.drop("Price", "PricePerM2"), target
    )
    assert predictions_df.first().predicted_price == pytest.approx(5_400_000)


def test_area_imputation_outperforms_median_baseline(measure):
    [(error_ratio, min_area, missing_count)] = measure(
        models.impute_living_area,
        """SELECT
               median(abs(predicted_area - livingArea)) / median(abs(livingArea - (
                   SELECT median(livingArea) FROM clean_listings WHERE year("Date") < 2024))),
               min(coalesce(predicted_area, 0)),
               (SELECT count(*) FROM explain_listing_outcomes WHERE outcome = 'no_area')
                   - count(*) FILTER (role = 'imputed')
           FROM result""",
    )
    assert (error_ratio < 0.45, min_area >= 9, missing_count) == (True, True, 0)


def test_imputation_handles_unseen_values_and_empty_training_set(spark, deliver):
    unseen = make_listing(
        "x",
        area=None,
        layout=None,
        kind="tent",
        currency=None,
        price=9 * 10**18,
        posted="9999-01-01",
    )
    without_training_df = models.impute_living_area(
        spark, deliver(raw_listings=[unseen])
    )
    assert_same_rows(without_training_df.collect(), [("x", "imputed", None, None)])
    with_training_df = models.impute_living_area(
        spark, deliver(raw_listings=[unseen, make_listing("a")])
    )
    assert_same_rows(with_training_df.collect(), [("x", "imputed", None, 54.0)])


def test_room_classifier_outperforms_keyword_baseline(measure):
    [(model_f1, keyword_f1)] = measure(
        models.classify_room_rentals,
        """SELECT 2 * count_if(label AND predicted_room) / (count_if(label) + count_if(predicted_room)),
               2 * count_if(label AND keyword) / (count_if(label) + count_if(keyword))
           FROM result
           JOIN (SELECT DISTINCT id, data_description ILIKE '%pokoj%' AS keyword FROM raw_listings) USING (Id)
           WHERE role = 'test'""",
    )
    assert model_f1 > max(0.85, keyword_f1)


def test_room_classifier_ignores_conflicting_labels_and_uses_keyword_fallback_for_single_class(
    spark, deliver
):
    rows = [
        make_listing("undated", offer="rent", posted=None, description=None),
        make_listing(
            "late", offer="rent", posted="2023-01-01", description="Volný pokoj"
        ),
        make_listing("disputed", offer="rent"),
        make_listing("sold"),
    ]
    labels = [
        ("undated", False),
        ("undated", None),
        ("late", True),
        ("disputed", True),
        ("disputed", False),
    ]
    folder = deliver(
        raw_listings=rows * 2,
        room_labels=[
            {"id": listing_id, "is_room": is_room} for listing_id, is_room in labels
        ],
    )
    expected = [
        ("undated", "train", False, 0.0, False),
        ("late", "test", True, 1.0, True),
        ("disputed", "unlabelled", None, 0.0, False),
    ]
    assert_same_rows(models.classify_room_rentals(spark, folder).collect(), expected)


def test_regions_are_inferred_from_coordinates(measure):
    sql = "SELECT avg((Region = predicted_region)::INTEGER) FROM result WHERE role = 'test'"
    assert measure(models.infer_region_from_coordinates, sql)[0][0] > 0.95


def test_distant_point_gets_known_region_and_holdout_is_excluded_from_training(
    spark, deliver
):
    rows = [
        make_listing("voter"),
        make_listing("far", district="Lhota", lon=-180, lat=-90),
        make_listing("nowhere", district="Lhota", lon=None),
        *[
            make_listing(f"late{i}", posted="2024-01-01", district="Zlín")
            for i in range(2)
        ],
    ]
    inferred_df = models.infer_region_from_coordinates(
        spark, deliver(raw_listings=rows)
    )
    expected = [
        (listing_id, "Jihomoravský kraj") for listing_id in ("far", "late0", "late1")
    ]
    assert_same_rows(inferred_df.select("Id", "predicted_region").collect(), expected)


def test_segments_have_lower_inertia_than_fixed_bins(measure):
    [(inertia_ratio, num_segments)] = measure(
        models.segment_apartment_market,
        """WITH costs AS (
               SELECT segment, count(*) * (var_pop(log_area) + var_pop(log_unit_price)) AS cost
               FROM (SELECT *, log_unit_price > median(log_unit_price) OVER () AS dear FROM result)
               GROUP BY GROUPING SETS (segment, (log_area < ln(45), log_area < ln(75), dear)))
           SELECT sum(cost) FILTER (segment >= 0) / sum(cost) FILTER (segment IS NULL), count(segment) FROM costs""",
    )
    assert (inertia_ratio < 0.8, num_segments) == (True, 6)


def test_segmentation_handles_fewer_points_than_segments(spark, deliver):
    folder = deliver(raw_listings=[make_listing("a"), make_listing("b", title="Jiný")])
    assert [
        row.segment for row in models.segment_apartment_market(spark, folder).collect()
    ] == [0, 0]


def test_forecast_outperforms_historical_median(measure):
    [(error_ratio,)] = measure(
        models.forecast_regional_prices,
        """SELECT avg(abs(forecast / actual - 1)) / avg(abs(usual / actual - 1))
           FROM result JOIN (
               SELECT Region, offerType, median(PricePerM2) AS usual
               FROM clean_apartments WHERE "year" < 2024 GROUP BY ALL
           ) USING (Region, offerType)
           WHERE listings >= 10""",
    )
    assert error_ratio < 0.6


def test_forecast_from_single_month_is_flat_and_ignores_holdout_prices(spark, deliver):
    holdout = {"posted": "2024-02-10", "price": 10_800_000}
    folder = deliver(
        raw_listings=[
            make_listing("a"),
            make_listing("b", **holdout),
            make_listing("c", district="Zlín", **holdout),
        ]
    )
    expected = [(date(2024, month, 1), 0, None, 100_000.0) for month in (1, 3, 4, 5, 6)]
    forecast_df = models.forecast_regional_prices(spark, folder).drop(
        "Region", "offerType"
    )
    assert_same_rows(
        forecast_df.collect(), [*expected, (date(2024, 2, 1), 1, 200_000.0, 100_000.0)]
    )


def test_price_trends_are_least_squares_fits_or_null(spark, deliver):
    rng = random.Random(14)
    observations = [
        (rng.randrange(20, 140), rng.randrange(2_000), rng.randrange(2, 30) * 10**6)
        for _ in range(60)
    ]
    groups = {
        ("Brno", "sale"): observations,
        ("Zlín", "sale"): observations[:9],
        ("Praha", "sale"): [(70, days, price) for _, days, price in observations],
        ("Praha", "rent"): [
            (40 + 7 * (i % 2), 100 + 9 * (i % 2), 9_000 + i) for i in range(12)
        ],
    }
    rows = [
        make_listing(
            f"{district}{offer}{i}",
            district=district,
            offer=offer,
            area=area,
            price=price,
            title=i,
        )
        | {"createdat": str(date(2019, 1, 1) + timedelta(days))}
        for (district, offer), points in groups.items()
        for i, (area, days, price) in enumerate(points)
    ]
    design_matrix = [
        (1, math.log(area / 60), days / 365.25) for area, days, _ in observations
    ]
    intercept, elasticity, growth = np.linalg.lstsq(
        design_matrix, [math.log(price) for *_, price in observations]
    )[0]
    expected = [
        (
            "Jihomoravský kraj",
            "sale",
            60,
            math.exp(intercept),
            float(elasticity),
            math.exp(growth),
        ),
        ("Zlínský kraj", "sale", 9, None, None, None),
        ("Hlavní město Praha", "sale", 60, None, None, None),
        ("Hlavní město Praha", "rent", 12, None, None, None),
    ]
    assert_same_rows(
        models.fit_price_trends(spark, deliver(raw_listings=rows)).collect(), expected
    )


def test_address_variants_resolve_to_same_canonical_address(spark, deliver):
    defaults = {"address": "Hlavní 7, Vizovice", "city": "Vizovice", "district": "Zlín"}
    variants = [
        {},
        {},
        {
            "address": " HLAVNÍ 7, VIZOVICE",
            "city": "VIZOVICE ",
            "district": f"ZLÍN{NBSP}",
        },
        {
            "address": "Hlavni\u0301 7, Vizovice 2, Zlínský kraj",
            "city": None,
            "district": "okres Zli\u0301n",
        },
        {"address": "Hlavní 7, Vizovice, okres Zlín", "district": "?"},
        {"address": "Hlavní 7", "district": None},
    ]
    rows = [
        make_listing(f"same{i}", **defaults | overrides)
        for i, overrides in enumerate(variants)
    ]
    rows += [
        make_listing("town", address="Vizovice", city="Vizovice", district=""),
        make_listing(
            "abroad", address="Ring 7, Wien", city="Wien", district="Zahraničí"
        ),
        make_listing("nothing", address=None, city=None, district=None),
    ]
    addresses = {
        row.Id: row[5:]
        for row in models.canonicalize_addresses(
            spark, deliver(raw_listings=rows * 2)
        ).collect()
    }

    assert {
        address[:4] + address[5:]
        for listing_id, address in addresses.items()
        if listing_id.startswith("same")
    } == {("Hlavní", "7", "Vizovice", "Zlín", "Zlínský kraj", addresses["same0"][-1])}
    assert addresses["town"][:-1] == (
        None,
        None,
        "Vizovice",
        "Zlín",
        "town",
        "Zlínský kraj",
    )
    assert addresses["abroad"][:-1] == ("Ring", "7", "Wien", None, None, None)
    assert addresses["nothing"] == (None,) * 7
    assert len({address[-1] for address in addresses.values()}) == 4


def test_rare_town_affects_prediction_despite_high_cardinality(spark, deliver):
    rng = random.Random(1)
    town_prices = [(f"Town {i}", 4_000_000) for i in range(1_000) for _ in range(6)] + [
        ("Rare", 12_000_000)
    ] * 5
    rows = [
        make_listing(str(i), city=town, price=rng.gauss(price, price / 10))
        for i, (town, price) in enumerate(town_prices)
    ]
    rows += [
        make_listing(town, city=town, posted="2024-02-01")
        for town in ("Town 1", "Rare")
    ]
    predictions_df = models.predict_asking_price(
        spark, deliver(raw_listings=rows)
    ).select("Id", "predicted_price")
    predicted_prices = dict(predictions_df.collect())
    assert predicted_prices["Rare"] > 1.5 * predicted_prices["Town 1"]


def test_area_imputation_is_accurate_for_large_houses(spark, deliver):
    rows = [
        make_listing(str(area), kind="house", area=area) for area in range(880, 921)
    ]
    imputed_df = models.impute_living_area(
        spark, deliver(raw_listings=[*rows, make_listing("x", kind="house", area=None)])
    )
    assert imputed_df.first().predicted_area == pytest.approx(900, rel=0.02)


def test_forecast_extrapolates_four_percent_monthly_growth(spark, deliver):
    posted_dates = [date(2021 + month // 12, month % 12 + 1, 5) for month in range(36)]
    rows = [
        make_listing(str(day), posted=day, price=round(3_000_000 * 1.04**month))
        for month, day in enumerate(posted_dates)
    ]
    forecast_rows = (
        models.forecast_regional_prices(spark, deliver(raw_listings=rows))
        .orderBy("month")
        .collect()
    )
    expected = [3_000_000 / 54 * 1.04**month for month in range(36, 42)]
    assert [row.forecast for row in forecast_rows] == pytest.approx(expected, rel=0.015)


@pytest.mark.parametrize(
    "model",
    [
        models.impute_living_area,
        models.classify_room_rentals,
        models.segment_apartment_market,
    ],
)
def test_logs_convergence_warning_at_max_iterations(spark, sample, caplog, model):
    model(spark, sample("sf0.01"), max_iterations=1)
    assert "had not converged after" in caplog.text
