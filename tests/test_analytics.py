"""Compare optimized analyses with brute-force references on input that stresses their optimizations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest

from flatsift import analytics
from flatsift.analytics import comparables
from flatsift.plain_sql import build_sql
from flatsift.plans.market import MarketData
from tests.comparing import assert_matches_sql, assert_same_rows, open_delivery
from tests.deliveries import make_listing


def make_distinct_listings(overrides):
    """Build one listing per dict in `overrides`, with unique titles so none is deduplicated as a repost."""
    return [
        make_listing(f"{i:05d}", title=i, **fields)
        for i, fields in enumerate(overrides)
    ]


def day(offset):
    return date(2021, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize("crowded_bucket", [20, 10**9], ids=["boxes", "direct"])
def test_comparables_handle_duplicate_points_clusters_antimeridian_and_pole(
    spark, deliver, crowded_bucket
):
    rng = random.Random(4)

    def jitter_point(lon, lat, degrees):
        return (
            f"{lon + rng.uniform(-degrees, degrees):.7f}",
            f"{lat + rng.uniform(-degrees, degrees):.7f}",
        )

    points = [("16.6", "49.2")] * 500 + [("NaN", "49.2"), ("0", "0"), (None, None)] * 3
    points += [
        jitter_point(16.6, 49.2, spread)
        for spread in (0.00001, 0.0002, 0.002, 0.03)
        for _ in range(150)
    ]
    points += [
        jitter_point(lon, 10, 0.002) for lon in (179.997, -179.997) for _ in range(30)
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(60)]
    overrides = [
        {
            "lon": lon,
            "lat": lat,
            "area": rng.choice([45, 49, 50, 55, 56, 61]),
            "posted": day(rng.randrange(25) * 15),
        }
        for lon, lat in rng.sample(points, len(points))
    ]
    input_dir = deliver(raw_listings=make_distinct_listings(overrides))
    result_df = comparables.find_comparables(
        MarketData(spark, input_dir).apartments, count=3, crowded_bucket=crowded_bucket
    )
    assert_matches_sql(result_df, input_dir, build_sql("nearest_comparables"))


def make_two_apartment_blocks(n_listings):
    """Build listings for two apartment blocks, each about 40 m wide, 500 m apart and bulk-posted ten days apart."""
    rng = random.Random(n_listings)
    return make_distinct_listings(
        {
            "lon": f"{16.6 + rng.uniform(0, 0.0005):.7f}",
            "lat": f"{49.2 + 0.0045 * (i % 2) + rng.uniform(0, 0.0004):.7f}",
            "posted": day(10 * (i % 2)),
        }
        for i in range(n_listings)
    )


def test_comparables_search_between_dense_blocks_is_exact_and_near_linear(
    spark, deliver, monkeypatch
):
    original_open_boxes = comparables._open_boxes
    pair_counts = Counter()

    def open_boxes_spy(frontier, boxes):
        pairs_df = original_open_boxes(frontier, boxes)
        pair_counts[n_listings] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(comparables, "_open_boxes", open_boxes_spy)
    for n_listings in (8_000, 1_000):
        input_dir = deliver(raw_listings=make_two_apartment_blocks(n_listings))
        result_df = analytics.nearest_comparables(spark, input_dir)
    assert_matches_sql(result_df, input_dir, build_sql("nearest_comparables"))
    assert (
        8 < pair_counts[8_000] / pair_counts[1_000] < 16
    ), "pairing up the blocks would take 64 times as many"


@pytest.mark.parametrize(
    "job", [analytics.cross_portal_matches, analytics.cluster_same_property]
)
def test_matching_at_date_and_price_tolerance_boundaries(spark, deliver, job):
    rng = random.Random(6)
    overrides = [
        {
            "address": rng.choice(["Krátká {}", " KRÁTKÁ {} "]).format(house_number),
            "url": rng.choice(
                [f"https://www.{portal}.example/" for portal in portals] * 8
                + [None, "x"]
            ),
            "posted": day(rng.choice([0, 30, 31, rng.randrange(150)])),
            "price": rng.choice(
                [4_000_000, 4_200_000, 4_200_001, rng.randrange(4_000_000, 5_200_000)]
            ),
        }
        for house_number, portals in enumerate(["ab"] * 40 + ["abc"] * 20 + ["a"])
        for _ in range(rng.randrange(2, 30))
    ]
    overrides += [
        {"address": "Krátká", "url": f"https://www.{portal}.example/"}
        for portal in "ab"
    ]
    input_dir = deliver(raw_listings=make_distinct_listings(overrides))
    assert_matches_sql(job(spark, input_dir), input_dir, build_sql(job.__name__))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_property_clustering_checks_date_and_price_tolerances_jointly(spark, deliver):
    rng = random.Random(8)
    overrides = [
        {
            "address": f"Krátká {house_number}",
            "url": f"https://www.{portal}.example/",
            "posted": day(house_number + 42 * is_later + rng.randrange(25)),
            "price": round(
                4_000_000
                * 1.05
                ** (
                    house_number / 50
                    + 1.3 * (is_later ^ house_number % 2)
                    + 0.8 * rng.random()
                )
            ),
        }
        for house_number in range(150)
        for is_later, portal in enumerate(rng.sample("ab", 2))
        for _ in range(7)
    ]
    input_dir = deliver(raw_listings=make_distinct_listings(overrides))
    assert_matches_sql(
        analytics.cluster_same_property(spark, input_dir),
        input_dir,
        build_sql("cluster_same_property"),
    )


def test_supply_hotspots_handle_irregular_shapes_around_origin(spark, deliver):
    rng = random.Random(9)
    cells = [
        (x, y)
        for x in range(-12, 12)
        for y in range(-12, 12)
        for _ in range(rng.choice([1, 1, 3]))
    ]
    overrides = [
        {"lon": f"{x / 100 + 0.001:.3f}", "lat": f"{y / 100:.2f}"} for x, y in cells
    ]
    input_dir = deliver(raw_listings=make_distinct_listings(overrides))
    assert_matches_sql(
        analytics.supply_hotspots(spark, input_dir),
        input_dir,
        build_sql("supply_hotspots"),
    )


def test_outlier_trimming_matches_exact_arithmetic(spark, deliver):
    rng = random.Random(10)
    markets = {
        "long tail": [round(60_000 * rng.paretovariate(2)) for _ in range(400)],
        "both tails": [round(rng.gauss(900_000, 9_000)) for _ in range(80)]
        + [50_000, 700_000, 10**17],
        "exactly on the limit": [70_001] * 17 + [70_000, 70_002],
        "equal once trimmed": [70_001] * 30 + [10**15],
        "alone": [80_000],
    }
    overrides = [
        {"kind": kind, "area": 50, "price": 50 * price}
        for kind, prices in markets.items()
        for price in prices
    ]
    expected = []
    for prices in markets.values():
        removal_iterations = {}
        while True:
            inliers = [
                Fraction(price) for price in prices if price not in removal_iterations
            ]
            mean, variance = statistics.mean(inliers), (
                statistics.variance(inliers) if len(inliers) > 1 else 0
            )
            outliers = [
                int(price) for price in inliers if (price - mean) ** 2 > 9 * variance
            ]
            if not outliers:
                break
            removal_iterations |= dict.fromkeys(
                outliers, max(removal_iterations.values(), default=0) + 1
            )
        expected += [
            (price, removal_iterations.get(price), float(mean)) for price in prices
        ]

    trimmed_df = analytics.trim_unit_price_outliers(
        spark, deliver(raw_listings=make_distinct_listings(overrides))
    )
    assert_same_rows(
        trimmed_df.orderBy("Id").drop("Id").collect(), expected, ordered=True
    )
    assert max(iteration or 0 for _, iteration, _ in expected) >= 5


def test_repeat_listing_index_matches_least_squares_fit_over_all_pairs(spark, deliver):
    rng = random.Random(12)
    quarters = [
        date(year, month, 1) for year in (2020, 2021) for month in (1, 4, 7, 10)
    ]
    observations = [
        (rng.randrange(40), rng.randrange(8), rng.randrange(3_000_000, 6_000_000))
        for _ in range(200)
    ]
    overrides = [
        {"address": f"Krátká {property_id}", "posted": quarters[q], "price": price}
        for property_id, q, price in observations
    ]
    overrides += [
        {"address": "Unlinked 1", "posted": posted}
        for posted in ("2023-01-05", "2023-08-05")
    ]
    overrides += [
        {"address": "No number", "posted": posted}
        for posted in ("2019-01-05", "2020-01-05")
    ]

    log_prices = defaultdict(list)
    for property_id, q, price in sorted(observations):
        log_prices[property_id, q].append(math.log(price))
    pairs = [
        (prev, curr)
        for prev, curr in zip(log_prices, list(log_prices)[1:], strict=False)
        if prev[0] == curr[0]
    ]
    design_matrix = np.array(
        [np.eye(8)[curr_q] - np.eye(8)[prev_q] for (_, prev_q), (_, curr_q) in pairs]
    )
    log_changes = [
        statistics.fmean(log_prices[curr]) - statistics.fmean(log_prices[prev])
        for prev, curr in pairs
    ]
    effects = [0, *np.linalg.lstsq(design_matrix[:, 1:], log_changes)[0]]
    pair_counts = Counter(q for pair in pairs for _, q in pair)

    index_df = analytics.repeat_listing_price_index(
        spark, deliver(raw_listings=make_distinct_listings(overrides))
    )
    expected = [
        ("sale", quarter, pair_counts[q], 100 * math.exp(effects[q]))
        for q, quarter in enumerate(quarters)
    ]
    assert_same_rows(index_df.collect(), expected)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, sample):
    input_dir = sample("sf0.1")
    prices_by_group = defaultdict(list)
    apartments = open_delivery(input_dir, "clean_apartments").sql(
        'SELECT offerType, "year", Region, PricePerM2 FROM clean_apartments ORDER BY PricePerM2'
    )
    for offer, year, region, price in apartments.fetchall():
        prices_by_group[offer, year, region].append(price)
        prices_by_group[offer, year, "ALL"].append(price)

    rows = analytics.approx_unit_price_quantiles(spark, input_dir).collect()
    assert len(rows) == len(prices_by_group)
    for offer, year, region, group_size, *quantiles in rows:
        prices = prices_by_group[offer, year, region]
        assert (group_size, quantiles) == (len(prices), sorted(quantiles))
        for probability, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == quantile
            ]
            assert (
                min(abs(rank - probability * group_size) for rank in ranks)
                <= 0.002 * group_size + 1
            )
