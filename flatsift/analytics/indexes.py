"""Quarterly apartment price indexes that control for changes in the mix of listed properties."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lag,
    lit,
    log,
    trunc,
    when,
    year,
)

from flatsift.distributed.medians import summarize
from flatsift.functions.text import has_digit
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.inline import create_inline_table

# The areas at which a new size band begins.
_SIZE_BANDS = (40, 60, 90)


def mix_adjusted_price_index(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    base_year: int = 2019,
) -> DataFrame:
    """Compute a fixed-basket index per offer type, with `base_year` = 100.

    The basket is that year's listings, stratified by region and size band. It is priced each quarter at the
    strata's median prices per square metre, excluding strata that have no listings in the quarter.
    """
    stratum_keys = ["offerType", "Region", "size_band"]
    quarter = col("quarter")
    size_band = sum((col("livingArea") >= area).cast("int") for area in _SIZE_BANDS)
    # Base-year listings are counted twice: in their own quarter, and under a null quarter representing the full year.
    posted_quarter = trunc("Date", "quarter")
    periods = when(
        year("Date") == base_year, array(posted_quarter, lit(None))
    ).otherwise(array(posted_quarter))
    apartments = MarketData(spark, folder, settings).apartments.withColumn(
        "size_band", size_band
    )
    medians = summarize(
        apartments.withColumn("quarter", explode(periods)),
        [*stratum_keys, "quarter"],
        unit=col("PricePerM2"),
    )

    weight = col("base.count")
    return (
        medians.withColumn(
            "base",
            F.max(when(quarter.isNull(), col("unit"))).over(
                Window.partitionBy(*stratum_keys)
            ),
        )
        .filter(quarter.isNotNull() & weight.isNotNull())
        .groupBy("offerType", "quarter")
        .agg(
            count("*").alias("strata"),
            F.sum("unit.count").alias("listings"),
            (
                100
                * F.sum(weight * col("unit.median"))
                / F.sum(weight * col("base.median"))
            ).alias("price_index"),
        )
    )


def repeat_listing_price_index(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a repeat-sales index (Bailey, Muth and Nourse, 1963) per offer type, with its first quarter = 100.

    The index tracks properties listed in multiple quarters, identified by city, street address and area.
    Spark sums their price changes per pair of quarters. The least-squares fit needs only those sums,
    so the number of rows collected to the driver is bounded by the date range, not the data volume.
    """
    edges_by_offer = defaultdict(list)
    for edge in _aggregate_quarter_pairs(
        MarketData(spark, folder, settings).apartments
    ).collect():
        edges_by_offer[edge.offerType].append(edge)
    rows = [
        (offer, *point)
        for offer, edges in sorted(edges_by_offer.items())
        for point in _fit_index(edges)
    ]
    return create_inline_table(
        spark, rows, "offerType string, quarter date, pairs bigint, price_index double"
    )


def _aggregate_quarter_pairs(apartments: DataFrame) -> DataFrame:
    """Count `pairs` of consecutive observations and sum their log price `change`, per offer type and quarter pair."""
    property_keys = ["offerType", "City", "Address", "livingArea"]
    observations = apartments.filter(has_digit(col("Address"))).groupBy(
        *property_keys, trunc("Date", "quarter").alias("later")
    )
    window = Window.partitionBy(*property_keys).orderBy("later")
    price_changes = observations.agg(avg(log("Price")).alias("level")).withColumns(
        {
            "earlier": lag("later").over(window),
            "change": col("level") - lag("level").over(window),
        }
    )
    quarter_pairs = price_changes.filter(col("earlier").isNotNull()).groupBy(
        "offerType", "earlier", "later"
    )
    return quarter_pairs.agg(count("*").alias("pairs"), F.sum("change").alias("change"))


def _fit_index(edges: Sequence[Row]) -> Iterator[tuple[date, int, float]]:
    """Solve the normal equations for the quarters connected to the first one, treating quarter pairs as graph edges."""
    quarters = sorted(
        {quarter for edge in edges for quarter in (edge.earlier, edge.later)}
    )
    quarter_to_index = {quarter: index for index, quarter in enumerate(quarters)}
    earlier, later = (
        np.array([quarter_to_index[edge[endpoint]] for edge in edges])
        for endpoint in ("earlier", "later")
    )
    pair_counts, changes = (
        np.array([edge[name] for edge in edges]) for name in ("pairs", "change")
    )

    is_connected = np.arange(len(quarters)) == 0
    while (is_frontier := is_connected[earlier] != is_connected[later]).any():
        is_connected[earlier[is_frontier]] = is_connected[later[is_frontier]] = True
    is_free = is_connected & (np.arange(len(quarters)) > 0)

    def sum_by_quarter(edge_values: np.ndarray, earlier_sign: int) -> np.ndarray:
        return np.bincount(
            later, edge_values, len(quarters)
        ) + earlier_sign * np.bincount(earlier, edge_values, len(quarters))

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        return is_free * sum_by_quarter(
            pair_counts * (effects[later] - effects[earlier]), earlier_sign=-1
        )

    pairs_per_quarter = sum_by_quarter(pair_counts, earlier_sign=1)
    log_levels = _conjugate_gradients(
        apply_normal_matrix,
        is_free * sum_by_quarter(changes, earlier_sign=-1),
        diagonal=pairs_per_quarter,
    )
    for index in np.flatnonzero(is_connected):
        yield quarters[index], int(pairs_per_quarter[index]), float(
            100 * np.exp(log_levels[index])
        )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system to within rounding error, using matrix-free preconditioned conjugate gradients."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > 1e-28 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
