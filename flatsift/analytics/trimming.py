"""Price outlier detection per local market, using iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    greatest,
    least,
    lit,
    max_by,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import checkpoint
from flatsift.operators.standardize import with_year
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_MARKET_KEYS = ["Region", "offerType", "propertyType", "year"]
# Prevents floating-point error from removing a price that lies exactly on a bound.
_TOLERANCE = 1 + 1e-12


def trim_unit_price_outliers(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    deviations: float = 3.0
) -> DataFrame:
    """Flag price outliers that fixed national limits miss, per region, offer type, property type and year.

    Each iteration removes the prices per square metre that lie more than `deviations` standard deviations from
    the mean of those remaining, until convergence. Returns one row per listing with the iteration that removed
    it, if any, and its market's final mean.
    """
    return trim_price_outliers(MarketData(spark, folder, settings).listings, deviations)


def trim_price_outliers(listings: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip cleaned `listings`. Iterations read only a price histogram and track one price range per market."""
    if deviations < 1:
        raise ValueError("a limit below one standard deviation can empty a market")
    price = col("PricePerM2")
    listings = checkpoint(with_year(listings).select(*_MARKET_KEYS, "Id", price))
    histogram = checkpoint(listings.groupBy(*_MARKET_KEYS, price).count())

    remaining = histogram.withColumn("low", lit(0.0))
    iterations = []
    while True:
        iterations.append(
            checkpoint(_compute_price_bounds(remaining, deviations)).withColumn(
                "number", lit(len(iterations) + 1)
            )
        )
        unconverged = SkewAwareLookup(
            iterations[-1].filter("removes_any").select(*_MARKET_KEYS, "low", "high"),
            is_stored=True,
        )
        if unconverged.is_empty:
            break
        remaining = unconverged.join_to(histogram, _MARKET_KEYS).filter(
            price.between(col("low"), col("high"))
        )

    market_stats = (
        reduce(DataFrame.unionByName, iterations)
        .groupBy(*_MARKET_KEYS)
        .agg(
            collect_list(struct("number", "low", "high")).alias("passes"),
            max_by("mean", "number").alias("market_mean"),
        )
    )
    violated_bounds = F.filter(
        "passes", lambda bounds: ~price.between(bounds["low"], bounds["high"])
    )
    return lookup_join(listings, market_stats, _MARKET_KEYS).select(
        "Id",
        price,
        array_min(violated_bounds["number"]).alias("removed_in_round"),
        "market_mean",
    )


def _compute_price_bounds(histogram: DataFrame, deviations: float) -> DataFrame:
    """Compute each market's `mean` price and its inclusive clipping bounds `low` and `high` for one iteration."""
    price = col("PricePerM2").cast("double")
    weight = col("count")
    # Shift by the previous lower bound to keep the sums small and the variance numerically stable.
    offset = price - rint("low")
    count = F.sum(weight)
    total = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    mean = F.min(rint("low")) + total / count
    variance = try_divide((count * sum_squares - total * total) / count, count - 1)
    margin = when(
        (F.min(price) < F.max(price)) & (variance > 0),
        deviations * _TOLERANCE * sqrt(variance),
    )
    low = greatest(F.min(price), mean - margin)
    high = least(F.max(price), mean + margin)
    return histogram.groupBy(*_MARKET_KEYS).agg(
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        ((low > F.min(price)) | (high < F.max(price))).alias("removes_any"),
    )
