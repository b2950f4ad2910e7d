"""Rankings and quantiles of price per square metre within peer groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    percentile_approx,
    row_number,
    try_divide,
    zeroifnull,
)

from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.medians import rank_values, summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.operators.standardize import with_year
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def unit_price_percentile_ranks(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each listing by price per square metre, nationally and within its city.

    Listings are ranked within their offer type, property type and year. Ranks are exact and ties share a rank.
    """
    peer_keys = ["offerType", "propertyType", "year"]
    cleaned = with_year(MarketData(spark, folder, settings).listings)
    listings = checkpoint(cleaned.select("Id", "PricePerM2", "City", *peer_keys))
    national_ranks = _rank_within_peers(listings, peer_keys, "national")
    city_ranks = _rank_within_peers(listings, [*peer_keys, "City"], "city")
    ranked = lookup_join(
        listings,
        city_ranks.join(national_ranks, [*peer_keys, "PricePerM2"]),
        [*peer_keys, "City", "PricePerM2"],
    )
    return ranked.select(
        "Id",
        "PricePerM2",
        "national_rank",
        "national_percentile",
        "city_rank",
        "city_percentile",
    )


def _rank_within_peers(
    listings: DataFrame, peer_keys: Sequence[str], prefix: str
) -> DataFrame:
    rows_below = col("rows_below")
    percentile = zeroifnull(try_divide(rows_below, col("count") - 1))
    return rank_values(listings, peer_keys, "PricePerM2").select(
        *peer_keys,
        "PricePerM2",
        (rows_below + 1).alias(f"{prefix}_rank"),
        percentile.alias(f"{prefix}_percentile"),
    )


def cheapest_listings_per_district(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 5,
) -> DataFrame:
    """Return the `top` cheapest apartments per square metre for each district, offer type and year.

    Each row includes its ratio to the group median. Only CZK prices are used, as euro prices would rank too low.
    """
    keys = ["Region", "District", "offerType", "year"]
    czk_apartments = with_year(MarketData(spark, folder, settings).apartments).filter(
        col("Currency") == "CZK"
    )
    apartments = checkpoint(czk_apartments.select(*keys, "Id", "Date", "PricePerM2"))
    price_window = Window.partitionBy(*keys).orderBy("PricePerM2", desc("Date"), "Id")
    cheapest = apartments.withColumn(
        "position", row_number().over(price_window)
    ).filter(col("position") <= top)
    return cheapest.join(
        summarize(apartments, keys, unit=col("PricePerM2")), keys
    ).select(
        *keys,
        "position",
        "Id",
        "PricePerM2",
        try_divide("PricePerM2", "unit.median").alias("ratio_to_median"),
    )


def approx_unit_price_quantiles(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of apartment price per square metre by offer type, year and region.

    The region "ALL" covers the whole country. Runs in a single pass using mergeable sketches. Each quantile
    is an observed value from its group, within 0.1% of the exact rank.
    """
    apartments = with_year(MarketData(spark, folder, settings).apartments)
    base_keys = ["offerType", "year"]
    quantiles = percentile_approx(
        "PricePerM2", [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    summary = apartments.groupingSets(
        [[*base_keys, "Region"], base_keys], *base_keys, "Region"
    ).agg(
        count("*").alias("listings"),
        *[
            quantiles[index].alias(f"p{percent:02d}")
            for index, percent in enumerate(_PERCENTILES)
        ],
    )
    return summary.fillna({"Region": "ALL"})
