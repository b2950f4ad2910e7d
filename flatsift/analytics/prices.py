"""Price aggregates by location, period and property type. All medians are exact."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.operators.economy import with_inflation_index
from flatsift.operators.standardize import rooms, with_year
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings


def regional_monthly_prices(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute nominal and inflation-adjusted monthly prices per region, offer type and property type."""
    market = MarketData(spark, folder, settings)
    keys = ["Region", "offerType", "propertyType", "month"]
    listings = market.listings.withColumn("month", trunc("Date", "month"))
    monthly_stats = summarize(
        listings, keys, unit=col("PricePerM2"), price=col("Price")
    )
    return with_inflation_index(monthly_stats, market.inflation, "month").select(
        *keys,
        col("unit.count").alias("listings"),
        col("unit.mean").alias("mean_unit_price"),
        col("unit.median").alias("median_unit_price"),
        col("price.median").alias("median_price"),
        (col("unit.median") / col("InflationIndex")).alias("real_median_unit_price"),
    )


def gross_rental_yield(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute gross yield per district and year: annualized median rent over median sale price, both per square metre."""
    apartments = with_year(MarketData(spark, folder, settings).apartments)
    keys = ["Region", "District", "year"]
    unit_prices = {
        offer: when(col("offerType") == offer, col("PricePerM2"))
        for offer in ("rent", "sale")
    }
    return summarize(apartments, keys, **unit_prices).select(
        *keys,
        zeroifnull("rent.count").alias("rent_listings"),
        zeroifnull("sale.count").alias("sale_listings"),
        col("rent.median").alias("rent_per_m2"),
        col("sale.median").alias("sale_per_m2"),
        try_divide(12 * col("rent.median"), "sale.median").alias("gross_yield"),
    )


def layout_price_matrix(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot median apartment prices by room count, per region, offer type and year."""
    keys = ["Region", "offerType", "year"]
    room_count = col("rooms")
    apartments = with_columns_once(
        with_year(MarketData(spark, folder, settings).apartments), {"rooms": rooms()}
    )
    room_filters = {
        "rooms_1": room_count == 1,
        "rooms_2": room_count == 2,
        "rooms_3": room_count == 3,
        "rooms_4_plus": room_count >= 4,
        "rooms_unknown": room_count.isNull(),
    }
    matrix = summarize(
        apartments,
        keys,
        **{
            name: when(condition, col("Price"))
            for name, condition in room_filters.items()
        },
    )
    listing_count = sum(zeroifnull(f"{name}.count") for name in room_filters)
    return matrix.select(
        *keys,
        listing_count.alias("listings"),
        *[col(f"{name}.median").alias(name) for name in room_filters],
    )


def market_summary_cube(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a dashboard cube over region, year and property type; a null dimension means all values.

    Rentals and sales are always aggregated separately. Listings are pre-aggregated by unit price, so only those
    aggregates are expanded into the eight grouping sets.
    """
    dimensions = ["Region", "year", "propertyType"]
    keys = ["offerType", *dimensions]
    measures = ["listings", "price", "area"]
    pre_aggregated = (
        with_year(MarketData(spark, folder, settings).listings)
        .groupBy(*keys, "PricePerM2")
        .agg(
            count("*").alias("listings"),
            F.sum(col("Price").cast("double")).alias("price"),
            F.sum(col("livingArea").cast("double")).alias("area"),
        )
    )
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_sets = [["offerType", "PricePerM2", *subset] for subset in subsets]
    sums = [F.sum(name).alias(name) for name in measures]
    cube = (
        checkpoint(pre_aggregated)
        .groupingSets(grouping_sets, *keys, "PricePerM2")
        .agg(*sums)
    )
    cube = cube.select(struct(*keys).alias("cell"), "PricePerM2", *measures)

    medians = summarize(cube, ["cell"], weight="listings", unit=col("PricePerM2"))
    return medians.join(cube.groupBy("cell").agg(*sums), "cell").select(
        "cell.*",
        "listings",
        (col("price") / col("listings")).alias("mean_price"),
        (col("area") / col("listings")).alias("mean_area"),
        col("unit.median").alias("median_unit_price"),
    )


def rolling_unit_price(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    window_days: int = 90,
) -> DataFrame:
    """Compute total apartment price divided by total area over a trailing window, per day, region and offer type.

    Days without listings are included as long as their window contains at least one.
    """
    keys = ["Region", "offerType"]
    daily_totals = (
        MarketData(spark, folder, settings)
        .apartments.groupBy(*keys, "Date")
        .agg(
            count("*").alias("listings"),
            F.sum(col("Price").cast("double")).alias("price"),
            F.sum("livingArea").alias("area"),
        )
    )
    last_day_counted = least(
        date_add("Date", window_days - 1), F.max("Date").over(Window.partitionBy(*keys))
    )
    return (
        daily_totals.withColumn("days_counted", datediff(last_day_counted, "Date"))
        .withColumn("days_later", explode(sequence(lit(0), "days_counted")))
        .groupBy(*keys, date_add("Date", "days_later").alias("day"))
        .agg(
            F.sum("listings").alias("listings"),
            (F.sum("price") / F.sum("area")).alias("unit_price"),
        )
    )
