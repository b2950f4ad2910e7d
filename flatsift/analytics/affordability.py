"""Affordability metrics comparing prices with wages and inflation. Currency is ignored, as it is in cleaning.

Periods with missing data yield null; values are not filled from adjacent periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when, zeroifnull

from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.medians import summarize
from flatsift.operators.economy import with_inflation_index
from flatsift.operators.standardize import with_year
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_REGION_YEAR_KEYS = ["Region", "year"]


def enrich_wages_and_inflation(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cleaned listing's price adjusted for inflation and as a multiple of the regional monthly wage."""
    market = MarketData(spark, folder, settings)
    listings = with_inflation_index(
        with_year(market.listings), market.inflation, "Date"
    )
    return lookup_join(listings, market.wages, _REGION_YEAR_KEYS, "left").select(
        "Id",
        "Date",
        "Region",
        "Price",
        "wage",
        "InflationIndex",
        (col("Price") / col("InflationIndex")).alias("real_price"),
        (col("PricePerM2") / col("InflationIndex")).alias("real_unit_price"),
        (col("Price") / col("wage")).alias("price_in_wages"),
    )


def purchase_affordability(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the median sale price in years of the regional wage, per region, year and property type."""
    market = MarketData(spark, folder, settings)
    keys = [*_REGION_YEAR_KEYS, "propertyType"]
    sales = with_year(market.listings.filter(col("offerType") == "sale"))
    prices = summarize(sales, keys, price=col("Price"), unit=col("PricePerM2"))
    return prices.join(market.wages, _REGION_YEAR_KEYS, "left").select(
        *keys,
        col("price.count").alias("listings"),
        col("price.median").alias("median_price"),
        col("unit.median").alias("median_unit_price"),
        "wage",
        (col("price.median") / (12 * col("wage"))).alias("years_of_wage"),
        (col("unit.median") / col("wage")).alias("wages_per_m2"),
    )


def rent_burden(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute median apartment rent as a share of the regional wage, and summarize rentals costing at most 30% of it."""
    market = MarketData(spark, folder, settings)
    wage = col("wage")
    rentals = with_year(market.apartments.filter(col("offerType") == "rent"))
    rentals = lookup_join(rentals, market.wages, _REGION_YEAR_KEYS, "left")
    affordable_area = when(10 * col("Price") <= 3 * wage, col("livingArea"))
    return summarize(
        rentals, [*_REGION_YEAR_KEYS, "wage"], rent=col("Price"), area=affordable_area
    ).select(
        *_REGION_YEAR_KEYS,
        col("rent.count").alias("listings"),
        col("rent.median").alias("median_rent"),
        wage,
        (col("rent.median") / wage).alias("burden"),
        when(wage.isNotNull(), zeroifnull("area.count")).alias("affordable"),
        col("area.median").alias("affordable_median_area"),
    )


def price_and_wage_growth(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare year-on-year growth in apartment prices per square metre with wage growth and the year's inflation."""
    market = MarketData(spark, folder, settings)
    keys = ["Region", "offerType", "year"]
    medians = summarize(with_year(market.apartments), keys, unit=col("PricePerM2"))
    prices = _with_growth(
        medians, ["Region", "offerType"], "unit.median", "price_ratio"
    )
    wages = _with_growth(market.wages, ["Region"], "wage", "wage_ratio")
    inflation = market.inflation.groupBy("Year").agg(
        avg("Inflation").alias("mean_inflation")
    )
    return (
        prices.join(wages, _REGION_YEAR_KEYS, "left")
        .join(inflation.withColumnRenamed("Year", "year"), "year", "left")
        .select(
            *keys,
            col("unit.median").alias("median_unit_price"),
            "price_ratio",
            "wage_ratio",
            (col("price_ratio") / col("wage_ratio")).alias("price_to_wage_growth"),
            "mean_inflation",
        )
    )


def _with_growth(
    df: DataFrame, partition_keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    previous_year_window = (
        Window.partitionBy(*partition_keys).orderBy("year").rangeBetween(-1, -1)
    )
    return df.withColumn(
        output_col, try_divide(value_col, F.max(value_col).over(previous_year_window))
    )
