"""Regional apartment price trends and forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    covar_pop,
    datediff,
    exp,
    explode,
    lit,
    log,
    months_between,
    trunc,
    var_pop,
    when,
    zeroifnull,
)

from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.models.features import HOLDOUT_FROM
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_SERIES_KEYS = ["Region", "offerType"]

_BASE_DAY = date(2019, 1, 1)
_BASE_AREA = 60
_MIN_LISTINGS = 10
# Area and date are treated as collinear, with effects that cannot be separated, when 1 - r^2 is below this value.
_COLLINEARITY_TOLERANCE = 1e-10

# Half-lives, in months, of the observation weights for the national trend and the regional premium.
_TREND_HALF_LIFE = 6
_PREMIUM_HALF_LIFE = 18


def fit_price_trends(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate annual price growth per region and offer type, controlling for living area.

    Fits a least-squares regression of log price on log area and time from covariances computed in a single pass.
    `base_price` is the fitted price of 60 square metres on 2019-01-01. Estimates are null for groups with fewer
    than 10 listings or no unique solution.
    """
    log_area = log(col("livingArea") / _BASE_AREA)
    log_price = log("Price")
    years = datediff("Date", lit(_BASE_DAY)) / 365.25
    area_var = var_pop(log_area)
    time_var = var_pop(years)
    area_time_cov = covar_pop(log_area, years)
    area_price_cov = covar_pop(log_area, log_price)
    time_price_cov = covar_pop(years, log_price)

    determinant = area_var * time_var - area_time_cov * area_time_cov
    has_variance = (F.min("livingArea") < F.max("livingArea")) & (
        F.min("Date") < F.max("Date")
    )
    is_solvable = (
        (count("*") >= _MIN_LISTINGS)
        & has_variance
        & (determinant > _COLLINEARITY_TOLERANCE * area_var * time_var)
    )
    divisor = when(is_solvable, determinant)
    elasticity = (area_price_cov * time_var - time_price_cov * area_time_cov) / divisor
    growth = (time_price_cov * area_var - area_price_cov * area_time_cov) / divisor
    return (
        MarketData(spark, folder, settings)
        .apartments.groupBy(*_SERIES_KEYS)
        .agg(
            count("*").alias("listings"),
            exp(
                avg(log_price) - elasticity * avg(log_area) - growth * avg(years)
            ).alias("base_price"),
            elasticity.alias("area_elasticity"),
            exp(growth).alias("yearly_factor"),
        )
    )


def forecast_regional_prices(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_from: date = HOLDOUT_FROM,
    months: int = 6,
) -> DataFrame:
    """Return each region's forecast and actual median price per square metre, starting in the month of `holdout_from`.

    Regional monthly series are too noisy to extrapolate individually, so the forecast extrapolates the recent
    national trend and applies each region's recent premium or discount. Only earlier months are used for fitting.
    """
    first_month = trunc(lit(holdout_from), "month")
    month_offset = months_between(trunc("Date", "month"), first_month).cast("int")
    apartments_df = MarketData(spark, folder, settings).apartments.withColumn(
        "month_no", month_offset
    )
    monthly_df = checkpoint(
        summarize(apartments_df, [*_SERIES_KEYS, "month_no"], unit=col("PricePerM2"))
    )
    horizon_df = _fit_trend(monthly_df.filter(col("month_no") < 0)).withColumn(
        "month_no", explode(lit(list(range(months))))
    )
    return horizon_df.join(monthly_df, [*_SERIES_KEYS, "month_no"], "left").select(
        *_SERIES_KEYS,
        add_months(first_month, "month_no").alias("month"),
        zeroifnull("unit.count").alias("listings"),
        col("unit.median").alias("actual"),
        exp(col("level") + col("growth") * col("month_no")).alias("forecast"),
    )


def _fit_trend(history_df: DataFrame) -> DataFrame:
    """Estimate each series' log-price `level` at month 0 and monthly `growth`. Expects one row per series and month."""
    month_offset = col("month_no")
    listing_count = col("unit.count")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    offer_window = Window.partitionBy("offerType")

    def weighted_mean(
        value: Column, window: WindowSpec, half_life: float = float("inf")
    ) -> Column:
        weight = listing_count * F.pow(2.0, month_offset / half_life)
        return F.sum(weight * value).over(window) / F.sum(weight).over(window)

    def decayed_mean(value: Column) -> Column:
        return weighted_mean(value, offer_window, _TREND_HALF_LIFE)

    log_price = log("unit.median")
    national_index = col("national")
    centered_month = col("elapsed")
    # Adding 1 (month squared) to the variance shrinks the slope towards zero when the history is too short.
    slope = decayed_mean(centered_month * national_index) / (
        decayed_mean(centered_month * centered_month) + 1
    )
    return (
        history_df.withColumn(
            "relative", log_price - weighted_mean(log_price, series_window)
        )
        .withColumn(
            "national",
            weighted_mean(col("relative"), Window.partitionBy("offerType", "month_no")),
        )
        .withColumn(
            "premium",
            weighted_mean(
                log_price - national_index, series_window, _PREMIUM_HALF_LIFE
            ),
        )
        .withColumn("elapsed", month_offset - decayed_mean(month_offset))
        .withColumn("growth", slope)
        .withColumn(
            "level",
            col("premium")
            + decayed_mean(national_index)
            - col("growth") * decayed_mean(month_offset),
        )
        .groupBy(*_SERIES_KEYS)
        .agg(F.max("level").alias("level"), F.max("growth").alias("growth"))
    )
