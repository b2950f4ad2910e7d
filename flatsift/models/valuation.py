"""Apartment valuation using a hedonic regression of the asking price per square metre."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    concat,
    datediff,
    exp,
    greatest,
    lit,
    log,
    lower,
    percentile_approx,
    trim,
    when,
    zeroifnull,
)

from flatsift.distributed.scratch import scratch_table
from flatsift.models.features import (
    HOLDOUT_FROM,
    MAX_ITERATIONS,
    TARGET_COLUMN,
    TERMS_COLUMN,
    categorical_term,
    fit_robust,
    tokenize,
)
from flatsift.operators.standardize import rooms
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.tables import Table, resolve_target

# The model has two parts: a baseline price level per offer type, and a regression on the residuals.
PRICE_LEVELS_PATH = "models/asking_price/levels"
PRICE_REGRESSION_PATH = "models/asking_price/regression"

_OFFER_TYPES = ("rent", "sale")
# Knots of the piecewise linear price trend, in years before the end of the training data.
_TREND_KNOTS = (1.5, 2.5, 3.5, 10.0)


def predict_asking_price(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_from: date = HOLDOUT_FROM,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a price model on area, layout, location, date and text, and score apartments from `holdout_from` onward.

    The model is saved under `models/asking_price` and reloaded for scoring. Predictions are null for
    offer types with no training data.
    """
    target = resolve_target(spark, target)
    is_holdout = col("Date") >= holdout_from
    apartments = scratch_table(MarketData(spark, folder, settings).apartments)
    training = apartments.filter(~is_holdout)
    holdout = apartments.filter(is_holdout)
    if training.isEmpty():
        predictions = holdout.withColumn("predicted_price", lit(None).cast("double"))
    else:
        train_price_model(training, target, max_iterations)
        predictions = predict_apartment_prices(holdout, target)
    return predictions.select("Id", "offerType", "Price", "predicted_price")


def train_price_model(
    apartments: DataFrame, target: str, max_iterations: int = MAX_ITERATIONS
) -> None:
    """Fit the model on cleaned, materialized `apartments` and save it under `target`."""
    log_unit_price = log(col("Price") / col("livingArea"))
    price_levels = apartments.groupBy("offerType").agg(
        percentile_approx(log_unit_price, 0.5).alias("level"),
        F.max("Date").alias("trained_until"),
    )
    Table(apartments.sparkSession, target, PRICE_LEVELS_PATH).replace(price_levels)

    training = _with_features(apartments, target).withColumn(
        TARGET_COLUMN, log_unit_price - col("level")
    )
    model = fit_robust(training, list(_numeric_features()), max_iterations)
    model.write().overwrite().save(f"{target}/{PRICE_REGRESSION_PATH}")


def predict_apartment_prices(apartments: DataFrame, target: str) -> DataFrame:
    """Add `predicted_price` using the model saved under `target`. The input does not need a price column."""
    predictions = PipelineModel.load(f"{target}/{PRICE_REGRESSION_PATH}").transform(
        _with_features(apartments, target)
    )
    unit_price = exp(col("level") + col("prediction"))
    return predictions.select(
        *apartments.columns, (unit_price * col("livingArea")).alias("predicted_price")
    )


def _with_features(apartments: DataFrame, target: str) -> DataFrame:
    # Safe to broadcast: cleaning keeps only two offer types, so this table has at most two rows.
    price_levels = broadcast(
        Table(apartments.sparkSession, target, PRICE_LEVELS_PATH).read()
    )
    features = {
        **_numeric_features(),
        TERMS_COLUMN: concat(_feature_terms(), tokenize("Description")),
    }
    return apartments.join(price_levels, "offerType", "left").withColumns(features)


def _numeric_features() -> dict[str, Column]:
    """Build log area and piecewise linear trend features per offer type, damping the trend after the training period."""
    years = zeroifnull(datediff("Date", "trained_until")) / 365.25
    years = when(years > 0, asinh(years)).otherwise(years)
    base_features = {"area": log(col("livingArea") / 60)}
    base_features |= {
        f"trend_{index}": greatest(years, lit(-knot))
        for index, knot in enumerate(_TREND_KNOTS)
    }
    return {
        f"{offer_type}_{name}": when(col("offerType") == offer_type, value).otherwise(
            0.0
        )
        for offer_type in _OFFER_TYPES
        for name, value in base_features.items()
    }


def _feature_terms() -> Column:
    district = lower("District")
    town = lower(trim("City"))
    return array(
        categorical_term("offer", "offerType"),
        categorical_term("currency", "Currency"),
        categorical_term("rooms", rooms()),
        categorical_term("region", "Region"),
        categorical_term("regional_offer", "Region", "offerType"),
        categorical_term("district", district),
        categorical_term("town", town),
        categorical_term("district_seat", district.contains(town), "offerType"),
    )
