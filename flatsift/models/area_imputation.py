"""Living area imputation for listings whose text does not state an area."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    date_sub,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    trim,
    when,
    year,
    zeroifnull,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.models.features import (
    HOLDOUT_FROM,
    MAX_ITERATIONS,
    TARGET_COLUMN,
    TERMS_COLUMN,
    categorical_term,
    fit_robust,
)
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings


def impute_living_area(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_from: date = HOLDOUT_FROM,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the living area of listings that cleaning rejects for a missing area (role "imputed").

    Features are layout, type, price, date and location. Text is excluded because it has no area for these listings.
    Cleaned listings dated on or after `holdout_from` are also scored (role "test") to evaluate the model.
    """
    rejection = col("rejection")
    role = (
        when(rejection == "no_area", "imputed")
        .when(rejection.isNull() & (col("Date") >= holdout_from), "test")
        .when(rejection.isNull(), "train")
    )
    assessed_df = Cleaning(spark, folder, settings).assessed.withColumns(
        {"role": role, TERMS_COLUMN: _term_features(holdout_from)}
    )
    listings_df = checkpoint(
        assessed_df.select(
            "Id",
            "role",
            "livingArea",
            "offerType",
            "Price",
            "Arrangement",
            TERMS_COLUMN,
        )
    )
    train_df = listings_df.filter((col("role") == "train") & (col("livingArea") > 0))
    inference_df = listings_df.filter(col("role") != "train")
    predicted_area = lit(None).cast("double")

    if not train_df.isEmpty():
        numeric_features = _numeric_features(
            dict(
                train_df.groupBy("offerType")
                .agg(percentile_approx("Price", 0.5))
                .collect()
            )
        )
        features_df = train_df.withColumns(
            {TARGET_COLUMN: log("livingArea"), **numeric_features}
        )
        inference_df = fit_robust(
            features_df, list(numeric_features), max_iterations
        ).transform(inference_df.withColumns(numeric_features))
        predicted_area = greatest(exp("prediction"), lit(settings.min_area))
    return inference_df.select(
        "Id", "role", "livingArea", predicted_area.alias("predicted_area")
    )


def _numeric_features(median_prices: dict[str, int]) -> dict[str, Column]:
    """Build log-price interaction features: one per offer type, plus one for listings without a layout.

    The asinh transform dampens prices far from the offer type's median, where price changes say less about area.
    """
    is_layout_missing = ~(col("Arrangement") != "").eqNullSafe(True)
    features = {
        f"{offer_type}_price": when(
            col("offerType") == offer_type, asinh(log(col("Price") / median_price))
        )
        for offer_type, median_price in sorted(median_prices.items())
    }
    features["price_without_layout"] = when(
        is_layout_missing, coalesce(*features.values())
    )
    return {name: zeroifnull(feature) for name, feature in features.items()}


def _term_features(holdout_from: date) -> Column:
    layout = lower("Arrangement")
    capped_year = year(least("Date", date_sub(lit(holdout_from), 1)))
    return array(
        categorical_term("layout", layout),
        categorical_term("typed_layout", "propertyType", layout),
        categorical_term("offer", "offerType", "propertyType"),
        categorical_term("currency", "Currency"),
        categorical_term("year", "offerType", capped_year),
        categorical_term("region", "Region"),
        categorical_term("district", lower("District")),
        categorical_term("town", lower(trim("City"))),
    )
