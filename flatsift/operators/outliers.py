"""Final cleaning step: flag area and price outliers and compute the price per square metre."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flatsift.functions.numbers import rounded_quotient
from flatsift.operators.standardize import is_apartment
from flatsift.settings import PriceCeiling, Settings

REJECTION_REASONS = ("no_area", "tiny", "huge", "overpriced_sale", "overpriced_rent")


def flag_outliers(listings: DataFrame, settings: Settings) -> DataFrame:
    """Add `PricePerM2` and `rejection` (the first match in `REJECTION_REASONS`, or null) without dropping rows.

    Price limits are applied without currency conversion, and only apartments have upper limits.
    """
    return listings.withColumns(
        {"PricePerM2": unit_price(), "rejection": _rejection_reason(settings)}
    )


@cache
def unit_price() -> Column:
    """Return the price per square metre rounded to an integer, or null if the area is missing."""
    return rounded_quotient(col("Price"), col("livingArea"))


@cache
def _rejection_reason(settings: Settings) -> Column:
    area = col("livingArea")
    return (
        when(area.isNull(), "no_area")
        .when(area < settings.min_area, "tiny")
        .when(is_apartment() & (area > settings.max_apartment_area), "huge")
        .when(_is_overpriced("sale", settings.sale_ceiling), "overpriced_sale")
        .when(_is_overpriced("rent", settings.rent_ceiling), "overpriced_rent")
    )


def _is_overpriced(offer_type: str, ceiling: PriceCeiling) -> Column:
    max_price = when(
        col("livingArea") >= ceiling.spacious_from, ceiling.spacious
    ).otherwise(ceiling.ordinary)
    return (
        is_apartment() & (col("offerType") == offer_type) & (col("Price") > max_price)
    )
