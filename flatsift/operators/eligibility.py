"""Eligibility filters that select recent, plausibly priced whole homes with a known location.

Each condition is true for a standardized listing that passes. Null is treated as a failure.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from flatsift.functions.text import contains_any_ignore_case
from flatsift.operators.regions import NOT_RECOGNIZED, RegionRules
from flatsift.operators.standardize import standardize
from flatsift.settings import Settings


def posted_in(years: Iterable[int]) -> Column:
    """Match raw rows posted in `years`. Compares raw strings so predicate pushdown can skip other years' row groups."""
    years = sorted(years)
    if not years:
        return lit(False)
    created_at = col("createdat")
    prefixes = [f"{year:04d}" for year in years]
    return created_at.between(prefixes[0], f"{prefixes[-1]}-13") & substring(
        created_at, 1, 4
    ).isin(prefixes)


def may_share_apartment_fingerprint(offer_type: str | None = None) -> Column:
    """Build a pushdown filter for raw rows that may share a fingerprint with an apartment, of `offer_type` if given.

    Fingerprints are hyphen-delimited, so a property type starting with "apartment-" can produce a collision.
    """
    property_type = col("data_type")
    matches_offer = (
        lit(True) if offer_type is None else col("data_offertype") == offer_type
    )
    return property_type.startswith("apartment") & (
        (property_type == "apartment") & matches_offer
        | property_type.startswith("apartment-")
    )


def is_recent(settings: Settings) -> Column:
    return col("Date") >= settings.posted_since


def price_floor(settings: Settings) -> Column:
    return when(col("offerType") == "rent", settings.min_rent).otherwise(
        settings.min_sale_price
    )


def meets_price_floor(settings: Settings) -> Column:
    """Match rentals and sales priced above the placeholders used for "price on request". Auctions never pass."""
    return col("offerType").isin("rent", "sale") & (
        col("Price") >= price_floor(settings)
    )


def is_residential(settings: Settings) -> Column:
    property_type = col("propertyType")
    return property_type.isNotNull() & ~property_type.isin(
        list(settings.excluded_types)
    )


def is_whole_home(settings: Settings) -> Column:
    """Match descriptions with no room keyword. The check is broad: it also rejects "obývací pokoj" (living room)."""
    return ~contains_any_ignore_case(col("Description"), settings.room_keywords)


def has_location() -> Column:
    return (
        (col("City") != "")
        & (col("District") != "")
        & (col("Region") != NOT_RECOGNIZED)
    )


def ineligibility_conditions(settings: Settings) -> dict[str, Column]:
    """Return a non-null failure condition for each eligibility check, in order. Requires the `Region` column."""
    checks = {
        "bad_date": col("Date").isNotNull(),
        "too_old": col("Date").isNull() | is_recent(settings),
        "offer_or_price": meets_price_floor(settings),
        "property_type": is_residential(settings),
        "description": is_whole_home(settings),
        "location": has_location(),
    }
    return {name: ~condition.eqNullSafe(True) for name, condition in checks.items()}


def ineligibility_reason(settings: Settings) -> Column:
    """Return the name of the first match in `ineligibility_conditions`, or null for an eligible listing."""
    return coalesce(
        *[
            when(condition, name)
            for name, condition in ineligibility_conditions(settings).items()
        ]
    )


def get_candidate_listings(
    raw: DataFrame, rules: RegionRules, settings: Settings, carried: Sequence[str] = ()
) -> DataFrame:
    """Standardize raw rows, assign regions and apply all eligibility filters except the description check."""
    # Redundant with `is_recent`, but filtering on the raw string lets predicate pushdown skip old row groups.
    recent = raw.filter(col("createdat") >= settings.posted_since.isoformat())
    standardized = standardize(
        recent, filtered_on=("Date", "Price", "District"), carried=carried
    )
    candidates = standardized.filter(
        is_residential(settings) & meets_price_floor(settings) & is_recent(settings)
    )
    return rules.with_region(candidates).filter(has_location())


def get_eligible_listings(
    raw: DataFrame, rules: RegionRules, settings: Settings, carried: Sequence[str] = ()
) -> DataFrame:
    """Standardize raw rows, assign regions and apply all eligibility filters. Keeps duplicates and supports streaming."""
    return get_candidate_listings(raw, rules, settings, carried).filter(
        is_whole_home(settings)
    )
