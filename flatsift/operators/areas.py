"""Fill missing floor areas from listing text and repair implausible values.

Comparisons use the unrounded extracted area, but the result is rounded, so a repair can match a listing
without changing its area.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, when

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.lookup import is_small_on_disk
from flatsift.functions.areas import (
    FIRST_AREA_PATTERN,
    MAIN_AREA_PATTERN,
    TITLE_AREA_PATTERN,
    extract_area_text,
    parse_area_value,
)
from flatsift.functions.numbers import round_to_long
from flatsift.functions.text import contains_any, replace_nbsp
from flatsift.operators.standardize import is_apartment
from flatsift.settings import Settings

# Maps each extracted area column to its source text column and regex pattern.
TEXT_AREAS = {
    "extracted_area": ("Title", TITLE_AREA_PATTERN),
    "extracted_area_d": ("Description", MAIN_AREA_PATTERN),
    "extracted_area_first": ("Description", FIRST_AREA_PATTERN),
}
REPAIRS = ("oversized", "undersized", "layout")
EXEMPTABLE_REPAIRS = ("undersized", "layout")
# Input columns required by the repairs, in addition to the id.
REPAIR_INPUTS = (
    "propertyType",
    "Title",
    "livingArea",
    "extracted_area_d",
    "extracted_area_first",
)


def is_missing(area: Column) -> Column:
    """Check for null or 0, which portals use for an unknown area. Negative areas are invalid, but not missing."""
    return area.isNull() | (area == 0)


def normalize_spaces(listings: DataFrame) -> DataFrame:
    """Replace the non-breaking spaces in titles and descriptions."""
    return listings.withColumns(
        {name: replace_nbsp(col(name)) for name in ("Title", "Description")}
    )


def with_text_areas(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Add the unrounded `TEXT_AREAS` columns for every listing."""
    return with_columns_once(listings.withColumns(_area_texts()), _area_values(strict))


def fill_missing_areas(listings: DataFrame, settings: Settings) -> DataFrame:
    """Fill a missing `livingArea` from the title, falling back to the description and then to null.

    Adds `declared_area`, `area_origin` and the `TEXT_AREAS` columns. Most listings declare a plausible area
    that no repair applies to, so extraction is skipped for them and their extracted areas are null.
    """
    extracted = listings.withColumns(_area_texts_if_needed(settings))
    return with_columns_once(
        with_columns_once(extracted, _area_values(settings.strict_areas)),
        _filled_area_columns(),
    )


def repair_areas(
    listings: DataFrame, exemptions: DataFrame, settings: Settings
) -> DataFrame:
    """Apply the three `REPAIRS` in order to the output of `fill_missing_areas`, each using the previous result.

    Adds audit columns: a flag per repair, `area_before`, `area_after_oversized` and `area_after_undersized`.

    The `exemptions` table grows with the listings. When it is too large to broadcast, only the few repair candidates
    are joined to it. The other rows skip that shuffle, and Spark reuses any upstream exchange for both branches.
    """
    flags = {
        f"_exempt_{name}": bool_or(col("repair_name") == name)
        for name in EXEMPTABLE_REPAIRS
    }
    exemptions_by_id = exemptions.groupBy(col("id").alias("Id")).agg(
        *[flag.alias(name) for name, flag in flags.items()]
    )
    if is_small_on_disk(exemptions):
        df = listings.join(broadcast(exemptions_by_id), "Id", "left")
    else:
        has_suspect_area = _is_repair_candidate(col("livingArea"), settings).eqNullSafe(
            True
        )
        is_candidate = has_suspect_area & col("extracted_area_d").isNotNull()
        candidates = listings.filter(is_candidate).join(exemptions_by_id, "Id", "left")
        df = candidates.unionByName(
            listings.filter(~is_candidate), allowMissingColumns=True
        )
    df = df.withColumnRenamed("livingArea", "area_before")
    for repair in _repair_steps(settings):
        df = with_columns_once(df, repair)
    return df.withColumnRenamed("area_after_layout", "livingArea").drop(*flags)


def repair_conditions(settings: Settings) -> dict[str, Column]:
    """Return each repair's match condition over the audit columns, ignoring exemptions."""
    return {
        "oversized": is_oversized(col("area_before"), settings),
        "undersized": _is_undersized(col("area_after_oversized"), settings),
        "layout": _contradicts_layout(col("area_after_undersized"), settings),
    }


def is_oversized(area: Column, settings: Settings) -> Column:
    """Match oversized apartments whose description gives a smaller area, typically due to a misplaced decimal point."""
    return (
        is_apartment()
        & (area > settings.oversized_above)
        & (col("extracted_area_d") < area)
    )


def _is_repair_candidate(area: Column, settings: Settings) -> Column:
    """Match apartments whose area meets the threshold of at least one repair."""
    lowest_upper_limit = min(settings.oversized_above, settings.layout_above)
    return is_apartment() & (
        (area <= settings.undersized_at_most) | (area > lowest_upper_limit)
    )


def _is_undersized(area: Column, settings: Settings) -> Column:
    """Match undersized apartments whose description gives a larger area, unless the first one it mentions equals `area`."""
    is_contradicted = (col("extracted_area_d") > area) & (
        col("extracted_area_first") != area
    )
    return is_apartment() & (area <= settings.undersized_at_most) & is_contradicted


def _contradicts_layout(area: Column, settings: Settings) -> Column:
    """Match large apartments whose description gives a smaller area that is plausible for the layout in the title."""
    description_area = col("extracted_area_d")
    title = col("Title")
    is_large_layout = contains_any(replace_nbsp(title), settings.large_layouts)
    fits_layout = title.isNotNull() & (
        (description_area > settings.large_layout_min_area) | ~is_large_layout
    )
    return (
        is_apartment()
        & (area > settings.layout_above)
        & (description_area < area)
        & fits_layout
    )


@cache
def _area_texts() -> Mapping[str, Column]:
    return {
        name: extract_area_text(col(source_col), pattern)
        for name, (source_col, pattern) in TEXT_AREAS.items()
    }


@cache
def _area_texts_if_needed(settings: Settings) -> Mapping[str, Column]:
    area = col("livingArea")
    needs_extraction = {
        "Title": is_missing(area),
        "Description": is_missing(area) | _is_repair_candidate(area, settings),
    }
    return {
        name: when(needs_extraction[source_col], _area_texts()[name])
        for name, (source_col, _) in TEXT_AREAS.items()
    }


@cache
def _area_values(strict: bool) -> Mapping[str, Column]:
    return {name: parse_area_value(col(name), strict) for name in TEXT_AREAS}


@cache
def _filled_area_columns() -> Mapping[str, Column]:
    candidates = {
        "declared": col("livingArea"),
        "title": round_to_long(col("extracted_area")),
        "description": round_to_long(col("extracted_area_d")),
    }
    return {
        "declared_area": candidates["declared"],
        "livingArea": coalesce(
            *[when(area != 0, area) for area in candidates.values()]
        ),
        "area_origin": coalesce(
            *[when(area != 0, origin) for origin, area in candidates.items()]
        ),
    }


@cache
def _repair_steps(settings: Settings) -> tuple[Mapping[str, Column], ...]:
    """Build the match flag and resulting area expressions for each repair."""
    steps, area = [], col("area_before")
    for name, condition in repair_conditions(settings).items():
        should_repair = condition.eqNullSafe(True)
        if name in EXEMPTABLE_REPAIRS:
            should_repair &= ~col(f"_exempt_{name}").eqNullSafe(True)
        repaired_area = when(
            should_repair, round_to_long(col("extracted_area_d"))
        ).otherwise(area)
        steps.append({name: should_repair, f"area_after_{name}": repaired_area})
        area = col(f"area_after_{name}")
    return tuple(steps)
