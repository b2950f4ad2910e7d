"""Individual cleaning steps, for inspecting the effect of one rule on a delivery. No output is persisted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatsift.operators.areas import TEXT_AREAS, with_text_areas
from flatsift.operators.standardize import standardize
from flatsift.plans.cleaning import Cleaning
from flatsift.schemas import BASE_COLUMNS
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input


def standardize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Rename and cast the raw columns, derive the source portal, and fill blank districts with the city."""
    return standardize(read_input(spark, folder, "raw_listings"))


def assign_region(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's region, with the district and address it was derived from."""
    return (
        Cleaning(spark, folder, settings)
        .placed.select("Id", "District", "Address", "Region")
        .distinct()
    )


def dedupe_listings(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate eligible listings, keeping the latest listing per offer and year."""
    return Cleaning(spark, folder, settings).deduplicated.select(*BASE_COLUMNS)


def extract_text_areas(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract unrounded floor areas from each listing's title and description."""
    extracted = with_text_areas(
        standardize_listings(spark, folder), strict=settings.strict_areas
    )
    return extracted.select("Id", *TEXT_AREAS).distinct()


def fill_missing_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the area and its origin for each deduplicated listing, excluding listings with no area."""
    filled = Cleaning(spark, folder, settings).filled
    return filled.filter(col("livingArea").isNotNull()).select(
        "Id", "livingArea", "area_origin"
    )


def repair_apartment_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return which of the three area repairs matched each listing, and its area after each repair."""
    assessed = Cleaning(spark, folder, settings).assessed
    return assessed.filter(col("area_before").isNotNull()).select(
        "Id",
        "area_before",
        "oversized",
        "area_after_oversized",
        "undersized",
        "area_after_undersized",
        "layout",
        "livingArea",
    )
