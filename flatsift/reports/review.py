"""Reports for manual review of the cleaning rules.

Each shows the listings just before one rule is applied; on the final table most would be empty.
The reports reuse the rules' predicates, so a preview cannot drift from the actual cleaning logic.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc

from flatsift.functions.numbers import round_to_long
from flatsift.operators.areas import is_missing, is_oversized, normalize_spaces
from flatsift.operators.reposts import FINGERPRINT, get_superseded_listings
from flatsift.operators.standardize import is_apartment
from flatsift.plans.cleaning import Cleaning
from flatsift.schemas import BASE_COLUMNS, CLEAN_COLUMNS
from flatsift.settings import DEFAULT_SETTINGS, Settings

SPOT_CHECK_DAY = "2021-02-10"


def report_duplicates(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rows that deduplication drops, sorted by fingerprint (`calculated`) and rank (`cc`), latest first."""
    return _report_duplicates(Cleaning(spark, folder, settings))


def report_missing_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deduplicated listings with no declared floor area, before areas are filled in from text."""
    return _report_missing_area(Cleaning(spark, folder, settings))


def report_unresolved_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return apartments that will be dropped because no area can be extracted from the title or description."""
    return _report_unresolved_area(Cleaning(spark, folder, settings).of_apartments())


def report_oversized_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return oversized apartments to be repaired with the smaller area in their description, smallest first."""
    return _report_oversized_area(Cleaning(spark, folder, settings).of_apartments())


def report_undersized_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return undersized apartments to be repaired with the larger area in their description, smallest first."""
    return _report_undersized_area(Cleaning(spark, folder, settings).of_apartments())


def report_layout_mismatch(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return large apartments whose layout and description indicate a smaller area, smallest first."""
    return _report_layout_mismatch(Cleaning(spark, folder, settings).of_apartments())


def report_tiny_area(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return listings that will be dropped because their area is below the minimum even after repair."""
    return _report_tiny_area(Cleaning(spark, folder, settings))


def report_huge_apartments(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return apartments that will be dropped for exceeding the maximum area even after repair, smallest first."""
    return _report_huge_apartments(Cleaning(spark, folder, settings).of_apartments())


def report_unit_prices(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return apartments with a valid area by price per square metre, to inspect both tails before outlier removal."""
    return _report_unit_prices(Cleaning(spark, folder, settings).of_apartments())


def report_overpriced_sales(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return apartment sales that will be dropped as overpriced, sorted by descending price."""
    return _report_overpriced_sales(
        Cleaning(spark, folder, settings).of_apartments("sale")
    )


def report_overpriced_rents(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return apartment rentals that will be dropped as overpriced, sorted by ascending price."""
    return _report_overpriced_rents(
        Cleaning(spark, folder, settings).of_apartments("rent")
    )


def report_listings_on_date(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    day: str = SPOT_CHECK_DAY
) -> DataFrame:
    """Return apartments posted on `day` (yyyy-mm-dd), as a spot check of the final table."""
    cleaning = Cleaning(spark, folder, settings).of_apartments()
    posted_date = date.fromisoformat(day)
    return _filter_apartments_by_date(
        cleaning.clean_year(cleaning.raw, posted_date.year), posted_date
    )


def _report_duplicates(cleaning: Cleaning) -> DataFrame:
    # Sorting by rank puts the latest first, and lets rows with the same offer and date be split across partitions.
    return get_superseded_listings(cleaning.base).orderBy(FINGERPRINT, "cc")


def _report_missing_area(cleaning: Cleaning) -> DataFrame:
    with_declared_area = cleaning.filled.withColumn("livingArea", col("declared_area"))
    return with_declared_area.filter(is_missing(col("livingArea"))).select(
        *BASE_COLUMNS
    )


def _report_unresolved_area(cleaning: Cleaning) -> DataFrame:
    unresolved = cleaning.filled.filter(is_apartment() & col("livingArea").isNull())
    with_fallback = unresolved.withColumn(
        "last_tried", round_to_long(col("extracted_area_d"))
    )
    extra_columns = [
        "Description",
        "propertyType",
        "extracted_area",
        "extracted_area_d",
    ]
    return _select_area_details(with_fallback, "last_tried", extra_columns).orderBy(
        asc_nulls_last("extracted_area"), "Id"
    )


def _report_oversized_area(cleaning: Cleaning) -> DataFrame:
    matched = cleaning.filled.filter(is_oversized(col("livingArea"), cleaning.settings))
    return _build_repair_preview(matched, "livingArea", ["extracted_area_d"])


def _report_undersized_area(cleaning: Cleaning) -> DataFrame:
    matched = cleaning.assessed.filter("undersized")
    return _build_repair_preview(
        matched, "area_after_oversized", ["extracted_area_first", "extracted_area_d"]
    )


def _report_layout_mismatch(cleaning: Cleaning) -> DataFrame:
    return _build_repair_preview(
        cleaning.assessed.filter("layout"),
        "area_after_undersized",
        ["extracted_area_d"],
    )


def _report_tiny_area(cleaning: Cleaning) -> DataFrame:
    return _get_rejected_listings(cleaning, "tiny", BASE_COLUMNS)


def _report_huge_apartments(cleaning: Cleaning) -> DataFrame:
    return _get_rejected_listings(cleaning, "huge", BASE_COLUMNS).orderBy(
        "livingArea", "Id"
    )


def _report_unit_prices(cleaning: Cleaning) -> DataFrame:
    has_valid_area = col("livingArea").between(
        cleaning.settings.min_area, cleaning.settings.max_apartment_area
    )
    apartments = normalize_spaces(
        cleaning.assessed.filter(is_apartment() & has_valid_area)
    )
    return apartments.select(*CLEAN_COLUMNS).orderBy("PricePerM2", "Id")


def _report_overpriced_sales(cleaning: Cleaning) -> DataFrame:
    return _get_rejected_listings(cleaning, "overpriced_sale", CLEAN_COLUMNS).orderBy(
        desc("Price"), "Id"
    )


def _report_overpriced_rents(cleaning: Cleaning) -> DataFrame:
    return _get_rejected_listings(cleaning, "overpriced_rent", CLEAN_COLUMNS).orderBy(
        "Price", "Id"
    )


def _report_listings_on_date(cleaning: Cleaning) -> DataFrame:
    return _filter_apartments_by_date(
        cleaning.cleaned, date.fromisoformat(SPOT_CHECK_DAY)
    )


def _filter_apartments_by_date(cleaned: DataFrame, day: date) -> DataFrame:
    return cleaned.filter(is_apartment() & (col("Date") == day))


def _select_area_details(
    listings: DataFrame, area_column: str, extra_columns: Sequence[str]
) -> DataFrame:
    return normalize_spaces(listings).select(
        "Id", "Title", col(area_column).alias("livingArea"), *extra_columns
    )


def _build_repair_preview(
    matched: DataFrame, area_column: str, text_area_columns: Sequence[str]
) -> DataFrame:
    return _select_area_details(
        matched, area_column, [*text_area_columns, "Description", "propertyType"]
    ).orderBy("livingArea", "Id")


def _get_rejected_listings(
    cleaning: Cleaning, reason: str, columns: Sequence[str]
) -> DataFrame:
    return normalize_spaces(
        cleaning.assessed.filter(col("rejection") == reason)
    ).select(*columns)


REVIEW_REPORTS: dict[str, Callable[[Cleaning], DataFrame]] = {
    "report_duplicates": _report_duplicates,
    "report_missing_area": _report_missing_area,
    "report_unresolved_area": _report_unresolved_area,
    "report_oversized_area": _report_oversized_area,
    "report_undersized_area": _report_undersized_area,
    "report_layout_mismatch": _report_layout_mismatch,
    "report_tiny_area": _report_tiny_area,
    "report_huge_apartments": _report_huge_apartments,
    "report_unit_prices": _report_unit_prices,
    "report_overpriced_sales": _report_overpriced_sales,
    "report_overpriced_rents": _report_overpriced_rents,
    "report_listings_on_date": _report_listings_on_date,
}
