"""Reports on listings that the region rules or the geocoder locate incorrectly or fail to locate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull

from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.distributed.votes import mode_per_group
from flatsift.functions.geo import great_circle_metres
from flatsift.functions.text import null_to_empty
from flatsift.operators.regions import BY_ADDRESS, BY_DISTRICT, NOT_RECOGNIZED
from flatsift.operators.standardize import filter_valid_coordinates
from flatsift.plans.cleaning import Cleaning
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_MIN_LISTINGS_FOR_CENTRE = 3


def region_rule_conflicts(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find address fragments that override the district's region, such as a street named after a city."""
    cleaning = Cleaning(spark, folder, settings)
    with_district_region = cleaning.rules.with_first_match(
        cleaning.placed, "district_region", kinds=[BY_DISTRICT]
    )
    mismatched = with_district_region.filter(col("Region") != col("district_region"))
    with_fragment = cleaning.rules.with_first_match(
        mismatched, "fragment", field="match_text", kinds=[BY_ADDRESS]
    )
    conflicts = with_fragment.groupBy(
        "District", "Region", "fragment", "district_region"
    )
    return conflicts.agg(count_distinct("Id").alias("listings"))


def unrecognized_locations(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find locations that match no region rule, and suggest the most frequent region for the same city."""
    with_region = Cleaning(spark, folder, settings).placed
    listings = with_region.withColumns(
        {name: null_to_empty(name) for name in ("District", "City")}
    )
    locations = checkpoint(
        listings.groupBy("District", "City", "Region").agg(
            count_distinct("Id").alias("listings")
        )
    )
    is_recognized = col("Region") != NOT_RECOGNIZED
    recognized_locations = locations.filter(is_recognized & (col("City") != ""))
    suggestions = mode_per_group(
        recognized_locations, ["City"], "Region", weight="listings"
    )
    return lookup_join(
        locations.filter(~is_recognized).drop("Region"), suggestions, ["City"], "left"
    ).select(
        "District",
        "City",
        "listings",
        col("Region").alias("suggested_region"),
        zeroifnull("votes").alias("support"),
    )


def misplaced_coordinates(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    max_km: float = 25.0
) -> DataFrame:
    """Find cleaned listings more than `max_km` from the median coordinates of their city."""
    points = checkpoint(
        filter_valid_coordinates(MarketData(spark, folder, settings).listings).select(
            "Id", "City", "lon", "lat"
        )
    )
    centres = (
        summarize(points, ["City"], x=col("lon"), y=col("lat"))
        .filter(col("x.count") >= _MIN_LISTINGS_FOR_CENTRE)
        .select(
            "City",
            col("x.median").alias("centre_lon"),
            col("y.median").alias("centre_lat"),
        )
    )
    distance_m = great_circle_metres(
        col("lon"), col("lat"), col("centre_lon"), col("centre_lat")
    )
    with_distance = lookup_join(points, centres, ["City"]).withColumn(
        "distance_km", distance_m / 1000
    )
    return with_distance.filter(col("distance_km") > max_km).select(
        "Id", "City", "centre_lon", "centre_lat", "distance_km"
    )
