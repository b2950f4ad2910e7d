"""Region inference from coordinates, trained on listings matched by the region rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.scratch import checkpoint
from flatsift.distributed.votes import mode_per_group
from flatsift.models.features import HOLDOUT_FROM
from flatsift.operators.regions import NOT_RECOGNIZED
from flatsift.operators.standardize import filter_valid_coordinates
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings

# Cell sizes of the nested grids, from a few streets to a single global cell.
_CELL_DEGREES = (0.025, 0.1, 0.2, 0.4, 1.6, 1000.0)
_CELL_KEYS = ["degrees", "x", "y"]
# Some listings have incorrect locations, so one vote is not enough to label a cell.
_MIN_DECISIVE_VOTES = 2


def infer_region_from_coordinates(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict a region for each listing that has coordinates but matches no rule (role "unplaced").

    Each point is assigned the most frequent region of the smallest enclosing grid cell with enough votes.
    Matched listings dated on or after `holdout_from` are excluded from training and also scored (role "test").
    """
    role = (
        when(col("Region") == NOT_RECOGNIZED, "unplaced")
        .when(col("Date") >= holdout_from, "test")
        .otherwise("train")
    )
    geolocated_df = filter_valid_coordinates(Cleaning(spark, folder, settings).placed)
    listing_cells_df = (
        checkpoint(
            geolocated_df.select(
                "Id", role.alias("role"), "Region", "lon", "lat"
            ).distinct()
        )
        .withColumn("degrees", explode(lit(list(_CELL_DEGREES))))
        .withColumn("x", floor((col("lon") + 180) / col("degrees")))
        .withColumn("y", floor((col("lat") + 90) / col("degrees")))
    )
    cell_regions_df = mode_per_group(
        listing_cells_df.filter(col("role") == "train"), _CELL_KEYS, "Region"
    )
    candidates_df = lookup_join(
        listing_cells_df.filter(col("role") != "train"),
        cell_regions_df.withColumnRenamed("Region", "majority"),
        _CELL_KEYS,
        "left",
    )
    vote_shortfall = greatest(_MIN_DECISIVE_VOTES - zeroifnull("votes"), lit(0))
    predicted_region = F.min(struct(vote_shortfall, "degrees", "majority"))["majority"]
    return candidates_df.groupBy("Id", "role", "Region").agg(
        predicted_region.alias("predicted_region")
    )
