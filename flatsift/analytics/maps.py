"""Spatial aggregation of listings on a grid of 0.01 by 0.01 degree cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, explode, struct

from flatsift.distributed.components import connected_components
from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.functions.geo import hundredth_degree_cell
from flatsift.operators.standardize import filter_valid_coordinates
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_CELL_KEYS = ["cell_x", "cell_y"]
# Adjacency is symmetric, so four of a cell's eight neighbours are enough to cover every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Exceeds the 18,001 grid rows between the poles, so that x * stride + y is a unique cell id.
_COLUMN_STRIDE = 20_000


def price_map_grid(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a heat map of count, median price per square metre and latest date per cell, offer and property type."""
    keys = [*_CELL_KEYS, "offerType", "propertyType"]
    listings = checkpoint(
        _with_cell(MarketData(spark, folder, settings).listings).select(
            *keys, "Date", "PricePerM2"
        )
    )
    latest_dates = listings.groupBy(*keys).agg(F.max("Date").alias("last_date"))
    cells = summarize(listings, keys, unit=col("PricePerM2")).join(latest_dates, keys)
    return cells.select(
        *keys,
        col("unit.count").alias("listings"),
        col("unit.median").alias("median_unit_price"),
        "last_date",
    )


def supply_hotspots(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find clusters of adjacent cells with above-average listing counts, ignoring administrative boundaries.

    Returns one row per such cell. A hotspot is identified by its westernmost cell, with ties going to the southernmost.
    """
    listings = _with_cell(MarketData(spark, folder, settings).listings)
    return find_hotspots(
        listings.groupBy(*_CELL_KEYS).agg(count("*").alias("listings"))
    )


def find_hotspots(cells: DataFrame) -> DataFrame:
    """Group dense cells (cell_x, cell_y, listings) that share a side or corner into connected components."""
    cells = checkpoint(cells)
    mean_listings = cells.agg(avg("listings")).first()[0]
    node_id = col("cell_x").cast("bigint") * _COLUMN_STRIDE + col("cell_y")
    dense_cells = cells.filter(col("listings") > mean_listings).withColumn(
        "node", node_id
    )

    neighbours = array(
        *[
            col("node") + dx * _COLUMN_STRIDE + dy
            for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    candidate_edges = dense_cells.select(
        col("node").alias("origin"), explode(neighbours).alias("node")
    )
    components = connected_components(
        candidate_edges.join(dense_cells, "node", "left_semi")
    )
    labelled = dense_cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )

    min_cell = F.min(struct(*_CELL_KEYS))
    hotspots = labelled.groupBy("component").agg(
        min_cell["cell_x"].alias("hotspot_x"),
        min_cell["cell_y"].alias("hotspot_y"),
        count("*").alias("hotspot_cells"),
        F.sum("listings").alias("hotspot_listings"),
    )
    return lookup_join(labelled, hotspots, ["component"]).drop("component", "node")


def _with_cell(listings: DataFrame) -> DataFrame:
    return filter_valid_coordinates(listings).withColumns(
        {
            "cell_x": hundredth_degree_cell(col("Longitude")),
            "cell_y": hundredth_degree_cell(col("Latitude")),
        }
    )
