"""Entity resolution for listings of the same property on different portals.

Two listings match if they come from different portals, have the same street address, offer type, property type
and area, are at most 30 days apart, and the higher price is at most 5% above the lower.

Listings are grouped into cells by a blocking key of home, portal, 31-day period and 5% price band. Cells are
joined before listings are, so a bot that floods one portal with one address produces no candidate pairs.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    sequence,
    struct,
    transform,
    trim,
    unix_date,
    when,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.components import connected_components
from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import checkpoint
from flatsift.functions.numbers import integer_divide
from flatsift.functions.text import has_digit
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_MAX_DAYS_APART = 30
# The maximum price gap is the lower price divided by this value.
_PRICE_TOLERANCE_DIVISOR = 20
# Slightly below and above the tolerance ratio, so that rounding cannot widen a band or skip an adjacent one.
_BAND_RATIO = 1 + 0.999 / _PRICE_TOLERANCE_DIVISOR
_SEARCH_RATIO = 1 + 1.001 / _PRICE_TOLERANCE_DIVISOR

_MATCH_COLUMNS = (
    "Id",
    "Date",
    "Price",
    "Source",
    "Address",
    "offerType",
    "propertyType",
    "livingArea",
)


def cross_portal_matches(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all pairs of cleaned listings that advertise the same home on different portals."""
    return find_matching_pairs(MarketData(spark, folder, settings).listings)


def cluster_same_property(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster cleaned listings by physical property, using the transitive closure of cross-portal matches."""
    return group_into_homes(MarketData(spark, folder, settings).listings)


def find_matching_pairs(listings: DataFrame) -> DataFrame:
    """Return one row (id_a, id_b, days_apart, price_gap) per match, with the smaller id first."""
    candidates = checkpoint(_select_match_candidates(listings))
    # Put the larger cell of each pair on the left, so that its listings are the ones distributed across tasks.
    is_larger_cell = struct("size", "cell.Source") > struct(
        "partner.size", "partner.cell.Source"
    )
    cell_pairs = _join_matching_cells(_summarize_cells(candidates)).filter(
        is_larger_cell
    )
    pair_lookup = SkewAwareLookup(
        cell_pairs.select("cell", col("partner.cell").alias("partner"))
    )
    partner_listings = pair_lookup.join_to(
        candidates.toDF("partner", "other"), ["partner"], "left_semi"
    )

    left, right = col("listing"), col("other")
    pairs = lookup_join(
        pair_lookup.join_to(candidates, ["cell"]), partner_listings, ["partner"]
    )
    return pairs.filter(_is_within_tolerance(left, right)).select(
        least(left["Id"], right["Id"]).alias("id_a"),
        greatest(left["Id"], right["Id"]).alias("id_b"),
        F.abs(left["day"] - right["day"]).alias("days_apart"),
        F.abs(left["Price"] - right["Price"]).alias("price_gap"),
    )


def group_into_homes(listings: DataFrame) -> DataFrame:
    """Return one row per listing with its cluster's smallest id, listing count, and first and last date."""
    listings = checkpoint(listings.select(*_MATCH_COLUMNS))
    components = connected_components(
        _build_spanning_edges(_select_match_candidates(listings))
    ).withColumnRenamed("node", "Id")
    labelled = listings.join(components, "Id", "left").select("Id", "Date", "component")
    homes = (
        labelled.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("Id").alias("property_id"),
            count("*").alias("listings"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )
    unmatched_defaults = {
        "property_id": "Id",
        "listings": lit(1),
        "first_date": "Date",
        "last_date": "Date",
    }
    return lookup_join(labelled, homes, ["component"], "left").select(
        "Id",
        *[
            coalesce(name, default).alias(name)
            for name, default in unmatched_defaults.items()
        ]
    )


def _select_match_candidates(listings: DataFrame) -> DataFrame:
    """Select the listings eligible for matching, as the structs `cell` (the blocking key) and `listing`."""
    day = unix_date("Date")
    home_key = struct(
        lower(trim("Address")).alias("address"),
        "offerType",
        "propertyType",
        "livingArea",
    )
    cell_key = struct(
        home_key.alias("home"),
        _period_index(day).alias("period"),
        _price_band(col("Price")).alias("band"),
        "Source",
    )
    eligible = listings.filter(has_digit(col("Address")) & (col("Source") != ""))
    return eligible.select(
        cell_key.alias("cell"), struct("Price", day.alias("day"), "Id").alias("listing")
    )


def _summarize_cells(candidates: DataFrame) -> DataFrame:
    """Compute `size`, `extremes` and `is_mixed` for each cell whose home appears on multiple portals.

    `extremes` holds the lowest- and highest-priced listing for each of the cell's at most 31 days. `is_mixed` is
    true if another portal has the home in the same period and band, in which case all listings of the two cells
    match. The windows run over cells, so partition size is bounded however often a home is advertised.
    """

    def has_multiple_portals(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return F.min("cell.Source").over(window) != F.max("cell.Source").over(window)

    daily_stats = candidates.groupBy("cell", "listing.day").agg(
        count("*").alias("size"),
        array_distinct(array(F.min("listing"), F.max("listing"))).alias("extremes"),
    )
    return checkpoint(
        daily_stats.groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            flatten(collect_list("extremes")).alias("extremes"),
        )
        .select("*", "cell.home")
        .withColumn("is_shared", has_multiple_portals("home"))
        .filter("is_shared")
        .select(
            "cell",
            "size",
            "extremes",
            has_multiple_portals("home", "cell.period", "cell.band").alias("is_mixed"),
        )
    )


def _join_matching_cells(cells: DataFrame) -> DataFrame:
    """Self-join `cells` to pair those with matching listings, adding the other row as the struct `partner`."""
    days = col("extremes.day")
    prices = col("extremes.Price")
    periods = sequence(
        _period_index(array_min(days) - _MAX_DAYS_APART),
        _period_index(array_max(days) + _MAX_DAYS_APART),
    )
    bands = sequence(
        _price_band(array_min(prices) / _SEARCH_RATIO),
        _price_band(array_max(prices) * _SEARCH_RATIO),
    )
    probes = cells.select(
        "*", "cell.home", explode(periods).alias("period")
    ).withColumn("band", explode(bands))
    partners = cells.select(
        "cell.home", "cell.period", "cell.band", struct(*cells.columns).alias("partner")
    )
    pairs = probes.join(partners, ["home", "period", "band"])
    # Comparing extremes is sufficient: if any two listings match, so do two price extremes of their days.
    has_match = exists(
        "extremes",
        lambda left: exists(
            "partner.extremes", lambda right: _is_within_tolerance(left, right)
        ),
    )
    return pairs.filter(
        (col("cell.Source") != col("partner.cell.Source")) & has_match
    ).select(*cells.columns, "partner")


def _build_spanning_edges(candidates: DataFrame) -> DataFrame:
    """Build an edge list with the same connected components as the match graph, but only a few edges per listing.

    The listings of a mixed cell are all connected, so they link to one representative, and two mixed cells need
    a single edge. Every other listing links to one match in each neighbouring cell; see `_nearest_match`.
    """
    cells = _summarize_cells(candidates)
    is_mixed = col("is_mixed")
    pairs = _join_matching_cells(cells)
    mixed_pairs = pairs.filter(is_mixed & col("partner.is_mixed"))

    self_partner = struct(
        "cell", "size", F.slice("extremes", 1, 1).alias("extremes"), is_mixed
    )
    cell_partners = (
        pairs.filter(~is_mixed)
        .select("cell", "partner")
        .union(cells.filter(is_mixed).select("cell", self_partner))
    )
    nearest_matches = with_columns_once(
        lookup_join(candidates, cell_partners, ["cell"]), {"match": _nearest_match()}
    )
    return nearest_matches.select("listing.Id", "match").union(
        mixed_pairs.select(col("extremes")[0]["Id"], col("partner.extremes")[0]["Id"])
    )


def _nearest_match() -> Column:
    """Return the id of a listing's nearest match in `partner.extremes`, or null if there is none.

    One cell of each pair selects the nearest match by price, the other by time. If two listings match, so do
    their selected matches, and repeating this converges on a pair of mutual nearest matches. Every matching
    pair therefore stays connected by a path.
    """
    time_sign = when(col("partner.cell.period") >= col("cell.period"), 1).otherwise(-1)
    price_sign = when(col("partner.cell.band") >= col("cell.band"), 1).otherwise(-1)
    price_first = col("cell.Source") < col("partner.cell.Source")

    def sort_key(candidate: Column) -> Column:
        time_key = (time_sign * candidate["day"]).cast("bigint")
        price_key = price_sign * candidate["Price"]
        order = when(price_first, array(price_key, time_key)).otherwise(
            array(time_key, price_key)
        )
        return struct(order.alias("order"), candidate["Id"].alias("Id"))

    matches = F.filter(
        "partner.extremes",
        lambda candidate: _is_within_tolerance(col("listing"), candidate),
    )
    return array_min(transform(matches, sort_key))["Id"]


def _is_within_tolerance(left: Column, right: Column) -> Column:
    max_price_gap = integer_divide(
        least(left["Price"], right["Price"]), _PRICE_TOLERANCE_DIVISOR
    )
    return (F.abs(left["day"] - right["day"]) <= _MAX_DAYS_APART) & (
        F.abs(left["Price"] - right["Price"]) <= max_price_gap
    )


def _period_index(day: Column) -> Column:
    return floor(day / (_MAX_DAYS_APART + 1))


def _price_band(price: Column) -> Column:
    return floor(log(greatest(price, lit(0.5))) / math.log(_BAND_RATIO))
