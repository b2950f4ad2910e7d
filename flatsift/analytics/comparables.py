"""Find valuation comparables: the nearest similar apartments listed shortly before a given one.

The search is exact, but avoids comparing all pairs of listings in a location:

- Listings with the same profile (offer type, coordinates, area and day) share their comparables and are searched once.
- For the same coordinates and area, a candidate expires as soon as enough newer ones outrank it. This limits skew
  from the town-centre coordinates that geocoders assign to listings without a street.
- Listings are joined to candidates by bucket. The candidates of a skewed bucket are indexed in a bounding-box tree,
  and a listing visits only the boxes that could improve on the comparables found so far.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    atan2,
    col,
    collect_list,
    conv,
    cos,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    hypot,
    inline,
    lead,
    least,
    lit,
    log,
    min_by,
    nth_value,
    row_number,
    sequence,
    shiftright,
    sin,
    struct,
    unix_date,
    when,
    xxhash64,
)

from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import checkpoint, scratch_table
from flatsift.distributed.sliced_window import SlicedWindow
from flatsift.functions.geo import cartesian_metres, great_circle_metres
from flatsift.operators.standardize import filter_valid_coordinates
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_MAX_AGE_DAYS = 180
_RADIUS_M = 1_000
_PROFILE_COLUMNS = ["offerType", "lon", "lat", "livingArea", "day"]

# A bucket combines a spatial cube, an area band and a time period. Its hash comes first so that sorts can
# avoid comparing whole rows.
_AXES = ["x", "y", "z"]
_BUCKET_KEYS = ["hash", "offerType", *_AXES, "band", "period"]
# Slightly above the largest distance that still rounds to within the radius.
_SEARCH_RADIUS_M = _RADIUS_M + 0.51
_CUBE_SIZE_M = 3 * _SEARCH_RADIUS_M
_BAND_RATIO = 1.25
_PERIOD_DAYS = 60
_SKEWED_BUCKET_THRESHOLD = 400
_MAP_AXES = ("east", "north")
# The bounding-box tree has a fan-out of 2 ** _BOX_BITS.
_BOX_BITS = 3
# Candidates closer together than this usually tie on rounded distance, so they are packed by day instead.
_MIN_CELL_SIZE_M = 0.5


def nearest_comparables(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 3,
) -> DataFrame:
    """Return up to `count` comparables per apartment, ranked nearest first, then newest.

    A comparable has the same offer type, lies within 1 km, was posted 1 to 180 days earlier, and has an
    area within 10% of the apartment's own.
    """
    return find_comparables(MarketData(spark, folder, settings).apartments, count)


def find_comparables(
    apartments: DataFrame, count: int, crowded_bucket: int = _SKEWED_BUCKET_THRESHOLD
) -> DataFrame:
    """Find comparables among cleaned `apartments`. The skew threshold `crowded_bucket` affects only performance."""
    geocoded = filter_valid_coordinates(apartments).withColumn("day", unix_date("Date"))
    listings = checkpoint(geocoded.select(*_PROFILE_COLUMNS, "Id", "PricePerM2"))
    candidates = _bucket_candidates(checkpoint(_select_candidates(listings, count)))
    probes = _build_probes(listings.select(*_PROFILE_COLUMNS).distinct())

    skewed_sizes = (
        candidates.groupBy(*_BUCKET_KEYS).count().filter(col("count") > crowded_bucket)
    )
    if max_bucket_size := skewed_sizes.agg(F.max("count")).first()[0]:
        skewed_buckets = SkewAwareLookup(skewed_sizes.drop("count"))
        skewed_inputs = [
            skewed_buckets.join_to(df, _BUCKET_KEYS, "left_semi")
            for df in (probes, candidates)
        ]
        regular_inputs = [
            skewed_buckets.join_to(df, _BUCKET_KEYS, "left_anti")
            for df in (probes, candidates)
        ]
        pairs = _join_on_bucket(*regular_inputs).unionByName(
            _search_bounding_boxes(*skewed_inputs, max_bucket_size, count)
        )
    else:
        pairs = _join_on_bucket(probes, candidates)
    return lookup_join(
        listings, _top_k_per_profile(pairs, count), _PROFILE_COLUMNS
    ).select("Id", inline("nearest"))


def _select_candidates(listings: DataFrame, count: int) -> DataFrame:
    """Select the listings that could be a comparable, each with the `last_day` on which it is eligible."""
    location_window = Window.partitionBy("offerType", "lon", "lat", "livingArea")
    rank_in_day = row_number().over(Window.partitionBy(*_PROFILE_COLUMNS).orderBy("Id"))
    outranked_after = lead("day", count).over(
        location_window.orderBy("day", desc("Id"))
    )
    top_per_day = (
        listings.withColumn("of_day", rank_in_day)
        .filter(col("of_day") <= count)
        .drop("of_day")
    )
    candidates = top_per_day.withColumn(
        "last_day", least(col("day") + _MAX_AGE_DAYS, outranked_after)
    )
    return candidates.select(
        "offerType", struct(*candidates.drop("offerType").columns).alias("other")
    )


def _bucket_candidates(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to its cube and area band, with one row per period in which it is eligible."""
    candidate = col("other")
    bucket_cols = {
        axis: _cube_index(metres)
        for axis, metres in _cartesian_coordinates(candidate).items()
    } | {"band": _area_band(candidate["livingArea"])}
    eligible_periods = sequence(
        _period_index(candidate["day"] + 1), _period_index(candidate["last_day"])
    )
    return _with_bucket_hash(
        candidates.withColumns(bucket_cols).withColumn(
            "period", explode(eligible_periods)
        )
    )


def _build_probes(profiles: DataFrame) -> DataFrame:
    """Assign each profile to its period, with one row per cube and area band that could contain a comparable."""
    area = col("livingArea")
    ranges = {
        "band": (
            _area_band(area - floor(area / 10)),
            _area_band(area + floor(area / 10)),
        )
    }
    for axis, metres in _cartesian_coordinates(profiles).items():
        ranges[axis] = (
            _cube_index(metres - _SEARCH_RADIUS_M),
            _cube_index(metres + _SEARCH_RADIUS_M),
        )
    probes = profiles.withColumns(
        {name: sequence(*bounds) for name, bounds in ranges.items()}
    )
    for name in ranges:
        # The ranges are never empty. A plain explode would evaluate each one again just to check that.
        probes = probes.withColumn(name, explode_outer(name))
    return _with_bucket_hash(probes.withColumn("period", _period_index(col("day"))))


def _join_on_bucket(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    return probes.join(candidates.hint("merge"), _BUCKET_KEYS).select(
        *_PROFILE_COLUMNS, "other"
    )


def _search_bounding_boxes(
    probes: DataFrame, candidates: DataFrame, max_bucket_size: int, count: int
) -> DataFrame:
    """Find a superset of each profile's top `count` pairs by branch and bound, in buckets of up to `max_bucket_size`.

    Each box has a representative candidate. Qualifying representatives bound the rank of the profile's last comparable,
    and a box is pruned if even its nearest corner, latest day and lowest id rank worse. Leaves are single candidates.
    """
    packed = _with_packing_order(candidates)
    probes = probes.withColumns(_project_to_tangent_plane(probes))
    frontier = probes.withColumn("box", lit(0).cast("long"))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    upper_bound = nth_value("rank", count).over(
        _profile_window().orderBy(asc_nulls_last("rank")).rowsBetween(*unbounded_frame)
    )
    for shift in reversed(range(0, max_bucket_size.bit_length(), _BOX_BITS)):
        children = _open_boxes(frontier, _build_bounding_boxes(packed, shift))
        scored = children.withColumns(
            {"rank": when(_qualifies(), _rank()), "hope": _rank_lower_bound()}
        )
        within_radius = scored.filter(col("hope.distance_m") <= _RADIUS_M).withColumn(
            "bound", upper_bound
        )
        within_bound = within_radius.filter(
            col("bound").isNull() | (col("hope") <= col("bound"))
        )
        frontier = scratch_table(within_bound.select(*probes.columns, "box", "other"))
    return frontier.select(
        *_PROFILE_COLUMNS, col("other").dropFields(*_MAP_AXES).alias("other")
    )


def _with_packing_order(candidates: DataFrame) -> DataFrame:
    """Add a zero-based index `place` within each bucket, so that consecutive candidates form tight bounding boxes.

    Candidates posted during the period are separated from older ones, then sorted by area, spatial Z-order and day.
    """
    candidate = col("other")
    cells = [
        floor((candidate[axis] + _CUBE_SIZE_M) / _MIN_CELL_SIZE_M) for axis in _MAP_AXES
    ]
    # Parsing binary digits as base 4 spaces out the bits so that the two axes can be interleaved.
    east, north = (conv(F.bin(cell), 4, 10).cast("long") for cell in cells)
    sort_key = struct(
        _is_posted_in_period(),
        candidate["livingArea"],
        2 * north + east,
        candidate["day"],
        candidate["Id"],
    )
    candidates = candidates.withColumn(
        "other",
        struct(
            "other.*",
            *[
                coord.alias(axis)
                for axis, coord in _project_to_tangent_plane(candidate).items()
            ],
        ),
    )
    window = SlicedWindow(keys=_BUCKET_KEYS, order=["order"])
    numbered = window.with_row_number(
        window.slice(candidates.withColumn("order", sort_key)), "place"
    )
    return scratch_table(
        numbered.select(*_BUCKET_KEYS, "other", (col("place") - 1).alias("place"))
    )


def _build_bounding_boxes(packed: DataFrame, shift: int) -> DataFrame:
    """Build one box per `2 ** shift` candidates, with its `parent`, representative `other` and `low`/`high` bounds."""
    candidate = col("other")
    box = shiftright("place", shift).alias("box")
    fields = (*_MAP_AXES, "livingArea", "day", "last_day", "Id")
    low, high = (
        struct(*[agg_fn(candidate[name]).alias(name) for name in fields])
        for agg_fn in (F.min, F.max)
    )
    # The candidate eligible for the most days of the period, with ties broken by id, gives the tightest bounds.
    representative = min_by(
        candidate,
        struct(
            when(_is_posted_in_period(), candidate["day"]).otherwise(-candidate["day"]),
            candidate["Id"],
        ),
    )
    boxes = packed.groupBy(*_BUCKET_KEYS, box).agg(
        low.alias("low"), high.alias("high"), representative.alias("other")
    )
    return boxes.withColumn("parent", shiftright("box", _BOX_BITS))


def _open_boxes(frontier: DataFrame, boxes: DataFrame) -> DataFrame:
    """Replace each profile's boxes with their children. Boxes visited by many profiles are broadcast or salted."""
    return lookup_join(
        frontier.drop("other").withColumnRenamed("box", "parent"),
        boxes,
        [*_BUCKET_KEYS, "parent"],
    )


def _top_k_per_profile(pairs: DataFrame, count: int) -> DataFrame:
    """Collect each profile's top `count` comparables into the array `nearest`, omitting profiles that have none."""
    candidate = col("other")
    rank_window = _profile_window().orderBy(
        "distance_m", candidate["day"].desc(), candidate["Id"]
    )
    comparable = struct(
        "position",
        candidate["Id"].alias("comparable_id"),
        "distance_m",
        candidate["PricePerM2"].alias("comparable_unit_price"),
    )
    return (
        pairs.filter(_qualifies())
        .withColumn("distance_m", _rank()["distance_m"])
        .filter(col("distance_m") <= _RADIUS_M)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .groupBy(*_PROFILE_COLUMNS)
        .agg(collect_list(comparable).alias("nearest"))
    )


def _qualifies(low_col: str = "other", high_col: str = "other") -> Column:
    """Check whether a candidate, or a box bounded by `low_col` and `high_col`, can match the profile on day and area."""
    day = col("day")
    area = col("livingArea")
    low = col(low_col)
    high = col(high_col)
    area_gap = greatest(low["livingArea"] - area, area - high["livingArea"])
    return (day > low["day"]) & (day <= high["last_day"]) & (10 * area_gap <= area)


def _is_posted_in_period() -> Column:
    return col("other.day") >= col("period") * _PERIOD_DAYS


def _rank() -> Column:
    candidate = col("other")
    distance_m = great_circle_metres(
        col("lon"), col("lat"), candidate["lon"], candidate["lat"]
    )
    return _rank_key(distance_m, candidate["day"], candidate["Id"])


def _rank_lower_bound() -> Column:
    """Return a lower bound on the ranks in a box, or null if no candidate can qualify. Allows 1 mm for rounding error."""
    low, high = col("low"), col("high")
    gaps = [
        greatest(low[axis] - col(axis), col(axis) - high[axis], lit(0.0))
        for axis in _MAP_AXES
    ]
    min_distance_m = hypot(*gaps) - 0.001
    return when(
        _qualifies("low", "high"),
        _rank_key(min_distance_m, least(high["day"], col("day") - 1), low["Id"]),
    )


def _rank_key(distance_m: Column, day: Column, listing_id: Column) -> Column:
    return struct(
        floor(distance_m + 0.5).cast("int").alias("distance_m"),
        (-day).alias("age"),
        listing_id.alias("Id"),
    )


def _profile_window() -> WindowSpec:
    return Window.partitionBy(xxhash64(*_PROFILE_COLUMNS), *_PROFILE_COLUMNS)


def _cartesian_coordinates(points: Column | DataFrame) -> dict[str, Column]:
    return dict(zip(_AXES, cartesian_metres(points["lon"], points["lat"]), strict=True))


def _project_to_tangent_plane(points: Column | DataFrame) -> dict[str, Column]:
    """Project orthographically to metres east and north of the row's cube centre. This never increases a distance."""
    centre_x, centre_y, centre_z = (col(axis) + 0.5 for axis in _AXES)
    lon = atan2(centre_y, centre_x)
    lat = atan2(centre_z, hypot(centre_x, centre_y))
    x, y, z = _cartesian_coordinates(points).values()
    radial = x * cos(lon) + y * sin(lon)
    return {
        "east": y * cos(lon) - x * sin(lon),
        "north": z * cos(lat) - radial * sin(lat),
    }


def _with_bucket_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("hash", xxhash64(*_BUCKET_KEYS[1:]))


def _cube_index(metres: Column) -> Column:
    return floor(metres / _CUBE_SIZE_M)


def _area_band(area: Column) -> Column:
    return floor(log(area) / math.log(_BAND_RATIO))


def _period_index(day: Column) -> Column:
    return floor(day / _PERIOD_DAYS)
