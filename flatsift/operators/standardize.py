"""Convert the scraper's raw string columns to the standard typed schema."""

from collections.abc import Collection, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, trim, when, year, zeroifnull

from flatsift.distributed.columns import with_columns_once
from flatsift.functions.dates import leading_iso_date
from flatsift.functions.numbers import parse_number, parse_whole_number
from flatsift.functions.text import portal_of, room_count


def parse_raw_price() -> Column:
    """Parse the raw asking price, returning null if it is unparseable."""
    return parse_whole_number(col("data_pricetotal"))


@cache
def standard_columns() -> Mapping[str, Column]:
    """Map each standard column name to its expression over the raw columns."""
    district = trim("data_district")
    return {
        "Id": col("id"),
        "Date": leading_iso_date(col("createdat")),
        "Title": col("data_title"),
        "Description": col("data_description"),
        "Arrangement": col("data_arrangement"),
        "offerType": col("data_offertype"),
        "propertyType": col("data_type"),
        "Price": parse_raw_price(),
        "Currency": col("data_pricecurrency"),
        "livingArea": parse_whole_number(col("data_livingarea")),
        "Source": portal_of(col("data_url")),
        "Longitude": col("googlegeometry_location_coordinates_0"),
        "Latitude": col("googlegeometry_location_coordinates_1"),
        "Address": col("data_address"),
        "City": col("data_city"),
        "District": when(district != "", district).otherwise(col("data_city")),
    }


def standardize(
    raw: DataFrame, filtered_on: Collection[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Rename and parse the raw columns, passing the `carried` columns through. Unparseable values become null.

    List the columns used by downstream filters in `filtered_on` to avoid parsing them twice.
    """
    columns = standard_columns()
    if filtered_on:
        raw = with_columns_once(raw, {name: columns[name] for name in filtered_on})
    projection = [
        name if name in filtered_on else column.alias(name)
        for name, column in columns.items()
    ]
    return raw.select(*projection, *carried)


def with_default_price(raw: DataFrame) -> DataFrame:
    """Normalize the raw price to an integer string, defaulting to "0" if it is missing or unparseable."""
    return raw.withColumn(
        "data_pricetotal", zeroifnull(parse_raw_price()).cast("string")
    )


def has_valid_coordinates(lon: Column, lat: Column) -> Column:
    """Check that the coordinates are in range and are not (0, 0), which geocoders return on failure."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))


def filter_valid_coordinates(listings: DataFrame) -> DataFrame:
    """Add numeric `lon` and `lat` columns and keep the listings with valid coordinates."""
    coordinates = {
        "lon": parse_number(col("Longitude")),
        "lat": parse_number(col("Latitude")),
    }
    return with_columns_once(listings, coordinates).filter(
        has_valid_coordinates(col("lon"), col("lat"))
    )


def is_apartment() -> Column:
    return col("propertyType") == "apartment"


def rooms() -> Column:
    """Extract the room count from `Arrangement`, falling back to `Title` and then to null."""
    return coalesce(room_count(col("Arrangement")), room_count(col("Title")))


def with_year(listings: DataFrame) -> DataFrame:
    """Add the posting year as `year`."""
    return listings.withColumn("year", year("Date"))
