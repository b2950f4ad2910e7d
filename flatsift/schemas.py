"""Schemas of the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_COLUMNS = (
    "id",
    "createdat",
    "data_title",
    "data_description",
    "data_arrangement",
    "data_offertype",
    "data_type",
    "data_pricetotal",
    "data_pricecurrency",
    "data_livingarea",
    "data_url",
    "googlegeometry_location_coordinates_0",
    "googlegeometry_location_coordinates_1",
    "data_address",
    "data_city",
    "data_district",
)

RAW_LISTINGS = _build_schema(**dict.fromkeys(RAW_COLUMNS, _TEXT))
LISTING_CHANGES = _build_schema(
    change_id=LongType(),
    op=_TEXT,
    changed_at=TimestampType(),
    **dict.fromkeys(RAW_COLUMNS, _TEXT)
)
EXPORT_LINES = _build_schema(line_id=LongType(), file_name=_TEXT, payload=_TEXT)
ROOM_LABELS = _build_schema(id=_TEXT, is_room=BooleanType())
REPAIR_EXEMPTIONS = _build_schema(id=_TEXT, repair_name=_TEXT)
RAW_WAGES = _build_schema(kraj=_TEXT, sledovane_obdobi_mesicni_mzda=_TEXT, rok=_TEXT)
RAW_INFLATION = _build_schema(
    date_text=_TEXT,
    cal_year=LongType(),
    cal_month=LongType(),
    inflation=DoubleType(),
    inflationindex=DoubleType(),
)
REGION_RULES = _build_schema(
    rule_id=LongType(),
    priority=IntegerType(),
    region_name=_TEXT,
    match_on=_TEXT,
    match_text=_TEXT,
)
EXCHANGE_RATES = _build_schema(
    rate_id=LongType(),
    currency_code=_TEXT,
    cal_year=LongType(),
    cal_month=LongType(),
    czk_per_unit=DoubleType(),
)

INPUT_SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "listing_changes": LISTING_CHANGES,
    "export_lines": EXPORT_LINES,
    "room_labels": ROOM_LABELS,
    "repair_exemptions": REPAIR_EXEMPTIONS,
    "raw_wages": RAW_WAGES,
    "raw_inflation": RAW_INFLATION,
    "region_rules": REGION_RULES,
    "exchange_rates": EXCHANGE_RATES,
}

CLEAN_LISTINGS = _build_schema(
    Id=_TEXT,
    Date=DateType(),
    Title=_TEXT,
    Description=_TEXT,
    Arrangement=_TEXT,
    offerType=_TEXT,
    propertyType=_TEXT,
    Price=LongType(),
    Currency=_TEXT,
    livingArea=LongType(),
    Source=_TEXT,
    Longitude=_TEXT,
    Latitude=_TEXT,
    Address=_TEXT,
    City=_TEXT,
    District=_TEXT,
    Region=_TEXT,
    PricePerM2=LongType(),
)
CLEAN_COLUMNS = tuple(CLEAN_LISTINGS.names)
BASE_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name != "PricePerM2")

INFLATION = _build_schema(
    Date=DateType(),
    Year=LongType(),
    Month=LongType(),
    Inflation=DoubleType(),
    InflationIndex=DoubleType(),
)
