"""Ingest scraped listings into the raw table and run data quality checks on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    split,
    when,
    xxhash64,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.lookup import SkewAwareLookup
from flatsift.distributed.scratch import scratch_table
from flatsift.distributed.sieve import bloom_might_contain
from flatsift.functions.numbers import parse_number
from flatsift.functions.text import any_of
from flatsift.operators.standardize import has_valid_coordinates, standard_columns
from flatsift.schemas import RAW_COLUMNS, REPAIR_EXEMPTIONS
from flatsift.sources import czech_lookups
from flatsift.sources.csv_dump import read_csv_dump
from flatsift.sources.delivery import resolve_input_path, read_input
from flatsift.sources.export_lines import STATUS_OK, flatten_export_lines
from flatsift.sources.inline import create_inline_table
from flatsift.sources.tables import RAW_TABLE, Table

MALFORMED_LINES_TABLE = "quarantine/export_lines"
FAILED_CHECKS_TABLE = "quarantine/failed_checks"

# Known values produced by the scraper.
_OFFER_TYPES = ("rent", "sale", "auction")
_PROPERTY_TYPES = ("apartment", "house", "commercial", "land", "other")


def ingest_export_lines(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Flatten the scraper's JSON lines into the target's raw table, and return every line's status and values.

    Malformed lines go to `quarantine/export_lines`. Both tables are overwritten, so no line is loaded twice.
    """
    raw_table = Table(spark, target, RAW_TABLE).claim()
    is_valid = col("status") == STATUS_OK
    flattened_df = flatten_export_lines(read_input(spark, folder, "export_lines"))
    lines_df = scratch_table(
        flattened_df.withColumn("payload", when(~is_valid, col("payload")))
    )
    raw_table.replace(lines_df.filter(is_valid).select(*RAW_COLUMNS))
    malformed_df = lines_df.filter(~is_valid).select(
        "line_id", "file_name", "payload", "status"
    )
    Table(spark, raw_table.target, MALFORMED_LINES_TABLE).replace(malformed_df)
    return lines_df.select("line_id", "status", *RAW_COLUMNS)


def load_csv_dump(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the target's raw table with the CSV files in `folder`, preserving all text, and return it.

    If a file is rejected, the existing table is left unchanged.
    """
    return (
        Table(spark, target, RAW_TABLE)
        .claim()
        .replace(read_csv_dump(spark, folder))
        .read()
    )


def add_czech_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Add the Czech region rules, inflation data and an empty exemption list to a delivery.

    Existing tables are left unchanged. Returns the delivery's resulting region rules.
    """
    lookups = {
        "region_rules": czech_lookups.region_rules(spark),
        "raw_inflation": czech_lookups.raw_inflation(spark),
        "repair_exemptions": create_inline_table(spark, [], REPAIR_EXEMPTIONS),
    }
    for name, df in lookups.items():
        df.write.mode("ignore").parquet(resolve_input_path(folder, name))
    return read_input(spark, folder, "region_rules")


def validate_raw_listings(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Validate a delivery before cleaning by counting the raw rows that fail each of eight data quality checks.

    Failing rows are written to `quarantine/failed_checks` with the names of the checks they fail.
    """
    raw_df = read_input(spark, folder, "raw_listings")
    check_names = ["repeated_id", *_failure_conditions()]
    flagged_df = _flag_suspect_rows(raw_df)
    failed_checks = concat_ws(",", *[when(col(name), name) for name in check_names])
    invalid_df = flagged_df.filter(failed_checks != "").select(
        *RAW_COLUMNS, split(failed_checks, ",").alias("failed_checks")
    )
    quarantined_df = (
        Table(spark, target, FAILED_CHECKS_TABLE).replace(invalid_df).read()
    )

    counts_df = quarantined_df.agg(
        *[
            count_if(array_contains("failed_checks", name)).alias(name)
            for name in check_names
        ]
    )
    report_df = counts_df.unpivot([], check_names, "check_name", "failed_rows")
    return report_df.withColumn("checked_rows", lit(raw_df.count()).cast("bigint"))


def _failure_conditions() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    typed_columns = standard_columns()

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "bad_date": typed_columns["Date"].isNull(),
        "bad_price": typed_columns["Price"].isNull() & (col("data_pricetotal") != ""),
        "bad_area": typed_columns["livingArea"].isNull()
        & (col("data_livingarea") != ""),
        "unknown_offer": is_not_true(typed_columns["offerType"].isin(*_OFFER_TYPES)),
        "unknown_type": is_not_true(
            typed_columns["propertyType"].isin(*_PROPERTY_TYPES)
        ),
        "no_city": is_not_true(typed_columns["City"] != ""),
        "bad_coordinates": is_not_true(
            has_valid_coordinates(
                parse_number(typed_columns["Longitude"]),
                parse_number(typed_columns["Latitude"]),
            )
        ),
    }


def _flag_suspect_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that may fail a check, with one flag per check. Only these rows are joined to the duplicate ids.

    `repeated_id` flags every occurrence of an id after the first. Duplicates are distinguished by file path and row index.
    """
    indexed_df = raw_df.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    failure_conditions = _failure_conditions()
    id_counts_df = indexed_df.groupBy("id").agg(
        F.min("_place").alias("_first"), count("*").alias("copies")
    )
    duplicate_id_lookup = SkewAwareLookup(
        id_counts_df.filter(col("copies") > 1).drop("copies")
    )
    may_be_duplicate = (
        lit(True)
        if duplicate_id_lookup.fits_broadcast
        else bloom_might_contain(col("id"), duplicate_id_lookup.table.select("id"))
    )
    candidates_df = with_columns_once(indexed_df, failure_conditions).filter(
        any_of([may_be_duplicate, *map(col, failure_conditions)])
    )
    return duplicate_id_lookup.join_to(candidates_df, ["id"], "left").withColumn(
        "repeated_id", col("_place") != col("_first")
    )
