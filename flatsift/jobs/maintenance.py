"""Maintenance operations on an existing listings table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from flatsift.operators.outliers import unit_price
from flatsift.operators.reposts import deduplicate
from flatsift.plans.cleaning import Cleaning
from flatsift.schemas import BASE_COLUMNS
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.tables import BASE_TABLE, BY_POSTING_YEAR, Table

DEDUPLICATED_TABLE = "deduplicated_table"

_log = logging.getLogger(__name__)


def delete_duplicated_ids(table: Table) -> int:
    """Delete duplicates by id and return the number of rows deleted.

    An id is retained only if it has exactly one row and that row is the latest for its offer. A listing that
    was delivered twice is therefore deleted entirely, whereas `deduplicate` would keep one copy.
    """
    listings_df = table.read()
    id_counts_df = listings_df.groupBy("Id").count()
    latest_df = deduplicate(listings_df).select("Id", lit(1).alias("count"))
    return table.merge(
        delete=id_counts_df.join(latest_df, ["Id", "count"], "left_anti").select("Id")
    )


def add_unit_price(table: Table) -> Table:
    """Add the `PricePerM2` column to an existing table and populate it for rows that have an area."""
    return table.add_column("PricePerM2", LongType()).update(
        {"PricePerM2": unit_price()}
    )


def delete_reposts_by_id(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the base table, delete its duplicates by id, and return the remaining rows."""
    table = Table(spark, target, BASE_TABLE).replace(
        Cleaning(spark, folder, settings).base, BY_POSTING_YEAR
    )
    deleted_count = delete_duplicated_ids(table)
    _log.info("deleted %d rows from %s", deleted_count, table.path)
    return table.read()


def add_unit_price_column(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the deduplicated listings, then add their price per square metre, computed from unrepaired areas."""
    listings_df = Cleaning(spark, folder, settings).deduplicated.select(*BASE_COLUMNS)
    return add_unit_price(
        Table(spark, target, DEDUPLICATED_TABLE).replace(listings_df, BY_POSTING_YEAR)
    ).read()
