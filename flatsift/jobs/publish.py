"""Publish review reports and dashboard exports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    regexp_replace,
    sha2,
    substring,
    try_sum,
)

from flatsift.distributed.scratch import scratch_table
from flatsift.distributed.together import run_concurrently
from flatsift.functions.text import folded
from flatsift.plans.cleaning import Cleaning
from flatsift.plans.market import MarketData
from flatsift.reports.review import REVIEW_REPORTS
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.tables import Table, resolve_target

DASHBOARD_TABLE = "dashboard"


def publish_review_reports(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all twelve review reports under `review/` from a single scan of the delivery, and return their sizes.

    A sorted report preserves its order when its files are read in file name order.
    """
    target = resolve_target(spark, target)
    cleaning = Cleaning(spark, folder, settings, keep=scratch_table)
    reports = {
        name: build_report(cleaning) for name, build_report in REVIEW_REPORTS.items()
    }

    def publish_report(name: str) -> DataFrame:
        report_df = Table(spark, target, f"review/{name}").export(reports[name]).read()
        return report_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            count_distinct("Id").alias("listings"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, publish_report, reports)
    )


def export_dashboard_folders(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the cleaned listings partitioned by year and region, and summarize each written partition.

    A dashboard can then read only the partition it displays; see `read_dashboard_folder`. Any previous export
    is fully overwritten, so no stale partitions remain.
    """
    listings_df = MarketData(spark, folder, settings).listings.withColumn(
        "region_key", _folder_name(col("Region"))
    )
    partitioning = {"year": "year(Date)", "region_key": "region_key"}
    dashboard_table = Table(spark, target, DASHBOARD_TABLE).replace(
        listings_df, partitioning, rebalance=True
    )
    return (
        dashboard_table.read_with_folders()
        .groupBy("year", "Region")
        .agg(
            count("*").alias("listings"),
            try_sum("Price").alias("price_sum"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )


def read_dashboard_folder(
    spark: SparkSession, target: str, year: int, region: str
) -> DataFrame:
    """Read the exported listings for one year and region. All other partitions are pruned."""
    dashboard_df = Table(spark, target, DASHBOARD_TABLE).read_with_folders()
    partition_filter = (col("year") == year) & (
        col("region_key") == _folder_name(lit(region))
    )
    return dashboard_df.filter(partition_filter).drop("year", "region_key")


def _folder_name(region: Column) -> Column:
    """Build a slug that is safe on any file system and locale. A hash suffix avoids collisions between similar names."""
    slug = regexp_replace(folded(region), "[^a-z0-9]++", "-")
    return concat_ws("-", slug, substring(sha2(region, 256), 1, 12))
