"""Point-in-time market inventory as of each month end."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    month,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import scratch_table
from flatsift.functions.dates import utc_date
from flatsift.operators.changes import UPSERT, get_all_versions
from flatsift.operators.reposts import fingerprint
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input

_GROUP_KEYS = ["month_no", "Region", "offerType"]


def monthly_market_inventory(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    report_month: date = date(2024, 6, 1),
    lifetime_days: int = 90,
) -> DataFrame:
    """Compute active listings, distinct offers, median price, entries and exits per month, region and offer type.

    Each month up to `report_month` reflects the eligible listings as of that month's end. A listing is active from
    its posting date until it is withdrawn, or until `lifetime_days` have passed since both its posting and last edit.
    """
    cleaning = Cleaning(spark, folder, settings)
    first_month = _month_index(lit(settings.posted_since))
    last_month = _month_index(lit(report_month))
    versions = get_all_versions(
        cleaning.raw, read_input(spark, folder, "listing_changes")
    )
    active = scratch_table(
        _explode_active_months(
            cleaning, versions, first_month, last_month, lifetime_days
        )
    )

    inventory = active.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("listings"),
        count_distinct("offer").alias("offers"),
        count_if("enters").alias("entered"),
    )
    exiting = active.filter(col("leaves") & (col("month_no") < last_month)).withColumn(
        "month_no", col("month_no") + 1
    )
    exit_counts = exiting.groupBy(*_GROUP_KEYS).agg(count("*").alias("exited"))
    counts = inventory.join(exit_counts, _GROUP_KEYS, "full").fillna(0)
    return counts.join(
        summarize(active, _GROUP_KEYS, price=col("Price")), _GROUP_KEYS, "left"
    ).select(
        add_months(lit(date(2000, 1, 1)), "month_no").alias("month"),
        "Region",
        "offerType",
        "listings",
        "offers",
        col("price.median").alias("median_price"),
        "entered",
        "exited",
    )


def _explode_active_months(
    cleaning: Cleaning,
    versions: DataFrame,
    first_month: Column,
    last_month: Column,
    lifetime_days: int,
) -> DataFrame:
    """Return one row per listing and active month, flagging whether it `enters` its group then or `leaves` afterwards.

    Avoids building monthly snapshots: each version is screened once and is valid for one contiguous range of months.
    """
    screened = cleaning.screen(versions, carried=["op", "changed_at", "change_id"])
    changed_on = utc_date(col("changed_at"))
    # A listing's last active month end is in the month before its first expired day.
    expiry = _month_index(date_add(greatest("Date", changed_on), lifetime_days + 1)) - 1
    details = struct(
        "Region",
        "offerType",
        "Price",
        fingerprint().alias("offer"),
        "Date",
        expiry.alias("expiry"),
    )
    projected = screened.select(
        "Id",
        "changed_at",
        "change_id",
        greatest(_month_index(changed_on), first_month).alias("known_from"),
        when((col("op") == UPSERT) & col("failed").isNull(), details).alias("listing"),
    )

    # Keep only the latest change per listing and month; the others are dropped before the shuffle.
    latest_first = Window.partitionBy("Id", "known_from").orderBy(
        desc("changed_at"), desc("change_id")
    )
    latest_per_month = projected.withColumn(
        "place", row_number().over(latest_first)
    ).filter("place = 1")
    superseded_in = lead("known_from").over(
        Window.partitionBy("Id").orderBy("known_from")
    )
    start = greatest("known_from", _month_index(col("listing.Date"))).alias("start")
    intervals = latest_per_month.select(
        "Id",
        "listing",
        start,
        least(superseded_in - 1, "listing.expiry", last_month).alias("stop"),
    )
    active_months = intervals.filter(
        col("listing").isNotNull() & (col("start") <= col("stop"))
    ).select("Id", "listing.*", explode(sequence("start", "stop")).alias("month_no"))

    def is_absent(month_offset: int) -> Column:
        expected_key = struct(
            (col("month_no") + month_offset).alias("month_no"), "Region", "offerType"
        )
        adjacent_key = lead(struct(*_GROUP_KEYS), month_offset).over(
            Window.partitionBy("Id").orderBy("month_no")
        )
        return ~adjacent_key.eqNullSafe(expected_key)

    return active_months.select(
        *_GROUP_KEYS,
        "Price",
        "offer",
        is_absent(-1).alias("enters"),
        is_absent(1).alias("leaves"),
    )


def _month_index(day: Column) -> Column:
    """Return the number of months since January 2000."""
    return (year(day) - 2000) * 12 + month(day) - 1
