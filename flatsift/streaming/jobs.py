"""Entry points for streaming jobs that ingest new files from a delivery folder.

Each call processes the files added since the last call with the same `target` and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.streaming import changes, listings
from flatsift.streaming.running import FILES_PER_BATCH, read_input_stream


def stream_base_listings(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Filter new listings, cast their columns, assign regions and append each to the base table exactly once."""
    raw_listings = read_input_stream(spark, folder, "raw_listings", files_per_batch)
    return listings.sync_base_listings(
        raw_listings, Cleaning(spark, folder, settings), target
    ).read()


def stream_clean_listings(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge new listings into `main_table`, replacing existing listings with their newer reposts."""
    raw_listings = read_input_stream(spark, folder, "raw_listings", files_per_batch)
    return listings.sync_clean_listings(
        raw_listings, Cleaning(spark, folder, settings), target
    ).read()


def stream_weekly_supply(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update weekly counts and price aggregates of new eligible listings per region, including all late data."""
    raw_listings = read_input_stream(spark, folder, "raw_listings", files_per_batch)
    return listings.sync_weekly_supply(
        raw_listings, Cleaning(spark, folder, settings), target
    ).read()


def stream_repost_sessions(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each offer's time on the market by sessionizing reposts that are at most 30 days apart."""
    raw_listings = read_input_stream(spark, folder, "raw_listings", files_per_batch)
    return listings.sync_repost_sessions(
        raw_listings, Cleaning(spark, folder, settings), target
    ).read()


def stream_listing_states(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each listing's current status and price from the out-of-order change feed."""
    change_feed = read_input_stream(spark, folder, "listing_changes", files_per_batch)
    return changes.sync_listing_states(change_feed, target).read()


def stream_quick_withdrawals(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
    salts: int = changes.WITHDRAWAL_SALTS,
) -> DataFrame:
    """Join the listing and withdrawal streams to find listings withdrawn within 30 days of posting.

    `salts` spreads one listing's withdrawals over that many tasks and multiplies the state size by the same factor.
    """
    raw_listings = read_input_stream(spark, folder, "raw_listings", files_per_batch)
    change_feed = read_input_stream(spark, folder, "listing_changes", files_per_batch)
    return changes.sync_quick_withdrawals(
        raw_listings, change_feed, Cleaning(spark, folder, settings), target, salts
    ).read()
