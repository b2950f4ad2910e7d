"""Apply the change feed of upserts and deletes to existing tables without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from flatsift.distributed.lookup import SkewAwareLookup
from flatsift.distributed.scratch import checkpoint
from flatsift.jobs.versions import (
    Derivation,
    refresh_incrementally,
    cleaned_table_derivation,
)
from flatsift.operators.changes import (
    apply_changes,
    get_changed_ids,
    get_latest_changes,
    get_upserted_rows,
)
from flatsift.operators.eligibility import get_candidate_listings, posted_in
from flatsift.operators.reposts import (
    FINGERPRINT,
    keep_latest_per_fingerprint,
    with_fingerprint,
)
from flatsift.operators.standardize import with_year
from flatsift.plans.cleaning import Cleaning
from flatsift.schemas import CLEAN_COLUMNS
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input
from flatsift.sources.tables import BY_POSTING_YEAR, MAIN_TABLE, Table

CURRENT_RAW_TABLE = "current_raw_listings"
# Rows without a plausible posting year go to the year=0 partition.
BY_CREATION_YEAR = {
    **BY_POSTING_YEAR,
    "year": "if(createdat rlike '^20[0-9][0-9]-', int(left(createdat, 4)), 0)",
}


class AffectedOffers:
    """Eligible listings of the offers that a change feed can affect, `before` and `after` it is applied.

    Cleaning processes each fingerprint independently, so it is enough to reprocess every fingerprint that a
    changed listing has ever had, including the unchanged listings that share it. Finding those fingerprints
    does not read descriptions, and the scan for their listings is limited to the affected years.
    """

    def __init__(self, cleaning: Cleaning, changes_df: DataFrame):
        changed_id_lookup = SkewAwareLookup(get_changed_ids(changes_df).toDF("Id"))
        candidates_df = get_candidate_listings(
            cleaning.raw.unionByName(get_upserted_rows(changes_df)),
            cleaning.rules,
            cleaning.settings,
        )
        versions_df = with_fingerprint(
            with_year(changed_id_lookup.join_to(candidates_df, ["Id"], "left_semi"))
        )
        affected_keys_df = checkpoint(
            versions_df.select(FINGERPRINT, "year").distinct()
        )
        affected_years = [
            year for (year,) in affected_keys_df.select("year").distinct().collect()
        ]

        eligible_df = with_fingerprint(
            cleaning.select_eligible(cleaning.raw.filter(posted_in(affected_years)))
        )
        fingerprint_lookup = SkewAwareLookup(
            affected_keys_df.select(FINGERPRINT), is_stored=True
        )
        self.before = checkpoint(
            fingerprint_lookup.join_to(eligible_df, [FINGERPRINT], "left_semi")
        )

        unchanged_df = changed_id_lookup.join_to(self.before, ["Id"], "left_anti")
        upserted_df = with_fingerprint(
            cleaning.select_eligible(get_upserted_rows(get_latest_changes(changes_df)))
        )
        self.after = unchanged_df.unionByName(upserted_df)


def compare_listings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per id that was added, removed or changed between two versions of the cleaned table."""
    snapshots = [
        df.select("Id", struct(*CLEAN_COLUMNS).alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    ]
    before, after = col("old"), col("new")
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in CLEAN_COLUMNS
    ]
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        snapshots[0]
        .join(snapshots[1], "Id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "Id",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            before["Price"].alias("old_price"),
            after["Price"].alias("new_price"),
        )
    )


def merge_listing_changes(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into `current_raw_listings`, which has one row per active listing.

    The first run loads the table from the delivery's raw listings. Later runs ingest only new files,
    including raw ones. Reapplying a change feed is a no-op.
    """

    def with_key_columns(raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumns(
            {"Id": col("id"), "Date": lit(None).cast("date"), "offer": col("id")}
        )

    derivation = Derivation(
        DataFrame.distinct, with_key_columns, BY_CREATION_YEAR, has_reposts=False
    )
    return refresh_incrementally(
        Table(spark, target, CURRENT_RAW_TABLE), folder, derivation
    ).read()


def refresh_clean_listings(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply upserts and deletes to `main_table`, with the same result as a full rebuild.

    If a delete or update removes an offer's latest listing, the next most recent one replaces it. Only new files
    are ingested, including raw ones, and only the partitions that contain a changed row are rewritten.
    """
    derivation = cleaned_table_derivation(Cleaning(spark, folder, settings))
    return refresh_incrementally(
        Table(spark, target, MAIN_TABLE), folder, derivation
    ).read()


def backfill_listing_year(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    year: int = 2022
) -> DataFrame:
    """Reprocess one posting year of raw listings with changes applied, and overwrite only that year in `main_table`."""
    cleaning = Cleaning(spark, folder, settings)
    changes_df = read_input(spark, folder, "listing_changes")
    backfill_df = cleaning.clean_year(
        apply_changes(cleaning.raw.filter(posted_in([year])), changes_df), year
    )
    table = Table(spark, target, MAIN_TABLE)
    if not table.exists():
        table.replace(cleaning.cleaned, BY_POSTING_YEAR)
    return table.replace_year(year, backfill_df).read()


def diff_clean_listings(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned listings that a refresh would add, remove or change, without writing any output table."""
    cleaning = Cleaning(spark, folder, settings)
    offers = AffectedOffers(cleaning, read_input(spark, folder, "listing_changes"))
    return compare_listings(
        cleaning.finish(keep_latest_per_fingerprint(offers.before)),
        cleaning.finish(keep_latest_per_fingerprint(offers.after)),
    )
