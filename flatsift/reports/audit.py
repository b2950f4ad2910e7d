"""Audit reports: how many raw listings each rule drops, and which rule dropped a given listing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.scratch import checkpoint, scratch_table
from flatsift.functions.text import null_to_empty
from flatsift.operators.areas import (
    REPAIR_INPUTS,
    REPAIRS,
    fill_missing_areas,
    is_missing,
)
from flatsift.operators.eligibility import ineligibility_reason
from flatsift.operators.outliers import REJECTION_REASONS
from flatsift.operators.reposts import (
    FINGERPRINT,
    keep_latest_per_fingerprint,
    with_fingerprint,
)
from flatsift.operators.standardize import standardize
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings

# Columns of an eligible listing, besides its id, that downstream rules and their reports require.
_DETAIL_COLUMNS = (
    FINGERPRINT,
    "Date",
    "offerType",
    "Price",
    "Currency",
    "declared_area",
    "area_origin",
    *REPAIR_INPUTS,
)


def report_stage_counts(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows that each cleaning step keeps, changes or drops.

    The totals reconcile: base - duplicates = deduplicated, and deduplicated - the five rejection counts = final.
    """
    screened, assessed = _build_audit_trail(Cleaning(spark, folder, settings))
    failed_rule = col("failed")
    is_area_missing = is_missing(col("declared_area"))
    pre_dedup = {
        "raw": lit(True),
        "recent": ~null_to_empty(failed_rule).isin("bad_date", "too_old"),
        "base": failed_rule.isNull(),
    }
    post_dedup = {
        "deduplicated": lit(True),
        "missing_area": is_area_missing,
        "missing_after_title": is_area_missing
        & ~col("area_origin").eqNullSafe("title"),
        **{repair: col(repair) for repair in REPAIRS},
        **{reason: col("rejection") == reason for reason in REJECTION_REASONS},
        "final": col("rejection").isNull(),
    }
    counts = _merge_counts(
        _count_by_condition(screened, pre_dedup),
        _count_by_condition(assessed, post_dedup),
    )
    counts = counts.withColumn("duplicates", col("base") - col("deduplicated"))
    return counts.unpivot(
        [], [*pre_dedup, "duplicates", *post_dedup], "step", "row_count"
    )


def portal_quality_scorecard(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the listings per portal that are eligible, are reposts, lack an area or are kept after cleaning."""
    screened, assessed = _build_audit_trail(
        Cleaning(spark, folder, settings), Source=null_to_empty("Source")
    )
    is_kept = col("rejection").isNull()
    pre_dedup = {"listings": lit(True), "eligible": col("failed").isNull()}
    post_dedup = {
        "newest": lit(True),
        "missing_area": is_missing(col("declared_area")),
        "kept": is_kept,
        "kept_not_czk": is_kept & ~col("Currency").eqNullSafe("CZK"),
    }
    listings = screened.select("Id", "Source", "failed").distinct()
    return _merge_counts(
        _count_by_condition(listings, pre_dedup, "Source"),
        _count_by_condition(assessed, post_dedup, "Source"),
        "Source",
    ).select(
        "Source",
        "listings",
        "eligible",
        (col("eligible") - col("newest")).alias("reposts"),
        "missing_area",
        "kept",
        "kept_not_czk",
        (col("kept") / col("listings")).alias("kept_share"),
    )


def explain_listing_outcomes(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each raw listing "kept" or with the first rule that dropped it, and link reposts to their replacement."""
    return listing_outcomes(Cleaning(spark, folder, settings))


def review_sample(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    per_outcome: int = 20,
    seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `per_outcome` listings per cleaning outcome, for manual review.

    Ids are ordered by a seeded hash, so the sample is deterministic and unaffected by input order or duplicate rows.
    """
    cleaning = Cleaning(spark, folder, settings)
    outcomes = checkpoint(listing_outcomes(cleaning).drop("replaced_by"))
    sample_window = Window.partitionBy("outcome").orderBy(
        xxhash64(lit(seed), "Id"), "Id"
    )
    sampled = outcomes.withColumn("ticket", row_number().over(sample_window)).filter(
        col("ticket") <= per_outcome
    )
    stratum_sizes = outcomes.groupBy("outcome").agg(count("*").alias("stratum_size"))
    with_titles = lookup_join(
        standardize(cleaning.raw), sampled.join(stratum_sizes, "outcome"), ["Id"]
    )
    return with_titles.select("Id", "outcome", "Title", "stratum_size").distinct()


def _build_audit_trail(
    cleaning: Cleaning, **extra_columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Return all raw rows with their first `failed` eligibility rule, and the assessed listings, from one scan.

    Both DataFrames include `extra_columns`. Only eligible rows have a fingerprint.
    """
    screened = with_columns_once(
        cleaning.placed,
        {"failed": ineligibility_reason(cleaning.settings), **extra_columns},
    )
    is_eligible = col("failed").isNull()
    details = when(is_eligible, struct(*_DETAIL_COLUMNS)).alias("details")
    filled = fill_missing_areas(with_fingerprint(screened), cleaning.settings.lenient())
    audit_rows = scratch_table(
        filled.select("Id", "failed", *extra_columns, details)
    ).select("Id", "failed", *extra_columns, "details.*")
    return audit_rows, cleaning.repair_and_assess(
        keep_latest_per_fingerprint(audit_rows.filter(is_eligible))
    )


def listing_outcomes(cleaning: Cleaning) -> DataFrame:
    """Return each listing's `Id` and `outcome`; for reposts, `replaced_by` is the id of the superseding listing."""
    screened, assessed = _build_audit_trail(cleaning)
    latest = assessed.select(FINGERPRINT, col("Id").alias("newest_id"), "rejection")
    listings = screened.select("Id", "failed", FINGERPRINT)
    is_eligible = col("failed").isNull()
    with_latest = lookup_join(listings.filter(is_eligible), latest, [FINGERPRINT])

    replaced_by = when(col("newest_id") != col("Id"), col("newest_id"))
    rejection = when(col("rejection").startswith("overpriced"), "overpriced").otherwise(
        col("rejection")
    )
    outcome = coalesce(
        "failed", when(replaced_by.isNotNull(), "repost"), rejection, lit("kept")
    )
    return (
        with_latest.unionByName(listings.filter(~is_eligible), allowMissingColumns=True)
        .select("Id", outcome.alias("outcome"), replaced_by.alias("replaced_by"))
        .distinct()
    )


def _count_by_condition(
    df: DataFrame, conditions: dict[str, Column], *keys: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def _merge_counts(
    left_counts: DataFrame, right_counts: DataFrame, *keys: str
) -> DataFrame:
    """Merge two count DataFrames into one row per key, filling in 0 where one side lacks the key."""
    unioned = left_counts.unionByName(right_counts, allowMissingColumns=True)
    count_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    )
