"""Impact analysis for tuning the cleaning rules, covering their false positives and false negatives."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.functions.numbers import round_to_long
from flatsift.functions.text import any_of, contains_any_ignore_case, null_to_empty
from flatsift.operators.areas import (
    EXEMPTABLE_REPAIRS,
    TEXT_AREAS,
    fill_missing_areas,
    repair_conditions,
    with_text_areas,
)
from flatsift.operators.eligibility import (
    ineligibility_conditions,
    is_whole_home,
    get_candidate_listings,
    meets_price_floor,
)
from flatsift.operators.reposts import (
    FINGERPRINT,
    deduplicate,
    keep_latest_per_fingerprint,
    recency_sort_key,
    with_fingerprint,
)
from flatsift.plans.cleaning import Cleaning
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

# Variants of "room for rent" used by the portals.
ROOM_PHRASES = (
    "pronájem pokoj",
    "pronájem, pokoj",
    "pronájem,pokoj",
    "pronájem - pokoj",
)


def eligibility_rule_overlap(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the raw rows that fail each eligibility rule, and those that would pass if that rule were removed."""
    rules = ineligibility_conditions(settings)
    flags = [condition.alias(name) for name, condition in rules.items()]
    combinations = Cleaning(spark, folder, settings).placed.groupBy(*flags).count()
    fails_exactly_one = sum(col(name).cast("int") for name in rules) == 1

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    totals = [
        struct(
            lit(name).alias("rule_name"),
            count_rows_where(col(name)).alias("failing_rows"),
            count_rows_where(col(name) & fails_exactly_one).alias("failing_only_this"),
        )
        for name in rules
    ]
    return combinations.agg(array(*totals).alias("totals")).select(inline("totals"))


def audit_repair_exemptions(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which manually maintained exemptions suppress a repair, and why the others can be removed.

    For "in_effect" exemptions, `declined_area` is the area that the repair would have set.
    """
    cleaning = Cleaning(spark, folder, settings)
    conditions = repair_conditions(settings)
    repair = col("repair_name")
    exemptions = cleaning.exemptions.withColumnRenamed("id", "Id").distinct()
    known_ids = lookup_join(
        cleaning.raw.select(col("id").alias("Id")),
        exemptions.select("Id"),
        ["Id"],
        "left_semi",
    )
    status = (
        when(~repair.isin(*EXEMPTABLE_REPAIRS), "unknown_repair")
        .when(col("is_known").isNull(), "unknown_listing")
        .when(col("livingArea").isNull(), "removed_earlier")
        .when(
            any_of(
                [(repair == name) & conditions[name] for name in EXEMPTABLE_REPAIRS]
            ),
            "in_effect",
        )
        .otherwise("not_needed")
    )
    declined_area = when(
        col("status") == "in_effect", round_to_long(col("extracted_area_d"))
    )
    return (
        exemptions.join(
            known_ids.distinct().withColumn("is_known", lit(True)), "Id", "left"
        )
        .join(cleaning.assessed, "Id", "left")
        .withColumn("status", status)
        .select(
            "Id", repair, "status", "livingArea", declined_area.alias("declined_area")
        )
    )


def room_filter_impact(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the count and median price of otherwise eligible listings by room filter category.

    "room_phrase" listings are actual room rentals. "word_only" ones only mention a room and are mostly whole homes.
    """
    cleaning = Cleaning(spark, folder, settings)
    description = col("Description")
    category = (
        when(description.isNull(), "no_description")
        .when(contains_any_ignore_case(description, ROOM_PHRASES), "room_phrase")
        .when(~is_whole_home(settings), "word_only")
        .otherwise("clear")
    )
    candidates = get_candidate_listings(cleaning.raw, cleaning.rules, settings)
    listings = candidates.select(
        "Id", "offerType", category.alias("verdict"), "Price"
    ).distinct()
    count = col("price.count")
    return summarize(listings, ["offerType", "verdict"], price=col("Price")).select(
        "offerType",
        "verdict",
        count.alias("listings"),
        (count / F.sum(count).over(Window.partitionBy("offerType"))).alias("share"),
        col("price.median").alias("median_price"),
    )


def area_extraction_accuracy(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report per portal how often each pattern extracts an area, and whether it is within 1 m² of the declared one."""
    extracted = deduplicate(with_text_areas(Cleaning(spark, folder, settings).base))
    unpivoted = extracted.filter(col("livingArea") > 0).unpivot(
        [null_to_empty("Source").alias("Source"), "livingArea"],
        list(TEXT_AREAS),
        "extractor",
        "reading",
    )
    error = try_subtract(round_to_long(col("reading")), col("livingArea"))
    return unpivoted.groupBy("Source", "extractor").agg(
        F.count("*").alias("listings"),
        F.count("reading").alias("found"),
        count_if(error.between(-1, 1)).alias("agreeing"),
        (F.count("reading") - count_if(error >= -1)).alias("too_small"),
        count_if(error > 1).alias("too_large"),
    )


def price_floor_sensitivity(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    percents: Sequence[int] = (50, 75, 100, 125, 150),
) -> DataFrame:
    """Compute each region's listing count and median price per square metre under scaled price floors.

    All `percents` share one cleaning run, which keeps the latest listing per offer and highest floor met.
    A listing then counts toward each floor that it meets and no newer listing of the same offer does.
    """
    scenarios = {
        percent: _scale_price_floors(settings, percent)
        for percent in sorted(percents, reverse=True)
    }
    cleaning = Cleaning(spark, folder, scenarios[min(scenarios)])
    highest_floor_met = coalesce(
        *[
            when(meets_price_floor(scenario), percent)
            for percent, scenario in scenarios.items()
        ]
    )
    filled = fill_missing_areas(with_fingerprint(cleaning.base), settings).withColumn(
        "reached", highest_floor_met
    )
    assessed = cleaning.repair_and_assess(
        keep_latest_per_fingerprint(filled, within=["reached"])
    )

    newer_rows_window = (
        Window.partitionBy(FINGERPRINT)
        .orderBy(recency_sort_key())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    percent = col("floor_percent")
    scenario_listings = (
        assessed.withColumn(
            "reached_by_newer",
            coalesce(F.max("reached").over(newer_rows_window), lit(-1)),
        )
        .filter(col("rejection").isNull())
        .withColumn("floor_percent", explode(lit(list(scenarios))))
        .filter((percent <= col("reached")) & (percent > col("reached_by_newer")))
    )
    keys = ["floor_percent", "offerType", "Region"]
    return summarize(scenario_listings, keys, unit=col("PricePerM2")).select(
        *keys,
        col("unit.count").alias("listings"),
        col("unit.median").alias("median_unit_price"),
    )


def residual_duplicates(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find reposts that deduplication missed because they only match after their text or area is repaired."""
    cleaned = with_fingerprint(MarketData(spark, folder, settings).listings)
    listings = checkpoint(cleaned.select("Id", "Date", FINGERPRINT))
    offers = listings.groupBy(FINGERPRINT).agg(
        F.min(recency_sort_key())["Id"].alias("duplicate_of"),
        F.count("*").alias("group_size"),
    )
    duplicates = lookup_join(
        listings, offers.filter(col("group_size") > 1), [FINGERPRINT]
    )
    return duplicates.filter(col("Id") != col("duplicate_of")).select(
        "Id", FINGERPRINT, "duplicate_of", "group_size"
    )


def _scale_price_floors(settings: Settings, percent: int) -> Settings:
    def scale_and_ceil(price_floor: int) -> int:
        return -(-price_floor * percent // 100)

    return replace(
        settings,
        min_rent=scale_and_ceil(settings.min_rent),
        min_sale_price=scale_and_ceil(settings.min_sale_price),
    )
