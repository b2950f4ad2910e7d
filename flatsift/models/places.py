"""Canonicalization of addresses, towns and districts across listing portals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    get,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import checkpoint
from flatsift.distributed.votes import mode_per_group
from flatsift.functions.text import folded, null_to_empty, replace_nbsp
from flatsift.operators.regions import BY_DISTRICT, NOT_RECOGNIZED
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings

# Match the "okres" (district) prefix in the district field and within the address, respectively.
_DISTRICT_PREFIX_PATTERN = r"\Aokres "
_NAMED_DISTRICT_PATTERN = r"(?i),\s*+okres\s([^,]++)"
# Match the trailing house number of a street, or the borough number of a town.
_HOUSE_NUMBER_PATTERN = r"\s(\d++[a-zA-Z]?+(?:/\d++[a-zA-Z]?+)?+)\z"


def canonicalize_addresses(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's canonical street, town, district and region alongside the scraped values.

    Names are matched ignoring case, accents, extra whitespace and the "okres" prefix, then mapped to their most
    frequent spelling. A missing town is parsed from the address. Only districts in the region rules are valid;
    listings without one fall back to their town's majority district (`district_origin` records the source).
    `canonical_region` is derived from the district, so a street named after a city cannot cause a false match.
    The address-based region is only a fallback. Listings at the same address share a `place_id`.
    """
    cleaning = Cleaning(spark, folder, settings)
    listings_df = cleaning.placed.select(
        "Id", "Address", "City", "District", "Region"
    ).distinct()
    parsed_df = checkpoint(
        _with_stated_district(
            _with_address_parts(listings_df),
            _build_district_lookup(cleaning.rules.table),
        )
    )

    resolved_df = parsed_df
    for part in ("town", "street"):
        spellings_df = mode_per_group(parsed_df, [f"{part}_key"], part).drop("votes")
        resolved_df = lookup_join(
            resolved_df.drop(part), spellings_df, [f"{part}_key"], "left"
        )
    resolved_df = lookup_join(
        resolved_df, _get_majority_districts(parsed_df), ["town_key"], "left"
    )

    district = coalesce("stated", "usual")
    district_origin = when(F.col("stated").isNotNull(), "listing").when(
        F.col("usual").isNotNull(), "town"
    )
    key_cols = [district["name"], "town_key", "street_key", lower("house_number")]
    place_id = md5(concat_ws("|", *[null_to_empty(col) for col in key_cols]))
    return resolved_df.select(
        *listings_df.columns,
        F.col("street").alias("canonical_street"),
        "house_number",
        F.col("town").alias("canonical_town"),
        district["name"].alias("canonical_district"),
        district_origin.alias("district_origin"),
        coalesce(district["region"], nullif("Region", lit(NOT_RECOGNIZED))).alias(
            "canonical_region"
        ),
        when(F.col("town").isNotNull(), place_id).alias("place_id"),
    )


def _with_address_parts(df: DataFrame) -> DataFrame:
    """Add `street`, `house_number` and `town` in their original spelling, plus normalized join keys.

    Addresses have the format "street number, town, ..." or "town, ...".
    """

    def trim_to_null(text: Column) -> Column:
        return nullif(trim(replace_nbsp(text)), lit(""))

    def strip_number(text: Column) -> Column:
        return regexp_replace(text, _HOUSE_NUMBER_PATTERN, "")

    first_part = F.col("first_part")
    second_part = F.col("second_part")
    parts = split("Address", ",")
    parsed_df = df.withColumns(
        {
            "first_part": trim_to_null(get(parts, 0)),
            "second_part": trim_to_null(get(parts, 1)),
        }
    )
    second_is_town = ~second_part.rlike(r"(?i)\b(?:okres|kraj)\b")
    town = coalesce(
        trim_to_null(F.col("City")),
        strip_number(when(second_is_town, second_part).otherwise(first_part)),
    )
    parsed_df = parsed_df.withColumn("town", town).withColumn(
        "town_key", folded(F.col("town"))
    )

    street = when(
        second_is_town | (folded(strip_number(first_part)) != F.col("town_key")),
        first_part,
    )
    parsed_df = parsed_df.withColumn("street", street).withColumns(
        {
            "house_number": trim_to_null(
                regexp_extract("street", _HOUSE_NUMBER_PATTERN, 1)
            ),
            "street": strip_number(F.col("street")),
        }
    )
    return parsed_df.withColumn("street_key", folded(F.col("street"))).drop(
        "first_part", "second_part"
    )


def _build_district_lookup(rules_df: DataFrame) -> SkewAwareLookup:
    """Build a lookup from normalized district name to the (name, region) struct of its first rule in priority order."""
    district = struct(
        F.col("match_text").alias("name"), F.col("region_name").alias("region")
    )
    rules_by_key = rules_df.filter(F.col("match_on") == BY_DISTRICT).groupBy(
        folded(F.col("match_text")).alias("key")
    )
    return SkewAwareLookup(
        rules_by_key.agg(
            min_by(district, struct("priority", "rule_id")).alias("district")
        )
    )


def _with_stated_district(df: DataFrame, district_lookup: SkewAwareLookup) -> DataFrame:
    """Add a `stated` column by looking up the district field, falling back to the district in the address."""
    join_keys = {
        "in_field": regexp_replace(
            folded(F.col("District")), _DISTRICT_PREFIX_PATTERN, ""
        ),
        "in_address": folded(regexp_extract("Address", _NAMED_DISTRICT_PATTERN, 1)),
    }
    for output_col, key in join_keys.items():
        df = district_lookup.join_to(
            df.withColumn("key", key), ["key"], "left", names=["key", output_col]
        ).drop("key")
    return df.withColumn("stated", coalesce(*join_keys)).drop(*join_keys)


def _get_majority_districts(parsed_df: DataFrame) -> DataFrame:
    """Return each town's strict-majority district as `usual`, counting only listings that state a district."""
    totals_df = parsed_df.groupBy("town_key").agg(count("stated").alias("total"))
    modes_df = mode_per_group(parsed_df, ["town_key"], "stated").join(
        totals_df, "town_key"
    )
    return modes_df.filter(2 * F.col("votes") > F.col("total")).select(
        "town_key", F.col("stated").alias("usual")
    )
