"""Assign regions to listings using prioritized rules.

A rule matches an exact district name or a case-insensitive substring of the address. The matching rule
with the lowest (priority, rule_id) is used, so an address rule can take precedence over a district rule.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    flatten,
    least,
    lit,
    lower,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.lookup import lookup_join
from flatsift.functions.text import contains_any

NOT_RECOGNIZED = "Not recognized"
BY_DISTRICT = "district"
BY_ADDRESS = "address"

_MAX_INLINE_RULES = 1_000
_FRAGMENT_KEY_LENGTH = 6


class RegionRules:
    """Matches listings against a `region_rules` table.

    Up to `max_inline` rules are compiled into one CASE expression, which avoids a shuffle and supports streaming.
    Larger rule sets use joins, which give the same result but must be applied to streams per micro-batch.
    """

    def __init__(self, table: DataFrame, max_inline: int = _MAX_INLINE_RULES):
        search_text = when(
            col("match_on") == BY_ADDRESS, lower("match_text")
        ).otherwise(col("match_text"))
        self.table = table.withColumn("sought", search_text)
        collected_rules = self.table.take(max_inline + 1)
        self.is_inline = len(collected_rules) <= max_inline
        self._ordered = sorted(
            collected_rules, key=lambda rule: (rule.priority, rule.rule_id)
        )

    def with_region(self, listings: DataFrame) -> DataFrame:
        """Add `Region` based on the `District` and `Address` columns."""
        return self.with_first_match(listings, "Region", default=NOT_RECOGNIZED)

    def with_first_match(
        self,
        listings: DataFrame,
        output_col: str,
        field: str = "region_name",
        kinds: Sequence[str] = (BY_DISTRICT, BY_ADDRESS),
        default: str | None = None,
    ) -> DataFrame:
        """Add `output_col` with the `field` value of the first matching rule whose match type is in `kinds`."""
        df = listings.withColumn("_address", lower("Address"))
        if self.is_inline:
            matched_value = _build_case_expression(
                tuple(rule for rule in self._ordered if rule.match_on in kinds), field
            )
        else:
            df = _with_joined_rules(
                df, self.table.filter(col("match_on").isin(*kinds)), field
            )
            matched_value = least("_district_rule", "_address_rule")[field]
        labelled = with_columns_once(
            df, {output_col: coalesce(matched_value, lit(default))}
        )
        return labelled.drop("_address", "_district_rule", "_address_rule")


@lru_cache(maxsize=16)
def _build_case_expression(rules: tuple[Row, ...], field: str) -> Column:
    """Build a CASE expression with one branch per group of consecutive rules with the same `field` value."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for value, group in groupby(rules, key=lambda rule: rule[field]):
        search_terms = {BY_DISTRICT: [], BY_ADDRESS: []}
        for rule in group:
            search_terms[rule.match_on].append(rule.sought)
        condition = col("District").isin(search_terms[BY_DISTRICT]) | contains_any(
            col("_address"), search_terms[BY_ADDRESS]
        )
        case_expr = case_expr.when(condition, value)
    return case_expr


def _with_joined_rules(listings: DataFrame, rules: DataFrame, field: str) -> DataFrame:
    """Add the first matching rule of each match type as `_district_rule` and `_address_rule`."""
    rules = rules.select(
        "match_on", "sought", struct("priority", "rule_id", field).alias("rule")
    )
    district_lookup = (
        rules.filter(col("match_on") == BY_DISTRICT)
        .groupBy(col("sought").alias("District"))
        .agg(F.min("rule").alias("_district_rule"))
    )

    # Use the search text's prefix as a blocking key: any matching address must have it among its short substrings.
    address = col("_address")
    starts = sequence(lit(1), F.length(address) + 1)
    lengths = sequence(lit(0), lit(_FRAGMENT_KEY_LENGTH))
    substrings = flatten(
        transform(
            starts,
            lambda start: transform(
                lengths, lambda length: address.substr(start, length)
            ),
        )
    )
    address_rules = rules.filter(col("match_on") == BY_ADDRESS).withColumn(
        "piece", substring("sought", 1, _FRAGMENT_KEY_LENGTH)
    )
    address_substrings = (
        listings.select(address)
        .distinct()
        .withColumn("piece", explode(array_distinct(substrings)))
    )
    address_lookup = (
        lookup_join(address_substrings, address_rules, ["piece"])
        .filter(address.contains(col("sought")))
        .groupBy(address)
        .agg(F.min("rule").alias("_address_rule"))
    )
    joined = lookup_join(
        lookup_join(listings, district_lookup, ["District"], "left"),
        address_lookup,
        ["_address"],
        "left",
    )
    return joined.select(*listings.columns, "_district_rule", "_address_rule")
