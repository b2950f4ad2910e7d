"""Prepare and join the wage, inflation and exchange rate reference data used to compare prices."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    max_by,
    struct,
    substring,
    translate,
    trim,
    upper,
    when,
)

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.lookup import lookup_join
from flatsift.functions.dates import unpadded_date
from flatsift.functions.numbers import parse_number, rounded_product
from flatsift.functions.text import null_to_empty
from flatsift.operators.standardize import standard_columns

HOME_CURRENCY = "CZK"
# Uppercased spellings used by the portals. A missing currency defaults to the home currency.
_HOME_CURRENCY_ALIASES = (HOME_CURRENCY, "KČ", "")


def clean_regional_salaries(raw_wages: DataFrame, region_rules: DataFrame) -> DataFrame:
    """Filter the statistics office's wages to the regions in `region_rules` and normalize labels. Values stay strings.

    The source uses underscores in region names and periods like "rok_2021". National and district rows are dropped.
    """
    region_keys = region_rules.select(
        translate("region_name", " ", "_").alias("kraj")
    ).distinct()
    return raw_wages.join(region_keys, "kraj", "left_semi").select(
        translate("kraj", "_", " ").alias("Region"),
        col("sledovane_obdobi_mesicni_mzda").alias("AvrSalary"),
        substring("rok", 5, 4).alias("Year"),
    )


def clean_monthly_inflation(raw_inflation: DataFrame) -> DataFrame:
    """Standardize the manually entered inflation data and drop rows with invalid dates."""
    return raw_inflation.select(
        unpadded_date(col("date_text")).alias("Date"),
        col("cal_year").alias("Year"),
        col("cal_month").alias("Month"),
        col("inflation").alias("Inflation"),
        col("inflationindex").alias("InflationIndex"),
    ).filter(col("Date").isNotNull())


def aggregate_yearly_wages(salaries: DataFrame) -> DataFrame:
    """Compute the monthly `wage` per (Region, year) as the mean of its distinct positive values."""
    wages = salaries.filter(col("Year").rlike(r"\A\d{4}\z")).select(
        "Region",
        col("Year").try_cast("int").alias("year"),
        parse_number(col("AvrSalary")).alias("wage"),
    )
    return (
        wages.filter(col("wage") > 0)
        .distinct()
        .groupBy("Region", "year")
        .agg(avg("wage").alias("wage"))
    )


def with_inflation_index(
    df: DataFrame, inflation: DataFrame, date_col: str
) -> DataFrame:
    """Add the `InflationIndex` for the month of `date_col`, or null if the index is missing or not positive.

    Duplicate months resolve to the row with the latest date. This leaves at most one row per calendar month,
    so the lookup is small enough to broadcast.
    """
    year, month = col("Year"), col("Month")
    valid_months = inflation.filter(
        year.between(MINYEAR, MAXYEAR) & month.between(1, 12)
    )
    monthly_index = valid_months.groupBy(
        year.alias("_year"), month.alias("_month")
    ).agg(
        F.max(struct("Date", "InflationIndex"))["InflationIndex"].alias(
            "InflationIndex"
        )
    )
    index_lookup = broadcast(monthly_index.filter(col("InflationIndex") > 0))
    join_condition = (col("_year") == F.year(date_col)) & (
        col("_month") == F.month(date_col)
    )
    return df.join(index_lookup, join_condition, "left").drop("_year", "_month")


def normalize_currency_code(currency_col: str) -> Column:
    """Trim and uppercase `currency_col`, mapping all home currency aliases to `HOME_CURRENCY`."""
    code = upper(trim(null_to_empty(currency_col)))
    return when(code.isin(*_HOME_CURRENCY_ALIASES), HOME_CURRENCY).otherwise(code)


def with_home_currency_price(raw: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add the posting month's exchange `rate` and `price_czk` to raw listings. Both are null if there is no rate.

    Uses the last published finite, positive rate for each currency and month.
    """
    join_keys = ["currency_code", "cal_year", "cal_month"]
    published_rate = col("czk_per_unit")
    valid_rates = exchange_rates.filter(
        (published_rate > 0) & (published_rate < float("inf"))
    )
    monthly_rates = valid_rates.groupBy(*join_keys).agg(
        max_by(published_rate, "rate_id").alias("rate")
    )

    columns = standard_columns()
    code = normalize_currency_code("data_pricecurrency")
    listings = raw.withColumns(
        dict(
            zip(
                join_keys,
                (code, F.year(columns["Date"]), F.month(columns["Date"])),
                strict=True,
            )
        )
    )
    is_home_currency = col("currency_code") == HOME_CURRENCY
    rate = col("rate")
    conversion_columns = {
        "rate": when(is_home_currency, 1.0).otherwise(rate),
        "price_czk": when(is_home_currency, columns["Price"]).otherwise(
            rounded_product(columns["Price"], rate)
        ),
    }
    return with_columns_once(
        lookup_join(listings, monthly_rates, join_keys, "left"), conversion_columns
    ).drop(*join_keys)
