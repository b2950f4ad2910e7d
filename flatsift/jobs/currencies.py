"""Convert prices to CZK before cleaning. Default cleaning ignores currency, so 200,000 EUR fails the CZK minimum."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatsift.operators.economy import HOME_CURRENCY, with_home_currency_price
from flatsift.operators.standardize import standardize
from flatsift.plans.cleaning import Cleaning
from flatsift.reports.audit import listing_outcomes
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input
from flatsift.sources.tables import BY_POSTING_YEAR, Table

CONVERTED_TABLE = "main_table_czk"


def convert_currencies(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert prices to CZK at the posting month's exchange rate, clean the listings and write `main_table_czk`.

    Returns every listing with its rate, converted price, cleaning outcome before and after conversion, and price per
    square metre if it is retained. The converted price is null if there is no rate for that exact month.
    """
    cleaning = Cleaning(spark, folder, settings)
    priced_df = with_home_currency_price(
        cleaning.raw, read_input(spark, folder, "exchange_rates")
    )
    czk_columns = {
        "data_pricetotal": col("price_czk").cast("string"),
        "data_pricecurrency": lit(HOME_CURRENCY),
    }
    czk_cleaning = cleaning.of(priced_df.withColumns(czk_columns))
    cleaned_df = (
        Table(spark, target, CONVERTED_TABLE)
        .replace(czk_cleaning.cleaned, BY_POSTING_YEAR)
        .read()
    )

    standardized_df = standardize(priced_df, carried=["rate", "price_czk"])
    report_df = standardized_df.select(
        "Id", "Date", "Price", "Currency", "rate", "price_czk"
    ).dropDuplicates(["Id"])
    for name, plan in (("outcome_before", cleaning), ("outcome_after", czk_cleaning)):
        report_df = report_df.join(
            listing_outcomes(plan).select("Id", col("outcome").alias(name)), "Id"
        )
    return report_df.join(
        cleaned_df.select("Id", col("PricePerM2").alias("unit_price_czk")), "Id", "left"
    )
