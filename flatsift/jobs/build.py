"""Build the output tables from a delivery. Each job overwrites its table, so reruns are idempotent."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from flatsift import schemas
from flatsift.jobs.versions import cleaned_table_derivation, build_from_raw
from flatsift.operators.economy import clean_monthly_inflation, clean_regional_salaries
from flatsift.operators.standardize import standard_columns, with_default_price
from flatsift.plans.cleaning import CLEANING_INPUTS, Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input
from flatsift.sources.tables import (
    BASE_TABLE,
    BY_POSTING_YEAR,
    INFLATION_TABLE,
    MAIN_TABLE,
    SALARY_TABLE,
    Table,
    resolve_target,
)

UNDATED_TABLE = "quarantine/undated_listings"
PRICED_TABLE = "priced_raw_listings"


def clean_listings(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return `main_table`, the cleaned listings used for analysis.

    It contains only eligible listings, with regions assigned, reposts and outliers removed, the floor area
    filled or repaired from text, and the price per square metre added.
    """
    derivation = cleaned_table_derivation(Cleaning(spark, folder, settings))
    return build_from_raw(Table(spark, target, MAIN_TABLE), folder, derivation).read()


def build_base_listings(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return `base_table`: recent, plausibly priced homes with typed columns and regions, including reposts.

    Raw rows with an unparseable posting date are written to `quarantine/undated_listings`.
    """
    cleaning = Cleaning(spark, folder, settings)
    target = resolve_target(spark, target)
    base_table = Table(spark, target, BASE_TABLE).replace(
        cleaning.base, BY_POSTING_YEAR
    )
    Table(spark, target, UNDATED_TABLE).replace(
        cleaning.raw.filter(standard_columns()["Date"].isNull())
    )
    return base_table.read()


def default_missing_price(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write and return a copy of the raw listings with integer prices, defaulting unknown prices to 0."""
    priced_df = with_default_price(read_input(spark, folder, "raw_listings"))
    return Table(spark, target, PRICED_TABLE).replace(priced_df).read()


def build_salary_table(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return `salary_table`: the published monthly wages by region and year."""
    rules_df = read_input(spark, folder, "region_rules", settings)
    salaries_df = clean_regional_salaries(
        read_input(spark, folder, "raw_wages"), rules_df
    )
    return Table(spark, target, SALARY_TABLE).replace(salaries_df).read()


def build_inflation_table(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Reload `InflationRate_Table` with monthly inflation rates and price levels, and return it sorted by date."""
    inflation_df = clean_monthly_inflation(read_input(spark, folder, "raw_inflation"))
    return (
        Table(spark, target, INFLATION_TABLE)
        .recreate(schemas.INFLATION)
        .append(inflation_df)
        .read()
        .orderBy("Date")
    )


def rebuild_all_tables(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the listings, salary and inflation tables, and report the size of each written table.

    All inputs are validated first, so an invalid delivery cannot leave the target partially overwritten.
    """
    for name in (*CLEANING_INPUTS, "raw_wages", "raw_inflation"):
        read_input(spark, folder, name, settings)
    target = resolve_target(spark, target)
    outputs = {
        MAIN_TABLE: clean_listings(spark, folder, target=target, settings=settings),
        SALARY_TABLE: build_salary_table(
            spark, folder, target=target, settings=settings
        ),
        INFLATION_TABLE: build_inflation_table(spark, folder, target=target),
    }
    return reduce(
        DataFrame.unionByName,
        [_summarize_table(name, df) for name, df in outputs.items()],
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    region_count = (
        count_distinct("Region") if "Region" in df.columns else lit(None).cast("bigint")
    )
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        region_count.alias("regions"),
    )
