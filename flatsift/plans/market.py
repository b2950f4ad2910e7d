"""Access to the three cleaned tables used by analyses and models."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flatsift import files
from flatsift.operators.economy import (
    clean_monthly_inflation,
    clean_regional_salaries,
    aggregate_yearly_wages,
)
from flatsift.operators.standardize import is_apartment
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import resolve_input_path, read_input
from flatsift.sources.tables import INFLATION_TABLE, MAIN_TABLE, SALARY_TABLE, Table


class MarketData:
    """Cleaned listings, wages and inflation.

    If `folder` is a delivery, they are derived from its raw tables on the fly. If it is the target of a
    rebuild, the stored tables are read instead, which avoids rerunning the cleaning pipeline for each analysis.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._is_delivery = files.exists(
            spark, resolve_input_path(folder, "raw_listings")
        )

    @cached_property
    def listings(self) -> DataFrame:
        if self._is_delivery:
            return Cleaning(self.spark, self.folder, self.settings).cleaned
        return self._stored(MAIN_TABLE)

    @cached_property
    def apartments(self) -> DataFrame:
        if self._is_delivery:
            return (
                Cleaning(self.spark, self.folder, self.settings)
                .of_apartments()
                .cleaned.filter(is_apartment())
            )
        return self.listings.filter(is_apartment())

    @cached_property
    def salaries(self) -> DataFrame:
        if self._is_delivery:
            return clean_regional_salaries(
                self._input("raw_wages"), self._input("region_rules")
            )
        return self._stored(SALARY_TABLE)

    @cached_property
    def wages(self) -> DataFrame:
        """The average monthly `wage` per (Region, year)."""
        return aggregate_yearly_wages(self.salaries)

    @cached_property
    def inflation(self) -> DataFrame:
        if self._is_delivery:
            return clean_monthly_inflation(self._input("raw_inflation"))
        return self._stored(INFLATION_TABLE)

    def _input(self, table_name: str) -> DataFrame:
        return read_input(self.spark, self.folder, table_name, self.settings)

    def _stored(self, table_name: str) -> DataFrame:
        return Table(self.spark, self.folder, table_name).read()


def query_tables(
    spark: SparkSession, folder: str, *, sql: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run an ad hoc Spark SQL query against `main_table`, `salary_table` and `InflationRate_Table`."""
    market = MarketData(spark, folder, settings)
    views = {
        MAIN_TABLE: market.listings,
        SALARY_TABLE: market.salaries,
        INFLATION_TABLE: market.inflation,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
