"""Read input tables from a delivery folder, where each table is a `<name>.parquet` file or directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatsift import files, schemas
from flatsift.settings import DEFAULT_SETTINGS, Settings


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise `SchemaError` if an expected column is missing or has the wrong type. Ignore case and extra columns."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    mismatches = [
        field.simpleString()
        for field in expected_schema
        if actual_types.get(field.name.lower()) != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"{table_name} lacks {', '.join(mismatches)}")


def resolve_input_path(
    folder: str, table_name: str, settings: Settings = DEFAULT_SETTINGS
) -> str:
    """Return an input table's path in the delivery folder, unless `settings` overrides it."""
    path_overrides = {
        "region_rules": settings.region_rules,
        "repair_exemptions": settings.repair_exemptions,
    }
    return path_overrides.get(table_name) or f"{folder}/{table_name}.parquet"


def read_input(
    spark: SparkSession,
    folder: str,
    table_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read an input table with its declared schema.

    The file schema is validated first, because Spark would fill a missing column with nulls and cleaning
    would then silently drop every row.
    """
    path = resolve_input_path(folder, table_name, settings)
    expected_schema = schemas.INPUT_SCHEMAS[table_name]
    try:
        require_columns(spark.read.parquet(path).schema, expected_schema, table_name)
    except AnalysisException as error:
        # An empty partitioned table has no data files to infer a schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not files.exists(
            spark, f"{path}/_SUCCESS"
        ):
            raise
    return spark.read.schema(expected_schema).parquet(path)
