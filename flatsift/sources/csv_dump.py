"""Read and write CSV dumps of raw listings, in a dialect that round-trips any string losslessly.

The format is UTF-8 with a header row, comma delimiters, LF line endings and doubled quotes inside quoted
values. An empty field is null and "" is the empty string.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flatsift.schemas import RAW_COLUMNS, RAW_LISTINGS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which the parser would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the parser from normalizing carriage returns inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_dump(raw: DataFrame, path: str) -> None:
    """Write raw listings as CSV to the new directory `path`, one file per partition."""
    raw.select(*RAW_COLUMNS).write.options(**_CSV_OPTIONS).csv(path)


def read_csv_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV dump. A mismatched header or a row with the wrong number of fields fails the job.

    Multiline CSV files are not splittable across tasks, so a large dump should consist of many files.
    """
    return (
        spark.read.schema(RAW_LISTINGS)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        # Use a random sentinel because the default also reads "" as null. Empty fields are null either way.
        .option("nullValue", uuid4().hex)
        .option("columnPruning", False)
        .csv(path)
    )
