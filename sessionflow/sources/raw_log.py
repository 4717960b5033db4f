"""Reading the historical event log, a UTF-8 CSV file set with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.raw_log import lower_case_columns

# No text stands for NULL: the parser reports a field with nothing in it, not even quotes, as
# this marker, so only such fields read as NULL while a quoted "" stays an empty string.
_NO_NULL_TEXT = "\u0000"


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the log with every value kept as text.

    No type is inferred: the schema is all-string, named from the header line and then
    lower-cased. Values are not trimmed, an unquoted empty field is NULL and a quoted empty
    field ``""`` stays empty.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("nullValue", _NO_NULL_TEXT)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return lower_case_columns(df)
