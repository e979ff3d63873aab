"""The pipe-delimited game sales file: declared schema, reader and writer.

The file has a header line with the ten column names, ``|`` between fields,
an empty field for NULL and dates as yyyy-MM-dd.  Reading binds the declared
schema by position and never infers; a field that does not parse as its type
becomes NULL and the row is kept.  Leading and trailing spaces are part of
the value, so neither side trims them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_COLUMNS = ["title", "console", "genre", "publisher", "developer",
                 "na_sales", "jp_sales", "pal_sales", "other_sales", "release_date"]

SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES_COLUMNS[:5]]
    + [T.StructField(c, T.DoubleType()) for c in SALES_COLUMNS[5:9]]
    + [T.StructField("release_date", T.DateType())]
)

CSV_OPTIONS = {
    "header": "true",
    "sep": "|",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales file (or a folder of such files) with the declared schema."""
    return (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .schema(SALES_SCHEMA).csv(path))


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Write a sales table in the same format; one file per task."""
    df.select(*SALES_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
