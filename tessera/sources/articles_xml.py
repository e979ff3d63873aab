"""The encyclopedia export as XML: one ``page`` element per article.

Reading uses a declared schema (no inference pass over the files), drops
element attributes and keeps text exactly as stored: surrounding blanks,
tabs, line ends and an empty element (an empty string) survive, and a
missing element is NULL.  Timestamps carry microseconds and a zone offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTRIBUTOR = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("ip", T.StringType()),
])

REVISION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parentid", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("contributor", CONTRIBUTOR),
    T.StructField("comment", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("text", T.StringType()),
])

ARTICLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ns", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("revision", REVISION),
])

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

XML_OPTIONS = {
    "rowTag": "page",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_articles_xml(spark: SparkSession, path: str, schema: T.StructType | None = ARTICLE_SCHEMA) -> DataFrame:
    """Read page elements from XML files with a declared schema.

    ``schema=None`` infers the schema instead, which costs an extra pass over
    the files; declare it for large exports.
    """
    reader = spark.read.format("xml").options(**XML_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").load(path)
    return reader.schema(schema).load(path)


def write_articles_xml(articles: DataFrame, path: str) -> None:
    """Write pages as XML files (one per task) under a ``pages`` root element."""
    (articles.write.mode("overwrite").format("xml")
     .options(rowTag="page", rootTag="pages", timestampFormat=TIMESTAMP_FORMAT)
     .save(path))
