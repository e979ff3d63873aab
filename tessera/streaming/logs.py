"""Append-only tables written one folder per micro-batch.

A ``BatchLog`` keeps the rows each micro-batch adds in ``batch=<id>``,
optionally partitioned inside by a column such as the UTC date or a hash
bucket of a key.  A batch only ever writes its own folder, so re-running it
after a failure replaces exactly what the failed attempt wrote; merges read
the batches before it (``below``), so a half-written attempt is never read
back.  Readers take the folders with Spark's ``_SUCCESS`` marker, and
filters on the inner partition column prune whole folders, so a batch reads
only the days or buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import list_dirs, path_exists


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def batches(self, below: int | None = None) -> list[int]:
        ids = [int(n.split("=", 1)[1]) for n in list_dirs(self.spark, self.root) if n.startswith("batch=")]
        return sorted(b for b in ids if (below is None or b < below)
                      and path_exists(self.spark, f"{self.path(b)}/_SUCCESS"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.schema.fieldNames())
        if self.partition_by:
            # Few tasks write a small inner partition, and adaptive execution splits a
            # large one over as many tasks as its size needs.
            rows = rows.hint("rebalance", self.partition_by)
        # Static overwrite replaces the whole batch folder and leaves the _SUCCESS marker.
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(self.path(batch_id))

    def read(self, below: int | None = None) -> DataFrame:
        """Rows of the complete batches (before ``below``), with their ``batch`` id."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.IntegerType())])
        ids = self.batches(below)
        if not ids:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", self.root)
                .parquet(*[self.path(b) for b in ids]))

    def latest(self, below: int | None = None) -> DataFrame:
        """Rows of the newest complete batch only, for tables that each batch stores whole."""
        ids = self.batches(below)[-1:]
        return (self.spark.read.schema(self.schema).parquet(self.path(ids[0])) if ids
                else self.spark.createDataFrame([], self.schema))


def bucket_of(key, buckets: int = 16):
    """A stable hash bucket of a key column, for partitioning logs by key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
