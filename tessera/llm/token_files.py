"""Token files: Parquet lists of token ids, ordered by document.

The ids column is dictionary-encoded while its values fit a dictionary and
delta-encoded otherwise; row groups and pages are small, and page indexes let a
reader fetch single documents or only the lengths.  Spark's Parquet writer and
reader do the work; this module sets the layout.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder_of, shared_spec
from tessera.session import fresh_path
from tessera.sources.tables import read_table

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # delta encoding where no dictionary fits
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
STORED = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
DOCS_AT_ONCE = 500


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode all documents and write their ids to ``path`` in ascending doc_id order.

    File by file and row by row the documents ascend.  A row holds the doc_id,
    the file part, the number of ids before the document in that part, its
    number of ids and the ids.  Each document ends with the end id, so a NULL
    or empty text is one id.  NULL doc_ids come first and repeated rows are
    kept; other columns of ``docs`` are ignored.  An empty table gives files
    without rows.
    """
    spec = shared_spec(docs.sparkSession, tokenizer_path)
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "part", "part_start", "n_tokens", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(spec), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                piece = batch.slice(at, DOCS_AT_ONCE)
                ids = encoder.encode_all(piece.column(1).to_pylist())
                lengths = np.array([len(x) // 4 for x in ids])
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), "<i4")))
                columns = [piece.column(0), np.full(len(lengths), part), before + ends - lengths, lengths, lists]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names=names)
                before += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, STORED).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with their position in the whole token stream.

    Returns (doc_id, start, n_tokens, ids).  Positions come from the stored
    lengths alone; a query that needs no ids doesn't read them.  Only one row for
    each file part is sent to the tasks.
    """
    stored = spark.read.schema(STORED).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksums(stored: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            cuts = (ids.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold of each document."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return with_checksums(read_token_files(spark, path))
