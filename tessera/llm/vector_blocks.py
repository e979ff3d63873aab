"""Vectors packed into blocks, so that Spark deals out pairs of blocks instead of pairs of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

BLOCK_ROWS = 2048
#: Bytes of vectors that a task comparing blocks holds of each side, about.
SIDE_BYTES = 128 << 20


def finite(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds neither NULL nor a non-finite component."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & F.coalesce(good, F.lit(False)))


def block_count(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> int:
    return max(1, -(-rows.count() // block_rows))


def pack_blocks(rows: DataFrame, key: str, vector: str, blocks: int) -> DataFrame:
    """Pack (key, vector) rows into ``blocks`` rows of (block, n, width, bits, ids, data).

    ``data`` holds the vectors row by row as 32- or 64-bit floats, as the column has them,
    each padded with zeros to the block's widest.
    """
    kind = np.float32 if rows.schema[vector].dataType.elementType.typeName() == "float" else np.float64

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        width = int(part["vector"].map(len).max())
        data = np.zeros((len(part), width), dtype=kind)
        for i, values in enumerate(part["vector"]):
            data[i, :len(values)] = values
        return pd.DataFrame({"block": part["block"].iloc[:1], "n": [len(part)], "width": [width],
                             "bits": [data.itemsize * 8], "ids": [part["id"].to_numpy("int64").tobytes()],
                             "data": [data.tobytes()]})

    dealt = rows.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), F.col(key).alias("id"),
                        F.col(vector).alias("vector"))
    return reliable_checkpoint(dealt.groupBy("block").applyInPandas(
        pack, "block int, n int, width int, bits int, ids binary, data binary"))


def pack_where_they_lie(rows: DataFrame, key: str, vector: str, member: str) -> DataFrame:
    """Pack rows into blocks as ``pack_blocks`` does, but within their partitions: no vector is shuffled.

    ``member`` names a struct column to keep; ``members`` holds it for each of the block's vectors.
    """
    block_rows = BLOCK_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                n, vectors, ids = part.num_rows, part.column("vector"), part.column("id").to_numpy()
                lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
                values = vectors.flatten().to_numpy(zero_copy_only=False)
                data = np.zeros((n, lengths.max()), dtype=values.dtype)
                data[np.arange(data.shape[1]) < lengths[:, None]] = values
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(ids[:1]), "n": pa.array([n], pa.int32()),
                    "width": pa.array([data.shape[1]], pa.int32()), "bits": pa.array([data.itemsize * 8], pa.int32()),
                    "ids": pa.array([ids.tobytes()], pa.binary()), "data": pa.array([data.tobytes()], pa.binary()),
                    "members": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), part.column("member"))})

    kind = rows.schema[member].dataType.simpleString()
    return reliable_checkpoint(
        rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(member).alias("member")).mapInArrow(
            pack, f"block long, n int, width int, bits int, ids binary, data binary, members array<{kind}>"))


def as_matrix(row, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and 64-bit float matrix of a packed block, padded to ``width`` columns."""
    data = np.frombuffer(row["data"], dtype=np.float64 if row["bits"] == 64 else np.float32)
    data = data.reshape(row["n"], row["width"]).astype(np.float64)
    return np.frombuffer(row["ids"], dtype=np.int64), np.pad(data, ((0, 0), (0, width - row["width"])))


def paired_blocks(left: DataFrame, right: DataFrame):
    """Group each left block with each right block: two rows a group, told apart by ``side``."""
    numbers = [[r["block"] for r in side.select("block").collect()] for side in (left, right)]
    with_side = lambda df, side, other: df.withColumn("side", F.lit(side)).withColumn(
        "other", F.explode(F.array(*[F.lit(n) for n in numbers[1 - side]]).cast("array<int>")))
    a, b = with_side(left, 0, right), with_side(right, 1, left)
    return (a.withColumnsRenamed({"block": "a", "other": "b"})
            .unionByName(b.withColumnsRenamed({"block": "b", "other": "a"})).groupBy("a", "b"))


def in_few_partitions(blocks: DataFrame) -> DataFrame:
    """Stored blocks in about as many partitions as the square root of their number, or more if they are large.

    Pairing such partitions gives about as many tasks as there are blocks.
    """
    n, size = blocks.agg(F.count("*"), F.coalesce(F.sum(F.length("data")), F.lit(0))).first()
    return blocks.coalesce(1 + max(math.isqrt(n), size // SIDE_BYTES))


def paired_with_itself(blocks: DataFrame) -> DataFrame:
    """Each two blocks once, and each block with itself, as columns named a_... and b_...

    Tasks read both sides from where ``blocks`` is stored.  Nothing is shuffled, so the
    pairs take no disk however many there are.
    """
    a, b = (blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    return a.join(b.hint("shuffle_replicate_nl"), F.col("a_block") <= F.col("b_block"))
