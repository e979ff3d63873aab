"""Near-duplicate documents by SimHash, found with a generalised pigeonhole index.

Two 64-bit fingerprints that differ in at most d bits must agree closely in
some part of their bits: if part i allows t[i] - 1 differing bits and the t[i]
add up to d + 1, at least one part keeps its allowance.  Correlated bits share a
part, so that the parts are independent of each other, and dynamic programming
gives each part the allowance that costs least by the estimated number of
candidates.  Candidates are verified on all 64 bits.

Fingerprints that crowd one index entry are not compared pair by pair.  They
look for common neighbours instead: two fingerprints differ in at most two bits
exactly if some value differs from each in at most one, and at most 65
fingerprints can share such a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, spanning_links
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

BITS = 64
#: Fingerprints of one index entry that are compared pair by pair.
CROWD = 1000
#: Cost of one index entry, in candidate pairs.
ENTRY_COST = 4


def count_ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    whole = len(bits) // 255 * 255  # 255 rows add up within a byte
    return (bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
            + bits[whole:].sum(axis=0, dtype=np.int64))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=len(words) - width + 1)
    ones = sum(count_ones(hashes[at:at + (1 << 16)]) for at in range(0, len(hashes), 1 << 16))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every document; the fingerprint is the 64 bits as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(compute, "doc_id long, text_hash long, fingerprint long"))


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set, for every pair of bits (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        i, j = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(i * BITS + j), pa.array(both[i, j])], names=["pair", "n"])

    total = np.zeros(BITS * BITS)
    for row in (prints.select("fingerprint").mapInArrow(count, "pair long, n double")
                .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        total[row["pair"]] = row["n"]
    return total.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of near-equal width, each grown from a bit by strongest correlation."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for k in range(parts):
        part = [min(free)]
        free.remove(part[0])
        while len(part) < BITS // parts + (k < BITS % parts):
            best = max(sorted(free), key=lambda b: correlation[b, part].mean())
            part.append(best)
            free.remove(best)
        out.append(sorted(part))
    return out


def allot(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Units for each part, ``units`` in all, with the least total cost; costs[i][u] is part i's with u."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        more = [(total + u, value + cost[u], [*given, u])
                for total, (value, given) in best.items() for u in range(len(cost)) if total + u <= units]
        best = {total: min((value, given) for t, value, given in more if t == total) for total, _, _ in more}
    return best[units]


def index_masks(both: np.ndarray, n: int, distance: int) -> list[int]:
    """Bit masks of the index tables: fingerprints within ``distance`` bits agree under at least one."""
    share = both.diagonal() / max(n, 1)
    equal = np.clip(share ** 2 + (1 - share) ** 2, 0.5, 1)  # chance that two fingerprints agree in a bit
    plans = []
    for parts in range(1, distance + 2):
        split = correlated_parts(both, n, parts)
        costs = []
        for part in split:
            cost = [0.0]
            for loose in range(distance + 1):
                tables = [np.prod(equal[[b for b in part if b not in off]]) for off in combinations(part, loose)]
                cost.append(sum(ENTRY_COST * n + n * n / 2 * t for t in tables))
            costs.append(cost)
        total, units = allot(costs, distance + 1)
        plans.append((total, [(part, u - 1) for part, u in zip(split, units) if u]))
    return [sum(1 << b for b in part if b not in off)
            for part, loose in min(plans, key=lambda p: p[0])[1] for off in combinations(part, loose)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect what differences of at most ``distance`` (0 to 2) bits connect.

    ``prints`` has one long column, fingerprint, without repeats.  Of fingerprints
    connected within an index entry each is linked with one of them, so there
    are fewer links than pairs, and the groups are the same.
    """
    n = prints.count()
    masks = [signed(m) for m in index_masks(bit_statistics(prints), n, distance)]
    entries = prints.select("fingerprint", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
    entries = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = entries.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = reliable_checkpoint(entries.join(sizes, ["mask", "key"]).select("fingerprint", "mask", "key", "n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), dtype=np.int64)]
            for values in batch.column(0):
                values = values.values.to_numpy()
                apart = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64))
                a, b = spanning_links(len(values), *np.nonzero(apart <= distance))
                found.append(np.stack([values[a], values[b]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    few = (shared.where(F.col("n") <= CROWD).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("all"))
           .select("all").mapInArrow(compare, "a long, b long"))
    flips = [0] + [signed(1 << b) for b in range(BITS)]
    near = (shared.where(F.col("n") > CROWD).select("fingerprint").distinct()
            .select("fingerprint", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near"))
            .groupBy("near").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
            .select("all").mapInArrow(compare, "a long, b long"))
    return few.unionByName(near)


def group_fingerprints(rows: DataFrame, distance: int = 2) -> DataFrame:
    """(fingerprint, first) of each different fingerprint: the first document of its group.

    ``rows`` is what ``with_fingerprints`` gives.  ``first`` is a struct that holds
    doc_id and text_hash of the smallest doc_id; a NULL doc_id comes last.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    prints = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min(order).alias("first")))
    groups = connected_components(near_links(prints.select("fingerprint"), distance))
    labelled = (prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return labelled.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hex
    digits and the smallest doc_id of the group.  NULL and empty texts have
    fingerprint zero and are grouped like any other.  Repeated rows are kept;
    other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = reliable_checkpoint(with_fingerprints(docs, shingle))
    return rows.join(group_fingerprints(rows, distance), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays.

    Documents are told apart by doc_id and text, so a group stays represented
    when its doc_ids are NULL or occur in other groups too.  NULL and empty texts are one
    group; an empty table gives an empty result, and all columns stay as they are.
    """
    groups = group_fingerprints(reliable_checkpoint(with_fingerprints(docs, shingle)), distance)
    kept = groups.select(F.col("first.doc_id").alias("_kept"), F.col("first.text_hash").alias("_kept_text")).distinct()
    return (docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("text_hash") == F.col("_kept_text")),
                  "left_semi")
            .dropDuplicates(["doc_id", "text_hash"]).select("row.*"))


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
