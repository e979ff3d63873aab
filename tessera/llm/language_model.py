"""Text scores from a hierarchical Pitman-Yor language model.

A word's context is how the word before it ends: in its last two bytes, which are
letters in most scripts.  Every context is a restaurant whose customers are the
words that follow and whose tables each serve one word.  Contexts that end in the
same byte share a parent, and those parents share the root; a table in one
restaurant is a customer in the next one up.  The root chooses evenly among the
known words and one symbol for all others.  Two bytes have 65,536 values, so the
restaurants' totals stay small however large the corpus is.

The seating is sampled by blocked Gibbs: the customers of a word leave a restaurant
together and are seated again one after the other, each at an old table or at a new
one by the Chinese-restaurant rule.  Words are dealt to groups by hash, with all
their contexts.  The groups are sampled side by side and learn the restaurants' new
totals after each sweep.  Probabilities are averaged over several seatings.

Documents are packed into chunks, whose different (word, context) cells are
counted, sent to the words' groups and come back with their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_words import LOWER, numbered_words, sliced
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

CHUNK_BYTES, GROUP_BYTES = 24_000_000, 48_000_000
#: Ends every text, and precedes its first word; no word holds white space.
END = b"\n"
#: Discounts of the contexts, their parents and the root; the strength is the same for all.
DISCOUNTS, STRENGTH = (0.75, 0.7, 0.6), 2.0
SWEEPS, SAMPLES = 3, 4
CONTEXTS, PARENTS = 1 << 16, 1 << 8
CELL = np.dtype([("word", "<u8"), ("context", "<u2")])


def context_codes(words: list[bytes]) -> np.ndarray:
    """For each word the context that it gives the next one: its last byte times 256 plus the one before (or 0)."""
    return np.array([w[-1] * 256 + (w[-2] if len(w) > 1 else 0) for w in words], dtype=np.int64)


def pack_chunks(docs: DataFrame, groups: int) -> DataFrame:
    """Pack (doc_id, train, text) into chunks of documents, and count each chunk's cells by group.

    A chunk has one row without a ``part``, with its documents and the cell of every word, and
    one row per group of words: cells in order of word and context, with their training counts.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(sliced(batches, 2, CHUNK_BYTES)):
            chunk = f"{TaskContext.get().partitionId()}-{number}"
            codes, lengths, words = numbered_words(batch.column(2), LOWER, end=END)
            words = words.to_pylist()
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            order = np.lexsort((hashes, hashes % np.uint64(groups)))
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            before = np.roll(context_codes(words)[codes], 1)
            before[np.cumsum(lengths) - lengths] = context_codes([END])[0]
            cells, of_token = np.unique(place[codes] * CONTEXTS + before, return_inverse=True)
            train = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), lengths)
            counts = np.bincount(of_token[train], minlength=len(cells)).astype("<u4")
            found = np.empty(len(cells), dtype=CELL)
            found["word"], found["context"] = hashes[order][cells // CONTEXTS], cells % CONTEXTS
            cuts = np.searchsorted(found["word"] % np.uint64(groups), np.arange(groups + 1))
            planes = of_token.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()
            rows = [{"chunk": chunk, "ids": batch.column(0).to_pylist(), "train": batch.column(1).to_pylist(),
                     "lengths": lengths.tolist(), "cells": pa.compress(planes, "zstd", asbytes=True)}]
            rows += [{"chunk": chunk, "part": k, "cells": found[a:b].tobytes(), "counts": counts[a:b].tobytes()}
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("chunk", pa.string()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("train", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("cells", pa.binary()),
                        ("counts", pa.binary())])
    return reliable_checkpoint(docs.mapInArrow(
        pack, "chunk string, part int, ids array<long>, train array<boolean>, lengths array<long>, cells binary, "
              "counts binary"))


def merged_cells(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different cells of a group's rows in order, their summed counts, and where each row's cells are among them."""
    cells = np.concatenate([np.frombuffer(c, dtype=CELL) for c in rows["cells"]])
    counts = np.concatenate([np.frombuffer(c, dtype="<u4") for c in rows["counts"]]).astype(np.int64)
    order = np.lexsort((cells["context"], cells["word"]))
    new = np.append(True, cells[order][1:] != cells[order][:-1])[:len(cells)]
    place = np.empty(len(cells), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return cells[order][new], np.bincount(place, weights=counts).astype(np.int64), place


@dataclass
class Totals:
    """Customers and tables of all restaurants: contexts, their parents and the root, and the number of known words."""

    customers: tuple[np.ndarray, np.ndarray, np.ndarray]
    tables: tuple[np.ndarray, np.ndarray, np.ndarray]
    words: int


def seat(customers: np.ndarray, start: np.ndarray, more: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables that a restaurant's customers for one dish take when seated one after the other, for many dishes.

    With j tables so far, a new one has the weight ``start + more * j`` and the old ones
    together the customers seated less ``discount * j``.  From the 17th customer
    on, steps of a sixteenth of those seated share one weight, so large crowds are seated in few steps.
    """
    tables = np.minimum(customers, 1)
    waiting, seated = np.flatnonzero(customers > 1), 1
    while len(waiting):
        step = max(1, seated // 16)
        n, now = np.minimum(customers[waiting] - seated, step), tables[waiting]
        weight = start[waiting] + more[waiting] * now
        old = seated + (n - 1) / 2 - discount * now
        tables[waiting] += rng.binomial(n, weight / (weight + old))
        seated += step
        waiting = waiting[customers[waiting] > seated]
    return tables


class Seating:
    """Customers and tables of one group's words: at their contexts (0), the contexts' parents (1) and the root (2)."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray, seed: int):
        parent = cells["context"] // PARENTS
        new_word = np.append(True, cells["word"][1:] != cells["word"][:-1])[:len(cells)]
        first = np.flatnonzero(new_word | np.append(True, parent[1:] != parent[:-1])[:len(cells)])
        self.up = np.repeat(np.arange(len(first)), np.diff(first, append=len(cells)))  # where a cell's word is at its parent
        self.top = np.cumsum(new_word[first]) - 1  # and where that one is at the root
        self.rooms = [cells["context"].astype(np.int64), parent[first].astype(np.int64), np.zeros(new_word.sum(), np.int64)]
        self.rng = np.random.default_rng(seed)
        self.customers, self.tables = [counts, None, None], [np.minimum(counts, 1), None, None]
        for level in (1, 2):
            self._fill(level)
            self.tables[level] = np.minimum(self.customers[level], 1)

    def _fill(self, level: int) -> None:
        """Customers of a level: the tables of the one below."""
        places = (self.up, self.top)[level - 1]
        self.customers[level] = np.bincount(
            places, weights=self.tables[level - 1], minlength=len(self.rooms[level])).astype(np.int64)

    def chance(self, totals: Totals, level: int, room, customers, tables, above) -> np.ndarray:
        """Probability of a word in a restaurant: its own share, and that of new tables times the chance above."""
        new = STRENGTH + DISCOUNTS[level] * totals.tables[level][room]
        return (customers - DISCOUNTS[level] * tables + new * above) / (STRENGTH + totals.customers[level][room])

    def chances(self, totals: Totals) -> np.ndarray:
        """Each cell's probability of its word in its context."""
        found = 1 / (totals.words + 1)
        for level, places in ((2, self.top), (1, self.up), (0, slice(None))):
            found = self.chance(totals, level, self.rooms[level], self.customers[level], self.tables[level], found)[places]
        return found

    def _above(self, totals: Totals, level: int) -> np.ndarray | float:
        """The chance above a level for each of its words, as if the word's own tables there were gone."""
        found, base = [], 1 / (totals.words + 1)
        places, gone = slice(None), self.tables[level]
        for upper in range(level + 1, 3):
            places = (self.up, self.top)[upper - 1][places]
            customers = self.customers[upper][places] - gone
            tables = np.minimum(self.tables[upper][places], customers)
            gone = self.tables[upper][places] - tables
            found.append((upper, self.rooms[upper][places], customers, tables))
        for step in reversed(found):
            base = self.chance(totals, *step, base)
        return base

    def sweep(self, totals: Totals) -> None:
        """Seat all customers anew, from the contexts up to the root."""
        for level, discount in enumerate(DISCOUNTS):
            if level:
                self._fill(level)
            others = np.maximum(totals.tables[level][self.rooms[level]] - self.tables[level], 0)
            above = np.broadcast_to(self._above(totals, level), others.shape)
            self.tables[level] = seat(self.customers[level], (STRENGTH + discount * others) * above, discount * above,
                                      discount, self.rng)


def restaurant_totals(cells: DataFrame, totals: Totals | None) -> Totals:
    """Totals over all groups (cells, counts) after a sweep, or with a table per word and restaurant without ``totals``.

    There is a row for each restaurant at most, 65,793 in all.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                seating = Seating(np.frombuffer(part.cells, dtype=CELL), np.frombuffer(part.counts, "<i8"), part.part)
                for _ in range(2 if totals else 0):
                    seating.sweep(totals)
                for level, size in enumerate((CONTEXTS, PARENTS, 1)):
                    both = [np.bincount(seating.rooms[level], weights=x, minlength=size).astype(np.int64)
                            for x in (seating.customers[level], seating.tables[level])]
                    used = np.flatnonzero(both[0])
                    yield pd.DataFrame({"level": level, "room": used, "customers": both[0][used], "tables": both[1][used],
                                        "words": int((seating.customers[2] > 0).sum()) if level == 2 else 0})

    found = (cells.mapInPandas(run, "level int, room int, customers long, tables long, words long")
             .groupBy("level", "room").agg(*[F.sum(c).alias(c) for c in ("customers", "tables", "words")]).toPandas())
    out = [tuple(np.zeros(size, dtype=np.int64) for size in (CONTEXTS, PARENTS, 1)) for _ in range(2)]
    for values, column in zip(out, ("customers", "tables")):
        for level in range(3):
            own = found[found["level"] == level]
            values[level][own["room"].to_numpy()] = own[column].to_numpy()
    return Totals(*out, int(found["words"].sum()))


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text) with a model of those rows for which ``train`` holds.

    Texts are words without ASCII white space, A-Z in lower case, and an end, which counts as a token; a
    NULL text is an empty one, and a NULL ``train`` means no.  Repeated rows count each time.  Returns for every row:

    * doc_id, train, n_tokens, n_known: its tokens, and those that occur in training texts;
    * train_tokens: tokens of all training texts;
    * base_score: log10 probability when each token's training count is raised by one, context ignored;
    * score: log10 probability by the model.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = pack_chunks(docs, groups=1 + size // GROUP_BYTES)
    parts = packed.where("part is not null").select("chunk", "part", "cells", "counts")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        cells, counts, _ = merged_cells(rows)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "cells": [cells[counts > 0].tobytes()],
                             "counts": [counts[counts > 0].tobytes()]})

    cells = reliable_checkpoint(parts.groupBy("part").applyInPandas(merge, "part int, cells binary, counts binary"))
    totals = None
    for _ in range(1 + SWEEPS):
        totals = restaurant_totals(cells, totals)
    n, smoothed = int(totals.customers[0].sum()), int(totals.customers[0].sum()) + totals.words + 1

    def rate(rows: pd.DataFrame) -> pd.DataFrame:
        cells, counts, place = merged_cells(rows)
        seating, chance = Seating(cells, counts, int(rows["part"].iloc[0])), np.zeros(len(cells))
        seating.sweep(totals)
        for _ in range(SAMPLES):
            seating.sweep(totals)
            chance += seating.chances(totals) / SAMPLES
        word = seating.top[seating.up]
        of_word = np.bincount(word, weights=counts)[word]
        cuts = np.cumsum(rows["counts"].map(len) // 4)[:-1]
        return pd.DataFrame({"chunk": rows["chunk"], "part": rows["part"],
                             "scores": [x.tobytes() for x in np.split(np.log10(chance).astype("<f4")[place], cuts)],
                             "counts": [x.tobytes() for x in np.split(of_word.astype("<i8")[place], cuts)]})

    rated = parts.groupBy("part").applyInPandas(rate, "chunk string, part int, scores binary, counts binary")

    def add_up(chunk: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        chunk, values = chunk.iloc[0], values.sort_values("part")
        lengths = np.asarray(chunk["lengths"], dtype=np.int64)
        planes = pa.decompress(chunk["cells"], int(lengths.sum()) * 4, "zstd", asbytes=True)
        tokens = np.frombuffer(planes, "u1").reshape(4, -1).T.copy().view("<u4").ravel()
        scores = np.frombuffer(b"".join(values["scores"]), "<f4").astype(np.float64)
        counts = np.frombuffer(b"".join(values["counts"]), "<i8")
        per_text = lambda of_cell: np.add.reduceat(of_cell[tokens], np.cumsum(lengths) - lengths)
        return pd.DataFrame({
            "doc_id": pd.array(chunk["ids"], dtype="Int64"), "train": chunk["train"], "n_tokens": lengths,
            "n_known": per_text((counts > 0).astype(np.int64)), "train_tokens": n,
            "base_score": per_text(np.log10((counts + 1) / smoothed)), "score": per_text(scores)})

    return packed.where("part is null").groupBy("chunk").cogroup(rated.groupBy("chunk")).applyInPandas(
        add_up, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double")


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents; a seventh of the doc_ids never teaches the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.withColumn("train", ~F.col("train")).withColumnRenamed("train", "held_out")
