"""Packing documents into fixed token windows by order-preserving dynamic programming.

Documents are joined in stored order.  Windows may end after a document, after
a sentence, or, where neither comes for a while, between words; the cuts chosen
minimise padding plus a penalty for each truncated document or sentence.  The
best cut before a given end is the minimum over a sliding range, which a
monotone queue keeps, so the search is linear.

Each input split is packed on its own, so no text is shuffled.  What is left
at a split's end goes into windows whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder_of, shared_spec
from tessera.sources.tables import read_table

#: Penalties in tokens of padding: a cut after a sentence inside a document, and one inside a sentence.
SENTENCE_CUT, WORD_CUT = 8, 64
#: Tokens without a sentence end after which a cut inside the sentence is offered.
WORD_STRIDE = 256
#: Windows whose cuts are chosen together.
WINDOWS_AT_ONCE = 128
#: Documents encoded together.
DOCS_AT_ONCE = 500

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(ends: list[int], penalties: list[int], window: int) -> list[int]:
    """The cheapest increasing cuts, from the first position to the last, at most ``window`` apart.

    ``ends`` are the positions where a cut may stand, the first one included;
    no two neighbours may be further apart than the window.
    """
    total, before = [0] * len(ends), [0] * len(ends)
    queue: deque[tuple[int, int]] = deque([(ends[0], 0)])
    for i in range(1, len(ends)):
        at = ends[i]
        while ends[queue[0][1]] < at - window:
            queue.popleft()
        least, before[i] = queue[0]
        total[i] = least + window - at + penalties[i]
        key = total[i] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [], len(ends) - 1
    while i:
        cuts.append(ends[i])
        i = before[i]
    return cuts[::-1]


class Packer:
    """Collects documents of one split and gives out the pieces of finished windows."""

    def __init__(self, encoder, window: int, first_id: int):
        self.encoder, self.window, self.next_id = encoder, window, first_id
        self.docs: list[tuple[int | None, int, bytes]] = []  # doc_id, tokens given out before, the rest
        self.tokens = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, 0, ids))
        self.tokens += len(ids) // 4
        if self.tokens >= self.window * WINDOWS_AT_ONCE:
            self._give(self._cuts()[:-1])

    def finish(self) -> None:
        """Give out all that is left, the end of it in windows of power-of-two lengths."""
        if not self.tokens:
            return
        cuts = self._cuts()
        start = cuts[-2] if len(cuts) > 1 else 0
        left = cuts.pop() - start
        for bit in reversed(range(left.bit_length())):
            if left >> bit & 1:
                start += 1 << bit
                cuts.append(start)
        self._give(cuts)

    def _cuts(self) -> list[int]:
        ids = np.frombuffer(b"".join(rest for _, _, rest in self.docs), dtype="<u4")
        sentences = np.flatnonzero(np.isin(ids, self.encoder.sentence_ends)) + 1
        documents = np.cumsum([len(rest) // 4 for _, _, rest in self.docs])
        known = np.union1d(np.concatenate([[0], sentences]), documents)
        gaps = np.diff(known)
        wide = np.flatnonzero(gaps > WORD_STRIDE)
        inner = [np.arange(known[i] + WORD_STRIDE, known[i + 1], WORD_STRIDE) for i in wide]
        penalty = np.full(len(ids) + 1, WORD_CUT)
        penalty[sentences], penalty[documents] = SENTENCE_CUT, 0
        ends = np.union1d(known, np.concatenate(inner)) if inner else known
        return choose_cuts(ends.tolist(), penalty[ends].tolist(), self.window)

    def _give(self, cuts: list[int]) -> None:
        at, queue = 0, deque(self.docs)
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, start, rest = queue.popleft()
                length = min(len(rest) // 4, cut - at)
                whole = start + len(rest) // 4
                self.pieces.append((doc_id, start, length, rest[:length * 4], whole, self.next_id, offset))
                if length * 4 < len(rest):
                    queue.appendleft((doc_id, start + length, rest[length * 4:]))
                at, offset = at + length, offset + length
            self.next_id += 1
        self.docs, self.tokens = list(queue), self.tokens - at


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset).  ``ids`` holds the piece's token ids as little-endian
    unsigned 32-bit integers; start counts the document's tokens before it,
    offset those of the sequence.  Each document ends with the end id, so a
    NULL or empty text is one token.  A document longer than a window spans
    several.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    spec = shared_spec(docs.sparkSession, tokenizer_path)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(encoder_of(spec), window, TaskContext.get().partitionId() << 40)

        def pieces():
            columns = list(zip(*packer.pieces)) or [[]] * len(schema)
            packer.pieces = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                piece = batch.slice(at, DOCS_AT_ONCE)
                for doc_id, ids in zip(piece.column(0).to_pylist(), packer.encoder.encode_all(piece.column(1).to_pylist())):
                    packer.add(doc_id, ids)
                if len(packer.pieces) >= 5000:
                    yield pieces()
        packer.finish()
        yield pieces()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, with a checksum of each piece."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
