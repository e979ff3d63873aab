"""Words of many texts at once, cut as UTF-8 bytes and numbered with Arrow.

Byte tables treat ASCII characters one by one and leave all others as they are,
which is fast and keeps every non-ASCII character whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A-Z in lower case, all else as it is.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: A-Z in lower case; ASCII characters that are neither letters nor digits become spaces.
ALPHANUMERIC = bytes(LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def numbered_words(texts: pa.Array, table: bytes, end: bytes | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(numbers, lengths, words): each text's words one after the other as numbers into ``words``.

    Bytes are replaced by ``table`` and texts cut at ASCII white space; ``end``
    is added to every text as its last word.  NULL counts as empty.
    """
    last = [] if end is None else [end]
    parts = [(text.translate(table).split() if text else []) + last for text in texts.cast(pa.binary()).to_pylist()]
    found = pa.array(chain.from_iterable(parts), pa.binary()).dictionary_encode()
    return (found.indices.to_numpy().astype(np.int64), np.fromiter(map(len, parts), np.int64, len(parts)),
            found.dictionary)


def sliced(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a text column holds at most ``most_bytes`` in each; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if total + size > most_bytes and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
