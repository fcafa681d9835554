"""Packs tokenised documents into training sequences of a fixed length by the sum-of-squares rule.

For each piece the packer looks at how many open sequences there are of every residual gap, and puts
the piece where the sum of the squares of those counts becomes smallest. That keeps gaps of all sizes
in stock, so that nearly every sequence ends up full. A new sequence is opened only where no open one has
room. Tasks stream through their pieces, longest
first, and hold only the open sequences. The waste of a task grows with the square root of its
pieces, so pieces are first gathered into tasks of the size that adaptive execution aims for.

A null text is an empty document, which still has its end token. Repeated rows are packed once each.
Other columns are never read. An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.encoding import encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class SumOfSquares:
    """Open sequences by residual gap, and the choice among them."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of `length` tokens, and the piece's offset in it."""
        counts, gap = self.counts, self.capacity
        fits = counts[length:] > 0
        change = np.where(fits, 1 - 2 * counts[length:], np.iinfo(np.int64).max // 2)
        change[1:] += 2 * counts[1 : len(change)] + 1
        best = int(change.argmin())
        if fits[best]:
            gap = best + length
            counts[gap] -= 1
            sequence = self.open[gap].pop()
        else:
            sequence = self.next_id
            self.next_id += 1
        if gap > length:
            counts[gap - length] += 1
            self.open[gap - length].append(sequence)
        return sequence, self.capacity - gap


def cut(ids: bytes, capacity: int) -> list[tuple[int, bytes]]:
    """(start, ids) of a document's pieces: all have `capacity` tokens but the first, which takes the rest."""
    total = len(ids) // 4
    starts = [0, *range(total % capacity or capacity, total, capacity)]
    return [(a, ids[4 * a : 4 * b]) for a, b in zip(starts, [*starts[1:], total])]


def cut_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenises whole texts, ends each with `end_id`, and cuts those over `capacity`: one row per piece.

    `vocabulary_file` is a rank file of byte-level BPE; the Spark driver reads it and ships it with the tasks.
    The end-of-text marker inside a text is the vocabulary's own token for it.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def encode(text: str | None) -> bytes:
        return np.array([*encoder(vocabulary)(text or ""), end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                docs, texts = (c.slice(first, 1000).to_pylist() for c in batch.columns)
                rows = [
                    (doc, i, start, len(ids) // 4, ids)
                    for doc, text in zip(docs, texts)
                    for i, (start, ids) in enumerate(cut(encode(text), capacity))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `capacity` tokens."""
    at = pieces.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = SumOfSquares(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column(at).to_pylist()], np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    ordered = pieces.hint("rebalance").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return ordered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and its token ids, the pieces joined in order of their offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(pieces, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))
