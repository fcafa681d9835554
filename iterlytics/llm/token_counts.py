"""Counts the tokens of whole documents, however long, by encoding overlapping chunks.

A long text is never encoded at once. Its chunks overlap, and each gives the byte offsets of its tokens.
Two neighbours are joined at an offset inside their overlap where both end a token and where the text
proves that the split pattern ends a piece: between a letter or digit and punctuation or a symbol,
or before white space. No merge crosses such a place, and what follows is encoded alike whatever
stands before it, so the spliced tokens are those of the whole text. Where an overlap holds no such place,
for instance inside a very long word, it is widened until one is found or the text ends.

Null and empty texts have no tokens. Repeated rows are counted once each. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from iterlytics.llm.encoding import END_OF_TEXT, Encoder, encoder

COUNTS = "doc_id long, n_bytes long, n_tokens long"
#: Places where a piece of the split pattern always ends, unless they lie inside the end-of-text marker.
PIECE_END = regex.compile(r"(?<=[\p{L}\p{N}])(?=[\p{P}\p{S}])|(?<=\P{White_Space})(?=\p{White_Space})")


class ChunkedCounter:
    """Token counts from chunks of `chunk` characters that share at least `overlap` with the next one.

    The overlap holds the end-of-text marker, so that one of two neighbours always sees it whole.
    """

    def __init__(self, encode: Encoder, chunk: int = 1 << 15, overlap: int = 256):
        self.encode, self.chunk, self.overlap = encode, chunk, max(overlap, len(END_OF_TEXT) + 1)

    def _token_ends(self, text: str) -> np.ndarray:
        return np.cumsum(self.encode.n_bytes[self.encode(text)])

    def __call__(self, text: str) -> int:
        if len(text) <= self.chunk + self.overlap:
            return len(self.encode(text))
        total, start, end, width = 0, 0, self.chunk + self.overlap, self.overlap
        ends = self._token_ends(text[:end])
        while end < len(text):
            begin, next_end = end - width, end + self.chunk
            before, more = len(text[start:begin].encode()), self._token_ends(text[begin:next_end])
            place = self._splice(text[begin:end], ends - before, more)
            if place is None:
                width *= 2
                end = min(end + width // 2, len(text))
                ends = self._token_ends(text[start:end])
                continue
            characters, n_bytes = place
            total += int(np.searchsorted(ends, before + n_bytes, side="right"))
            ends = more[more > n_bytes] - n_bytes
            start, end, width = begin + characters, next_end, self.overlap
        return total + len(ends)

    @staticmethod
    def _splice(shared: str, left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
        """Characters and bytes from the start of the overlap to a place where both chunks surely end a piece."""
        for found in PIECE_END.finditer(shared):
            n_bytes = len(shared[: found.start()].encode())
            if all((ends[np.searchsorted(ends, n_bytes) :][:1] == n_bytes).all() for ends in (left, right)):
                return found.start(), n_bytes
        return None


def count_tokens(docs: DataFrame, vocabulary_file: str, chunk: int = 1 << 15) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document.

    `vocabulary_file` is a rank file of byte-level BPE; the Spark driver reads it and ships it with the tasks.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(encoder(vocabulary), chunk)
        for batch in batches:
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            n_tokens = pa.array([counter(text.as_py() or "") for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)
