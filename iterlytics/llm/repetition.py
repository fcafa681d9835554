"""Quality rules on repeated text, found with suffix arrays over each document's words.

Suffixes that share a prefix stand together in the suffix array, and the longest common prefix
(LCP) of neighbours bounds the maximal repeated substrings. The union of those substrings gives the
fraction of words that is repeated, and the largest LCP the longest repeat.

Null and empty texts have no words and fail the length rule. Repeated rows are judged alike, each
on its own. Other columns are never read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from iterlytics.llm.words import IS_SPACE, Block, SpanHasher, by_row, word_blocks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPORT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_covered long, longest_repeat long"
)


@dataclass(frozen=True)
class Rules:
    """Limits a document must meet. Repeats shorter than `min_repeat` words count as ordinary phrases.

    Words in long repeats are also in repeated windows, so `max_covered` lies well below `max_repeated_windows`.
    A passage that stands twice covers twice its length, so `max_longest` lies below half of `max_covered`.
    """

    min_words: int = 50
    max_repeated_windows: float = 0.5
    min_repeat: int = 8
    max_covered: float = 0.25
    max_longest: float = 0.1


def suffix_array(words: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Suffix starts in word order, by prefix doubling; `end` is where each position's document ends.

    `words` must differ between documents, so that suffixes of two documents never share a prefix.
    Each round sorts only the suffixes that are still tied.
    """
    order = np.argsort(words, kind="stable")
    tied = words[order]
    fresh = np.concatenate([[True], tied[1:] != tied[:-1]])[: len(order)]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    step, slots = 1, np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(slots):
        at = order[slots]
        after = np.where(at + step < end[at], rank[np.minimum(at + step, len(rank) - 1)] + 1, 0)
        before = rank[at]
        by = np.lexsort((after, before))
        at, after, before = at[by], after[by], before[by]
        order[slots] = at
        fresh = np.concatenate([[True], (before[1:] != before[:-1]) | (after[1:] != after[:-1])])
        rank[at] = np.maximum.accumulate(np.where(fresh, slots, 0))
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return order


def neighbour_prefixes(words: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix array that share at least `least` words: both starts and the LCP."""
    order, spans = suffix_array(words, end), SpanHasher(words)
    a, b = order[:-1], order[1:]
    fits = np.maximum(a + least - end[a], b + least - end[b]) <= 0
    a, b = a[fits], b[fits]
    same = spans(a, a + least) == spans(b, b + least)
    a, b = a[same], b[same]
    length = np.full(len(a), least)
    room = np.minimum(end[a] - a, end[b] - b)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        longer = np.flatnonzero(length + step <= room)
        x, y = a[longer] + length[longer], b[longer] + length[longer]
        length[longer[spans(x, x + step) == spans(y, y + step)]] += step
        step //= 2
    return a, b, length


def _covered(starts: np.ndarray, lengths: np.ndarray | int, block: Block) -> np.ndarray:
    """Words of each row inside any of the spans."""
    edges = np.bincount(starts, minlength=len(block.row) + 1) - np.bincount(starts + lengths, minlength=len(block.row) + 1)
    return np.bincount(block.row[np.cumsum(edges)[:-1] > 0], minlength=block.n_rows)


def _repeated_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of their row."""
    cuts = np.union1d(np.flatnonzero(block.data == 10) + 1, block.bounds[:-1])
    cuts = np.append(cuts[cuts < len(block.data)], len(block.data))
    filled = np.unique(np.searchsorted(cuts, block.starts, side="right") - 1)
    starts, ends = cuts[filled], cuts[filled + 1]
    ends = ends - (block.data[ends - 1] == 10)
    row = np.searchsorted(block.bounds, starts, side="right") - 1
    keys = by_row(block.spans(starts, ends), row)
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(row[again], minlength=block.n_rows)


def measure(block: Block, rules: Rules) -> dict[str, np.ndarray]:
    """Counts and verdicts of the block's rows."""
    n, bounds = block.n_words, block.word_bounds
    out = {
        "n_words": n,
        "word_chars": block.count(~IS_SPACE[block.data] & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": _repeated_lines(block),
    }
    a, b, length = neighbour_prefixes(by_row(block.hashes, block.row), bounds[block.row + 1], 3)
    out["n_repeat_words"] = _covered(np.union1d(a, b), 3, block)
    out["base_failed"] = (n < rules.min_words) | (out["n_repeat_words"] > rules.max_repeated_windows * n)
    long = length >= rules.min_repeat
    a, b, length = a[long], b[long], length[long]
    longest = np.zeros(block.n_rows, np.int64)
    np.maximum.at(longest, block.row[a], length)
    covered = _covered(np.concatenate([a, b]), np.concatenate([length, length]), block)
    out["n_covered"], out["longest_repeat"] = covered, longest
    out["kept"] = ~out["base_failed"] & (covered <= rules.max_covered * n) & (longest <= rules.max_longest * n)
    return out


def _measured(texts: pa.Array, rules: Rules) -> dict[str, np.ndarray]:
    parts = [measure(block, rules) for block in word_blocks(texts)]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def repetition_report(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per document: its counts, whether a basic rule failed, and whether it is kept."""
    names = [field.split()[0] for field in REPORT.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _measured(batch.column(1), rules)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[k]) for k in names[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(report, REPORT)


def keep_by_repetition(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that meet the rules, with all their columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_measured(batch.column(at), rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
