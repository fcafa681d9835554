"""Finds periodic runs of words in documents with a Re-Pair grammar, and collapses each run to one period.

A run is a stretch of words that repeats with a smallest period at least twice and that no neighbouring
word extends. Re-Pair names repeated pairs of symbols, most frequent ones first, until no pair repeats;
what is left is paired up until each document is one symbol. Every run lies whole in some smallest symbol,
whose two halves it crosses. So each symbol is searched once, for runs across its middle, and the result
holds wherever the symbol was derived. A stretch found at the edge of a symbol may go on outside it; it
belongs to a larger symbol then, and is left to that one.

Symbols are shared by the documents of a block, so a passage that many of them repeat is searched once.
Memory grows with the block, and with the longest text.

Null and empty texts have no words and no runs. Repeated rows are judged alike, each on its own. Other
columns are never read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.words import Block, mix, word_blocks

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
PRIMES = np.array([2147483647, 2147483629], np.uint64)[:, None]


@dataclass(frozen=True)
class Found:
    """Runs by their first word, the word behind their last, and their period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts [2, 3]: the owners [0, 0, 1, 1, 1] and the steps [0, 1, 0, 1, 2]."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Matches:
    """How far words agree with those `period` places on.

    Stretches are compared by sums modulo two primes. Unlike sums modulo a power of two, these tell
    self-similar sequences apart.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        values = mix(words.astype(np.uint64) + np.uint64(1)) % PRIMES
        self.powers = np.ones((2, len(words) + 1), np.uint64)
        known = 1
        while known <= len(words):
            take = min(known, len(words) + 1 - known)
            step = self.powers[:, known - 1 : known] * np.uint64(1_000_003) % PRIMES
            self.powers[:, known : known + take] = self.powers[:, :take] * step % PRIMES
            known += take
        self.sums = np.zeros((2, len(words) + 1), np.uint64)
        np.cumsum(values * self.powers[:, :-1] % PRIMES, axis=1, out=self.sums[:, 1:])

    def same(self, start: np.ndarray, length: np.ndarray | int, period: np.ndarray) -> np.ndarray:
        """Whether the words from `start` equal those from `start + period`."""
        here = (self.sums[:, start + length] - self.sums[:, start]) % PRIMES
        there = (self.sums[:, start + period + length] - self.sums[:, start + period]) % PRIMES
        return (here * self.powers[:, period] % PRIMES == there).all(axis=0)

    def reach(self, at: np.ndarray, period: np.ndarray, room: np.ndarray, forward: bool) -> np.ndarray:
        """Words from `at` on (or up to and with the one before `at`) that agree, at most `room`."""
        length = np.zeros(len(at), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step:
            open_ = np.flatnonzero(length + step <= room)
            start = at[open_] + length[open_] if forward else at[open_] - length[open_] - step
            length[open_[self.same(start, step, period[open_])]] += step
            step //= 2
        return length


def crossing_runs(matches: Matches, low: np.ndarray, middle: np.ndarray, high: np.ndarray, least: int, part: int = 1 << 20) -> tuple[np.ndarray, Found]:
    """Runs across `middle` within [low, high) of each symbol: the symbol's index and the run.

    A run that reaches a full period behind the middle repeats the word before the middle one period on;
    otherwise it repeats, at the middle, the word one period back. Only such periods are tried.
    """
    words, tried = matches.words, []
    for behind in (True, False):
        room = high - middle if behind else middle - low
        bounds = np.cumsum(room)
        first = 0
        while first < len(room):
            last = max(first + 1, int(np.searchsorted(bounds, (bounds[first - 1] if first else 0) + part, side="right")))
            owner, step = ranges(np.minimum(room[first:last], (high - low)[first:last] // 2))
            owner, period = owner + first, step + 1
            anchor = middle[owner] - (1 if behind else period)
            equal = words[anchor] == words[anchor + period]
            tried.append((owner[equal], anchor[equal], period[equal]))
            first = last
    owner, anchor, period = map(np.concatenate, zip(*tried))

    near = np.ones(len(owner), np.int64)
    for way in (1, -1):
        agrees = np.ones(len(owner), bool)
        for step in range(1, (least + 1) // 2):
            at = anchor + way * step
            agrees &= (at >= low[owner]) & (at + period < high[owner])
            agrees[agrees] = words[at[agrees]] == words[at[agrees] + period[agrees]]
            near += agrees
    long = near >= (least + 1) // 2
    owner, anchor, period = owner[long], anchor[long], period[long]

    end = anchor + matches.reach(anchor, period, high[owner] - period - anchor, True) + period
    start = anchor - matches.reach(anchor, period, anchor - low[owner], False)
    runs = end - start >= np.maximum(least, 2 * period)
    owner, start, end, period = owner[runs], start[runs], end[runs], period[runs]
    order = np.lexsort((period, end, start, owner))
    owner, start, end, period = owner[order], start[order], end[order], period[order]
    smallest = np.ones(len(owner), bool)
    smallest[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return owner[smallest], Found(start[smallest], end[smallest], period[smallest])


def repeated_pairs(symbols: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Where to merge a symbol with the next: pairs that repeat and outrank those they overlap.

    Pairs rank by the magnitude of their count. Those of the same magnitude are ranked at random, so that
    all of a text's places are decided in few rounds. `open_` marks the places whose pair may still repeat,
    and is narrowed to those that do.
    """
    at = np.flatnonzero(open_)
    pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1].astype(np.uint64)
    _, pair, count = np.unique(pairs, return_inverse=True, return_counts=True)
    open_[at[count[pair] < 2]] = False
    rank = np.zeros(len(symbols) + 1, np.uint64)
    magnitude = np.log2(count).astype(np.uint64)
    rank[at] = np.where(count > 1, (magnitude << np.uint64(56)) | (mix(np.arange(len(count), dtype=np.uint64)) >> np.uint64(8)), 0)[pair]
    first = np.flatnonzero((rank[:-1] > 0) & (rank[:-1] != np.concatenate([[0], rank[:-2]])))
    last = np.flatnonzero((rank[:-1] > 0) & (rank[:-1] != rank[1:])) + 1
    before = np.where(first > 0, rank[first - 1], 0)
    wins = (rank[first] > before) & (rank[first] > rank[last])
    owner, step = ranges((last - first)[wins])
    return (first[wins][owner] + step)[step % 2 == 0]


def find_runs(words: np.ndarray, doc: np.ndarray, least: int = 12) -> Found:
    """All runs of at least `least` words in the documents of a block, sorted by start and period.

    `words` are small integers, equal for equal words, and `doc` their documents in ascending order.
    """
    matches, n = Matches(words), len(words)
    doc_start, doc_end = np.searchsorted(doc, doc, side="left"), np.searchsorted(doc, doc, side="right")
    symbols, start, next_symbol = words.astype(np.int64), np.arange(n), int(words.max(initial=0)) + 1
    open_ = np.append(doc[1:] == doc[:-1], False)[:n]
    found = []
    while True:
        merged = repeated_pairs(symbols, open_) if open_.any() else np.zeros(0, np.int64)
        if not len(merged):
            same = np.append(doc[start[1:]] == doc[start[:-1]], False)[: len(start)]
            heads = np.flatnonzero(np.concatenate([[True], ~same[:-1]])[: len(start)])
            owner, step = ranges(np.diff(np.append(heads, len(start))))
            merged = np.flatnonzero((step % 2 == 0) & same)
            if not len(merged):
                break
        pairs = (symbols[merged].astype(np.uint64) << np.uint64(32)) | symbols[merged + 1].astype(np.uint64)
        _, example, name = np.unique(pairs, return_index=True, return_inverse=True)
        ends = np.append(start, n)
        low, middle, high = start[merged], start[merged + 1], ends[merged + 2]
        wide = np.flatnonzero((high - low)[example] >= least)
        if len(wide):
            owner, runs = crossing_runs(matches, low[example[wide]], middle[example[wide]], high[example[wide]], least)
            found.append(_derived(matches, runs, wide[owner], low[example], low, name, doc_start, doc_end))

        symbols[merged] = next_symbol + name
        next_symbol += len(example)
        open_[merged] = open_[merged + 1]
        left = np.ones(len(symbols), bool)
        left[merged + 1] = False
        symbols, start, open_ = symbols[left], start[left], open_[left]
    columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(f, c) for f in found)]) for c in ("start", "end", "period")]
    order = np.lexsort((columns[2], columns[0]))
    return Found(*(c[order] for c in columns))


def _derived(matches: Matches, runs: Found, name: np.ndarray, example: np.ndarray, low: np.ndarray, names: np.ndarray, doc_start: np.ndarray, doc_end: np.ndarray) -> Found:
    """The runs at all places where their symbols were derived, without those that go on outside the symbol."""
    order = np.argsort(names, kind="stable")
    counts = np.bincount(names, minlength=len(example))
    first = np.cumsum(counts) - counts
    run, step = ranges(counts[name])
    shift = low[order[first[name][run] + step]] - example[name][run]
    start, end, period = runs.start[run] + shift, runs.end[run] + shift, runs.period[run]
    words, last = matches.words, len(matches.words) - 1
    before = (start > doc_start[start]) & (words[start - 1] == words[start - 1 + period])
    behind = (end < doc_end[start]) & (words[np.minimum(end, last)] == words[end - period])
    whole = ~before & ~behind
    return Found(start[whole], end[whole], period[whole])


def _collapse(block: Block, runs: Found) -> list[bytes]:
    """Each row's words outside the runs and in their first periods, joined by single spaces."""
    edge = np.zeros(len(block.row) + 1, np.int64)
    np.add.at(edge, runs.start + runs.period, 1)
    np.add.at(edge, runs.end, -1)
    kept = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
    size = block.ends[kept] - block.starts[kept] + 1
    owner, step = ranges(size)
    data = block.data[np.minimum(block.starts[kept][owner] + step, len(block.data) - 1)]
    data[np.cumsum(size) - 1] = ord(" ")
    bounds = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(block.row[kept], np.arange(block.n_rows + 1))]
    return [data[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """doc_id, n_words, runs (start word, length, period; by start, then period) and the collapsed text.

    The text keeps each run's first period and all words outside runs, joined by single spaces.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                words = np.unique(block.hashes, return_inverse=True)[1]
                runs = find_runs(words, block.row, least)
                row = block.row[runs.start]
                parts = [runs.start - block.word_bounds[row], runs.end - runs.start, runs.period]
                structs = pa.StructArray.from_arrays([pa.array(p) for p in parts], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(block.n_rows + 1)), pa.int32()), structs)
                ids = batch.column(0).slice(block.first, block.n_rows)
                texts = pa.array(_collapse(block, runs), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.n_words), lists, texts], ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(find, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest run, and checksums of all runs and of the collapsed text.

    Among runs of equal length the one that starts first counts, then the one with the smaller period.
    """
    line = lambda r: F.concat_ws("", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
