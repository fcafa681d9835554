"""Removes long word spans that already occur earlier in the corpus.

Every run of 20 words is an edge of a De Bruijn graph over the corpus; its ends are runs of 19. Two edges
belong to one path if each is the only neighbour that the other has on that side, in all documents.
Documents begin and end paths, so no path is a ring. All edges of a path stand in the same places, one
word apart, and one place stands for them all.

1. Edges that share their smallest 8-word hash meet in one task, which finds branches and joins the
   edges between them to pieces. A passage that stands often in one block of texts is sent once, with
   its places.
2. Joins link the pieces of different tasks and double their reach until every piece knows the first
   piece of its path.
3. The words at every place of a repeated path are read and compared by a 128-bit digest. All places
   with equal words but the smallest (document, position) are repeats, and are cut out.

Null and empty texts have no words. Documents without an id are left whole and are no one's source.
Rows with the same id and text are one document: equal words at the same position do not repeat each
other. Different texts with the same id are documents of their own, told apart by a hash of the text.
Other columns are never read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored
from iterlytics.llm.words import SpanHasher, word_blocks

EDGE, ANCHOR = 20, 8
STRETCHES = "part int, docs binary, digests binary, starts binary, counts binary, places binary, before binary, after binary, edges binary"
PIECES = "path long, tail long, n long, before long, after long, doc_id long, digest long, start long"
CHECKED = "path long, words binary, doc_id long, digest long, start long, n long"
#: Doublings after which a path would be longer than any text.
MAX_DOUBLINGS = 40


def _anchors(words: np.ndarray) -> np.ndarray:
    """For each position the smallest hash of the 8-word runs inside the 20 words from there."""
    at = np.arange(max(len(words) - ANCHOR + 1, 0))
    least, width, want = SpanHasher(words)(at, at + ANCHOR), 1, EDGE - ANCHOR + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return least


def _first_places(edges: np.ndarray) -> np.ndarray:
    """For each edge the index where it stands first."""
    order = np.argsort(edges, kind="stable")
    fresh = np.concatenate([[True], edges[order][1:] != edges[order][:-1]])[: len(order)]
    first = np.empty(len(edges), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    return first


def _run_starts(*values: np.ndarray) -> np.ndarray:
    """Where any of the arrays changes."""
    change = np.zeros(len(values[0]), bool)
    change[:1] = True
    for v in values:
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def _stretches(docs: DataFrame, parts: int) -> DataFrame:
    """The edges of all documents, a row per block of texts and part.

    A stretch is a run of neighbouring edges of one document. `places` says where its edges begin among
    the row's `edges`, which hold every edge once; `before` and `after` are the edges next to it, or 0.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in word_blocks(batch.column(2), block_bytes=3 << 19):
                bounds = block.word_bounds
                at = np.flatnonzero(np.arange(len(block.row)) + EDGE <= bounds[block.row + 1])
                if not len(at):
                    continue
                edges = SpanHasher(block.hashes)(at, at + EDGE)
                neighbours = np.diff(at) == 1
                before, after = np.zeros((2, len(at)), np.uint64)
                before[1:], after[:-1] = edges[:-1] * neighbours, edges[1:] * neighbours
                first = _first_places(edges)

                part = (_anchors(block.hashes)[at] % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                part, sent = part[order], first[order] == order
                place = np.empty(len(at), np.int64)
                place[order] = np.cumsum(sent) - 1
                place, source, at, edges = place[first[order]], at[first[order]], at[order], edges[order]
                count = np.arange(len(at))
                runs = _run_starts(part, at - count, source - count)
                ends = np.append(runs[1:], len(at)) - 1
                row = block.row[at[runs]]
                doc, digest, start = ids[block.first + row], digests[block.first + row], (at[runs] - bounds[row]).astype(np.int32)
                columns = (doc, digest, start, (ends - runs + 1).astype(np.int32))
                before, after = before[order][runs], after[order][ends]
                cuts = _run_starts(part[runs])
                rows = []
                for a, b in zip(cuts, np.append(cuts[1:], len(runs))):
                    inside = slice(runs[a], ends[b - 1] + 1)
                    own = edges[inside][sent[inside]]
                    places = (place[runs[a:b]] - place[inside][sent[inside]][0]).astype(np.int32)
                    rows.append((int(part[runs[a]]), *(c.tobytes() for c in (*(c[a:b] for c in columns), places, before[a:b], after[a:b], own))))
                names = [f.split()[0] for f in STRETCHES.split(", ")]
                types = [pa.int32(), *[pa.binary()] * 8]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(emit, STRETCHES)


def _only(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each key from 0 on the one value that it has, or 0 if it has several."""
    order = np.argsort(keys, kind="stable")
    values, runs = values[order], _run_starts(keys[order])
    least = np.minimum.reduceat(values, runs)
    return np.where(least == np.maximum.reduceat(values, runs), least, np.uint64(0))


def _pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """Joins the edges of a part to pieces of paths, and returns every place of those that repeat."""
    columns = (("docs", np.int64), ("digests", np.int64), ("starts", np.int32), ("counts", np.int32), ("places", np.int32))
    columns += (("before", np.uint64), ("after", np.uint64), ("edges", np.uint64))
    doc, digest, start, count, place, before, after, edges = (np.frombuffer(b"".join(rows[c]), t) for c, t in columns)
    sizes = rows["edges"].map(len).to_numpy() // 8
    place = place + np.repeat(np.cumsum(sizes) - sizes, rows["docs"].map(len).to_numpy() // 8)
    end = place + count

    depth = np.zeros(len(edges) + 1, np.int64)
    np.add.at(depth, place + 1, 1)
    np.add.at(depth, end, -1)
    joined = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
    _, edge = np.unique(edges, return_inverse=True)
    before = _only(np.append(edge[joined], edge[place]), np.append(edges[joined - 1], before))
    after = _only(np.append(edge[joined - 1], edge[end - 1]), np.append(edges[joined], after))

    first = np.ones(len(edges), bool)
    first[joined] = (before[edge[joined]] == 0) | (after[edge[joined - 1]] == 0)
    heads = np.flatnonzero(first)
    tails = np.append(heads[1:], len(edges)) - 1

    low, high = np.searchsorted(heads, place), np.searchsorted(heads, end)
    each = high - low
    stretch = np.repeat(np.arange(len(place)), each)
    piece = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + low[stretch]
    path = edge[heads[piece]]
    again = np.bincount(path, minlength=1)[path] > 1
    stretch, piece = stretch[again], piece[again]
    head, tail = heads[piece], tails[piece]
    hashes = (x.view(np.int64) for x in (edges[head], edges[tail], before[edge[head]], after[edge[tail]]))
    path, last, before, after = hashes
    found = (path, last, tail - head + 1, before, after, doc[stretch], digest[stretch], start[stretch] + head - place[stretch])
    return pd.DataFrame(dict(zip([f.split()[0] for f in PIECES.split(", ")], found)))


def _whole_paths(pieces: DataFrame) -> DataFrame:
    """path and n: the first edge of every whole path, and its number of edges."""
    pieces = stored(pieces.select("path", "tail", "n", "before", "after").distinct(), "path-pieces")
    a, b = pieces.where("after <> 0").alias("a"), pieces.where("before <> 0").alias("b")
    linked = a.join(b, (F.col("a.after") == F.col("b.path")) & (F.col("a.tail") == F.col("b.before")))
    reach = stored(linked.select("b.path", F.col("a.path").alias("first"), F.lit(True).alias("moved")), "path-links")
    for _ in range(MAX_DOUBLINGS):
        if reach.where("moved").isEmpty():
            break
        further = reach.select(F.col("path").alias("first"), F.col("first").alias("further"))
        step = reach.join(further, "first", "left")
        reach = stored(step.select("path", F.coalesce("further", "first").alias("first"), F.col("further").isNotNull().alias("moved")), "path-reach")
    firsts = pieces.join(reach, "path", "left").select(F.coalesce("first", "path").alias("path"), "n")
    return firsts.groupBy("path").agg(F.sum("n").alias("n"))


def _read_words(places: DataFrame, docs: DataFrame) -> DataFrame:
    """`places` (path, doc_id, digest, start, n) with a digest of the words that stand there."""
    key = ["doc_id", "digest"]
    listed = places.groupBy(*key).agg(F.collect_set(F.struct("path", "start", "n")).alias("places"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    found = texts.join(listed.hint("merge"), key).select(*key, "text", "places.path", "places.start", "places.n")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in CHECKED.split(", ")]
        types = [pa.int64(), pa.binary(), *[pa.int64()] * 4]
        for batch in batches:
            for doc, digest, text, *places in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.split()
                rows = [(p, blake2b(b" ".join(words[s : s + n + EDGE - 1]), digest_size=16).digest(), doc, digest, s, n) for p, s, n in zip(*places)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return found.mapInArrow(read, CHECKED)


def repeated_spans(docs: DataFrame, part_bytes: int = 10 << 20) -> DataFrame:
    """doc_id, digest (a hash of the text), start and n: the edges from word `start` to `start + n - 1` stand earlier too.

    Edges are dealt to parts of about `part_bytes` of text, each of which one task holds in memory.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = stored(_stretches(docs, 1 + total // part_bytes).groupBy("part").applyInPandas(_pieces, PIECES), "repeated-edges")
    paths = stored(_whole_paths(pieces), "whole-paths")
    places = stored(pieces.select("path", "doc_id", "digest", "start").join(paths, "path"), "path-places")
    checked = stored(_read_words(places, docs), "checked-places")
    place = F.struct("doc_id", "digest", "start")
    sources = stored(checked.groupBy("path", "words").agg(F.min(place).alias("source")), "path-sources")
    return checked.join(sources, ["path", "words"]).where(place != F.col("source")).select("doc_id", "digest", "start", "n")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, and text: the words that are left, joined by single spaces."""
    key = ["doc_id", "digest"]
    spans = repeated_spans(docs).groupBy(*key).agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    spans = spans.select(*key, F.col("spans.start").alias("starts"), F.col("spans.n").alias("counts"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    marked = texts.join(stored(spans, "repeated-spans").hint("merge"), key, "left").drop("digest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, starts, counts in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").split()
                total = len(words)
                if starts:
                    edge = np.zeros(total + EDGE + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, np.minimum(np.add(starts, counts) + EDGE - 1, total), -1)
                    words = [w for w, inside in zip(words, np.cumsum(edge).tolist()) if not inside]
                rows.append((doc, total, total - len(words), b" ".join(words).decode()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])], ["doc_id", "n_words", "n_removed", "text"]
                )

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
