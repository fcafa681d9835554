"""Compresses vectors to short codes: one codebook for each part of the vector, fitted by Lloyd rounds.

Components become integers, so that every distance is exact and results don't depend on how rows are
dealt. Each vector keeps its parts' entries and distances from round to round. Where the entry of a
part did not move, only moved entries can come nearer, so the part is compared with those alone; other
parts are compared with all entries. Most entries rest after a few rounds, and so does most of the work.

Vectors that are null or hold null or non-finite components are left out, and so are vectors whose
length is not the most frequent one. Repeated rows count once each; a vec_id with several vectors starts
the codebooks with the smallest of them, and rows without an id start none. With fewer ids than entries,
the codebooks are shorter. An empty table gives no codes. Components must lie within +-32768 for the
default scale; larger ones fail the job. Columns other than vec_id, embedding and label are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored

CODED = "vec_id long, label int, vector binary, codes binary, distances binary, error long"
SUMS = "part int, entry int, place int, total long, members long"
MOST = 1 << 27


@dataclass(frozen=True)
class Coding:
    """Shape of the codebooks and how they are fitted. An entry's index fills one byte."""

    parts: int = 8
    entries: int = 16
    passes: int = 6
    scale: int = 4096


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of integers to all entries."""
    top = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.float64 if 4 * x.shape[1] * int(top) ** 2 < 2**53 else np.int64
    x, entries = x.astype(exact), entries.astype(exact)
    return ((x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)).astype(np.int64)


def nearest(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row and its distance, the lower index among equals.

    `code` and `distance` are those from before the entries marked in `moved` changed.
    """
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    if lost.any():
        found = distances(x[lost], entries)
        code[lost], distance[lost] = found.argmin(1), found.min(1)
    rest, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(rest) and len(active):
        found = distances(x[rest], entries[active])
        best, least = active[found.argmin(1)], found.min(1)
        nearer = (least < distance[rest]) | ((least == distance[rest]) & (best < code[rest]))
        code[rest[nearer]], distance[rest[nearer]] = best[nearer], least[nearer]
    return code, distance


def _rows(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    """The fixed-width binary values of a column as (row, part, ...) numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), parts, -1)


def _integers(vectors: DataFrame, coding: Coding) -> DataFrame:
    """Usable vectors as integers, not yet assigned to any entry."""
    usable = vectors.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else coding.parts
    if length % coding.parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {coding.parts} equal parts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.floor(batch.column(2).flatten().to_numpy() * coding.scale).reshape(batch.num_rows, length)
            if np.abs(found).max(initial=0) > MOST:
                raise ValueError(f"components beyond {MOST // coding.scale} cannot be coded")
            none = pa.array([bytes(coding.parts)] * batch.num_rows), pa.array([bytes(8 * coding.parts)] * batch.num_rows)
            ints = pa.array([row.tobytes() for row in found.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], ints, *none, pa.array(np.zeros(batch.num_rows, np.int64))], _names(CODED))

    fitting = usable.where(F.size("embedding") == length)
    return fitting.select("vec_id", F.col("label").cast("int"), F.col("embedding").cast("array<double>")).mapInArrow(cut, CODED)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _first_entries(ints: DataFrame, coding: Coding) -> np.ndarray:
    """(part, entry, place): the parts of the vectors with the smallest ids."""
    ids = [r[0] for r in ints.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(coding.entries).collect()]
    first = ints.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    if not first:
        return np.zeros((coding.parts, 0, 0), np.int64)
    return _rows(pa.array([r["vector"] for r in first], pa.binary()), np.int32, coding.parts).astype(np.int64).transpose(1, 0, 2)


def _assign(coded: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Each part's nearest entry, after the entries marked in `moved` changed."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, codes, far = (_rows(batch.column(i), t, parts) for i, t in ((2, np.int32), (3, np.uint8), (4, np.int64)))
            found = [nearest(x[:, p].astype(np.int64), books[p], moved[p], codes[:, p, 0], far[:, p, 0]) for p in range(parts)]
            codes, far = (np.stack(side, axis=1) for side in zip(*found))
            new = [pa.array([row.tobytes() for row in side], pa.binary()) for side in (codes.astype(np.uint8), far)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *new, pa.array(far.sum(1))], _names(CODED))

    return coded.mapInArrow(assign, CODED)


def _centres(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The floored mean of each entry's parts; entries without parts stay.

    Tasks send one sum per entry and place, so what reaches the driver has the size of the codebooks.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, codes = _rows(batch.column(0), np.int32, parts), _rows(batch.column(1), np.uint8, parts)
                inside = (codes == np.arange(entries)).astype(np.float64)
                for p in range(parts):
                    total[p] += (inside[:, p].T @ x[:, p]).astype(np.int64)
                members += inside.sum(0).astype(np.int64)
        at = np.indices(books.shape, np.int32).reshape(3, -1)
        columns = [*at, total.ravel(), np.repeat(members.ravel(), width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _names(SUMS))

    sums = coded.select("vector", "codes").mapInArrow(add, SUMS).groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("members"))
    books = books.copy()
    for part, entry, place, total, members in sums.collect():
        if members:
            books[part, entry, place] = total // members
    return books


def code_vectors(vectors: DataFrame, coding: Coding = Coding()) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks as (part, entry, place).

    The codes have vec_id, label, codes (one byte for each part) and error, the squared distance between
    the vector and its entries. Only the last round's vectors are kept in the cache, and none at the end.
    """
    coded = _integers(vectors, coding).persist()
    books = _first_entries(coded, coding)
    moved = np.ones(books.shape[:2], bool)
    for _ in range(coding.passes if books.size else 0):
        before, coded = coded, _assign(coded, books, moved).persist()
        new = _centres(coded, books)
        before.unpersist()
        moved, books = (new != books).any(axis=2), new
    last = _assign(coded, books, moved) if books.size else coded
    codes = stored(last.select("vec_id", "label", "codes", "error"), "vector-codes")
    coded.unpersist()
    return codes, books


def with_label_error(codes: DataFrame, most_labels: int = 100_000) -> DataFrame:
    """Adds label_error, the errors summed over the rows with the same label; null is a label of its own.

    The sums are broadcast up to `most_labels` rows. Beyond, they are joined by exchange.
    """
    sums = stored(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    if sums.count() <= most_labels:
        sums = F.broadcast(sums)
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")
