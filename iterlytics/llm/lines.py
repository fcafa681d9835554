"""Removes lines that many documents repeat, from an index that documents can join and leave.

The index keeps references (which document holds which line), exact reference counts, and sharded
cuckoo filters of the lines that repeat. Cleaning documents looks up exact counts only for lines that
pass the filters. Loading a batch updates only the lines that it touches, and taking documents out
again undoes their effect on all others.

A line's key is the line without white space at its ends and with A-Z lower-cased. Null and empty
texts are one empty line. Documents without an id keep all lines and aren't counted; repeated rows
count as one document. Other columns stay as they are. An empty batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored
from iterlytics.llm.words import FOLDED_KEYS, Block, SpanHasher, by_row, mix, word_blocks
from iterlytics.plans.storage import child_names, committed

KEY = ["key", "check"]
REFERENCES = "key long, check long, doc_id long"
COUNTS = "key long, check long, n long, last long, batch int"
FILTERS = "shard int, parts array<binary>, shards int"
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit keys, as 16-bit fingerprints in buckets of four, from which keys can be deleted."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = len(table) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of the distinct `keys`, at most 80 % full."""
        size = 1 << max(4, int(np.ceil(np.log2(max(len(keys), 1) / SLOTS / 0.8))))
        while not (made := cls(np.zeros((size, SLOTS), np.uint16))).insert(keys):
            size *= 2
        return made

    @classmethod
    def read(cls, table: bytes) -> CuckooFilter:
        return cls(np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy())

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = mix(keys.astype(np.uint64))
        return (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1), (keys & np.uint64(self.mask)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(keys)
        near, far = self.table[bucket], self.table[self._other(prints, bucket)]
        return (near == prints[:, None]).any(axis=1) | (far == prints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Adds distinct keys. False when they don't fit."""
        prints, bucket = self._places(keys)
        for turn in range(500):
            if not len(prints):
                return True
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            fresh = np.concatenate([[True], bucket[1:] != bucket[:-1]])
            now, at = prints[fresh], bucket[fresh]
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            pushed = self.table[at, slot].copy()
            self.table[at, slot] = now
            moved = pushed != 0
            prints = np.concatenate([prints[~fresh], pushed[moved]])
            bucket = np.concatenate([self._other(prints[: (~fresh).sum()], bucket[~fresh]), self._other(pushed[moved], at[moved])])
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Removes one fingerprint for each of the keys, which must have been inserted."""
        prints, bucket = self._places(keys)
        for print_, near, far in zip(prints, bucket, self._other(prints, bucket)):
            at = near if (self.table[near] == print_).any() else far
            self.table[at, int((self.table[at] == print_).argmax())] = 0


def _line_keys(block: Block, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of lines with at least `least_chars`: row, line number in the row, and a 128-bit key in two halves."""
    breaks = np.flatnonzero(block.data == 10)
    number = np.searchsorted(breaks, block.starts) - np.searchsorted(breaks, block.bounds[:-1])[block.row]
    first = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (block.row[1:] != block.row[:-1])])[: len(number)])
    starts, ends = block.starts[first], block.ends[np.append(first[1:], len(number))[: len(first)] - 1]
    chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    long = chars[ends] - chars[starts] >= least_chars
    starts, ends, first = starts[long], ends[long], first[long]
    check = SpanHasher(mix(FOLDED_KEYS)[block.data])
    return block.row[first], number[first], block.spans(starts, ends).view(np.int64), check(starts, ends).view(np.int64)


def line_references(docs: DataFrame, least_chars: int = 40) -> DataFrame:
    """key, check and doc_id: the long lines of each document, once each."""

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1), FOLDED_KEYS):
                row, _, key, check = _line_keys(block, least_chars)
                _, once = np.unique(by_row(key.view(np.uint64), row), return_index=True)
                columns = [pa.array(key[once]), pa.array(check[once]), pa.array(ids[block.first + row[once]])]
                yield pa.RecordBatch.from_arrays(columns, [*KEY, "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(references, REFERENCES)


def _fresh(columns: list[str], name: str) -> str:
    """`name`, with underscores added until no column has it."""
    while name.lower() in map(str.lower, columns):
        name += "_"
    return name


def _shard(shards: int) -> Column:
    return F.pmod("check", F.lit(shards)).cast("int").alias("shard")


class LineIndex:
    """The index under `path`, for lines of at least `least_chars` in at least `least_docs` documents.

    Each load adds a numbered batch of three tables: references, counts (the totals of every line that
    the batch touched) and filters. The filters are written last and make the batch valid, so a load
    that broke off is simply repeated. One writer at a time.

    There are at least `shards` filters. Their number doubles, and they are built anew from the counts,
    whenever the index holds more than `shard_lines` lines for each of them.
    """

    def __init__(self, spark: SparkSession, path: str, least_docs: int = 5, least_chars: int = 40, shards: int = 64, shard_lines: int = 1 << 20):
        self.spark, self.path, self.shards, self.shard_lines = spark, path.rstrip("/"), shards, shard_lines
        self.least_docs, self.least_chars = least_docs, least_chars

    def _batches(self) -> list[int]:
        numbers = sorted(int(n.removeprefix("filters-")) for n in child_names(self.spark, self.path) if n.startswith("filters-"))
        return [n for n in numbers if committed(self.spark, f"{self.path}/filters-{n}")]

    def _table(self, name: str, schema: str, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{name}-{b}" for b in batches))

    def insert(self, docs: DataFrame) -> None:
        """Adds documents that are not in the index."""
        self._load(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Takes out documents, given with the texts that they were inserted with."""
        self._load(docs, -1)

    def _load(self, docs: DataFrame, change: int) -> None:
        before = self._batches()
        batch = max(before, default=0) + 1
        log = line_references(docs, self.least_chars).distinct().withColumn("change", F.lit(change))
        log.write.mode("overwrite").parquet(f"{self.path}/references-{batch}")
        log = self._table("references", f"{REFERENCES}, change int", [batch])
        if before:
            earlier = self._table("references", f"{REFERENCES}, change int", before)
            log = earlier.join(log.select(*KEY).distinct(), KEY, "left_semi").union(log)
            log = log.groupBy(*KEY, "doc_id").agg(F.sum("change").alias("change"))
        present = F.col("change") > 0
        totals = log.groupBy(*KEY).agg(F.count_if(present).alias("n"), F.max(F.when(present, F.col("doc_id"))).alias("last"))
        totals.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{self.path}/counts-{batch}")

        shards = held = self._n_shards(before)
        while self._table("counts", COUNTS, [*before, batch]).count() > shards * self.shard_lines:
            shards *= 2
        if shards > held:
            before, now = [], self._counts([*before, batch])
        else:
            now = self._table("counts", COUNTS, [batch])
        was = self._counts(before).where(F.col("n") >= self.least_docs).select(*KEY, F.lit(True).alias("was"))
        now = now.select(*KEY, (F.col("n") >= self.least_docs).alias("now"))
        moved = now.join(was, KEY, "left").where(F.col("now") != F.coalesce("was", F.lit(False))).select("key", _shard(shards), "now")

        def update(key: tuple, moved: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            parts = [CuckooFilter.read(x) for x in (old["parts"][0] if len(old) else [])]
            keys = moved["key"].to_numpy().astype(np.int64)
            come, left = keys[moved["now"].astype(bool)], keys[~moved["now"].astype(bool)]
            holders = np.array([part.contains(left) for part in parts]).reshape(len(parts), len(left))
            for part, inside in zip(parts, holders):
                # Where two parts seem to hold a key it stays in both; exact counts then reject it.
                part.delete(left[inside & (holders.sum(axis=0) == 1)])
            if len(come):
                parts.append(CuckooFilter.of(come))
            return pd.DataFrame({"shard": [key[0]], "parts": [[part.table.tobytes() for part in parts]], "shards": [shards]})

        grouped = moved.groupBy("shard").cogroup(self._table("filters", FILTERS, before[-1:]).groupBy("shard"))
        grouped.applyInPandas(update, FILTERS).write.mode("overwrite").parquet(f"{self.path}/filters-{batch}")

    def _n_shards(self, batches: list[int]) -> int:
        """The number of filters that the last of the batches deals lines to."""
        return (self._table("filters", FILTERS, batches[-1:]).agg(F.max("shards")).first()[0] if batches else None) or self.shards

    def _counts(self, batches: list[int]) -> DataFrame:
        """key, check, n (documents holding the line) and last (the largest of them)."""
        counts = self._table("counts", COUNTS, batches)
        if len(batches) < 2:
            return counts.drop("batch")
        newest = F.max_by(F.struct("n", "last"), "batch").alias("newest")
        return counts.groupBy(*KEY).agg(newest).select(*KEY, "newest.*")

    def repeated(self, keys: DataFrame, at_most: int) -> DataFrame:
        """Those of the distinct `keys` that repeat, with `last`: the filters choose, exact counts confirm.

        There are no more than `at_most` keys. Where that is many for each filter, several tasks share one.
        """

        def screen(key: tuple, keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            known = np.zeros(len(keys), bool)
            for part in filters["parts"][0] if len(filters) else []:
                known |= CuckooFilter.read(part).contains(keys["key"].to_numpy().astype(np.int64))
            return keys.loc[known, KEY]

        batches = self._batches()
        shards = self._n_shards(batches)
        slices = 1 + at_most // (shards * self.shard_lines)
        filters = self._table("filters", FILTERS, batches[-1:]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        sliced = keys.select(*KEY, _shard(shards), F.pmod("key", F.lit(slices)).cast("int").alias("slice"))
        likely = sliced.groupBy("shard", "slice").cogroup(filters.groupBy("shard", "slice")).applyInPandas(screen, "key long, check long")
        return self._counts(batches).where(F.col("n") >= self.least_docs).join(likely, KEY).select(*KEY, "last")

    def mark(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """`docs` with one more column, whose name is returned: keys of the lines to drop, null for none."""
        references = stored(line_references(docs, self.least_chars), "line-references")
        repeated = stored(self.repeated(references.select(*KEY).distinct(), references.count()), "repeated-lines")
        name = _fresh(docs.columns, "dropped_lines")
        dropped = references.join(repeated, KEY).where(F.col("doc_id") < F.col("last")).groupBy("doc_id")
        dropped = stored(dropped.agg(F.collect_set("key").alias(name)), "dropped-lines")
        return docs.join(dropped.hint("merge"), "doc_id", "left").select(*docs.columns, name), name

    def drop_repeated(self, docs: DataFrame) -> DataFrame:
        """`docs` without the repeated lines, which stay only in the largest doc_id that holds them."""
        marked, name = self.mark(docs)
        return rewrite(marked, name, self.least_chars).select(*docs.columns)


def rewrite(marked: DataFrame, name: str, least_chars: int = 40) -> DataFrame:
    """Drops the lines whose keys column `name` lists from `text`; the column then holds their number."""
    text, keys = marked.columns.index("text"), marked.columns.index(name)
    schema = marked.drop(name).withColumn(name, F.lit(0).cast("long")).schema
    schema[name].nullable = True

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int64)
            listed = batch.column(keys)
            at = np.flatnonzero(listed.is_valid().to_numpy(zero_copy_only=False))
            for block in word_blocks(batch.column(text).take(pa.array(at)), FOLDED_KEYS):
                row, number, key, _ = _line_keys(block, least_chars)
                ours = at[block.first : block.last]
                gone = [set(x) for x in listed.take(pa.array(ours)).to_pylist()]
                lines: dict[int, set[int]] = {}
                for r, n, k in zip(row.tolist(), number.tolist(), key.tolist()):
                    if k in gone[r]:
                        lines.setdefault(ours[r], set()).add(n)
                for i, numbers in lines.items():
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in numbers)
                    counts[i] = len(numbers)
            columns = [pa.array(texts, f.type) if i == text else c for i, (c, f) in enumerate(zip(batch.columns, batch.schema)) if i != keys]
            names = [n for i, n in enumerate(batch.schema.names) if i != keys]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*names, name])

    return marked.mapInArrow(drop, schema)
