"""Groups near-duplicate documents with an LSH forest over MinHash signatures.

A document is its set of word shingles. Documents with equal sets form one class, and one of them
stands for all. Each tree of the forest sorts the classes by its own part of their signatures, so that
neighbours share the longest prefixes: crowded regions are told apart by deeper prefixes, sparse ones
by short ones. Neighbours whose signatures look alike are candidates, and their full shingle sets
decide. A first round confirms each class's best candidate, which joins large groups of near copies
with one link per member; the second confirms all candidates that still lie in different groups.

Documents made from one template can share all prefixes with thousands of others, and a partner is then
too far away to be a neighbour. Regions that hold more classes than a neighbourhood and more than one
group are therefore searched exactly, by rare shingles: two sets that are similar enough must share one
of their rarest shingles, which a template's own shingles are not.

Null and empty texts have no shingles and link with nothing, not even each other. Documents without an
id are left out of the groups. Rows with the same id are one document, with the text that sorts first.
Other columns are never read by the search, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored
from iterlytics.llm.words import FOLDED_KEYS, Block, SpanHasher, by_row, word_blocks


@dataclass(frozen=True)
class Forest:
    """Shape of the forest and the links it looks for.

    Two sets that share 0.8 of their shingles have `least_prefix` equal minima in at least one of the
    trees with a probability over 0.9999. `likeness` is the part of equal minima that candidates need;
    it lies so far under `similarity` that chance hides about one link in 50,000, and those only among
    links at exactly 0.8.
    """

    shingle: int = 2
    similarity: int = 80
    trees: int = 14
    depth: int = 6
    least_prefix: int = 3
    neighbours: int = 8
    likeness: float = 0.6


NEAR = "a long, b long, likeness double, doc_id long, sketch binary, tree int, prefix binary"
SIGNATURES = "doc_id long, n_shingles long, set_key long, set_check long, minima binary, sketch binary"


def _shingles(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted by row, and their rows. Shorter texts are one shingle."""
    bounds = block.word_bounds
    at = np.arange(len(block.row))
    first = at == bounds[block.row]
    at = at[(at + length <= bounds[block.row + 1]) | (first & (bounds[block.row + 1] - at < length))]
    row = block.row[at]
    hashes = SpanHasher(block.hashes)(at, np.minimum(at + length, bounds[row + 1]))
    order = np.argsort(by_row(hashes, row), kind="stable")
    hashes, row = hashes[order], row[order]
    once = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])[: len(row)]
    hashes, row = hashes[once], row[once]
    order = np.argsort(row, kind="stable")
    return hashes[order], row[order]


def signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """Set size, a 128-bit key of the set, the minima of `trees * depth` hashes
    and their low bytes, for texts with words."""
    rng = np.random.default_rng(3)
    size = forest.trees * forest.depth
    factors, shifts = rng.integers(0, 2**31, size).astype(np.uint32) * 2 + 1, rng.integers(0, 2**32, size).astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1), FOLDED_KEYS):
                hashes, row = _shingles(block, forest.shingle)
                if not len(row):
                    continue
                starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                minima = np.stack([np.minimum.reduceat((short ^ s) * f, starts) for f, s in zip(factors, shifts)], axis=1)
                keys = [np.add.reduceat(x, starts).view(np.int64) for x in (hashes, hashes * (hashes >> np.uint64(7)))]
                counts = np.diff(np.append(starts, len(row)))
                columns = [ids[block.first + row[starts]], counts, *keys, [m.tobytes() for m in minima.astype(">u4")], [m.tobytes() for m in minima.astype(np.uint8)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in SIGNATURES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


def candidates(classes: DataFrame, forest: Forest) -> DataFrame:
    """a < b and likeness: classes that stand near each other in a tree and whose minima look alike.

    Tasks compare the rows of their own range. They also hand on their first and last rows, which one task
    then compares in the same order, so that neighbours meet however the ranges are cut.
    """
    width = 4 * forest.depth
    trees = F.posexplode(F.array(*(F.substring("minima", 1 + t * width, width) for t in range(forest.trees)))).alias("tree", "prefix")
    planted = classes.select("doc_id", "sketch", trees)
    count = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = planted.repartitionByRange(count, "tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([tail, batch]) if tail else batch
            ids, tree = rows.column(0).to_numpy(), rows.column(2).to_numpy()
            looks = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8).reshape(len(ids), -1)
            prefix = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint32).reshape(len(ids), -1)[:, : forest.least_prefix]
            fresh = len(ids) - batch.num_rows
            for step in range(1, forest.neighbours + 1):
                b = np.arange(max(fresh, step), len(ids))
                b = b[(tree[b] == tree[b - step]) & (prefix[b] == prefix[b - step]).all(axis=1)]
                alike = (looks[b] == looks[b - step]).mean(axis=1)
                b, alike = b[alike >= forest.likeness], alike[alike >= forest.likeness]
                x, y = ids[b], ids[b - step]
                yield output([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(alike)], [pa.nulls(len(b), t) for t in rows.schema.types])
            yield edge(batch.slice(0, max(forest.neighbours - seen, 0)))
            seen += batch.num_rows
            tail = rows.slice(max(len(ids) - forest.neighbours, 0))
        if seen > forest.neighbours:
            yield edge(tail.slice(max(2 * forest.neighbours - seen, 0)))

    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        return output([pa.nulls(len(rows), t) for t in (pa.int64(), pa.int64(), pa.float64())], rows.columns)

    def output(pair: list[pa.Array], row: list[pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*pair, *row], [f.split()[0] for f in NEAR.split(", ")])

    inside = stored(ordered.mapInArrow(near, NEAR), "neighbours")
    edges = inside.where("a is null").select(*ordered.columns).repartition(1).sortWithinPartitions("tree", "prefix", "doc_id")
    pairs = inside.union(edges.mapInArrow(near, NEAR)).where("a is not null")
    return pairs.groupBy("a", "b").agg(F.first("likeness").alias("likeness"))


def confirm(pairs: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                keys, sizes = [], np.zeros(len(part), np.int64)
                for side in (2, 3):
                    for block in word_blocks(part.column(side), FOLDED_KEYS):
                        hashes, row = _shingles(block, forest.shingle)
                        keys.append(by_row(hashes, row + block.first))
                        sizes += np.bincount(row + block.first, minlength=len(part))
                        keys.append(row + block.first)
                hashes, rows = np.concatenate(keys[::2]), np.concatenate(keys[1::2])
                order = np.argsort(hashes)
                both = rows[order][1:][hashes[order][1:] == hashes[order][:-1]]
                shared = np.bincount(both, minlength=len(part))
                linked = 100 * shared >= forest.similarity * (sizes - shared)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    with_a = pairs.select("a", "b").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has another."""
    twice = links.groupBy("node").count().where("count > 1").select("node")
    return links.select("node").join(links.select(F.col("root").alias("node")), "node", "left_semi").union(twice).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest id reachable) of all ends of the links (a < b) that are no root.

    Alternates two steps that keep reachability: each node hands its larger neighbours, then its
    smaller ones, to the smallest id it knows. The number of rounds grows with the logarithm of the nodes.
    """
    links = stored(links.select(F.col("b").alias("node"), F.col("a").alias("root")), "links")
    while not _is_settled(links):
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(small.union(least).distinct(), "links")
    return links


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, root) after further links (a, b). Only the linked groups' own ids take part in the search."""
    joined = _with_groups(links, groups, "a", "b").where("group_a <> group_b")
    joined = stored(joined.select(F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b")).distinct(), "group-links")
    if joined.isEmpty():
        return groups
    roots = components(joined)
    above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
    moved = groups.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
    return stored(moved.union(roots), "groups")


def _with_groups(rows: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """Adds group_<column> for each of the columns that hold ids; an id without links is its own group."""
    for name in columns:
        group = groups.select(F.col("node").alias(name), F.col("root").alias(f"group_{name}"))
        rows = rows.join(group, name, "left").withColumn(f"group_{name}", F.coalesce(f"group_{name}", name))
    return rows


def crowded_places(classes: DataFrame, forest: Forest) -> DataFrame:
    """(region, doc_id): classes whose shortest prefix in a tree is shared by more classes than a neighbourhood holds."""
    width = 4 * forest.depth
    regions = [F.xxhash64(F.lit(t), F.substring("minima", 1 + t * width, 4 * forest.least_prefix)) for t in range(forest.trees)]
    places = classes.select("doc_id", F.explode(F.array(*regions)).alias("region"))
    crowded = places.groupBy("region").count().where(F.col("count") > forest.neighbours + 1).select("region")
    return places.join(crowded, "region", "left_semi")


def _shingle_rows(texts: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, size, shingle): one row per distinct shingle of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), FOLDED_KEYS):
                hashes, row = _shingles(block, forest.shingle)
                ids = batch.column(0).to_numpy()[block.first + row]
                size = np.bincount(row, minlength=block.n_rows)[row]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, size, hashes.view(np.int64))], ["doc_id", "size", "shingle"])

    return texts.select("doc_id", "text").mapInArrow(cut, "doc_id long, size long, shingle long")


def rare_shingle_pairs(texts: DataFrame, groups: DataFrame, forest: Forest) -> DataFrame:
    """(a, b): all pairs of texts in different groups that can be similar enough.

    Shingles are ordered from rare to frequent. Sets of sizes m and n need s * (m + n) / (100 + s) common
    shingles, so the first common one must have that many places from it on in both sets. A shingle that
    only one text or only one group holds makes no pair, however many texts the group has.
    """
    rows = _with_groups(_shingle_rows(texts, forest), groups, "doc_id")
    held = F.count(F.lit(1)).alias("held"), (F.min("group_doc_id") < F.max("group_doc_id")).alias("between")
    shared = rows.join(rows.groupBy("shingle").agg(*held).where("held > 1"), "shingle")
    in_order = F.sort_array(F.collect_list(F.struct("held", "shingle", "between")))
    ordered = shared.groupBy("doc_id", "size", "group_doc_id").agg(in_order.alias("found"))
    alone = F.col("size") - F.size("found")
    reach = F.floor(F.col("size") * (100 - forest.similarity) / 100) + 1 - alone
    first = ordered.withColumn("alone", alone).select(
        "doc_id", "size", "group_doc_id", "alone", F.posexplode(F.slice("found", 1, F.greatest(reach, F.lit(0)).cast("int"))).alias("place", "s")
    )
    left = F.col("size") - F.col("alone") - F.col("place")
    places = stored(first.where("s.between").select("doc_id", "size", F.col("group_doc_id").alias("group"), left.alias("left"), "s.shingle"), "rare-shingles")
    a, b = places.alias("a"), places.alias("b")
    needed = forest.similarity * (F.col("a.size") + F.col("b.size"))
    fits = [(100 + forest.similarity) * F.col(f"{side}.left") >= needed for side in "ab"]
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.group") != F.col("b.group")) & fits[0] & fits[1])
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def look_alike(pairs: DataFrame, classes: DataFrame, forest: Forest) -> DataFrame:
    """Those of the pairs (a, b) whose minima agree often enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for i in (2, 3))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= forest.likeness))

    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long")


def _one_text_each(docs: DataFrame) -> DataFrame:
    """(doc_id, text) once per id; of several texts the one that sorts first."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    firsts = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").union(firsts)


def near_duplicate_groups(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: the smallest id that links lead to."""
    unique = _one_text_each(docs)
    signed = stored(signatures(unique, forest), "signatures")
    same_set = ["n_shingles", "set_key", "set_check"]
    firsts = stored(signed.groupBy(*same_set).agg(F.min("doc_id").alias("class")), "classes")
    classes = stored(signed.join(firsts.select(F.col("class").alias("doc_id")), "doc_id", "left_semi"), "class-signatures")
    pairs = stored(candidates(classes, forest), "candidates")
    crowded = stored(crowded_places(classes, forest), "crowded-places")

    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(crowded.select("doc_id")).distinct()
    texts = stored(unique.join(ends.hint("merge"), "doc_id", "left_semi"), "candidate-texts")

    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("likeness", -F.col("a"))).alias("a"))
    groups = components(stored(confirm(best, texts, forest), "first-links"))
    apart = _with_groups(pairs, groups, "a", "b").where("group_a <> group_b")
    groups = join_groups(groups, confirm(apart, texts, forest))

    mixed = _with_groups(crowded, groups, "doc_id").groupBy("region").agg((F.min("group_doc_id") < F.max("group_doc_id")).alias("mixed")).where("mixed")
    searched = stored(crowded.join(mixed, "region", "left_semi").select("doc_id").distinct(), "searched")
    if not searched.isEmpty():
        rare = rare_shingle_pairs(texts.join(searched, "doc_id", "left_semi"), groups, forest)
        groups = join_groups(groups, confirm(look_alike(rare, classes, forest), texts, forest))

    groups = groups.withColumnRenamed("node", "class")
    firsts = stored(firsts.join(groups, "class", "left").select(*same_set, F.coalesce("root", "class").alias("component_id")), "class-groups")
    linked = signed.join(firsts, same_set).select("doc_id", "n_shingles", "component_id")
    none = docs.select("doc_id").join(linked.hint("merge"), "doc_id", "left")
    return none.select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """`docs` without the documents that a smaller id stands for; all columns stay."""
    extra = near_duplicate_groups(docs, forest).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(extra, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
