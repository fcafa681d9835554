"""Finds benchmark passages in documents by winnowing, with built-in Spark functions only.

Texts are hashed in runs of five words, and of every six neighbouring hashes the smallest is kept as a
fingerprint. Ten shared words have the same six hashes on both sides and so the same fingerprint: no
shared passage of ten words is missed. Documents and items are joined on fingerprints, and each hit is
extended to the ten-word windows around it, which must match word for word.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. An item of fewer than ten
words is one window of its own length. Null and empty texts have no words and match nothing. Rows with
the same id are told apart by their text, and repeated rows get equal results. Other columns are never
read, whatever their names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored

WINDOW, GRAM = 10, 5
#: Tables with at most this many narrow rows are sent to all executors; larger ones are exchanged.
BROADCAST_ROWS = 200_000


def words(text: str = "text") -> Column:
    """The column's words. Only texts with non-ASCII characters need the slower letter-by-letter mapping."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(array: str, length: int, of) -> Column:
    """`of` each run of `length` neighbours in the array column, in order."""
    count = F.size(array) - length + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: of(F.slice(array, i, length)))).otherwise(F.array())


def _with_prints(split: DataFrame, lengths: list[int]) -> DataFrame:
    """Adds a column print_N for each window length N: the fingerprints of all windows, in order."""
    split = split.withColumn("grams", _runs("words", GRAM, F.xxhash64).cast("array<long>"))
    shorter = {f"print_{n}": _runs("words", n, F.xxhash64).cast("array<long>") for n in lengths if n < WINDOW}
    return split.withColumns({f"print_{WINDOW}": _runs("grams", WINDOW - GRAM + 1, F.array_min).cast("array<long>")} | shorter)


def _small(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if its counted rows allow."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(items: DataFrame) -> DataFrame:
    """window (array of words), print, and items (the sorted ids of the items that hold it)."""
    split = items.select("item_id", words().alias("words")).where(F.size("words") > 0)
    size = F.size("words")
    length = F.least(size, F.lit(WINDOW))
    windows = F.transform(F.sequence(F.lit(1), size - length + 1), lambda i: F.slice("words", i, length))
    each = split.select("item_id", F.explode(windows).alias("window"))
    each = each.groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    grams = _runs("window", GRAM, F.xxhash64)
    return each.withColumn("print", F.when(F.size("window") == WINDOW, F.array_min(grams)).otherwise(F.xxhash64("window")))


def _hit_windows(length: int) -> Column:
    """start and length of the windows whose fingerprint is among the row's hits."""
    found = F.transform(f"print_{length}", lambda p, i: F.struct((i + 1).alias("start"), F.lit(length).alias("length"), p.alias("print")))
    return F.filter(found, lambda w: F.array_contains("hits", w["print"]))


def _covered(spans: Column) -> Column:
    """Number of positions in any of the (start, length) spans."""
    ends = F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), (s["start"] + s["length"]).alias("end")))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        ends,
        zero,
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, digest (a hash of the text), n_hit and items of the documents that hold item windows."""
    windows = stored(item_windows(items), "item-windows")
    lengths = [WINDOW, *sorted(r[0] for r in windows.select(F.size("window")).distinct().collect() if r[0] < WINDOW)]
    docs, key = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text"), ["doc_id", "digest"]

    prints = _with_prints(docs.select(*key, words().alias("words")), lengths)
    prints = prints.select(*key, F.explode(F.array_distinct(F.concat(*(f"print_{n}" for n in lengths)))).alias("print"))
    known = _small(stored(windows.select("print").distinct(), "item-prints"))
    hits = stored(prints.join(known, "print").groupBy(*key).agg(F.collect_set("print").alias("hits")), "fingerprint-hits")

    same = docs["doc_id"].eqNullSafe(hits["doc_id"]) & (docs["digest"] == hits["digest"])
    texts = docs.join(hits, same).select(docs["doc_id"], docs["digest"], "hits", words().alias("words"))
    spans = _with_prints(texts, lengths).select(*key, "words", F.explode(F.concat(*map(_hit_windows, lengths))).alias("span"))
    spans = spans.select(*key, "span.start", "span.length", F.slice("words", F.col("span.start"), F.col("span.length")).alias("window"))
    matched = spans.join(_small(windows.select("window", "items")), "window")
    found = matched.groupBy(*key).agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return found.select(*key, _covered(F.col("spans")).alias("n_hit"), "items")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words in benchmark passages) and items (their ids)."""
    found = stored(find_passages(docs, items), "passages")
    counted = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.size(words()).cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["digest"] == found["digest"])
    none = F.array().cast(found.schema["items"].dataType)
    return counted.join(found, same, "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = stored(find_passages(docs, items).select("doc_id", "digest"), "passages")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["digest"]), "left_anti")
