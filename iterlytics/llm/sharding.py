"""Shuffles records into training shards with a two-pass external shuffle.

The first pass scatters records uniformly into buckets that fit in memory, by a seeded hash of their
id. The second shuffles each bucket (Fisher-Yates) and deals its records to the shards in turn, so
that shard sizes differ by one record at most. The order depends only on the seed and the records,
so a lost task is repeated alike.

Null ids and null texts are records like any other. Repeated rows are kept. Other columns travel
along; a column named shard or slot is replaced. An empty table gives empty shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.plans.tables import job_folder


def record_size():
    """Column: UTF-8 bytes of the text, plus one."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _shuffler(offsets: np.ndarray, shards: int, seed: int, run_bytes: int):
    """Deals sorted (bucket, ...) batches out. Buckets are shuffled in runs of at most `run_bytes`.

    Records arrive in the order of a seeded hash, so runs are random parts of their bucket, and one id
    repeated many times cannot outgrow memory.
    """

    def deal(run: list[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(run)
        bucket = table.column(0)[0].as_py()
        order = np.random.default_rng([seed, bucket, place]).permutation(len(table))
        rank = offsets[bucket] + place + np.arange(len(table))
        dealt = table.drop_columns([table.column_names[0]]).take(pa.array(order))
        dealt = dealt.append_column("shard", pa.array((rank % shards).astype(np.int32)))
        yield from dealt.append_column("slot", pa.array(rank // shards)).to_batches(max_chunksize=2000)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[pa.RecordBatch] = []
        bucket, place, held = None, 0, 0
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(buckets)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if run and (buckets[a] != bucket or held > run_bytes):
                    yield from deal(run, place)
                    place += sum(map(len, run))
                    run, held = [], 0
                if buckets[a] != bucket:
                    bucket, place = buckets[a], 0
                run.append(part)
                held += part.nbytes
        if run:
            yield from deal(run, place)

    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 17, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Writes `docs` to `path`, one folder per shard with records in slot order, and reads them back.

    Adds shard and slot, the record's place in its shard. The Spark driver holds one number per bucket.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(record_size())).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    bucket = F.pmod(key, F.lit(buckets)).cast("int")
    counts = np.zeros(buckets + 1, np.int64)
    for b, n in docs.groupBy(bucket).count().collect():
        counts[b + 1] = n
    names = ("__bucket", "__order")
    scattered = (
        docs.select(bucket.alias(names[0]), "*", F.xxhash64(F.lit(seed + 1), key).alias(names[1]))
        .repartition(buckets, names[0])
        .sortWithinPartitions(*names, "doc_id", "text")
        .drop(names[1])
    )
    schema = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    for field in schema.fields:
        field.nullable = True
    dealt = scattered.mapInArrow(_shuffler(counts.cumsum(), shards, seed, bucket_bytes), schema)
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)


def shard_folder(docs: DataFrame) -> str:
    """A new folder for shards beside the session's recovery data."""
    return job_folder(docs.sparkSession, "shards")
