"""The corpus pipeline: from raw documents to packed training sequences, one operator per stage.

Each stage takes (spark, docs, folder) and returns the next stage's documents; the last returns the
pieces of the packed sequences with their token ids, which `packing.sequences` joins. `run` stores every stage's result, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.llm import contamination, lines, near_duplicates, packing, repetition
from iterlytics.llm.encoding import default_vocabulary
from iterlytics.llm.storage import stored
from iterlytics.plans.tables import job_folder
from iterlytics.sources.lines import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops short documents and those made of repeats."""
    return repetition.keep_by_repetition(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops long lines that five or more documents hold, except in the largest doc_id."""
    index = lines.LineIndex(spark, job_folder(spark, "line-index"))
    index.insert(docs)
    return index.drop_repeated(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs, near_duplicates.Forest(shingle=5))


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage of ten words."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    packed = packing.place_pieces(packing.cut_documents(docs, default_vocabulary()))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table under `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
