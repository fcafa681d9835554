"""Jobs over the stored document tables: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.llm import archive, contamination, lines, near_duplicates, packing, preference, repetition, sharding, spans, token_counts, toxicity, vector_codes
from iterlytics.llm.encoding import default_vocabulary
from iterlytics.plans.tables import job_folder
from iterlytics.sources.lines import read_table


def _fold(folds: int) -> Column:
    """The document's fold, which decides whether its label may be learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of fold 2 of 4 are held out."""
    labels = read_table(spark, folder, "labels").where(_fold(4) != 2)
    scored = preference.score_quality(read_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repeat counts of every document, and the verdict of the quality rules."""
    return repetition.repetition_report(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to eight shuffled shards and reports where each one went."""
    docs = read_table(spark, folder, "documents")
    dealt = sharding.write_shards(docs, sharding.shard_folder(docs))
    return dealt.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, then reads every record back from the archives."""
    path = job_folder(spark, "archives")
    archive.write_archives(archive.link_copies(read_table(spark, folder, "pages")), path, date="2026-03-01T00:00:00Z")
    found = archive.read_archives(spark, path, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens and reports each piece's place."""
    packed = packing.place_pieces(packing.cut_documents(read_table(spark, folder, "documents"), default_vocabulary()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Indexes the long lines of all documents, drops those that five or more hold, and reports per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = lines.LineIndex(spark, job_folder(spark, "line-index"))
    index.insert(docs)
    marked, dropped = index.mark(docs.withColumn("n_lines", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")))
    kept = lines.rewrite(marked, dropped)
    return kept.select("doc_id", "n_lines", F.col(dropped).alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Finds every ten-word passage of the benchmark items in the documents, and reports per document."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = contamination.contamination_report(docs, items)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    counts = ("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"))
    return found.select(*counts, F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts every 20-word run that stands earlier in the corpus out of the documents, and reports per document."""
    left = spans.cut_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents that share 80 % of their two-word shingles; the smallest id of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 0 of 5 are held out."""
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels.select("doc_id", F.col("toxic").alias("label")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes all embeddings in eight parts, with each one's error, its label's error and a checksum of the codebooks."""
    codes, books = vector_codes.code_vectors(read_table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts the tokens of every document and marks those over 512."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
