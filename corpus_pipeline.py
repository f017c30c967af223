"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``folder`` holds the side tables
``labels`` and ``benchmark``, and returns the documents it keeps in the columns it was given; the last returns
the pieces of packed sequences. ``run`` applies all of them to ``documents`` and keeps each step's result as Parquet
under ``spark.checkpoint.dir``, so a lost executor never costs more than the step it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.contamination import benchmark_overlap
from cohortlab.llm.filters import bring_back, drop_documents, set_aside
from cohortlab.llm.near_duplicates import similar_documents
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.passages import remove_repeated_passages
from cohortlab.llm.quality import score_quality, train_quality
from cohortlab.llm.queries import QUALITY_ACCEPTED, tokenizer_file
from cohortlab.llm.words import document_key
from cohortlab.session import scratch_folder
from cohortlab.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are among them."""
    model = train_quality(docs, read_table(spark, folder, "labels"), accept=QUALITY_ACCEPTED)
    scored = score_quality(set_aside(docs, "text"), model)
    return bring_back(scored.where(F.col("quality_score") >= QUALITY_ACCEPTED), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each group linked by 80 % or more common five-word shingles.

    Of several texts with that id in one group the one of smallest hash stays, and of exact repeats one.
    """
    grouped = similar_documents(docs, n=5, percent=80).where("component_id != key or component_hash != text_hash")
    kept = drop_documents(docs, grouped.select("key", "text_hash"), document_key(), F.xxhash64("text"))
    repeated = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that appeared before; documents left without a word go."""
    cut = remove_repeated_passages(set_aside(docs, "doc_id", "text"), width=20).where("n_removed < n_words or n_words = 0")
    cut = bring_back(cut, docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; shorter items are too common to tell."""
    # Texts are known by their hash here, as ids can repeat with different texts.
    texts = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    found = benchmark_overlap(texts, read_table(spark, folder, "benchmark"), width=10, shortest=10)
    return drop_documents(docs, found.where("n_hit > 0").select("key"), F.xxhash64("text"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens, with their token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, kept = read_table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs
