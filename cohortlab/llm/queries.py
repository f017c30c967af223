"""One function per query, ``(spark, folder) -> DataFrame``, over ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.byte_passages import remove_repeated_strings
from cohortlab.llm.contamination import benchmark_overlap
from cohortlab.llm.fingerprints import compare_with_edits
from cohortlab.llm.language import predict_language, train_languages
from cohortlab.llm.main_text import extract_main_text, learn_tag_costs
from cohortlab.llm.near_duplicates import similar_documents
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.passages import remove_repeated_passages
from cohortlab.llm.periodic_runs import collapse_repetition
from cohortlab.llm.token_counts import count_tokens
from cohortlab.llm.warc import read_archives, write_archives
from cohortlab.session import scratch_folder
from cohortlab.sources.tables import read_table

QUALITY_ACCEPTED = 0.7


def _single_spaced(text: Column) -> Column:
    """Words joined by one space; null counts as empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the words kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs, width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(_single_spaced(F.col("text")), 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of distinct three-word shingles, and the smallest id among documents linked to it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar_documents(docs, n=3, percent=90).select(F.col("key").alias("doc_id"), "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items those passages come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, folder, "benchmark"), width=10)
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of a partly rewritten copy, and their likeness."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return compare_with_edits(docs).withColumnRenamed("key", "doc_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a 2,048-token context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.withColumnRenamed("key", "doc_id").withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity_bits=10, end_id=0)
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _fold(parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as predicted by a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    known, weights = train_languages(docs.where(_fold(5) != 0))
    predicted = predict_language(docs, known, weights).withColumnRenamed("key", "doc_id")
    return predicted.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how long that is."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_tag_costs(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record as read back from the archives just written, which stay in the checkpoint folder."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    records = read_archives(write_archives(pages, scratch_folder(spark, "warc")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: its periodic stretches, the longest of them, and digests of all of them and of the text without repetition."""
    found = collapse_repetition(docs.select("doc_id", "text"))
    # Most words first, then the earliest, then the shortest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("short"), r["start"], r["period"])))
    found = found.withColumn("longest", longest).withColumn("length", -F.col("longest.short"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        "length",
        F.col("longest.period").alias("period"),
        F.expr("length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, those cut because an earlier document holds them too, and a digest of the rest."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"), width=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
