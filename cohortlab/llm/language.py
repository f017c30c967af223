"""Predicts the language of texts with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import document_key, slices
from cohortlab.session import ship_kernels

BITS = 14
SIZES = (2, 3)
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Lower-case code point of each letter; 0 for everything else."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            table[c] = ord(letter.lower()[0])
    return table


def letter_grams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, cuts, has_letter)``: hashed n-grams of document i are ``buckets[cuts[i]:cuts[i + 1]]``.

    Anything but a letter counts as a gap, and n-grams without a letter are left out.
    """
    strings = [(t or "") + "  " for t in texts.to_pylist()]
    bounds = np.cumsum([0, *map(len, strings)])
    codes = letters.take(np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32))
    at = np.flatnonzero(codes)
    cuts = np.searchsorted(at, bounds)
    # One multiplication for each character; n-grams combine the products of neighbours.
    codes *= np.uint32(0x9E3779B1)
    codes ^= codes >> np.uint32(15)
    mixed, found = codes.take(at), np.empty((len(at), len(SIZES)), np.uint32)
    for n in range(1, max(SIZES)):
        mixed *= np.uint32(0x85EBCA6B)
        mixed += codes.take(at + n)
        if n + 1 in SIZES:
            found[:, SIZES.index(n + 1)] = (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BITS)
    return found.ravel(), cuts * len(SIZES), np.diff(cuts) > 0


def train_languages(docs: DataFrame, label: str = "lang") -> tuple[list[str], np.ndarray]:
    """``(languages, log-probabilities)`` from all rows with a text and a label.

    Counts are summed in Spark. The matrix has one row for each language and ``2 ** BITS`` columns,
    whatever the size of the table. The corpus share of a language is not used as a prior.
    """
    ship_kernels()
    shared = docs.sparkSession.sparkContext.broadcast(letter_table())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = shared.value, {}
        for batch in slices(batches, limit=1 << 20):
            buckets, cuts, _ = letter_grams(batch.column("text"), letters)
            names = batch.column("label").dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(), np.diff(cuts)).astype(np.int64)
            sums = np.bincount(owner << BITS | buckets, minlength=len(names.dictionary) << BITS).reshape(-1, 1 << BITS)
            for name, row in zip(names.dictionary.to_pylist(), sums, strict=True):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())], ["label", "bucket", "n"])

    rows = docs.select("text", F.col(label).alias("label")).where("text is not null and label is not null")
    counts = rows.mapInArrow(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.ones((len(languages), 1 << BITS))
    table[np.searchsorted(languages, counts["label"]) if languages else [], counts["bucket"]] += counts["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def predict_language(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """Returns ``key`` (``doc_id``, or a hash of the text where that is null), ``lang_pred`` and ``score``.

    ``score`` is the chosen language's probability. A text that is null or has no letter gets ``und`` with
    score 0, as does every text when no language was learned.
    """
    ship_kernels()
    # What all languages have in common says nothing and would cost precision.
    shared = docs.sparkSession.sparkContext.broadcast((letter_table(), weights - weights.mean(0) if languages else weights))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, table = shared.value
        for batch in slices(batches, limit=1 << 20):
            buckets, cuts, lettered = letter_grams(batch.column("text"), letters)
            names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if languages and lettered.any():
                sums = np.stack([np.add.reduceat(row.take(buckets), cuts[:-1][lettered]) for row in table], 1).astype(np.float64)
                names[lettered] = np.array(languages, object)[sums.argmax(1)]
                score[lettered] = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names, pa.string()), pa.array(score)], ["key", "lang_pred", "score"])

    return docs.select(document_key().alias("key"), F.col("text")).mapInArrow(predict, "key long, lang_pred string, score double")
