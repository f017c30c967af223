"""Finds benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import ALNUM, document_key, hashed_words, mix, slices, whole_windows, window_hashes
from cohortlab.session import materialize, ship_kernels

FILTER_BITS = 22


def winnow(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k-grams that stand for all windows of ``width`` words: ``(place, document, fingerprint)``, k being half the width.

    Each window chooses its least k-gram by hash, the first of equals. Neighbouring windows mostly choose the same one,
    which is kept once. The choice depends on the window's words alone, so both sides of a shared window make the same.
    """
    at, document = whole_windows(first, width)
    if not len(at):
        return at, document, np.zeros(0, np.uint64)
    k = (width + 1) // 2
    grams = window_hashes(words, k)

    def lesser(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(grams[b] < grams[a], b, a)

    least, span, size = np.arange(len(grams)), 1, width - k + 1
    while span * 2 <= size:
        least = lesser(least[:-span], least[span:])
        span *= 2
    if span < size:
        least = lesser(least[: len(least) - (size - span)], least[size - span :])
    chosen = least[at]
    new = np.append(True, chosen[1:] != chosen[:-1])
    place = chosen[new]
    return place, document[new], mix(grams[place] ^ mix(np.array([width], np.uint64)))


def surroundings(words: np.ndarray, first: np.ndarray, place: np.ndarray, document: np.ndarray, width: int, beyond: int) -> tuple[pa.Array, pa.Array]:
    """The words before and after each chosen k-gram, nearest first, as far as a window with it can reach.

    ``beyond`` stands for words past the ends of the text. The two sides of a comparison use different ones, so ends never match.
    """
    k = (width + 1) // 2
    steps = np.arange(width - k)
    sides = []
    for at in (place[:, None] - 1 - steps, place[:, None] + k + steps):
        inside = (at >= first[document][:, None]) & (at < first[document + 1][:, None])
        near = np.where(inside, words[np.where(inside, at, 0)], np.uint64(beyond)).view(np.int64)
        sides.append(pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * len(steps), pa.int32()), pa.array(near.ravel())))
    return sides[0], sides[1]


def _shared(a: str, b: str) -> Column:
    """How many leading words two lists of equal length have in common."""
    mismatch = F.array_position(F.zip_with(a, b, lambda x, y: x == y), False)
    return F.when(mismatch == 0, F.size(a)).otherwise(mismatch - 1)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10, shortest: int = 1) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters after lower-casing A to Z. A passage
    is ``width`` consecutive words of an item; an item of fewer words is one passage as a whole, if it has
    ``shortest`` words or more.
    Returns per document ``key`` (``doc_id``, or a hash of the text where that is null), ``n_words``,
    ``n_hit`` (words inside any occurrence of a passage), ``items`` (sorted ids, as text, of items with
    occurring passages) and ``spans`` (merged ranges of hit words, end exclusive). Null and empty texts have no
    words. Items without words or without an id match nothing. Rows that share an id are added up.

    How it runs: only winnowed fingerprints of both sides are joined. A hit is then extended word by word to both sides, as far
    as the windows that chose it reach, and counts if a whole passage is shared. Before the join, a bitmap of fixed size
    that marks the items' fingerprints drops nearly all document rows inside the scan; a crowded bitmap only lets more rows through.
    """
    ship_kernels()
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text")).where("item is not null")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hashed_words(batch.column("text"), ALNUM, lower=True)
            count = np.diff(first)
            for size in range(shortest, width + 1):
                chosen = count >= width if size == width else count == size
                if chosen.any():
                    place, document, fingerprint = winnow(words, first, size)
                    own = chosen[document]
                    place, document = place[own], document[own]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("item").take(pa.array(document)),
                            pa.array(np.full(len(place), size), pa.int32()),
                            pa.array(fingerprint[own].view(np.int64)),
                            *surroundings(words, first, place, document, size, beyond=1),
                        ],
                        ["item", "size", "fingerprint", "item_before", "item_after"],
                    )

    known = materialize(
        items.mapInArrow(passages, "item string, size int, fingerprint long, item_before array<long>, item_after array<long>").distinct()
    )
    # The filter has a fixed size: at most one number for each of its words, and one row for each passage length.
    place = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    marked = known.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    marked = marked.toPandas()
    present = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    present[marked["word"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64)
    present = present.view(np.uint64)
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hashed_words(batch.column("text"), ALNUM, lower=True)
            n = batch.num_rows
            # One row with the word count for each document, then one for each fingerprint that may match.
            counts = [batch.column("key"), pa.array(np.diff(first)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), *[pa.nulls(n, pa.list_(pa.int64()))] * 2]
            yield pa.RecordBatch.from_arrays(counts, names)
            for size in sizes:
                place, document, fingerprint = winnow(words, first, size)
                bit = fingerprint >> np.uint64(64 - FILTER_BITS)
                maybe = np.flatnonzero(present[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                place, document = place[maybe], document[maybe]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(document, pa.int64())),
                        pa.array(np.zeros(len(maybe), np.int64)),
                        pa.array(place - first[document], pa.int64()),
                        pa.array(fingerprint[maybe].view(np.int64)),
                        *surroundings(words, first, place, document, size, beyond=0),
                    ],
                    names,
                )

    names = ["key", "n_words", "place", "mark", "before", "after"]
    rows = docs.select(document_key().alias("key"), F.col("text")).mapInArrow(
        scan, "key long, n_words long, place long, mark long, before array<long>, after array<long>"
    )
    joined = rows.join(known, F.col("mark") == F.col("fingerprint"), "left")
    start = F.col("place") - _shared("before", "item_before")
    end = F.col("place") + F.floor((F.col("size") + 1) / 2) + _shared("after", "item_after")
    joined = joined.select("key", "n_words", "item", "size", start.alias("first"), end.alias("end"))
    extended = F.col("end") - F.col("first") >= F.col("size")
    span = F.struct("first", "end")
    per_document = joined.groupBy("key").agg(
        F.sum("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(extended, span))).alias("ranges"),
        F.array_sort(F.collect_set(F.when(extended, F.col("item")))).alias("items"),
    )
    merged = F.expr(
        """aggregate(ranges, cast(array() as array<struct<first: bigint, end: bigint>>), (done, next) ->
             case when size(done) > 0 and element_at(done, -1).end >= next.first
                  then concat(slice(done, 1, size(done) - 1),
                              array(named_struct('first', element_at(done, -1).first, 'end', greatest(element_at(done, -1).end, next.end))))
                  else concat(done, array(next)) end)"""
    )
    return per_document.select("key", "n_words", merged.alias("spans"), "items").select(
        "key", "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)").alias("n_hit"), "items", "spans"
    )
