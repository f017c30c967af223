"""Document fingerprints from locally consistent parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.blocks import block_of, block_shift
from cohortlab.llm.words import BASE, document_key, mix
from cohortlab.session import ship_kernels

SLOTS = 64
SLOT_BITS = 6
# Which phrase names a slot takes first, by level: long phrases, and short ones only where a text has no long one for it.
PREFERENCE = {1: 2, 2: 1, 3: 0, 4: 0}


def _toss(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One round of deterministic coin tossing: label each symbol by how it differs from the one before.

    The label is the place and value of the lowest differing bit. Unequal neighbours keep unequal
    labels, while the number of labels falls to the logarithm of what it was.
    """
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[starts] = 0
    differ = symbols ^ before
    place = np.bitwise_count((differ & (~differ + 1).astype(differ.dtype)) - np.array(1, differ.dtype))
    bit = (symbols >> np.minimum(place, symbols.dtype.itemsize * 8 - 1).astype(symbols.dtype)) & np.array(1, symbols.dtype)
    return place.astype(np.uint8) * np.uint8(2) + bit.astype(np.uint8)


def parse(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each document's symbols into short phrases and name them: ``(names, starts)`` of the next level.

    ``starts`` are the first symbols of non-empty documents. Cuts depend on a few neighbours only, so equal
    substrings are cut alike wherever they stand, but for their edges.
    """
    labels = symbols
    for _ in range(4):
        labels = _toss(labels, starts)
    cut = np.zeros(len(symbols), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[starts[1:] - 1] = False  # the last symbol of a document has no right neighbour
    cut[starts] = True
    at = np.flatnonzero(cut)
    lengths = np.diff(np.append(at, len(symbols)))
    place = np.arange(len(symbols), dtype=np.uint64) - np.repeat(at, lengths).astype(np.uint64)
    names = mix(np.add.reduceat(mix(symbols.astype(np.uint64) + place * BASE + np.uint64(1)), at) + lengths.astype(np.uint64))
    return names, np.searchsorted(at, starts)


def fingerprints(texts: Sequence[bytes], limit: int = 1 << 21) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit values for each UTF-8 text; 0 marks an empty slot.

    Phrase names are dealt to slots by their leading bits, and each slot keeps its least name of the highest levels that
    reach it. So long texts are known by phrases that hardly ever occur twice, and texts of a few dozen characters still have
    phrases that survive an edit. Texts are parsed ``limit`` bytes at a time.
    """
    found = np.zeros((len(texts), SLOTS), np.uint16)
    sizes = np.cumsum([0, *map(len, texts)])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + limit, "right")) - 1)
        symbols = np.frombuffer(b"".join(texts[at:end]), np.uint8)
        filled = np.flatnonzero(np.diff(sizes[at : end + 1]))
        starts = (sizes[at:end] - sizes[at])[filled]
        least = np.full((end - at) * SLOTS, np.iinfo(np.uint64).max)
        for later in PREFERENCE.values() if len(filled) else ():
            symbols, starts = parse(symbols, starts)
            document = np.repeat(filled, np.diff(np.append(starts, len(symbols))))
            slot = (symbols >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            # The two leading bits are the same for all names of a slot, so they can hold the preference.
            ranked = (symbols & np.uint64((1 << 62) - 1)) | np.uint64(later << 62)
            np.minimum.at(least, document * SLOTS + slot, ranked)
        values = np.maximum(mix(least) >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        values[least == np.iinfo(np.uint64).max] = 0
        found[at:end] = values.reshape(-1, SLOTS)
        at = end
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, row by row: equal slots among those that either side fills."""
    used = np.count_nonzero((a > 0) | (b > 0), axis=1)
    return np.where(used, np.count_nonzero((a == b) & (a > 0), axis=1) / np.maximum(used, 1), 1.0)


def as_text(values: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in values.astype(">u2")]


def following_blocks(rows: DataFrame) -> DataFrame:
    """``(block, next)`` for all values of ``rows.block`` in ascending order; the first follows the last.

    Done in two levels, so that no task sorts the blocks of a whole table.
    """
    blocks = rows.select("block").distinct().withColumn("region", F.shiftright("block", 12))
    regions = blocks.groupBy("region").agg(F.min("block").alias("first"))
    everywhere = Window.orderBy("region")
    regions = regions.select(
        "region",
        F.coalesce(F.lead("first").over(everywhere), F.first("first").over(everywhere)).alias("beyond"),
    )
    inside = F.lead("block").over(Window.partitionBy("region").orderBy("block"))
    return blocks.withColumn("inside", inside).join(regions, "region").select("block", F.coalesce("inside", "beyond").alias("next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose last quarter is overwritten from the next document.

    Shows how far fingerprints survive a partial rewrite, and how unlike those of unrelated
    documents are. Documents are in ascending order of ``doc_id`` (a hash of the text where that is
    null, ties by text); the first follows the last. Null texts count as empty. Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. Two empty
    texts are fully alike, an empty and a filled one not at all. An empty table gives an empty result.

    Texts are shuffled once, in blocks of neighbouring ids; each block also gets the first document of the
    block after it.
    """
    ship_kernels()
    rows = docs.select(block_of(document_key(), block_shift(docs)).alias("block"), document_key().alias("key"), F.col("text"))

    def first(table: pa.Table) -> pa.Table:
        return table.sort_by([("key", "ascending"), ("text", "ascending")]).slice(0, 1).select(["block", "text"])

    def compare(table: pa.Table, after: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        texts = [t or "" for t in table["text"].to_pylist() + after["text"].to_pylist()]
        edited = [(t[: len(t) - len(t) // 4] + n[: len(t) // 4]).encode() for t, n in zip(texts, texts[1:], strict=False)]
        own, other = fingerprints([t.encode() for t in texts]), fingerprints(edited)
        return pa.table(
            {
                "key": table["key"],
                "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(as_text(own[:-1]), pa.string()),
                "edited_fingerprint": pa.array(as_text(other), pa.string()),
                "near_edited": likeness(own[:-1], other),
                "near_next": likeness(own[:-1], own[1:]),
            }
        )

    heads = rows.groupBy("block").applyInArrow(first, "block long, text string").withColumnRenamed("block", "next")
    after = heads.join(following_blocks(rows), "next").select(F.col("block").alias("before"), "text")
    return (
        rows.groupBy("block")
        .cogroup(after.groupBy("before"))
        .applyInArrow(
            compare,
            "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
    )
