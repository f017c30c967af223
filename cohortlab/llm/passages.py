"""Removes passages that already appeared in an earlier document or earlier in the same one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.blocks import block_of, block_shift
from cohortlab.llm.words import (
    NOT_SPACE,
    document_key,
    from_planes,
    hash_words,
    split_words,
    to_planes,
    utf8,
    whole_windows,
    window_hashes,
)
from cohortlab.session import ship_kernels


class _Block:
    """The windows of one block of documents, in document order."""

    def __init__(self, texts: pa.ChunkedArray, width: int, buckets: int):
        self.data, self.bounds = utf8(texts)
        self.starts, ends, self.first = split_words(self.data, self.bounds, NOT_SPACE)
        self.at, _ = whole_windows(self.first, width)
        hashes = window_hashes(hash_words(self.data, self.starts, ends), width)
        hashes = hashes[self.at] if len(self.at) else np.zeros(0, np.uint64)
        self.order = np.argsort(hashes, kind="stable")
        hashes = hashes[self.order]
        self.new = np.ones(len(hashes), bool)
        self.new[1:] = hashes[1:] != hashes[:-1]
        self.distinct = hashes[self.new]
        limits = np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - (buckets.bit_length() - 1))
        self.cuts = np.concatenate([[0], np.searchsorted(self.distinct, limits), [len(self.distinct)]])


def _in_order(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, [("key", "ascending"), ("text", "ascending")]))


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Cut every word covered by a window of ``width`` words whose sequence also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or in the same document before it;
    windows are judged on the input. Words are runs of anything but ASCII white space.
    White space between kept words stays as it was. Returns all columns of ``docs``, with
    ``text`` cut, and ``n_words`` and ``n_removed`` (which replace columns of those names).

    A null text stays null and has no words. Rows without an id are ordered by a hash of their text;
    rows that share an id are separate documents, ordered by text. An empty table gives an
    empty result.

    How it runs: texts are shuffled once, in blocks of neighbouring ids. Each block hashes
    all its windows (Rabin-Karp) and sends every distinct hash once, to a bucket by its
    leading bits, so a passage in millions of documents costs one entry a block. A bucket
    finds the hashes that an earlier block holds too and answers with one bit for each;
    the block merges repeated windows into maximal intervals and cuts them.
    """
    ship_kernels()
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(256, 1 << (partitions - 1).bit_length())
    shift = block_shift(docs)
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(
        block_of(document_key(), shift).alias("block"),
        document_key().alias("key"),
        F.col("text"),
        F.struct(*kept).alias("row") if kept else F.struct(F.lit(0).alias("none")).alias("row"),
    )

    def hashes(table: pa.Table) -> pa.Table:
        block = _Block(_in_order(table)["text"], width, buckets)
        used = np.flatnonzero(np.diff(block.cuts))
        return pa.table(
            {
                "bucket": pa.array(used, pa.int32()),
                "block": pa.array(np.full(len(used), table["block"][0].as_py()), pa.int64()),
                "hashes": pa.array([to_planes(block.distinct[block.cuts[b] : block.cuts[b + 1]]) for b in used], pa.binary()),
            }
        )

    def earlier(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [from_planes(x) for x in table["hashes"].to_pylist()]
        cuts = np.cumsum([0, *map(len, parts)])
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        same = every[order[1:]] == every[order[:-1]]
        seen = np.zeros(len(every), bool)
        seen[order[1:][same]] = True
        some = [i for i in range(len(parts)) if seen[cuts[i] : cuts[i + 1]].any()]
        return pa.table(
            {
                "block": table["block"].take(pa.array(some, pa.int64())),
                "bucket": table["bucket"].take(pa.array(some, pa.int64())),
                "seen": pa.array([np.packbits(seen[cuts[i] : cuts[i + 1]]).tobytes() for i in some], pa.binary()),
            }
        )

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table)
        block = _Block(table["text"], width, buckets)
        seen = np.zeros(len(block.distinct), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist(), strict=True):
            lo, hi = block.cuts[bucket : bucket + 2]
            seen[lo:hi] = np.unpackbits(np.frombuffer(bits, np.uint8), count=hi - lo)
        repeated = ~block.new
        if len(seen):
            repeated |= seen[np.cumsum(block.new) - 1]
        at = block.at[block.order[repeated]]
        cover = np.zeros(len(block.starts) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        removed = np.cumsum(cover[:-1]) > 0
        text = table["text"].combine_chunks()
        if removed.any():
            # A word goes with the white space after it: all bytes up to the next word, or its document's end.
            ends = np.append(block.starts[1:], len(block.data))
            last = block.first[1:] - 1
            has = np.diff(block.first) > 0
            ends[last[has]] = block.bounds[1:][has]
            edge = np.zeros(len(block.data) + 1, np.int8)
            edge[block.starts[removed]] += 1
            np.add.at(edge, ends[removed], np.int8(-1))
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            bounds = np.concatenate([[0], np.cumsum(keep)])[block.bounds]
            text = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(block.data[keep]))
            text = pc.if_else(table["text"].combine_chunks().is_null(), pa.scalar(None, pa.large_string()), text).cast(pa.string())
        total = np.concatenate([[0], np.cumsum(removed)])[block.first]
        return pa.table(
            {
                "row": table["row"],
                "text": text,
                "n_words": pa.array(np.diff(block.first), pa.int64()),
                "n_removed": pa.array(np.diff(total), pa.int64()),
            }
        )

    sent = rows.groupBy("block").applyInArrow(hashes, "bucket int, block long, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(earlier, "block long, bucket int, seen binary")
    schema = T.StructType(
        [rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    result = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    order = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in order], "n_words", "n_removed")
