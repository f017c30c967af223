"""Packs tokenised documents into training sequences without padding."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.word_table import WordTable, once_per_worker
from cohortlab.llm.words import NOT_SPACE, document_key, slices, split_words, utf8
from cohortlab.session import ship_kernels

# White space beyond ASCII, as UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class DocumentEncoder:
    """Token ids of whole texts, from the ids of their distinct words.

    A word here is taken with the white space before it: the pre-tokenizer always cuts where white
    space begins. A text with white space beyond ASCII is encoded as a whole, as that rule could fail there.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        # A special token cuts a text in two that know nothing of each other, so it can stand between words.
        plain = [t for t in json.loads(tokenizer_json)["added_tokens"] if t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])]
        self.divider, self.divider_id = (plain[0]["content"].encode(), plain[0]["id"]) if plain else (b"", -1)
        self.clear()
        self.table = WordTable(self.learn, self.clear)

    def clear(self) -> None:
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)]

    def learn(self, words: list[bytes], together: int = 500) -> None:
        """Encode new words, ``together`` at a time; a run that holds the divider itself goes word by word."""
        ids, sizes = [self.ids], []
        for at in range(0, len(words), together):
            some = words[at : at + together]
            joined = self.divider.join(some)
            if self.divider and joined.count(self.divider) == len(some) - 1:
                found = np.array(self.encode([joined])[0], np.uint32)
                cuts = np.flatnonzero(found == self.divider_id)
                ids.append(np.delete(found, cuts))
                sizes.append(np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1)
            else:
                each = self.encode(some)
                ids += [np.array(e, np.uint32) for e in each]
                sizes.append(np.array([len(e) for e in each], np.int64))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: document i has ``ids[bounds[i]:bounds[i + 1]]``, its end id included."""
        data, bounds = utf8(texts)
        _, ends, first = split_words(data, bounds, NOT_SPACE)
        # A word reaches from the end of the one before it, or its document's start; white space at the end is one more.
        n = len(bounds) - 1
        document = np.concatenate([np.repeat(np.arange(n), np.diff(first)), np.arange(n)])
        order = np.argsort(document, kind="stable")
        document = document[order]
        ends = np.concatenate([ends, bounds[1:]])[order]
        starts = np.concatenate([[0], ends[:-1]])
        filled = ends > starts
        starts, ends, document = starts[filled], ends[filled], document[filled]
        numbers = self.table.number(data, starts, ends)
        sizes = np.diff(self.starts)[numbers]
        total = int(sizes.sum())
        skipped = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total) + np.repeat(self.starts[numbers] - skipped[:-1], sizes)]
        cuts = skipped[np.searchsorted(document, np.arange(n + 1))]
        raw = data.tobytes()
        if any(s in raw for s in WIDE_SPACES):
            texts = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            parts = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            wide = [i for i, t in enumerate(texts) if any(s in t for s in WIDE_SPACES)]
            for i, found in zip(wide, self.encode([texts[i] for i in wide]), strict=True):
                parts[i] = np.array(found, np.uint32)
            ids, cuts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return np.insert(ids, cuts[1:], self.end_id).astype("<u4"), cuts + np.arange(n + 1)


def pack_documents(docs: DataFrame, tokenizer: str, capacity_bits: int = 10, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``2 ** capacity_bits`` tokens exactly.

    Piece lengths are the capacity divided by a power of two: full pieces first, then one for each binary
    digit of what is left. A sequence of length class ``capacity / k`` takes k pieces, so every task
    fills its own sequences by counting, without knowing of others. Pieces left at a task's end go into
    shorter sequences whose lengths are powers of two as well, so nothing is padded.

    ``tokenizer`` is the path of a byte-level tokenizer file, read on the driver. Each document's ids end
    with ``end_id``; null and empty texts have only that. Returns one row for each piece: ``key`` (``doc_id``, or
    a hash of the text where that is null), ``start`` (its document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    """
    ship_kernels()
    with open(tokenizer, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast({"arguments": [file.read(), end_id]})
    fields = pa.schema(
        [("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = once_per_worker(encoder.value, DocumentEncoder)
        sequence = TaskContext.get().partitionId() << 33
        waiting = [pa.table([[]] * 5, schema=pa.schema(list(fields)[:5])) for _ in range(capacity_bits + 1)]

        def sequences(pieces: pa.Table, each: int) -> pa.Table:
            """Deal pieces of one length to sequences of ``each`` pieces."""
            nonlocal sequence
            place = np.arange(len(pieces))
            length = pieces["length"].to_numpy()
            dealt = pieces.append_column("sequence_id", pa.array(sequence + place // each)).append_column("offset", pa.array(place % each * length))
            sequence += len(pieces) // each
            return dealt

        for batch in slices(batches, limit=2 << 20):
            ids, bounds = encode(batch.column("text"))
            raw, total = ids.tobytes(), np.diff(bounds)
            full = []
            for bits in range(capacity_bits, -1, -1):
                times = total >> bits if bits == capacity_bits else total >> bits & 1
                document = np.repeat(np.arange(len(total)), times)
                if bits == capacity_bits:
                    start = (np.arange(len(document)) - np.repeat(np.cumsum(times) - times, times)) << bits
                else:
                    start = total[document] >> (bits + 1) << (bits + 1)
                at = ((bounds[document] + start) * 4).tolist()
                pieces = pa.table(
                    [
                        batch.column("key").take(pa.array(document)),
                        pa.array(start, pa.int64()),
                        pa.array(np.full(len(start), 1 << bits)),
                        pa.array([raw[a : a + (4 << bits)] for a in at], pa.binary()),
                        pa.array(total[document], pa.int64()),
                    ],
                    schema=waiting[bits].schema,
                )
                pieces, each = pa.concat_tables([waiting[bits], pieces]), 1 << capacity_bits - bits
                whole = len(pieces) // each * each
                full.append(sequences(pieces.slice(0, whole), each))
                waiting[bits] = pieces.slice(whole).combine_chunks()
            yield from pa.concat_tables(full).combine_chunks().to_batches()
        for pieces in waiting:
            while len(pieces):
                each = 1 << len(pieces).bit_length() - 1
                yield from sequences(pieces.slice(0, each), each).combine_chunks().to_batches()
                pieces = pieces.slice(each)

    return docs.select(document_key().alias("key"), F.col("text")).mapInArrow(
        pack, "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
