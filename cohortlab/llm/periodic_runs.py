"""Finds stretches of text that repeat with a fixed period, and collapses them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.words import BASE, NOT_SPACE, hash_words, mix, slices, split_words, utf8
from cohortlab.session import ship_kernels

LEAST_POWER = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def nearest(values: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the closest of ``values[low:high]`` below and above ``at``, which is one of them; -1 if none.

    Walks down a wavelet tree of ``values``, all queries together: once to rank ``at`` in its range, once to fetch its
    neighbours. A level of the tree is made when it is reached, so that memory does not grow with their number.
    """
    bits = int(values.max()).bit_length() if len(values) else 0

    def levels() -> Iterator[tuple[int, np.ndarray]]:
        now = values
        for bit in reversed(range(bits)):
            zero = (now >> bit & 1) == 0
            yield bit, np.concatenate([[0], np.cumsum(zero, dtype=np.int32)])
            now = np.concatenate([now[zero], now[~zero]])

    a, b, rank = low, high, np.zeros(len(at), np.int64)
    for bit, zeros in levels():
        one, a0, b0 = (at >> bit & 1) == 1, zeros[a], zeros[b]
        rank += np.where(one, b0 - a0, 0)
        a, b = np.where(one, a - a0 + zeros[-1], a0), np.where(one, b - b0 + zeros[-1], b0)
    wanted = np.concatenate([rank - 1, rank + 1])
    a, b = np.tile(low, 2), np.tile(high, 2)
    missing = (wanted < 0) | (wanted >= b - a)
    wanted[missing] = 0
    found = np.zeros(len(wanted), np.int64)
    for bit, zeros in levels():
        a0, b0 = zeros[a], zeros[b]
        one = wanted >= b0 - a0
        wanted -= np.where(one, b0 - a0, 0)
        found += one.astype(np.int64) << bit
        a, b = np.where(one, a - a0 + zeros[-1], a0), np.where(one, b - b0 + zeros[-1], b0)
    found[missing] = -1
    return found[: len(at)], found[len(at) :]


def _sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, head, size)``: the sorting order and, in that order, where each one's group of equal keys begins and how large it is."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(keys)))
    return order, np.repeat(heads, sizes), np.repeat(sizes, sizes)


def repeated_blocks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of stretches with a period, at least one in each run of four periods or more.

    Suffixes are sorted by their first 2, 4, 8 ... words. Each block of so many words that starts at a multiple of its
    length asks the suffix array for its closest occurrences on both sides. A run of period p holds a block of p to
    2 p - 1 words with p more words of the run on one side; there it occurs again, p words away and no nearer.
    """
    lengths, n = np.diff(first), len(words)
    document = np.repeat(np.arange(len(lengths)), lengths)
    ends, local = first[1:][document], np.arange(n) - first[:-1][document]
    rank = np.zeros(n, np.int64)
    order, head, size = _sorted_groups(mix(words + document.astype(np.uint64) * BASE))
    rank[order] = head
    undecided, span = order[size > 1], 1
    suffixes, asked = None, []
    while len(undecided) and span * 4 <= max(lengths):
        beyond = undecided + span
        follow = np.where(beyond < ends[undecided], rank[np.minimum(beyond, n - 1)] + 1, 0)
        before = rank[undecided]
        order, head, size = _sorted_groups(before * (n + 1) + follow)
        undecided, before = undecided[order], before[order]
        # Ranks of longer prefixes divide those of their group of shorter ones.
        heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        rank[undecided] = before + head - np.repeat(heads, np.diff(np.append(heads, len(before))))
        undecided, size, span = undecided[size > 1], size[size > 1], span * 2
        if suffixes is None:
            suffixes = undecided
        block = (local[undecided] % span == 0) & (undecided + span <= ends[undecided])
        asked.append(np.stack([undecided[block], rank[undecided[block]], size[block], np.full(np.count_nonzero(block), span)]))
    if not asked:
        return (np.zeros(0, np.int64),) * 3
    at, low, size, span = np.hstack(asked)
    suffixes = suffixes[np.argsort(rank[suffixes], kind="stable")]
    low = np.searchsorted(rank[suffixes], low)
    left, right = nearest(local[suffixes], low, low + size, local[at])
    back, ahead = local[at] - left, right - local[at]
    back[left < 0] = ahead[right < 0] = n
    back_fits, ahead_fits = ((d <= span) & ((2 * d > span) | (span == 2)) for d in (back, ahead))
    return (
        np.concatenate([(at - back)[back_fits], at[ahead_fits]]),
        np.concatenate([(at + span)[back_fits], (at + span + ahead)[ahead_fits]]),
        np.concatenate([back[back_fits], ahead[ahead_fits]]),
    )


def _stretch(words: np.ndarray, at: np.ndarray, period: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``period`` before them in that direction; none beyond ``limit``."""
    grown, active = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(active):
        room = np.minimum(4 * period[active], np.abs(limit[active] - at[active]) - grown[active])
        owner = np.repeat(np.arange(len(active)), room)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
        here = at[active][owner] + step * (grown[active][owner] + offset)
        differ = np.flatnonzero(words[here] != words[here - step * period[active][owner]])
        which, index = np.unique(owner[differ], return_index=True)
        same = room.copy()
        same[which] = offset[differ[index]]
        grown[active] += same
        active = active[(same == room) & (room > 0)]
    return grown


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all maximal runs, in order of start and period.

    ``words`` are numbers, those of document i at ``first[i]`` to ``first[i + 1] - 1``. A run holds its smallest period
    ``LEAST_POWER`` times or more, and ``shortest`` words.
    """
    start, end, period = repeated_blocks(words, first)
    order = np.lexsort([start, period])
    start, end, period = start[order], end[order], period[order]
    if not len(start):
        return start, end, period
    # Stretches of one period that share that many words are one; no run of a document reaches into the next.
    chain = np.append(True, (period[1:] != period[:-1]) | (start[1:] + period[1:] > end[:-1]))
    heads = np.flatnonzero(chain)
    start, end, period = start[heads], np.maximum.reduceat(end, heads), period[heads]
    document = np.searchsorted(first, start, "right") - 1
    start -= _stretch(words, start - 1, period, first[document] - 1, -1)
    end += _stretch(words, end, period, first[document + 1], 1)
    runs = np.unique(np.stack([start, period, end - start], 1), axis=0)
    start, period, length = runs[runs[:, 2] >= np.maximum(shortest, LEAST_POWER * runs[:, 1])].T
    return start, length, period


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, ``runs`` and ``collapsed``, which replace columns of those names.

    ``runs`` lists every stretch of words that repeats with a fixed period four times or more and has six words at
    least, by start and period. Words are runs of anything but ASCII white space, numbered from 0. ``collapsed`` is the text with
    each run cut down to its first period, its words joined by one space. Null, empty and blank texts have no
    runs and collapse to an empty text. An empty table gives an empty result.

    Every task works through its own documents, so nothing is shuffled.
    """
    ship_kernels()
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text"))
    spaces = np.arange(256, dtype=np.uint8)
    spaces[0x09:0x0E] = 0x20
    listed = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            data, bounds = utf8(batch.column("text"))
            starts, ends, first = split_words(data, bounds, NOT_SPACE)
            start, length, period = find_runs(hash_words(data, starts, ends), first)
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            stays = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
            # A word takes the one white space after it along, but for the last word of its document.
            document = np.searchsorted(first, stays, "right") - 1
            followed = np.append(document[1:] == document[:-1], False)[: len(stays)]
            edge = np.zeros(len(data) + 2, np.int8)
            edge[starts[stays]] = 1
            np.add.at(edge, ends[stays] + followed, np.int8(-1))
            keep = np.cumsum(edge[: len(data)], dtype=np.int8) > 0
            cuts = np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int64)
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(cuts), pa.py_buffer(spaces.take(data[keep]))).cast(pa.string())
            values = pa.StructArray.from_arrays([pa.array(start - first[np.searchsorted(first, start, "right") - 1]), pa.array(length), pa.array(period)], fields=list(listed))
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column("row"), runs, text], ["row", "runs", "collapsed"])

    schema = T.StructType([rows.schema["row"], T.StructField("runs", T._parse_datatype_string(RUNS)), T.StructField("collapsed", T.StringType())])
    return rows.mapInArrow(collapse, schema).select("row.*", "runs", "collapsed")
