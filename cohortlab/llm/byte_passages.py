"""Removes byte strings that an earlier document holds too, found in a suffix array over many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.words import hash_words, mix, utf8, whole_windows, window_hashes
from cohortlab.session import ship_kernels

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
MOST_WINDOWS = 32
TILE = 1 << 15
PARTS = 16


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _alike(data: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` bytes from ``a`` on equal those from ``b`` on, compared eight at a time."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    for at in [*range(0, width - 7, 8), width - 8]:
        same &= eight[a + at] == eight[b + at]
    return same


def _widen(values: np.ndarray, old: np.ndarray, blank) -> np.ndarray:
    """``values`` where ``old`` is set, ``blank`` elsewhere."""
    grown = np.full(len(old), blank, values.dtype)
    grown[old] = values
    return grown


def least_parts(data: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` bytes, the least hash among its parts of half that length; worked out ``TILE`` windows at a time."""
    part = width // 2
    found = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, TILE):
        least = window_hashes(data[start : start + TILE + width - 1].astype(np.uint64), part)
        span, parts = 1, width - part + 1
        while span * 2 <= parts:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        found.append(np.minimum(least[: len(least) + span - parts], least[parts - span :]))
    return np.concatenate(found)


def suffix_groups(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``data`` the suffixes of at least ``width`` bytes begin, in sorted order, and which begin like the one before.

    The suffix array of all strings is built column by column from their ends. Each round puts one more byte of every string
    into the Burrows-Wheeler transform of the suffixes so far, held as sorted pairs of a byte and its place: how many pairs come
    before it tells where the longer suffix belongs. Those of ``width`` bytes and more are compared with their neighbours as they come in.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right")
    first, place = len(starts), np.arange(len(starts))
    # A pair is one number, the byte in its highest bits. Pairs of half the size are sorted and moved in about half the time.
    kind, bits = (np.uint32, 24) if sizes.sum() + first < 1 << 24 else (np.uint64, 32)
    transform = np.zeros(0, kind)
    for length in range(1, sizes[0] + 1):
        place = place[: active[length]]
        at = starts[: len(place)] + sizes[: len(place)] - length
        new = data[at].astype(kind) << kind(bits) | place.astype(kind)
        order = np.argsort(new)
        new = new[order]
        rank = np.searchsorted(transform, new) + np.arange(len(new))
        place[order] = first + rank
        old = np.ones(first + len(transform) + len(new), bool)
        old[place] = False
        transform = _widen(transform, old[first:], 0)
        transform[rank] = new
        # Suffixes move up to make room for new ones.
        slot = transform & kind((1 << bits) - 1)
        transform += np.flatnonzero(old).astype(kind)[slot] - slot
        if length < width:
            continue
        if length == width:
            begins, same = np.full(len(old), -1, np.int32), np.zeros(len(old), bool)
        else:
            begins, same = _widen(begins, old, -1), _widen(same, old, False)
        begins[place] = at
        near = np.unique(np.concatenate([place, place + 1]))
        near = near[near < len(begins)]
        near = near[(begins[near] >= 0) & (begins[near - 1] >= 0)]
        same[near] = _alike(data, begins[near], begins[near - 1], width)
    long = begins >= 0
    return begins[long], same[long]


class _Block:
    """The windows of one block of documents, in pieces that share the least hash of a part of them."""

    def __init__(self, table: pa.Table, width: int, bits: int):
        self.table = table.take(pc.sort_indices(table, [("key", "ascending"), ("text", "ascending")]))
        self.data, self.bounds = utf8(self.table["text"])
        least = least_parts(self.data, width)
        at, document = whole_windows(self.bounds, width)
        least = least[at]
        new = np.ones(len(at), bool)
        new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
        heads = np.flatnonzero(new)
        new |= (np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))) % MOST_WINDOWS == 0
        heads = np.flatnonzero(new)
        self.at, self.windows, self.document = at[heads], np.diff(np.append(heads, len(at))), document[heads]
        self.keys, self.key = np.unique(mix(least[heads]), return_inverse=True)
        self.cuts = np.searchsorted(self.keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))


def remove_repeated_strings(docs: DataFrame, width: int = 50, crowded: int = 100_000) -> DataFrame:
    """Cut every byte covered by a string of ``width`` bytes that also starts in a document of smaller ``doc_id``.

    Strings lie within one document, overlaps count, and strings are judged on the input. Returns all columns of ``docs`` but
    ``text``, and ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut) and ``kept`` (the bytes left), which replace columns of
    those names. ``width`` is at least 16.

    A null text is empty. Rows that share an id take nothing from each other; those without one come after all others.
    An empty table gives an empty result.

    How it runs: texts are shuffled once, into blocks of about ``BLOCK_BYTES``. All windows of ``width`` bytes that
    share their least part go to one bucket by its hash, so equal windows meet. First only those hashes
    are exchanged, with the number of pieces that have them; pieces of text follow where another document has the same one, each
    distinct piece once a block. Where more than ``crowded`` pieces share a hash, too many for one task, windows are dealt out by
    their own content instead, which sends their text many times over. A bucket sorts the suffixes of its pieces
    (:func:`suffix_groups`), and tells blocks which windows an earlier document holds.
    """
    ship_kernels()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = size // BLOCK_BYTES + 1, max(1, (size // BUCKET_BYTES).bit_length())
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct(*kept).alias("row"),
    )

    def name_parts(table: pa.Table) -> pa.Table:
        block = _Block(table, width, bits)
        used = np.flatnonzero(np.diff(block.cuts))
        sent = {"keys": block.keys, "pieces": np.bincount(block.key, minlength=len(block.keys))}
        parts = {name: pa.array([x[block.cuts[b] : block.cuts[b + 1]].astype(np.uint32).tobytes() for b in used], pa.binary()) for name, x in sent.items()}
        return pa.table({"bucket": pa.array(used, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(used), pa.int64()), **parts})

    def find_shared(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
        _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        pieces = np.bincount(which, np.frombuffer(b"".join(table["pieces"].to_pylist()), np.uint32))
        shared = np.split(((counts > 1) * (1 + (pieces > crowded))).astype(np.uint8)[which], np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "shared": pa.array([s.tobytes() for s in shared], pa.binary())}).filter(
            pa.array([bool(s.any()) for s in shared])
        )

    def send_pieces(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, width, bits)
        shared = np.zeros(len(block.keys), np.uint8)
        for bucket, levels in zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist(), strict=True):
            shared[block.cuts[bucket] : block.cuts[bucket + 1]] = np.frombuffer(levels, np.uint8)
        ids = block.table["key"].to_numpy()
        owners = ids[block.document]
        low, high = np.full(len(block.keys), np.iinfo(np.int64).max), np.full(len(block.keys), np.iinfo(np.int64).min)
        np.minimum.at(low, block.key, owners)
        np.maximum.at(high, block.key, owners)
        level = np.maximum(shared, low < high)[block.key]
        whole, alone = np.flatnonzero(level == 1), np.flatnonzero(level > 1)
        single = _spread(block.at[alone], block.windows[alone])
        at = np.concatenate([block.at[whole], single])
        windows = np.concatenate([block.windows[whole], np.ones(len(single), np.int64)])
        owner = np.concatenate([owners[whole], np.repeat(owners[alone], block.windows[alone])])
        content = hash_words(block.data, at, at + windows + width - 1)
        key = np.concatenate([block.keys[block.key[whole]], content[len(whole) :]])
        bucket, part_of = key >> np.uint64(64 - bits), (key & np.uint64(PARTS - 1)).astype(np.uint8)
        # Of equal pieces, those of the first document are sent; later documents lose them all.
        order = np.lexsort([owner, content])
        new = np.ones(len(order), bool)
        new[1:] = content[order[1:]] != content[order[:-1]]
        first = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1] == owner[order]
        gone, sent = order[~first], order[first]
        sent = sent[np.argsort(bucket[sent], kind="stable")]
        cuts = np.append(np.flatnonzero(np.append(True, bucket[sent][1:] != bucket[sent][:-1])[: len(sent)]), len(sent))
        found = {name: [] for name in ("bucket", "text", "sizes", "parts", "owners", "at")}
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = sent[a:b]
            sizes = windows[part] + width - 1
            found["bucket"].append(int(bucket[part[0]]))
            found["text"].append(block.data[_spread(at[part], sizes)].tobytes())
            found["sizes"].append(sizes.astype(np.uint8).tobytes())
            found["parts"].append(part_of[part].tobytes())
            found["owners"].append(owner[part].tobytes())
            found["at"].append(at[part].astype(np.int32).tobytes())
        later = np.stack([at[gone], windows[gone]]).astype(np.int32).tobytes()
        n = len(cuts) - 1
        columns = {name: pa.array(values, pa.int32() if name == "bucket" else pa.binary()) for name, values in found.items()}
        return pa.table({**columns, "block": pa.array([table["block"][0].as_py()] * n, pa.int64()), "gone": pa.array([later, *[b""] * (n - 1)][:n], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join([*table["text"].to_pylist(), bytes(8)]), np.uint8)
        sizes = np.frombuffer(b"".join(table["sizes"].to_pylist()), np.uint8).astype(np.int64)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        starts = np.cumsum(sizes) - sizes
        _, one, piece = np.unique(hash_words(data, starts, starts + sizes), return_index=True, return_inverse=True)
        least = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(least, piece, owners)
        # Pieces of one key are in one part. Small parts stay in the processor's cache.
        parts = np.frombuffer(b"".join(table["parts"].to_pylist()), np.uint8)[one]
        earliest = np.empty(len(data), np.int64)
        for part in np.unique(parts):
            chosen = np.flatnonzero(parts == part)
            chosen = chosen[np.argsort(starts[one[chosen]])]
            begin = starts[one[chosen]]
            begins, same = suffix_groups(data, begin, sizes[one[chosen]], width)
            holder = least[chosen[np.searchsorted(begin, begins, "right") - 1]]
            heads = np.flatnonzero(~same)
            earliest[begins] = np.repeat(np.minimum.reduceat(holder, heads), np.diff(np.append(heads, len(holder))))
        windows = sizes - width + 1
        taken = earliest[_spread(starts[one][piece], windows)] < np.repeat(owners, windows)
        # Answer with ranges of windows, by their place in the block.
        at = np.concatenate([np.frombuffer(x, np.int32) for x in table["at"].to_pylist()]).astype(np.int64)
        place, source = _spread(at, windows)[taken], np.repeat(np.repeat(np.arange(len(table)), [len(x) for x in table["sizes"].to_pylist()]), windows)[taken]
        new = np.flatnonzero(np.append(True, (place[1:] != place[:-1] + 1) | (source[1:] != source[:-1]))[: len(place)])
        ranges = np.stack([place[new], np.diff(np.append(new, len(place)))]).astype(np.int32)
        cuts = np.searchsorted(source[new], np.arange(len(table) + 1))
        seen = [ranges[:, a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table({"block": table["block"], "seen": pa.array(seen, pa.binary()), "gone": table["gone"].cast(pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("key", "ascending"), ("text", "ascending")]))
        data, bounds = utf8(table["text"])
        cover = np.zeros(len(data) + 1, np.int32)
        for packed in answers["seen"].to_pylist() + answers["gone"].to_pylist():
            at, windows = np.frombuffer(packed, np.int32).reshape(2, -1).astype(np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + windows + width - 1, -1)
        removed = np.cumsum(cover[:-1]) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        filled = bounds[:-1][np.diff(bounds) > 0]
        opens[filled] = removed[filled]
        total, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (removed, opens))
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer((bounds - total).astype(np.int64)), pa.py_buffer(data[~removed])])
        counts = {"n_bytes": np.diff(bounds), "n_removed": np.diff(total), "n_spans": np.diff(spans)}
        return pa.table({"row": table["row"], **{k: pa.array(v, pa.int64()) for k, v in counts.items()}, "kept": left.cast(pa.binary())})

    named = rows.groupBy("block").applyInArrow(name_parts, "bucket int, block long, keys binary, pieces binary")
    shared = named.groupBy("bucket").applyInArrow(find_shared, "block long, bucket int, shared binary")
    pieces = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send_pieces, "bucket int, text binary, sizes binary, parts binary, owners binary, at binary, block long, gone binary"
    )
    answers = pieces.groupBy("bucket").applyInArrow(match, "block long, seen binary, gone binary")
    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([rows.schema["row"], *counts, T.StructField("kept", T.BinaryType())])
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
