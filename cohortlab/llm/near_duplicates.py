"""Links documents whose word n-gram sets have a high Jaccard similarity, by a prefix-tree join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.words import (
    LOWER,
    NOT_SPACE,
    document_key,
    from_planes,
    hash_words,
    mix,
    slices,
    split_words,
    to_planes,
    utf8,
    whole_windows,
    window_hashes,
)
from cohortlab.session import materialize, ship_kernels

BUCKETS_PER_PARTITION = 4
SPARE_SHARE = 2


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct lower-cased word n-grams.

    A text of fewer words has its whole sequence as one n-gram; one without words has none.
    """
    data, bounds = utf8(texts)
    data = LOWER.take(data)
    starts, ends, first = split_words(data, bounds, NOT_SPACE)
    words = hash_words(data, starts, ends)
    at, document = whole_windows(first, n)
    hashes = window_hashes(words, n)[at] if len(at) else np.zeros(0, np.uint64)
    cuts = np.searchsorted(document, np.arange(len(first)))
    sets = []
    for i, count in enumerate(np.diff(first).tolist()):
        if count >= n:
            part = np.sort(hashes[cuts[i] : cuts[i + 1]])
            fresh = np.ones(len(part), bool)
            fresh[1:] = part[1:] != part[:-1]
            sets.append(part[fresh])
        elif count:
            sets.append(window_hashes(words[first[i] : first[i + 1]], count))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_name(hashes: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


class _Levels:
    """Signatures of which any two sets of similarity ``percent`` / 100 share at least one.

    Sets are put in size classes so that similar sets are in the same or in neighbouring ones.
    For a pair of classes the hash range is cut into more parts than two similar sets can
    have differing n-grams. At most that many parts differ, so of the parts that hold at least m
    n-grams one is the same in both sets, if there are more of them than that. Each set signs the
    content of its fullest parts, with m as large as this allows; ties in m are signed too, so no pair is missed.
    """

    def __init__(self, percent: int):
        self.percent, self.limits = percent, [1]

    def grow(self, size: int) -> None:
        while len(self.limits) < 3 or self.limits[-3] <= size:
            self.limits.append(self.limits[-1] * 100 // self.percent + 1)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        size = len(hashes)
        self.grow(size)
        level = int(np.searchsorted(self.limits, size, "right")) - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
        found = []
        for k in (level - 1, level):
            if k < 0:
                continue
            # Two sets of a and b n-grams, p % alike, differ in at most (a + b)(100 - p) / (100 + p) of them.
            most = (self.limits[k + 1] + self.limits[k + 2] - 2) * (100 - self.percent) // (100 + self.percent)
            if not most:
                continue  # only equal sets are similar here, and those share their name
            parts = most + 2 + most // SPARE_SHARE
            edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [size]])
            held = np.diff(cuts)
            least = np.partition(held, parts - most - 1)[parts - most - 1]
            signed = np.flatnonzero(held >= least)
            content = sums[cuts[signed + 1]] - sums[cuts[signed]]
            found.append(mix(content + mix((signed + (k << 32)).astype(np.uint64))))
        # Short signatures shuffle less; two that clash by chance only cost a comparison.
        return np.concatenate(found) & ~np.uint64(0xFFFF) if found else np.zeros(0, np.uint64)


def _in_turn(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Sets as sorted ranks in one global order: n-grams of many sets first, so that paths are shared."""
    every = np.concatenate(sets)
    values, index, counts = np.unique(every, return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.lexsort((values, -counts))] = np.arange(len(values))
    cuts = np.cumsum([0, *map(len, sets)])
    return [np.sort(rank[index[cuts[i] : cuts[i + 1]]]) for i in range(len(sets))]


class PrefixTree:
    """Rank sequences in a trie whose nodes are the runs between branches, in level order."""

    def __init__(self, sequences: list[np.ndarray]):
        order = sorted(range(len(sequences)), key=lambda i: sequences[i].astype(">u4").tobytes())
        edges, parent, level, leaf = [], [], [], []
        smallest, longest = [], []
        path: list[tuple[int, int]] = []  # (node, depth at its end) from the root to the last leaf

        def node(edge, above, of):
            edges.append(edge)
            parent.append(above)
            level.append(level[above] + 1 if above >= 0 else 0)
            leaf.append(of)
            return len(edges) - 1

        # A first pass finds where neighbours branch; each branch depth of a path becomes a node end.
        common = [0]
        for a, b in zip(order, order[1:], strict=False):
            x, y = sequences[a], sequences[b]
            n = min(len(x), len(y))
            differ = np.flatnonzero(x[:n] != y[:n])
            common.append(int(differ[0]) if len(differ) else n)
        common.append(0)
        for place, i in enumerate(order):
            while path and path[-1][1] > common[place]:
                path.pop()
            # Depths at which later sequences leave this one, nearest to the root first.
            stops, least = [], len(sequences[i]) + 1
            for c in common[place + 1 :]:
                if c < least:
                    stops.append(c)
                    least = c
                if c <= common[place]:
                    break
            above, depth = path[-1] if path else (-1, 0)
            for stop in reversed(stops):
                if stop > depth:
                    above = node(sequences[i][depth:stop], above, -1)
                    depth = stop
                    path.append((above, depth))
            node(sequences[i][depth:], above, i)
        self.parent, self.leaf = np.array(parent), np.array(leaf)
        self.lengths = np.array([len(e) for e in edges])
        self.tokens = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        size = np.array([len(s) for s in sequences])
        smallest = np.where(self.leaf >= 0, size[self.leaf], np.iinfo(np.int64).max)
        longest = np.where(self.leaf >= 0, size[self.leaf], 0)
        depth = self.lengths.copy()
        for n in range(len(edges)):
            if parent[n] >= 0:
                depth[n] += depth[parent[n]]
        for n in range(len(edges) - 1, -1, -1):
            if parent[n] >= 0:
                smallest[parent[n]] = min(smallest[parent[n]], smallest[n])
                longest[parent[n]] = max(longest[parent[n]], longest[n])
        self.smallest, self.longest, self.depth = smallest, longest, depth
        # The rank that ends each node's path: what follows it in any sequence is larger.
        ends = np.full(len(edges), -1)
        for n in range(len(edges)):
            ends[n] = edges[n][-1] if len(edges[n]) else (ends[parent[n]] if parent[n] >= 0 else -1)
        self.ends = ends
        by_parent = np.argsort(self.parent, kind="stable")
        self.children = by_parent
        self.child_cuts = np.searchsorted(self.parent[by_parent], np.arange(-1, len(edges) + 1))

    def similar(self, query: np.ndarray, held: np.ndarray, percent: int) -> np.ndarray:
        """Sequences with 100 * intersection >= percent * union. ``held`` marks the query's ranks."""
        found = []
        at = self.children[self.child_cuts[0] : self.child_cuts[1]]
        shared = np.zeros(len(at), np.int64)
        while len(at):
            lengths = self.lengths[at]
            total = int(lengths.sum())
            offset = np.concatenate([[0], np.cumsum(lengths)])
            places = np.arange(total) + np.repeat(self.starts[at] - offset[:-1], lengths)
            hits = np.concatenate([[0], np.cumsum(held[self.tokens[places]])])
            shared = shared + hits[offset[1:]] - hits[offset[:-1]]
            # What can still be shared below: no more than either side has left after this node.
            left = np.minimum(self.longest[at] - self.depth[at], len(query) - np.searchsorted(query, self.ends[at], "right"))
            alive = (shared + left) * (100 + percent) >= percent * (len(query) + self.smallest[at])
            at, shared = at[alive], shared[alive]
            is_leaf = self.leaf[at] >= 0
            found.append(self.leaf[at[is_leaf]])
            at, shared = at[~is_leaf], shared[~is_leaf]
            lo, hi = self.child_cuts[at + 1], self.child_cuts[at + 2]
            counts = hi - lo
            offset = np.concatenate([[0], np.cumsum(counts)])
            at = self.children[np.arange(offset[-1]) + np.repeat(lo - offset[:-1], counts)]
            shared = np.repeat(shared, counts)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def spanning_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever similar pairs connect, as positions in ``left + right``.

    With ``right`` only pairs across the two lists count. Links inside a component that is
    already connected are left out, so a group of copies gives one link a copy.
    """
    both = _in_turn(left + (right or []))
    offset = len(left) if right else 0
    tree = PrefixTree(both[offset:])
    top = list(range(len(both)))

    def root(i):
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    held = np.zeros(1 + max((int(s[-1]) for s in both if len(s)), default=0), np.int64)
    links = []
    for i in range(len(left)):
        held[both[i]] = 1
        for j in tree.similar(both[i], held, percent).tolist():
            a, b = root(i), root(j + offset)
            if a != b:
                top[max(a, b)] = min(a, b)
                links.append((i, j + offset))
        held[both[i]] = 0
    return links


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90, group_size: int = 400) -> DataFrame:
    """Connect documents whose sets of lower-cased word n-grams are ``percent`` % alike or more.

    Returns ``key`` (``doc_id``, or a hash of the text where that is null), ``n_shingles`` (size
    of the set) and ``component_id`` (smallest key reachable over links, the own included) for each row.
    Rows that share an id are separate documents; ``text_hash`` tells them apart, and ``component_hash`` is that of
    the row behind ``component_id``, the smallest if there are several.
    Null, empty and blank texts have no n-grams and are linked with nothing. An empty table gives an
    empty result. Sets are compared through 64-bit hashes of their n-grams.

    How it runs: equal sets are one node from the start, however many copies there are. Nodes
    that share a signature (see ``_Levels``) are gathered into groups; every similar pair is
    in one group or more. Each group is joined in a prefix tree. A group of more than ``group_size`` nodes is cut
    into parts, and each pair of parts is a task of its own.
    """
    ship_kernels()
    spark = docs.sparkSession
    # A row is known by its key and a hash of its text, as ids can repeat with different texts.
    texts = docs.select(document_key().alias("key"), F.xxhash64("text").alias("text_hash"), F.col("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("text_hash"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
                ],
                ["key", "text_hash", "n_shingles", "node"],
            )

    documents = materialize(texts.mapInArrow(measure, "key long, text_hash long, n_shingles long, node long"))
    firsts = documents.where("node is not null").groupBy("node").agg(F.min(F.struct("key", "text_hash")).alias("first")).select("node", "first.*")

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (partitions * BUCKETS_PER_PARTITION - 1).bit_length())

    def hub_edges(signatures: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted signatures with the smallest node of each, and distinct edges from it to the others."""
        order = np.lexsort((nodes, signatures))
        signatures, nodes = signatures[order], nodes[order]
        new = np.ones(len(nodes), bool)
        new[1:] = signatures[1:] != signatures[:-1]
        hubs = nodes[new][np.cumsum(new) - 1] if len(nodes) else nodes
        edges = np.stack([hubs, nodes], 1)[hubs != nodes]
        return signatures[new], nodes[new], np.unique(edges, axis=0)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _Levels(percent)
        for batch in slices(batches, limit=24 << 20):
            signatures, nodes, known = [], [], set()
            for piece in slices(iter([batch])):
                for hashes in shingle_sets(piece.column("text"), n):
                    if len(hashes) and (name := set_name(hashes)) not in known:
                        known.add(name)
                        signatures.append(levels.of(hashes))
                        nodes.append(np.full(len(signatures[-1]), name, np.int64))
            if not signatures:
                continue
            signatures, nodes, edges = hub_edges(np.concatenate(signatures), np.concatenate(nodes))
            cuts = np.searchsorted(signatures, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            cuts = np.append(cuts, len(signatures))
            used = np.flatnonzero(np.diff(cuts))
            packed = [(int(b), to_planes(signatures[cuts[b] : cuts[b + 1]]), nodes[cuts[b] : cuts[b + 1]].tobytes(), b"") for b in used]
            if len(edges):
                packed.append((int(edges[0, 0]) & ((1 << bits) - 1), b"", b"", edges.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*packed, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)] if packed else [pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary(), pa.binary())],
                ["bucket", "signatures", "nodes", "edges"],
            )

    def meet(table: pa.Table) -> pa.Table:
        signatures = np.concatenate([from_planes(x) for x in table["signatures"].to_pylist()])
        nodes, known = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("nodes", "edges"))
        found, known = hub_edges(signatures, nodes)[2], np.unique(known.reshape(-1, 2), axis=0)
        edges = np.concatenate([found, known])
        return pa.table({"hub": edges[:, 0], "node": edges[:, 1], "inner": np.arange(len(edges)) >= len(found)})

    sent = texts.mapInArrow(sign, "bucket int, signatures binary, nodes binary, edges binary")
    # A signature's group is named by its smallest node. Scans have put nodes behind the smallest of their own
    # batch; those follow it into the groups that it joined.
    edges = materialize(sent.groupBy("bucket").applyInArrow(meet, "hub long, node long, inner boolean").distinct())
    joined = edges.where("not inner").select(F.col("hub").alias("component"), F.col("node").alias("hub"))
    followed = edges.where("inner").join(joined, "hub").select("component", "node")
    direct = edges.select(F.col("hub").alias("component"), F.explode(F.array("hub", "node")).alias("node"))
    groups = _merged(materialize(direct.unionByName(followed).distinct()))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / group_size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = groups.join(sizes, "component").join(firsts, "node").select("component", "node", "key", "text_hash", "parts", part.alias("part"))
    row = ["key", "text_hash"]
    wanted = members.join(texts.dropDuplicates(row) if _repeats(documents) else texts, row)
    tasks = wanted.select(
        "component", "node", "text", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "text")

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        part, nodes = table["part"].to_numpy(), table["node"].to_numpy()
        sets = shingle_sets(table["text"], n)
        left = np.flatnonzero(part == i)
        right = np.flatnonzero(part == j) if i != j else left[:0]
        places = np.concatenate([left, right])
        links = spanning_links([sets[k] for k in left], [sets[k] for k in right] if i != j else None, percent) if i == j or len(right) else []
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[places[links[:, 0]]], "b": nodes[places[links[:, 1]]]})

    linked = connected_components(tasks.groupBy("component", "i", "j").applyInArrow(join, "a long, b long"))
    # Smallest key by component, handed back to every node, then to every document of that node.
    named = firsts.join(linked, "node", "left").select("node", "key", "text_hash", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min(F.struct("key", "text_hash")).alias("least"))
    named = named.join(least, "component").select("node", F.col("least.key").alias("component_id"), F.col("least.text_hash").alias("component_hash"))
    alone = documents.where("node is null").withColumns({"component_id": F.col("key"), "component_hash": F.col("text_hash")})
    return documents.where("node is not null").join(named, "node").unionByName(alone).drop("node")


def _merged(groups: DataFrame) -> DataFrame:
    """Join groups that share most of their nodes, as those of one set of near copies do.

    A group goes to the first group that holds its smallest node, if that holds three quarters of its nodes.
    No two nodes that shared a group are parted.
    """
    parents = groups.where("component < node").groupBy("node").agg(F.min("component").alias("parent"))
    moved = groups.join(parents.withColumnRenamed("node", "component"), "component")
    there = groups.select(F.col("component").alias("parent"), "node", F.lit(1).alias("there"))
    shared = moved.join(there, ["parent", "node"], "left").groupBy("component", "parent").agg(F.count("*").alias("n"), F.count("there").alias("both"))
    named = connected_components(shared.where("4 * both >= 3 * n").select(F.col("component").alias("a"), F.col("parent").alias("b")))
    named = named.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return materialize(groups.join(named, "component", "left").select(F.coalesce("merged", "component").alias("component"), "node").distinct())


def _repeats(documents: DataFrame) -> bool:
    """Whether some key stands in more than one row of the same text."""
    return bool(documents.groupBy("key", "text_hash").count().where("count > 1").limit(1).count())
