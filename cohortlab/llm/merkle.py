"""Merkle trees over the records of a dataset: one root to publish, and a proof for every record."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import materialize, ship_kernels

FANOUT_BITS = 4
PATH = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record in hex. Each field counts as its length in bytes, a colon and its text; null as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their rank within ``tree`` by ``order`` from 0, and ``n``, the size of the tree.

    Rows are sorted over all tasks by range, so one large tree takes many of them. What tells a task's first
    rank is a table of one row for each task and tree.
    """
    rows = materialize(rows)
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(ranged.withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    before = F.sum("here").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n"))
    return rows.join(parts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _levels(leaves: list[str], most: int | None) -> list[list[str]]:
    """All levels of the tree over ``leaves``: up to a single node or, where given, ``most`` levels above them."""
    levels, fanout = [leaves], 1 << FANOUT_BITS
    while len(levels[-1]) > 1 if most is None else len(levels) <= most:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + fanout]).encode()).hexdigest() for i in range(0, len(last), fanout)])
    return levels


def _height(n: int, block_levels: int) -> int | None:
    """How many levels a block of a tree of ``n`` leaves has: all of a small tree, else the same for each block."""
    return None if n <= 1 << FANOUT_BITS * block_levels else block_levels


def _exchange(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, node, n, digest)`` with ``top``, the root of their tree, and ``path``, the siblings on the way there.

    A butterfly: in each round, nodes whose numbers differ in one digit only swap the roots of the subtrees
    they have so far, and each of them hashes the common ancestor itself. So a group never holds more than one run of
    siblings, and no second pass has to carry proofs down. Where the last subtree of a level is short, its nodes also answer
    for those that it lacks.
    """
    nodes = materialize(nodes.withColumn("path", F.array().cast(PATH)))
    most, level = nodes.agg(F.max("n")).first()[0] or 0, 0
    while most > 1 << level:
        width = 1 << level
        subtree, lane = F.shiftright("node", level), F.col("node").bitwiseAND(F.lit(width - 1))
        held = F.least(F.lit(width), F.col("n") - F.shiftleft(subtree, level))
        lanes = F.when(F.col("n") > width, F.sequence(lane, F.lit(width - 1).cast("long"), held)).otherwise(F.array(lane))
        dealt = nodes.withColumn("subtree", subtree).withColumn("own", lane).withColumn("lane", F.explode(lanes))
        group = Window.partitionBy("tree", F.shiftright("subtree", FANOUT_BITS), "lane")
        dealt = dealt.withColumn("run", F.sort_array(F.collect_list(F.struct("subtree", "digest")).over(group))).where("lane = own")
        step = F.expr(
            "struct(array_join(transform(filter(run, x -> x.subtree < subtree), x -> x.digest), '') as before,"
            " array_join(transform(filter(run, x -> x.subtree > subtree), x -> x.digest), '') as after)"
        )
        climbs = F.col("n") > width
        nodes = dealt.select(
            "tree",
            "node",
            "n",
            F.when(climbs, F.sha2(F.array_join(F.col("run.digest"), ""), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(climbs, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"),
        )
        level += FANOUT_BITS
    return nodes.withColumnRenamed("digest", "top")


def prove_records(leaves: DataFrame, group: str, key: str, block_levels: int = 3) -> DataFrame:
    """Build the tree over ``leaves`` and check each record of a copy against it.

    ``leaves`` holds ``group``, ``key``, ``leaf`` (the digest of the published record) and ``claimed`` (that of the
    copy). Leaves of a group ascend by ``key``; every 16 neighbours share a parent, whose digest is that of
    their digests in a row, until one is left. The roots of the groups, ordered by group, are joined the same way.
    Returns ``group``, ``key``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (a digest of all
    siblings on the way up), ``folded_root`` (what the copy's digest and the siblings lead to) and ``verified``.

    A null group is a group of its own and comes first, as do null keys; rows of one key are ordered by digest.
    An empty table gives an empty result.

    Leaves are shuffled as digests, never as texts, and hashed in blocks of 16 to the power of ``block_levels``. Blocks then swap their roots (:func:`_exchange`),
    and so do the groups.
    """
    ship_kernels()
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col(key).alias("key"), "leaf", "claimed")
    rows = _numbered(rows, "key", "leaf", "claimed")
    bits = FANOUT_BITS * block_levels
    rows = rows.withColumn("node", F.shiftright("place", bits))

    def root_of(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        n = table["n"][0].as_py()
        top = _levels(table["leaf"].to_pylist(), _height(n, block_levels))[-1][0]
        return pa.table({"tree": table["tree"][:1], "node": table["node"][:1], "n": pa.array([-(-n >> bits)]), "digest": [top]})

    blocks = _exchange(rows.groupBy("tree", "node").applyInArrow(root_of, "tree string, node long, n long, digest string"))
    blocks = materialize(blocks)
    groups = blocks.where("node = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    groups = _numbered(groups, "name").withColumnRenamed("place", "node")
    tops = _exchange(groups.select("tree", "node", "n", "digest")).select("node", F.col("top").alias("root"), F.col("path").alias("above"))
    tops = groups.join(tops, "node").select(F.col("name").alias("tree"), "root", "above")
    blocks = blocks.join(tops, "tree").select("tree", "node", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path"))

    def prove(table: pa.Table, block: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = _levels(table["leaf"].to_pylist(), _height(table["n"][0].as_py(), block_levels))
        above = [(s["before"].encode(), s["after"].encode()) for s in block["path"][0].as_py()]
        fanout, proofs, folded = 1 << FANOUT_BITS, [], []
        for i, claimed in enumerate(table["claimed"].to_pylist()):
            if i % fanout == 0:
                # Neighbours share all siblings but those of the lowest level.
                run = "".join(levels[0][i : i + fanout]).encode()
                shared, at = [], i >> FANOUT_BITS
                for level in levels[1:-1]:
                    first = at - at % fanout
                    shared.append(("".join(level[first:at]).encode(), "".join(level[at + 1 : first + fanout]).encode()))
                    at >>= FANOUT_BITS
                shared += above
            node, steps = claimed, shared
            if len(levels) > 1:
                cut = 64 * (i % fanout)
                steps = [(run[:cut], run[cut + 64 :]), *shared]
            proofs.append(sha256(b"".join(x for pair in steps for x in pair)).hexdigest())
            for before, after in steps:
                node = sha256(before + node.encode() + after).hexdigest()
            folded.append(node)
        every = pa.array([0] * len(table), pa.int64())
        return pa.table(
            {
                "tree": table["tree"],
                "key": table["key"],
                "leaf": table["leaf"],
                "subroot": block["subroot"].take(every),
                "root": block["root"].take(every),
                "proof_sha256": proofs,
                "folded_root": folded,
            }
        )

    digests = [T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    schema = T.StructType([rows.schema["tree"], rows.schema["key"], *digests])
    proven = rows.groupBy("tree", "node").cogroup(blocks.groupBy("tree", "node")).applyInArrow(prove, schema)
    name = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return proven.select(
        name.alias(group), F.col("key").alias(key), *[f.name for f in digests], (F.col("folded_root") == F.col("root")).alias("verified")
    )
