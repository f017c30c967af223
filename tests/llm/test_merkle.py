"""Merkle proofs against a plain version, on records made up for the test."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.merkle import prove_records, record_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings before and after on every level."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for leaf, i in enumerate(at):
            paths[leaf].append((runs[i // 16][: i % 16], runs[i // 16][i % 16 + 1 :]))
        level, at = [digest("".join(r)) for r in runs], [i // 16 for i in at]
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5000, None: 17, "": 1, "é": 16, "b": 300, **{f"s{i}": 2 for i in range(20)}}])
def test_proofs(spark, sizes):
    rows = [(i * 7 if i else None, g, digest(f"{g}{i}"), i % 5 == 0) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "id long, g string, leaf string, changed boolean").repartition(5)
    leaves = leaves.withColumn("claimed", F.when(F.col("changed"), F.sha2("leaf", 256)).otherwise(F.col("leaf"))).drop("changed")
    got = {(r.g, r.id): r for r in prove_records(leaves, "g", "id", block_levels=1).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for i, g, leaf, changed in rows:
        groups[g].append((i, leaf, changed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf, _ in groups[g]]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    for g, top in zip(names, above, strict=True):
        for (i, leaf, changed), path in zip(groups[g], trees[g][1], strict=True):
            folded = digest(leaf) if changed else leaf
            for before, after in path + top:
                folded = digest("".join(before) + folded + "".join(after))
            siblings = "".join("".join(before + after) for before, after in path + top)
            r = got[g, i]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, trees[g][0], root, digest(siblings))
            assert (r.folded_root, r.verified) == (folded, not changed)


def test_blocks_of_any_size_give_the_same_proofs(spark):
    leaves = spark.range(700).select("id", F.lit("g").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("leaf")).withColumn("claimed", F.col("leaf"))
    small, large = (prove_records(leaves, "g", "id", block_levels=n) for n in (1, 3))
    assert sorted(small.collect()) == sorted(large.collect()) and small.where("verified").count() == 700


def test_repeated_keys_and_an_empty_table(spark):
    leaves = spark.createDataFrame([(1, "g", digest(x), digest(x)) for x in "abca"], "id long, g string, leaf string, claimed string")
    assert [r.verified for r in prove_records(leaves, "g", "id").collect()] == [True] * 4
    assert prove_records(leaves.limit(0), "g", "id").count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a long, b string, c string, d string").select(record_digest(*map(F.col, "abcd"))).first()
    assert row[0] == digest("2:12-3:é:0:")
