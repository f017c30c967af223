"""Periodic stretches against a plain search, on texts made up for the test."""

import re
from hashlib import sha256

import numpy as np

from cohortlab.llm.periodic_runs import collapse_repetition, find_runs, nearest
from cohortlab.llm.queries import describe_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, period, length)`` of every maximal run, period by period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(words[at : at + length - p] == words[at + p : at + length] for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, period, length))
            at = end + 1 if end == at else end
    return sorted(found)


def test_runs_of_random_words():
    draw = np.random.default_rng(5)
    for _ in range(300):
        docs = []
        for n in draw.integers(0, 70, draw.integers(1, 5)):
            words = draw.integers(0, draw.integers(1, 5), n).tolist()
            start, period = (int(draw.integers(0, n)), int(draw.integers(1, 9))) if n else (0, 1)
            docs.append([words[i] if i < start or draw.random() < 0.01 else words[start + (i - start) % period if start + period < n else i] for i in range(n)])
        first = np.cumsum([0, *map(len, docs)])
        start, length, period = find_runs(np.array(sum(docs, []), np.uint64), first)
        want = [(s + first[i], p, n) for i, d in enumerate(docs) for s, p, n in plain_runs(d)]
        assert list(zip(start, period, length, strict=True)) == want


def test_nearest_occurrences():
    draw = np.random.default_rng(6)
    values = draw.permutation(100)
    low = draw.integers(0, 90, 200)
    high = low + draw.integers(1, 10, 200)
    at = values[draw.integers(low, high)]
    below, above = nearest(values, low, high, at)
    for i in range(200):
        part = values[low[i] : high[i]]
        assert below[i] == max(part[part < at[i]], default=-1) and above[i] == min(part[part > at[i]], default=-1)


def test_documents(spark):
    texts = [None, "", " \n ", "word", "la " * 9 + "end", "x  a b\na b a b a b a\ty", "a b " * 3, "é日 👍 " * 50, " ".join(map(str, range(30_000))), "p q r " * 40_000]
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1) for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, runs int")
    got = collapse_repetition(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 3, 120_000)] * (r.text[0] == "p")
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_repetition(docs.limit(0)).count() == 0


def test_description_of_runs(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "x " + "b c " * 4 + "y " + "d " * 8), (2, None)], "doc_id long, text string")
    found, none = sorted(describe_runs(docs).collect())
    listed = "0,6,1\n7,8,2\n16,8,1\n"
    assert found[:6] == (1, 3, 7, 8, 2, 4000)
    assert found.runs_sha256 == sha256(listed.encode()).hexdigest()
    assert found.collapsed_sha256 == sha256(b"a x b c y d").hexdigest()
    assert none[:6] == (2, 0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256 == sha256(b"").hexdigest()
