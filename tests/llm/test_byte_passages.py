"""Repeated byte strings against a plain search, on texts made up for the test."""

from hashlib import sha256

import numpy as np
import pytest

from cohortlab.llm import byte_passages
from cohortlab.llm.byte_passages import remove_repeated_strings, suffix_groups


def test_suffixes_are_sorted():
    draw = np.random.default_rng(3)
    strings = [bytes(draw.integers(97, 99, draw.integers(16, 40)).tolist()) for _ in range(60)] + [b"a" * 40, b"a" * 30]
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes) - sizes
    begins, same = suffix_groups(data, starts, sizes, 16)
    owner = np.searchsorted(starts, begins, "right") - 1
    found = [strings[o][b - starts[o] :] for o, b in zip(owner, begins, strict=True)]
    assert found == sorted(s[i:] for s in strings for i in range(len(s) - 15))
    assert same.tolist() == [i > 0 and found[i][:16] == found[i - 1][:16] for i in range(len(found))]


@pytest.mark.parametrize("crowded, block", [(1000, 4 << 20), (2, 3000)])
def test_repeated_strings(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(byte_passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(byte_passages, "BUCKET_BYTES", 2 * block)
    draw = np.random.default_rng(4)

    def prose(n):
        return "".join(draw.choice(list("abcdefghij klmno é日"), n))

    common, page = prose(80), prose(900)
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "ab" * 400, "ab" * 500, page, page, page[:400] + "!" + page[400:], "日本" * 40]
    texts += [prose(int(draw.integers(0, 150))) + common + prose(int(draw.integers(0, 150))) for _ in range(25)] + [prose(60_000), common[:49], common[1:60]]
    rows = [(int(i) if i % 9 else None, t, i) for i, t in enumerate(texts, 1)] + [(2, page, 0), (2, page, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans int").withColumnRenamed("n_spans", "number")
    owner = {}
    for key, text, _ in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - 49):
            window, key = raw[at : at + 50], float("inf") if key is None else key
            owner[window] = min(owner.get(window, key), key)
    want = []
    for key, text, number in rows:
        raw, gone = (text or "").encode(), set()
        for at in range(len(raw) - 49):
            if owner[raw[at : at + 50]] < (float("inf") if key is None else key):
                gone.update(range(at, at + 50))
        spans = sum(i - 1 not in gone for i in gone)
        want.append((number, key, len(raw), len(gone), spans, sha256(bytes(b for i, b in enumerate(raw) if i not in gone)).hexdigest()))
    got = remove_repeated_strings(docs, crowded=crowded).collect()
    assert sorted((r.number, r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).hexdigest()) for r in got) == sorted((n, k or 0, *rest) for n, k, *rest in want)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(docs).count() == 0


def test_a_string_common_to_many_blocks_is_not_multiplied(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(byte_passages, "BLOCK_BYTES", 100)
    draw = np.random.default_rng(5)
    common, letters = "one and the same sentence stands in each and every one of these texts", list("abcdefghijklmnopqrstuvwxyz")
    texts = ["".join(draw.choice(letters, 40)) + common + "".join(draw.choice(letters, 40)) for _ in range(2000)]
    folder, sort = str(tmp_path), suffix_groups

    def noting(data, starts, sizes, width):
        with open(f"{folder}/{starts[0]}-{sizes.sum()}-{id(data)}", "w") as note:
            note.write(str(sizes.sum()))
        return sort(data, starts, sizes, width)

    monkeypatch.setattr(byte_passages, "suffix_groups", noting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert remove_repeated_strings(docs).where("n_removed > 0").count() == 1999
    # Pieces of a text overlap.
    assert 0 < sum(int(note.read_text()) for note in tmp_path.iterdir()) < 2 * sum(map(len, texts))
