"""Document operators against plain Python versions, on small tables with odd rows made up for the test."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortlab.llm.contamination import benchmark_overlap
from cohortlab.llm.filters import drop_documents
from cohortlab.llm.fingerprints import as_text, compare_with_edits, fingerprints, likeness
from cohortlab.llm.main_text import best_stretch, extract_main_text, learn_tag_costs, main_text
from cohortlab.llm.near_duplicates import similar_documents
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.passages import remove_repeated_passages
from cohortlab.llm.token_counts import count_tokens
from cohortlab.llm.warc import read_archives, read_records, write_archives
from cohortlab.session import scratch_folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("abcdefghiklmnoprstué"), draw.integers(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and null, empty, blank, very long and non-ASCII texts."""
    base, shared = prose(1, 120), prose(2, 30)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (5, 60, 119)]
    many = [" ".join(prose(10 + i, 40) + shared + prose(30 + i, 20)) for i in range(6)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "x" * 5000, "a a " * 40, "naïve   text  with　gaps<|endoftext|>end", "日本語 テキスト 👍🏽"]
    return [" ".join(base), " ".join(base).upper(), "\n".join(base), *near, *many, *odd, " ".join(prose(99, 9000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)


def by_id(df, key="key"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages(docs, texts):
    got, seen = by_id(remove_repeated_passages(docs, width=20), "doc_id"), set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        row = got[i * 3]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert (row.text is None) == (text is None)
        assert (row.text or "").split(" ") == (text or "").split(" ") if not gone else re.findall(r"[^\x20\x09-\x0D]+", row.text) == [w for k, w in enumerate(words) if k not in gone]


@pytest.mark.parametrize("n,percent,size", [(3, 90, 400), (5, 80, 2)])
def test_similar_documents(docs, texts, n, percent, size):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    top = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    top[i] = top[j] = min(top[i], top[j])
    got = by_id(similar_documents(docs, n, percent, group_size=size))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {i * 3: (len(s), top[i] * 3) for i, s in enumerate(sets)}


def test_benchmark_overlap(spark, docs, texts):
    shared = prose(2, 30)
    items = [(1, " ".join(shared[3:17])), (2, "ONE"), (10, " ".join(prose(500, 30))), (3, None), (4, ""), (None, "one"), (5, "two; words!")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    got = by_id(benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(10, len(p))
            windows = {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} if p and item else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item))
        row = got[i * 3]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
    empty = spark.createDataFrame([], "item_id long, text string")
    assert all(r.n_hit == 0 for r in benchmark_overlap(docs, empty).collect())


def test_fingerprints(docs, texts):
    a, b = " ".join(prose(7, 400)), " ".join(prose(8, 400))
    first, moved, other, empty = fingerprints([a.encode(), ("shifted by some words " + a).encode(), b.encode(), b""])
    assert likeness(first[None], moved[None])[0] > 0.8 and likeness(first[None], other[None])[0] < 0.1
    assert likeness(empty[None], empty[None])[0] == 1 and likeness(empty[None], first[None])[0] == 0
    got = by_id(compare_with_edits(docs))
    for i, text in enumerate(texts):
        assert got[i * 3].n_chars == len(text or "")
        assert got[i * 3].fingerprint == as_text(fingerprints([(text or "").encode()]))[0]


def test_token_counts_and_packing_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words, raw = f"{folder}/word_bpe_49k.json", f"{folder}/byte_bpe_50k.json"
    wanted = Tokenizer.from_file(words).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = by_id(count_tokens(docs, words))
    assert [got[i * 3].n_tokens for i in range(len(texts))] == [len(e.ids) for e in wanted]
    ids = [np.array([*e.ids, 0], "<u4") for e in Tokenizer.from_file(raw).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, raw).collect():
        pieces[r.key].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(b"".join(p for _, p in sorted(pieces[i * 3])) == e.tobytes() for i, e in enumerate(ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end.bit_count() == 1


def test_main_text(spark):
    assert best_stretch([1, -5, 3, 2, -1, 4, -9, 2]) == (2, 6) and best_stretch([-1.0]) == (0, 0)
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site name</header><nav><a href=x>Menu</a></nav>
      <div class="ad">Buy this now</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>
      line.<p>Second &eacute; line.<aside>See also</aside></article><div id='comments'><p>A reader says much more than the text did</div><footer>End</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page.replace("article", "div")), (5, "<p>cut <b")], "page_id long, html string")
    got = by_id(extract_main_text(pages, learn_tag_costs(pages)), "page_id")
    assert got[1].text == got[4].text == "A & B\nFirst bold line.\nSecond é line."
    assert (got[2].text, got[3].text, got[5].text) == ("", "", "cut")


@pytest.mark.parametrize("attributes", ['style="overflow:hidden"', 'class="overflow-hidden"', 'aria-hidden="false"', "data-hidden=1", 'title="display:none"'])
def test_main_text_reads_what_only_mentions_hidden(attributes):
    assert main_text(f"<div {attributes}><p>The text itself</p></div>", {}) == "The text itself"


@pytest.mark.parametrize("attributes", ["hidden", 'hidden=""', "aria-hidden=true", 'style="color:red; display : none"'])
def test_main_text_leaves_out_hidden_elements_without_an_article(attributes):
    assert main_text(f"<p>Seen</p><div {attributes}>Not seen by anyone at all</div>", {}) == "Seen"
    assert main_text(f"<div {attributes}><article>Shown by a script</article></div>", {}) == "Shown by a script"


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "comments-open", "sidebar"])
def test_main_text_keeps_wrappers_of_the_article(name):
    inner = """<article><header class="entry-header"><h1>Title of the text</h1></header><div class="share-text">Some words of text</div><div class="share-links">Tell all</div></article>
      <aside><article>A teaser</article></aside><div id="comments"><article class="comment-body">A reader says far more than the text did</article></div>"""
    assert main_text(f'<body><header>Site</header><div class="{name}">{inner}</div></body>', {}) == "Title of the text\nSome words of text"


def test_main_text_keeps_most_words_of_a_page_without_an_article():
    page = """<form id="page"><div class="main-menu"><a href=1>One of many links</a> <a href=2>and one more of them</a></div>
      <div class="has-sidebar"><p>Some words of text</p><div class="sidebar">Far more words than in the text</div></div></form>"""
    assert main_text(page, {}) == "Some words of text"
    assert main_text(page.replace("Far more words than in the text", "Few"), {}) == "Some words of text"


def test_archives_round_trip(spark):
    long = "<p>" + "ü text " * 40
    rows = [(5, "http://a/", long), (2, None, long), (9, "http://b/\r\nX: y", long), (3, "u", "short"), (4, "u", "short"), (7, "u", None), (8, "u", "a\r\n\r\nWARC/1.1\r\n" * 20)]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_folder(spark, "archive-test"))
    got = by_id(read_archives(archives), "page_id")
    assert {k: r.refers_to for k, r in got.items()} == {5: 2, 9: 2, 2: None, 3: None, 4: None, 7: None, 8: None}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload is None if got[page_id].refers_to else bytes(got[page_id].payload) == data
    assert sum(len(list(read_records(r.archive))) for r in archives.collect()) == len(rows)


def test_drop_documents_and_empty_tables(spark, docs):
    assert drop_documents(docs, spark.createDataFrame([(0,), (3,), (None,)], "k long")).count() == docs.count() - 2
    none = docs.limit(0)
    for result in (remove_repeated_passages(none), similar_documents(none), compare_with_edits(none)):
        assert result.count() == 0


def test_fingerprints_of_short_texts_survive_an_edit():
    texts = ["Visits start at nine in the clinic.", "A short note on blood pressure", "see below", "Please bring your form to the next visit."]
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, texts[1:] + texts[:1], strict=True)]
    own, other = (fingerprints([t.encode() for t in ts]) for ts in (texts, edited))
    assert (likeness(own, other) > likeness(own, np.roll(own, -1, axis=0))).all()
