"""Near-exact search against a plain scan, and refreshes of its index, on records made up for the test."""

import random

import pytest

from cohortlab.operators.search import excerpt, nearly_contains, trigram_postings
from cohortlab.plans import queries
from cohortlab.plans.search_index import build_search_index, search_site
from cohortlab.session import scratch_folder
from cohortlab.sources.published import read_published

MARKED = "<mark class='search-match'>{}</mark>"


def distance_within(text: str, query: str) -> int:
    """Edits between ``query`` and the stretch of ``text`` nearest to it."""
    row = list(range(len(query) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for i, wanted in enumerate(query, 1):
            new.append(min(row[i - 1] + (char != wanted), row[i] + 1, new[i - 1] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_nearly_contains():
    draw = random.Random(1)
    for _ in range(3000):
        text, query = ("".join(draw.choices("abc", k=draw.randint(low, high))) for low, high in ((0, 60), (1, 25)))
        for edits in (0, 1, 2, 3):
            if edits < len(query):
                assert nearly_contains(text, query, edits) == (distance_within(text, query) <= edits)


def test_excerpt():
    words = "word " * 80
    assert excerpt("no such thing", "match") == "no such thing"
    assert excerpt("A Match, here", "match") == f"A {MARKED.format('Match')}, here"
    # Fewer than 50 characters before: from the start. Then up to the first break after 200 characters.
    assert excerpt("x" * 49 + "match " + words, "match").startswith("x" * 49 + MARKED.format("match"))
    long = excerpt(words + "of,prematch " + words, "match")
    assert long.startswith("pre" + MARKED.format("match") + " word") and long.endswith("word…")
    plain = long.replace("<mark class='search-match'>", "").replace("</mark>", "")
    assert 200 <= len(plain) - 1 < 205
    assert excerpt("y" * 60 + "match" + "z" * 300, "match") == "y" * 60 + MARKED.format("match") + "z" * 300
    assert excerpt("İİ Match", "match") == f"İİ {MARKED.format('Match')}"


@pytest.fixture
def site(spark, root):
    base = scratch_folder(spark, "site")
    records = [r.asDict() for r in spark.read.parquet(f"{root}/sf0.01/search_records.parquet").collect()]
    posts = spark.read.parquet(f"{root}/sf0.01/posts.parquet")
    schema = spark.read.parquet(f"{root}/sf0.01/search_records.parquet").schema

    def write(name: str, change=lambda r: r) -> str:
        spark.createDataFrame([change(dict(r)) for r in records], schema).write.parquet(f"{base}/{name}/search_records.parquet")
        posts.write.parquet(f"{base}/{name}/posts.parquet")
        return f"{base}/{name}"

    return base, records, write


def test_search_equals_a_full_scan_and_refreshes_changed_segments(spark, site):
    base, records, write = site
    index = f"{base}/index"
    first = build_search_index(spark, write("one"), index)
    assert first.count() == len(records)
    phrase = records[5]["text"][20:45]
    for query in ("enrollment forecast", "  Enrolment forcast ", phrase, "señal", "a", "", "nothing like this anywhere"):
        wanted = query.strip().lower()
        scored = []
        for r in records:
            hits = [w for f, w in (("title", 20), ("section", 20), ("text", 10)) if distance_within(r[f].lower(), wanted) <= len(wanted) // 10]
            scored += [(-sum(hits), r["object_id"])] if hits and wanted else []
        got = search_site(spark, index, query).orderBy("rank").collect()
        assert [(-r.score, r.object_id) for r in got] == sorted(scored, key=lambda x: (x[0], x[1].encode()))[:50]

    def states():
        rows = read_published(spark.createDataFrame([], "segment int, n long, digest string"), index, "states", ["segment"]).collect()
        return {r.segment: r.digest for r in rows}

    def pointers():
        return spark.read.parquet(f"{index}/_pointers/*").select("version").distinct().count()

    before = states()
    build_search_index(spark, f"{base}/one", index)
    assert states() == before and pointers() == 1
    changed = records[7]["object_id"]
    folder = write("two", lambda r: r | {"text": "A zebra crossing."} if r["object_id"] == changed else r)
    build_search_index(spark, folder, index)
    assert pointers() == 2 and sum(states()[s] != before[s] for s in before) == 1
    assert [r.object_id for r in search_site(spark, index, "zebra crosing").collect()] == [changed]


def test_records_of_unlisted_posts_are_reported(spark, root):
    base = scratch_folder(spark, "unlisted")
    spark.read.parquet(f"{root}/sf0.001/search_records.parquet").write.parquet(f"{base}/search_records.parquet")
    posts = spark.read.parquet(f"{root}/sf0.001/posts.parquet")
    posts.where("post_id % 2 = 0").write.parquet(f"{base}/posts.parquet")
    built = build_search_index(spark, base, f"{base}/index")
    reported = read_published(spark.createDataFrame([], "segment int, object_id string, post_id long"), f"{base}/index", "unlisted", ["segment"])
    missing = built.where("not listed")
    assert missing.count() == reported.count() > 0 and reported.join(posts.where("post_id % 2 = 0"), "post_id").count() == 0


def test_the_query(spark, root):
    rows = queries.site_search(spark, f"{root}/sf0.001").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_trigrams_of_a_long_text_are_read_once(spark):
    text = "Ab\n\U0001f600é" * 50_000
    records = spark.createDataFrame([("a", "", "xy", text)], "object_id string, title string, section string, text string")
    postings = trigram_postings(records)
    wanted = text.lower()[:7]
    assert sorted(r.gram for r in postings.collect()) == sorted(wanted[i : i + 3] for i in range(5))
    assert "substring(" not in postings._jdf.queryExecution().optimizedPlan().toString()


def test_a_trigram_takes_one_row_for_many_records(spark):
    records = spark.range(500).selectExpr("id AS object_id", "'' AS title", "'Ab' AS section", "'Trial trial' AS text").coalesce(1)
    found = sorted((r.gram, r.field, sorted(r.owners)) for r in trigram_postings(records).collect())
    assert found == sorted((gram, "text", list(range(500))) for gram in ("tri", "ria", "ial", "al ", "l t", " tr"))
