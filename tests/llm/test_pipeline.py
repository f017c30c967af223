"""Pipeline stages and operators on odd rows, made up for the test: nulls, repeated ids and rows, clashing column names."""

import pytest

import corpus_pipeline
from cohortlab.llm.blocks import block_shift
from cohortlab.llm.near_duplicates import similar_documents
from cohortlab.llm.warc import read_archives, write_archives
from cohortlab.session import materialize, scratch_folder
from tests.llm.test_documents import prose

# Names that operators use for results and intermediate columns.
CLASHING = ["key", "block", "row", "node", "others", "n_words", "n_removed", "quality_score", "component_id", "_dropped", "text_hash", "ids"]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", *CLASHING]


def table(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(i, t, None, "web", len(t or ""), *CLASHING) for i, t in rows], schema)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a near copy, a shared passage, a benchmark passage, junk, and nulls in every column."""
    path = str(tmp_path_factory.mktemp("corpus"))
    base, passage, item = prose(1, 200), prose(2, 40), prose(3, 30)
    good = [(i, " ".join(prose(100 + i, 80))) for i in range(10, 40)]
    junk = [(i, "$$ 99 !! " * 30 + str(i)) for i in range(40, 60)]
    rows = [
        *good,
        *junk,
        (1, " ".join(base)),
        (2, " ".join([*base[:-1], "changed"])),
        (3, " ".join(prose(4, 60) + passage)),
        (4, " ".join(prose(5, 60) + passage)),
        (5, " ".join(prose(6, 60) + item[4:20])),
        (6, None),
        (7, ""),
        (None, " ".join(prose(7, 70))),
        (None, None),
        (8, " ".join(prose(8, 70))),
        (8, " ".join(prose(8, 70))),
        (8, " ".join(prose(9, 70))),
        (9, " ".join(prose(10, 20_000))),
    ]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in junk] + [(None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect_and_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == COLUMNS
        rows = docs.collect()
        assert all([r[c] for c in CLASHING] == CLASHING for r in rows)
        kept[name] = sorted(r.doc_id for r in rows if r.doc_id is not None)
    good = list(range(10, 40))
    assert kept["quality classifier"] == [1, 2, 3, 4, 5, 8, 8, 8, 9, *good]
    assert kept["n-gram Jaccard join"] == [1, 3, 4, 5, 8, 8, 9, *good]
    assert kept["substring dedup"] == kept["n-gram Jaccard join"]
    assert kept["benchmark decontamination"] == [1, 3, 4, 8, 8, 9, *good]
    texts = {r.doc_id: r for r in rows}
    assert texts[3].text.endswith(" ".join(prose(2, 40))) and texts[4].text.split() == prose(5, 60)
    assert texts[4].n_chars == len(texts[4].text)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces if p.doc_id in texts} == {i for i in texts if i is not None}


def test_short_benchmark_items_leave_clean_documents(spark, tmp_path):
    item, path = prose(60, 12), str(tmp_path)
    rows = [(1, " ".join(prose(61, 30) + ["the"])), (2, "the " * 12), (3, " ".join(prose(62, 30) + item[1:11])), (4, " ".join(item[:9]))]
    spark.createDataFrame([(1, "the"), (2, " ".join(item)), (3, " ".join(item[:9]))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, table(spark, rows), path)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_only_the_text_at_fault_goes_where_ids_repeat(spark, tmp_path):
    a, b, c, item, path = " ".join(prose(70, 60)), " ".join(prose(71, 60)), " ".join(prose(72, 60)), " ".join(prose(73, 12)), str(tmp_path)
    docs = table(spark, [(1, a), (7, a + " end"), (7, b), (8, c), (8, c + " end"), (9, None), (9, "")])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, path).collect()]
    assert {(1, a), (7, b), (9, None), (9, "")} < set(kept) and len(kept) == 5 and kept.count((8, c)) + kept.count((8, c + " end")) == 1
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, table(spark, [(7, f"{a} {item}"), (7, b), (None, item), (None, c)]), path)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, c), (7, b)]


def test_stages_accept_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_similar_documents_with_repeated_ids(spark):
    a, b = " ".join(prose(20, 60)), " ".join(prose(21, 60))
    docs = spark.createDataFrame([(7, a), (7, b), (7, b), (2, a + " end"), (5, b + " end"), (9, None), (None, b)], "doc_id long, text string")
    found = sorted((r.key, r.component_id) for r in similar_documents(docs).where("key between 0 and 9").collect())
    least = min(5, min(r.key for r in similar_documents(docs).collect()))
    assert found == sorted([(7, 2), (2, 2), (7, least), (7, least), (5, least), (9, 9)])


def test_blocks_stay_small_where_ids_are_crowded(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(1 << 50,), (None,)], "doc_id long"))
    shift = block_shift(ids)
    assert 128 <= 1 << shift <= 2048
    assert 1 << block_shift(ids.selectExpr("doc_id * 1000 doc_id")) <= 2048 * 1000


def test_archives_with_repeated_and_missing_ids(spark):
    a, b = "<p>" + "a text " * 40, "<p>" + "b text " * 40
    rows = [(7, a), (7, b), (2, a), (2, "short"), (None, a), (None, None)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    got = read_archives(write_archives(pages, scratch_folder(spark, "archive-test"))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in got) == sorted(
        [(7, len(a), 2), (7, len(b), 0), (2, len(a), 0), (2, 5, 0), (0, len(a), 0), (0, 0, 0)]
    )
