"""Publishing jobs and the streaming merge, on exports cut from the visit table."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlab.operators import snapshot
from cohortlab.plans import jobs
from cohortlab.session import scratch_folder
from cohortlab.sources.published import Publication, read_published, replace_studies, write_parts
from cohortlab.sources.tables import EXPORT_FIELDS, EXPORT_SCHEMA, read_export
from cohortlab.streaming import export_merge
from cohortlab.streaming.export_merge import merge_export_stream


def test_build_keeps_older_snapshots_and_lists_empty_tables(spark, root):
    export = read_export(spark, f"{root}/sf0.001/visit_export.parquet").where("study_id = 'ST02' and redcap_event_name not like 'month_6%'")
    base = scratch_folder(spark, "publish-test")
    newest = export.agg(F.max("source_file")).first()[0]
    older = newest.replace("_DATA_20", "_DATA_19")  # the same rows under an earlier stamp, made up for the test
    manifests = []
    for name in (older, newest):
        rows = export.where(F.col("source_file") == newest).withColumn("source_file", F.lit(name))
        rows.write.parquet(f"{base}/{name}/visit_export.parquet")
        spark.read.parquet(f"{root}/sf0.001/codebook.parquet").write.parquet(f"{base}/{name}/codebook.parquet")
        manifests.append(jobs.analysis_tables_build(spark, f"{base}/{name}", f"{base}/out").collect())
    for manifest in manifests:
        assert len({r.as_of for r in manifest}) == 1 and len({r.table for r in manifest}) == len(manifest)
        assert {r.table: r.n_rows for r in manifest}["event_month_6"] == 0
    assert [r.n_rows for r in manifests[0]] and sorted((r.table, r.n_rows) for r in manifests[0]) == sorted((r.table, r.n_rows) for r in manifests[1])


def test_stream_merge_takes_all_parts_of_an_export(spark, root):
    export = read_export(spark, f"{root}/sf0.001/visit_export.parquet").where("study_id in ('ST02', 'ST03')")
    base = scratch_folder(spark, "merge-test")
    export.repartition(3).write.parquet(f"{base}/landing")
    got = merge_export_stream(spark, f"{base}/landing", f"{base}/out", max_files_per_trigger=1)
    want = snapshot.current_visits(export).select(*got.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def visit(study: str, stamp: str, record: str, **values) -> dict:
    """One export row; all rows here are made up for the test."""
    row = dict.fromkeys(n for n, _ in EXPORT_FIELDS)
    return row | {"study_id": study, "source_file": f"{study}_DATA_{stamp}.csv", "record_id": record, "redcap_event_name": "baseline", "date": "2024-01-02"} | values


def land(spark, path: str, rows: list[dict]) -> None:
    columns = [n for n, _ in EXPORT_FIELDS]
    spark.createDataFrame([[r[c] for c in columns] for r in rows], EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_stream_merge_forgets_rows_that_now_conflict_and_keeps_study_names(spark):
    base = scratch_folder(spark, "merge-conflict")
    land(spark, f"{base}/landing", [visit("001", "2024-01-05_1000", "7", sbp=120.0), visit("ST2", "2024-01-05_1000", "1")])
    first = merge_export_stream(spark, f"{base}/landing", f"{base}/out")
    assert sorted((r.study_id, r.record_id) for r in first.collect()) == [("001", "7"), ("ST2", "1")]
    land(spark, f"{base}/landing", [visit("001", "2024-01-06_1000", "7", sbp=b) for b in (120.0, 130.0)])
    second = merge_export_stream(spark, f"{base}/landing", f"{base}/out")
    assert [(r.study_id, r.record_id) for r in second.collect()] == [("ST2", "1")]


def test_stream_merge_writes_a_study_once_a_run(spark, monkeypatch):
    base, written = scratch_folder(spark, "merge-once"), []

    def replace(df, studies, path):
        written.append((path.rsplit("/", 1)[1], studies.count()))
        replace_studies(df, studies, path)

    monkeypatch.setattr(export_merge, "replace_studies", replace)
    for record in "123":
        land(spark, f"{base}/landing", [visit("001", "2024-01-05_1000", record)])
    for stamp, record in (("2024-01-05_1000", "4"), ("2024-01-04_1000", "5")):
        got = merge_export_stream(spark, f"{base}/landing", f"{base}/out", max_files_per_trigger=1)
        land(spark, f"{base}/landing", [visit("001", stamp, record)])
    assert written == [("visits", 1), ("quarantine", 1), ("state", 1)] * 2
    got = merge_export_stream(spark, f"{base}/landing", f"{base}/out", max_files_per_trigger=1)
    assert sorted(r.record_id for r in got.collect()) == ["1", "2", "3", "4"] and len(written) == 6


def test_a_second_export_of_a_day_replaces_the_first(spark, root):
    base = scratch_folder(spark, "same-day")
    clash = [visit("001", "2024-01-05_1000", "7", sbp=b) for b in (120.0, 130.0)]
    land(spark, f"{base}/a/visit_export.parquet", [*clash, visit("ST2", "2024-01-05_1000", "1")])
    land(spark, f"{base}/b/visit_export.parquet", [visit("001", "2024-01-05_1100", "7", sbp=130.0)])
    for name in "ab":
        spark.read.parquet(f"{root}/sf0.001/codebook.parquet").write.parquet(f"{base}/{name}/codebook.parquet")
    like = spark.createDataFrame([], "study_id string, as_of date, record_id string")
    held = []
    for name in "ab":
        jobs.analysis_tables_build(spark, f"{base}/{name}", f"{base}/out")
        held.append([sorted((r.study_id, r.record_id) for r in read_published(like, f"{base}/out", t, jobs.PARTITIONS).collect()) for t in ("visits", "quarantine")])
    assert held == [[[("ST2", "1")], [("001", "7")] * 2], [[("001", "7"), ("ST2", "1")], []]]


def test_wide_export_rows_are_read_by_compiled_code(spark):
    path = scratch_folder(spark, "wide")
    land(spark, path, [visit("001", "2024-01-05_1000", "7")])
    assert read_export(spark, path).count() == 1
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_conflicts_are_found_without_comparing_whole_rows(spark):
    path = scratch_folder(spark, "conflicts")
    land(spark, path, [visit("001", "2024-01-05_1000", r, sbp=b) for r, b in (("7", 120.0), ("7", 130.0), ("7", 130.0), ("8", 1.0), ("8", 1.0), ("9", None), ("9", 2.0))])
    found = snapshot.export_quarantine(read_export(spark, path))
    assert sorted((r.record_id, r.n_versions, r.n_rows) for r in found.collect()) == [("7", 2, 3), ("9", 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "visit_notes" in line]
    rows = snapshot.quarantined_rows(read_export(spark, path)).collect()
    assert sorted((r.record_id, r.sbp or 0, r.n_copies) for r in rows) == [("7", 120.0, 1), ("7", 130.0, 2), ("9", 0, 1), ("9", 2.0, 1)]


def test_readers_see_whole_versions_only(spark):
    base = scratch_folder(spark, "versions")

    def rows(*values):
        return spark.createDataFrame(values, "part string, n int")

    def seen():
        return [sorted(tuple(r) for r in read_published(rows(("", 0)), base, t, ["part"]).collect()) for t in ("left", "right")]

    assert seen() == [[], []]
    one = Publication(spark, base, ["part"])
    one.write("left", rows(("01", 1), ("b", 1)))
    one.write("right", rows(("01", 2)))
    assert seen() == [[], []]
    one.publish(rows(("01", 0), ("b", 0)))
    assert seen() == [[("01", 1), ("b", 1)], [("01", 2)]]
    stopped = Publication(spark, base, ["part"])
    stopped.write("left", rows(("01", 5)))
    two = Publication(spark, base, ["part"])
    two.write("left", rows(("01", 3)))
    two.write("right", rows(("c", 3)).limit(0))
    two.publish(rows(("01", 0)))
    assert seen() == [[("01", 3), ("b", 1)], []]
    with pytest.raises(AnalysisException):
        stopped.publish(rows(("01", 0)))


def test_parts_are_written_whole_with_many_or_few_of_them(spark):
    path, name = scratch_folder(spark, "parts-test"), "spark.sql.maxConcurrentOutputFileWriters"
    rows, before = spark.range(0, 300, 1, 2).selectExpr("id", "id % 50 as part"), spark.conf.get(name)
    write_parts(rows, ["part"], path)
    got = spark.read.parquet(path).select("id", F.col("part").cast("long"))
    assert got.count() == 300 and got.exceptAll(rows).isEmpty() and spark.conf.get(name) == before


def test_a_task_reads_few_export_files(spark):
    path, name = scratch_folder(spark, "tasks-test"), "spark.sql.files.minPartitionNum"
    spark.range(0, 40, 1, 40).selectExpr("string(id) as record_id").write.parquet(path)
    spark.conf.set(name, 1)
    try:
        # Each file counts as 4 MB at least.
        assert read_export(spark, path).rdd.getNumPartitions() >= 5
    finally:
        spark.conf.unset(name)
