"""The demographics table and the schedule of visits, on subjects made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlab.operators import observations, reshape, snapshot
from cohortlab.plans import jobs, queries
from cohortlab.session import scratch_folder
from cohortlab.sources.published import read_published
from cohortlab.sources.tables import EXPORT_FIELDS, EXPORT_SCHEMA, read_table


def current(spark, rows: list[dict]):
    blank = dict.fromkeys(n for n, _ in EXPORT_FIELDS) | {"source_file": "S_DATA_2024-06-30_1000.csv", "study_id": "S"}
    return snapshot.current_visits(spark.createDataFrame([list((blank | r).values()) for r in rows], EXPORT_SCHEMA))


def visit(record: str, event: str, date: str | None = None, **values) -> dict:
    return {"record_id": record, "redcap_event_name": event, "date": date} | values


def test_demographics_table(spark, root):
    rows = [visit(str(i), "screening", randomize=1, sbp=v, htn=int(i > 1), group=g, consent=1) for i, (v, g) in enumerate(((110.0, 1), (120.0, 2), (None, 2), (150.0, None)))]
    rows += [visit("0", "week_8", sbp=999.0), visit("2", "week_8", sbp=140.0), visit("9", "screening", sbp=1.0, randomize=0)]
    tables = [read_table(spark, f"{root}/sf0.001", t) for t in ("codebook", "field_dictionary")]
    got = {(r.variable, r.stat, r.level): r for r in observations.demographics_table(current(spark, rows), *tables).collect()}
    # First values: 110, 120, 140 (there was none at screening) and 150.
    assert got["sbp", "mean_sd", None][5:8] == (130.0, 18.257418583505537, None)
    assert got["sbp", "median_iqr", None][5:8] == (130.0, 117.5, 142.5)
    assert got["sbp", "range", None][5:] == (110.0, 150.0, None, 4, 0)
    # Kind 3 shows both levels, kind 2 with two levels only the first, with one level that one.
    assert [got["htn", "n_pct", x][5:7] for x in "01"] == [(2.0, 50.0), (2.0, 50.0)]
    assert got["group", "n_pct", "1"][4:7] == ("A", 1.0, 100 / 3) and ("group", "n_pct", "2") not in got
    assert got["group", "n_pct", "1"].n_missing == 1 and got["consent", "n_pct", "1"].v2 == 100
    assert not any(v == "dbp" for v, _, _ in got)


def test_demographics_table_reads_the_visits_once(spark, root):
    path = scratch_folder(spark, "demographics-test")
    current(spark, [visit("1", "screening", randomize=1, sbp=110.0)]).write.parquet(path)
    tables = [read_table(spark, f"{root}/sf0.001", t) for t in ("codebook", "field_dictionary")]
    assert not observations.demographics_table(spark.read.parquet(path), *tables).inputFiles()


def test_due_visits(spark, root):
    rows = [visit("1", "screening", "2024-05-01", randomize=1), visit("1", "week_4", None)]
    visits = current(spark, rows)
    got = {r.event: r for r in observations.due_visits(visits, reshape.subject_rollup(visits), read_table(spark, f"{root}/sf0.001", "event_schedule")).collect()}
    # Week 4 was held, so baseline is missed; the export is of June 30.
    assert {e: (r.due_date, r.days_left, r.state) for e, r in got.items()} == {
        "baseline": (dt.date(2024, 5, 15), -46, "missed"),
        "week_8": (dt.date(2024, 7, 3), 3, "due"),
        "month_3": (dt.date(2024, 8, 7), 38, "later"),
        "month_6": (dt.date(2024, 11, 7), 130, "later"),
    }


def test_published_observations(spark, root):
    out = scratch_folder(spark, "observations-test")
    for _ in range(2):
        found = jobs.standard_observations(spark, f"{root}/sf0.001", out)
    again = read_published(found, out, "observations", ["study_id"])
    assert found.count() == again.count() == queries.standard_observations(spark, f"{root}/sf0.001").count() > 0
    assert again.groupBy("study_id", "record_id", "variable").agg(F.count_if("is_baseline").alias("n")).where("n != 1").count() == 0


def test_observations_are_shuffled_once_by_subject(spark, root):
    path = scratch_folder(spark, "observations-test")
    rows = [visit("1", "screening", "2024-05-01", randomize=1, sbp=110.0), visit("1", "week_8", "2024-06-01", sbp=115.0, bmi=20.0)]
    current(spark, rows).write.parquet(path)
    found = observations.standard_observations(spark.read.parquet(path), read_table(spark, f"{root}/sf0.001", "field_dictionary"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {(r.event, r.variable): (r.is_baseline, r.change) for r in found.collect()}
    assert got == {("screening", "sbp"): (True, 0.0), ("week_8", "sbp"): (False, 5.0), ("week_8", "bmi"): (True, 0.0)}
