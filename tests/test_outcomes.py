"""Outcome, retention, release and history operators on small tables worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.dates import parse_date
from cohortlab.operators import outcomes, release, review, snapshot, tables
from cohortlab.operators.history import record_history
from cohortlab.plans import jobs
from cohortlab.session import scratch_folder
from cohortlab.sources.tables import read_export, read_table
from tests.test_operators import NEW, OLD, export, row


def test_outcome_change_matches_pairs_and_keeps_single_changes(spark):
    schema = "study_id string, record_id string, event string, group int, variable string, value double"
    values = [("1", 1, 10.0, 12.0), ("2", 1, 20.0, 26.0), ("3", 2, 30.0, 29.0), ("4", 2, 40.0, None), ("5", 2, None, 50.0)]
    rows = [("S1", r, e, g, "quest1", v) for r, g, b, w in values for e, v in (("baseline", b), ("week_4", w)) if v is not None]
    got = {r.group: r for r in outcomes.outcome_change(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].n, got[1].mean_baseline, got[1].mean_change) == (2, 15.0, 4.0)
    assert got[1].sd_change == pytest.approx(8**0.5)
    assert got[1].ci_high - 4.0 == pytest.approx(12.7062047 * 2.0, rel=1e-6)  # t quantile at 1 df times sd / sqrt(2)
    assert (got[2].n, got[2].mean_change, got[2].sd_change, got[2].ci_low, got[2].p_value) == (1, -1.0, None, None, None)


def _rollup(spark, subjects):
    """Randomized subjects given as (arm, days on study, dropped)."""
    start = dt.date(2024, 1, 1)
    rows = [
        ("S1", str(i), True, arm, dropped, start, None, start + dt.timedelta(days) if dropped else None, start + dt.timedelta(days))
        for i, (arm, days, dropped) in enumerate(subjects)
    ]
    schema = (
        "study_id string, record_id string, randomized boolean, group int, left_study boolean, screening_date date, "
        "month_6_date date, lost_to_follow_up_date date, as_of date"
    )
    return spark.createDataFrame(rows, schema)


def test_retention_curve_counts_censored_subjects_at_risk(spark):
    rollup = _rollup(spark, [(1, 10, True), (1, 10, False), (1, 20, True), (2, 10, False), (2, 30, True)])
    got = {(r.group, r.day): r for r in outcomes.retention_curve(rollup).collect()}
    assert {k: (r.n_risk, r.n_dropped) for k, r in got.items()} == {(1, 10): (3, 1), (1, 20): (1, 1), (2, 30): (1, 1)}
    assert got[(1, 10)].retained == pytest.approx(2 / 3) and got[(1, 20)].retained == 0 == got[(2, 30)].retained
    # Day 10: 3 of 5 at risk in arm 1; day 20: 1 of 2; day 30: none. Observed 2, expected 1.1, variance 0.24 + 0.25.
    chi = (2 - 1.1) ** 2 / 0.49
    want = spark.range(1).select(F.expr(f"try_reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', 0.5D, {chi / 2}D)")).first()[0]
    assert {round(r.logrank_p, 12) for r in got.values()} == {round(float(want), 12)}
    one_arm = outcomes.retention_curve(_rollup(spark, [(1, 5, True), (1, 9, False)])).collect()
    assert [r.logrank_p for r in one_arm] == [None]


def test_small_classes_are_withheld_or_left_out(spark):
    schema = "study_id string, age_band int, sex_label string, race_eth string, arm int, status string, days_in int, last_stage int"
    rows = [("S1", 30, "Female", r, 1, "Active", 5, 1) for r in ["A"] * 5 + ["B"] * 3 + [None] * 2]
    rows += [("S1", None, "Male", "A", 2, "Active", 5, 1)] * 4
    subjects = spark.createDataFrame(rows, schema)
    decisions = release.class_decisions(subjects)
    got = release.release_dataset(subjects, decisions).groupBy("race_eth").count().collect()
    assert {r.race_eth: r["count"] for r in got} == {"A": 5, "Withheld": 5}
    report = release.release_report(decisions).first()
    assert (report.n_released, report.n_withheld, report.n_left_out) == (10, 5, 4)


def test_history_adds_an_export_and_reruns_alike(spark):
    base = scratch_folder(spark, "history-test")
    old = [row(OLD, "1", "baseline", "2024-01-02", quest1=1.0), row(OLD, "2", "baseline", "2024-01-02"), row(OLD, "3", "baseline", "2024-01-02")]
    new = [row(NEW, "1", "baseline_arm_1", "2024-01-02", quest1=2.0), row(NEW, "2", "baseline_arm_1", "2024-01-02")]
    runs = []
    for name, rows in (("a", old), ("b", old + new), ("b", None)):
        if rows:
            export(spark, rows).write.parquet(f"{base}/{name}/visit_export.parquet")
        history = jobs.record_history(spark, f"{base}/{name}", f"{base}/out")
        runs.append(sorted((r.record_id, r.version, r.valid_to is None, r.n_files, r.quest1) for r in history.collect()))
    assert runs[0] == [("1", 1, True, 1, 1.0), ("2", 1, True, 1, None), ("3", 1, True, 1, None)]
    assert runs[1] == runs[2] == [("1", 1, False, 1, 1.0), ("1", 2, True, 1, 2.0), ("2", 1, True, 2, None), ("3", 1, False, 1, None)]


def test_history_shuffles_export_rows_once(spark):
    # Tables too large for Spark to broadcast unasked.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = record_history(export(spark, [row(OLD, "1", "baseline", "2024-01-02")]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_study_that_became_clean_loses_its_old_discrepancies(spark, root):
    base = scratch_folder(spark, "checks-test")
    spark.read.parquet(f"{root}/sf0.001/codebook.parquet").write.parquet(f"{base}/a/codebook.parquet")
    spark.read.parquet(f"{root}/sf0.001/codebook.parquet").write.parquet(f"{base}/b/codebook.parquet")
    export(spark, [row(OLD, "1", "baseline", "", sex=9)]).write.parquet(f"{base}/a/visit_export.parquet")
    export(spark, [row(NEW, "1", "baseline", "2024-01-02", sex=1)]).write.parquet(f"{base}/b/visit_export.parquet")
    first = jobs.edit_checks(spark, f"{base}/a", f"{base}/out").collect()
    assert sorted(r.rule for r in first) == ["no_date", "unknown_code"]
    assert jobs.edit_checks(spark, f"{base}/b", f"{base}/out").collect() == []


def test_ordered_groups_hide_the_second_arm_and_name_their_tests(spark):
    schema = "study_id string, bmi_band string, age double, sbp double, dbp double, quest1 double, quest2 double, sex_label string, group int, htn int"
    rows = [("S1", b, a, a, None, a, None, s, g, 0) for b, a, s, g in [
        ("Normal", 30.0, "Male", 1), ("Normal", 31.0, "Female", 2), ("Obese", 40.0, "Male", 1), ("Obese", 42.0, "Male", 1), (None, 1.0, "Other", 2)]]
    got = tables.table_ordered_groups(spark.createDataFrame(rows, schema)).collect()
    cells = {(r.variable, r.level, r.band): r for r in got}
    assert {k[1] for k in cells if k[0] == "group"} == {"1"}
    assert (cells[("group", "1", "Normal")].pct, cells[("sex_label", "Female", "Obese")].n) == (50.0, 0)
    assert cells[("dbp", None, "Obese")].n == 0 and cells[("dbp", None, "Obese")].test is None
    assert cells[("htn", "0", "Obese")].test is None
    assert {r.variable: r.test for r in got if r.test} == {
        "age": "anova_trend", "sbp": "anova_trend", "quest1": "jonckheere_trend", "sex_label": "armitage_permutation", "group": "armitage_permutation"}
    # Two bands: t = (41 - 30.5) / 2 over sqrt(MSE * (1/4 + 1/4) / 2), MSE = (0.5 + 2) / 2, on 2 df.
    t = 5.25 / (1.25 * 0.25) ** 0.5
    assert cells[("age", None, "Normal")].p_value == pytest.approx(1 - t / (2 + t * t) ** 0.5)


def test_dates_are_read_as_by_their_pattern(spark):
    texts = ["2024-02-29", "2023-02-29", "0000-01-01", "2024-1-5", "2024", " 2024-01-05", "2024-01-05\n", "2024-01-05T10", "+12024-01-05", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    by_pattern = F.try_to_date(F.nullif("t", F.lit("")), "yyyy-MM-dd")
    assert rows.where(~parse_date(F.col("t")).eqNullSafe(by_pattern)).collect() == []


def test_edit_checks_pass_rows_through_one_window(spark, root):
    path = scratch_folder(spark, "checks-test")
    snapshot.current_visits(read_export(spark, f"{root}/sf0.001/visit_export.parquet")).write.parquet(path)
    checked = review.with_failures(spark.read.parquet(path), read_table(spark, f"{root}/sf0.001", "codebook"))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
