"""Operators on small tables built in the tests, including awkward rows."""

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.dates import calendar_age
from cohortlab.functions.formatting import format_number, format_percent, format_pvalue, format_quantile
from cohortlab.functions.stats import with_t_quantile
from cohortlab.functions.text import capitalize_words, recode_pairs
from cohortlab.operators import clean, inference, progress, reshape, snapshot
from cohortlab.session import scratch_folder
from cohortlab.sources.tables import EXPORT_COLUMNS, EXPORT_SCHEMA

D = dt.date


def export(spark, rows):
    full = [tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def row(file, rec, event, date, **kw):
    return {"source_file": file, "study_id": "S1", "record_id": rec, "redcap_event_name": event, "date": date, **kw}


NEW = "S1_DATA_2024-06-01_0900.csv"
OLD = "S1_DATA_2024-05-01_0900.csv"


def test_current_visits_repeats_conflicts_and_old_files(spark):
    rows = [
        row(NEW, "1", "prescreening", "2024-01-02", sex=1),
        row(NEW, "1", "prescreening", "2024-01-02", sex=1),  # exact repeat
        row(NEW, "2", "screening_arm_1", "2024-13-01", dob=""),  # suffix, invalid date, blank text
        row(NEW, "3", "baseline", "2024-02-01", quest1=1.0),
        row(NEW, "3", "baseline", "2024-02-01", quest1=2.0),  # conflicting version
        row(OLD, "9", "baseline", "2024-01-01"),  # older file: ignored
    ]
    ex = export(spark, rows)
    cur = {(r.record_id, r.event): r for r in snapshot.current_visits(ex).collect()}
    assert set(cur) == {("1", "prescreening"), ("2", "screening")}
    assert cur[("2", "screening")].visit_date is None and cur[("2", "screening")].dob is None
    assert cur[("1", "prescreening")].as_of == D(2024, 6, 1)
    q = snapshot.export_quarantine(ex).collect()
    assert [(r.record_id, r.n_versions, r.n_rows) for r in q] == [("3", 2, 2)]
    latest = snapshot.latest_snapshot(ex).collect()[0]
    assert (latest.source_file, latest.n_files, latest.n_rows) == (NEW, 2, 5)


def test_snapshot_changes(spark):
    rows = [
        row(OLD, "1", "prescreening", "2024-01-02", sex=1),
        row(NEW, "1", "prescreening", "2024-01-02", sex=2),
        row(OLD, "2", "prescreening", "2024-01-03"),
        row(NEW, "3", "prescreening", "2024-01-04", sex=1, race=2),
        row(OLD, "4", "prescreening", "2024-01-04"),
        row(NEW, "4", "prescreening", "2024-01-04"),
    ]
    out = {r.record_id: r for r in snapshot.snapshot_changes(export(spark, rows)).collect()}
    assert {k: v.change for k, v in out.items()} == {"1": "changed", "2": "removed", "3": "added"}
    assert (out["3"].n_filled_before, out["3"].n_filled_after) == (None, 2)


def test_funnel_needs_every_earlier_stage(spark):
    rows = [
        row(NEW, "1", "prescreening", "2024-01-02", met_incl=1, screening=1),
        row(NEW, "1", "screening", "2024-01-09", eligible=1, consent=1, randomize=1),
        # met_incl unknown, yet later stages pass: counts only as prescreened
        row(NEW, "2", "prescreening", "2024-01-02", screening=1),
        row(NEW, "2", "screening", "2024-01-09", eligible=1, consent=1, randomize=1),
    ]
    cur = snapshot.current_visits(export(spark, rows))
    funnel = {r.stage_ord: (r.n, r.n_lost) for r in progress.enrollment_funnel(reshape.subject_rollup(cur)).collect()}
    assert funnel == {1: (2, None), 2: (1, 1), 3: (1, 0), 4: (1, 0), 5: (1, 0), 6: (1, 0), 7: (1, 0)}


def test_roster_numbers_text_ids_and_completion(spark):
    rows = [
        row(NEW, "2", "screening", "2024-01-09", randomize=1, group=1),
        row(NEW, "10", "screening", "2024-01-09", randomize=1, group=2),
        row(NEW, "10", "month_6", "2024-05-01"),
        row(NEW, "10", "lost_to_follow_up", "2024-04-01", drop_info=1),
        row(NEW, "7", "screening", "", randomize=1),
        row(NEW, "5", "screening", "2024-01-08", randomize=1),
        row(NEW, "5", "lost_to_follow_up", "2024-02-01", drop_info=3),
    ]
    cur = snapshot.current_visits(export(spark, rows))
    r = {x.record_id: x for x in reshape.subject_status(cur).collect()}
    assert [r[k].subject for k in ("5", "10", "2", "7")] == [1, 2, 3, 4]
    assert r["10"].status == "Completed" and r["10"].end == D(2024, 5, 1)
    assert r["5"].status == "Did Not Complete" and r["5"].days_in == 24
    assert r["2"].status == "Active" and r["2"].days_in == (D(2024, 6, 1) - D(2024, 1, 9)).days
    assert r["7"].days_in is None


def test_bmi_bands_at_cut_points(spark):
    df = spark.createDataFrame([(18.4,), (18.5,), (25.0,), (29.9,), (30.0,), (None,)], "bmi double")
    got = [(r.b, r.o) for r in df.select(clean.bmi_band(F.col("bmi")).alias("b"), clean.band_order(clean.bmi_band(F.col("bmi"))).alias("o")).collect()]
    assert got == [("Underweight", 2), ("Normal", 1), ("Overweight", 3), ("Overweight", 3), ("Obese", 4), (None, None)]


def _rollup_rows(spark, rows):
    schema = (
        "study_id string, record_id string, as_of date, randomized boolean, screening_date date, baseline_date date, "
        "week_4_date date, week_8_date date, month_3_date date, month_6_date date, lost_to_follow_up_date date, left_study boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_attrition_and_completion_forecast(spark):
    s = D(2024, 1, 1)
    rows = []
    n = 0

    def add(k, stage, left):
        nonlocal n
        for _ in range(k):
            n += 1
            w8 = s if stage >= 2 else None
            m6 = s if stage == 3 else None
            rows.append(("S1", str(n), D(2025, 1, 1), True, s, s, None, w8, None, m6, s if left else None, left))

    add(10, 1, True)
    add(8, 1, False)
    add(5, 2, True)
    add(12, 2, False)
    add(65, 3, False)
    att = {r.stage: r for r in progress.attrition_table(_rollup_rows(spark, rows)).collect()}
    assert [att[k].total for k in (1, 2, 3)] == [92, 70, 0]
    assert [round(att[k].overall, 6) for k in (1, 2, 3)] == [0.82764, 0.928571, 1.0]
    params = spark.createDataFrame(
        [("S1", s, D(2026, 12, 31), 180, 150, 5.0)], "study_id string, start_date date, deadline date, goal int, completion_goal int, monthly_target double"
    )
    fc = progress.completion_forecast(progress.attrition_table(_rollup_rows(spark, rows)), params).collect()[0]
    assert fc.expected == pytest.approx(82.763975, abs=1e-6)
    assert (fc.need, fc.new_goal) == (82, 182)


def test_weighted_pace_and_goal_date(spark):
    days = [D(2024, 1, 5), D(2024, 1, 20), D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3), D(2024, 3, 4), D(2024, 4, 2)]
    rows = [("S1", str(i), D(2024, 4, 10), True, d, d, None, None, None, None, None, False) for i, d in enumerate(days)]
    rollup = _rollup_rows(spark, rows)
    params = spark.createDataFrame(
        [("S1", D(2024, 1, 1), D(2026, 12, 31), 20, 15, 5.0)], "study_id string, start_date date, deadline date, goal int, completion_goal int, monthly_target double"
    )
    monthly = progress.monthly_counts(rollup, params)
    assert [(r.month, r.n) for r in monthly.orderBy("month").collect()] == [(D(2024, 1, 1), 2), (D(2024, 2, 1), 0), (D(2024, 3, 1), 4)]
    pace = {r.month: r for r in progress.weighted_pace(monthly, params).collect()}
    assert pace[D(2024, 3, 1)].pace == pytest.approx(2.333333, abs=1e-6)
    assert pace[D(2024, 3, 1)].finish == D(2024, 9, 29)
    fc = progress.enrollment_forecast(rollup, progress.weighted_pace(monthly, params), params).collect()[0]
    assert fc.goal_date == D(2024, 9, 26)


def test_formatting_rules(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0004), (12.34, 0.4, 0.1), (1234.5, 12.5, 0.456), (3.0, 99.5, 0.995), (None, 100.0, None)], "x double, p double, pv double")
    got = df.select(format_number(F.col("x")).alias("a"), format_percent(F.col("p")).alias("b"), format_pvalue(F.col("pv")).alias("c"), format_quantile(F.col("x")).alias("d")).collect()
    assert [r.a for r in got] == ["0", "12.3", "1.2e+03", "3.0", None]
    assert [r.b for r in got] == ["0", "<1", "12", ">99", "100"]
    assert [r.c for r in got] == ["<0.001", " 0.100", " 0.46", ">0.99", None]
    assert [r.d for r in got] == ["0", "12.3", "1200", "3", None]


def test_age_labels_and_recodes(spark):
    df = spark.createDataFrame([(D(2000, 1, 15), D(2024, 4, 8), "self_report1", "a"), (D(2000, 1, 31), D(2000, 2, 29), "SBP.x", "b"), (D(2001, 1, 1), D(2000, 1, 1), "a__b", None)], "b date, v date, name string, s string")
    got = df.select(
        calendar_age(F.col("b"), F.col("v")).alias("age"),
        capitalize_words(F.col("name")).alias("loose"),
        capitalize_words(F.col("name"), strict=True).alias("strict"),
        recode_pairs(F.col("s"), ["a", "b", None], ["b", "c", "z"]).alias("r"),
    ).collect()
    assert got[0].age == pytest.approx(24.232375, abs=1e-6)
    assert got[1].age == pytest.approx(1 / 12)
    assert got[2].age is None
    assert [r.loose for r in got] == ["Self Report1", "SBP X", "A  B"]
    assert [r.strict for r in got] == ["Self Report1", "Sbp X", "A  B"]
    assert [r.r for r in got] == ["c", "c", "z"]
    with pytest.raises(ValueError):
        recode_pairs(F.col("s"), ["a"], [])


def _long(spark, groups):
    rows = [("S1", "v", g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "study_id string, variable string, g int, value double")


def test_closed_form_tests(spark):
    two = _long(spark, {1: [1, 2, 3], 2: [4, 5, 6]})
    w = inference.welch_t(two, ["study_id", "variable"], "g").collect()[0]
    assert (w.statistic, w.df, w.p_value) == pytest.approx((-3.674235, 4.0, 0.021312), abs=1e-6)
    three = _long(spark, {1: [1, 2, 3], 2: [4, 5, 6], 3: [7, 8, 9]})
    a = inference.anova_oneway(three, ["study_id", "variable"], "g").collect()[0]
    assert (a.statistic, a.df1, a.df2, a.p_value) == pytest.approx((27.0, 2.0, 6.0, 0.001), abs=1e-6)
    t = inference.anova_trend(three, ["study_id", "variable"], "g").collect()[0]
    assert (t.statistic, t.df, t.p_value) == pytest.approx((7.348469, 6.0, 0.000325), abs=1e-6)
    k = inference.kruskal_wallis(three, ["study_id", "variable"], "g").collect()[0]
    assert (k.statistic, k.df, k.p_value) == pytest.approx((7.2, 2.0, 0.027324), abs=1e-6)
    r = inference.rank_sum(two, ["study_id", "variable"], "g").collect()[0]
    assert r.statistic == 0.0
    e = inference.rank_sum_exact(two, ["study_id", "variable"], "g").collect()[0]
    assert (e.statistic, e.p_value) == pytest.approx((6.0, 0.1))


def test_running_count_matches_brute_force_with_ties_and_a_hot_stratum(spark):
    import random

    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 300)), rnd.randint(1, 4)) for _ in range(5_000)]
    rows += [("tiny", 2.0, 1), ("tiny", 2.0, 3), ("tiny", -1.0, 2)]
    df = spark.createDataFrame(rows, "s string, value double, w int")
    got = inference.running_count(df, ["s"], "w", "le", buckets=16).collect()
    want = {}
    for s, v, _ in rows:
        want[(s, v)] = sum(w for s2, v2, w in rows if s2 == s and v2 <= v)
    assert len(got) == len(rows)
    assert all(r.le == want[(r.s, r.value)] for r in got)


def test_rank_sum_exact_uses_the_normal_law_beyond_its_work_limit(spark):
    small_arm = [0.5, 1.5, 1.5, 2.5, 3.5]
    rows = [("S1", "v", 1, v) for v in small_arm] + [("S1", "v", 2, float(i)) for i in range(60_000)]
    df = spark.createDataFrame(rows, "study_id string, variable string, g int, value double")
    got = inference.rank_sum_exact(df, ["study_id", "variable"], "g").collect()[0]
    pooled = sorted(v for *_, v in rows)
    mid = {v: (bisect.bisect_left(pooled, v) + 1 + bisect.bisect_right(pooled, v)) / 2 for v in small_arm}
    assert got.n == 60_005 and got.method == "normal"
    assert got.statistic == pytest.approx(sum(mid[v] for v in small_arm))
    # 5 of 60,005 ranks: mean 5 * 60,006 / 2, variance 5 * 60,000 * 60,006 / 12, the single tie being negligible.
    z = (5 * 60_006 / 2 - got.statistic - 0.5) / (5 * 60_000 * 60_006 / 12) ** 0.5
    assert got.p_value == pytest.approx(math.erfc(z / 2**0.5), rel=1e-6)


def test_rank_sum_exact_reads_its_rows_once(spark):
    path = scratch_folder(spark, "rank-sum-test")
    spark.range(40).selectExpr("'S1' as study_id", "'v' as variable", "int(id % 2) + 1 as g", "double(id) as value").write.parquet(path)
    got = inference.rank_sum_exact(spark.read.parquet(path), ["study_id", "variable"], "g")
    assert not got.inputFiles() and got.first().statistic == 400


def _cells(spark, table):
    rows = [("S1", "v", f"L{i}", j + 1, n) for i, r in enumerate(table) for j, n in enumerate(r)]
    return spark.createDataFrame(rows, "study_id string, variable string, level string, group int, n long")


def test_association_routes(spark):
    big = inference.association_auto(_cells(spark, [[10, 20], [20, 10]])).collect()[0]
    assert big.method == "chi_square" and big.p_value == pytest.approx(0.009823, abs=1e-6)
    chi = inference.chi_square(_cells(spark, [[10, 20], [20, 10]])).collect()[0]
    assert chi.statistic == pytest.approx(6.666667, abs=1e-6) and chi.min_expected == 15
    small = inference.association_auto(_cells(spark, [[3, 1], [1, 3]])).collect()[0]
    assert small.method == "fisher_exact" and small.p_value == pytest.approx(0.485714, abs=1e-6)
    one = inference.association_auto(_cells(spark, [[3, 1]])).collect()
    assert one == []


def test_t_quantile(spark):
    df = spark.createDataFrame([(4.0,), (30.0,)], "df double")
    got = [r.q for r in with_t_quantile(df, 0.975, "df", "q").collect()]
    assert got == pytest.approx([2.776445, 2.042272], abs=1e-6)


def test_one_value_in_different_columns_is_a_conflict(spark):
    repeat, moved = ([row(NEW, r, "baseline", None, **{c: 90.0}) for c in columns] for r, columns in (("1", ("sbp", "sbp")), ("2", ("sbp", "dbp"))))
    assert [(r.record_id, r.sbp) for r in snapshot.current_visits(export(spark, repeat + moved)).collect()] == [("1", 90.0)]
