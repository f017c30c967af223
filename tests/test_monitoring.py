"""Oversight across sites and studies, and safety alerts, on exports made up for the test."""

import datetime as dt

from cohortlab.operators import monitoring, reshape
from cohortlab.session import scratch_folder
from cohortlab.streaming.safety_alerts import safety_alerts
from tests.test_observations import current
from tests.test_publishing import land, visit


def enrolled(study: str, record: str, start: str, end: str | None, height: float = 70.0, dob: str = "1970-01-01") -> list[dict]:
    own = {"study_id": study, "source_file": f"{study}_DATA_2024-06-30_1000.csv", "record_id": record}
    rows = [
        own | {"redcap_event_name": "prescreening", "dob": dob, "sex": 1, "race": 2},
        own | {"redcap_event_name": "screening", "date": start, "height": height, "randomize": 1},
    ]
    return rows + ([own | {"redcap_event_name": "month_6", "date": end}] if end else [])


def test_double_enrollment(spark):
    rows = enrolled("A", "1", "2023-01-01", "2023-12-31")
    rows += enrolled("B", "1", "2023-12-31", None, 71.2)  # one day in common
    rows += enrolled("B", "2", "2024-01-01", None)  # a day too late for A
    rows += enrolled("C", "1", "2023-06-01", "2024-01-01", 68.75)  # 1.25 inches from A, more from B
    rows += enrolled("C", "2", "2023-06-01", "2024-01-01", 70.5)
    rows += enrolled("C", "3", "2024-03-01", "2024-01-01")  # ends before it starts
    rows += enrolled("D", "1", "2023-06-01", None, dob="")
    got = {tuple(r)[:4]: r.overlap_days for r in monitoring.double_enrollment(reshape.subject_rollup(current(spark, rows))).collect()}
    assert got == {("A", "1", "B", "1"): 1, ("A", "1", "C", "2"): 214, ("B", "1", "C", "2"): 2, ("B", "2", "C", "2"): 1}


def test_safety_alerts_follow_corrections_in_any_order_of_files(spark):
    newest = [visit("S", "2024-03-01_1000", "1", sbp=165.0), visit("S", "2024-03-01_1000", "2", sbp=120.0), visit("S", "2024-03-01_1000", "3")]
    older = [visit("S", "2024-01-01_1000", "1", sbp=170.0, dbp=80.0), visit("S", "2024-01-01_1000", "2", dbp=100.0), visit("S", "2024-01-01_1000", "4", sbp=89.9)]
    base = scratch_folder(spark, "alerts-test")
    first = dt.datetime(2024, 1, 1, 10)
    land(spark, f"{base}/landing", newest)
    got = safety_alerts(spark, f"{base}/landing", f"{base}/out").collect()
    assert [(r.record_id, r.standing) for r in got] == [("1", True)]
    land(spark, f"{base}/landing", older)
    for _ in range(2):  # nothing new the second time
        got = {r.record_id: tuple(r)[3:] for r in safety_alerts(spark, f"{base}/landing", f"{base}/out").collect()}
        assert got == {"1": (first, 165.0, 170.0, 80.0, True), "2": (first, None, None, 100.0, False), "4": (first, 89.9, 89.9, None, False)}


def test_alerts_are_published_once_for_all_batches(spark):
    base = scratch_folder(spark, "alerts-test")
    for day in range(1, 4):
        land(spark, f"{base}/landing", [visit("S", f"2024-03-0{day}_1000", str(day), sbp=165.0)])
    got = safety_alerts(spark, f"{base}/landing", f"{base}/out", max_files_per_trigger=1).collect()
    assert sorted((r.record_id, r.standing) for r in got) == [("1", False), ("2", False), ("3", True)]
    assert spark.read.parquet(f"{base}/out/published/_pointers/*").count() == 1
