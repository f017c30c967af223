"""Import of raw CSV exports: headers, awkward text and malformed records."""

import csv
import tempfile
from pathlib import Path

from cohortlab.plans.jobs import import_exports
from cohortlab.sources.tables import EXPORT_COLUMNS


def write(path, header, records):
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(header)
        out.writerows([[r.get(c, "") for c in header] if isinstance(r, dict) else r for r in records])


def test_columns_follow_the_header_and_bad_records_are_set_aside(spark):
    base = tempfile.mkdtemp(prefix="csv-exports-")
    landing = Path(base, "landing")
    landing.mkdir()
    note = ' He said "no",\nthen left \\ "\\" é '  # made up for the test
    good = {"source_file": "f1", "study_id": "001", "record_id": "07", "sex": "1", "bmi": "22.5", "visit_notes": note}
    write(landing / "a.csv", EXPORT_COLUMNS, [good, good, {"study_id": "001", "sex": "one"}, ["001", "too", "short"], ["x"] * 50])
    write(landing / "b.csv", EXPORT_COLUMNS[::-1], [{**good, "study_id": "002"}])
    write(landing / "missing.csv", EXPORT_COLUMNS[1:], [good])
    write(landing / "unknown.csv", [*EXPORT_COLUMNS[1:], "extra"], [good])
    dictionary = spark.createDataFrame([("sex", "Sex at birth")], "variable string, field_label string")
    got = import_exports(spark, str(landing), dictionary, f"{base}/out")
    assert sorted((r.study_id, r.record_id, r.sex, r.bmi, r.visit_notes, r.date) for r in got.collect()) == [
        (study, "07", 1, 22.5, note, None) for study in ("001", "001", "002")
    ]
    assert got.schema["sex"].metadata["comment"] == "Sex at birth"
    assert spark.read.parquet(f"{base}/out/malformed_records").count() == 3
    refused = {Path(r.file).name for r in spark.read.parquet(f"{base}/out/refused_files").collect()}
    assert refused == {"missing.csv", "unknown.csv"}
