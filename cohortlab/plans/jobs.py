"""Jobs that publish result tables.

The build jobs publish all their tables and a manifest as one version (see :mod:`cohortlab.sources.published`), divided by study
and as-of date: a run replaces what it computed and leaves other studies and dates alone. The manifest's counts are
taken from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import clean, describe, history, observations, progress, release, reshape, review, snapshot, tables
from cohortlab.operators.snapshot import EVENTS
from cohortlab.session import materialize, path_exists, stored
from cohortlab.sources.csv_exports import read_csv_exports
from cohortlab.sources.published import Publication, read_studies, replace_studies
from cohortlab.sources.tables import read_export, read_table

PARTITIONS = ["study_id", "as_of"]


def _with_as_of(df: DataFrame, studies: DataFrame) -> DataFrame:
    return df if "as_of" in df.columns else df.join(studies, "study_id")


def _snapshots(export: DataFrame) -> DataFrame:
    """Study and as-of date of each newest export, also of one without a usable record.

    Stored as files, whose size is known: joined to a large table, so few rows are then sent to its tasks and it is not shuffled.
    """
    return stored(snapshot.ranked_files(export).filter(F.col("file_rank") == 1).select(*PARTITIONS))


def _publish(publication: Publication, studies: DataFrame, written: dict[str, DataFrame], label: str, ordinal: str | None = None) -> DataFrame:
    """Count the rows of each written table per study, zeros included, and publish the counts with the tables."""
    grid = counts = None
    for place, (name, table) in enumerate(written.items(), 1):
        row = [F.lit(place).alias(ordinal)] if ordinal else []
        each = studies.select(*PARTITIONS, *row, F.lit(name).alias(label))
        n = table.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(label, F.lit(name))
        grid, counts = (each, n) if grid is None else (grid.unionByName(each), counts.unionByName(n))
    manifest = grid.join(counts, [*PARTITIONS, label], "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    manifest = publication.write("manifest", manifest.select(*grid.columns, "n_rows"))
    publication.publish(studies)
    return manifest


def analysis_tables_build(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Clean the newest exports and publish visits, one table per event, subjects, roster and quarantine.

    ``clean_visits`` holds the visits with labels, flags and bands. Returns the manifest: one row per study and
    table ('visits', 'event_<event>', 'subjects', 'roster') with the rows written.
    """
    export = read_export(spark, f"{folder}/visit_export.parquet")
    publication, studies = Publication(spark, out, PARTITIONS), _snapshots(export)
    visits = publication.write("visits", snapshot.current_visits(export))
    publication.write("quarantine", snapshot.quarantined_rows(export))
    publication.write("clean_visits", _with_as_of(clean.clean_visits(visits, read_table(spark, folder, "codebook")), studies))
    layout = reshape.event_columns(visits)
    written = {"visits": visits}
    for e in EVENTS:
        rows = visits.filter(F.col("event") == e).select("study_id", "record_id", "event_ord", "as_of", *layout.get(e, []))
        written[f"event_{e}"] = publication.write(f"event_{e}", rows)
    written["subjects"] = publication.write("subjects", _with_as_of(reshape.widen_by_event(visits, layout), studies))
    written["roster"] = publication.write("roster", _with_as_of(reshape.subject_status(visits), studies))
    return _publish(publication, studies, written, "table")


def comparison_tables_build(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the overall, two-arm, multi-site, per-visit and missing-data tables of every study."""
    export = read_export(spark, f"{folder}/visit_export.parquet")
    publication, studies = Publication(spark, out, PARTITIONS), _snapshots(export)
    codebook = read_table(spark, folder, "codebook")
    visits = materialize(snapshot.current_visits(export))
    frame = materialize(reshape.subject_frame(visits, codebook))
    kinds = tables.analysis_kinds(read_table(spark, folder, "field_dictionary"))
    schedule = read_table(spark, folder, "event_schedule")
    built = {
        "table_overall": tables.table_overall(frame, kinds, clean.levels_by_frequency(visits, codebook)),
        "table_two_group": tables.table_two_group(frame, kinds),
        "table_multi_group": tables.table_multi_group(frame, kinds),
        "table_by_visit": tables.table_by_visit(reshape.measured_visits(visits), schedule),
        "missing_summary": describe.missing_summary(frame),
    }
    written = {name: publication.write(name, _with_as_of(table, studies)) for name, table in built.items()}
    return _publish(publication, studies, written, "table")


REPORT_SECTIONS = [
    "enrollment_funnel",
    "criteria_failures",
    "exclusion_counts",
    "table_overall",
    "table_multi_group",
    "table_by_visit",
    "subject_timeline",
    "attrition_table",
    "completion_forecast",
    "cumulative_accrual",
    "accrual_vs_target",
    "weighted_pace",
    "enrollment_forecast",
    "active_census",
]


def report_sections(spark: SparkSession, folder: str, visits: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every progress-report section over one set of current visits."""
    codebook = read_table(spark, folder, "codebook")
    params = read_table(spark, folder, "study_params")
    dictionary = read_table(spark, folder, "field_dictionary")
    schedule = read_table(spark, folder, "event_schedule")
    rollup = materialize(reshape.subject_rollup(visits))
    frame = materialize(reshape.subject_frame(visits, codebook))
    kinds = tables.analysis_kinds(dictionary)

    def pace() -> DataFrame:
        return progress.weighted_pace(progress.monthly_counts(rollup, params), params)

    return {
        "enrollment_funnel": lambda: progress.enrollment_funnel(rollup),
        "criteria_failures": lambda: progress.criteria_failures(visits, dictionary),
        "exclusion_counts": lambda: progress.exclusion_counts(visits, dictionary),
        "table_overall": lambda: tables.table_overall(frame, kinds, clean.levels_by_frequency(visits, codebook)),
        "table_multi_group": lambda: tables.table_multi_group(frame, kinds),
        "table_by_visit": lambda: tables.table_by_visit(reshape.measured_visits(visits), schedule),
        "subject_timeline": lambda: progress.subject_timeline(rollup),
        "attrition_table": lambda: progress.attrition_table(rollup),
        "completion_forecast": lambda: progress.completion_forecast(progress.attrition_table(rollup), params),
        "cumulative_accrual": lambda: progress.cumulative_accrual(rollup),
        "accrual_vs_target": lambda: progress.accrual_vs_target(rollup, params),
        "weighted_pace": pace,
        "enrollment_forecast": lambda: progress.enrollment_forecast(rollup, pace(), params),
        "active_census": lambda: progress.active_census(rollup),
    }


def progress_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Compute and publish every progress section for every study; return the manifest."""
    export = read_export(spark, f"{folder}/visit_export.parquet")
    publication, studies = Publication(spark, out, PARTITIONS), _snapshots(export)
    sections = report_sections(spark, folder, materialize(snapshot.current_visits(export)))
    written = {name: publication.write(name, _with_as_of(sections[name](), studies)) for name in REPORT_SECTIONS}
    manifest = _publish(publication, studies, written, "section", ordinal="section_ord")
    return manifest.select(*PARTITIONS, "section_ord", "section", "n_rows")


def edit_checks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Check every current record; write the discrepancies, their counts and the records without any.

    A rerun replaces the lists of the studies in the export. Returns the discrepancies of those studies.
    """
    current = snapshot.current_visits(read_export(spark, f"{folder}/visit_export.parquet"))
    checked = materialize(review.with_failures(current, read_table(spark, folder, "codebook")))
    studies = checked.select("study_id").distinct()
    found = review.discrepancies(checked)
    replace_studies(found, studies, f"{out}/discrepancies")
    replace_studies(found.groupBy("study_id", "site", "rule").agg(F.count(F.lit(1)).alias("n")), studies, f"{out}/discrepancy_counts")
    replace_studies(checked.filter(F.size("failures") == 0).drop("failures"), studies, f"{out}/passed_records")
    return read_studies(found, f"{out}/discrepancies").join(studies, "study_id", "left_semi")


def visit_windows(spark: SparkSession, folder: str, out: str, width: int = review.WINDOW_DAYS) -> DataFrame:
    """Write the early and late visits with their offsets; return the counts per study, site and event."""
    current = snapshot.current_visits(read_export(spark, f"{folder}/visit_export.parquet"))
    offsets = materialize(review.visit_offsets(current, read_table(spark, folder, "event_schedule"), width))
    replace_studies(offsets.filter(F.col("timing").isNotNull()), offsets, f"{out}/visits_outside_window")
    return review.visit_windows(offsets)


def standard_observations(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the standard long table of measures and scores by study; a rerun replaces a study's rows."""
    export = read_export(spark, f"{folder}/visit_export.parquet")
    publication, studies = Publication(spark, out, ["study_id"]), _snapshots(export)
    found = publication.write("observations", observations.standard_observations(snapshot.current_visits(export), read_table(spark, folder, "field_dictionary")))
    publication.publish(studies)
    return found


def due_visits(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the visits to book and their counts per site; return the visits. A rerun replaces a study's lists."""
    export = read_export(spark, f"{folder}/visit_export.parquet")
    publication, studies = Publication(spark, out, ["study_id"]), _snapshots(export)
    current = snapshot.current_visits(export)
    found = publication.write("due_visits", observations.due_visits(current, reshape.subject_rollup(current), read_table(spark, folder, "event_schedule")))
    publication.write("due_visit_counts", found.groupBy("study_id", "site", "state").agg(F.count(F.lit(1)).alias("n")))
    publication.publish(studies)
    return found


def record_history(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Bring the version history up to date with the export files; return the whole history.

    Only studies whose set of files changed since the last run are rebuilt, each as a whole, so a rerun gives
    the same history. The files seen are written last: a run that stops half way is repeated by the next.
    """
    export = read_export(spark, f"{folder}/visit_export.parquet")
    files = export.select("study_id", "source_file").distinct()
    changed = files
    if path_exists(spark, f"{out}/files"):
        changed = files.join(read_studies(files, f"{out}/files"), files.columns, "left_anti")
    changed = materialize(changed.select("study_id").distinct())
    versions = history.record_history(export.join(F.broadcast(changed), "study_id", "left_semi"))
    replace_studies(versions, changed, f"{out}/history")
    replace_studies(files.join(changed, "study_id", "left_semi"), changed, f"{out}/files")
    return read_studies(versions, f"{out}/history")


def release_dataset(spark: SparkSession, folder: str, out: str, k: int = release.SMALLEST_CLASS) -> DataFrame:
    """Publish the de-identified table and a report of subjects withheld or left out.

    Each release goes to a folder of its own, and is refused if a class in it is smaller than ``k``.
    """
    current = snapshot.current_visits(read_export(spark, f"{folder}/visit_export.parquet"))
    rollup = reshape.subject_rollup(current, read_table(spark, folder, "codebook"))
    subjects = materialize(release.shared_subjects(rollup))
    decisions = materialize(release.class_decisions(subjects, k))
    released = materialize(release.release_dataset(subjects, decisions))
    if not released.groupBy(*release.CLASS).count().filter(F.col("count") < k).isEmpty():
        raise ValueError(f"a class of fewer than {k} subjects would be released")
    released.write.partitionBy("study_id").parquet(f"{out}/subjects")
    release.release_report(decisions).write.parquet(f"{out}/report")
    return spark.read.schema(released.schema).parquet(f"{out}/subjects").select(*released.columns)


def import_exports(spark: SparkSession, landing: str, dictionary: DataFrame, out: str) -> DataFrame:
    """Load a folder of raw CSV exports into one typed table by study, in a new folder ``out``.

    Malformed records and the names of refused files are written beside it. Columns carry the data
    dictionary's labels as their descriptions.
    """
    records, malformed, refused = read_csv_exports(spark, landing)
    labels = {r.variable: r.field_label for r in dictionary.select("variable", "field_label").collect()}
    described = [F.col(c).alias(c, metadata={"comment": labels[c]}) if c in labels else F.col(c) for c in records.columns]
    records = records.select(*described)
    records.write.partitionBy("study_id").parquet(f"{out}/exports")
    malformed.write.parquet(f"{out}/malformed_records")
    refused.write.parquet(f"{out}/refused_files")
    return spark.read.schema(records.schema).parquet(f"{out}/exports").select(*records.columns)
