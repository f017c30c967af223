"""Choosing each study's newest export and turning it into current visit rows.

An export file name ends in ``_DATA_<yyyy-MM-dd>_<HHmm>``; that stamp is the time of
the export and its date is the study's *as-of* date. Only the newest file of a study
counts. Within it, exact repeated rows count once, and a (study, subject, event) key
that still has two different rows is set aside whole (quarantined) rather than
guessed at.

Scale notes: the per-file summary is a partial aggregation (one row per file per
task before the shuffle), and the per-study winner table has one row per study, so
it is broadcast to filter the export without shuffling it. Repeats and conflicts are
told by a digest of the row, so whole rows are compared only for keys that conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.dates import parse_date
from cohortlab.session import stored
from cohortlab.sources.tables import EXPORT_COLUMNS

# Study events in visit order; the position (1..8) is the event order.
EVENTS = [
    "prescreening",
    "screening",
    "baseline",
    "week_4",
    "week_8",
    "month_3",
    "month_6",
    "lost_to_follow_up",
]
FOLLOW_UP_EVENTS = ["baseline", "week_4", "week_8", "month_3", "month_6"]

KEY = ["study_id", "record_id", "event"]
SUBJECT = ["study_id", "record_id"]

# Visit value columns of the current table, in output order (everything after the keys).
CURRENT_VALUE_COLUMNS = [
    ("dob", T.StringType()),
    ("age_sc", T.DoubleType()),
    ("sex", T.IntegerType()),
    ("height", T.DoubleType()),
    ("weight", T.DoubleType()),
    ("bmi", T.DoubleType()),
    ("race", T.IntegerType()),
    ("ethnicity", T.IntegerType()),
    ("q1", T.DoubleType()),
    ("q2", T.DoubleType()),
    ("incl1", T.IntegerType()),
    ("incl2", T.IntegerType()),
    ("incl3", T.IntegerType()),
    ("incl4", T.IntegerType()),
    ("met_incl", T.IntegerType()),
    ("screening", T.IntegerType()),
    ("sbp", T.DoubleType()),
    ("dbp", T.DoubleType()),
    ("hypo", T.IntegerType()),
    ("htn", T.IntegerType()),
    ("eligible", T.IntegerType()),
    ("consent", T.IntegerType()),
    ("randomize", T.IntegerType()),
    ("group", T.IntegerType()),
    ("quest1", T.DoubleType()),
    ("quest2", T.DoubleType()),
    ("self_report1", T.DoubleType()),
    ("self_report2", T.DoubleType()),
    ("drop_info", T.IntegerType()),
    ("visit_notes", T.StringType()),
]
CURRENT_COLUMNS = (
    ["study_id", "record_id", "event", "event_ord", "as_of", "site", "visit_date"]
    + [n for n, _ in CURRENT_VALUE_COLUMNS]
)
# Columns that describe a visit (everything but keys, order and as-of).
VALUE_COLUMNS = ["site", "visit_date"] + [n for n, _ in CURRENT_VALUE_COLUMNS]
# Filled-value columns compared between snapshots: age_sc through drop_info, and the note.
FILLED_COLUMNS = [n for n, _ in CURRENT_VALUE_COLUMNS if n not in ("dob",)]

STAMP_PATTERN = r"_DATA_(\d{4}-\d{2}-\d{2})_(\d{4})"


def event_name(raw: F.Column) -> F.Column:
    """Event name without the ``_arm_1`` suffix that some studies add."""
    return F.regexp_replace(raw, "_arm_1$", "")


def event_order(event: F.Column, events: list[str] = EVENTS) -> F.Column:
    """Position 1..k of an event in visit order; null for an unknown event."""
    mapping = F.create_map(*[x for i, e in enumerate(events, 1) for x in (F.lit(e), F.lit(i))])
    return F.try_element_at(mapping, event)


def export_stamp(source_file: F.Column) -> F.Column:
    """Export time parsed from ``_DATA_<yyyy-MM-dd>_<HHmm>`` in a file name; null if absent."""
    day = F.regexp_extract(source_file, STAMP_PATTERN, 1)
    hhmm = F.regexp_extract(source_file, STAMP_PATTERN, 2)
    return F.try_to_timestamp(F.concat_ws(" ", day, hhmm), F.lit("yyyy-MM-dd HHmm"))


def export_files(export: DataFrame) -> DataFrame:
    """One row per (study, file): stamp, row count and distinct subjects."""
    return export.groupBy("study_id", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_subjects"),
    ).withColumn("export_ts", export_stamp(F.col("source_file")))


def ranked_files(export: DataFrame) -> DataFrame:
    """Files per study numbered 1 (newest), 2 (previous), ... by stamp.

    The window runs over the file table, one row per file, never over visit rows.
    """
    files = export.select("study_id", "source_file").distinct()
    files = files.withColumn("export_ts", export_stamp(F.col("source_file")))
    w = Window.partitionBy("study_id").orderBy(F.col("export_ts").desc_nulls_last(), F.col("source_file").desc())
    return files.withColumn("file_rank", F.row_number().over(w)).withColumn("as_of", F.to_date("export_ts"))


def latest_snapshot(export: DataFrame) -> DataFrame:
    """Each study's newest file, its export time and as-of date, and counts of files, rows and subjects."""
    files = export_files(export)
    ts = F.col("export_ts")
    out = files.groupBy("study_id").agg(
        F.max_by("source_file", ts).alias("source_file"),
        F.max(ts).alias("export_ts"),
        F.count(F.lit(1)).alias("n_files"),
        F.max_by("n_rows", ts).alias("n_rows"),
        F.max_by("n_subjects", ts).alias("n_subjects"),
    )
    return out.select(
        "study_id",
        "source_file",
        "export_ts",
        F.to_date("export_ts").alias("as_of"),
        F.col("n_files").cast("long"),
        F.col("n_rows").cast("long"),
        F.col("n_subjects").cast("long"),
    )


def newest_rows(export: DataFrame) -> DataFrame:
    """Raw rows of each study's newest file, with ``as_of`` added.

    The winner table holds one row per study, so broadcasting it is bounded by the
    number of studies, not by the data.
    """
    winners = ranked_files(export).filter(F.col("file_rank") == 1).select("study_id", "source_file", "as_of")
    return export.join(F.broadcast(winners), ["study_id", "source_file"], "inner")


def _versions(rows: DataFrame, carry: list[str]) -> DataFrame:
    """Distinct raw rows with their copy count and the event key added."""
    grouped = rows.groupBy(*EXPORT_COLUMNS, *carry).agg(F.count(F.lit(1)).alias("n_copies"))
    return grouped.withColumn("event", event_name(F.col("redcap_event_name")))


def _conflicts(versions: DataFrame) -> DataFrame:
    """Keys with two or more distinct rows: distinct versions and all rows."""
    stats = versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("n_copies").alias("n_rows"),
    )
    return stats.filter(F.col("n_versions") > 1)


def _blank_to_null(c: str) -> F.Column:
    return F.nullif(F.col(c), F.lit("")).alias(c)


def _to_current(versions: DataFrame) -> DataFrame:
    """Project accepted raw rows, whose key columns are already cleaned, to the current-visit layout."""
    string_cols = {"dob", "visit_notes"}
    return versions.select(
        "study_id",
        "record_id",
        "event",
        event_order(F.col("event")).cast("int").alias("event_ord"),
        F.col("as_of"),
        F.nullif("redcap_data_access_group", F.lit("")).alias("site"),
        parse_date(F.col("date")).alias("visit_date"),
        *[(_blank_to_null(n) if n in string_cols else F.col(n)) for n, _ in CURRENT_VALUE_COLUMNS],
    )


def current_visits(export: DataFrame) -> DataFrame:
    """Clean long visits table from each study's newest export.

    One row per (study_id, record_id, event): exact repeats collapse to one row,
    and keys with conflicting rows are left out whole (see :func:`export_quarantine`).
    Blank strings become null, ``date`` is parsed to ``visit_date`` (invalid gives
    null) and ``redcap_data_access_group`` becomes ``site``.
    """
    return current_from_rows(newest_rows(export))


def row_digest(columns: list[str] = EXPORT_COLUMNS) -> F.Column:
    """128 bits that tell export rows apart. A hash skips nulls, so which columns are null is hashed as well."""
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))


def current_from_rows(rows: DataFrame) -> DataFrame:
    """Current-visit rows from raw rows of one file per study that carry ``as_of``.

    Rows are hash-partitioned by subject once. Within a (subject, event), exact repeats share a digest made in the
    scan and a conflict shows as two digests, so only the columns that the query needs are shuffled. The result stays
    partitioned by subject, and per-subject roll-ups and windows downstream reuse that.
    """
    # One order for both columns, so that rows pass through one window.
    same_key = Window.partitionBy(*KEY).orderBy("_digest")
    whole = same_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = keyed(rows).withColumn("_digest", row_digest()).repartition(*SUBJECT).withColumns(
        {"_copy": F.row_number().over(same_key), "_last": F.last("_digest").over(whole)}
    )
    return _to_current(numbered.filter((F.col("_copy") == 1) & (F.col("_digest") == F.col("_last")))).select(*CURRENT_COLUMNS)


def keyed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``event``, and blank keys as null."""
    return rows.withColumns(
        {
            "study_id": F.nullif("study_id", F.lit("")),
            "record_id": F.nullif("record_id", F.lit("")),
            "event": F.nullif(event_name(F.col("redcap_event_name")), F.lit("")),
        }
    )


def _digest_conflicts(rows: DataFrame) -> DataFrame:
    """Like :func:`_conflicts`, from raw rows, of which only the key and a digest are shuffled, once."""
    digests = rows.select("study_id", "record_id", event_name(F.col("redcap_event_name")).alias("event"), row_digest().alias("_digest"))
    return _conflicts(digests.repartition(*KEY).groupBy(*KEY, "_digest").agg(F.count(F.lit(1)).alias("n_copies")))


def conflicting_rows(rows: DataFrame) -> DataFrame:
    """Raw rows (with copy counts) of keys that conflict, from rows of one file per study.

    The conflicting keys are stored first, so that the join knows how few they are and whole rows are compared for them only.
    """
    keys = stored(_digest_conflicts(rows).select(*KEY))
    found = rows.withColumn("event", event_name(F.col("redcap_event_name"))).join(keys, KEY, "left_semi")
    versions = _versions(found, ["as_of"])
    return versions.select(*KEY, *[c for c in versions.columns if c not in KEY])


def export_quarantine(export: DataFrame) -> DataFrame:
    """Keys of the newest exports holding two or more different rows.

    ``n_versions`` counts distinct rows (null equals null), ``n_rows`` all rows,
    repeats included.
    """
    out = _digest_conflicts(newest_rows(export))
    return out.select(*KEY, F.col("n_versions").cast("long"), F.col("n_rows").cast("long"))


def quarantined_rows(export: DataFrame) -> DataFrame:
    """The raw rows behind :func:`export_quarantine`, with their copy counts."""
    return conflicting_rows(newest_rows(export))


def _filled_count(prefix: str) -> F.Column:
    parts = [F.col(f"{prefix}{c}").isNotNull().cast("int") for c in FILLED_COLUMNS]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def snapshot_changes(export: DataFrame) -> DataFrame:
    """Records added, removed or changed between each study's previous and newest export.

    Within each file, exact repeats count once and conflicting keys are ignored.
    Versions are compared on every raw column except the file name and the event's suffix, null equal to null.
    """
    files = ranked_files(export).filter(F.col("file_rank") <= 2).select("study_id", "source_file", "file_rank")
    multi = files.filter(F.col("file_rank") == 2).select("study_id")
    files = files.join(multi, "study_id", "left_semi")
    rows = export.join(F.broadcast(files), ["study_id", "source_file"], "inner")
    versions = _versions(rows, ["file_rank"])
    file_key = ["file_rank", *KEY]
    stats = versions.groupBy(*file_key).agg(F.count(F.lit(1)).alias("n_versions"))
    clean = versions.join(stats.filter(F.col("n_versions") == 1).select(*file_key), file_key, "left_semi")
    clean = clean.withColumn("visit_notes", F.nullif("visit_notes", F.lit("")))
    compared = [c for c in EXPORT_COLUMNS if c not in ("source_file", "study_id", "record_id")]
    new = clean.filter(F.col("file_rank") == 1).select(*KEY, *[F.col(c).alias(f"n_{c}") for c in compared])
    old = clean.filter(F.col("file_rank") == 2).select(*KEY, *[F.col(c).alias(f"o_{c}") for c in compared])
    joined = new.join(old, KEY, "full_outer")
    same = F.lit(True)
    for c in compared:
        if c == "redcap_event_name":
            continue  # the rows share their event; only its suffix may differ
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    in_new = F.col("n_redcap_event_name").isNotNull()
    in_old = F.col("o_redcap_event_name").isNotNull()
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    out = joined.select(
        *KEY,
        change.alias("change"),
        F.when(in_old, _filled_count("o_")).cast("int").alias("n_filled_before"),
        F.when(in_new, _filled_count("n_")).cast("int").alias("n_filled_after"),
    )
    return out.filter(F.col("change").isNotNull())
