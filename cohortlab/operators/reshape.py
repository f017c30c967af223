"""Reshaping current visits: column presence per event, the wide subject table,
the randomized cohort, the roster and the analysis frames.

Everything per subject is one ``groupBy(study_id, record_id)`` (a subject has at
most one row per event), so no operator joins event tables to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import calendar_age, parse_date
from cohortlab.operators.clean import bmi_band, codebook_maps, label_of, race_ethnicity
from cohortlab.operators.snapshot import EVENTS, FOLLOW_UP_EVENTS, KEY, SUBJECT, VALUE_COLUMNS, event_order

PRESENCE_CAP = 10_000


def split_by_event(current: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Per study and event, the value columns holding any value, with their value counts.

    One aggregate per (study, event) — partial counts are combined map-side — then
    an unpivot of the count columns.
    """
    counts = current.groupBy("study_id", "event").agg(*[F.count(F.col(c)).alias(c) for c in columns])
    long = counts.unpivot(["study_id", "event"], list(columns), "variable", "n_values")
    return long.filter(F.col("n_values") > 0).select("study_id", "event", "variable", F.col("n_values").cast("long"))


def shared_columns(current: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Variables with values in two or more events of a study, and those events in visit order."""
    present = split_by_event(current, columns).withColumn("ord", event_order(F.col("event")))
    grouped = present.groupBy("study_id", "variable").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.collect_list(F.struct("ord", "event"))).alias("_ev"),
    )
    return grouped.filter(F.col("n_events") >= 2).select(
        "study_id", "variable", F.col("n_events").cast("long"), F.transform("_ev", lambda s: s["event"]).alias("events")
    )


def event_columns(current: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> dict[str, list[str]]:
    """Which value columns carry values in each event, over all studies (a small metadata read)."""
    rows = split_by_event(current, columns).select("event", "variable").distinct().limit(PRESENCE_CAP + 1).collect()
    if len(rows) > PRESENCE_CAP:
        raise ValueError("too many event columns")
    present: dict[str, list[str]] = {}
    for r in rows:
        present.setdefault(r["event"], []).append(r["variable"])
    return {e: [c for c in columns if c in present.get(e, [])] for e in EVENTS if e in present}


def widen_by_event(current: DataFrame, layout: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per subject with every event's columns side by side.

    ``layout`` maps each event to the columns it keeps (default: discovered from the
    data with :func:`event_columns`). A column kept by several events gets an
    ``_<event>`` suffix; one kept by a single event keeps its name. This is a single
    aggregation on the subject key instead of a chain of full outer joins.
    """
    if layout is None:
        layout = event_columns(current)
    seen: dict[str, int] = {}
    for cols in layout.values():
        for c in cols:
            seen[c] = seen.get(c, 0) + 1
    aggs = []
    for e in EVENTS:
        for c in layout.get(e, []):
            name = f"{c}_{e}" if seen[c] > 1 else c
            aggs.append(F.max(F.when(F.col("event") == e, F.col(c))).alias(name))
    return current.groupBy(*SUBJECT).agg(F.max("as_of").alias("as_of"), *aggs)


def cohort_filter(current: DataFrame) -> DataFrame:
    """Current rows of randomized subjects, each with the subject's arm.

    A subject is randomized if any of its rows has randomize = 1. The test is a
    window over one subject's rows (at most one per event).
    """
    subj = Window.partitionBy(*SUBJECT)
    flagged = current.select(
        *KEY,
        "visit_date",
        F.max(F.col("randomize") == 1).over(subj).alias("_rand"),
        F.max("group").over(subj).alias("group"),
    )
    return flagged.filter(F.col("_rand")).select(*KEY, "visit_date", "group")


def subject_rollup(current: DataFrame, codebook: DataFrame | None = None) -> DataFrame:
    """One row per subject with stage flags, event dates and analysis fields.

    Flags follow the rule "true when the code matches, false when some code is
    present and none matches, null when no code is present" (``max`` of a boolean
    skips nulls). Demographics come from the prescreening row; measures, site and
    BMI band from the screening row.
    """
    maps = codebook_maps(codebook) if codebook is not None else {}
    ev = F.col("event")
    pre = ev == "prescreening"
    scr = ev == "screening"
    aggs = [
        F.max("as_of").alias("as_of"),
        F.max(pre).alias("prescreened"),
        F.max(F.col("met_incl") == 1).alias("met_inclusion"),
        F.max(F.col("screening") == 1).alias("scheduled"),
        F.max(scr).alias("screened"),
        F.max(F.col("eligible") == 1).alias("eligible"),
        F.max(F.col("consent") == 1).alias("consented"),
        F.max(F.col("randomize") == 1).alias("randomized"),
        F.max("group").alias("group"),
        F.max((ev == "lost_to_follow_up") & F.col("drop_info").isin(1, 2, 3)).alias("left_study"),
        F.max(F.when(ev == "lost_to_follow_up", F.col("drop_info") == 3)).alias("died"),
    ]
    aggs += [F.max(F.when(ev == e, F.col("visit_date"))).alias(f"{e}_date") for e in EVENTS]
    aggs += [
        F.max(F.when(pre, calendar_age(parse_date(F.col("dob")), F.col("visit_date")))).alias("age"),
        F.max(F.when(pre, parse_date(F.col("dob")))).alias("dob"),
        F.max(F.when(pre, F.col("sex"))).alias("sex"),
        F.max(F.when(pre, F.col("race"))).alias("race"),
        F.max(F.when(pre, F.col("ethnicity"))).alias("ethnicity"),
        F.max(F.when(scr, F.col("height"))).alias("height"),
        F.max(F.when(scr, F.col("bmi"))).alias("bmi"),
        F.max(F.when(scr, F.col("sbp"))).alias("sbp"),
        F.max(F.when(scr, F.col("dbp"))).alias("dbp"),
        F.max(F.when(scr, F.col("htn"))).alias("htn"),
        F.max(F.when(ev == "baseline", F.col("quest1"))).alias("quest1"),
        F.max(F.when(ev == "baseline", F.col("quest2"))).alias("quest2"),
        F.max(F.when(scr, F.col("site"))).alias("screening_site"),
        F.min_by("site", F.when(F.col("site").isNotNull(), F.struct(F.coalesce(F.col("event_ord"), F.lit(len(EVENTS) + 1)), ev))).alias("first_site"),
    ]
    out = current.groupBy(*SUBJECT).agg(*aggs)
    if maps:
        out = out.withColumn("sex_label", label_of(F.col("sex"), maps.get("sex", {})))
        out = out.withColumn(
            "race_eth", race_ethnicity(F.col("race"), F.col("ethnicity"), maps.get("race", {}), maps.get("ethnicity", {}))
        )
    return out.withColumn("bmi_band", bmi_band(F.col("bmi")))


def number_within(df: DataFrame, part: Sequence[str], first: F.Column, second: str, name: str) -> DataFrame:
    """Row numbers 1..n within ``part`` ordered by ``first`` (nulls last), then ``second``.

    Two levels, so no task holds a whole partition: rows are numbered within each
    (part, first) value, and each value's offset is a running count over the small
    table of per-value counts.
    """
    keyed = df.withColumn("_k", first)
    inner = Window.partitionBy(*part, "_k").orderBy(F.col(second))
    keyed = keyed.withColumn("_r", F.row_number().over(inner))
    sizes = keyed.groupBy(*part, "_k").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*part).orderBy(F.col("_k").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    joined = keyed.join(sizes, [*part, "_k"], "inner")
    return joined.withColumn(name, (F.col("_off") + F.col("_r")).cast("long")).drop("_k", "_r", "_c", "_off")


def _last_day() -> F.Column:
    """A date later than any visit, so that a missing start sorts last and joins as a value."""
    return F.lit("9999-12-31").cast("date")


def roster_from_rollup(rollup: DataFrame) -> DataFrame:
    """Randomized subjects with start, end, days on study and status; unnumbered."""
    return with_status(rollup.filter(F.col("randomized")))


def with_status(r: DataFrame) -> DataFrame:
    """Subjects with start, end, days on study and status as of the export."""
    start = F.col("screening_date")
    end = F.coalesce(F.col("month_6_date"), F.col("lost_to_follow_up_date"))
    completed = F.col("month_6_date").isNotNull()
    status = F.when(completed, F.lit("Completed")).when(F.coalesce(F.col("left_study"), F.lit(False)), F.lit("Did Not Complete")).otherwise(
        F.lit("Active")
    )
    days = F.when(start.isNotNull(), F.datediff(F.coalesce(end, F.col("as_of")), start))
    return r.select(
        "*",
        start.alias("start"),
        end.alias("end"),
        days.cast("int").alias("days_in"),
        completed.alias("completed"),
        status.alias("status"),
    )


def subject_status(current: DataFrame) -> DataFrame:
    """The roster: randomized subjects numbered 1..n per study by start (nulls last), then record_id."""
    roster = roster_from_rollup(subject_rollup(current))
    numbered = number_within(roster, ["study_id"], F.coalesce(F.col("start"), _last_day()), "record_id", "subject")
    return numbered.select("study_id", "record_id", "subject", "start", "end", "days_in", "completed", "status")


MEASURES = ["height", "weight", "bmi", "sbp", "dbp"]


def measured_visits(
    current: DataFrame, events: Sequence[str] = ("screening", "week_8", "month_6"), measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Rows of randomized subjects at listed events with at least one listed measure."""
    subj = Window.partitionBy(*SUBJECT)
    rows = current.withColumn("_rand", F.max(F.col("randomize") == 1).over(subj))
    keep = F.col("_rand") & F.col("event").isin(list(events)) & F.coalesce(*[F.col(m) for m in measures]).isNotNull()
    return rows.filter(keep).select(*KEY, *measures)


def subject_frame(current: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row per roster subject with its arm and the analysis variables.

    age is the calendar age at prescreening; sex_label and race_eth come from the
    prescreening row; bmi, sbp, dbp, bmi_band and site from the screening row.
    """
    r = subject_rollup(current, codebook).filter(F.col("randomized"))
    return r.select(
        *SUBJECT,
        "group",
        F.col("screening_site").alias("site"),
        "age",
        "bmi",
        "sbp",
        "dbp",
        "sex_label",
        "race_eth",
        "bmi_band",
    )


SCORES = ["quest1", "quest2", "self_report1", "self_report2"]


def score_frame(current: DataFrame, events: Sequence[str] = FOLLOW_UP_EVENTS, scores: Sequence[str] = SCORES) -> DataFrame:
    """Long score values of randomized subjects in arm 1 or 2 at follow-up visits; nulls skipped."""
    subj = Window.partitionBy(*SUBJECT)
    rows = current.select(
        *KEY,
        "event_ord",
        "site",
        *scores,
        F.max(F.col("randomize") == 1).over(subj).alias("_rand"),
        F.max("group").over(subj).alias("group"),
    )
    rows = rows.filter(F.col("_rand") & F.col("group").isin(1, 2) & F.col("event").isin(list(events)))
    long = rows.unpivot([*KEY, "event_ord", "site", "group"], list(scores), "variable", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
