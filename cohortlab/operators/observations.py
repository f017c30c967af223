"""Measures, scores and planned visits of randomized subjects, subject by subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.clean import codebook_maps, label_of
from cohortlab.operators.reshape import MEASURES, SCORES, roster_from_rollup
from cohortlab.operators.snapshot import KEY, SUBJECT
from cohortlab.session import materialize

# Unit of each measure, and the factor that turns the recorded value into it.
UNITS = {"height": ("cm", 2.54), "weight": ("kg", 0.45359237), "bmi": ("kg/m2", 1.0), "sbp": ("mmHg", 1.0), "dbp": ("mmHg", 1.0)}
OVERDUE_DAYS, HORIZON_DAYS = 3, 14


def standard_observations(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per visit and value of a randomized subject: in metric units, with study day and change from baseline.

    The baseline is the subject's first value of the variable. Day 1 is the day of screening; there is no day 0.
    """
    subject = Window.partitionBy(*SUBJECT)
    rows = current.withColumns(
        {"_randomized": F.max(F.col("randomize") == 1).over(subject), "_start": F.max(F.when(F.col("event") == "screening", F.col("visit_date"))).over(subject)}
    ).where("_randomized")
    scaled = [(F.col(c).cast("double") * F.lit(UNITS.get(c, (None, 1.0))[1])).alias(c) for c in MEASURES + SCORES]
    days = F.datediff("visit_date", "_start")
    rows = rows.select(*KEY, "event_ord", (days + (days >= 0).cast("int")).alias("study_day"), *scaled)
    # First values are found while a subject's visits are together, so the longer table needs neither a shuffle nor a sort.
    visits = subject.orderBy(F.col("event_ord").asc_nulls_last(), "event").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = {f"_{c}": F.first(F.when(F.col(c).isNotNull(), F.struct("event", c)), ignorenulls=True).over(visits) for c in MEASURES + SCORES}
    rows = rows.withColumns(firsts)
    found = [
        F.struct(F.col(c).alias("value"), F.col("event").eqNullSafe(F.col(f"_{c}.event")).alias("is_baseline"), (F.col(c) - F.col(f"_{c}.{c}")).alias("change")).alias(c)
        for c in MEASURES + SCORES
    ]
    long = rows.select(*KEY, "study_day", *found).unpivot([*KEY, "study_day"], MEASURES + SCORES, "variable", "found")
    long = long.select(*KEY, "study_day", "variable", "found.*").where("value is not null")
    units = F.create_map(*[x for c, (unit, _) in UNITS.items() for x in (F.lit(c), F.lit(unit))])
    long = long.join(dictionary.select("variable", F.col("field_label").alias("label")), "variable", "left")
    return long.select(*KEY, "variable", "label", "value", F.try_element_at(units, "variable").alias("unit"), "study_day", "is_baseline", "change")


def due_visits(current: DataFrame, rollup: DataFrame, schedule: DataFrame, overdue: int = OVERDUE_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Planned visits that active subjects have not had, with due date and state.

    ``missed`` if a later planned visit was held, else ``overdue`` by more than ``overdue`` days, ``due`` within ``horizon`` days, or ``later``.
    """
    # The schedule is metadata: one row for each kind of visit.
    planned = [tuple(r) for r in schedule.where("planned_offset_days > 0").select("event_name", "event_ord", "planned_offset_days").collect()]
    visit = F.array(*[F.struct(F.lit(e).alias("event"), F.lit(o).alias("ord"), F.lit(d).alias("offset")) for e, o, d in planned])
    held = current.groupBy(*SUBJECT).agg(F.collect_set("event").alias("held"))
    active = roster_from_rollup(rollup).where("status = 'Active' and start is not null").select(*SUBJECT, "start", "as_of", F.col("screening_site").alias("site"))
    rows = active.join(held, SUBJECT).withColumn("visits", visit)
    rows = rows.withColumn("last", F.array_max(F.transform(F.filter("visits", lambda v: F.array_contains(F.col("held"), v["event"])), lambda v: v["ord"])))
    rows = rows.withColumn("v", F.explode("visits")).where(~F.array_contains("held", F.col("v.event")))
    rows = rows.withColumn("due_date", F.date_add("start", F.col("v.offset"))).withColumn("days_left", F.datediff("due_date", "as_of"))
    late = F.when(F.col("last") > F.col("v.ord"), "missed").when(F.col("days_left") < -overdue, "overdue").when(F.col("days_left") <= horizon, "due")
    return rows.select(*SUBJECT, F.col("v.event").alias("event"), "site", "due_date", "days_left", late.otherwise("later").alias("state"))


FORMS = ("prescreen", "screen", "measures", "surveys")


def demographics_table(current: DataFrame, codebook: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every analysis variable of the randomized subjects with all its statistics; binary variables take one line.

    A subject counts with its first value of a variable. Variables without a value in a study have no rows.
    """
    # The data dictionary is metadata: one row for each column of an export.
    kinds = {r.variable: r.analysis_kind for r in dictionary.where(F.col("analysis_kind").isNotNull() & F.col("form_name").isin(*FORMS)).collect()}
    order = F.struct(F.coalesce("event_ord", F.lit(99)), F.col("event"))
    firsts = [F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"v_{c}") for c in kinds]
    subjects = current.groupBy(*SUBJECT).agg(F.max(F.col("randomize") == 1).alias("_randomized"), *firsts).where("_randomized")
    # One row per subject, read by the sizes, the numbers and the levels: built once.
    subjects = materialize(subjects)
    numbers, codes = ([c for c, k in kinds.items() if (k < 2) == numeric] for numeric in (True, False))
    total = F.struct(*[F.count(f"v_{c}").alias(c) for c in kinds])
    sizes = subjects.groupBy("study_id").agg(F.count("*").alias("n_subjects"), total.alias("filled"))
    filled = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col("filled")[c].alias("n")) for c in kinds]))
    sizes = sizes.select("study_id", "n_subjects", filled.alias("f")).select("study_id", "f.variable", "n_subjects", "f.n")
    values = subjects.select("study_id", *[F.col(f"v_{c}").cast("double").alias(c) for c in numbers]).unpivot("study_id", numbers, "variable", "value").where("value is not null")
    q = F.percentile("value", [0.5, 0.25, 0.75])
    summed = values.groupBy("study_id", "variable").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), q.alias("q"), F.min("value").alias("low"), F.max("value").alias("high"))
    stats = {"mean_sd": ("mean", "sd", None), "median_iqr": ("q[0]", "q[1]", "q[2]"), "range": ("low", "high", None)}
    lines = F.array(*[F.struct(F.lit(s).alias("stat"), *[F.expr(v or "cast(null as double)").alias(f"v{i}") for i, v in enumerate(vs, 1)]) for s, vs in stats.items()])
    continuous = summed.select("study_id", "variable", F.explode(lines).alias("s")).select("study_id", "variable", F.lit(None).cast("string").alias("level"), "s.*")
    levels = subjects.select("study_id", *[F.col(f"v_{c}").cast("string").alias(c) for c in codes]).unpivot("study_id", codes, "variable", "level").where("level is not null")
    levels = levels.groupBy("study_id", "variable", "level").agg(F.count("*").alias("v1"))
    # Levels of one variable are as many as it has codes.
    of_variable = Window.partitionBy("study_id", "variable")
    one_line = F.col("variable").isin([c for c in codes if kinds[c] == 2]) & (F.count("*").over(of_variable) == 2)
    shown = F.when(F.max(F.col("level") == "1").over(of_variable), "1").otherwise(F.max("level").over(of_variable))
    levels = levels.withColumns({"_hidden": one_line & (F.col("level") != shown), "_n": F.sum("v1").over(of_variable)}).where("not _hidden")
    categorical = levels.select("study_id", "variable", "level", F.lit("n_pct").alias("stat"), F.col("v1").cast("double").alias("v1"), (100.0 * F.col("v1") / F.col("_n")).alias("v2"), F.lit(None).cast("double").alias("v3"))
    maps = codebook_maps(codebook)
    label = F.coalesce(*[F.when(F.col("variable") == c, label_of(F.col("level"), maps[c])) for c in codes if c in maps], F.lit(None).cast("string"))
    out = continuous.unionByName(categorical).join(sizes, ["study_id", "variable"])
    return out.select("study_id", "variable", "stat", "level", label.alias("level_label"), "v1", "v2", "v3", "n_subjects", (F.col("n_subjects") - F.col("n")).alias("n_missing"))
