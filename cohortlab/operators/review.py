"""Data review: records that break a rule, and visits held outside their planned window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import calendar_age, parse_date
from cohortlab.operators.clean import CODED_COLUMNS, codebook_maps
from cohortlab.operators.snapshot import KEY, SUBJECT

# Largest accepted difference between a reported and a computed age (years) or body-mass index.
AGE_TOLERANCE = 1.0
BMI_TOLERANCE = 1.0
# Factor of the body-mass index from pounds and inches.
BMI_FACTOR = 703.0
# Days by which a visit may miss its planned day.
WINDOW_DAYS = 3


def with_failures(current: DataFrame, codebook: DataFrame) -> DataFrame:
    """Current rows with ``failures``, an array of the (rule, variable) pairs that each row breaks.

    A comparison with a null never fails. Checks across visits look only at the subject's own rows.
    """
    codes = codebook_maps(codebook)
    # One order for both columns, so that rows pass through one window.
    visits = Window.partitionBy(*SUBJECT).orderBy("event_ord")
    earlier = visits.rangeBetween(Window.unboundedPreceding, -1)
    whole = visits.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = current.withColumn("_born", F.when(F.col("event") == "prescreening", parse_date(F.col("dob"))))
    dated = F.when(F.col("event_ord").isNotNull(), F.col("visit_date"))
    rows = rows.withColumns({"_age": F.max(calendar_age(F.col("_born"), F.col("visit_date"))).over(whole), "_before": F.max(dated).over(earlier)})
    bmi = F.when(F.col("height") > 0, F.try_divide(BMI_FACTOR * F.col("weight"), F.col("height") * F.col("height")))
    unmet = F.lit(False)
    for c in ("incl1", "incl2", "incl3", "incl4"):
        unmet = unmet | F.coalesce(F.col(c) == 0, F.lit(False))
    barred = F.coalesce(F.col("eligible") == 0, F.lit(False)) | F.coalesce(F.col("consent") == 0, F.lit(False))
    rules = [("unknown_code", c, ~F.col(c).cast("string").isin(list(codes.get(c, {})))) for c in CODED_COLUMNS]
    rules += [
        ("no_date", "visit_date", F.col("visit_date").isNull()),
        ("after_export", "visit_date", F.col("visit_date") > F.col("as_of")),
        ("out_of_order", "visit_date", F.col("event_ord").isNotNull() & (F.col("visit_date") < F.col("_before"))),
        ("wrong_age", "age_sc", F.abs(F.col("age_sc") - F.col("_age")) > AGE_TOLERANCE),
        ("wrong_bmi", "bmi", F.abs(F.col("bmi") - bmi) > BMI_TOLERANCE),
        ("wrong_inclusion", "met_incl", (F.col("met_incl") == 1) & unmet),
        ("not_eligible", "randomize", (F.col("randomize") == 1) & barred),
    ]
    none = F.array().cast("array<struct<rule:string,variable:string>>")
    found = [F.when(fails, F.array(F.struct(F.lit(rule).alias("rule"), F.lit(variable).alias("variable")))).otherwise(none) for rule, variable, fails in rules]
    return rows.withColumn("failures", F.concat(*found)).drop("_born", "_age", "_before")


def discrepancies(checked: DataFrame) -> DataFrame:
    """One row per record, rule and variable that fails, from :func:`with_failures`."""
    return checked.select(*KEY, "site", F.inline("failures")).select(*KEY, "rule", "variable", "site")


def visit_offsets(current: DataFrame, schedule: DataFrame, width: int = WINDOW_DAYS) -> DataFrame:
    """Planned visits other than screening, with their days after screening and whether they were early or late."""
    screened = F.max(F.when(F.col("event") == "screening", F.col("visit_date"))).over(Window.partitionBy(*SUBJECT))
    planned = schedule.filter(F.col("planned_offset_days").isNotNull()).select(F.col("event_name").alias("event"), "planned_offset_days")
    rows = current.select(*KEY, "site", "visit_date", screened.alias("_screened")).filter(F.col("event") != "screening")
    rows = rows.join(planned, "event").withColumn("offset", F.datediff("visit_date", "_screened"))
    missed = F.col("offset") - F.col("planned_offset_days")
    timing = F.when(missed < -width, F.lit("early")).when(missed > width, F.lit("late"))
    return rows.select(*KEY, "site", "visit_date", "planned_offset_days", "offset", timing.alias("timing"))


def visit_windows(offsets: DataFrame) -> DataFrame:
    """Dated, undated, early and late visits per study, site and event, from :func:`visit_offsets`."""
    counts = offsets.groupBy("study_id", "site", "event").agg(
        F.count("offset").alias("n_visits"),
        F.count_if(F.col("offset").isNull()).alias("n_undated"),
        F.count_if(F.col("timing") == "early").alias("n_early"),
        F.count_if(F.col("timing") == "late").alias("n_late"),
    )
    outside = F.try_divide(100.0 * (F.col("n_early") + F.col("n_late")), F.col("n_visits"))
    return counts.withColumn("pct_outside", outside)
