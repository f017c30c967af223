"""Oversight across sites and studies: sites that stand out, and people enrolled in two studies at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.progress import site_summary
from cohortlab.operators.reshape import SCORES, roster_from_rollup, subject_rollup
from cohortlab.operators.review import visit_offsets, visit_windows
from cohortlab.operators.snapshot import SUBJECT

# A site is flagged when its share lies more than this many standard errors from that of the other sites.
OUTLYING = 3.0
# Readings rounded to a multiple of this suggest that values were estimated, not measured.
ROUND_TO = 10
# Two records may be of one person if their heights differ by less than this many inches.
HEIGHT_TOLERANCE = 1.25
# Stays are compared within periods of this many days.
PERIOD_DAYS = 90


def _sum_if(values: list[str], test) -> F.Column:
    """How many of a group's values pass ``test``, over several columns."""
    total = F.lit(0)
    for c in values:
        total = total + F.count_if(test(F.col(c)))
    return total


def site_monitoring(current: DataFrame, schedule: DataFrame, outlying: float = OUTLYING) -> DataFrame:
    """Each site's share of drop-outs, missing scores, rounded readings and off-schedule visits against its study's other sites.

    The statistic is that of a two-sample comparison of proportions. Rows without a site are left out. Each indicator is
    an aggregate per site; only those small tables are compared with each other.
    """
    site = ["study_id", "site"]
    scored = schedule.where("collects_scores").select(F.col("event_name").alias("event")).distinct()
    pressures = ["sbp", "dbp"]
    shares = {
        "dropped": site_summary(subject_rollup(current)).select(*site, F.col("n_randomized").alias("n"), F.col("n_not_completed").alias("k")),
        "no_score": current.join(scored, "event", "left_semi")
        .groupBy(*site)
        .agg((F.lit(len(SCORES)) * F.count(F.lit(1))).alias("n"), _sum_if(SCORES, lambda v: v.isNull()).alias("k")),
        "round_reading": current.groupBy(*site).agg(
            _sum_if(pressures, lambda v: v.isNotNull()).alias("n"), _sum_if(pressures, lambda v: v % ROUND_TO == 0).alias("k")
        ),
        "off_window": visit_windows(visit_offsets(current, schedule))
        .groupBy(*site)
        .agg(F.sum("n_visits").alias("n"), F.sum(F.col("n_early") + F.col("n_late")).alias("k")),
    }
    rows = None
    for indicator, counts in shares.items():
        counts = counts.where("site is not null").withColumn("indicator", F.lit(indicator))
        rows = counts if rows is None else rows.unionByName(counts)
    study = Window.partitionBy("study_id", "indicator")
    rows = rows.withColumns({"all_n": F.sum("n").over(study), "all_k": F.sum("k").over(study)})
    rows = rows.withColumn("n_others", F.col("all_n") - F.col("n")).where("n > 0 and n_others > 0")
    rows = rows.withColumns(
        {"share": F.col("k") / F.col("n"), "share_others": (F.col("all_k") - F.col("k")) / F.col("n_others"), "p": F.col("all_k") / F.col("all_n")}
    )
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("n") + 1 / F.col("n_others")))
    varies = (F.col("all_k") > 0) & (F.col("all_k") < F.col("all_n"))
    rows = rows.withColumn("z", F.when(varies, (F.col("share") - F.col("share_others")) / error))
    flagged = F.coalesce(F.abs("z") > outlying, F.lit(False))
    return rows.select(*site, "indicator", F.col("n").cast("long"), "share", F.col("n_others").cast("long"), "share_others", "z", flagged.alias("flagged"))


def double_enrollment(rollup: DataFrame, tolerance: float = HEIGHT_TOLERANCE) -> DataFrame:
    """Pairs of randomized subjects of different studies who may be one person on both studies at the same time.

    They share birth date, sex and race, their heights differ by less than ``tolerance`` inches, and they have at least one
    day on study in common. Subjects who lack one of these are in no pair.

    Subjects meet only where they agree on all of these and on a height range and a period of time, so a common birth date
    (say, a default one) does not bring all of its subjects together. A pair that shares several periods is taken in
    the one in which the later stay starts.
    """
    last = F.coalesce(F.col("end"), F.col("as_of"))
    stays = roster_from_rollup(rollup).select(*SUBJECT, "dob", "sex", "race", "height", "start", last.alias("last"))
    stays = stays.dropna().where("last >= start")

    def period(day: F.Column) -> F.Column:
        return F.floor(F.unix_date(day) / PERIOD_DAYS)

    # A little wider than the tolerance, so that rounding never puts two close heights two ranges apart.
    stays = stays.withColumn("range", F.floor(F.col("height") / (tolerance * 1.001)))
    stays = stays.withColumn("period", F.explode(F.sequence(period(F.col("start")), period(F.col("last")))))
    near = F.explode(F.array(*[F.col("range") + d for d in (-1, 0, 1)]))
    same = ["dob", "sex", "race", "range", "period"]
    a = stays.withColumn("range", near).select(*same, *[F.col(c).alias(f"{c}_a") for c in (*SUBJECT, "height", "start", "last")])
    b = stays.select(*same, *[F.col(c).alias(f"{c}_b") for c in (*SUBJECT, "height", "start", "last")])
    later, sooner = F.greatest("start_a", "start_b"), F.least("last_a", "last_b")
    pairs = a.join(b, same).where(
        (F.col("study_id_a") < F.col("study_id_b"))
        & (F.abs(F.col("height_a") - F.col("height_b")) < tolerance)
        & (later <= sooner)
        & (period(later) == F.col("period"))
    )
    return pairs.select(
        F.col("study_id_a").alias("study_a"),
        F.col("record_id_a").alias("record_a"),
        F.col("study_id_b").alias("study_b"),
        F.col("record_id_b").alias("record_b"),
        "dob",
        (F.datediff(sooner, later) + 1).cast("int").alias("overlap_days"),
    )
