"""Trial outcomes: score changes from baseline and time to drop-out, compared between arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.stats import chi2_upper, t_two_sided, with_t_quantile
from cohortlab.operators.inference import welch_columns
from cohortlab.operators.reshape import roster_from_rollup
from cohortlab.operators.snapshot import SUBJECT

ARMS = (1, 2)


def outcome_change(scores: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Change of each score from baseline to every later visit, per arm, with a Welch test between arms.

    ``scores`` is the long score frame. A change needs the subject's value at both visits. The confidence
    interval is Student's, and null, like the standard deviation, for a single change. The baseline is copied
    inside a subject's rows, and the test reads the two arms' summary rows, so the scores are read once.
    """
    own = Window.partitionBy(*SUBJECT, "variable")
    base = F.max(F.when(F.col("event") == "baseline", F.col("value"))).over(own)
    changes = scores.withColumn("base", base).filter((F.col("event") != "baseline") & F.col("base").isNotNull())
    change = F.col("value") - F.col("base")
    arms = changes.groupBy("study_id", "variable", "event", "group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("base").alias("mean_baseline"),
        F.avg(change).alias("mean_change"),
        F.var_samp(change).alias("variance"),
    )
    both = Window.partitionBy("study_id", "variable", "event")
    for arm in ARMS:
        for short, column in (("n", "n"), ("m", "mean_change"), ("v", "variance")):
            arms = arms.withColumn(f"{short}{arm}", F.max(F.when(F.col("group") == arm, F.col(column))).over(both))
    testable, t, df = welch_columns()
    arms = arms.withColumn("t", F.when(testable, t)).withColumn("df", F.when(testable, df))
    arms = arms.withColumn("own_df", F.when(F.col("n") > 1, (F.col("n") - 1).cast("double")))
    arms = with_t_quantile(arms, 1 - (1 - confidence) / 2, "own_df", "tq")
    half = F.col("tq") * F.sqrt(F.col("variance") / F.col("n"))
    return arms.select(
        "study_id",
        "variable",
        "event",
        F.col("group").cast("int"),
        F.col("n").cast("long"),
        "mean_baseline",
        "mean_change",
        F.sqrt("variance").alias("sd_change"),
        (F.col("mean_change") - half).alias("ci_low"),
        (F.col("mean_change") + half).alias("ci_high"),
        t_two_sided(F.col("t"), F.col("df")).alias("p_value"),
    )


def retention_curve(rollup: DataFrame) -> DataFrame:
    """Kaplan-Meier share of randomized subjects retained by day on study, per arm, with a log-rank test.

    Subjects who left on a known day drop out on it; all others are censored on their last day and still
    count as at risk there. Subjects are first counted per study and day, and everything else runs over
    those counts, whose number is bounded by the days a study has run. ``logrank_p`` is null where the
    two arms cannot differ (variance 0).
    """
    roster = roster_from_rollup(rollup).filter(F.col("group").isin(*ARMS) & (F.col("days_in") >= 0))
    dropped = (F.col("status") == "Did Not Complete") & F.col("end").isNotNull()
    daily = roster.groupBy("study_id", F.col("days_in").alias("day")).agg(
        *[F.count_if(F.col("group") == a).alias(f"left{a}") for a in ARMS],
        *[F.count_if((F.col("group") == a) & dropped).alias(f"d{a}") for a in ARMS],
    )
    onward = Window.partitionBy("study_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    for arm in ARMS:
        daily = daily.withColumn(f"n{arm}", F.sum(f"left{arm}").over(onward))
    n = (F.col("n1") + F.col("n2")).cast("double")
    d = F.col("d1") + F.col("d2")
    share = F.col("n1") / n
    study = Window.partitionBy("study_id")
    excess = F.sum(F.col("d1") - d * share).over(study)
    variance = F.sum(F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)).over(study)
    daily = daily.withColumn("excess", excess).withColumn("variance", variance)
    logrank = F.when(F.col("variance") > 0, F.col("excess") ** 2 / F.col("variance"))
    per_arm = F.array(*[F.struct(F.lit(a).alias("group"), F.col(f"n{a}").alias("n_risk"), F.col(f"d{a}").alias("n_dropped")) for a in ARMS])
    rows = daily.withColumn("logrank_p", chi2_upper(logrank, F.lit(1.0))).select("study_id", "day", "logrank_p", F.inline(per_arm))
    rows = rows.filter(F.col("n_dropped") > 0)
    upto = Window.partitionBy("study_id", "group").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "study_id",
        F.col("group").cast("int"),
        F.col("day").cast("int"),
        F.col("n_risk").cast("long"),
        F.col("n_dropped").cast("long"),
        F.product(1 - F.col("n_dropped") / F.col("n_risk")).over(upto).alias("retained"),
        "logrank_p",
    )
