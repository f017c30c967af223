"""De-identified table of randomized subjects, safe to share outside the study team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.progress import last_stage
from cohortlab.operators.reshape import roster_from_rollup

# Columns that could single a subject out together, and how many subjects must share them.
CLASS = ["study_id", "age_band", "sex_label", "race_eth"]
SMALLEST_CLASS = 5
OLDEST_BAND = 90


def shared_subjects(rollup: DataFrame) -> DataFrame:
    """Randomized subjects with a ten-year age band and without dates, site, notes or subject number."""
    band = F.least(F.floor(F.col("age") / 10) * 10, F.when(F.col("age").isNotNull(), F.lit(OLDEST_BAND)))
    return roster_from_rollup(rollup).select(
        "study_id",
        band.cast("int").alias("age_band"),
        "sex_label",
        "race_eth",
        F.col("group").cast("int").alias("arm"),
        "status",
        "days_in",
        last_stage().cast("int").alias("last_stage"),
    )


def class_decisions(subjects: DataFrame, k: int = SMALLEST_CLASS) -> DataFrame:
    """What happens to each class of like subjects: its size, the race-ethnicity shown, and whether it is released.

    Classes below ``k`` subjects show 'Withheld'; those that stay below ``k`` after that are left out. Both
    steps run over the table of classes, so one very common class never gathers its subjects in one task.
    """
    sizes = subjects.groupBy(*CLASS).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("shown", F.when(F.col("n") < k, F.lit("Withheld")).otherwise(F.col("race_eth")))
    anew = ["study_id", "age_band", "sex_label", "shown"]
    merged = sizes.groupBy(*anew).agg(F.sum("n").alias("n_shown"))
    return _join_null_safe(sizes, merged, anew).withColumn("released", F.col("n_shown") >= k)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null; keys come from ``left``."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in keys})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return left.join(renamed, same).drop(*[f"_{c}" for c in keys])


def release_dataset(subjects: DataFrame, decisions: DataFrame) -> DataFrame:
    """The subjects that may be shared; every class among them has the smallest size or more."""
    kept = decisions.filter("released").select(*CLASS, "shown")
    out = _join_null_safe(subjects, kept, CLASS).withColumn("race_eth", F.col("shown"))
    return out.select(*CLASS, "arm", "status", "days_in", "last_stage")


def release_report(decisions: DataFrame) -> DataFrame:
    """Subjects released, released with their race-ethnicity withheld, and left out, per study."""
    withheld = F.col("released") & ~F.col("shown").eqNullSafe(F.col("race_eth"))
    return decisions.groupBy("study_id").agg(
        F.coalesce(F.sum(F.when(F.col("released"), F.col("n"))), F.lit(0)).alias("n_released"),
        F.coalesce(F.sum(F.when(withheld, F.col("n"))), F.lit(0)).alias("n_withheld"),
        F.coalesce(F.sum(F.when(~F.col("released"), F.col("n"))), F.lit(0)).alias("n_left_out"),
    )
