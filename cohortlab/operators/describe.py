"""Descriptive summaries: data-review profiles, per-variable summaries, level
counts, cross tables, missing counts and histograms.

Every summary is one grouped aggregation over an ``unpivot`` of the analysis
columns, so adding variables widens a single scan instead of adding jobs.
Quantiles interpolate linearly at position 1 + p(n - 1). Those of subjects use Spark's
exact ``percentile``, which keeps a map of distinct values per group; those of all visits
are found by rank, so that no task holds all distinct values of a column.
Windows only run over already-aggregated level or variable tables.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.inference import running_count
from cohortlab.operators.normality import shapiro_wilk
from cohortlab.operators.snapshot import CURRENT_COLUMNS
from cohortlab.session import materialize

CONTINUOUS = ["age", "bmi", "sbp", "dbp"]
CATEGORICAL = ["sex_label", "race_eth", "bmi_band"]
PROFILE_LEVEL_LIMIT = 20
QUARTILES = [0.25, 0.5, 0.75]


def _text(df: DataFrame, c: str) -> F.Column:
    t = dict(df.dtypes)[c]
    if t == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def _value_counts(current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (study, column, text value), nulls included.

    The profiles read this table twice (column sizes, then the kept values), so
    callers checkpoint it rather than recompute the current rows for each read.
    """
    wide = current.select("study_id", *[_text(current, c).alias(c) for c in columns])
    long = wide.unpivot("study_id", list(columns), "variable", "value")
    return long.groupBy("study_id", "variable", "value").agg(F.count(F.lit(1)).alias("n"))


def _column_sizes(counts: DataFrame) -> DataFrame:
    return counts.groupBy("study_id", "variable").agg(
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
    )


def profile_levels(current: DataFrame, limit: int = PROFILE_LEVEL_LIMIT) -> DataFrame:
    """Value counts, nulls included, of columns with at most ``limit`` distinct values per study."""
    cols = [c for c in CURRENT_COLUMNS if c not in ("study_id", "record_id")]
    counts = materialize(_value_counts(current, cols))
    small = _column_sizes(counts).filter(F.col("n_distinct") <= limit).select("study_id", "variable")
    out = counts.join(small, ["study_id", "variable"], "left_semi")
    return out.select("study_id", "variable", "value", F.col("n").cast("long"))


def profile_multiplicity(current: DataFrame, limit: int = PROFILE_LEVEL_LIMIT) -> DataFrame:
    """For columns with more than ``limit`` distinct values: how many values occur m times, plus nulls."""
    cols = [c for c in CURRENT_COLUMNS if c != "study_id"]
    counts = materialize(_value_counts(current, cols))
    sizes = _column_sizes(counts).filter(F.col("n_distinct") > limit)
    values = counts.filter(F.col("value").isNotNull()).join(sizes.select("study_id", "variable"), ["study_id", "variable"], "left_semi")
    times = values.groupBy("study_id", "variable", F.col("n").alias("times")).agg(F.count(F.lit(1)).alias("n_values"))
    nulls = sizes.select("study_id", "variable", F.lit(None).cast("long").alias("times"), F.col("n_null").alias("n_values"))
    out = times.unionByName(nulls)
    return out.select("study_id", "variable", F.col("times").cast("long"), F.col("n_values").cast("long"))


def _stats(value: F.Column) -> list[F.Column]:
    q = F.percentile(value, QUARTILES)
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"),
        q.getItem(0).alias("q1"),
        q.getItem(1).alias("median"),
        q.getItem(2).alias("q3"),
        F.max(value).alias("max"),
    ]


def quartiles_by_rank(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact quartiles per ``keys`` from rows of distinct non-null ``value`` and count ``c``, as ``percentile`` gives them.

    The values around each quartile are found by their ranks, which come from counts per range of values. So no task holds
    all distinct values of a column.
    """
    ranked = running_count(counts, keys, "c", "le")
    sizes = ranked.groupBy(*keys).agg(F.max("le").alias("n"))
    ranked = ranked.join(sizes, list(keys))
    found = []
    for i, p in enumerate(QUARTILES):
        place = F.lit(p) * (F.col("n") - 1)
        for side, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            found.append(F.max(F.when((F.col("le") > rank) & (F.col("le") - F.col("c") <= rank), F.col("value"))).alias(f"{side}{i}"))
    out = ranked.groupBy(*keys, "n").agg(*found)
    part = [F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1)) for p in QUARTILES]
    values = [((1 - part[i]) * F.col(f"low{i}") + part[i] * F.col(f"high{i}")).alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return out.select(*keys, *values)


def profile_ranges(current: DataFrame) -> DataFrame:
    """Count, nulls, min, quartiles, mean and max of each double column and the visit date (as days)."""
    doubles = [c for c, t in current.dtypes if t == "double"]
    wide = current.select("study_id", *[F.col(c) for c in doubles], F.unix_date("visit_date").cast("double").alias("visit_date"))
    keys = ["study_id", "variable"]
    # Counts per distinct value, read for the totals and for the ranks.
    counts = materialize(wide.unpivot("study_id", [*doubles, "visit_date"], "variable", "value").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c")))
    filled = F.col("value").isNotNull()
    totals = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(filled, F.col("c"))), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(~filled, F.col("c"))), F.lit(0)).alias("n_null"),
        F.min("value").alias("min"),
        F.sum(F.col("value") * F.col("c")).alias("_sum"),
        F.max("value").alias("max"),
    )
    out = totals.join(quartiles_by_rank(counts.where(filled), keys), keys, "left").withColumn("mean", F.try_divide("_sum", "n"))
    return out.select(*keys, F.col("n").cast("long"), F.col("n_null").cast("long"), "min", "q1", "median", "mean", "q3", "max")


def _group_labels(group: F.Column) -> F.Column:
    """Arm 1 or 2 plus null (all subjects), or null alone for subjects in no arm."""
    return F.when(group.isin(1, 2), F.array(group, F.lit(None).cast("int"))).otherwise(F.array(F.lit(None).cast("int")))


def continuous_summary(frame: DataFrame, variables: Sequence[str] = CONTINUOUS) -> DataFrame:
    """Mean, SD, median, quartiles and range per study, variable and arm (null = all subjects)."""
    long = frame.select("study_id", F.explode(_group_labels(F.col("group"))).alias("group"), *variables)
    long = long.unpivot(["study_id", "group"], list(variables), "variable", "value")
    agg = long.groupBy("study_id", "variable", "group").agg(*_stats(F.col("value")))
    grid = frame.select("study_id").distinct().select(
        "study_id",
        F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"),
    ).select("study_id", "variable", F.explode(F.array(F.lit(1), F.lit(2), F.lit(None).cast("int"))).alias("group"))
    out = grid.join(agg, [grid.study_id == agg.study_id, grid.variable == agg.variable, grid.group.eqNullSafe(agg.group)], "left")
    return out.select(
        grid.study_id,
        grid.variable,
        grid.group.cast("int").alias("group"),
        F.coalesce(agg.n, F.lit(0)).cast("long").alias("n"),
        "mean",
        "sd",
        "median",
        "q1",
        "q3",
        "min",
        "max",
    )


def _levels(frame: DataFrame, variables: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return frame.select("study_id", *extra, *[F.col(v).cast("string").alias(v) for v in variables]).unpivot(
        ["study_id", *extra], list(variables), "variable", "level"
    )


def categorical_summary(frame: DataFrame, variables: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Count and percent of non-null values per level, with the variable's null count."""
    counts = _levels(frame, variables).groupBy("study_id", "variable", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("study_id", "variable")
    counts = counts.select(
        "*",
        F.sum(F.when(F.col("level").isNotNull(), F.col("n"))).over(w).alias("n_valid"),
        F.coalesce(F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(w), F.lit(0)).alias("n_missing"),
    )
    out = counts.filter(F.col("level").isNotNull())
    return out.select(
        "study_id", "variable", "level", F.col("n").cast("long"), (100.0 * F.col("n") / F.col("n_valid")).alias("pct"), F.col("n_missing").cast("long")
    )


def crosstab_percent(frame: DataFrame, variables: Sequence[str] = CATEGORICAL, groups: Sequence[int] = (1, 2)) -> DataFrame:
    """Level-by-arm counts with column and row percents, zero cells kept."""
    rows = frame.filter(F.col("group").isin(list(groups)))
    long = _levels(rows, variables, ["group"]).filter(F.col("level").isNotNull())
    counts = long.groupBy("study_id", "variable", "level", "group").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.select("study_id", "variable", "level").distinct()
    grid = levels.select("*", F.explode(F.array(*[F.lit(g) for g in groups])).alias("group"))
    cells = grid.join(counts, ["study_id", "variable", "level", "group"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    by_group = Window.partitionBy("study_id", "variable", "group")
    by_level = Window.partitionBy("study_id", "variable", "level")
    col_tot = F.sum("n").over(by_group)
    row_tot = F.sum("n").over(by_level)
    return cells.select(
        "study_id",
        "variable",
        "level",
        F.col("group").cast("int"),
        F.col("n").cast("long"),
        F.when(col_tot > 0, 100.0 * F.col("n") / col_tot).alias("col_pct"),
        F.when(row_tot > 0, 100.0 * F.col("n") / row_tot).alias("row_pct"),
    )


def _slug(level: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", level.lower()).strip("_") or "blank"


def frequency_table(frame: DataFrame, variable: str, levels: Sequence[str], groups: Sequence[int] = (1, 2)) -> DataFrame:
    """One row per study and arm, one count and one within-arm percent column per level.

    ``levels`` fixes the pivot columns (so the plan does not first collect the
    distinct values); counts and percents come from the same cell.
    """
    rows = frame.filter(F.col("group").isin(list(groups)) & F.col(variable).isNotNull())
    counts = rows.groupBy("study_id", "group").pivot(variable, list(levels)).agg(F.count(F.lit(1)))
    totals = rows.groupBy("study_id", "group").agg(F.count(F.lit(1)).alias("n_total"))
    out = totals.join(counts, ["study_id", "group"], "left")
    cols = [F.col("study_id"), F.col("group").cast("int"), F.col("n_total").cast("long")]
    for lv in levels:
        n = F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("long")
        cols += [n.alias(f"n_{_slug(lv)}"), (100.0 * n / F.col("n_total")).alias(f"pct_{_slug(lv)}")]
    return out.select(*cols)


MISSING_VARIABLES = ["age", "bmi", "sbp", "dbp", "sex_label", "race_eth", "bmi_band"]


def missing_summary(frame: DataFrame, variables: Sequence[str] = MISSING_VARIABLES) -> DataFrame:
    """Null count per variable, and a per-study footnote of the non-zero counts in variable order."""
    per = frame.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_total"), *[F.count_if(F.col(v).isNull()).alias(v) for v in variables]
    )
    note = F.concat_ws(", ", *[F.when(F.col(v) > 0, F.concat(F.lit(f"{v} ("), F.col(v).cast("string"), F.lit(")"))) for v in variables])
    per = per.withColumn("footnote", note)
    long = per.unpivot(["study_id", "n_total", "footnote"], list(variables), "variable", "n_missing")
    return long.select("study_id", "variable", F.col("n_missing").cast("long"), F.col("n_total").cast("long"), "footnote")


def missing_by_visit(measured: DataFrame, measures: Sequence[str] = ("height", "weight", "bmi", "sbp", "dbp")) -> DataFrame:
    """Null counts of each measure per visit present, joined by ' / ' in visit order."""
    from cohortlab.operators.snapshot import event_order

    per = measured.groupBy("study_id", "event").agg(*[F.count_if(F.col(m).isNull()).alias(m) for m in measures])
    long = per.withColumn("ord", event_order(F.col("event"))).unpivot(["study_id", "event", "ord"], list(measures), "variable", "n")
    grouped = long.groupBy("study_id", "variable").agg(
        F.count(F.lit(1)).alias("n_events"), F.array_sort(F.collect_list(F.struct("ord", "n"))).alias("_c")
    )
    return grouped.select(
        "study_id",
        "variable",
        F.col("n_events").cast("long"),
        F.array_join(F.transform("_c", lambda s: s["n"].cast("string")), " / ").alias("missing_text"),
    )


def _nice_width(raw: F.Column) -> F.Column:
    """Smallest of 1, 2, 5 or 10 times a power of ten that is at least ``raw``."""
    p = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    f = raw / p
    step = F.when(f <= 1, 1.0).when(f <= 2, 2.0).when(f <= 5, 5.0).otherwise(10.0)
    return step * p


def histogram_bins(frame: DataFrame, variables: Sequence[str] = CONTINUOUS) -> DataFrame:
    """Bin counts per study and variable: Sturges' bin count, rounded bin width, right-closed bins
    with the lowest edge included; empty bins are listed with n = 0.

    One range aggregate per (study, variable), a join back to the values, and a
    count per bin; bins are generated from the range, so nothing is collected.
    """
    long = frame.select("study_id", *variables).unpivot("study_id", list(variables), "variable", "value").filter(F.col("value").isNotNull())
    rng = long.groupBy("study_id", "variable").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    k = F.ceil(F.log2(F.col("n").cast("double")) + 1)
    raw = (F.col("hi") - F.col("lo")) / k
    width = F.when(F.col("hi") > F.col("lo"), _nice_width(raw)).otherwise(F.lit(1.0))
    rng = rng.withColumn("width", width)
    rng = rng.withColumn("start", F.floor(F.col("lo") / F.col("width")) * F.col("width"))
    nbins = F.greatest(F.lit(1), F.ceil(F.round((F.col("hi") - F.col("start")) / F.col("width"), 9)).cast("int"))
    rng = rng.withColumn("n_bins", nbins)
    binned = long.join(rng.select("study_id", "variable", "start", "width", "n_bins"), ["study_id", "variable"])
    idx = F.greatest(F.lit(1), F.ceil(F.round((F.col("value") - F.col("start")) / F.col("width"), 9)).cast("int"))
    counts = binned.groupBy("study_id", "variable", F.least(idx, F.col("n_bins")).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("study_id", "variable", "start", "width", F.explode(F.sequence(F.lit(1), F.col("n_bins"))).alias("bin"))
    out = grid.join(counts, ["study_id", "variable", "bin"], "left")
    return out.select(
        "study_id",
        "variable",
        F.col("bin").cast("int"),
        (F.col("start") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("start") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


# Values used for a normality test; larger groups are sampled down to this many.
NORMALITY_SAMPLE = 5000


def normality_screen(frame: DataFrame, variables: Sequence[str] = CONTINUOUS, sample: int = NORMALITY_SAMPLE, seed: int = 20240101) -> DataFrame:
    """Shapiro-Wilk W and p per study and variable, on at most ``sample`` non-null values.

    Larger groups keep the ``sample`` values with the smallest seeded hash of
    (study, subject, variable): a hash threshold first cuts each group to a little
    over ``sample`` rows, then an exact ranking over that bounded remainder picks the sample.
    """
    long = frame.select("study_id", "record_id", *variables).unpivot(["study_id", "record_id"], list(variables), "variable", "value")
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    h = (F.xxhash64(F.lit(seed), "study_id", "record_id", "variable").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    long = long.withColumn("_h", h)
    sizes = long.groupBy("study_id", "variable").agg(F.count(F.lit(1)).alias("n"))
    slack = sample + 10 * math.sqrt(sample) + 100
    long = long.join(sizes, ["study_id", "variable"]).filter(F.col("_h") <= F.least(F.lit(1.0), F.lit(slack) / F.col("n")))
    w = Window.partitionBy("study_id", "variable").orderBy("_h", "record_id")
    picked = long.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample)

    keys = ["study_id", "variable"]
    out = shapiro_wilk(picked, keys).join(sizes, keys)
    return out.select(*keys, F.col("n").cast("long"), "n_used", "statistic", "p_value")


def distribution_table(frame: DataFrame, variables: Sequence[str] = CONTINUOUS) -> DataFrame:
    """Missing count and percent, mean, SD, five-number summary and normality p per variable."""
    long = frame.select("study_id", *variables).unpivot("study_id", list(variables), "variable", "value")
    agg = long.groupBy("study_id", "variable").agg(
        *_stats(F.col("value")), F.count(F.lit(1)).alias("n_all"), F.count_if(F.col("value").isNull()).alias("n_missing")
    )
    normal = normality_screen(frame, variables).select("study_id", "variable", F.col("p_value").alias("normality_p"))
    out = agg.join(normal, ["study_id", "variable"], "left")
    return out.select(
        "study_id",
        "variable",
        F.col("n_missing").cast("long"),
        (100.0 * F.col("n_missing") / F.col("n_all")).alias("pct_missing"),
        "mean",
        "sd",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "normality_p",
    )
