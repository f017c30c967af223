"""Hypothesis tests as grouped Spark jobs over all strata at once.

Inputs are long tables: ``(strata..., group, value)`` for numeric tests and
``(strata..., level, col, n)`` contingency cells for association tests. Each test
first reduces rows to per-stratum moments or to counts per distinct value and
group; ranks come from running counts over the distinct values of a stratum
(never from sorting raw rows), and tails are JVM-side special functions. Exact and
resampled tests hand one stratum's reduced table at a time to a numpy kernel via
``applyInPandas``; those kernels are seeded by the stratum key, so results do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import exact as K
from cohortlab.functions.stats import chi2_upper, f_upper, normal_two_sided, t_two_sided
from cohortlab.session import materialize, ship_kernels, spread_by

ship_kernels()

SCORE_STRATA = ["study_id", "event", "variable"]
# Smallest arm size at which the rank-sum test uses the normal approximation.
RANK_SUM_EXACT_BELOW = 50
# Routing rule of the automatic association test.
MIN_EXPECTED = 5.0
MIN_TOTAL = 30
# Tasks that share the replicates of one stratum's Monte Carlo test.
REPLICATE_BLOCKS = 10


def _cols(strata: Sequence[str]) -> list[str]:
    return list(strata)


# ---------------------------------------------------------------- two groups, numeric


def welch_t(long: DataFrame, strata: Sequence[str] = SCORE_STRATA, group: str = "group", first: int = 1, second: int = 2) -> DataFrame:
    """Welch's unpooled two-sample t-test, ``first`` minus ``second``, Satterthwaite df."""
    g, v = F.col(group), F.col("value")
    agg = long.groupBy(*strata).agg(
        F.count(F.when(g == first, v)).alias("n1"),
        F.avg(F.when(g == first, v)).alias("m1"),
        F.var_samp(F.when(g == first, v)).alias("v1"),
        F.count(F.when(g == second, v)).alias("n2"),
        F.avg(F.when(g == second, v)).alias("m2"),
        F.var_samp(F.when(g == second, v)).alias("v2"),
    )
    testable, t, df = welch_columns()
    agg = agg.filter(testable)
    out = agg.select(*strata, (F.col("n1") + F.col("n2")).cast("long").alias("n"), t.alias("statistic"), df.alias("df"), "n1", "n2", "m1", "m2", "v1", "v2")
    return out.withColumn("p_value", t_two_sided(F.col("statistic"), F.col("df")))


def welch_columns() -> tuple[F.Column, F.Column, F.Column]:
    """Whether Welch's test applies, its t and its df, from columns n1, m1, v1, n2, m2 and v2."""
    testable = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ~((F.col("v1") == 0) & (F.col("v2") == 0))
    a = F.col("v1") / F.col("n1")
    b = F.col("v2") / F.col("n2")
    t = (F.col("m1") - F.col("m2")) / F.sqrt(a + b)
    df = (a + b) ** 2 / (a**2 / (F.col("n1") - 1) + b**2 / (F.col("n2") - 1))
    return testable, t, df


# Value ranges per stratum for running counts; a hot stratum is spread over this many tasks.
RANK_BUCKETS = 64


def running_count(df: DataFrame, keys: Sequence[str], weight: str, name: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows of the same ``keys`` whose ``value`` is
    at most this row's value.

    Two levels, so no task holds a whole stratum: each stratum's values are cut into
    ranges at approximate quantiles (equal values share a range), the running sum
    runs within each (stratum, range), and each range's offset is a running sum over
    the small table of per-range totals.
    """
    keys = list(keys)
    # The input (counts per distinct value) is read by three branches; checkpoint it
    # once instead of recomputing its lineage for each.
    df = materialize(df)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*keys).agg(F.percentile_approx("value", probs, 1000).alias("_cuts"))
    ranged = df.join(cuts, keys).withColumn("_rg", F.size(F.filter("_cuts", lambda c: c < F.col("value")))).drop("_cuts")
    inner = Window.partitionBy(*keys, "_rg").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_in", F.sum(weight).over(inner))
    totals = ranged.groupBy(*keys, "_rg").agg(F.sum(weight).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    out = ranged.join(totals.drop("_tot"), [*keys, "_rg"])
    return out.withColumn(name, F.col("_off") + F.col("_in")).drop("_rg", "_in", "_off")


def value_ranks(long: DataFrame, strata: Sequence[str], group: str) -> DataFrame:
    """Counts per (stratum, value, group) with the value's tie size ``t`` and mid-rank.

    Ranks come from running counts over distinct values (see :func:`running_count`),
    never from sorting raw rows.
    """
    return count_ranks(long.groupBy(*strata, "value", group).agg(F.count(F.lit(1)).alias("c")), strata)


def count_ranks(counts: DataFrame, strata: Sequence[str]) -> DataFrame:
    """:func:`value_ranks` from the counts ``c`` per (stratum, value, group)."""
    same = Window.partitionBy(*strata, "value")
    counts = running_count(counts.withColumn("t", F.sum("c").over(same)), strata, "c", "le")
    return counts.withColumn("mid", F.col("le") - F.col("t") + (F.col("t") + 1) / 2.0)


def rank_sum(long: DataFrame, strata: Sequence[str] = SCORE_STRATA, group: str = "group", first: int = 1, second: int = 2) -> DataFrame:
    """Wilcoxon rank-sum test, normal approximation with tie and continuity corrections."""
    return _rank_sum_normal(value_ranks(long.filter(F.col(group).isin(first, second)), strata, group), strata, group, first, second)


def _rank_sum_normal(r: DataFrame, strata: Sequence[str], group: str, first: int, second: int) -> DataFrame:
    """:func:`rank_sum` from ranked counts."""
    g = F.col(group)
    agg = r.groupBy(*strata).agg(
        F.sum(F.when(g == first, F.col("c"))).alias("n1"),
        F.sum(F.when(g == second, F.col("c"))).alias("n2"),
        F.sum(F.when(g == first, F.col("c") * F.col("mid"))).alias("r1"),
        F.sum(F.col("c") * (F.col("t").cast("double") * F.col("t") - 1)).alias("ties"),
    ).filter((F.col("n1") > 0) & (F.col("n2") > 0))
    n1, n2 = F.col("n1"), F.col("n2")
    n = n1 + n2
    w = F.col("r1") - n1 * (n1 + 1) / 2.0
    mean = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * (n + 1 - F.col("ties") / (n * (n - 1)))
    diff = w - mean
    z = F.when(var > 0, (diff - 0.5 * F.signum(diff)) / F.sqrt(var))
    out = agg.select(*strata, n.cast("long").alias("n"), w.alias("statistic"), z.alias("z"), "n1", "n2")
    return out.withColumn("p_value", normal_two_sided(F.col("z")))


def rank_sum_exact(
    long: DataFrame, strata: Sequence[str] = SCORE_STRATA, group: str = "group", first: int = 1, second: int = 2, below: int = RANK_SUM_EXACT_BELOW
) -> DataFrame:
    """Exact conditional rank-sum test for strata where an arm has fewer than ``below`` values.

    statistic is arm ``first``'s rank sum; p is exact given the ties, computed by a kernel over the stratum's
    table of distinct values. Where its work would pass a limit (an arm of 49 beside some 4,500 values or more,
    far more for a smaller arm), p comes from the normal approximation; ``method`` says which.
    """
    g = F.col(group)
    keys = list(strata)
    # The sizes, the exact test and the approximation all start from these counts: the rows are read once.
    counts = materialize(long.filter(g.isin(first, second)).groupBy(*strata, "value", group).agg(F.count(F.lit(1)).alias("c")))
    per_value = counts.groupBy(*strata, "value").agg(F.sum("c").alias("t"), F.sum(F.when(g == first, F.col("c")).otherwise(0)).alias("c1"))
    sizes = per_value.groupBy(*strata).agg(
        F.sum("c1").alias("n1"), F.sum(F.col("t") - F.col("c1")).alias("n2"), F.count(F.lit(1)).alias("d")
    )
    small = sizes.filter((F.col("n1") > 0) & (F.col("n2") > 0) & ((F.col("n1") < below) | (F.col("n2") < below)))
    # The kernel adds at most min(N, d * m) times an array of (m + 1) by 2 m N counts, for d distinct
    # values, the smaller arm m and N values.
    n_all = (F.col("n1") + F.col("n2")).cast("double")
    m = F.least("n1", "n2").cast("double")
    feasible = F.least(n_all, F.col("d") * m) * (m + 1) * (2 * m * n_all + 1) <= F.lit(float(K.RANK_SUM_WORK))
    large = count_ranks(counts.join(small.filter(~feasible).select(*strata), keys, "left_semi"), strata)
    large = _rank_sum_normal(large, strata, group, first, second)
    first_ranks = F.col("statistic") + F.col("n1") * (F.col("n1") + 1) / 2.0
    large = large.select(*keys, "n", first_ranks.cast("double").alias("statistic"), "p_value", F.lit("normal").alias("method"))
    table = per_value.join(small.filter(feasible).select(*strata), keys, "left_semi")

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        ties = pdf["t"].to_numpy()
        c1 = pdf["c1"].to_numpy()
        before = np.concatenate([[0], np.cumsum(ties)[:-1]])
        r1 = float((c1 * (before + (ties + 1) / 2.0)).sum())
        p = K.rank_sum_exact_p(ties, c1)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update({"n": [int(ties.sum())], "statistic": [r1], "p_value": [p], "method": ["exact"]})
        return pd.DataFrame(row)

    schema = ", ".join(f"{k} string" for k in keys) + ", n long, statistic double, p_value double, method string"
    exact = spread_by(table.select(*keys, F.col("value").cast("double"), "t", "c1"), keys).groupBy(*keys).applyInPandas(test, schema)
    return exact.unionByName(large)


# ---------------------------------------------------------------- k groups, numeric


def _group_moments(long: DataFrame, strata: Sequence[str], group: str) -> DataFrame:
    per = long.groupBy(*strata, group).agg(
        F.count(F.lit(1)).alias("nj"), F.avg("value").alias("mj"), F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("vj")
    )
    return per.filter(F.col("nj") > 0)


def anova_oneway(long: DataFrame, strata: Sequence[str], group: str) -> DataFrame:
    """One-way ANOVA F across groups (null groups dropped); needs k >= 2 and N > k."""
    per = _group_moments(long.filter(F.col(group).isNotNull()), strata, group)
    agg = per.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("nj").alias("N"),
        F.sum(F.col("nj") * F.col("mj")).alias("s1"),
        F.sum((F.col("nj") - 1) * F.col("vj")).alias("ssw"),
        F.collect_list(F.struct("nj", "mj")).alias("_g"),
    ).filter((F.col("k") >= 2) & (F.col("N") > F.col("k")))
    grand = F.col("s1") / F.col("N")
    ssb = F.aggregate("_g", F.lit(0.0), lambda acc, s: acc + s["nj"] * (s["mj"] - grand) ** 2)
    d1 = (F.col("k") - 1).cast("double")
    d2 = (F.col("N") - F.col("k")).cast("double")
    stat = F.when(F.col("ssw") > 0, (ssb / d1) / (F.col("ssw") / d2))
    out = agg.select(*strata, F.col("N").cast("long").alias("n"), stat.alias("statistic"), d1.alias("df1"), d2.alias("df2"))
    return out.withColumn("p_value", f_upper(F.col("statistic"), F.col("df1"), F.col("df2")))


def kruskal_wallis(long: DataFrame, strata: Sequence[str], group: str) -> DataFrame:
    """Kruskal-Wallis H with tie correction on k - 1 df; needs k >= 2 non-empty groups."""
    r = value_ranks(long.filter(F.col(group).isNotNull()), strata, group)
    per = r.groupBy(*strata, group).agg(
        F.sum("c").alias("nj"), F.sum(F.col("c") * F.col("mid")).alias("rj"), F.sum(F.col("c") * (F.col("t").cast("double") * F.col("t") - 1)).alias("tj")
    )
    agg = per.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("nj").alias("N"),
        F.sum(F.col("rj") * F.col("rj") / F.col("nj")).alias("s"),
        F.sum("tj").alias("ties"),
    ).filter(F.col("k") >= 2)
    n = F.col("N").cast("double")
    corr = 1 - F.col("ties") / (n * n * n - n)
    h = F.when(corr > 0, (12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)) / corr)
    out = agg.select(*strata, F.col("N").cast("long").alias("n"), h.alias("statistic"), (F.col("k") - 1).cast("double").alias("df"))
    return out.withColumn("p_value", chi2_upper(F.col("statistic"), F.col("df")))


def anova_trend(long: DataFrame, strata: Sequence[str], order: str) -> DataFrame:
    """Linear contrast of group means over ordered groups j = 1..k (empty groups dropped).

    statistic = sum(c_j m_j) / sqrt(MSE sum(c_j^2 / n_j)), c_j = j - (k + 1) / 2, on N - k df.
    """
    per = _group_moments(long, strata, order)
    j = Window.partitionBy(*strata).orderBy(order)
    per = per.withColumn("j", F.row_number().over(j))
    agg = per.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("nj").alias("N"),
        F.sum((F.col("nj") - 1) * F.col("vj")).alias("ssw"),
        F.collect_list(F.struct("j", "nj", "mj")).alias("_g"),
    ).filter((F.col("k") >= 2) & (F.col("N") > F.col("k")))
    half = (F.col("k") + 1) / 2.0
    num = F.aggregate("_g", F.lit(0.0), lambda acc, s: acc + (s["j"] - half) * s["mj"])
    den = F.aggregate("_g", F.lit(0.0), lambda acc, s: acc + (s["j"] - half) ** 2 / s["nj"])
    df = (F.col("N") - F.col("k")).cast("double")
    mse = F.col("ssw") / df
    stat = F.when(mse > 0, num / F.sqrt(mse * den))
    out = agg.select(*strata, F.col("N").cast("long").alias("n"), stat.alias("statistic"), df.alias("df"))
    return out.withColumn("p_value", t_two_sided(F.col("statistic"), F.col("df")))


def _jonckheere_normal(counts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """J and its tie-corrected normal p for strata given as counts per (value, group order).

    J is the sum over groups b of the Mann-Whitney count of group b against all
    earlier groups, U_b = R_b - n_b (n_b + 1) / 2, with R_b the rank sum of group b
    within the pool of groups up to b. Each count row is copied into the pools of
    its own and every later group order (at most the number of orders), and ranks
    come from running counts over the distinct values of each pool.
    """
    # Groups are numbered 1..k by order within the stratum (a table of k rows each).
    ranks = counts.select(*keys, order).distinct()
    ranks = ranks.withColumn("_g", F.dense_rank().over(Window.partitionBy(*keys).orderBy(order)))
    ranks = ranks.withColumn("_k", F.max("_g").over(Window.partitionBy(*keys)))
    pooled = counts.join(ranks, [*keys, order]).withColumn("_pool", F.explode(F.sequence(F.col("_g"), F.col("_k"))))
    pool_keys = [*keys, "_pool"]
    per_value = pooled.groupBy(*pool_keys, "value").agg(
        F.sum("c").alias("_t"), F.sum(F.when(F.col("_g") == F.col("_pool"), F.col("c")).otherwise(0)).alias("_cb")
    )
    mid = F.col("_le") - F.col("_t") + (F.col("_t") + 1) / 2.0
    per_pool = running_count(per_value, pool_keys, "_t", "_le").withColumn("_mid", mid).groupBy(*pool_keys).agg(
        F.sum(F.col("_cb") * F.col("_mid")).alias("_r"), F.sum("_cb").cast("double").alias("_nb")
    )
    j = per_pool.groupBy(*keys).agg(F.sum(F.col("_r") - F.col("_nb") * (F.col("_nb") + 1) / 2.0).alias("statistic"))

    def terms(x: F.Column, prefix: str) -> list[F.Column]:
        return [
            F.sum(x * (x - 1) * (2 * x + 5)).alias(f"{prefix}a"),
            F.sum(x * (x - 1) * (x - 2)).alias(f"{prefix}b"),
            F.sum(x * (x - 1)).alias(f"{prefix}c"),
        ]

    sizes = counts.groupBy(*keys, order).agg(F.sum("c").cast("double").alias("_s"))
    sizes = sizes.groupBy(*keys).agg(F.sum("_s").alias("n"), F.sum(F.col("_s") ** 2).alias("_ss"), *terms(F.col("_s"), "s"))
    ties = counts.groupBy(*keys, "value").agg(F.sum("c").cast("double").alias("_t"))
    ties = ties.groupBy(*keys).agg(*terms(F.col("_t"), "t"))
    n = F.col("n")
    var = (
        (n * (n - 1) * (2 * n + 5) - F.col("sa") - F.col("ta")) / 72.0
        + F.col("sb") * F.col("tb") / (36.0 * n * (n - 1) * (n - 2))
        + F.col("sc") * F.col("tc") / (8.0 * n * (n - 1))
    )
    mean = (n * n - F.col("_ss")) / 4.0
    z = F.abs(F.col("statistic") - mean) / F.sqrt(var)
    out = j.join(sizes, keys).join(ties, keys)
    return out.select(
        *keys,
        n.cast("long").alias("n"),
        "statistic",
        F.when(var <= 0, F.lit(1.0)).otherwise(normal_two_sided(z)).alias("p_value"),
        F.lit("normal").alias("method"),
    )


def jonckheere_trend(long: DataFrame, strata: Sequence[str], order: str) -> DataFrame:
    """Jonckheere-Terpstra J over ordered groups, with a two-sided permutation p-value.

    Strata small enough for 50,000 reassignments (N * k * 50,000 within the
    kernel's work limit) go to Python one at a time as value-by-group counts;
    larger strata get J and the tie-corrected normal approximation from Spark
    aggregates, so no unbounded table reaches a Python task. ``method`` says which.
    """
    # Counts per (stratum, value, group) feed both paths and several aggregates: built once.
    counts = materialize(long.groupBy(*strata, "value", order).agg(F.count(F.lit(1)).alias("c")))
    present = counts.groupBy(*strata).agg(F.count_distinct(order).alias("k"), F.sum("c").alias("N"))
    present = present.filter((F.col("k") >= 2) & (F.col("N") > F.col("k")))
    fits = F.col("N").cast("double") * F.col("k") * F.lit(float(K.REPLICATES)) <= F.lit(float(K.JONCKHEERE_MC_WORK))
    keys = list(strata)
    table = counts.join(present.filter(fits).select(*strata), keys, "left_semi")
    large = counts.join(present.filter(~fits).select(*strata), keys, "left_semi")

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        mat = pdf.pivot_table(index="value", columns=order, values="c", aggfunc="sum", fill_value=0).sort_index()
        mat = mat[sorted(mat.columns)].to_numpy()
        key = [pdf[k].iloc[0] for k in keys]
        p, method = K.jonckheere_p(mat, K.seeded_rng("jonckheere", *key))
        row = {k: [v] for k, v in zip(keys, key)}
        row.update({"n": [int(mat.sum())], "statistic": [K.jonckheere_stat(mat)], "p_value": [p], "method": [method]})
        return pd.DataFrame(row)

    schema = ", ".join(f"{k} string" for k in keys) + ", n long, statistic double, p_value double, method string"
    table = table.select(*keys, F.col("value").cast("double"), F.col(order).cast("long").alias(order), "c")
    small = spread_by(table, keys).groupBy(*keys).applyInPandas(test, schema)
    large = large.select(*keys, F.col("value").cast("double"), F.col(order).cast("long").alias(order), "c")
    return small.unionByName(_jonckheere_normal(large, keys, order).select(*small.columns))


# ---------------------------------------------------------------- association


def _margins(cells: DataFrame, strata: Sequence[str], row: str, col: str) -> DataFrame:
    by_row = Window.partitionBy(*strata, row)
    by_col = Window.partitionBy(*strata, col)
    out = cells.withColumn("row_tot", F.sum("n").over(by_row)).withColumn("col_tot", F.sum("n").over(by_col))
    return out.filter((F.col("row_tot") > 0) & (F.col("col_tot") > 0))


def chi_square(cells: DataFrame, strata: Sequence[str] = ("study_id", "variable"), row: str = "level", col: str = "group") -> DataFrame:
    """Pearson chi-square without continuity correction over tables with at least 2 x 2 non-empty margins."""
    m = _margins(cells, strata, row, col)
    total = Window.partitionBy(*strata)
    m = m.withColumn("_grand", F.sum("n").over(total))
    e = F.col("row_tot") * F.col("col_tot") / F.col("_grand")
    agg = m.groupBy(*strata).agg(
        F.sum("n").alias("_n"),
        F.count_distinct(row).alias("r"),
        F.count_distinct(col).alias("c"),
        F.sum((F.col("n") - e) ** 2 / e).alias("statistic"),
        F.min(e).alias("min_expected"),
    ).filter((F.col("r") >= 2) & (F.col("c") >= 2))
    df = ((F.col("r") - 1) * (F.col("c") - 1)).cast("double")
    out = agg.select(*strata, F.col("_n").cast("long").alias("n"), "statistic", df.alias("df"), "min_expected")
    return out.withColumn("p_value", chi2_upper(F.col("statistic"), F.col("df")))


def _tables(cells: DataFrame, strata: Sequence[str], row: str, col: str) -> DataFrame:
    m = _margins(cells, strata, row, col)
    shape = m.groupBy(*strata).agg(F.count_distinct(row).alias("r"), F.count_distinct(col).alias("c"))
    ok = shape.filter((F.col("r") >= 2) & (F.col("c") >= 2)).select(*strata)
    return m.join(ok, list(strata), "left_semi").select(*strata, F.col(row).cast("string").alias("_row"), F.col(col).cast("string").alias("_col"), F.col("n").cast("long"))


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.pivot_table(index="_row", columns="_col", values="n", aggfunc="sum", fill_value=0).sort_index().to_numpy()


def _run_tables(cells: DataFrame, strata: Sequence[str], row: str, col: str, kernel, extra_schema: str) -> DataFrame:
    keys = list(strata)
    table = _tables(cells, strata, row, col)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = [pdf[k].iloc[0] for k in keys]
        mat = _matrix(pdf)
        res = kernel(mat, key)
        out = {k: [v] for k, v in zip(keys, key)}
        out["n"] = [int(mat.sum())]
        out.update({k: [v] for k, v in res.items()})
        return pd.DataFrame(out)

    schema = ", ".join(f"{k} string" for k in keys) + ", n long, " + extra_schema
    return spread_by(table, keys).groupBy(*keys).applyInPandas(run, schema)


def fisher_exact(cells: DataFrame, strata: Sequence[str] = ("study_id", "variable"), row: str = "level", col: str = "group") -> DataFrame:
    """Fisher's exact test for r x c tables.

    Above the enumeration work limit the same p-value is estimated from 50,000
    tables drawn under the observed margins; ``method`` says which was used.
    """

    def kernel(mat, key):
        p = K.fisher_general_p(mat)
        if p is not None:
            return {"p_value": p, "method": "exact"}
        return {"p_value": K.fisher_mc_p(mat, K.seeded_rng("fisher", *key)), "method": "monte_carlo"}

    return _run_tables(cells, strata, row, col, kernel, "p_value double, method string")


def _pooled_hits(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Monte Carlo p, (1 + hits) / (B + 1), from the hits of each block of replicates."""
    p = (1 + F.sum("hits")) / F.lit(REPLICATE_BLOCKS * (K.REPLICATES // REPLICATE_BLOCKS) + 1.0)
    return hits.groupBy(*keys).agg(F.first("n").alias("n"), F.first("statistic").alias("statistic"), p.alias("p_value"))


def _in_blocks(table: DataFrame) -> DataFrame:
    """A copy of each stratum's small table for every block of replicates."""
    return table.withColumn("block", F.explode(F.array(*[F.lit(str(b)) for b in range(REPLICATE_BLOCKS)])))


def chi_square_permutation(cells: DataFrame, strata: Sequence[str] = ("study_id", "variable"), row: str = "level", col: str = "group") -> DataFrame:
    """Chi-square statistic with a Monte Carlo p from 50,000 tables with the observed margins.

    Each stratum's replicates are drawn in blocks that run as tasks of their own.
    """

    def kernel(mat, key):
        stat = float(K.chi_square_stat(mat, mat.sum(axis=1), mat.sum(axis=0)))
        return {"statistic": stat, "hits": K.chi_square_hits(mat, K.seeded_rng("chi_square", *key), K.REPLICATES // REPLICATE_BLOCKS)}

    hits = _run_tables(_in_blocks(cells), [*strata, "block"], row, col, kernel, "statistic double, hits long")
    return _pooled_hits(hits, strata)


def association_auto(cells: DataFrame, strata: Sequence[str] = ("study_id", "variable"), row: str = "level", col: str = "group") -> DataFrame:
    """Chi-square unless an expected count is below 5 or N is below 30; then Fisher's exact
    test, or the Monte Carlo chi-square when the exact enumeration exceeds its work limit."""
    chi = chi_square(cells, strata, row, col)
    small = (F.col("min_expected") < MIN_EXPECTED) | (F.col("n") < MIN_TOTAL)
    large = chi.filter(~small).select(*strata, "n", F.lit("chi_square").alias("method"), "p_value")
    routed = cells.join(chi.filter(small).select(*strata), list(strata), "left_semi")

    def kernel(mat, key):
        p = K.fisher_general_p(mat)
        if p is not None:
            return {"method": "fisher_exact", "p_value": p}
        return {"method": "chi_square_permutation", "p_value": K.chi_square_mc_p(mat, K.seeded_rng("chi_square", *key))}

    exact = _run_tables(routed, strata, row, col, kernel, "method string, p_value double")
    return large.unionByName(exact.select(*strata, "n", "method", "p_value"))


# ---------------------------------------------------------------- trend in proportions


def _band_table(rows: DataFrame, strata: Sequence[str], band_ord: str, outcome: str) -> DataFrame:
    per = rows.groupBy(*strata, band_ord).agg(F.count(F.lit(1)).alias("nb"), F.sum(outcome).alias("hb"))
    score = Window.partitionBy(*strata).orderBy(band_ord)
    return per.withColumn("score", F.row_number().over(score))


def armitage_trend(rows: DataFrame, band_ord: str = "trend_ord", outcome: str = "htn", strata: Sequence[str] = ("study_id",)) -> DataFrame:
    """Cochran-Armitage trend of a 0/1 outcome over ordered bands scored 1..k: (N - 1) r^2 on 1 df."""
    t = _band_table(rows, strata, band_ord, outcome)
    s = F.col("score").cast("double")
    agg = t.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("nb").alias("N"),
        F.sum(F.col("nb") * s).alias("sx"),
        F.sum(F.col("nb") * s * s).alias("sxx"),
        F.sum("hb").alias("sy"),
        F.sum(F.col("hb") * s).alias("sxy"),
    ).filter((F.col("k") >= 2) & (F.col("sy") > 0) & (F.col("sy") < F.col("N")))
    n = F.col("N").cast("double")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = (n * F.col("sxx") - F.col("sx") ** 2) * (n * F.col("sy") - F.col("sy") ** 2)
    stat = (n - 1) * num * num / den
    out = agg.select(*strata, F.col("N").cast("long").alias("n"), stat.alias("statistic"))
    return out.withColumn("p_value", chi2_upper(F.col("statistic"), F.lit(1.0)))


def armitage_permutation(rows: DataFrame, band_ord: str = "trend_ord", outcome: str = "htn", strata: Sequence[str] = ("study_id",)) -> DataFrame:
    """The trend statistic with a Monte Carlo p (outcome permuted among subjects, 50,000 times),
    for studies with an expected cell count below 5."""
    t = _band_table(rows, strata, band_ord, outcome)
    tot = Window.partitionBy(*strata)
    t = t.withColumn("N", F.sum("nb").over(tot)).withColumn("H", F.sum("hb").over(tot)).withColumn("k", F.count(F.lit(1)).over(tot))
    t = t.filter((F.col("k") >= 2) & (F.col("H") > 0) & (F.col("H") < F.col("N")))
    e_min = F.least(F.col("nb") * F.col("H") / F.col("N"), F.col("nb") * (F.col("N") - F.col("H")) / F.col("N"))
    small = t.groupBy(*strata).agg(F.min(e_min).alias("emin")).filter(F.col("emin") < MIN_EXPECTED)
    t = t.join(small.select(*strata), list(strata), "left_semi")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score")
        nb = pdf["nb"].to_numpy()
        hb = pdf["hb"].to_numpy()
        key = {c: pdf[c].iloc[0] for c in keys}
        stat = float(K.armitage_stat(nb, hb))
        hits = K.armitage_hits(nb, hb, K.seeded_rng("armitage", *key.values()), K.REPLICATES // REPLICATE_BLOCKS)
        return pd.DataFrame({**{c: [v] for c, v in key.items()}, "n": [int(nb.sum())], "statistic": [stat], "hits": [hits]})

    keys = [*strata, "block"]
    t = spread_by(_in_blocks(t.select(*strata, "score", F.col("nb").cast("long"), F.col("hb").cast("long"))), keys)
    schema = ", ".join(f"{c} string" for c in keys) + ", n long, statistic double, hits long"
    return _pooled_hits(t.groupBy(*keys).applyInPandas(run, schema), strata)
