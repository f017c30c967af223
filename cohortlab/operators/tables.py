"""Summary and comparison tables, their display layout, and report text.

Tables stay numeric (one typed row per statistic) until :func:`format_results`
renders them. Each table is a union of one continuous and one categorical
aggregate over the subject frame, joined to the per-variable tests; the joins are
between small per-variable tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.formatting import format_number, format_percent, format_pvalue, format_quantile
from cohortlab.functions.stats import with_t_quantile
from cohortlab.operators import describe, inference
from cohortlab.operators.clean import BMI_BANDS

# Analysis variables of the summary tables, in display order, with the dictionary
# field whose analysis kind they take (None: always categorical, kind 2).
TABLE_VARIABLES: list[tuple[str, str | None]] = [
    ("age", "age_sc"),
    ("bmi", "bmi"),
    ("sbp", "sbp"),
    ("dbp", "dbp"),
    ("sex_label", "sex"),
    ("race_eth", None),
    ("bmi_band", None),
]


def analysis_kinds(dictionary: DataFrame, variables: Sequence[tuple[str, str | None]] = TABLE_VARIABLES) -> dict[str, int]:
    """Analysis kind per table variable, read from the data dictionary (metadata, a few rows)."""
    fields = [f for _, f in variables if f]
    rows = dictionary.filter(F.col("variable").isin(fields)).select("variable", "analysis_kind").collect()
    kinds = {r["variable"]: r["analysis_kind"] for r in rows}
    out = {}
    for v, f in variables:
        k = kinds.get(f) if f else 2
        out[v] = 0 if k is None and f is not None else (2 if k is None else int(k))
    return out


def _split(kinds: dict[str, int]) -> tuple[list[str], list[str]]:
    cont = [v for v, k in kinds.items() if k in (0, 1)]
    cat = [v for v, k in kinds.items() if k in (2, 3)]
    return cont, cat


def _stat_cols(kinds: dict[str, int], prefix: str = "") -> list[F.Column]:
    kind = F.col("kind")
    return [
        F.when(kind == 0, F.lit("mean_sd")).otherwise(F.lit("median_iqr")).alias("stat"),
        F.when(kind == 0, F.col(f"{prefix}mean")).otherwise(F.col(f"{prefix}median")).alias("v1"),
        F.when(kind == 0, F.col(f"{prefix}sd")).otherwise(F.col(f"{prefix}q1")).alias("v2"),
        F.when(kind == 0, F.lit(None).cast("double")).otherwise(F.col(f"{prefix}q3")).alias("v3"),
    ]


def _kind_map(kinds: dict[str, int]) -> F.Column:
    return F.create_map(*[x for v, k in kinds.items() for x in (F.lit(v), F.lit(k))])


def _order_map(kinds: dict[str, int]) -> F.Column:
    return F.create_map(*[x for i, v in enumerate(kinds, 1) for x in (F.lit(v), F.lit(i))])


def table_overall(frame: DataFrame, kinds: dict[str, int], level_order: DataFrame) -> DataFrame:
    """Demographics table: mean (SD), median (quartiles) or count (percent) per variable by kind."""
    cont, cat = _split(kinds)
    n_subj = frame.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_subjects"))
    parts = []
    if cont:
        cs = describe.continuous_summary(frame, cont).filter(F.col("group").isNull())
        cs = cs.withColumn("kind", F.try_element_at(_kind_map(kinds), F.col("variable")))
        nm = describe.missing_summary(frame, cont).select("study_id", "variable", "n_missing")
        parts.append(
            cs.join(nm, ["study_id", "variable"]).select(
                "study_id", "variable", F.lit(None).cast("string").alias("level"), F.lit(None).cast("int").alias("level_ord"), *_stat_cols(kinds), "n_missing"
            )
        )
    if cat:
        cg = describe.categorical_summary(frame, cat)
        lo = level_order.select("study_id", "variable", "level", F.col("level_ord").alias("_freq_ord"))
        cg = cg.join(lo, ["study_id", "variable", "level"], "left")
        text_ord = F.row_number().over(Window.partitionBy("study_id", "variable").orderBy(F.col("level").cast("binary")))
        cg = cg.withColumn("level_ord", F.coalesce(F.col("_freq_ord"), text_ord).cast("int"))
        parts.append(
            cg.select(
                "study_id",
                "variable",
                "level",
                "level_ord",
                F.lit("n_pct").alias("stat"),
                F.col("n").cast("double").alias("v1"),
                F.col("pct").alias("v2"),
                F.lit(None).cast("double").alias("v3"),
                "n_missing",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(n_subj, "study_id", "left").withColumn("var_ord", F.try_element_at(_order_map(kinds), F.col("variable")).cast("int"))
    return out.select(
        "study_id", "variable", "var_ord", "level", "level_ord", "stat", "v1", "v2", "v3", F.col("n_subjects").cast("long"), F.col("n_missing").cast("long")
    )


def _long_values(frame: DataFrame, variables: Sequence[str], extra: Sequence[str]) -> DataFrame:
    long = frame.select("study_id", *extra, *variables).unpivot(["study_id", *extra], list(variables), "variable", "value")
    return long.filter(F.col("value").isNotNull())


def two_group_tests(frame: DataFrame, kinds: dict[str, int]) -> DataFrame:
    """One test per study and variable comparing arm 1 with arm 2, chosen by the variable's kind."""
    cont, cat = _split(kinds)
    rows = frame.filter(F.col("group").isin(1, 2))
    strata = ["study_id", "variable"]
    parts = []
    k0 = [v for v in cont if kinds[v] == 0]
    k1 = [v for v in cont if kinds[v] == 1]
    if k0:
        w = inference.welch_t(_long_values(rows, k0, ["group"]), strata)
        parts.append(w.select(*strata, F.lit("welch_t").alias("test"), "p_value"))
    if k1:
        long = _long_values(rows, k1, ["group"])
        sizes = long.groupBy(*strata).agg(F.count_if(F.col("group") == 1).alias("n1"), F.count_if(F.col("group") == 2).alias("n2"))
        big = sizes.filter((F.col("n1") >= inference.RANK_SUM_EXACT_BELOW) & (F.col("n2") >= inference.RANK_SUM_EXACT_BELOW)).select(*strata)
        normal = inference.rank_sum(long.join(big, strata, "left_semi"), strata)
        exact = inference.rank_sum_exact(long.join(big, strata, "left_anti"), strata)
        parts.append(normal.select(*strata, F.lit("rank_sum").alias("test"), "p_value"))
        parts.append(exact.select(*strata, F.lit("rank_sum_exact").alias("test"), "p_value"))
    if cat:
        cells = describe.crosstab_percent(frame, cat).select("study_id", "variable", "level", "group", "n")
        a = inference.association_auto(cells)
        parts.append(a.select(*strata, F.col("method").alias("test"), "p_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_two_group(frame: DataFrame, kinds: dict[str, int]) -> DataFrame:
    """Statistics of arm 1 (``_a``) and arm 2 (``_b``) side by side, with the variable's test."""
    cont, cat = _split(kinds)
    rows = frame.filter(F.col("group").isin(1, 2))
    parts = []
    if cont:
        cs = describe.continuous_summary(rows, cont).filter(F.col("group").isNotNull())
        cs = cs.withColumn("kind", F.try_element_at(_kind_map(kinds), F.col("variable")))
        cs = cs.select("study_id", "variable", "group", *_stat_cols(kinds))
        a = cs.filter(F.col("group") == 1).select("study_id", "variable", "stat", *[F.col(f"v{i}").alias(f"v{i}_a") for i in (1, 2, 3)])
        b = cs.filter(F.col("group") == 2).select("study_id", "variable", *[F.col(f"v{i}").alias(f"v{i}_b") for i in (1, 2, 3)])
        parts.append(a.join(b, ["study_id", "variable"], "full_outer").withColumn("level", F.lit(None).cast("string")))
    if cat:
        ct = describe.crosstab_percent(rows, cat)
        a = ct.filter(F.col("group") == 1).select("study_id", "variable", "level", F.col("n").cast("double").alias("v1_a"), F.col("col_pct").alias("v2_a"))
        b = ct.filter(F.col("group") == 2).select("study_id", "variable", "level", F.col("n").cast("double").alias("v1_b"), F.col("col_pct").alias("v2_b"))
        both = a.join(b, ["study_id", "variable", "level"], "full_outer")
        parts.append(
            both.select(
                "study_id",
                "variable",
                "level",
                F.lit("n_pct").alias("stat"),
                "v1_a",
                "v2_a",
                F.lit(None).cast("double").alias("v3_a"),
                "v1_b",
                "v2_b",
                F.lit(None).cast("double").alias("v3_b"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(two_group_tests(frame, kinds), ["study_id", "variable"], "left")
    return out.select("study_id", "variable", "level", "stat", "v1_a", "v2_a", "v3_a", "v1_b", "v2_b", "v3_b", "test", "p_value")


def multi_group_tests(frame: DataFrame, kinds: dict[str, int], group: str = "site") -> DataFrame:
    """One omnibus test per study and variable across groups (two or more needed)."""
    cont, cat = _split(kinds)
    rows = frame.filter(F.col(group).isNotNull())
    strata = ["study_id", "variable"]
    parts = []
    k0 = [v for v in cont if kinds[v] == 0]
    k1 = [v for v in cont if kinds[v] == 1]
    if k0:
        a = inference.anova_oneway(_long_values(rows, k0, [group]), strata, group)
        parts.append(a.select(*strata, F.lit("anova_oneway").alias("test"), "p_value"))
    if k1:
        k = inference.kruskal_wallis(_long_values(rows, k1, [group]), strata, group)
        parts.append(k.select(*strata, F.lit("kruskal_wallis").alias("test"), "p_value"))
    if cat:
        cells = multi_group_cells(rows, cat, group).select("study_id", "variable", "level", F.col(group).alias("group"), "n")
        a = inference.association_auto(cells)
        parts.append(a.select(*strata, F.col("method").alias("test"), "p_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multi_group_cells(rows: DataFrame, variables: Sequence[str], group: str) -> DataFrame:
    """Level-by-group counts with zero cells: levels seen in the study times groups of the study."""
    long = rows.select("study_id", group, *[F.col(v).cast("string").alias(v) for v in variables]).unpivot(
        ["study_id", group], list(variables), "variable", "level"
    )
    valid = long.filter(F.col("level").isNotNull())
    counts = valid.groupBy("study_id", "variable", "level", group).agg(F.count(F.lit(1)).alias("n"))
    levels = counts.select("study_id", "variable", "level").distinct()
    groups = rows.select("study_id", group).distinct()
    grid = levels.join(groups, "study_id")
    cells = grid.join(counts, ["study_id", "variable", "level", group], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    tot = Window.partitionBy("study_id", "variable", group)
    return cells.withColumn("col_tot", F.sum("n").over(tot)).withColumn("pct", F.when(F.col("col_tot") > 0, 100.0 * F.col("n") / F.col("col_tot")))


def table_multi_group(frame: DataFrame, kinds: dict[str, int], group: str = "site") -> DataFrame:
    """table_overall statistics within each group (site), zero counts included, with omnibus tests."""
    cont, cat = _split(kinds)
    rows = frame.filter(F.col(group).isNotNull())
    parts = []
    if cont:
        long = rows.select("study_id", group, *cont).unpivot(["study_id", group], cont, "variable", "value")
        cs = long.groupBy("study_id", "variable", group).agg(*describe._stats(F.col("value")))
        cs = cs.withColumn("kind", F.try_element_at(_kind_map(kinds), F.col("variable")))
        parts.append(cs.select("study_id", "variable", F.lit(None).cast("string").alias("level"), group, *_stat_cols(kinds)))
    if cat:
        cells = multi_group_cells(rows, cat, group)
        parts.append(
            cells.select(
                "study_id",
                "variable",
                "level",
                group,
                F.lit("n_pct").alias("stat"),
                F.col("n").cast("double").alias("v1"),
                F.col("pct").alias("v2"),
                F.lit(None).cast("double").alias("v3"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(multi_group_tests(frame, kinds, group), ["study_id", "variable"], "left")
    return out.select("study_id", "variable", "level", F.col(group).alias("site"), "stat", "v1", "v2", "v3", "test", "p_value")


# Variables of the table across ordered groups, with the trend test of the numeric ones.
TREND_NUMERIC = {"age": "anova_trend", "sbp": "anova_trend", "dbp": "anova_trend", "quest1": "jonckheere_trend", "quest2": "jonckheere_trend"}
TREND_CATEGORICAL = ["sex_label", "group", "htn"]


def trend_tests(rows: DataFrame, band: str) -> DataFrame:
    """One trend test per study and variable over bands numbered by ``trend_ord``.

    Named wherever a variable has values in two bands (and two levels); its p-value may still be null.
    """
    strata = ["study_id", "variable"]
    values = rows.unpivot(["study_id", "trend_ord"], list(TREND_NUMERIC), "variable", "value").filter(F.col("value").isNotNull())
    ranked = F.col("variable").isin([v for v, t in TREND_NUMERIC.items() if t == "jonckheere_trend"])
    numeric = inference.anova_trend(values.filter(~ranked), strata, "trend_ord").select(*strata, "p_value")
    numeric = numeric.unionByName(inference.jonckheere_trend(values.filter(ranked), strata, "trend_ord").select(*strata, "p_value"))
    testable = values.groupBy(*strata).agg(F.count_distinct("trend_ord").alias("k")).filter("k >= 2")
    name = F.when(ranked, F.lit("jonckheere_trend")).otherwise(F.lit("anova_trend"))
    numeric = testable.select(*strata, name.alias("test")).join(numeric, strata, "left")

    text = rows.select("study_id", "trend_ord", band, *[F.col(v).cast("string").alias(v) for v in TREND_CATEGORICAL])
    levels = text.unpivot(["study_id", "trend_ord", band], TREND_CATEGORICAL, "variable", "level").filter(F.col("level").isNotNull())
    shape = levels.groupBy(*strata).agg(F.count_distinct("level").alias("r"), F.min("level").alias("_first"))
    binary = levels.join(shape.filter("r = 2"), strata).withColumn("outcome", (F.col("level") != F.col("_first")).cast("int"))
    permuted = inference.armitage_permutation(binary, "trend_ord", "outcome", strata).select(*strata, F.lit("armitage_permutation").alias("test"), "p_value")
    trend = inference.armitage_trend(binary, "trend_ord", "outcome", strata).join(permuted, strata, "left_anti")
    cells = levels.join(shape.filter("r > 2"), strata, "left_semi").groupBy(*strata, "level", band).agg(F.count(F.lit(1)).alias("n"))
    other = inference.association_auto(cells, strata, "level", band).select(*strata, F.lit("association_auto").alias("test"), "p_value")
    return numeric.unionByName(permuted).unionByName(trend.select(*strata, F.lit("armitage_trend").alias("test"), "p_value")).unionByName(other)


def table_ordered_groups(subjects: DataFrame, band: str = "bmi_band", order: Sequence[str] = BMI_BANDS) -> DataFrame:
    """Statistics of each variable within ordered groups of randomized subjects, with one trend test each.

    Levels are those seen in the study, zero counts included; an arm variable with two levels shows only
    the first arm, since the other is its complement.
    """
    rows = subjects.filter(F.col(band).isNotNull()).withColumn("trend_ord", F.array_position(F.array(*[F.lit(b) for b in order]), F.col(band)).cast("int"))
    keys = ["study_id", "variable", "level", band]
    stats = ["mean", "sd", "median", "q1", "q3", "min", "max"]
    long = rows.unpivot(["study_id", band], list(TREND_NUMERIC), "variable", "value")
    numeric = long.groupBy("study_id", "variable", band).agg(*describe._stats(F.col("value"))).withColumn("level", F.lit(None).cast("string"))
    cells = multi_group_cells(rows, TREND_CATEGORICAL, band)
    n_levels = F.count(F.lit(1)).over(Window.partitionBy("study_id", "variable", band))
    cells = cells.withColumn("_levels", n_levels).filter((F.col("variable") != "group") | (F.col("_levels") != 2) | (F.col("level") == "1"))
    out = numeric.select(*keys, "n", *stats).unionByName(cells.select(*keys, "n", "pct"), allowMissingColumns=True)
    out = out.join(trend_tests(rows, band), ["study_id", "variable"], "left")
    return out.select("study_id", "variable", "level", F.col(band).alias("band"), F.col("n").cast("long"), "pct", *stats, "test", "p_value")


def table_by_visit(measured: DataFrame, schedule: DataFrame, measures: Sequence[str] = ("height", "weight", "bmi", "sbp", "dbp")) -> DataFrame:
    """Per study, measure and visit present: n, nulls, mean, SD and quartiles; screening shows as Baseline."""
    long = measured.select("study_id", "event", *measures).unpivot(["study_id", "event"], list(measures), "variable", "value")
    agg = long.groupBy("study_id", "variable", "event").agg(*describe._stats(F.col("value")), F.count_if(F.col("value").isNull()).alias("n_missing"))
    names = schedule.select(F.col("event_name").alias("event"), "display_name")
    out = agg.join(names, "event", "left")
    visit = F.when(F.col("event") == "screening", F.lit("Baseline")).otherwise(F.col("display_name"))
    return out.select(
        "study_id", "variable", "event", visit.alias("visit"), F.col("n").cast("long"), F.col("n_missing").cast("long"), "mean", "sd", "median", "q1", "q3"
    )


INDENT = "  "


def indent_table(overall: DataFrame) -> DataFrame:
    """One display column: a header row per categorical variable, then its indented levels."""
    has_levels = F.max(F.col("level").isNotNull()).over(Window.partitionBy("study_id", "variable"))
    t = overall.withColumn("_lv", has_levels)
    single = t.filter(~F.col("_lv")).select(
        "study_id", "variable", "var_ord", F.lit(0).alias("level_ord"), F.lit("").alias("_lvtext"), F.col("variable").alias("row_label"), "stat", "v1", "v2", "v3"
    )
    headers = (
        t.filter(F.col("_lv"))
        .select("study_id", "variable", "var_ord")
        .distinct()
        .select(
            "study_id",
            "variable",
            "var_ord",
            F.lit(0).alias("level_ord"),
            F.lit("").alias("_lvtext"),
            F.col("variable").alias("row_label"),
            F.lit(None).cast("string").alias("stat"),
            F.lit(None).cast("double").alias("v1"),
            F.lit(None).cast("double").alias("v2"),
            F.lit(None).cast("double").alias("v3"),
        )
    )
    levels = t.filter(F.col("_lv")).select(
        "study_id", "variable", "var_ord", "level_ord", F.col("level").alias("_lvtext"), F.concat(F.lit(INDENT), F.col("level")).alias("row_label"), "stat", "v1", "v2", "v3"
    )
    rows = single.unionByName(headers).unionByName(levels)
    w = Window.partitionBy("study_id").orderBy("var_ord", "level_ord", F.col("_lvtext").cast("binary"))
    return rows.select("study_id", F.row_number().over(w).cast("long").alias("row_ord"), "variable", "row_label", "stat", "v1", "v2", "v3")


def align_summaries(crosstab: DataFrame, left: int = 1, right: int = 2) -> DataFrame:
    """Two arms' level counts side by side on (study, variable, level), padded with nulls."""
    keys = ["study_id", "variable", "level"]
    a = crosstab.filter((F.col("group") == left) & (F.col("n") > 0)).select(*keys, F.col("n").alias("n_left"), F.col("col_pct").alias("pct_left"))
    b = crosstab.filter((F.col("group") == right) & (F.col("n") > 0)).select(*keys, F.col("n").alias("n_right"), F.col("col_pct").alias("pct_right"))
    return a.join(b, keys, "full_outer").select(*keys, "n_left", "pct_left", "n_right", "pct_right")


def format_results(two_group: DataFrame, digits: int = 1, pct_digits: int = 0) -> DataFrame:
    """Display text of the two-arm table: "mean (SD)", "median (Q1, Q3)" or "n (pct%)" per arm and the p-value."""

    def cell(sfx: str) -> F.Column:
        v1, v2, v3 = (F.col(f"v{i}_{sfx}") for i in (1, 2, 3))
        return (
            F.when(F.col("stat") == "mean_sd", F.concat(format_number(v1, digits), F.lit(" ("), format_number(v2, digits), F.lit(")")))
            .when(
                F.col("stat") == "median_iqr",
                F.concat(format_quantile(v1, digits), F.lit(" ("), format_quantile(v2, digits), F.lit(", "), format_quantile(v3, digits), F.lit(")")),
            )
            .when(F.col("stat") == "n_pct", F.concat(F.coalesce(v1, F.lit(0.0)).cast("long").cast("string"), F.lit(" ("), F.coalesce(format_percent(v2, pct_digits), F.lit("-")), F.lit("%)")))
        )

    return two_group.select(
        "study_id",
        "variable",
        "level",
        "stat",
        cell("a").alias("arm_a"),
        cell("b").alias("arm_b"),
        "test",
        F.coalesce(format_pvalue(F.col("p_value")), F.lit("-")).alias("p_text"),
    )


def effect_statements(welch: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Arm difference, its confidence interval, direction, size and a sentence per Welch test row."""
    est = F.col("m1") - F.col("m2")
    se = F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2"))
    t = with_t_quantile(welch.withColumn("estimate", est).withColumn("se", se), 1 - (1 - confidence) / 2, "df", "tq")
    lo = F.col("estimate") - F.col("tq") * F.col("se")
    hi = F.col("estimate") + F.col("tq") * F.col("se")
    direction = F.when(F.col("estimate") >= 0, F.lit("increase")).otherwise(F.lit("decrease"))
    t = t.select("study_id", "event", "variable", "estimate", lo.alias("lo"), hi.alias("hi"), "p_value", direction.alias("direction"), F.abs("estimate").alias("size"))
    pct = int(round(confidence * 100))
    sentence = F.concat(
        F.col("variable"),
        F.lit(" at "),
        F.col("event"),
        F.lit(": "),
        F.col("direction"),
        F.lit(" of "),
        F.format_string("%.2f", F.col("size")),
        F.lit(f" in arm 1 over arm 2 ({pct}% CI "),
        F.format_string("%.2f", F.col("lo")),
        F.lit(" to "),
        F.format_string("%.2f", F.col("hi")),
        F.lit("; p = "),
        F.format_string("%.4g", F.col("p_value")),
        F.lit(")."),
    )
    return t.withColumn("sentence", sentence)
