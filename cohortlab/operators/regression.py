"""Logistic regression for all groups of a table at once, and odds ratios from it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.stats import normal_two_sided
from cohortlab.operators.reshape import roster_from_rollup
from cohortlab.session import ship_kernels, stored

MOST_STEPS = 40
CLOSE = 1e-9


def next_step(slope: np.ndarray, curve: np.ndarray, likelihood: float, now: np.ndarray, last: np.ndarray, best: float) -> tuple[str, np.ndarray]:
    """Where Newton's method goes from the coefficients ``now``, and whether the search is ``open``, ``done`` or ``failed``.

    ``best`` is the log-likelihood at ``last``, the point before; if that was higher, the way from there is halved.
    """
    if likelihood < best - CLOSE * abs(best):
        return "open", (now + last) / 2
    scale = np.sqrt(np.diag(curve))
    if not scale.all() or np.linalg.eigvalsh(curve / np.outer(scale, scale))[0] < CLOSE:
        return "failed", now
    step = np.linalg.solve(curve, slope)
    # Each coefficient's step is judged by what it changes in units of its standard error, and in itself.
    settled = np.all(np.abs(step) * scale < 1e-6) and np.all(np.abs(step) < 1e-6 * np.maximum(1, np.abs(now)))
    return ("done" if settled else "open"), now + step


def logistic_regression(rows: DataFrame, group: str, outcome: str, terms: list[str]) -> DataFrame:
    """Per ``group`` and term: ``n``, ``n_events``, and the maximum-likelihood ``coefficient`` and its ``std_error``.

    ``outcome`` is true or false and the terms are numbers; rows with a null in any of them are left out. Each group has an intercept
    of its own, which is not returned. Both results are null where the likelihood has no unique finite maximum: a
    term is constant or follows from others, or terms separate the outcomes.

    Every step of Newton's method is one aggregate over all rows, so a group may be of any size; only the sums,
    one row a group, are solved in Python.
    """
    ship_kernels()
    size = len(terms) + 1
    x = [F.lit(1.0), *[F.col(f"x{i}") for i in range(1, size)]]
    rows = rows.select(F.col(group).alias("g"), F.col(outcome).cast("int").alias("y"), *[F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms, 1)])
    rows = stored(rows.dropna(subset=rows.columns[1:]))
    # Measured from their means, terms hardly depend on the intercept, which keeps the equations well conditioned.
    means = rows.groupBy(F.col("g").alias("h")).agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(1, size)])
    shifted = rows.join(means, F.col("g").eqNullSafe(F.col("h")))
    shifted = shifted.select("g", "y", *[(F.col(f"x{i}") - F.col(f"m{i}")).alias(f"x{i}") for i in range(1, size)])
    rows = stored(shifted)
    none = F.lit([0.0] * size)
    state = rows.groupBy("g").agg(F.count("*").alias("n"), F.sum("y").alias("n_events")).select(
        "*", F.lit("open").alias("found"), none.alias("now"), none.alias("last"), F.lit(float("-inf")).alias("best"), none.alias("variance")
    )
    state = stored(state)
    kept, pairs = state.columns, [(i, j) for i in range(size) for j in range(i, size)]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.to_dict("records"):
                curve = np.zeros((size, size))
                for (i, j), value in zip(pairs, r["curve"], strict=True):
                    curve[i, j] = curve[j, i] = value
                found, to = next_step(np.array(r["slope"]), curve, r["likelihood"], r["now"], r["last"], r["best"])
                if r["likelihood"] >= r["best"] - CLOSE * abs(r["best"]):
                    r["last"], r["best"] = r["now"], r["likelihood"]
                variance = np.diag(np.linalg.inv(curve)) if found == "done" else r["variance"]
                out.append(r | {"found": found, "now": to, "variance": variance})
            yield pd.DataFrame(out, columns=batch.columns)[kept]

    for _ in range(MOST_STEPS):
        open_ = state.where("found = 'open'")
        if open_.isEmpty():
            break
        at = rows.join(open_.select(F.col("g").alias("h"), "now"), F.col("g").eqNullSafe(F.col("h")))
        at = at.withColumn("eta", sum((F.col("now")[i] * x[i] for i in range(size)), F.lit(0.0)))
        at = at.withColumn("p", 1 / (1 + F.exp(-F.col("eta"))))
        weight = F.col("p") * (1 - F.col("p"))
        sums = at.groupBy("h").agg(
            F.array(*[F.sum(x[i] * (F.col("y") - F.col("p"))) for i in range(size)]).alias("slope"),
            F.array(*[F.sum(x[i] * x[j] * weight) for i, j in pairs]).alias("curve"),
            F.sum(F.col("y") * F.col("eta") - F.greatest("eta", F.lit(0.0)) - F.log1p(F.exp(-F.abs("eta")))).alias("likelihood"),
        )
        stepped = open_.join(sums, F.col("g").eqNullSafe(F.col("h"))).drop("h").mapInPandas(solve, state.schema)
        state = stored(state.where("found != 'open'").unionByName(stepped))
    fits = F.col("found") == "done"
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("term"), F.col("now")[i].alias("b"), F.col("variance")[i].alias("v")) for i, t in enumerate(terms, 1)]))
    return state.select(F.col("g").alias(group), "n", "n_events", fits.alias("fits"), each.alias("t")).select(
        group, F.col("t.term").alias("term"), "n", "n_events", F.when(F.col("fits"), F.col("t.b")).alias("coefficient"), F.when(F.col("fits"), F.sqrt("t.v")).alias("std_error")
    )


TERMS = {
    "arm_b": "arm B rather than arm A",
    "female": "women rather than all others",
    "age_10": "ten more years of age",
    "sbp_10": "10 mmHg more systolic blood pressure",
}


def finished_subjects(rollup: DataFrame) -> DataFrame:
    """Subjects of either arm whose participation has ended, with the terms of :func:`dropout_odds`."""
    ended = roster_from_rollup(rollup).where(F.col("status").isin("Completed", "Did Not Complete") & F.col("group").isin(1, 2))
    return ended.where("age is not null and sbp is not null and sex_label is not null").select(
        "study_id",
        (F.col("status") == "Did Not Complete").alias("dropped"),
        (F.col("group") == 2).cast("int").alias("arm_b"),
        (F.col("sex_label") == "Female").cast("int").alias("female"),
        (F.col("age") / 10).alias("age_10"),
        (F.col("sbp") / 10).alias("sbp_10"),
    )


def odds_statements(fitted: DataFrame, meaning: dict[str, str], event: str) -> DataFrame:
    """Odds ratios with 95 percent Wald limits and p-values, and a sentence on each for reports."""
    b, spread = F.col("coefficient"), F.col("std_error") * 1.959963984540054
    out = fitted.withColumns({"odds_ratio": F.exp(b), "ci_low": F.exp(b - spread), "ci_high": F.exp(b + spread), "p_value": normal_two_sided(b / F.col("std_error"))})
    out = out.withColumn("direction", F.when(F.col("odds_ratio") > 1, "increase").when(F.col("odds_ratio").isNotNull(), "decrease"))
    out = out.withColumn("change_pct", 100 * F.abs(F.col("odds_ratio") - 1))
    names = F.create_map(*[F.lit(x) for pair in meaning.items() for x in pair])
    sentence = F.format_string(
        f"With %s, the odds of {event} %s by %.1f%% (odds ratio %.2f, 95%% CI %.2f to %.2f; p = %.4g).",
        names[F.col("term")],
        F.col("direction"),
        *[F.col(c) for c in ("change_pct", "odds_ratio", "ci_low", "ci_high", "p_value")],
    )
    return out.withColumn("sentence", F.when(F.col("odds_ratio").isNotNull(), sentence)).drop("coefficient", "std_error")


def dropout_odds(rollup: DataFrame) -> DataFrame:
    """Per study, how arm, sex, age and blood pressure change the odds of leaving before the end, each adjusted for the others."""
    fitted = logistic_regression(finished_subjects(rollup), "study_id", "dropped", list(TERMS))
    return odds_statements(fitted, TERMS, "leaving the study").withColumnRenamed("n_events", "n_dropped")
