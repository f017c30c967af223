"""Study progress: enrollment funnel, criteria, accrual curves, pace, forecasts,
attrition and census.

Every operator aggregates to per-study, per-stage, per-day or per-month rows first
and runs its windows over those small tables (never over subject rows), so a
large study does not end up in one task. Study settings are one row per study and
are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import DAYS_PER_MONTH
from cohortlab.operators.reshape import roster_from_rollup, with_status

# Enrollment stages in funnel order: output name and the subject flag that passes it.
FUNNEL_STAGES = [
    ("prescreened", "prescreened"),
    ("met_inclusion", "met_inclusion"),
    ("scheduled", "scheduled"),
    ("screened", "screened"),
    ("eligible", "eligible"),
    ("consented", "consented"),
    ("randomized", "randomized"),
]
# Days counted as "recent" for the recent enrollment rate: three average months.
RECENT_DAYS = 91.3125
RECENT_MONTHS = 3
# Divisor of the straight-line accrual target (days per month).
TARGET_DAYS_PER_MONTH = 30.4375
# Latest date a forecast may name; later ones are reported as null.
_MAX_FORECAST_DAYS = 2_900_000


def _safe_date_add(day: F.Column, days: F.Column) -> F.Column:
    d = F.floor(days)
    return F.when(d.isNotNull() & (F.abs(d) < _MAX_FORECAST_DAYS), F.date_add(day, d.cast("int")))


def studies(rollup: DataFrame) -> DataFrame:
    """Studies with current rows and their as-of date."""
    return rollup.groupBy("study_id").agg(F.max("as_of").alias("as_of"))


def enrollment_funnel(rollup: DataFrame) -> DataFrame:
    """Subjects passing each stage and every earlier one (null fails), and the loss per stage."""
    aggs = []
    passed = F.lit(True)
    for i, (name, flag) in enumerate(FUNNEL_STAGES, 1):
        passed = passed & F.coalesce(F.col(flag), F.lit(False))
        aggs.append(F.count_if(passed).alias(f"s{i}"))
    per_study = rollup.groupBy("study_id").agg(*aggs)
    stages = F.array(
        *[F.struct(F.lit(i).alias("stage_ord"), F.lit(n).alias("stage"), F.col(f"s{i}").alias("n")) for i, (n, _) in enumerate(FUNNEL_STAGES, 1)]
    )
    long = per_study.select("study_id", F.inline(stages))
    w = Window.partitionBy("study_id").orderBy("stage_ord")
    return long.select(
        "study_id",
        F.col("stage_ord").cast("int"),
        "stage",
        F.col("n").cast("long"),
        (F.lag("n").over(w) - F.col("n")).cast("long").alias("n_lost"),
    )


def flag_patterns(rollup: DataFrame) -> DataFrame:
    """Subjects per combination of the seven stage flags; null is a value of its own."""
    flags = [F.coalesce(F.col("prescreened"), F.lit(False)).alias("prescreened")]
    flags += [F.col(f) for f in ("met_inclusion", "scheduled")]
    flags += [F.coalesce(F.col("screened"), F.lit(False)).alias("screened")]
    flags += [F.col(f) for f in ("eligible", "consented", "randomized")]
    names = [n for n, _ in FUNNEL_STAGES]
    return rollup.select("study_id", *flags).groupBy("study_id", *names).agg(F.count(F.lit(1)).cast("long").alias("n"))


def _criteria_table(rows: DataFrame, items: list[tuple[str, F.Column]], dictionary: DataFrame, labelled: Sequence[str]) -> DataFrame:
    per_study = rows.groupBy("study_id").agg(*[F.count_if(test).alias(f"c{i}") for i, (_, test) in enumerate(items, 1)])
    long = per_study.select(
        "study_id",
        F.inline(F.array(*[F.struct(F.lit(i).alias("row_ord"), F.lit(n).alias("criterion"), F.col(f"c{i}").alias("n")) for i, (n, _) in enumerate(items, 1)])),
    )
    labels = dictionary.filter(F.col("variable").isin(list(labelled))).select(F.col("variable").alias("criterion"), F.col("field_label").alias("label"))
    out = long.join(labels, "criterion", "left")
    return out.select("study_id", F.col("row_ord").cast("int"), "criterion", "label", F.col("n").cast("long"))


def criteria_failures(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Prescreened subjects failing each inclusion criterion (code 0), then surveyed, failed and met."""
    rows = current.filter(F.col("event") == "prescreening")
    crit = ["incl1", "incl2", "incl3", "incl4"]
    items = [(c, F.col(c) == 0) for c in crit]
    items += [("surveyed", F.lit(True)), ("failed", F.col("met_incl") == 0), ("met", F.col("met_incl") == 1)]
    return _criteria_table(rows, items, dictionary, crit)


def exclusion_counts(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Screened subjects meeting each exclusion (code 1), then screened, excluded and eligible."""
    rows = current.filter(F.col("event") == "screening")
    crit = ["hypo", "htn"]
    items = [(c, F.col(c) == 1) for c in crit]
    items += [("screened", F.lit(True)), ("excluded", F.col("eligible") == 0), ("eligible", F.col("eligible") == 1)]
    return _criteria_table(rows, items, dictionary, crit)


TIMELINE_EVENTS = [
    ("baseline", "baseline_date"),
    ("week_4", "week_4_date"),
    ("week_8", "week_8_date"),
    ("month_3", "month_3_date"),
    ("month_6", "month_6_date"),
    ("exit", "lost_to_follow_up_date"),
]


def last_stage() -> F.Column:
    return F.when(F.col("month_6_date").isNotNull(), 3).when(F.col("week_8_date").isNotNull(), 2).otherwise(1)


def subject_timeline(rollup: DataFrame) -> DataFrame:
    """Milestones in days from screening, today for active subjects, and the last stage reached."""
    roster = roster_from_rollup(rollup)
    days = [F.datediff(F.col(c), F.col("start")).cast("int").alias(f"{n}_day") for n, c in TIMELINE_EVENTS]
    now = F.when(F.col("status") == "Active", F.datediff(F.col("as_of"), F.col("start"))).cast("int").alias("now_day")
    out = roster.select("study_id", "record_id", "status", *days, now, last_stage().cast("int").alias("last_stage"))
    cols = [F.col(f"{n}_day") for n, _ in TIMELINE_EVENTS] + [F.col("now_day")]
    return out.select(
        "study_id",
        "record_id",
        "status",
        *[f"{n}_day" for n, _ in TIMELINE_EVENTS],
        "now_day",
        F.least(*cols).alias("first_day"),
        F.greatest(*cols).alias("last_day"),
        "last_stage",
    )


def visit_completion(rollup: DataFrame, schedule: DataFrame, events: Sequence[str] = ("baseline", "week_4", "week_8", "month_3", "month_6")) -> DataFrame:
    """Roster subjects reaching each follow-up visit, beside its nominal day; zeros included."""
    roster = roster_from_rollup(rollup)
    reached = roster.groupBy("study_id").agg(*[F.count(F.col(f"{e}_date")).alias(e) for e in events])
    per_study = studies(rollup).select("study_id").join(reached, "study_id", "left").fillna(0, list(events))
    long = per_study.unpivot("study_id", list(events), "event", "n")
    sched = schedule.select(F.col("event_name").alias("event"), F.col("event_ord").cast("int"), F.col("nominal_day").cast("double"))
    out = long.join(sched, "event", "left")
    return out.select("study_id", "event", "event_ord", "nominal_day", F.col("n").cast("long"))


def _params(params: DataFrame) -> DataFrame:
    return params.select("study_id", "start_date", "deadline", "goal", "completion_goal", "monthly_target")


def _roster_counts(roster: DataFrame) -> DataFrame:
    recent = F.datediff(F.col("as_of"), F.col("baseline_date"))
    return roster.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_roster"),
        F.count_if(F.col("baseline_date").isNotNull() & (F.col("baseline_date") <= F.col("as_of"))).alias("n_baselines"),
        F.count_if((recent >= 0) & (recent <= RECENT_DAYS)).alias("n_recent"),
        F.count_if(F.col("status") == "Active").alias("n_active"),
        F.count_if(F.col("status") == "Completed").alias("n_completed"),
        F.count_if(F.col("status") == "Did Not Complete").alias("n_not_completed"),
    )


def enrollment_rates(rollup: DataFrame, params: DataFrame) -> DataFrame:
    """Roster size per elapsed month, and baselines in the last three months divided by three."""
    base = studies(rollup).join(_roster_counts(roster_from_rollup(rollup)), "study_id", "left").join(_params(params), "study_id", "left")
    months = F.datediff(F.col("as_of"), F.col("start_date")) / DAYS_PER_MONTH
    n_roster = F.coalesce(F.col("n_roster"), F.lit(0)).cast("long")
    n_recent = F.coalesce(F.col("n_recent"), F.lit(0)).cast("long")
    return base.select(
        "study_id",
        n_roster.alias("n_roster"),
        months.alias("months_elapsed"),
        F.when(months > 0, n_roster / months).alias("overall_rate"),
        n_recent.alias("n_recent"),
        (n_recent / F.lit(float(RECENT_MONTHS))).alias("recent_rate"),
    )


def monthly_counts(rollup: DataFrame, params: DataFrame) -> DataFrame:
    """Baselines of roster subjects per calendar month.

    Months run from the start month through the month before the as-of month, zero
    filled; earlier months with baselines are kept; a study whose as-of date falls
    in its start month (or earlier) has no rows.
    """
    roster = roster_from_rollup(rollup).filter(F.col("baseline_date").isNotNull())
    frame = studies(rollup).join(_params(params), "study_id", "inner")
    frame = frame.select(
        "study_id",
        F.trunc("start_date", "month").alias("start_month"),
        F.trunc("as_of", "month").alias("asof_month"),
    ).filter(F.col("asof_month") > F.col("start_month"))
    grid = frame.select(
        "study_id",
        "asof_month",
        F.explode(F.sequence("start_month", F.add_months("asof_month", -1), F.expr("interval 1 month"))).alias("month"),
    )
    counts = roster.groupBy("study_id", F.trunc("baseline_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(frame.select("study_id", "asof_month"), "study_id", "inner").filter(F.col("month") < F.col("asof_month"))
    out = grid.select("study_id", "month").join(counts.select("study_id", "month", "n"), ["study_id", "month"], "full_outer")
    return out.select("study_id", "month", F.last_day("month").alias("month_end"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def weighted_pace(monthly: DataFrame, params: DataFrame) -> DataFrame:
    """Monthly pace weighted toward recent months and the projected goal date.

    For month index i counted from 1 at the start month, pace = sum(n*i) / sum(i)
    over the months so far; finish = month end + floor((goal - cum) / pace months).
    """
    p = _params(params)
    m = monthly.join(p, "study_id", "left")
    start_month = F.trunc("start_date", "month")
    idx = F.when(F.col("month") >= start_month, F.months_between(F.col("month"), start_month).cast("int") + 1)
    m = m.withColumn("month_index", idx.cast("int"))
    upto = Window.partitionBy("study_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("cum", F.sum("n").over(upto).cast("long"))
    num = F.sum(F.when(F.col("month_index").isNotNull(), F.col("n") * F.col("month_index"))).over(upto)
    den = F.sum(F.col("month_index")).over(upto)
    pace = F.when(F.col("month_index").isNotNull(), num / den)
    m = m.withColumn("pace", pace.cast("double"))
    days = F.try_divide(F.col("goal") - F.col("cum"), F.col("pace")) * DAYS_PER_MONTH
    m = m.withColumn("days", F.when(F.col("pace") != 0, days))
    finish = F.when(F.col("pace").isNotNull() & (F.col("pace") != 0), _safe_date_add(F.col("month_end"), F.col("days")))
    return m.select("study_id", "month", "n", "cum", "month_index", "pace", "days", finish.alias("finish"))


def enrollment_forecast(rollup: DataFrame, pace: DataFrame, params: DataFrame) -> DataFrame:
    """Goal date, expected enrollment by the deadline and the required pace, from the latest pace."""
    latest = pace.filter(F.col("pace").isNotNull()).groupBy("study_id").agg(F.max_by("pace", "month").alias("pace"))
    counts = _roster_counts(roster_from_rollup(rollup))
    base = studies(rollup).join(latest, "study_id", "left").join(counts, "study_id", "left").join(_params(params), "study_id", "left")
    n_roster = F.coalesce(F.col("n_roster"), F.lit(0)).cast("long")
    n_base = F.coalesce(F.col("n_baselines"), F.lit(0)).cast("long")
    months_left = F.datediff(F.col("deadline"), F.col("as_of")) / DAYS_PER_MONTH
    has_pace = F.col("pace").isNotNull() & (F.col("pace") != 0)
    goal_days = F.try_divide(F.col("goal") - n_base, F.col("pace")) * DAYS_PER_MONTH
    return base.select(
        "study_id",
        "pace",
        n_roster.alias("n_roster"),
        n_base.alias("n_baselines"),
        months_left.alias("months_left"),
        F.when(has_pace, _safe_date_add(F.col("as_of"), goal_days)).alias("goal_date"),
        F.floor(F.col("pace") * months_left + n_roster).cast("long").alias("by_deadline"),
        F.when(months_left > 0, (F.col("goal") - n_roster) / months_left).alias("required_pace"),
    )


def goal_outlook(rollup: DataFrame, params: DataFrame) -> DataFrame:
    """Per study, when it reaches its planned goal and its revised one, beside the enrollment of its last three months.

    The revised goal allows for subjects who will leave (see :func:`completion_forecast`); what depends on it is null without one.
    """
    monthly = monthly_counts(rollup, params)
    forecast = enrollment_forecast(rollup, weighted_pace(monthly, params), params)
    revised = completion_forecast(attrition_table(rollup), params).select("study_id", "new_goal")
    # One entry for each month of a study, newest first.
    recent = monthly.groupBy("study_id").agg(F.sort_array(F.collect_list(F.struct("month", "n")), asc=False).alias("recent"))
    base = studies(rollup).join(forecast.drop("goal_date", "required_pace"), "study_id").join(_params(params), "study_id", "left")
    base = base.join(revised, "study_id", "left").join(recent, "study_id", "left")
    goals = F.array(*[F.struct(F.lit(b).alias("basis"), F.col(c).cast("long").alias("goal")) for b, c in (("planned", "goal"), ("revised", "new_goal"))])
    rows = base.withColumn("g", F.explode(goals)).withColumns({"basis": F.col("g.basis"), "goal": F.col("g.goal")})
    rows = rows.withColumn("remaining", F.col("goal") - F.col("n_roster"))
    days = F.try_divide(F.col("goal") - F.col("n_baselines"), F.nullif("pace", F.lit(0.0))) * DAYS_PER_MONTH
    rows = rows.withColumn("goal_date", _safe_date_add(F.col("as_of"), days))
    return rows.select(
        "study_id",
        "basis",
        "goal",
        "remaining",
        "pace",
        "goal_date",
        (F.col("goal_date") <= F.col("deadline")).alias("on_time"),
        F.when(F.col("months_left") > 0, F.col("remaining") / F.col("months_left")).alias("required_pace"),
        *[F.get("recent", F.lit(i))["n"].alias(name) for i, name in enumerate(("n_last", "n_second", "n_third"))],
    )


def _daily_running(events: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select("*", *[F.sum(c).over(w).cast("long").alias(f"cum_{c}") for c in value_cols])


def cumulative_accrual(rollup: DataFrame) -> DataFrame:
    """Running subject counts to as-of for met inclusion, screened, eligible and randomized.

    Met inclusion is dated by the prescreening date, the others by the screening date.
    """
    series = F.array(
        F.struct(F.lit("met_inclusion").alias("series"), F.col("prescreening_date").alias("day"), F.coalesce(F.col("met_inclusion"), F.lit(False)).alias("on")),
        F.struct(F.lit("screened").alias("series"), F.col("screening_date").alias("day"), F.coalesce(F.col("screened"), F.lit(False)).alias("on")),
        F.struct(F.lit("eligible").alias("series"), F.col("screening_date").alias("day"), F.coalesce(F.col("eligible"), F.lit(False)).alias("on")),
        F.struct(F.lit("randomized").alias("series"), F.col("screening_date").alias("day"), F.coalesce(F.col("randomized"), F.lit(False)).alias("on")),
    )
    long = rollup.select("study_id", "as_of", F.inline(series))
    long = long.filter(F.col("on") & F.col("day").isNotNull() & (F.col("day") <= F.col("as_of")))
    daily = long.groupBy("study_id", "series", "day").agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(s) for s in ("met_inclusion", "screened", "eligible", "randomized")])
    asof = studies(rollup).select("study_id", F.explode(names).alias("series"), F.col("as_of").alias("day"), F.lit(0).cast("long").alias("n"))
    both = daily.unionByName(asof).groupBy("study_id", "series", "day").agg(F.sum("n").alias("n"))
    out = _daily_running(both, ["study_id", "series"], ["n"])
    return out.select("study_id", "series", "day", F.col("n").cast("long"), F.col("cum_n").alias("cum"))


def accrual_vs_target(rollup: DataFrame, params: DataFrame) -> DataFrame:
    """Running baselines against the straight line of the monthly target from the start date."""
    roster = roster_from_rollup(rollup)
    base = roster.filter(F.col("baseline_date").isNotNull() & (F.col("baseline_date") <= F.col("as_of")))
    daily = base.groupBy("study_id", F.col("baseline_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    asof = roster.groupBy("study_id").agg(F.max("as_of").alias("day")).withColumn("n", F.lit(0).cast("long"))
    both = daily.unionByName(asof).groupBy("study_id", "day").agg(F.sum("n").alias("n"))
    run = _daily_running(both, ["study_id"], ["n"]).join(_params(params), "study_id", "left")
    target = F.col("monthly_target") * F.datediff(F.col("day"), F.col("start_date")) / TARGET_DAYS_PER_MONTH
    return run.select("study_id", "day", F.col("cum_n").alias("cum"), target.cast("double").alias("target"))


def attrition_table(rollup: DataFrame) -> DataFrame:
    """Drop-outs and continuing subjects by last stage (1 randomized, 2 week 8, 3 month 6).

    total = dropped at k plus everyone past k; drop_rate = dropped / total (0 at the
    final stage); a non-final stage with no drops continues at 1 - 0.5 / total;
    overall is the product of continuation rates from k onward.
    """
    roster = roster_from_rollup(rollup).withColumn("last_stage", last_stage())
    dnc = F.col("status") == "Did Not Complete"
    per = roster.groupBy("study_id").agg(
        *[F.count_if(dnc & (F.col("last_stage") == k)).alias(f"d{k}") for k in (1, 2, 3)],
        *[F.count_if(~dnc & (F.col("last_stage") == k)).alias(f"p{k}") for k in (1, 2, 3)],
    )
    long = per.select(
        "study_id",
        F.inline(F.array(*[F.struct(F.lit(k).alias("stage"), F.col(f"d{k}").alias("dropped"), F.col(f"p{k}").alias("pending")) for k in (1, 2, 3)])),
    )
    after = Window.partitionBy("study_id").orderBy("stage").rowsBetween(1, Window.unboundedFollowing)
    past = F.coalesce(F.sum(F.col("dropped") + F.col("pending")).over(after), F.lit(0))
    long = long.withColumn("total", (F.col("dropped") + past).cast("long"))
    final = F.col("stage") == 3
    drop_rate = F.when(final, F.lit(0.0)).when(F.col("total") > 0, F.col("dropped") / F.col("total"))
    long = long.withColumn("drop_rate", drop_rate)
    cont = F.when(~final & (F.col("dropped") == 0) & (F.col("total") > 0), 1 - 0.5 / F.col("total")).otherwise(1 - F.col("drop_rate"))
    long = long.withColumn("cont_rate", cont)
    onward = Window.partitionBy("study_id").orderBy("stage").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    n_null = F.count_if(F.col("cont_rate").isNull()).over(onward)
    overall = F.when(n_null == 0, F.product("cont_rate").over(onward))
    return long.select(
        "study_id",
        F.col("stage").cast("int"),
        F.col("dropped").cast("long"),
        F.col("pending").cast("long"),
        "total",
        (F.col("total") + F.col("pending")).cast("long").alias("reached"),
        "drop_rate",
        "cont_rate",
        overall.cast("double").alias("overall"),
    )


def completion_forecast(attrition: DataFrame, params: DataFrame) -> DataFrame:
    """Expected completers, extra enrollments needed and the revised enrollment goal."""
    per = attrition.groupBy("study_id").agg(
        F.sum(F.col("overall") * F.col("pending")).alias("expected"),
        F.max(F.when(F.col("stage") == 1, F.col("overall"))).alias("overall_1"),
        F.sum(F.col("dropped") + F.col("pending")).alias("n_roster"),
    )
    base = per.join(_params(params), "study_id", "left")
    ok = F.col("overall_1").isNotNull() & (F.col("overall_1") != 0)
    need = F.when(ok, F.greatest(F.lit(0), F.ceil(F.try_divide(F.col("completion_goal") - F.col("expected"), F.col("overall_1"))))).cast("long")
    base = base.withColumn("need", need)
    new_goal = F.when(F.col("need").isNotNull(), F.greatest(F.col("n_roster") + F.col("need"), F.col("goal").cast("long")))
    return base.select("study_id", F.col("expected").cast("double"), "overall_1", "need", new_goal.cast("long").alias("new_goal"))


def completion_outlook(attrition: DataFrame, params: DataFrame) -> DataFrame:
    """Expected completers per study, split into those who completed and those still on study.

    Expected totals are whole subjects, rounded down; one within 1e-9 of the next whole number counts as it.
    """
    per = attrition.groupBy("study_id").agg(
        F.sum("pending").alias("n_retained"),
        F.sum(F.when(F.col("stage") == 3, F.col("pending"))).alias("n_completed"),
        F.sum(F.col("overall") * F.col("pending")).alias("expected"),
    )
    per = per.filter(F.col("n_retained").isNotNull()).join(_params(params), "study_id", "left")
    total = F.floor(F.col("expected") + 1e-9).cast("long")
    missing = F.col("completion_goal") - total
    return per.select(
        "study_id",
        "n_retained",
        "n_completed",
        (F.col("n_retained") - F.col("n_completed")).alias("n_on_study"),
        total.alias("expected_total"),
        (total - F.col("n_completed")).alias("expected_on_study"),
        F.when(missing < 0, 0).otherwise(missing).cast("long").alias("shortfall"),
    )


def site_summary(rollup: DataFrame) -> DataFrame:
    """Enrollment and completion per site; subjects without a site form a row of their own.

    A subject belongs to the site of its screening row, or else of its first row that names one.
    """
    subjects = with_status(rollup).withColumn("site", F.coalesce("screening_site", "first_site"))
    randomized = F.coalesce(F.col("randomized"), F.lit(False))
    out = subjects.groupBy("study_id", "site").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if("screened").alias("n_screened"),
        F.count_if(randomized).alias("n_randomized"),
        F.count_if(randomized & (F.col("status") == "Active")).alias("n_active"),
        F.count_if(randomized & (F.col("status") == "Completed")).alias("n_completed"),
        F.count_if(randomized & (F.col("status") == "Did Not Complete")).alias("n_not_completed"),
        F.min(F.when(randomized, F.col("start"))).alias("first_start"),
        F.max(F.when(randomized, F.col("start"))).alias("last_start"),
    )
    counts = ["n_subjects", "n_screened", "n_randomized", "n_active", "n_completed", "n_not_completed"]
    pct = F.try_divide(100.0 * F.col("n_completed"), F.col("n_randomized"))
    return out.select("study_id", "site", *counts, pct.alias("pct_completed"), "first_start", "last_start")


def active_census(rollup: DataFrame) -> DataFrame:
    """Daily retained, completed and on-study counts of randomized subjects up to as-of."""
    roster = roster_from_rollup(rollup).filter(F.col("start").isNotNull())
    ev = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("r"), F.lit(0).alias("c")),
        F.struct(F.when(F.col("status") == "Did Not Complete", F.col("end")).alias("day"), F.lit(-1).alias("r"), F.lit(0).alias("c")),
        F.struct(F.when(F.col("status") == "Completed", F.col("end")).alias("day"), F.lit(0).alias("r"), F.lit(1).alias("c")),
    )
    long = roster.select("study_id", "as_of", F.inline(ev)).filter(F.col("day").isNotNull() & (F.col("day") <= F.col("as_of")))
    daily = long.groupBy("study_id", "day").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    asof = roster.groupBy("study_id").agg(F.max("as_of").alias("day")).select("study_id", "day", F.lit(0).cast("long").alias("r"), F.lit(0).cast("long").alias("c"))
    both = daily.unionByName(asof).groupBy("study_id", "day").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    run = _daily_running(both, ["study_id"], ["r", "c"])
    return run.select(
        "study_id",
        "day",
        F.col("cum_r").alias("retained"),
        F.col("cum_c").alias("completed"),
        (F.col("cum_r") - F.col("cum_c")).alias("on_study"),
    )


def study_overview(rollup: DataFrame, params: DataFrame, rates: DataFrame, forecast: DataFrame, completion: DataFrame) -> DataFrame:
    """One progress line per study."""
    counts = rollup.groupBy("study_id").agg(
        F.max("as_of").alias("as_of"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(
            F.coalesce(F.col("prescreened"), F.lit(False))
            & F.coalesce(F.col("met_inclusion"), F.lit(False))
            & F.coalesce(F.col("scheduled"), F.lit(False))
            & F.coalesce(F.col("screened"), F.lit(False))
            & F.coalesce(F.col("eligible"), F.lit(False))
            & F.coalesce(F.col("consented"), F.lit(False))
            & F.coalesce(F.col("randomized"), F.lit(False))
        ).alias("n_randomized"),
    )
    status = _roster_counts(roster_from_rollup(rollup)).select("study_id", "n_active", "n_completed", "n_not_completed")
    out = (
        counts.join(status, "study_id", "left")
        .join(rates.select("study_id", "overall_rate"), "study_id", "left")
        .join(_params(params).select("study_id", "goal"), "study_id", "left")
        .join(forecast.select("study_id", "by_deadline", "goal_date"), "study_id", "left")
        .join(completion.select("study_id", "new_goal"), "study_id", "left")
    )
    return out.select(
        "study_id",
        "as_of",
        F.col("n_subjects").cast("long"),
        F.col("n_randomized").cast("long"),
        F.coalesce(F.col("n_active"), F.lit(0)).cast("long").alias("n_active"),
        F.coalesce(F.col("n_completed"), F.lit(0)).cast("long").alias("n_completed"),
        F.coalesce(F.col("n_not_completed"), F.lit(0)).cast("long").alias("n_not_completed"),
        "overall_rate",
        F.col("goal").cast("int"),
        "by_deadline",
        "goal_date",
        "new_goal",
    )
