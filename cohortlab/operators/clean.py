"""Labelling, derived flags and derived categories of current visit rows.

All transforms here are row-local column expressions except where a value is
copied from a subject's prescreening row onto the subject's other rows; that copy
is a window over one subject, which holds at most one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import calendar_age, parse_date
from cohortlab.functions.text import DEFAULT_NOTE_RULES, capitalize_words, recode_pairs, regex_replace_all
from cohortlab.operators.snapshot import KEY, SUBJECT

# Coded columns of the current visits that the codebook labels, in output order.
CODED_COLUMNS = [
    "sex",
    "race",
    "ethnicity",
    "incl1",
    "incl2",
    "incl3",
    "incl4",
    "met_incl",
    "screening",
    "hypo",
    "htn",
    "eligible",
    "consent",
    "randomize",
    "group",
    "drop_info",
]
EVENT_VARIABLE = "redcap_event_name"
MEASURE_EVENTS = ["screening", "week_8", "month_6"]

# Body-mass-index bands: left-closed cut points and the display order of the bands.
BMI_CUTS = [18.5, 25.0, 30.0]
BMI_BANDS = ["Underweight", "Normal", "Overweight", "Obese"]
BMI_BAND_ORDER = {"Normal": 1, "Underweight": 2, "Overweight": 3, "Obese": 4}

CODEBOOK_CAP = 100_000


def codebook_maps(codebook: DataFrame, cap: int = CODEBOOK_CAP) -> dict[str, dict[str, str]]:
    """Codebook rows as ``{variable: {code: label}}``.

    The codebook is metadata (one row per coded value), so it is read to the
    driver, with a cap that fails loudly rather than pulling a large table.
    """
    rows = codebook.select("variable", "code", "label").distinct().limit(cap + 1).collect()
    if len(rows) > cap:
        raise ValueError(f"codebook has more than {cap} rows")
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r["variable"], {})[r["code"]] = r["label"]
    return out


def label_of(col: F.Column, mapping: dict[str, str]) -> F.Column:
    """The label whose code equals the value as text; null for null or unknown codes."""
    if not mapping:
        return F.lit(None).cast("string")
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col.cast("string"))


def decode_codebook(current: DataFrame, codebook: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``<variable>_label`` beside each coded column, and ``event_label``.

    Codes keep their values. ``keep`` selects the columns carried through
    (default: the key only).
    """
    maps = codebook_maps(codebook)
    labels = [label_of(F.col("event"), maps.get(EVENT_VARIABLE, {})).alias("event_label")]
    labels += [label_of(F.col(c), maps.get(c, {})).alias(f"{c}_label") for c in CODED_COLUMNS]
    carry = list(keep) if keep is not None else KEY
    return current.select(*carry, *labels)


def stage_flags() -> list[F.Column]:
    """Stage flags of a visit row; unknown stays null."""
    drop = F.col("drop_info")
    return [
        (F.col("screening") == 1).alias("scheduled"),
        (F.col("consent") == 1).alias("consented"),
        (F.col("randomize") == 1).alias("randomized"),
        F.when(drop.isin(1, 2), True).when(drop == 3, False).when(drop.isNotNull(), False).alias("dropped"),
        F.coalesce(drop == 3, F.lit(False)).alias("death"),
    ]


def derive_flags(current: DataFrame) -> DataFrame:
    """scheduled, consented, randomized, dropped and death per current row."""
    return current.select(*KEY, *stage_flags())


def race_ethnicity(race: F.Column, ethnicity: F.Column, race_labels: dict[str, str], eth_labels: dict[str, str]) -> F.Column:
    """One race-ethnicity category; the first rule that holds wins.

    Hispanic ethnicity, then race Other, then a declined answer, then null for a
    missing or unknown code, else the race label with ", Non-Hispanic/Latino".
    """
    race_label = label_of(race, race_labels)
    eth_label = label_of(ethnicity, eth_labels)
    return (
        F.when(ethnicity == 2, F.lit("Hispanic/Latino"))
        .when(race == 6, F.lit("Other"))
        .when((race == 8) | (ethnicity == 3), F.lit("Declined"))
        .when(race_label.isNull() | eth_label.isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat(race_label, F.lit(", Non-Hispanic/Latino")))
    )


def combine_categories(current: DataFrame, codebook: DataFrame) -> DataFrame:
    """race_eth per current prescreening row."""
    maps = codebook_maps(codebook)
    rows = current.filter(F.col("event") == "prescreening")
    return rows.select(
        *SUBJECT, race_ethnicity(F.col("race"), F.col("ethnicity"), maps.get("race", {}), maps.get("ethnicity", {})).alias("race_eth")
    )


def bmi_band(bmi: F.Column) -> F.Column:
    """Left-closed BMI band; null stays null."""
    out = F.when(bmi.isNull(), F.lit(None).cast("string"))
    for cut, band in zip(BMI_CUTS, BMI_BANDS):
        out = out.when(bmi < cut, F.lit(band))
    return out.otherwise(F.lit(BMI_BANDS[-1]))


def band_order(band: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in BMI_BAND_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, band).cast("int")


def band_numeric(current: DataFrame, events: Sequence[str] = MEASURE_EVENTS) -> DataFrame:
    """BMI band and its display order for rows of measure events."""
    rows = current.filter(F.col("event").isin(list(events)))
    band = bmi_band(F.col("bmi"))
    return rows.select(*KEY, "bmi", band.alias("bmi_band"), band_order(band).alias("band_ord"))


def subject_age(current: DataFrame) -> DataFrame:
    """Calendar age at prescreening from ``dob`` to the visit date, beside the reported age."""
    rows = current.filter(F.col("event") == "prescreening")
    return rows.select(
        *SUBJECT,
        calendar_age(parse_date(F.col("dob")), F.col("visit_date")).alias("age"),
        F.col("age_sc").alias("age_reported"),
    )


def clean_visits(current: DataFrame, codebook: DataFrame) -> DataFrame:
    """The canonical analysis long table.

    Each row gets its own sex and arm labels, BMI band (measure events only) and
    stage flags; race-ethnicity and age come from the subject's prescreening row and
    are copied to every row of the subject.
    """
    maps = codebook_maps(codebook)
    subj = Window.partitionBy(*SUBJECT)
    is_pre = F.col("event") == "prescreening"
    race_eth = race_ethnicity(F.col("race"), F.col("ethnicity"), maps.get("race", {}), maps.get("ethnicity", {}))
    age = calendar_age(parse_date(F.col("dob")), F.col("visit_date"))
    band = F.when(F.col("event").isin(MEASURE_EVENTS), bmi_band(F.col("bmi")))
    return current.select(
        *KEY,
        "event_ord",
        "visit_date",
        "site",
        F.max(F.when(is_pre, age)).over(subj).alias("age"),
        label_of(F.col("sex"), maps.get("sex", {})).alias("sex_label"),
        F.max(F.when(is_pre, race_eth)).over(subj).alias("race_eth"),
        label_of(F.col("group"), maps.get("group", {})).alias("group_label"),
        "bmi",
        band.alias("bmi_band"),
        "sbp",
        "dbp",
        "weight",
        "quest1",
        "quest2",
        "self_report1",
        "self_report2",
        *stage_flags(),
    )


def levels_by_frequency(current: DataFrame, codebook: DataFrame) -> DataFrame:
    """Display order of the levels of sex, race, ethnicity and race-ethnicity.

    Counted over prescreening rows; most frequent first, ties by level in code-point
    order. The ranking window runs over the per-level counts, not over rows.
    """
    maps = codebook_maps(codebook)
    rows = current.filter(F.col("event") == "prescreening")
    labelled = rows.select(
        "study_id",
        label_of(F.col("sex"), maps.get("sex", {})).alias("sex_label"),
        label_of(F.col("race"), maps.get("race", {})).alias("race_label"),
        label_of(F.col("ethnicity"), maps.get("ethnicity", {})).alias("ethnicity_label"),
        race_ethnicity(F.col("race"), F.col("ethnicity"), maps.get("race", {}), maps.get("ethnicity", {})).alias("race_eth"),
    )
    variables = ["sex_label", "race_label", "ethnicity_label", "race_eth"]
    long = labelled.unpivot("study_id", variables, "variable", "level").filter(F.col("level").isNotNull())
    counts = long.groupBy("study_id", "variable", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("study_id", "variable").orderBy(F.col("n").desc(), F.col("level").cast("binary"))
    return counts.select("study_id", "variable", "level", "n", F.row_number().over(w).cast("int").alias("level_ord"))


# Default recodes applied to label columns: (from, to) in order.
DEFAULT_RECODES: list[tuple[str | None, str | None]] = [
    ("Prefer not to answer", None),
    ("Other", "Other or unknown"),
]
RECODE_COLUMNS = ["sex_label", "race_label", "ethnicity_label", "drop_info_label"]


def recode_values(
    labelled: DataFrame,
    pairs: Sequence[tuple[str | None, str | None]] = DEFAULT_RECODES,
    columns: Sequence[str] = RECODE_COLUMNS,
) -> DataFrame:
    """Apply ordered (from, to) replacements to label columns; nulls allowed on either side."""
    sources = [p[0] for p in pairs]
    targets = [p[1] for p in pairs]
    return labelled.select(*KEY, *[recode_pairs(F.col(c), sources, targets).alias(c) for c in columns])


YES_NO_COLUMNS = ["randomize_label", "eligible_label", "consent_label", "hypo_label", "htn_label"]


def yes_no_normalize(labelled: DataFrame, columns: Sequence[str] = YES_NO_COLUMNS) -> DataFrame:
    """Recode checkbox label columns to Yes/No, judged per study over all its rows.

    A checkbox column holds only Checked, Unchecked or null (all-null counts); a
    yes/no column holds only Yes or No, with no null, and is kept as is. The test is
    one aggregate per study, joined back by study.
    """
    tests = []
    for c in columns:
        v = F.col(c)
        tests.append(F.bool_and(v.isNull() | v.isin("Checked", "Unchecked")).alias(f"{c}__box"))
    kinds = labelled.groupBy("study_id").agg(*tests)
    joined = labelled.join(F.broadcast(kinds), "study_id", "left")
    out = []
    for c in columns:
        v = F.col(c)
        box = F.col(f"{c}__box")
        recoded = F.when(v == "Checked", F.lit("Yes")).when(v == "Unchecked", F.lit("No")).otherwise(v)
        out.append(F.when(box, recoded).otherwise(v).alias(c))
    return joined.select(*KEY, *out)


def regex_cleanup(current: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_NOTE_RULES) -> DataFrame:
    """Cleaned visit notes for rows with a note; rules apply in order."""
    rows = current.filter(F.col("visit_notes").isNotNull())
    return rows.select(*KEY, regex_replace_all(F.col("visit_notes"), rules).alias("note_clean"))


# Display names that replace the generated ones.
DEFAULT_LABEL_OVERRIDES = {"sbp": "Systolic BP", "dbp": "Diastolic BP", "bmi": "BMI", "age_sc": "Age"}


def standardize_labels(dictionary: DataFrame, strict: bool = False, overrides: dict[str, str] | None = None) -> DataFrame:
    """Display names of the dictionary's variables: ``_`` and ``.`` become spaces, words are
    capitalized (the rest lowered when ``strict``), then overrides replace the result."""
    over = DEFAULT_LABEL_OVERRIDES if overrides is None else overrides
    name = capitalize_words(F.col("variable"), strict)
    if over:
        m = F.create_map(*[x for k, v in over.items() for x in (F.lit(k), F.lit(v))])
        name = F.coalesce(F.try_element_at(m, F.col("variable")), name)
    return dictionary.select("variable", F.lit(strict).alias("strict"), name.alias("display_name"))
