"""Named queries: each takes a session and a folder of parquet tables and returns a DataFrame.

The folder holds ``visit_export``, ``codebook``, ``field_dictionary``,
``event_schedule``, ``study_params``, ``posts`` and ``search_records`` as
``<name>.parquet``. Each query re-derives what it needs lazily from those tables,
so Catalyst sees one plan from scan to result and can prune columns and push
filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import clean, describe, documents, inference, monitoring, observations, outcomes, progress, regression, reshape, snapshot, tables
from cohortlab.plans import jobs, search_index
from cohortlab.session import materialize, scratch_folder
from cohortlab.sources.tables import read_export, read_table


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, f"{folder.rstrip('/')}/visit_export.parquet")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.current_visits(_export(spark, folder))


def _codebook(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "codebook")


def _rollup(spark: SparkSession, folder: str, labelled: bool = False) -> DataFrame:
    return reshape.subject_rollup(_current(spark, folder), _codebook(spark, folder) if labelled else None)


def _params(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_params")


# Snapshots and current rows


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.latest_snapshot(_export(spark, folder))


def current_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.export_quarantine(_export(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_changes(_export(spark, folder))


# Cleaning


def decode_codebook(spark: SparkSession, folder: str) -> DataFrame:
    return clean.decode_codebook(_current(spark, folder), _codebook(spark, folder))


def derive_flags(spark: SparkSession, folder: str) -> DataFrame:
    return clean.derive_flags(_current(spark, folder))


def combine_categories(spark: SparkSession, folder: str) -> DataFrame:
    return clean.combine_categories(_current(spark, folder), _codebook(spark, folder))


def band_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return clean.band_numeric(_current(spark, folder))


def subject_age(spark: SparkSession, folder: str) -> DataFrame:
    return clean.subject_age(_current(spark, folder))


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_visits(_current(spark, folder), _codebook(spark, folder))


def levels_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return clean.levels_by_frequency(_current(spark, folder), _codebook(spark, folder))


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    labelled = clean.decode_codebook(_current(spark, folder), _codebook(spark, folder))
    return clean.recode_values(labelled)


def yes_no_normalize(spark: SparkSession, folder: str) -> DataFrame:
    labelled = clean.decode_codebook(_current(spark, folder), _codebook(spark, folder))
    return clean.yes_no_normalize(labelled)


def standardize_labels(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return clean.standardize_labels(read_table(spark, folder, "field_dictionary"), strict)


def regex_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return clean.regex_cleanup(_current(spark, folder))


# Reshaping


def split_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.split_by_event(_current(spark, folder))


def shared_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.shared_columns(_current(spark, folder))


def widen_by_event(spark: SparkSession, folder: str) -> DataFrame:
    # The column layout is read from the data first, so the current rows are
    # checkpointed once and both passes read them instead of deduplicating twice.
    return reshape.widen_by_event(materialize(_current(spark, folder)))


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.cohort_filter(_current(spark, folder))


def subject_status(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.subject_status(_current(spark, folder))


def measured_visits(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.measured_visits(_current(spark, folder))


# Progress


def enrollment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return progress.enrollment_funnel(_rollup(spark, folder))


def flag_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return progress.flag_patterns(_rollup(spark, folder))


def criteria_failures(spark: SparkSession, folder: str) -> DataFrame:
    return progress.criteria_failures(_current(spark, folder), read_table(spark, folder, "field_dictionary"))


def exclusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return progress.exclusion_counts(_current(spark, folder), read_table(spark, folder, "field_dictionary"))


def subject_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return progress.subject_timeline(_rollup(spark, folder))


def visit_completion(spark: SparkSession, folder: str) -> DataFrame:
    return progress.visit_completion(_rollup(spark, folder), read_table(spark, folder, "event_schedule"))


def enrollment_rates(spark: SparkSession, folder: str) -> DataFrame:
    return progress.enrollment_rates(_rollup(spark, folder), _params(spark, folder))


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return progress.monthly_counts(_rollup(spark, folder), _params(spark, folder))


def weighted_pace(spark: SparkSession, folder: str) -> DataFrame:
    params = _params(spark, folder)
    return progress.weighted_pace(progress.monthly_counts(_rollup(spark, folder), params), params)


def enrollment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    params = _params(spark, folder)
    # One row per subject, read by the pace and the forecast: built once.
    rollup = materialize(_rollup(spark, folder))
    pace = progress.weighted_pace(progress.monthly_counts(rollup, params), params)
    return progress.enrollment_forecast(rollup, pace, params)


def goal_outlook(spark: SparkSession, folder: str) -> DataFrame:
    # One row per subject, read by the pace, the forecast and the attrition.
    return progress.goal_outlook(materialize(_rollup(spark, folder)), _params(spark, folder))


def cumulative_accrual(spark: SparkSession, folder: str) -> DataFrame:
    return progress.cumulative_accrual(_rollup(spark, folder))


def accrual_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return progress.accrual_vs_target(_rollup(spark, folder), _params(spark, folder))


def attrition_table(spark: SparkSession, folder: str) -> DataFrame:
    return progress.attrition_table(_rollup(spark, folder))


def completion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return progress.completion_forecast(progress.attrition_table(_rollup(spark, folder)), _params(spark, folder))


def completion_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return progress.completion_outlook(progress.attrition_table(_rollup(spark, folder)), _params(spark, folder))


def site_summary(spark: SparkSession, folder: str) -> DataFrame:
    return progress.site_summary(_rollup(spark, folder))


def site_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    # Each indicator reads the current rows: built once.
    return monitoring.site_monitoring(materialize(_current(spark, folder)), read_table(spark, folder, "event_schedule"))


def double_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.double_enrollment(_rollup(spark, folder))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.retention_curve(_rollup(spark, folder))


def active_census(spark: SparkSession, folder: str) -> DataFrame:
    return progress.active_census(_rollup(spark, folder))


def study_overview(spark: SparkSession, folder: str) -> DataFrame:
    params = _params(spark, folder)
    # One row per subject, read by every section of the overview: built once.
    rollup = materialize(_rollup(spark, folder))
    pace = progress.weighted_pace(progress.monthly_counts(rollup, params), params)
    return progress.study_overview(
        rollup,
        params,
        progress.enrollment_rates(rollup, params),
        progress.enrollment_forecast(rollup, pace, params),
        progress.completion_forecast(progress.attrition_table(rollup), params),
    )


# Descriptive summaries


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.subject_frame(_current(spark, folder), _codebook(spark, folder))


def profile_levels(spark: SparkSession, folder: str) -> DataFrame:
    return describe.profile_levels(_current(spark, folder))


def profile_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return describe.profile_multiplicity(_current(spark, folder))


def profile_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return describe.profile_ranges(_current(spark, folder))


def continuous_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.continuous_summary(_frame(spark, folder))


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.categorical_summary(_frame(spark, folder))


def crosstab_percent(spark: SparkSession, folder: str) -> DataFrame:
    return describe.crosstab_percent(_frame(spark, folder))


def frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    codebook = _codebook(spark, folder)
    levels = [r["label"] for r in codebook.filter(F.col("variable") == "sex").orderBy("ord").select("label").collect()]
    return describe.frequency_table(_frame(spark, folder), "sex_label", levels)


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.missing_summary(_frame(spark, folder))


def missing_by_visit(spark: SparkSession, folder: str) -> DataFrame:
    return describe.missing_by_visit(reshape.measured_visits(_current(spark, folder)))


def histogram_bins(spark: SparkSession, folder: str) -> DataFrame:
    return describe.histogram_bins(materialize(_frame(spark, folder)))


def normality_screen(spark: SparkSession, folder: str) -> DataFrame:
    return describe.normality_screen(materialize(_frame(spark, folder)))


def distribution_table(spark: SparkSession, folder: str) -> DataFrame:
    return describe.distribution_table(materialize(_frame(spark, folder)))


# Hypothesis tests


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.score_frame(_current(spark, folder))


def welch_t(spark: SparkSession, folder: str) -> DataFrame:
    out = inference.welch_t(_scores(spark, folder))
    return out.select("study_id", "event", "variable", "n", "statistic", "df", "p_value")


def outcome_change(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.outcome_change(_scores(spark, folder))


def rank_sum(spark: SparkSession, folder: str) -> DataFrame:
    out = inference.rank_sum(_scores(spark, folder))
    return out.select("study_id", "event", "variable", "n", "statistic", "z", "p_value")


def rank_sum_exact(spark: SparkSession, folder: str) -> DataFrame:
    out = inference.rank_sum_exact(_scores(spark, folder))
    return out.select("study_id", "event", "variable", "n", "statistic", "p_value")


def _baseline_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder).filter(F.col("event") == "baseline")


def anova_oneway(spark: SparkSession, folder: str) -> DataFrame:
    return inference.anova_oneway(_baseline_by_site(spark, folder), ["study_id", "variable"], "site")


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    return inference.kruskal_wallis(_baseline_by_site(spark, folder), ["study_id", "variable"], "site")


def anova_trend(spark: SparkSession, folder: str) -> DataFrame:
    return inference.anova_trend(_scores(spark, folder), ["study_id", "variable"], "event_ord")


def jonckheere_trend(spark: SparkSession, folder: str) -> DataFrame:
    out = inference.jonckheere_trend(_scores(spark, folder), ["study_id", "variable"], "event_ord")
    return out.select("study_id", "variable", "n", "statistic", "p_value")


def _arm_cells(spark: SparkSession, folder: str) -> DataFrame:
    # One row per study, variable, level and arm; the tests read it in several
    # branches (margins, shapes, routing), so it is checkpointed once.
    return materialize(describe.crosstab_percent(_frame(spark, folder)).select("study_id", "variable", "level", "group", "n"))


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return inference.chi_square(_arm_cells(spark, folder))


def fisher_exact(spark: SparkSession, folder: str) -> DataFrame:
    return inference.fisher_exact(_arm_cells(spark, folder)).select("study_id", "variable", "n", "p_value")


def chi_square_permutation(spark: SparkSession, folder: str) -> DataFrame:
    return inference.chi_square_permutation(_arm_cells(spark, folder))


def association_auto(spark: SparkSession, folder: str) -> DataFrame:
    return inference.association_auto(_arm_cells(spark, folder))


def _trend_rows(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder).filter((F.col("event") == "screening") & F.col("htn").isin(0, 1))
    band = clean.bmi_band(F.col("bmi"))
    order = F.array_position(F.array(*[F.lit(b) for b in clean.BMI_BANDS]), band).cast("int")
    return current.select("study_id", "record_id", "htn", order.alias("trend_ord")).filter(F.col("trend_ord") > 0)


def armitage_trend(spark: SparkSession, folder: str) -> DataFrame:
    return inference.armitage_trend(_trend_rows(spark, folder))


def armitage_permutation(spark: SparkSession, folder: str) -> DataFrame:
    return inference.armitage_permutation(_trend_rows(spark, folder))


# Summary and comparison tables


def _kinds(spark: SparkSession, folder: str) -> dict[str, int]:
    return tables.analysis_kinds(read_table(spark, folder, "field_dictionary"))


def table_overall(spark: SparkSession, folder: str) -> DataFrame:
    current = materialize(_current(spark, folder))
    codebook = _codebook(spark, folder)
    frame = materialize(reshape.subject_frame(current, codebook))
    return tables.table_overall(frame, _kinds(spark, folder), clean.levels_by_frequency(current, codebook))


def table_two_group(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table_two_group(materialize(_frame(spark, folder)), _kinds(spark, folder))


def table_multi_group(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table_multi_group(materialize(_frame(spark, folder)), _kinds(spark, folder))


def table_ordered_groups(spark: SparkSession, folder: str) -> DataFrame:
    subjects = _rollup(spark, folder, labelled=True).filter("randomized")
    columns = ["study_id", "bmi_band", *tables.TREND_NUMERIC, *tables.TREND_CATEGORICAL]
    return tables.table_ordered_groups(materialize(subjects.select(*columns)))


def table_by_visit(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table_by_visit(reshape.measured_visits(_current(spark, folder)), read_table(spark, folder, "event_schedule"))


def indent_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.indent_table(table_overall(spark, folder))


def align_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.align_summaries(describe.crosstab_percent(_frame(spark, folder)))


def format_results(spark: SparkSession, folder: str) -> DataFrame:
    return tables.format_results(table_two_group(spark, folder))


def effect_statements(spark: SparkSession, folder: str) -> DataFrame:
    return tables.effect_statements(inference.welch_t(_scores(spark, folder)))


def demographics_table(spark: SparkSession, folder: str) -> DataFrame:
    return observations.demographics_table(_current(spark, folder), _codebook(spark, folder), read_table(spark, folder, "field_dictionary"))


def dropout_odds(spark: SparkSession, folder: str) -> DataFrame:
    return regression.dropout_odds(_rollup(spark, folder, labelled=True))


# Posts and search


# The search phrase used by the registered search queries.
DEFAULT_QUERY = "trial"


def document_listing(spark: SparkSession, folder: str, category: str = "", page: int = 1, page_size: int = documents.PAGE_SIZE) -> DataFrame:
    return documents.document_listing(read_table(spark, folder, "posts"), category, page, page_size)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return documents.category_counts(read_table(spark, folder, "posts"))


def section_index(spark: SparkSession, folder: str) -> DataFrame:
    return search_index.build_search_index(spark, folder, scratch_folder(spark, "search-index"))


def site_search(spark: SparkSession, folder: str, query: str = "enrollment forecast") -> DataFrame:
    index = scratch_folder(spark, "search-index")
    search_index.build_search_index(spark, folder, index)
    return search_index.search_site(spark, index, query)


def weighted_search(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return documents.weighted_search(read_table(spark, folder, "search_records"), query)


def grouped_hits(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return documents.grouped_hits(weighted_search(spark, folder, query))


# Publishing jobs. Each registered job writes into a new folder under the
# session's checkpoint folder and returns the manifest it wrote.


def analysis_tables_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.analysis_tables_build(spark, folder, scratch_folder(spark, "analysis-tables"))


def comparison_tables_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.comparison_tables_build(spark, folder, scratch_folder(spark, "comparison-tables"))


def progress_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.progress_report(spark, folder, scratch_folder(spark, "progress-report"))


def edit_checks(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.edit_checks(spark, folder, scratch_folder(spark, "edit-checks"))


def visit_windows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.visit_windows(spark, folder, scratch_folder(spark, "visit-windows"))


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    versions = jobs.record_history(spark, folder, scratch_folder(spark, "record-history"))
    return versions.select("study_id", "record_id", "event", "version", "valid_from", "valid_to", "n_files")


def release_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.release_dataset(spark, folder, scratch_folder(spark, "release"))


def standard_observations(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.standard_observations(spark, folder, scratch_folder(spark, "observations"))


def due_visits(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.due_visits(spark, folder, scratch_folder(spark, "due-visits"))
