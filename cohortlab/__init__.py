"""cohortlab: Spark analytics for longitudinal cohort and clinical-study exports.

Operators take and return Spark DataFrames. The layers are:

- ``sources``: declared schemas and readers for visit exports and reference tables.
- ``functions``: column-expression helpers (distribution tails, formatting, ages, labels).
- ``operators``: the DataFrame -> DataFrame transforms (cleaning, reshaping, summaries,
  hypothesis tests, progress metrics, document tables).
- ``plans``: named queries over a folder of tables, and the jobs that write result tables.
- ``streaming``: incremental merge of export files as they land.
"""

__version__ = "0.1.0"
