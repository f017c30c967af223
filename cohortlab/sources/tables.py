"""Schemas and readers.

Exports are read with a declared schema, never inferred, so a new export with a
missing or extra column cannot silently change types. Raw CSV exports are
imported by :mod:`cohortlab.sources.csv_exports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw export layout: file, study and subject keys, then the visit fields in export order.
EXPORT_FIELDS = [
    ("source_file", T.StringType()),
    ("study_id", T.StringType()),
    ("record_id", T.StringType()),
    ("redcap_event_name", T.StringType()),
    ("redcap_data_access_group", T.StringType()),
    ("date", T.StringType()),
    ("dob", T.StringType()),
    ("age_sc", T.DoubleType()),
    ("sex", T.IntegerType()),
    ("height", T.DoubleType()),
    ("weight", T.DoubleType()),
    ("bmi", T.DoubleType()),
    ("race", T.IntegerType()),
    ("ethnicity", T.IntegerType()),
    ("q1", T.DoubleType()),
    ("q2", T.DoubleType()),
    ("incl1", T.IntegerType()),
    ("incl2", T.IntegerType()),
    ("incl3", T.IntegerType()),
    ("incl4", T.IntegerType()),
    ("met_incl", T.IntegerType()),
    ("screening", T.IntegerType()),
    ("sbp", T.DoubleType()),
    ("dbp", T.DoubleType()),
    ("hypo", T.IntegerType()),
    ("htn", T.IntegerType()),
    ("eligible", T.IntegerType()),
    ("consent", T.IntegerType()),
    ("randomize", T.IntegerType()),
    ("group", T.IntegerType()),
    ("quest1", T.DoubleType()),
    ("quest2", T.DoubleType()),
    ("self_report1", T.DoubleType()),
    ("self_report2", T.DoubleType()),
    ("drop_info", T.IntegerType()),
    ("prescreening_survey_timestamp", T.StringType()),
    ("prescreening_survey_complete", T.IntegerType()),
    ("screening_visit_complete", T.IntegerType()),
    ("questionnaires_complete", T.IntegerType()),
    ("study_exit_complete", T.IntegerType()),
    ("visit_notes", T.StringType()),
]
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_FIELDS])
EXPORT_COLUMNS = [n for n, _ in EXPORT_FIELDS]

# The JVM compiles no method longer than this.
JVM_COMPILED_BYTES = 8000
# Most bytes of files that one task reads. Export rows take some 20 times more room in memory than in their files.
TASK_BYTES = 32 << 20

CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("ord", T.IntegerType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read landed export rows with the declared schema.

    For rows this wide, Spark joins the steps of a stage into methods of over 8,000 bytes of bytecode, which the JVM only
    interprets. So this lowers the session's limit for joining steps to that size; results do not depend on it. Nor do they on
    the files that a task reads, which are kept few enough for it to sort or shuffle their rows in memory.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", JVM_COMPILED_BYTES)
    if int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()) > TASK_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    return spark.read.schema(EXPORT_SCHEMA).parquet(path).select(*EXPORT_COLUMNS)
