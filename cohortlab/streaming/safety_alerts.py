"""Alerts for dangerous blood pressure, raised as export files land.

Each batch adds what it found to two growing tables: the alerting readings, and the export files seen. An alert is made of
least and greatest values over them, so it depends neither on the order of files nor on batches, and a batch that is
repeated after a stop changes nothing. When the files that were there are read, the alerts of the studies they belong to are
published anew, once for all batches: a new export can bring alerts, and can show that earlier ones no longer stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.snapshot import KEY, event_name, export_stamp
from cohortlab.session import materialize, path_exists
from cohortlab.sources.published import Publication, read_published
from cohortlab.sources.tables import EXPORT_SCHEMA

HIGH_SYSTOLIC, LOW_SYSTOLIC, HIGH_DIASTOLIC = 160.0, 90.0, 100.0
READINGS = "study_id string, record_id string, event string, export_ts timestamp, min_sbp double, max_sbp double, max_dbp double"
ALERTS = "study_id string, record_id string, event string, first_export timestamp, min_sbp double, max_sbp double, max_dbp double, standing boolean"
FILES = "study_id string, export_ts timestamp, batch long"


def alerting_readings(rows: DataFrame, high: float = HIGH_SYSTOLIC, low: float = LOW_SYSTOLIC, diastolic: float = HIGH_DIASTOLIC) -> DataFrame:
    """One row per visit and export with a reading beyond the limits; null readings never are."""
    beyond = (F.col("sbp") >= high) | (F.col("sbp") < low) | (F.col("dbp") >= diastolic)
    rows = rows.where(beyond).withColumns({"event": event_name(F.col("redcap_event_name")), "export_ts": export_stamp(F.col("source_file"))})
    return rows.groupBy(*KEY, "export_ts").agg(F.min("sbp").alias("min_sbp"), F.max("sbp").alias("max_sbp"), F.max("dbp").alias("max_dbp"))


def alerts_from_readings(readings: DataFrame, files: DataFrame) -> DataFrame:
    """One alert per visit. It stands if the study's newest export still has an alerting reading for it."""
    newest = files.groupBy("study_id").agg(F.max("export_ts").alias("newest"))
    alerts = readings.groupBy(*KEY).agg(
        F.min("export_ts").alias("first_export"),
        F.min("min_sbp").alias("min_sbp"),
        F.max("max_sbp").alias("max_sbp"),
        F.max("max_dbp").alias("max_dbp"),
        F.max("export_ts").alias("last_export"),
    )
    return alerts.join(newest, "study_id").withColumn("standing", F.col("last_export") == F.col("newest")).drop("last_export", "newest")


def note_readings(batch: DataFrame, batch_id: int, out: str, **limits: float) -> None:
    """Add the alerting readings and the export files of one batch of landed rows to those under ``out``."""
    alerting_readings(batch, **limits).write.mode("append").parquet(f"{out}/readings")
    files = batch.select("study_id", "source_file").distinct()
    files.select("study_id", export_stamp(F.col("source_file")).alias("export_ts"), F.lit(batch_id).cast("long").alias("batch")).write.mode("append").parquet(f"{out}/files")


def raise_alerts(spark: SparkSession, out: str) -> None:
    """Publish the alerts of the studies with files from a batch that their published alerts do not cover yet.

    The batch covered is published with the alerts, so a run that stops half way is made up for by the next.
    """
    if not path_exists(spark, f"{out}/files"):
        return
    files = spark.read.schema(FILES).parquet(f"{out}/files")
    last = files.groupBy("study_id").agg(F.coalesce(F.max("batch"), F.lit(-1)).alias("batch"))
    if path_exists(spark, f"{out}/published/covered"):
        last = last.join(read_published(last, f"{out}/published", "covered", ["study_id"]), last.columns, "left_anti")
    studies = materialize(last)
    if studies.isEmpty():
        return
    readings = spark.read.schema(READINGS).parquet(f"{out}/readings").join(studies, "study_id", "left_semi")
    publication = Publication(spark, f"{out}/published", ["study_id"])
    publication.write("alerts", alerts_from_readings(readings, files))
    publication.write("covered", studies)
    publication.publish(studies)


def safety_alerts(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None, **limits: float) -> DataFrame:
    """Process every file now in ``landing`` that earlier runs have not seen, and return all alerts.

    ``limits`` may set ``high`` and ``low`` for the systolic and ``diastolic`` for the diastolic pressure. Keep them the
    same for one ``out`` folder.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing).select("source_file", "study_id", "record_id", "redcap_event_name", "sbp", "dbp")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            note_readings(batch, batch_id, out, **limits)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    raise_alerts(spark, out)
    return published_alerts(spark, out)


def published_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as last published under ``out``."""
    return read_published(spark.createDataFrame([], ALERTS), f"{out}/published", "alerts", ["study_id"])
