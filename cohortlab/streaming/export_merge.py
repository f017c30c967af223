"""Merge export files into the visits table as they land.

A Structured Streaming file source reads the landing folder with the declared
export schema. Each micro-batch notes which exports it held rows of. When the files that were there
are read, each study whose newest export arrived, or got another part, is merged once, however many
batches its parts came in: its partition of the visits table is replaced by that
export's current rows (repeats collapsed, conflicting keys quarantined), read from all of its
parts that have landed. Older files change nothing.

Restarts are safe: the stream's checkpoint records which files were processed, the notes of arrivals and
a small state table tell which studies still have to be merged, and every write of them is a dynamic
overwrite of whole study partitions, so merging again rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import snapshot
from cohortlab.session import materialize, path_exists
from cohortlab.sources.published import read_studies, replace_studies
from cohortlab.sources.tables import EXPORT_COLUMNS, EXPORT_SCHEMA

STATE = "study_id string, source_file string, export_ts timestamp, as_of date, batch long"
ARRIVALS = "study_id string, source_file string, batch long"


def note_arrivals(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add the exports in one batch to the notes under ``out``. A batch noted twice does no harm."""
    batch.select("study_id", "source_file", F.lit(batch_id).cast("long").alias("batch")).distinct().coalesce(1).write.mode("append").parquet(f"{out}/arrivals")


def merge_arrivals(spark: SparkSession, landing: str, out: str) -> None:
    """Merge the studies whose newest export has arrived, or grown, since they were last merged.

    The state is written last, so a merge that stops half way is done again as a whole.
    """
    if not path_exists(spark, f"{out}/arrivals"):
        return
    arrivals, state_path = spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals"), f"{out}/state"
    merged = read_studies(spark.createDataFrame([], STATE), state_path) if path_exists(spark, state_path) else spark.createDataFrame([], STATE)
    merged = merged.select("study_id", "source_file", F.coalesce("batch", F.lit(-1)).alias("batch"))
    arrivals = arrivals.unionByName(merged)
    files = snapshot.ranked_files(arrivals).filter(F.col("file_rank") == 1).select("study_id", "source_file", "export_ts", "as_of")
    last = arrivals.groupBy("study_id", "source_file").agg(F.max("batch").alias("batch"))
    files = files.join(last, ["study_id", "source_file"]).join(merged, merged.columns, "left_anti")
    chosen = materialize(files)
    # One name a study: other exports are not opened.
    names = [r.source_file for r in chosen.select("source_file").distinct().collect()]
    if not names:
        return
    landed = spark.read.schema(EXPORT_SCHEMA).parquet(landing).select(*EXPORT_COLUMNS).filter(F.col("source_file").isin(names))
    rows = landed.join(F.broadcast(chosen.select("study_id", "source_file", "as_of")), ["study_id", "source_file"])
    replace_studies(snapshot.current_from_rows(rows), chosen, f"{out}/visits")
    replace_studies(snapshot.conflicting_rows(rows), chosen, f"{out}/quarantine")
    replace_studies(chosen, chosen, state_path)


def merge_export_stream(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``landing`` (restartable) and return the merged visits table.

    ``out`` holds the visits table, the quarantine (rows carry their
    ``source_file``; those of a study's merged file, as named in the state table,
    are current), the notes of arrivals, the merge state and the stream checkpoint.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing).select("study_id", "source_file")

    def apply(batch: DataFrame, batch_id: int) -> None:
        note_arrivals(batch, batch_id, out)

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    merge_arrivals(spark, landing, out)
    return merged_visits(spark, out)


def merged_visits(spark: SparkSession, out: str) -> DataFrame:
    """The merged visits table in current-visit column order."""
    no_rows = spark.createDataFrame([], EXPORT_SCHEMA).withColumn("as_of", F.current_date())
    return read_studies(snapshot.current_from_rows(no_rows), f"{out}/visits")
