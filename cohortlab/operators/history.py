"""Every version of every record over all export files, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.snapshot import KEY, SUBJECT, export_stamp, keyed, row_digest
from cohortlab.sources.tables import EXPORT_COLUMNS

# Raw columns whose change starts a new version.
COMPARED = [c for c in EXPORT_COLUMNS if c not in ("source_file", "redcap_event_name", "study_id", "record_id")]


def file_sequence(export: DataFrame) -> DataFrame:
    """Files numbered by export time within their study, each with the stamp of the next one."""
    files = export.select("study_id", "source_file").distinct().withColumn("export_ts", export_stamp(F.col("source_file")))
    order = Window.partitionBy("study_id").orderBy(F.col("export_ts").asc_nulls_first(), "source_file")
    return files.withColumn("file_no", F.row_number().over(order)).withColumn("next_ts", F.lead("export_ts").over(order))


def record_history(export: DataFrame) -> DataFrame:
    """One row per record and unbroken run of files that hold it unchanged, with all its values.

    Within a file, exact repeats count once, and a key with conflicting rows counts as absent. ``valid_to``
    is null while the study's newest file still holds the version. A record that vanishes and returns
    starts a new version. All comparisons run inside one subject's rows, after a single shuffle: the table of files,
    with one row for each, is broadcast, and rows are told apart by a digest.
    """
    rows = keyed(export.withColumn("_no_id", F.col("record_id").isNull()).join(F.broadcast(file_sequence(export)), ["study_id", "source_file"]))
    rows = rows.select(*KEY, "redcap_event_name", "_no_id", "file_no", "export_ts", "next_ts", *COMPARED).repartition(*SUBJECT)
    # What can differ between rows of one key and file: the values, the event's suffix, and a blank id from a missing one.
    rows = rows.withColumn("_row", F.struct(row_digest(COMPARED).alias("_digest"), "redcap_event_name", "_no_id")).drop("redcap_event_name", "_no_id")
    in_file = Window.partitionBy(*KEY, "file_no")
    held = rows.withColumns({"_copy": F.row_number().over(in_file.orderBy("_row")), "_last": F.max("_row").over(in_file)})
    held = held.where((F.col("_copy") == 1) & F.col("_row").eqNullSafe(F.col("_last")))
    files, record = Window.partitionBy(*KEY).orderBy("file_no"), Window.partitionBy(*KEY)
    held = held.withColumns(
        {
            "_follows": (F.lag("file_no").over(files) == F.col("file_no") - 1) & (F.lag("_row._digest").over(files) == F.col("_row._digest")),
            "_number": F.row_number().over(files),
            "_ended": F.lag("next_ts").over(files),
            "_count": F.count(F.lit(1)).over(record),
            "_end": F.last("next_ts").over(files.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    # A run ends where the next one starts, or with the record's last file.
    runs = held.where(~F.coalesce("_follows", F.lit(False))).withColumns({"version": F.row_number().over(files), "_next": F.lead("_number").over(files), "_until": F.lead("_ended").over(files)})
    last = F.col("_next").isNull()
    return runs.select(
        *KEY,
        "version",
        F.col("export_ts").alias("valid_from"),
        F.when(last, F.col("_end")).otherwise(F.col("_until")).alias("valid_to"),
        (F.coalesce("_next", F.col("_count") + 1) - F.col("_number")).cast("long").alias("n_files"),
        *COMPARED,
    )
