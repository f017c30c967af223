"""Tables published in versions that readers switch to all at once.

A :class:`Publication` writes its tables into folders of its own version. Only when all are there does a pointer, written
last, name the version that holds each part (say, each study and snapshot date). Readers follow the newest complete
pointer, so they see either the old tables or the new ones, never some of each; after a stop half way they go on seeing
the old ones. A part that comes out empty is empty for readers too, and parts that a run does not cover stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Partitions that one task writes side by side. Only a task with more of them has to sort its rows.
OPEN_PARTITIONS = 32


def write_parts(rows: DataFrame, keys: list[str], path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``rows`` divided by ``keys``, without sorting whole rows by them first where a task has few parts."""
    conf, name = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_PARTITIONS)
    try:
        rows.write.mode(mode).options(**options).partitionBy(*keys).parquet(path)
    finally:
        conf.set(name, before)


def _pointers(spark: SparkSession, root: str) -> tuple[int, int]:
    """Numbers of the newest complete pointer and of the newest one begun; 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_pointers")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return 0, 0
    begun = sorted(int(s.getPath().getName()) for s in files.listStatus(path))
    done = [n for n in begun if files.exists(path.suffix(f"/{n:012d}/_SUCCESS"))]
    return max(done, default=0), max(begun, default=0)


def _pointer(parts: DataFrame, root: str, number: int) -> DataFrame:
    schema = T.StructType([*parts.schema.fields, T.StructField("version", T.StringType())])
    return parts.sparkSession.read.schema(schema).parquet(f"{root}/_pointers/{number:012d}")


def read_published(like: DataFrame, root: str, table: str, keys: list[str]) -> DataFrame:
    """The table as last published, in the columns of ``like``, which include ``keys``; no rows if nothing was published."""
    spark, (done, _) = like.sparkSession, _pointers(like.sparkSession, root)
    if not done:
        return spark.createDataFrame([], like.schema)
    schema = T.StructType([*like.schema.fields, T.StructField("version", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{root}/{table}")
    return rows.join(_pointer(like.select(*keys), root, done), [*keys, "version"], "left_semi").select(*like.columns)


class Publication:
    """A new version of the tables under ``root``, each divided by ``keys``. Nothing is visible before :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.root, self.keys = root, keys
        self.last, begun = _pointers(spark, root)
        self.number, self.version = begun + 1, uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one table and return it as read back from its files."""
        path = f"{self.root}/{table}/version={self.version}"
        write_parts(rows, self.keys, path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def publish(self, parts: DataFrame) -> None:
        """Switch readers over for ``parts``, one row for each value of the keys that this version covers, with rows or without.

        Of two runs that started from the same version, only the first can publish.
        """
        parts = parts.select(*self.keys).distinct()
        pointer = parts.withColumn("version", F.lit(self.version))
        if self.last:
            pointer = pointer.unionByName(_pointer(parts, self.root, self.last).join(parts, self.keys, "left_anti"))
        pointer.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_pointers/{self.number:012d}")


def replace_studies(df: DataFrame, studies: DataFrame, path: str) -> None:
    """Write ``df`` by study, replacing all that ``path`` held for ``studies``, also where ``df`` has no row.

    A study's partition is replaced only if something is written to it, so each gets one more row with
    ``filler`` true. :func:`read_studies` leaves those rows out.
    """
    fillers = studies.select("study_id").distinct().withColumn("filler", F.lit(True))
    rows = df.withColumn("filler", F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    write_parts(rows, ["study_id"], path, "overwrite", partitionOverwriteMode="dynamic")


def read_studies(like: DataFrame, path: str) -> DataFrame:
    """The table written by :func:`replace_studies`, in the columns of ``like``."""
    schema = T.StructType([*like.schema.fields, T.StructField("filler", T.BooleanType())])
    return like.sparkSession.read.schema(schema).parquet(path).filter(~F.col("filler")).select(*like.columns)
