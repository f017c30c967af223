"""Spark session defaults used by the command-line jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortlab") -> SparkSession:
    """Return a session with UTC time, AQE and skew-join handling switched on and the UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that reused intermediates and job output go to.

    On a cluster ``spark.checkpoint.dir`` names storage that every executor can reach; it is only
    read here. Where it is unset, a local session gets a folder under the system's temporary
    directory, once per session.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to storage shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-ckpt-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint root that no other run uses; whoever writes there first makes the folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ship_kernels() -> None:
    """Let Python tasks run this package's kernels without it being installed on executors.

    Functions from the package are pickled by value into each task, so a job needs
    no ``--py-files`` for the small numeric kernels used by ``applyInPandas``.
    """
    import cohortlab
    from pyspark import cloudpickle

    if not getattr(cohortlab, "_shipped", False):
        cloudpickle.register_pickle_by_value(cohortlab)
        cohortlab._shipped = True


def spread_by(df, keys):
    """Hash-partition ``df`` by ``keys`` over the cluster's parallelism before a Python kernel.

    The grouped step that follows reuses this partitioning (no second shuffle), and
    because the partition count is explicit, adaptive execution does not merge the
    small partitions into one task, so strata run in parallel.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, n), *keys)


def materialize(df):
    """Cut a reused intermediate's lineage with a reliable checkpoint in the shared folder.

    Later stages read the checkpointed files instead of recomputing the plan for
    every branch that uses it; if an executor is lost, the files are still there.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` as written to a new folder in the shared storage and read back.

    Like :func:`materialize`, for tables made anew in a loop: files have a known size, whereas the estimated size of a
    checkpoint grows with every join it went through, until planning takes forever.
    """
    path = scratch_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
