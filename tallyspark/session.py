"""Session helpers: a configured SparkSession and lineage cutting for iterative jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, app_name: str = "tallyspark", shuffle_partitions: int | None = None, checkpoint_folder: str | None = None
) -> SparkSession:
    """A SparkSession with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    ``checkpoint_folder`` must be visible to all executors; jobs cut their plans there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_folder:
        builder = builder.config("spark.checkpoint.dir", checkpoint_folder)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def new_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Make a new folder in ``parent``, which is deleted when the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/{label}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()


def job_folder(spark: SparkSession, label: str) -> str:
    """A new folder for a job's output in the checkpoint folder, else in the warehouse; deleted when the application ends."""
    return new_folder(spark, checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir"), label)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and start a fresh plan from it.

    The rows are written once as Parquet to the session's checkpoint folder, which survives
    the loss of executors, so later steps read only the columns and rows that they need.
    Without such a folder, the rows are cached; the plan keeps its length, and lost
    blocks are computed again.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder:
        path = f"{new_folder(df.sparkSession, folder, 'rows')}/table"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    cached = df.persist()
    cached.count()
    return cached


def start_stream(writer, spark: SparkSession, state_partitions: int | None = None):
    """Start a streaming query with ``state_partitions`` shuffle partitions (default: the task slots).

    A streaming query fixes its number of state partitions when it first starts
    (later restarts read it from the checkpoint) and runs every micro-batch with
    that many tasks per stateful step, so it is sized to the cluster's slots
    rather than to the session's batch setting. The session's own setting is
    restored once the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    n = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
