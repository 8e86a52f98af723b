"""Intermediate tables of multi-step operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see: the checkpoint folder, else the warehouse."""
    return checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


def new_folder(spark: SparkSession, label: str) -> str:
    """A name for a new folder in the shared folder, which is deleted when the application ends."""
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so nothing before them runs again and a
    lost executor costs only the tasks that it was running.
    """
    path = f"{new_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
