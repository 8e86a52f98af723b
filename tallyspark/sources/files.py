"""File sources and sinks: raw flight files, card files and key/value text output.

Paths may be local or on any Hadoop-compatible file system; every read and
write goes through Spark's data sources.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 fields of a flight line, in file order.
FLIGHT_FIELDS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time", "crs_elapsed_time", "air_time",
    "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled",
    "cancellation_code", "diverted", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]

FLIGHT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in FLIGHT_FIELDS])

CARD_SCHEMA = T.StructType([T.StructField("suit", T.StringType(), True), T.StructField("rank", T.IntegerType(), True)])

# Card files up to this size are read whole.
WHOLE_FILE_BYTES = 1 << 20
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list the path (a file or a folder)."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException:
        return False


def stage_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def _hadoop_path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def completed_writes(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose Spark write committed."""
    files, markers = _hadoop_path(spark, os.path.join(parent, "*", "_SUCCESS"))
    return [found.getPath().getParent().getName() for found in files.globStatus(markers) or []]


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``."""
    files, target = _hadoop_path(spark, pattern)
    return [found.getPath().toString() for found in files.globStatus(target) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; for callers that wrote it themselves."""
    files, folder = _hadoop_path(spark, path)
    files.delete(folder, True)


def _as_list(paths: list[str] | str) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_flight_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read comma-separated flight files (plain or bzip2) as 29 text fields.

    No quote handling: a line is split on every comma. Header lines are kept
    (they are dropped by value downstream, wherever they occur). Short lines
    read with nulls in their missing fields. ``source_file`` names the file.
    """
    df = (
        spark.read.schema(FLIGHT_SCHEMA)
        .option("header", "false")
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(_as_list(paths))
    )
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_flight_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files read as a stream of newly arriving files in a folder."""
    reader = (
        spark.readStream.schema(FLIGHT_SCHEMA)
        .option("header", "false")
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).withColumn("source_file", F.col("_metadata.file_name"))


def read_card_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read ``SUIT<TAB>rank`` lines; a rank that is not an integer fails the read.

    Each file is one deck: ``deck_id`` is the file's path. Decks are mostly tiny, and opening a
    file line by line takes far longer than reading it, so small files are read whole and
    their lines parsed afterwards. Large and compressed files are read line by line.
    """
    options = {"header": "false", "sep": "\t", "quote": "", "mode": "FAILFAST"}
    small = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~F.col("_metadata.file_name").rlike(COMPRESSED)
    files = spark.read.format("binaryFile").load(_as_list(paths))
    # A byte order mark and blank lines are no cards.
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    lines = files.where(small).select(F.col("_metadata.file_path").alias("deck_id"), F.explode(F.split(text, "\r\n|\r|\n")).alias("line"))
    card = F.from_csv("line", "suit string, rank int", options)
    cards = lines.where(F.trim("line") != "").select(card.alias("card"), "deck_id").select("card.suit", "card.rank", "deck_id")
    if files.where(~small).select("path").isEmpty():
        return cards
    by_line = spark.read.schema(CARD_SCHEMA).options(**options).csv(_as_list(paths)).where(~small)
    return cards.unionByName(by_line.select("suit", "rank", F.col("_metadata.file_path").alias("deck_id")))


def write_kv(df: DataFrame, path: str, mode: str = "errorifexists", order_by: str | None = "line_no") -> None:
    """Write ``key<TAB>value`` lines.

    Reports are small, so they are written as one ordered file; an empty value
    still leaves the tab, as the report layout requires.
    """
    lines = df.select(*( [order_by] if order_by else []), F.concat(F.col("key"), F.lit("\t"), F.coalesce(F.col("value"), F.lit(""))).alias("value"))
    if order_by:
        lines = lines.repartition(1).sortWithinPartitions(order_by).select("value")
    lines.write.mode(mode).text(path)
