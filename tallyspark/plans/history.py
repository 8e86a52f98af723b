"""Every version of each delivered flight line, with the period in which it was valid.

The history is kept by the year of the delivered file. A merge reads and writes only the years for
which it brings new versions. It writes them to a folder of its own, which counts once the write is
complete, so a merge that was stopped half-way changes nothing and is simply run again.
Older folders stay, unread, for their owner to delete.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyspark.operators.flight_quality import DELIVERY_KEY, META_FIELDS
from tallyspark.session import cut_lineage
from tallyspark.sources.files import FLIGHT_FIELDS, completed_writes, folders

VALID_TO = "valid_to"


def line_versions(rows: DataFrame) -> DataFrame:
    """Each version in ``rows`` once, with valid_to, the loading time of the next version of its line.

    Rows that share source_file, line_no and loaded_at are copies. Only lines that occur more
    than once are gathered; all others pass as they are.
    """
    repeated = cut_lineage(rows.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*DELIVERY_KEY))
    versions = rows.join(repeated, DELIVERY_KEY, "left_semi").dropDuplicates(META_FIELDS)
    following = F.lead("loaded_at").over(Window.partitionBy(*DELIVERY_KEY).orderBy("loaded_at"))
    single = rows.join(repeated, DELIVERY_KEY, "left_anti").withColumn(VALID_TO, F.lit(None).cast(rows.schema["loaded_at"].dataType))
    return single.unionByName(versions.withColumn(VALID_TO, following)).select(*rows.columns, VALID_TO)


class FlightLineHistory:
    """The saved history of flight lines (of the schema ``lines``) in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, lines: T.StructType):
        self.spark, self.root = spark, root
        fields = [lines[name] for name in (*META_FIELDS, *FLIGHT_FIELDS)]
        self.schema = T.StructType([*fields, T.StructField(VALID_TO, lines["loaded_at"].dataType)])

    def merge(self, delivery: DataFrame) -> None:
        """Add the versions of ``delivery`` that the history lacks, each in its place between the others."""
        year = F.substring("source_file", 1, 4)
        delivery = delivery.select(*META_FIELDS, *FLIGHT_FIELDS)
        held = self._newest()
        known = self._read([held[y] for y in self._years(delivery, year) if y in held]).select(*META_FIELDS)
        new = cut_lineage(delivery.join(known, META_FIELDS, "left_anti"))
        years = self._years(new, year)
        if not years:
            return
        rows = self._read([held[y] for y in years if y in held]).drop(VALID_TO).unionByName(new)
        merged = line_versions(rows).withColumn("file_year", year)
        names = completed_writes(self.spark, self.root)
        number = max((int(name.split("-")[1]) for name in names), default=0) + 1
        target = os.path.join(self.root, f"merge-{number:08d}-{uuid.uuid4().hex}")
        merged.hint("rebalance", "file_year").write.partitionBy("file_year").parquet(target)

    def rows(self) -> DataFrame:
        """All versions with the period in which each was valid."""
        return self._read(list(self._newest().values()))

    def as_of(self, moment: datetime) -> DataFrame:
        """The flight lines as they were known at ``moment``."""
        ends = F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(moment))
        return self.rows().where((F.col("loaded_at") <= F.lit(moment)) & ends).drop(VALID_TO)

    def _years(self, rows: DataFrame, year: F.Column) -> list[str]:
        """The file years in ``rows``, of which there are as many as years of flights."""
        return [r[0] for r in rows.select(year.alias("y")).distinct().collect()]

    def _newest(self) -> dict[str, str]:
        """For each year of files, the folder of the last complete merge that wrote it."""
        found = {}
        for name in sorted(completed_writes(self.spark, self.root)):
            for folder in folders(self.spark, os.path.join(self.root, name, "file_year=*")):
                found[folder.rpartition("=")[2]] = folder
        return found

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


def save_flight_line_history(deliveries: list[DataFrame], root: str) -> DataFrame:
    """Merge deliveries into the history at ``root`` in any order, and return it."""
    history = FlightLineHistory(deliveries[0].sparkSession, root, deliveries[0].schema)
    for delivery in deliveries:
        history.merge(delivery)
    return history.rows()
