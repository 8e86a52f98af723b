"""The flight workflow as a job: read flight files, write the three reports.

Each report is written as ``key<TAB>value`` lines to its own folder under the
output root, replacing earlier output, in the order on-time, taxi time,
cancellations. A failure stops the run with an exception; a rerun rebuilds all
three folders. The progressive variant writes one set of folders per prefix of
years, named by the prefix's last year.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reports as rp
from tallyspark.operators.flight_quality import merge_current_lines
from tallyspark.plans import flight_reports as fr
from tallyspark.plans import progressive as pg
from tallyspark.sources.files import read_flight_files, write_kv

REPORTS = [
    (rp.ON_TIME_REPORT, fr.on_time_report_from),
    (rp.TAXI_REPORT, fr.taxi_time_report_from),
    (rp.CANCELLATION_REPORT, fr.cancellation_report_from),
]


def write_flight_reports(records: DataFrame, output_root: str) -> None:
    """Write the three reports, each to its own folder, from one aggregation of the flights."""
    totals = fr.report_totals(records)
    for name, build in REPORTS:
        write_kv(build(totals), os.path.join(output_root, name), mode="overwrite")


def run_flight_workflow(spark: SparkSession, input_paths: list[str] | str, output_root: str) -> None:
    """Read the flight files and write the three reports under ``output_root``."""
    write_flight_reports(read_flight_files(spark, input_paths), output_root)


def run_reports_on_current_lines(deliveries: list[DataFrame], output_root: str) -> None:
    """Merge repeated and corrected deliveries, then write the three reports on the current lines."""
    write_flight_reports(merge_current_lines(*deliveries), output_root)


def write_progressive_reports(records: DataFrame, output_root: str) -> None:
    """Write every prefix's three reports to ``<root>/<last year>/<report>``.

    All prefixes are computed in one plan and written with one partitioned
    write; a rerun replaces the folders of prefixes already written.
    """
    lines = pg.progressive_flight_reports(records)
    text = lines.select(
        "through_year",
        "report",
        "line_no",
        F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("value"),
    )
    ordered = text.repartition("through_year", "report").sortWithinPartitions("through_year", "report", "line_no")
    (
        ordered.select("through_year", "report", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("through_year", "report")
        .text(output_root)
    )


def run_progressive_workflow(spark: SparkSession, input_paths: list[str] | str, output_root: str) -> None:
    write_progressive_reports(read_flight_files(spark, input_paths), output_root)
