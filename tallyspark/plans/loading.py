"""Loading jobs: typed flights by year with a quarantine, and the current-lines table.

``load_flights`` writes the clean rows to a table partitioned by year (a reload
replaces only the years it contains), appends rejected lines with their reason
to a quarantine table, and returns the per-year counts of both.

``upsert_current_lines`` merges new deliveries into a current-lines table keyed
by (source_file, line_no); the newer loaded_at wins. The merged table is written
to a new folder, so a failed run never leaves a half-written table behind and a
rerun with the same inputs writes the same rows.

``load_flight_warehouse`` does the whole load for reporting: current versions only,
typed, with dates and names, beside what was rejected and which codes are unknown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import flight_quality as fq
from tallyspark.operators import warehouse as wh
from tallyspark.session import cut_lineage
from tallyspark.sources.files import path_exists


def load_flights(records: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    fq.write_flights_by_year(fq.clean_flights(records), table_path)
    fq.write_quarantine(fq.validate_flights(records), quarantine_path)
    return fq.load_counts_by_year(records)


def upsert_current_lines(spark: SparkSession, deliveries: DataFrame, current_path: str | None, output_path: str) -> DataFrame:
    """Merge ``deliveries`` into the table at ``current_path`` (if any) and write it to ``output_path``."""
    parts = [deliveries]
    if current_path and path_exists(spark, current_path):
        parts.insert(0, spark.read.parquet(current_path))
    merged = fq.merge_current_lines(*parts)
    merged.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def load_flight_warehouse(records: DataFrame, carriers: DataFrame, airports: DataFrame, root: str) -> None:
    """Write ``flights``, ``quarantine`` and ``unmatched_codes`` under ``root``.

    Flights and codes are split by year, and a load replaces only the years that it contains,
    so ``records`` must hold every delivery of those years.
    """
    spark = records.sparkSession
    # Merged once for the two tables built from it.
    current = cut_lineage(fq.merge_current_lines(records))
    flights = os.path.join(root, "flights")
    fq.write_flights_by_year(wh.describe_flights(fq.clean_flights(current), carriers, airports), flights)
    fq.write_quarantine(fq.validate_flights(current), os.path.join(root, "quarantine"))
    fq.write_flights_by_year(wh.unmatched_codes(spark.read.parquet(flights), airports), os.path.join(root, "unmatched_codes"))
