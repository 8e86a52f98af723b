"""Read the Parquet tables the jobs run on.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers return lazy
DataFrames so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
AIRPORTS = "airports"
CARRIERS = "carriers"
WIKI_LINES = "wiki_lines"
AIRCRAFT_LEGS = "aircraft_legs"
CARD_HOLDINGS = "card_holdings"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """One table. ``partitions`` deals its rows to that many tasks, for a table stored in too few splits."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight lines: 29 text fields plus source_file, line_no and loaded_at."""
    return read_table(spark, tables_dir, FLIGHT_RECORDS)


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AIRPORTS)


def carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CARRIERS)


def wiki_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text corpus, one document per row: doc_id, text."""
    return read_table(spark, tables_dir, WIKI_LINES)


def card_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards held per deck: deck_id, line_no, suit, rank."""
    return read_table(spark, tables_dir, CARD_HOLDINGS)


def aircraft_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs flown by single aircraft, in typed columns."""
    return read_table(spark, tables_dir, AIRCRAFT_LEGS)
