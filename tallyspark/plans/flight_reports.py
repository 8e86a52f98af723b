"""The three flight reports over a table of raw flight lines.

``on_time_report``: the three carriers most and least often on time.
``taxi_time_report``: the three airports with the longest and shortest pooled
mean taxi time, and those averaging zero.
``cancellation_report``: the most common cancellation reason and its count.

``flight_reports`` tags and stacks the three, the result of the whole flight
workflow. ``yearly_flight_reports`` computes them for each single year and
``flight_reports_for_years`` for an inclusive range of years. Each report reads
only its own fields, so a row skipped by one report may still count in another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parsing import not_header, parse_int
from tallyspark.operators import flights as fl
from tallyspark.operators import reports as rp
from tallyspark.session import cut_lineage


def report_totals(records: DataFrame) -> DataFrame:
    """The whole-table report sums, materialized once.

    The flights are scanned and aggregated in one job; every report line is
    then built from this small table (one row per carrier, airport and code)
    instead of from the flights, however many branches the rendering has.
    """
    # One row per carrier, airport and code: gathered into one partition after the
    # (parallel) final aggregation, so each rendering step runs as a single small task.
    return cut_lineage(fl.sums_over_years(fl.report_sums(records)).repartition(1))


def on_time_report(records: DataFrame, k: int = 3) -> DataFrame:
    return on_time_report_from(report_totals(records), k)


def taxi_time_report(records: DataFrame, k: int = 3) -> DataFrame:
    return taxi_time_report_from(report_totals(records), k)


def cancellation_report(records: DataFrame) -> DataFrame:
    return cancellation_report_from(report_totals(records))


def on_time_report_from(totals: DataFrame, k: int = 3) -> DataFrame:
    return rp.render_on_time_report(rp.top_bottom_carriers(fl.rates_from_sums(totals), k))


def taxi_time_report_from(totals: DataFrame, k: int = 3) -> DataFrame:
    return rp.render_taxi_time_report(rp.top_bottom_airports(fl.taxi_means_from_sums(totals), k))


def cancellation_report_from(totals: DataFrame) -> DataFrame:
    return rp.render_cancellation_report(rp.most_common_cancellation(fl.cancellation_counts_from_sums(totals)))


def flight_reports(records: DataFrame, k: int = 3) -> DataFrame:
    """All three reports as (report, line_no, key, value), from one shared aggregation of the flights."""
    totals = report_totals(records)
    return (
        rp.tag_report(on_time_report_from(totals, k), rp.ON_TIME_REPORT)
        .unionByName(rp.tag_report(taxi_time_report_from(totals, k), rp.TAXI_REPORT))
        .unionByName(rp.tag_report(cancellation_report_from(totals), rp.CANCELLATION_REPORT))
    )


def rows_in_years(records: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Non-header rows whose year reads as an integer within the inclusive range."""
    year = parse_int("year")
    cond = not_header("year") & year.isNotNull()
    if first_year is not None:
        cond = cond & (year >= first_year)
    if last_year is not None:
        cond = cond & (year <= last_year)
    return records.where(cond)


def flight_reports_for_years(records: DataFrame, first_year: int, last_year: int, k: int = 3) -> DataFrame:
    return flight_reports(rows_in_years(records, first_year, last_year), k)


def yearly_flight_reports(records: DataFrame, k: int = 3) -> DataFrame:
    """The three reports for each single year: (year, report, line_no, key, value)."""
    # One row per key and year: small, so kept in one partition for the rendering steps.
    sums = cut_lineage(fl.report_sums(records).where(F.col("year").isNotNull()).repartition(1))
    by = ["year"]
    years = sums.where(F.col("kind") == fl.YEAR_KIND).select("year")
    on_time = rp.render_on_time_report(rp.top_bottom_carriers(fl.rates_from_sums(sums, by), k, by), by, years)
    taxi = rp.render_taxi_time_report(rp.top_bottom_airports(fl.taxi_means_from_sums(sums, by), k, by), by, years)
    cancel = rp.render_cancellation_report(
        rp.most_common_cancellation(fl.cancellation_counts_from_sums(sums, by), by), by, years
    )
    return (
        rp.tag_report(on_time, rp.ON_TIME_REPORT, by)
        .unionByName(rp.tag_report(taxi, rp.TAXI_REPORT, by))
        .unionByName(rp.tag_report(cancel, rp.CANCELLATION_REPORT, by))
    )
