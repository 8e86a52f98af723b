"""Flight reports over every growing prefix of years.

Instead of rerunning the reports once per prefix, the flights are aggregated
once per (key, year); a running sum per key then gives the totals through each
year. A key keeps its totals through the years in which it has no flights, so
each cumulative row is valid from its year until the key's next year with data
(or the last year). That validity range is joined to the short list of years,
which is broadcast: it holds one row per calendar year in the data.

The windows run over yearly aggregates, never over raw flights, so their size
is bounded by keys x years however many flights there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators import flights as fl
from tallyspark.operators import reports as rp
from tallyspark.session import cut_lineage

BY = ["through_year"]


ON_TIME = fl.ON_TIME_KIND
TAXI = fl.TAXI_KIND
CANCEL = fl.CANCEL_KIND
YEAR = fl.YEAR_KIND


def yearly_aggregates(records: DataFrame) -> DataFrame:
    """Per-year partial sums of all three reports (see ``report_sums``), readable years only.

    The table is additive, which lets a stream keep it up to date batch by batch.
    """
    return fl.report_sums(records).where(F.col("year").isNotNull())


def materialized_yearly(records: DataFrame) -> DataFrame:
    """The yearly sums computed once (one scan of the flights) and read back by every report branch."""
    # One row per key and year: small, so kept in one partition for the rendering steps.
    return cut_lineage(yearly_aggregates(records).repartition(1))


def sum_yearly(partials: DataFrame) -> DataFrame:
    """Combine partial yearly tables (for example one per stream batch) into one."""
    return partials.groupBy("kind", "year", "key").agg(
        F.sum("a").cast("bigint").alias("a"), F.sum("b").cast("bigint").alias("b")
    )


def year_span_of(yearly: DataFrame, through: int | None = None) -> DataFrame:
    """Every year from the smallest to the largest present (or ``through``), gaps included."""
    span = yearly.where(F.col("kind") == YEAR).agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    hi = F.col("hi") if through is None else F.least(F.col("hi"), F.lit(through))
    return span.where(F.col("lo").isNotNull() & (F.col("lo") <= hi)).select(
        F.explode(F.sequence(F.col("lo"), hi)).alias("through_year")
    )


def year_span(records: DataFrame) -> DataFrame:
    """Every year from the smallest to the largest readable year, gaps included."""
    rows = fl.with_year(records)
    span = rows.agg(F.min("year_i").alias("lo"), F.max("year_i").alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("through_year"))


def accumulate(per_year: DataFrame, keys: list[str], sums: list[str], years: DataFrame) -> DataFrame:
    """Running totals per key through each year of ``years``.

    ``per_year`` holds one row per (keys, year) with the yearly ``sums``. The
    result holds one row per (keys, through_year) from the key's first year on.
    """
    w = Window.partitionBy(*keys).orderBy("year")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_year.select(
        *keys,
        "year",
        *[F.sum(c).over(running).alias(c) for c in sums],
        F.lead("year").over(w).alias("_next_year"),
    )
    ys = F.broadcast(years)
    cond = (ys["through_year"] >= cum["year"]) & (
        cum["_next_year"].isNull() | (ys["through_year"] < cum["_next_year"])
    )
    return cum.join(ys, cond, "inner").select(*keys, "through_year", *sums)


def _kind(yearly: DataFrame, kind: str, key: str, a: str, b: str | None = None) -> DataFrame:
    cols = ["year", F.col("key").alias(key), F.col("a").alias(a)] + ([F.col("b").alias(b)] if b else [])
    return yearly.where(F.col("kind") == kind).select(*cols)


def on_time_rates_from(yearly: DataFrame, years: DataFrame) -> DataFrame:
    per_year = _kind(yearly, ON_TIME, "carrier", "n_on_time", "n_flights")
    return fl.with_rate(accumulate(per_year, ["carrier"], ["n_on_time", "n_flights"], years))


def taxi_rows_from(yearly: DataFrame, years: DataFrame, k: int = 3) -> DataFrame:
    per_year = _kind(yearly, TAXI, "airport", "total_minutes", "n_legs")
    cum = accumulate(per_year, ["airport"], ["total_minutes", "n_legs"], years)
    means = cum.withColumn("avg_taxi", F.col("total_minutes") / F.col("n_legs"))
    return rp.top_bottom_airports(means, k, BY)


def best_cancellation_from(yearly: DataFrame, years: DataFrame) -> DataFrame:
    per_year = _kind(yearly, CANCEL, "cancellation_code", "n_cancelled")
    cum = accumulate(per_year, ["cancellation_code"], ["n_cancelled"], years)
    return rp.most_common_cancellation(cum, BY)


def progressive_reports_from(yearly: DataFrame, k: int = 3, through: int | None = None) -> DataFrame:
    """The three report texts through each year, from a yearly aggregate table."""
    years = year_span_of(yearly, through)
    on_time = rp.render_on_time_report(rp.top_bottom_carriers(on_time_rates_from(yearly, years), k, BY), BY, years)
    taxi = rp.render_taxi_time_report(taxi_rows_from(yearly, years, k), BY, years)
    cancel = rp.render_cancellation_report(best_cancellation_from(yearly, years), BY, years)
    return (
        rp.tag_report(on_time, rp.ON_TIME_REPORT, BY)
        .unionByName(rp.tag_report(taxi, rp.TAXI_REPORT, BY))
        .unionByName(rp.tag_report(cancel, rp.CANCELLATION_REPORT, BY))
    )


def progressive_on_time(records: DataFrame, k: int = 3) -> DataFrame:
    """Highest and lowest k carriers through each year."""
    yearly = materialized_yearly(records)
    tb = rp.top_bottom_carriers(on_time_rates_from(yearly, year_span_of(yearly)), k, BY)
    return tb.select("through_year", "section", "position", "carrier", "on_time_rate")


def progressive_taxi_time(records: DataFrame, k: int = 3) -> DataFrame:
    """Highest, lowest and zero-mean airports through each year.

    A year through which no airport has a non-zero mean gives no rows.
    """
    yearly = materialized_yearly(records)
    tb = taxi_rows_from(yearly, year_span_of(yearly), k)
    ranked_years = tb.where(F.col("section") != rp.ZERO_DATA).select(*BY).distinct()
    return tb.join(ranked_years, BY, "left_semi").select(
        "through_year", "section", "position", "airport", "avg_taxi"
    )


def progressive_cancellations(records: DataFrame) -> DataFrame:
    """The most common code and reason through each year; nulls while nothing is counted."""
    yearly = materialized_yearly(records)
    years = year_span_of(yearly)
    best = best_cancellation_from(yearly, years)
    return years.join(best, BY, "left").select(
        "through_year", "cancellation_code", "reason", F.col("n_cancelled").cast("bigint").alias("n_cancelled")
    )


def progressive_flight_reports(records: DataFrame, k: int = 3) -> DataFrame:
    """The three report texts through each year: (through_year, report, line_no, key, value)."""
    return progressive_reports_from(materialized_yearly(records), k)
