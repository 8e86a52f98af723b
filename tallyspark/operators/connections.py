"""Connections between aircraft that delays broke, counted without pairing legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.operators.aircraft import known_aircraft

# Scheduled minutes that a passenger has for changing aircraft, both included.
SHORTEST, LONGEST = 30, 120
# Spans of 1, 2, 4, ... 64 minutes; some of them fill any range of up to 127 minutes exactly.
LEVELS = range(7)
# Legs that one task takes, each of which stands in dozens of spans.
LEGS_PER_TASK = 50_000


def _minute(time: str) -> Column:
    return F.floor(F.col(time) / 100) * 60 + F.col(time) % 100


def _span(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.cast("int").alias("span"))


def _spans_around(minute: Column) -> Column:
    """The span of each level that holds ``minute``."""
    return F.array(*[_span(k, F.floor(minute / (1 << k))) for k in LEVELS])


def _spans_between(first: Column, last: Column) -> Column:
    """The fewest spans that together hold each minute from ``first`` to ``last`` once."""
    spans = []
    for k in LEVELS:
        start, end = F.ceil(first / (1 << k)), F.floor((last + 1) / (1 << k))
        # A span that is not half of a larger one inside the range stays on its own.
        spans += [F.when((start < end) & (start % 2 != 0), _span(k, start)), F.when((start < end) & (end % 2 != 0), _span(k, end - 1))]
    return F.array_compact(F.array(*spans))


def missed_connections(legs: DataFrame) -> DataFrame:
    """Per airport and year: scheduled changes to another aircraft of the same day, and how many were missed.

    A change leads on to another airport than the one it came from and leaves 30 to 120
    minutes after the scheduled arrival. It is missed if the first leg really arrived after the
    second had left. Legs entered twice count twice.

    Arrivals are counted in spans of the schedule, and every departure looks up the few spans
    that make up its range. In a span, legs are summed up by actual minute, so a running sum
    gives the arrivals that were too late. Changes back to the first airport or to the same aircraft
    are counted likewise among legs that share these, and taken off. Work thus grows with
    the number of legs, however many meet at a hub. Legs are dealt out by airport and day before
    they are entered in spans, so only they are shuffled.
    """
    date = ["year", "month", "day_of_month"]
    legs = legs.where(known_aircraft()).dropna(subset=[*date, "origin", "dest"])
    lands, leaves = _minute("crs_arr_time"), _minute("crs_dep_time")
    arrivals = legs.where(F.col("arr_delay").isNotNull() & (F.col("crs_arr_time") > F.col("crs_dep_time"))).select(
        F.col("dest").alias("airport"), *date, F.col("origin").alias("other"), "tail_num",
        (lands + F.col("arr_delay")).alias("actual"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures"), _spans_around(lands).alias("spans"),
    )
    departures = legs.where(F.col("dep_delay").isNotNull() & F.col("crs_dep_time").isNotNull()).select(
        F.col("origin").alias("airport"), *date, F.col("dest").alias("other"), "tail_num",
        (leaves + F.col("dep_delay")).alias("actual"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures"),
        _spans_between(leaves - LONGEST, leaves - SHORTEST).alias("spans"),
    )
    nothing = F.lit(None).cast("string")
    # All changes, less those back and those to the same aircraft, plus those that are both.
    shared = [
        F.struct(F.lit(sign).alias("sign"), other.alias("same_other"), tail.alias("same_tail"))
        for sign, other, tail in (
            (1, nothing, nothing), (-1, F.col("other"), nothing), (-1, nothing, F.col("tail_num")), (1, F.col("other"), F.col("tail_num")),
        )
    ]
    dealt = arrivals.unionByName(departures).repartition(legs.count() // LEGS_PER_TASK + 1, "airport", *date)
    ends = dealt.select("*", F.inline(F.array(*shared))).select("*", F.inline("spans"))
    span = ["airport", *date, "sign", "same_other", "same_tail", "level", "span"]
    summed = ends.groupBy(*span, "actual").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    everyone = Window.partitionBy(*span)
    later = everyone.orderBy(F.desc("actual")).rowsBetween(Window.unboundedPreceding, -1)
    met = summed.withColumns({"all": F.sum("arrivals").over(everyone), "late": F.coalesce(F.sum("arrivals").over(later), F.lit(0))})
    changes = F.col("sign") * F.col("departures")
    counts = met.groupBy("airport", "year").agg(F.sum(changes * F.col("all")).alias("n_connections"), F.sum(changes * F.col("late")).alias("n_missed"))
    return counts.where("n_connections > 0").withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))
