"""Earliest arrivals over connecting flights of one day.

The search goes by number of legs. Each round extends only the arrivals that the round
before improved: whoever reaches an airport no earlier with more legs gains nothing by
it. No itinerary leaves its day, so the legs are dealt out by day once and every day is
searched where its legs are; arrivals on the way are neither shuffled nor written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Arrivals compared at once: origins times legs of a day.
CELLS = 4_000_000


def useful_legs(legs: DataFrame) -> DataFrame:
    """day, origin, dest, departs and arrives of the legs that no other leg of the same pair and day beats.

    A leg is beaten by one that leaves no earlier and arrives no later. At most one leg for
    each minute is left, however many flights a pair of hubs has.
    """
    day = (F.col("year") * 10_000 + F.col("month") * 100 + F.col("day_of_month")).alias("day")
    flown = legs.where((F.col("crs_arr_time") > F.col("crs_dep_time")) & (F.col("origin") != F.col("dest")))
    flown = flown.select(day, "origin", "dest", F.col("crs_dep_time").alias("departs"), F.col("crs_arr_time").alias("arrives"))
    # All steps that follow, and the search itself, keep the rows of a day together.
    flown = flown.repartition("day")
    first = flown.groupBy("day", "origin", "dest", "departs").agg(F.min("arrives").alias("arrives"))
    later = Window.partitionBy("day", "origin", "dest").orderBy(F.desc("departs")).rowsBetween(Window.unboundedPreceding, -1)
    return first.withColumn("beaten", F.min("arrives").over(later) <= F.col("arrives")).where("beaten IS NULL OR NOT beaten").drop("beaten")


def arrivals_of_day(legs: pa.Table) -> pa.Table:
    """origin, dest, n_legs and arr_time of one day's legs, for every number of legs that beats all smaller ones.

    A round lets a block of origins take every leg that leaves after the arrivals improved by
    the round before. Blocks bound the memory, however many legs and airports a day has.
    """
    airports = pa.chunked_array([*legs["origin"].chunks, *legs["dest"].chunks]).combine_chunks().dictionary_encode()
    origin, dest = airports.indices.to_numpy().reshape(2, -1)
    by_dest = np.argsort(dest, kind="stable")
    via, departs, lands = origin[by_dest], legs["departs"].to_numpy()[by_dest], legs["arrives"].to_numpy()[by_dest]
    reached, starts = np.unique(dest[by_dest], return_index=True)
    first, never = np.iinfo(np.int32).min, np.iinfo(np.int32).max
    starters, n_airports = np.unique(origin), len(airports.dictionary)
    at_once = max(1, CELLS // max(len(via), n_airports))
    found = []
    for block in (starters[i : i + at_once] for i in range(0, len(starters), at_once)):
        best = np.full((len(block), n_airports), never, np.int32)
        best[np.arange(len(block)), block] = first
        improved, n_legs = best, 0
        while (improved != never).any():
            n_legs += 1
            arrivals = np.minimum.reduceat(np.where(improved[:, via] <= departs, lands, never), starts, axis=1)
            row, column = np.nonzero(arrivals < best[:, reached])
            improved = np.full_like(best, never)
            improved[row, reached[column]] = arrivals[row, column]
            best = np.minimum(best, improved)
            found.append((block[row], reached[column], np.full(len(row), n_legs, np.int32), arrivals[row, column]))
    origins, dests, n_legs, arrives = (np.concatenate(part) for part in zip(*found))
    names = airports.dictionary
    columns = [pa.repeat(legs["day"][0], len(origins)), names.take(pa.array(origins)), names.take(pa.array(dests)), pa.array(n_legs), pa.array(arrives)]
    return pa.table(columns, names=["day", "origin", "dest", "n_legs", "arr_time"])


def earliest_arrivals(legs: DataFrame) -> DataFrame:
    """For each day, origin and destination the earliest arrival for every number of legs that beats all smaller ones."""
    found = useful_legs(legs).groupBy("day").applyInArrow(arrivals_of_day, "day int, origin string, dest string, n_legs int, arr_time int")
    day = F.col("day")
    return found.select(
        F.floor(day / 10_000).cast("int").alias("year"), F.floor(day / 100 % 100).cast("int").alias("month"), (day % 100).cast("int").alias("day_of_month"),
        "origin", "dest", "n_legs", "arr_time",
    )
