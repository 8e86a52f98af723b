"""One flight table for reporting: current lines, typed, with dates, carrier names and airport states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import flight_quality as fq

# The service years that may end a carrier's description: "(1990 - 2004)" or "(1990 - )".
SERVICE_YEARS = r"\(([0-9]{4}) - ([0-9]{4})?\)\z"


def flight_warehouse(records: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Described flights of the latest version of each delivered line; unreadable ones are left out."""
    return describe_flights(fq.clean_flights(fq.merge_current_lines(records)), carriers, airports)


def describe_flights(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Add flight_date, carrier_name, origin_state and dest_state to typed flights.

    A carrier's name is the first description, in binary order, of its code that was in
    service in the flight's year. What is unknown stays null.
    """
    first, last = (F.regexp_extract("description", SERVICE_YEARS, group).try_cast("int") for group in (1, 2))
    name = F.struct("description", first.alias("first"), last.alias("last"))
    # One row per code, so that the join never repeats a flight.
    names = carriers.groupBy(F.col("code").alias("unique_carrier")).agg(F.sort_array(F.collect_set(name)).alias("names"))
    fitting = F.filter(
        "names",
        lambda n: F.col("year").isNotNull()
        & (n["first"].isNull() | (F.col("year") >= n["first"]))
        & (n["last"].isNull() | (F.col("year") <= n["last"])),
    )
    out = flights.join(names, "unique_carrier", "left")
    for end in ("origin", "dest"):
        out = out.join(airports.select(F.col("iata").alias(end), F.col("state").alias(f"{end}_state")), end, "left")
    return out.select(
        *flights.columns,
        fq.calendar_date(F.col("year"), F.col("month"), F.col("day_of_month")).alias("flight_date"),
        F.get(fitting, 0)["description"].alias("carrier_name"),
        "origin_state",
        "dest_state",
    )


def unmatched_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes of described flights that no list explains: kind, code, year, n_flights."""
    carriers = flights.where(F.col("unique_carrier").isNotNull() & F.col("carrier_name").isNull())
    carriers = carriers.groupBy(F.lit("carrier").alias("kind"), F.col("unique_carrier").alias("code"), "year")
    ends = flights.select("year", F.explode(F.array_distinct(F.array("origin", "dest"))).alias("code"))
    ends = ends.where(F.col("code").isNotNull()).groupBy(F.lit("airport").alias("kind"), "code", "year")
    n_flights = F.count(F.lit(1)).alias("n_flights")
    unknown = ends.agg(n_flights).join(airports.select(F.col("iata").alias("code")), "code", "left_anti")
    return carriers.agg(n_flights).unionByName(unknown)
