"""Flight statistics beyond the three reports: trends, breakdowns, traffic and sketches.

All are grouped aggregates over the raw lines, parsing only the fields they
read. Keys are compared as exact text. The small lookup tables (airports,
carriers) are joined after aggregation, so only one row per key meets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.parsing import not_header, parse_int
from tallyspark.operators import flights as fl
from tallyspark.operators.ranking import top_k

# Relative accuracy asked of percentile sketches (1/accuracy is the rank error).
PERCENTILE_ACCURACY = 10000


def on_time_by(records: DataFrame, keys: dict[str, F.Column], extra_int_fields: list[str] = ()) -> DataFrame:
    """On-time counts and rate grouped by the given named key expressions."""
    rows = fl.on_time_rows(records, list(extra_int_fields))
    for name, expr in keys.items():
        rows = rows.withColumn(name, expr)
    for n in keys:
        rows = rows.where(F.col(n).isNotNull())
    return fl.with_rate(rows.groupBy(*keys).agg(*fl.rate_aggs()))


def on_time_rate_by_carrier_year(records: DataFrame) -> DataFrame:
    df = on_time_by(records, {"year": F.col("year_i"), "carrier": F.col("unique_carrier")}, ["year"])
    return df.select("year", "carrier", "n_on_time", "n_flights", "on_time_rate")


def on_time_rollup_carrier_year(records: DataFrame) -> DataFrame:
    """Counts by (carrier, year), by carrier, by year and overall, from one sum per carrier and year."""
    rows = fl.on_time_rows(records, ["year"]).where(F.col("year_i").isNotNull())
    sums = rows.groupBy(F.col("unique_carrier").alias("carrier"), F.col("year_i").alias("year")).agg(*fl.rate_aggs())
    cube = sums.cube("carrier", "year").agg(
        F.sum("n_flights").alias("n_flights"), F.sum("n_on_time").alias("n_on_time"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("carrier_year"))
        .when(F.col("_gid") == 1, F.lit("carrier"))
        .when(F.col("_gid") == 2, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return fl.with_rate(cube).select(level.alias("level"), "carrier", "year", "n_flights", "n_on_time", "on_time_rate")


def on_time_trend_by_carrier(yearly: DataFrame) -> DataFrame:
    """Each carrier's yearly rate with the change since its previous year with data."""
    w = Window.partitionBy("carrier").orderBy("year")
    return yearly.select(
        "carrier",
        "year",
        "on_time_rate",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("on_time_rate") - F.lag("on_time_rate").over(w)).alias("rate_change"),
    )


def on_time_rate_by_carrier_month(records: DataFrame) -> DataFrame:
    df = on_time_by(records, {"carrier": F.col("unique_carrier"), "month": F.col("month_i")}, ["month"])
    return df.select("carrier", "month", "n_flights", "n_on_time", "on_time_rate")


def on_time_rate_by_route(records: DataFrame) -> DataFrame:
    rows = fl.on_time_rows(records).where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    g = rows.groupBy("origin", "dest").agg(*fl.rate_aggs(), F.avg("arr_delay_i").alias("mean_arr_delay"))
    return fl.with_rate(g).select("origin", "dest", "n_flights", "n_on_time", "on_time_rate", "mean_arr_delay")


def on_time_by_departure_hour(records: DataFrame) -> DataFrame:
    """On-time rate by scheduled departure hour; 24 reads as 0."""
    rows = fl.rows_with_ints(records, ["crs_dep_time", "arr_delay"]).where(
        F.col("crs_dep_time_i").isNotNull() & F.col("arr_delay_i").isNotNull()
    )
    hour = F.expr("crs_dep_time_i div 100").cast("int")
    rows = rows.select(
        F.when(hour == 24, F.lit(0)).otherwise(hour).alias("dep_hour"),
        (F.col("arr_delay_i") <= fl.ON_TIME_THRESHOLD).cast("int").alias("on_time"),
    )
    g = fl.with_rate(rows.groupBy("dep_hour").agg(*fl.rate_aggs()))
    return g.select("dep_hour", "n_flights", "n_on_time", "on_time_rate")


def taxi_time_by_airport_year(records: DataFrame) -> DataFrame:
    legs = fl.taxi_legs(records.withColumn("year_i", parse_int("year")), keep=["year_i"])
    legs = legs.where(F.col("year_i").isNotNull()).withColumnRenamed("year_i", "year")
    return fl.taxi_means(legs, ["year"]).select("year", "airport", "n_legs", "total_minutes", "avg_taxi")


def taxi_in_out_by_airport(records: DataFrame) -> DataFrame:
    legs = fl.taxi_legs(records)
    out = F.col("leg") == "out"
    return legs.groupBy("airport").agg(
        F.count(F.when(out, 1)).alias("n_out"),
        F.avg(F.when(out, F.col("minutes"))).alias("avg_taxi_out"),
        F.count(F.when(~out, 1)).alias("n_in"),
        F.avg(F.when(~out, F.col("minutes"))).alias("avg_taxi_in"),
    )


def cancellation_rate_by_carrier_year(records: DataFrame) -> DataFrame:
    rows = fl.with_year(records).where(F.col("unique_carrier").isNotNull())
    g = rows.groupBy(F.col("year_i").alias("year"), F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("cancelled") == "1", 1)).alias("n_cancelled"),
    )
    return g.withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_flights"))


def cancellations_by_code_year(records: DataFrame) -> DataFrame:
    rows = fl.with_year(records).where(fl.is_counted_cancellation())
    g = rows.groupBy(F.col("year_i").alias("year"), "cancellation_code").agg(F.count(F.lit(1)).alias("n_cancelled"))
    w = Window.partitionBy("year")
    # The window runs over per-(year, code) counts, a handful of rows per year.
    return g.withColumn("share", F.col("n_cancelled") / F.sum("n_cancelled").over(w))


CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
CAUSE_OUTPUT = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes"]


def delay_cause_minutes_by_carrier(records: DataFrame) -> DataFrame:
    rows = fl.rows_with_ints(records, CAUSES).where(F.col("unique_carrier").isNotNull())
    present = F.greatest(*[F.col(f"{c}_i").isNotNull().cast("int") for c in CAUSES]) == 1
    return rows.groupBy(F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.when(present, 1)).alias("n_with_causes"),
        *[
            F.coalesce(F.sum(f"{c}_i"), F.lit(0)).cast("bigint").alias(o)
            for c, o in zip(CAUSES, CAUSE_OUTPUT)
        ],
    )


def airport_traffic(records: DataFrame) -> DataFrame:
    rows = records.where(not_header("year"))
    ends = rows.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                         (F.col("cancelled") == "1").cast("int").alias("cdep")),
                F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                         F.lit(0).alias("cdep")),
            )
        ).alias("e")
    ).select("e.*")
    ends = ends.where(F.col("airport").isNotNull())
    return ends.groupBy("airport").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.coalesce(F.sum("cdep"), F.lit(0)).cast("bigint").alias("cancelled_departures"),
    )


def route_counts(records: DataFrame) -> DataFrame:
    rows = records.where(not_header("year") & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return rows.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n_flights"))


def busiest_routes(records: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("n_flights").desc(), F.col("origin").asc(), F.col("dest").asc()]
    return top_k(route_counts(records), order, k).select("position", "origin", "dest", "n_flights")


def carrier_market_share_by_year(records: DataFrame) -> DataFrame:
    rows = fl.with_year(records)
    g = rows.groupBy(F.col("year_i").alias("year"), F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n_flights")
    )
    # Windows over per-(year, carrier) counts: one row per carrier per year.
    # Rows without a carrier count in the year total but are neither listed nor ranked.
    totals = g.withColumn("_year_total", F.sum("n_flights").over(Window.partitionBy("year")))
    listed = totals.where(F.col("carrier").isNotNull())
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("n_flights").desc()))
    return listed.select(
        "year", "carrier", "n_flights", (F.col("n_flights") / F.col("_year_total")).alias("share"),
        rank.cast("int").alias("rank"),
    )


def taxi_time_by_state(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Pooled taxi means per state; legs at unknown airports or without a state go to the null state."""
    per_airport = fl.taxi_means(fl.taxi_legs(records))
    # The airport list is a fixed lookup table (one row per airport code).
    states = airports.select(F.col("iata").alias("airport"), "state")
    joined = per_airport.join(F.broadcast(states), "airport", "left")
    g = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_airports"),
        F.sum("n_legs").cast("bigint").alias("n_legs"),
        F.sum("total_minutes").cast("bigint").alias("_minutes"),
    )
    return g.select("state", "n_airports", "n_legs", (F.col("_minutes") / F.col("n_legs")).alias("avg_taxi"))


def carrier_on_time_named(rates: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier rates with every matching carrier-list name (null when none)."""
    # The carrier list is a fixed lookup table of a few dozen rows.
    names = carriers.select(F.col("code").alias("carrier"), "description")
    joined = rates.join(F.broadcast(names), "carrier", "left")
    return joined.select("carrier", "description", "n_flights", "on_time_rate")


def approx_taxi_percentiles_by_airport(records: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    legs = fl.taxi_legs(records)
    return legs.groupBy("airport").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_p"),
    ).select("airport", "n_legs", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def approx_arr_delay_quantiles_by_carrier(records: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    rows = fl.on_time_rows(records)
    g = rows.groupBy(F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.percentile_approx("arr_delay_i", [0.25, 0.5, 0.75, 0.95], accuracy).alias("_q"),
    )
    return g.select(
        "carrier", "n_flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])]
    )


def approx_distinct_tail_numbers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = fl.with_year(records).where(
        F.col("unique_carrier").isNotNull()
        & F.col("tail_num").isNotNull()
        & ~F.col("tail_num").isin("NA", "0")
        & (F.trim("tail_num") != "")
    )
    g = rows.groupBy(F.col("year_i").alias("year"), F.col("unique_carrier").alias("carrier")).agg(
        F.approx_count_distinct("tail_num", rsd).cast("double").alias("n_tails_est")
    )
    return g


def taxi_time_trend_by_airport(yearly: DataFrame) -> DataFrame:
    """Each airport's yearly pooled taxi mean with the change since its previous year with legs."""
    w = Window.partitionBy("airport").orderBy("year")
    return yearly.select(
        "airport",
        "year",
        "avg_taxi",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("avg_taxi") - F.lag("avg_taxi").over(w)).alias("taxi_change"),
    )


def cancellations_by_code_month(records: DataFrame) -> DataFrame:
    """Counted cancellations per exact code and calendar month over all years."""
    rows = records.where(not_header("year") & fl.is_counted_cancellation()).withColumn("month_i", parse_int("month"))
    g = rows.where(F.col("month_i").isNotNull()).groupBy(F.col("month_i").alias("month"), "cancellation_code")
    return g.agg(F.count(F.lit(1)).alias("n_cancelled"))


def on_time_rate_by_route_year(records: DataFrame) -> DataFrame:
    """On-time rate per directed route and year."""
    rows = fl.on_time_rows(records, ["year"]).where(
        F.col("year_i").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    g = rows.groupBy(F.col("year_i").alias("year"), "origin", "dest").agg(*fl.rate_aggs())
    return fl.with_rate(g).select("year", "origin", "dest", "n_flights", "n_on_time", "on_time_rate")


def carrier_schedule_padding(records: DataFrame) -> DataFrame:
    """Mean minutes by which scheduled flight times exceed actual ones, per carrier and year."""
    fields = [parse_int(c).alias(c) for c in ("year", "crs_elapsed_time", "actual_elapsed_time")]
    rows = records.where(not_header("year")).select(F.col("unique_carrier").alias("carrier"), *fields).dropna()
    return rows.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(F.col("crs_elapsed_time") - F.col("actual_elapsed_time")).alias("avg_padding")
    )


def route_service_periods(records: DataFrame) -> DataFrame:
    """Each unbroken run of years in which a carrier flew a route, with its flights."""
    route = ["carrier", "origin", "dest"]
    rows = records.where(not_header("year")).select(F.col("unique_carrier").alias("carrier"), "origin", "dest", parse_int("year").alias("year"))
    yearly = rows.dropna().groupBy(*route, "year").agg(F.count(F.lit(1)).alias("n"))
    # Consecutive years keep their distance from their own numbering.
    run = F.col("year") - F.row_number().over(Window.partitionBy(*route).orderBy("year"))
    return yearly.withColumn("run", run).groupBy(*route, "run").agg(
        F.min("year").alias("from_year"), F.max("year").alias("to_year"), F.sum("n").alias("n_flights")
    ).drop("run")


def on_time_restatement(records: DataFrame) -> DataFrame:
    """On-time counts per carrier and year by the first and by the current version of each delivered line."""
    used = F.struct("year", "unique_carrier", "arr_delay")
    lines = records.groupBy("source_file", "line_no").agg(
        F.min_by(used, "loaded_at").alias("first"), F.max_by(used, "loaded_at").alias("current")
    )
    views = []
    for view in ("first", "current"):
        counts = on_time_rate_by_carrier_year(lines.select(f"{view}.*"))
        views.append(counts.select("carrier", "year", F.col("n_flights").alias(f"{view}_flights"), F.col("n_on_time").alias(f"{view}_on_time")))
    both = views[0].join(views[1], ["carrier", "year"], "full").fillna(0)
    rate = lambda view: F.try_divide(f"{view}_on_time", f"{view}_flights")
    return both.withColumn("rate_change", rate("current") - rate("first"))
