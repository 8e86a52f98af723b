"""Flight operators: DataFrame -> DataFrame steps over raw flight lines.

Every operator takes the raw table (text fields as delivered) and parses only
the fields it reads, so a junk value in one field never hides a row from a
measure that does not read that field. Header lines are skipped wherever they
occur in a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parsing import (
    has_visible_char,
    is_bad_int,
    is_missing,
    not_header,
    parse_int,
)

# A flight is on time when it arrives at most this many minutes late.
ON_TIME_THRESHOLD = 10

# Cancellation codes and their reasons.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "NAS", "D": "security"}


def rows_with_ints(records: DataFrame, fields: list[str]) -> DataFrame:
    """Non-header rows whose listed numeric fields are all missing or readable.

    Adds ``<field>_i`` int columns (null when missing) for each listed field.
    """
    ok = not_header("year")
    for f in fields:
        ok = ok & ~is_bad_int(f)
    out = records.where(ok)
    for f in fields:
        out = out.withColumn(f"{f}_i", parse_int(f))
    return out


def flag_on_time(records: DataFrame, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """(carrier, on_time) for every flight with a known arrival delay."""
    rows = rows_with_ints(records, ["arr_delay"])
    return rows.where(F.col("arr_delay_i").isNotNull() & F.col("unique_carrier").isNotNull()).select(
        F.col("unique_carrier").alias("carrier"),
        (F.col("arr_delay_i") <= threshold).cast("int").alias("on_time"),
    )


def on_time_rows(records: DataFrame, extra_int_fields: list[str] = (), threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """Flights with a known arrival delay and carrier, with ``on_time`` and parsed extras.

    Rows whose extra fields are unreadable are skipped; extras may be missing.
    """
    fields = ["arr_delay", *extra_int_fields]
    rows = rows_with_ints(records, fields)
    return rows.where(F.col("arr_delay_i").isNotNull() & F.col("unique_carrier").isNotNull()).withColumn(
        "on_time", (F.col("arr_delay_i") <= threshold).cast("int")
    )


def rate_aggs(flag: str = "on_time") -> list:
    return [
        F.sum(flag).cast("bigint").alias("n_on_time"),
        F.count(F.lit(1)).alias("n_flights"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("on_time_rate", F.col("n_on_time") / F.col("n_flights"))


def on_time_rate_by_carrier(records: DataFrame, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """Share of each carrier's flights with a known delay that were on time."""
    flags = flag_on_time(records, threshold)
    return with_rate(flags.groupBy("carrier").agg(*rate_aggs())).select(
        "carrier", "n_on_time", "n_flights", "on_time_rate"
    )


def taxi_legs(records: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Up to two taxi observations per flight: out at the origin, in at the destination.

    A row with an unreadable taxi field gives no legs. ``keep`` names extra
    columns of the row to carry onto each leg (for example ``year_i``).
    """
    rows = rows_with_ints(records, ["taxi_in", "taxi_out"])
    kept = [F.col(k) for k in keep]
    legs = rows.select(
        *kept,
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit("out").alias("leg"), F.col("taxi_out_i").alias("minutes")),
                F.struct(F.col("dest").alias("airport"), F.lit("in").alias("leg"), F.col("taxi_in_i").alias("minutes")),
            )
        ).alias("l"),
    ).select(*keep, "l.airport", "l.leg", "l.minutes")
    return legs.where(F.col("airport").isNotNull() & F.col("minutes").isNotNull())


def taxi_means(legs: DataFrame, by: list[str] = ()) -> DataFrame:
    """Pooled mean taxi minutes per airport (and ``by`` keys) over the legs."""
    agg = legs.groupBy(*by, "airport").agg(
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count(F.lit(1)).alias("n_legs"),
    )
    return agg.withColumn("avg_taxi", F.col("total_minutes") / F.col("n_legs"))


def avg_taxi_by_airport(records: DataFrame) -> DataFrame:
    return taxi_means(taxi_legs(records)).select("airport", "total_minutes", "n_legs", "avg_taxi")


def zero_taxi_airports(records: DataFrame) -> DataFrame:
    """Airports whose legs all took 0 minutes, with their number of legs."""
    g = taxi_legs(records).groupBy("airport").agg(
        F.count(F.lit(1)).alias("n_legs"), F.min("minutes").alias("lo"), F.max("minutes").alias("hi")
    )
    return g.where((F.col("lo") == 0) & (F.col("hi") == 0)).select("airport", "n_legs")


def is_counted_cancellation(cancelled: str = "cancelled", code: str = "cancellation_code"):
    c = F.col(code)
    return (F.col(cancelled) == F.lit("1")) & c.isNotNull() & (c != F.lit("NA")) & has_visible_char(c)


def cancelled_flights(records: DataFrame) -> DataFrame:
    """Cancelled flights carrying a usable code; codes are kept exactly as given."""
    return records.where(not_header("year") & is_counted_cancellation()).select(
        "source_file", "line_no", "loaded_at", "year", "unique_carrier", "origin", "cancellation_code"
    )


def cancellations_by_code(records: DataFrame) -> DataFrame:
    """Number of cancelled flights per exact, untrimmed code."""
    counted = records.where(not_header("year") & is_counted_cancellation())
    return counted.groupBy("cancellation_code").agg(F.count(F.lit(1)).alias("n_cancelled"))


def reason_of(code) -> "F.Column":
    """The reason for a code: exact A-D only, null for any other text."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in CANCELLATION_REASONS.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr


def decode_cancellation_reason(counts: DataFrame) -> DataFrame:
    return counts.select("cancellation_code", reason_of("cancellation_code").alias("reason"), "n_cancelled")


def with_year(records: DataFrame) -> DataFrame:
    """Non-header rows whose year reads as an integer, with ``year_i``."""
    return records.where(not_header("year")).withColumn("year_i", parse_int("year")).where(
        F.col("year_i").isNotNull()
    )


# Kinds of rows in the shared report sums.
ON_TIME_KIND = "on_time"
TAXI_KIND = "taxi"
CANCEL_KIND = "cancel"
YEAR_KIND = "year"

# The fields of a flight line that the report sums read.
REPORT_FIELDS = ["year", "unique_carrier", "arr_delay", "origin", "dest", "taxi_in", "taxi_out", "cancelled", "cancellation_code"]


def report_sums(records: DataFrame, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """Partial sums of all three reports, per year, from one scan and one shuffle.

    Each flight line yields up to five tagged items: its on-time flag (keyed
    by carrier), its taxi-out and taxi-in legs (keyed by airport), its
    cancellation (keyed by code) and a marker for its year. One aggregation
    sums them per (kind, year, key) into columns ``a`` and ``b``:

    ``on_time``  a = on-time flights, b = flights with a known delay
    ``taxi``     a = taxi minutes, b = legs
    ``cancel``   a = cancellations
    ``year``     marks a readable year (a = b = 0)

    ``year`` is null for lines whose year does not read as an integer; those
    still count in whole-table reports. The table is additive: sums over
    disjoint inputs add up to the sums of their union, and it holds one row per
    key and year, so the reports built on it never touch the flights again.
    """
    rows = records.where(not_header("year")).select(
        parse_int("year").alias("y"),
        F.col("unique_carrier").alias("carrier"),
        parse_int("arr_delay").alias("arr"),
        F.col("origin"),
        F.col("dest"),
        parse_int("taxi_out").alias("tout"),
        parse_int("taxi_in").alias("tin"),
        (is_bad_int("taxi_in") | is_bad_int("taxi_out")).alias("taxi_bad"),
        is_counted_cancellation().alias("counted"),
        F.col("cancellation_code"),
    )

    def item(kind: str, key, a, b):
        return F.struct(
            F.lit(kind).alias("kind"), key.cast("string").alias("key"), a.cast("bigint").alias("a"), b.cast("bigint").alias("b")
        )

    items = F.array(
        F.when(
            F.col("arr").isNotNull() & F.col("carrier").isNotNull(),
            item(ON_TIME_KIND, F.col("carrier"), (F.col("arr") <= threshold).cast("int"), F.lit(1)),
        ),
        F.when(
            ~F.col("taxi_bad") & F.col("tout").isNotNull() & F.col("origin").isNotNull(),
            item(TAXI_KIND, F.col("origin"), F.col("tout"), F.lit(1)),
        ),
        F.when(
            ~F.col("taxi_bad") & F.col("tin").isNotNull() & F.col("dest").isNotNull(),
            item(TAXI_KIND, F.col("dest"), F.col("tin"), F.lit(1)),
        ),
        F.when(F.col("counted"), item(CANCEL_KIND, F.col("cancellation_code"), F.lit(1), F.lit(0))),
        F.when(F.col("y").isNotNull(), item(YEAR_KIND, F.lit(None), F.lit(0), F.lit(0))),
    )
    # Absent items come out of ``inline`` as all-null rows and are dropped by the filter.
    tagged = rows.select("y", F.inline(items)).where(F.col("kind").isNotNull())
    return tagged.groupBy("kind", F.col("y").alias("year"), "key").agg(
        F.sum("a").cast("bigint").alias("a"), F.sum("b").cast("bigint").alias("b")
    )


def sums_over_years(sums: DataFrame) -> DataFrame:
    """The report sums of the whole table, years (and unreadable years) pooled."""
    return sums.groupBy("kind", "key").agg(F.sum("a").cast("bigint").alias("a"), F.sum("b").cast("bigint").alias("b"))


def rates_from_sums(sums: DataFrame, by: list[str] = ()) -> DataFrame:
    s = sums.where(F.col("kind") == ON_TIME_KIND)
    return with_rate(s.select(*by, F.col("key").alias("carrier"), F.col("a").alias("n_on_time"), F.col("b").alias("n_flights")))


def taxi_means_from_sums(sums: DataFrame, by: list[str] = ()) -> DataFrame:
    s = sums.where(F.col("kind") == TAXI_KIND)
    return s.select(
        *by,
        F.col("key").alias("airport"),
        F.col("a").alias("total_minutes"),
        F.col("b").alias("n_legs"),
        (F.col("a") / F.col("b")).alias("avg_taxi"),
    )


def cancellation_counts_from_sums(sums: DataFrame, by: list[str] = ()) -> DataFrame:
    s = sums.where(F.col("kind") == CANCEL_KIND)
    return s.select(*by, F.col("key").alias("cancellation_code"), F.col("a").alias("n_cancelled"))


__all__ = [
    "ON_TIME_THRESHOLD",
    "CANCELLATION_REASONS",
    "rows_with_ints",
    "flag_on_time",
    "on_time_rows",
    "on_time_rate_by_carrier",
    "taxi_legs",
    "taxi_means",
    "avg_taxi_by_airport",
    "zero_taxi_airports",
    "cancelled_flights",
    "cancellations_by_code",
    "decode_cancellation_reason",
    "reason_of",
    "is_counted_cancellation",
    "with_year",
    "is_missing",
]
