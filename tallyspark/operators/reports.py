"""Typed flight rankings and the text reports rendered from them.

The typed selections (``top_bottom_carriers``, ``top_bottom_airports``,
``most_common_cancellation``) return one row per listed key. The renderers turn
them into numbered ``(line_no, key, value)`` report lines: headings and
messages carry an empty value, numbers are written the way Java prints a
double (Spark's ``cast(double AS string)`` gives the same shortest form).

All functions take optional grouping keys ``by`` so the same code renders one
report, one report per year, or one per growing prefix of years. ``groups``
lists every group that must get a report, so a group with nothing to rank
still gets its fixed message line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.flights import CANCELLATION_REASONS, reason_of
from tallyspark.operators.ranking import HIGHEST, LOWEST, most_common, top_bottom

ZERO_DATA = "zero data"
NONE_LINE = "NONE"
NO_VALUE_MESSAGE = "There is no value can be used, so no output."
NO_REASON_MESSAGE = "There is no the most common reason for flight cancellations."

ON_TIME_REPORT = "OnScheduleAirlines"
TAXI_REPORT = "AirportsTaxiTime"
CANCELLATION_REPORT = "Cancellations"

_SINGLE = "_group"


def top_bottom_carriers(rates: DataFrame, k: int = 3, by: list[str] = ()) -> DataFrame:
    """Highest and lowest k carriers by on-time rate: (by..., section, position, carrier, on_time_rate)."""
    return top_bottom(rates, "carrier", "on_time_rate", k, by)


def top_bottom_airports(means: DataFrame, k: int = 3, by: list[str] = ()) -> DataFrame:
    """Highest and lowest k airports by non-zero mean taxi time, plus every zero-mean airport."""
    by = list(by)
    nonzero = means.where(F.col("total_minutes") != 0)
    ranked = top_bottom(nonzero, "airport", "avg_taxi", k, by)
    zero = means.where(F.col("total_minutes") == 0)
    w = Window.partitionBy(*by).orderBy("airport") if by else Window.orderBy("airport")
    zero = zero.select(
        *by,
        F.lit(ZERO_DATA).alias("section"),
        F.row_number().over(w).alias("position"),
        "airport",
        "avg_taxi",
    )
    return ranked.unionByName(zero)


def most_common_cancellation(counts: DataFrame, by: list[str] = ()) -> DataFrame:
    """The most frequent code with its reason (null unless exactly A-D) and count."""
    best = most_common(counts, "cancellation_code", "n_cancelled", by)
    return best.select(*by, "cancellation_code", reason_of("cancellation_code").alias("reason"), "n_cancelled")


def _grouped(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_SINGLE, F.lit(0)), [_SINGLE]


def _single_groups(df: DataFrame) -> DataFrame:
    # A global aggregate always yields one row, so a single report always has a group.
    return df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(0).alias(_SINGLE))


def _line(o: int | str, position, key, value) -> list:
    return [
        (F.lit(o) if isinstance(o, int) else F.col(o)).alias("_o"),
        (F.lit(position) if isinstance(position, int) else position).alias("_p"),
        (F.lit(key) if isinstance(key, str) else key).alias("key"),
        (F.lit(value) if isinstance(value, str) else value).alias("value"),
    ]


def _number_lines(lines: DataFrame, g: list[str], by: list[str]) -> DataFrame:
    w = Window.partitionBy(*g).orderBy("_o", "_p")
    out = lines.withColumn("line_no", F.row_number().over(w))
    return out.select(*by, "line_no", "key", "value")


def _section_order(section_offsets: dict[str, int]):
    expr = None
    for s, o in section_offsets.items():
        expr = F.when(F.col("section") == s, F.lit(o)) if expr is None else expr.when(F.col("section") == s, F.lit(o))
    return expr


def render_on_time_report(tb: DataFrame, by: list[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Lines 'highest', up to k carriers, 'lowest', up to k carriers; or the no-value message."""
    by = list(by)
    tb, g = _grouped(tb, by)
    groups = _single_groups(tb) if not by else groups
    data = tb.select(
        *g,
        _section_order({HIGHEST: 1, LOWEST: 3}).alias("_o"),
        F.col("position").alias("_p"),
        F.col("carrier").alias("key"),
        F.col("on_time_rate").cast("string").alias("value"),
    )
    # A section has a heading when it has a first entry; no shuffle is needed to find it.
    firsts = tb.where(F.col("position") == 1)
    heads = firsts.select(
        *g,
        _section_order({HIGHEST: 0, LOWEST: 2}).alias("_o"),
        F.lit(0).alias("_p"),
        F.col("section").alias("key"),
        F.lit("").alias("value"),
    )
    # Groups hold one row per report (per year at most), so they are broadcast.
    ranked_groups = F.broadcast(firsts.where(F.col("section") == HIGHEST).select(*g))
    message = groups.join(ranked_groups, g, "left_anti").select(*g, *_line(0, 0, NO_VALUE_MESSAGE, ""))
    return _number_lines(data.unionByName(heads).unionByName(message), g, by)


def render_taxi_time_report(tb: DataFrame, by: list[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Lines 'highest', 'lowest' and 'zero data' (or 'NONE'); or the no-value message.

    A group whose airports all average zero prints only the message.
    """
    by = list(by)
    tb, g = _grouped(tb, by)
    groups = _single_groups(tb) if not by else groups
    ranked = tb.where(F.col("section").isin(HIGHEST, LOWEST))
    # Groups hold one row per report (per year at most), so they are broadcast.
    ranked_groups = F.broadcast(tb.where((F.col("section") == HIGHEST) & (F.col("position") == 1)).select(*g))
    zero = tb.where(F.col("section") == ZERO_DATA).join(ranked_groups, g, "left_semi")
    data = ranked.unionByName(zero).select(
        *g,
        _section_order({HIGHEST: 1, LOWEST: 3, ZERO_DATA: 5}).alias("_o"),
        F.col("position").alias("_p"),
        F.col("airport").alias("key"),
        F.col("avg_taxi").cast("string").alias("value"),
    )
    heads = ranked_groups.select(
        *g,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("_o"), F.lit(HIGHEST).alias("key")),
                F.struct(F.lit(2).alias("_o"), F.lit(LOWEST).alias("key")),
                F.struct(F.lit(4).alias("_o"), F.lit(ZERO_DATA).alias("key")),
            )
        ),
    ).select(*g, "_o", F.lit(0).alias("_p"), "key", F.lit("").alias("value"))
    zero_groups = F.broadcast(zero.where(F.col("position") == 1).select(*g))
    none = ranked_groups.join(zero_groups, g, "left_anti").select(*g, *_line(5, 0, NONE_LINE, ""))
    message = groups.join(ranked_groups, g, "left_anti").select(*g, *_line(0, 0, NO_VALUE_MESSAGE, ""))
    return _number_lines(data.unionByName(heads).unionByName(none).unionByName(message), g, by)


def render_cancellation_report(best: DataFrame, by: list[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """One line: 'Cancellation Code is X: reason' and 'The count is: N', or the no-reason message."""
    by = list(by)
    best, g = _grouped(best, by)
    groups = _single_groups(best) if not by else groups
    known = F.col("cancellation_code").isin(*CANCELLATION_REASONS.keys())
    joined = groups.join(F.broadcast(best), g, "left")
    return joined.select(
        *by,
        F.lit(1).alias("line_no"),
        F.when(
            known,
            F.concat(F.lit("Cancellation Code is "), F.col("cancellation_code"), F.lit(": "), F.col("reason")),
        )
        .otherwise(F.lit(NO_REASON_MESSAGE))
        .alias("key"),
        F.when(known, F.concat(F.lit("The count is: "), F.col("n_cancelled").cast("string")))
        .otherwise(F.lit(""))
        .alias("value"),
    )


def tag_report(lines: DataFrame, name: str, by: list[str] = ()) -> DataFrame:
    return lines.select(*by, F.lit(name).alias("report"), "line_no", "key", "value")
