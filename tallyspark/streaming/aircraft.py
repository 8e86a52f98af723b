"""Warnings about departures that must be late because their aircraft arrives too late for them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyspark.operators.aircraft import known_aircraft

ALERTS = "leg_id long, next_leg_id long, airport string, expected_delay int, dep_delay int"
# The last leg of each aircraft and day, as one Arrow batch.
LAST_LEGS = pa.schema(
    [("tail_num", pa.string()), ("day", pa.timestamp("ms")), ("leg_id", pa.int64()), ("dest", pa.string()), ("ready", pa.float64())]
)
# Aircraft are followed in so many groups, each of which handles its legs of a batch at once.
GROUPS = 256
DAY_MS = 24 * 60 * 60 * 1000


def minute(hhmm: str) -> Column:
    """Minutes since midnight of a time written as hhmm."""
    return (F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100).cast("int")


def late_departure_alerts(legs: DataFrame, min_delay: int = 10) -> DataFrame:
    """Name each departure that its aircraft can't make within ``min_delay`` minutes after schedule.

    ``legs`` is a stream in order of day, scheduled departure and leg_id, cut into batches
    anywhere. For each aircraft and day only the last leg is kept, so an alert
    leaves with the batch that brings the second of its two legs. A day's legs go
    once legs of two days later have been read.
    """
    day = F.make_timestamp(F.col("year"), F.col("month"), F.col("day_of_month"), F.lit(0), F.lit(0), F.lit(0))
    ready = F.when(F.col("crs_arr_time") > F.col("crs_dep_time"), minute("crs_arr_time") + F.col("arr_delay"))
    read = legs.where(known_aircraft()).select(
        F.pmod(F.xxhash64("tail_num"), F.lit(GROUPS)).alias("aircraft_group"), "tail_num", day.alias("day"),
        "leg_id", "origin", "dest", "crs_dep_time", "dep_delay", minute("crs_dep_time").alias("leaves"), ready.cast("int").alias("ready"),
    )

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        legs = pd.concat(batches).sort_values(["tail_num", "day", "crs_dep_time", "leg_id"])
        if state.exists:
            kept = pa.ipc.read_record_batch(pa.py_buffer(bytes(state.get[0])), LAST_LEGS).to_pandas()
            # Kept legs come before all that follow; a stable sort leaves the others in order.
            legs = pd.concat([kept, legs]).sort_values(["tail_num", "day"], kind="stable")
        leg, then = legs.iloc[:-1].reset_index(drop=True), legs.iloc[1:].reset_index(drop=True)
        delay = leg["ready"] - then["leaves"]
        late = (leg["tail_num"] == then["tail_num"]) & (leg["day"] == then["day"]) & (leg["dest"] == then["origin"]) & (delay > min_delay)
        newest = legs["day"].max()
        last = legs[legs["day"] >= newest - pd.Timedelta(days=1)].drop_duplicates(["tail_num", "day"], keep="last")
        last = pa.RecordBatch.from_pandas(last[LAST_LEGS.names], LAST_LEGS, preserve_index=False)
        state.update((last.serialize().to_pybytes(),))
        state.setTimeoutTimestamp(int(newest.timestamp() * 1000) + DAY_MS)
        if late.any():
            alerts = {"leg_id": leg["leg_id"], "next_leg_id": then["leg_id"], "airport": leg["dest"], "expected_delay": delay, "dep_delay": then["dep_delay"]}
            yield pd.DataFrame(alerts)[late].astype({"expected_delay": "Int32", "dep_delay": "Int32"})

    # Legs come in order, so none is older than the watermark, which stays a day behind the newest.
    keyed = read.withWatermark("day", "1 day").groupBy("aircraft_group")
    return keyed.applyInPandasWithState(follow, ALERTS, "last_legs binary", "append", GroupStateTimeout.EventTimeTimeout)
