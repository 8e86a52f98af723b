"""Build small raw flight tables for tests: every field is text, as delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tallyspark.sources.files import FLIGHT_FIELDS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        *[T.StructField(f, T.StringType()) for f in FLIGHT_FIELDS],
    ]
)

SHORT = ["year", "unique_carrier", "arr_delay", "origin", "dest", "taxi_in", "taxi_out", "cancelled", "cancellation_code"]
HEADER = {f: f.title().replace("_", "") for f in FLIGHT_FIELDS}
HEADER["year"] = "Year"


def records(spark, rows: list[dict], source_file: str = "2000_000.csv.bz2"):
    """Rows given as dicts of field -> text; unspecified fields read 'NA'."""
    out = []
    for i, r in enumerate(rows, start=1):
        base = {f: "NA" for f in FLIGHT_FIELDS}
        base.update(r)
        meta = (r.get("_file", source_file), r.get("_line", i), r.get("_loaded", dt.datetime(2001, 1, 1) + dt.timedelta(hours=i)))
        out.append((*meta, *[base[f] for f in FLIGHT_FIELDS]))
    return spark.createDataFrame(out, RAW_SCHEMA)


def short_rows(text: str) -> list[dict]:
    """Parse compact CSV lines holding the nine fields the reports read."""
    rows = []
    for line in text.strip().splitlines():
        vals = line.split(",")
        rows.append(dict(zip(SHORT, vals + [""] * (len(SHORT) - len(vals)))))
    return rows
