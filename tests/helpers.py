"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flight_records", "airports", "carriers", "wiki_lines", "card_holdings", "aircraft_legs"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> bool:
    if len(left) != len(right):
        return False
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if not same_rows(s_rows, d_rows, rel):
        only_s = set(map(_key, s_rows)) - set(map(_key, d_rows))
        only_d = set(map(_key, d_rows)) - set(map(_key, s_rows))
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"spark only: {sorted(only_s)[:5]}; duckdb only: {sorted(only_d)[:5]}"
        )
