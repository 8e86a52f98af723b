"""Years in which a carrier's punctuality shifted for good."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

RUN_COST = 0.01
SAME = 1e-9
RUNS = "carrier string, from_year int, to_year int, mean_rate double, change double"


def best_runs(values: list[float], run_cost: float = RUN_COST) -> list[tuple[int, int]]:
    """Cut ``values`` into runs of neighbours at the least total cost; first and last index of each run.

    A run costs ``run_cost`` plus the squared differences from its mean. Of equally cheap cuts, the one
    with fewer runs is taken, then the one whose last run starts earliest, and so on backwards.
    """
    best = [(0.0, 0, -1)]  # for each prefix: cost, number of runs, start of the last run
    for end in range(1, len(values) + 1):
        found, total, squares = [], 0.0, 0.0
        for start in range(end - 1, -1, -1):
            # Welford's update keeps the sum of squares exact for rates that hardly differ.
            n, x = end - start, values[start]
            before = total / (n - 1) if n > 1 else x
            total += x
            squares += (x - before) * (x - total / n)
            found.append((best[start][0] + run_cost + squares, best[start][1] + 1, start))
        least = min(found)[0]
        best.append(min((f for f in found if f[0] <= least + SAME), key=lambda f: f[1:]))
    runs, end = [], len(values)
    while end:
        runs.append((best[end][2], end - 1))
        end = best[end][2]
    return runs[::-1]


def on_time_change_points(yearly: DataFrame, run_cost: float = RUN_COST) -> DataFrame:
    """Runs of years with a steady on-time rate, from carrier, year and on_time_rate.

    Each carrier's few yearly rates are one group. Returns carrier, from_year, to_year, mean_rate and
    change, the difference from the run before, which is null for the first.
    """

    def runs(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year", ignore_index=True)
        found = [(a, b, years["on_time_rate"][a : b + 1].mean()) for a, b in best_runs(years["on_time_rate"].tolist(), run_cost)]
        out = pd.DataFrame(found, columns=["from_year", "to_year", "mean_rate"])
        out["from_year"], out["to_year"] = (years["year"].to_numpy()[out[c]] for c in ("from_year", "to_year"))
        return out.assign(carrier=years["carrier"][0], change=out["mean_rate"].diff())[["carrier", "from_year", "to_year", "mean_rate", "change"]]

    rated = yearly.select("carrier", "year", "on_time_rate").where("year IS NOT NULL AND on_time_rate IS NOT NULL")
    return rated.groupBy("carrier").applyInPandas(runs, RUNS)
