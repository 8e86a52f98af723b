"""Airport importance in the route network: a flight-weighted random-surfer score.

Each iteration spreads every airport's score over its outgoing routes in
proportion to their flights, and airports without outgoing routes spread
theirs evenly over all airports; a damping share (0.15 with damping 0.85) is
spread evenly too. Iterations are joins of the score table with the route
table and a grouped sum, so they stay distributed; the plan is cut at every
step so the lineage does not grow with the number of iterations. The loop stops
when no score moves by more than ``tolerance`` relative to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parsing import not_header
from tallyspark.session import cut_lineage

DAMPING = 0.85
TOLERANCE = 1e-6
MAX_ITERATIONS = 500


def route_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges(src, dst, p), nodes(airport, dangling)) from flights between different airports."""
    rows = records.where(
        not_header("year") & F.col("origin").isNotNull() & F.col("dest").isNotNull() & (F.col("origin") != F.col("dest"))
    )
    # One scan of the flights; everything below is as small as the route network.
    w = cut_lineage(rows.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.count(F.lit(1)).alias("w")))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    edges = w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    codes = w.select(F.col("src").alias("airport")).union(w.select("dst")).distinct()
    nodes = codes.join(out.select(F.col("src").alias("airport"), F.lit(False).alias("has_out")), "airport", "left")
    nodes = nodes.select("airport", F.col("has_out").isNull().alias("dangling"))
    return edges, nodes


def airport_route_rank(
    records: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """(airport, score) with scores summing to 1."""
    edges, nodes = route_graph(records)
    # The graph is bounded by the airports (and routes between them), not by the flights:
    # it is spread over the cluster's task slots, hashed on the join keys of each step.
    slots = records.sparkSession.sparkContext.defaultParallelism
    nodes = cut_lineage(nodes.repartition(slots, "airport"))
    edges = cut_lineage(edges.repartition(slots, "src"))
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"))
    ranks = nodes.select("airport", "dangling", F.lit(1.0 / n).alias("score"))
    dangling_mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iterations):
        flow = ranks.join(edges, ranks["airport"] == edges["src"]).select(
            F.col("dst").alias("airport"), (F.col("score") * F.col("p")).alias("x")
        )
        incoming = flow.groupBy("airport").agg(F.sum("x").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = ranks.join(incoming, "airport", "left").select(
            "airport",
            "dangling",
            F.col("score").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
        )
        nxt = cut_lineage(nxt.repartition(slots, "airport"))
        stats = nxt.agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = nxt.drop("old")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"route scores still move after {max_iterations} steps")
    return ranks.select("airport", "score")
