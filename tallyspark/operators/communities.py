"""Groups of airports that are linked by more flights than their traffic explains.

The score of a grouping is its modularity: the share of flights inside groups, less the share
expected if every airport kept its traffic but flew anywhere. The search starts with
single airports and repeats two kinds of change as long as they raise the score: moving one airport
to another group, and joining two groups. Each round finds the gains of all changes in one join.

Changes of different groups don't influence each other, so those that are the best ones for
all groups they touch raise the score by exactly the sum of their gains. Moves between the
same few groups do. Half of the airports therefore make their best moves at once, which counts
only if the score has risen; otherwise the round makes the safe changes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parsing import not_header
from tallyspark.session import cut_lineage

LEAST_GAIN = 1e-7


def route_traffic(records: DataFrame) -> DataFrame:
    """a, b and n: flights between two different airports, in both directions, given once from each side."""
    flown = records.where(not_header("year") & (F.col("origin") != F.col("dest")))
    pairs = flown.groupBy(F.least("origin", "dest").alias("a"), F.greatest("origin", "dest").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    return pairs.select(F.inline(sides))


def _chosen(changes: DataFrame, touched: Column) -> DataFrame:
    """The changes that no other change of the same groups beats; ties go to the smallest names."""
    order = F.struct((-F.col("gain")).alias("loss"), "what", "target")
    ranked = changes.withColumn("order", order)
    best = ranked.select("order", F.explode(touched).alias("group")).groupBy("group").agg(F.min("order").alias("order"))
    wins = best.groupBy("order").agg(F.count(F.lit(1)).alias("wins")).where("wins = 2")
    return wins.select("order.what", "order.target")


def _joins(links: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Gain of joining group ``what`` to group ``target``."""
    between = links.where("own < other").groupBy("own", "other").agg(F.sum("n").alias("n"))
    sizes = groups.groupBy("group").agg(F.sum("ends").alias("ends"))
    left, right = (sizes.select(F.col("group").alias(side), F.col("ends").alias(f"{side}_ends")) for side in ("own", "other"))
    gain = F.col("n") / total - F.col("own_ends") * F.col("other_ends") / (2.0 * total * total)
    return between.join(left, "own").join(right, "other").select(F.col("other").alias("what"), F.col("own").alias("target"), gain.alias("gain"), F.array("own", "other").alias("touched"))


def _moves(links: DataFrame, groups: DataFrame, total: int, new: str) -> DataFrame:
    """Gain of moving airport ``what`` from its group to group ``target``, or to one of its own, whose name starts with ``new``."""
    sizes = groups.groupBy("group").agg(F.sum("ends").alias("size"))
    inside = links.where("own = other").groupBy("a").agg(F.sum("n").alias("inside"))
    stands = groups.join(sizes, "group").join(inside, groups["airport"] == inside["a"], "left").select(
        "airport", "group", "ends", (F.coalesce("inside", F.lit(0)) / total - F.col("ends") * (F.col("size") - F.col("ends")) / (2.0 * total * total)).alias("bond")
    )
    toward = links.where("own <> other").groupBy(F.col("a").alias("airport"), F.col("other").alias("target")).agg(F.sum("n").alias("n"))
    toward = toward.join(sizes.select(F.col("group").alias("target"), "size"), "target")
    gain = F.col("n") / total - F.col("ends") * F.col("size") / (2.0 * total * total) - F.col("bond")
    elsewhere = stands.join(toward, "airport").select(F.col("airport").alias("what"), "target", gain.alias("gain"), F.array("group", "target").alias("touched"))
    alone = F.concat(F.lit(new), "airport")
    apart = stands.select(F.col("airport").alias("what"), alone.alias("target"), (-F.col("bond")).alias("gain"), F.array(F.col("group"), alone).alias("touched"))
    return elsewhere.unionByName(apart)


def _score(traffic: DataFrame, groups: DataFrame, total: int) -> float:
    """The modularity of a grouping."""
    own, other = (groups.select(F.col("airport").alias(side), F.col("group").alias(name)) for side, name in (("a", "own"), ("b", "other")))
    inside = F.sum(F.when(F.col("own") == F.col("other"), F.col("n")).otherwise(0))
    sums = traffic.join(own, "a").join(other, "b").groupBy("own").agg(inside.alias("inside"), F.sum("n").alias("ends"))
    return sums.agg(F.sum(F.col("inside") / (2.0 * total) - (F.col("ends") / (2.0 * total)) ** 2)).first()[0]


def route_communities(records: DataFrame) -> DataFrame:
    """Each airport with flights and its community, named by the smallest airport code in it.

    No single move of an airport and no joining of two communities improves the result by more
    than ``LEAST_GAIN``.
    """
    traffic = cut_lineage(route_traffic(records))
    total = (traffic.agg(F.sum("n")).first()[0] or 0) // 2
    groups = cut_lineage(traffic.groupBy(F.col("a").alias("airport")).agg(F.sum("n").alias("ends")).withColumn("group", F.col("airport")))
    idle, joining, rounds, score = 0, False, 0, None
    while total and idle < 2:
        rounds += 1
        own, other = (groups.select(F.col("airport").alias(side), F.col("group").alias(name)) for side, name in (("a", "own"), ("b", "other")))
        links = traffic.join(own, "a").join(other, "b")
        changes = _joins(links, groups, total) if joining else _moves(links, groups, total, f"{rounds}\0")
        changes = changes.where(F.col("gain") > LEAST_GAIN)
        if not joining:
            best = changes.groupBy("what").agg(F.max_by("target", F.struct("gain", "target")).alias("target"))
            moved = best.where(F.pmod(F.xxhash64("what", F.lit(rounds)), F.lit(2)) == 0)
            tried = cut_lineage(groups.join(moved, F.col("airport") == F.col("what"), "left").select("airport", "ends", F.coalesce("target", "group").alias("group")))
            score, before = _score(traffic, tried, total), score if score is not None else _score(traffic, groups, total)
            if score > before + LEAST_GAIN:
                groups, idle = tried, 0
                continue
            score = None
        chosen = cut_lineage(_chosen(changes, F.col("touched")))
        if chosen.isEmpty():
            idle, joining = idle + 1, not joining
            continue
        idle = 0
        changed = groups.join(chosen, F.col("group" if joining else "airport") == F.col("what"), "left")
        groups = cut_lineage(changed.select("airport", "ends", F.coalesce("target", "group").alias("group")))
    names = groups.groupBy("group").agg(F.min("airport").alias("community"))
    return groups.join(names, "group").select("airport", "community")
