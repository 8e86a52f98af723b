"""Top-k selections with fixed tie-breaks.

``highest`` lists are ordered by value descending then key ascending; the
mirrored ``lowest`` lists by value ascending then key descending, which is the
order a stable descending sort gives when read from its tail. Keys compare in
binary (code point) order.

Without grouping keys the plans use ``orderBy().limit()``, which Spark runs as a
per-partition top-k followed by a single merge of k rows per partition
(``TakeOrderedAndProject``) instead of a global sort. With grouping keys a
``row_number`` window is used; Spark pushes a per-partition group limit below
the shuffle, so only k rows per group and partition cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIGHEST = "highest"
LOWEST = "lowest"


def _number(df: DataFrame, order: list, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w))


def top_k(df: DataFrame, order: list, k: int, by: list[str] = ()) -> DataFrame:
    """The first k rows by ``order`` (per ``by`` group), with ``position`` from 1."""
    by = list(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    # Report-sized: the window below sees at most k rows.
    return _number(df.orderBy(*order).limit(k), order, [])


def top_bottom(df: DataFrame, key: str, value: str, k: int = 3, by: list[str] = ()) -> DataFrame:
    """The k highest and k lowest keys by value, as (by..., section, position, key, value)."""
    by = list(by)
    hi = top_k(df, [F.col(value).desc(), F.col(key).asc()], k, by).withColumn("section", F.lit(HIGHEST))
    lo = top_k(df, [F.col(value).asc(), F.col(key).desc()], k, by).withColumn("section", F.lit(LOWEST))
    cols = [*by, "section", "position", key, value]
    return hi.select(*cols).unionByName(lo.select(*cols))


def most_common(counts: DataFrame, key: str, n: str, by: list[str] = ()) -> DataFrame:
    """Per ``by`` group, the key with the largest count; a tie goes to the smallest key.

    A global aggregate (``min`` over a (-count, key) struct), so it runs with
    partial aggregation and needs no sort. Empty groups produce no row.
    """
    by = list(by)
    best = counts.groupBy(*by).agg(F.min(F.struct((-F.col(n)).alias("neg"), F.col(key).alias("k"))).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        *by, F.col("best.k").alias(key), (-F.col("best.neg")).alias(n)
    )
