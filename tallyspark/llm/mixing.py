"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stage

SEED = 20_011
MAX_COPIES = 64
MAX_RATE = MAX_COPIES / 4  # of one draw; higher rates are the sum of several


def temperature_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """source and weight: each source's share of all characters raised to ``power``, scaled to sum to 1.

    A power below 1 flattens the mix. Sources without text are left out.
    """
    sizes = stage(_sizes(docs).withColumn("weight", F.pow("size", F.lit(power))), "source-weights")
    total = sizes.agg(F.sum("weight")).first()[0]
    return sizes.select("source", (F.col("weight") / F.lit(total)).alias("weight"))


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum(F.length("text")).alias("size")).where("size > 0")


def repetition_rates(docs: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """source and rate, the mean number of copies of its documents, for each source in ``weights`` (source, weight).

    With these rates the mix has ``growth`` times the characters that these
    sources have now, divided by ``weights``. Sources without text are left out.
    """
    wanted = weights.select(F.col("source").alias("name"), "weight")
    sizes = stage(_sizes(docs).join(wanted, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "source-sizes")
    total, share = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.lit(growth) * F.lit(total) * F.col("weight") / F.lit(share) / F.col("size")
    return stage(sizes.select("source", rate.alias("rate")), "source-rates")


def poisson_copies(rate: Column, uniform: Column) -> Column:
    """The Poisson count whose cumulative probability first exceeds ``uniform``, a number from 0 to 1.

    ``rate`` is at most MAX_RATE.
    """
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_COPIES)),
        F.struct(
            uniform.alias("u"), rate.alias("rate"), F.exp(-rate).alias("p"), F.exp(-rate).alias("below"), F.lit(0).alias("n")
        ),
        lambda a, k: F.struct(
            a["u"].alias("u"),
            a["rate"].alias("rate"),
            (a["p"] * a["rate"] / k).alias("p"),
            (a["below"] + a["p"] * a["rate"] / k).alias("below"),
            (a["n"] + F.when(a["below"] <= a["u"], 1).otherwise(0)).alias("n"),
        ),
    )
    return steps["n"]


def mix_sources(docs: DataFrame, rates: DataFrame | dict[str | None, float], seed: int = SEED) -> DataFrame:
    """Repeat each document by a Poisson count with its source's mean rate, in a global random order.

    ``rates`` has source and rate, once per source. The count comes from hashes of doc_id
    and ``seed``, so a rerun gives the same mix. Sources missing from ``rates`` have a rate
    of one. The result has all columns of ``docs``; a document with count zero is absent,
    which is how a source shrinks. Null sources are a source like any other; rows with the
    same doc_id and rate get the same count. Rows are dealt by hash to shuffle partitions and
    sorted by hash within, so neither a large source nor a popular document gathers
    in one task.
    """
    if isinstance(rates, dict):
        rates = docs.sparkSession.createDataFrame([(s, float(r)) for s, r in rates.items()], "source string, rate double")
    rated = docs.select(F.struct("*").alias("document")).join(
        rates.select("source", "rate"), F.col("document.source").eqNullSafe(F.col("source")), "left"
    )
    rate = F.coalesce("rate", F.lit(1.0))
    draws = F.greatest(F.ceil(rate / MAX_RATE), F.lit(1)).cast("int")
    uniform = lambda *keys: (F.xxhash64("document.doc_id", *keys, F.lit(seed)).cast("double") / 2.0**64) + 0.5
    first = poisson_copies(rate / draws, uniform())
    others = F.transform(F.sequence(F.lit(2), draws), lambda k: poisson_copies(rate / draws, uniform(k)))
    count = first + F.when(draws > 1, F.aggregate(others, F.lit(0), lambda total, n: total + n)).otherwise(0)
    copies = rated.select("document", F.explode(F.sequence(F.lit(0), count)).alias("copy")).where("copy > 0")
    order = F.xxhash64("document.doc_id", "copy", F.lit(seed + 1))
    ordered = copies.withColumn("order", order)
    return ordered.repartition("order").sortWithinPartitions("order").select("document.*")
