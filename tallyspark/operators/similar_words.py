"""Words that are used alike, judged by the words that follow them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.operators.text import pair_counts
from tallyspark.session import cut_lineage

# Words are compared in blocks of about this many, with this many followers at a time.
BLOCK_WORDS, FOLLOWERS_AT_ONCE = 500, 4000


def follower_weights(pairs: DataFrame, one_in: int = 10_000) -> DataFrame:
    """How much more often each common word is followed by a word than chance has it: word, follower, weight.

    ``pairs`` holds word_a, word_b and count_ab. A word is common if it starts at least one
    in ``one_in`` of all pairs, so there are at most ``one_in`` such words, and they are broadcast.
    Only positive weights (pointwise mutual information) are returned.
    """
    total = pairs.agg(F.coalesce(F.sum("count_ab"), F.lit(0))).first()[0]
    common = pairs.groupBy("word_a").agg(F.sum("count_ab").alias("n_first")).where(F.col("n_first") * one_in >= total)
    follows = pairs.groupBy("word_b").agg(F.sum("count_ab").alias("n_second"))
    ratio = F.col("count_ab") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    weighted = pairs.join(F.broadcast(common), "word_a").join(follows, "word_b")
    return weighted.select(F.col("word_a").alias("word"), F.col("word_b").alias("follower"), F.log(ratio).alias("weight")).where("weight > 0")


def _products(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Inner products between the words of two blocks, over the followers in ``rows``."""
    first, second = key[:2]
    rows = rows.sort_values("follower", ignore_index=True)
    column = pd.factorize(rows["follower"])[0]
    sides = []
    for block in {first: 0, second: 0}:
        mine = np.flatnonzero(rows["block"] == block)
        number, words = pd.factorize(rows["word"].to_numpy()[mine])
        sides.append((column[mine], number, rows["weight"].to_numpy()[mine], words))
    left, right = sides[0], sides[-1]
    dots = np.zeros((len(left[3]), len(right[3])))
    for start in range(0, int(column.max()) + 1, FOLLOWERS_AT_ONCE):
        dense = []
        for columns, number, weight, words in sides:
            a, b = np.searchsorted(columns, [start, start + FOLLOWERS_AT_ONCE])
            part = np.zeros((len(words), FOLLOWERS_AT_ONCE))
            part[number[a:b], columns[a:b] - start] = weight[a:b]
            dense.append(part)
        dots += dense[0] @ dense[-1].T
    a, b = np.nonzero(dots)
    found = pd.DataFrame({"a": left[3][a], "b": right[3][b], "dot": dots[a, b]})
    return found[found["a"] < found["b"]] if first == second else found


def similar_words(lines: DataFrame, k: int = 5, one_in: int = 10_000, group_rows: int = 1_000_000) -> DataFrame:
    """For each common word of ``lines`` (text), the ``k`` words whose followers are most like its own.

    Similarity is the cosine of the follower weights, rounded to 6 decimals; ties go to the
    smaller word, and words without anything in common are left out. Returns word, position
    from 1, similar_word and similarity.

    Each pair of word blocks is multiplied as matrices, apart for groups of followers that hold
    about ``group_rows`` weights, and the products are summed up. A follower that most words share thus
    never yields a row for each pair of them.
    """
    weights = cut_lineage(follower_weights(cut_lineage(pair_counts(lines)), one_in))
    size = weights.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("word").alias("words")).first()
    blocks = size["words"] // BLOCK_WORDS + 1
    parts = 2 * size["n"] // (blocks * group_rows) + 1
    block = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    placed = weights.select("*", block.alias("block"), F.pmod(F.xxhash64("follower"), F.lit(parts)).alias("part"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = placed.select("*", partner.alias("partner")).withColumns({"first": F.least("block", "partner"), "second": F.greatest("block", "partner")})
    products = met.groupBy("first", "second", "part").applyInPandas(_products, "a string, b string, dot double")
    lengths = weights.groupBy("word").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    length = lambda word: F.broadcast(lengths.select(F.col("word").alias(word), F.col("length").alias(f"length_{word}")))
    dots = products.groupBy("a", "b").agg(F.sum("dot").alias("dot")).join(length("a"), "a").join(length("b"), "b")
    alike = dots.select("a", "b", F.round(F.col("dot") / (F.col("length_a") * F.col("length_b")), 6).alias("similarity")).where("similarity > 0")
    ways = F.array(*[F.struct(F.col(x).alias("word"), F.col(y).alias("similar_word")) for x, y in ("ab", "ba")])
    best = Window.partitionBy("word").orderBy(F.desc("similarity"), "similar_word")
    ranked = alike.select(F.inline(ways), "similarity").withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= k).select("word", "position", "similar_word", "similarity")
