"""Top word pairs by the number of documents that contain both words.

Counting every pair of distinct words in every document grows with the square
of the vocabulary of a document, so the exact top k is found with pruning
instead. A pair can occur in no more documents than its rarer word. So the k-th best
pair among a few frequent words gives a bound: only words found in at least as
many documents can form a pair of the list. A second count over exactly those words
gives the answer; only pairs of frequent words are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import text as tx
from tallyspark.operators.ranking import top_k
from tallyspark.session import cut_lineage

TOP = 100
START_WORDS = 64
GROWTH = 4


def _order() -> list:
    return [F.col("n_docs").desc(), F.col("word_a").asc(), F.col("word_b").asc()]


def cooccurrence_counts(lines: DataFrame, words: DataFrame) -> DataFrame:
    """n_docs for every ordered pair of distinct words drawn from ``words``.

    The words travel to each document as one row, and pairs form within the document.
    """
    chosen = words.agg(F.collect_list("word").alias("chosen"))
    held = lines.select(tx.tokens("text").alias("tokens")).join(F.broadcast(chosen))
    found = held.select(F.array_intersect("tokens", "chosen").alias("found"))
    firsts = found.select(F.explode("found").alias("word_a"), "found")
    pairs = firsts.select("word_a", F.explode("found").alias("word_b")).where(F.col("word_a") != F.col("word_b"))
    return pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n_docs"))


def top_cooccurring_pairs(spark: SparkSession, lines: DataFrame, k: int = TOP, start_words: int = START_WORDS) -> DataFrame:
    """The k ordered pairs (A != B) found together in the most documents, position 1..k."""
    words = lines.select(F.explode(F.array_distinct(tx.tokens("text"))).alias("word"))
    doc_freq = cut_lineage(words.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    n_words, m = doc_freq.count(), start_words
    while True:
        frequent = cut_lineage(doc_freq.orderBy(F.col("df").desc(), "word").limit(m))
        best = cut_lineage(top_k(cooccurrence_counts(lines, frequent), _order(), k))
        pairs = best.agg(F.count(F.lit(1)).alias("n"), F.min("n_docs").alias("kth")).first()
        if m >= n_words or pairs["n"] >= k:
            break
        m *= GROWTH
    needed = doc_freq.where(F.col("df") >= (pairs["kth"] or 0))
    if m < n_words and needed.count() > m:
        best = top_k(cooccurrence_counts(lines, needed), _order(), k)
    return best.select("position", "word_a", "word_b", "n_docs")
