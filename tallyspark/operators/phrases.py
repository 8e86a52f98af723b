"""The longest word sequences that many documents share.

A sequence can only be frequent if it is without its first and without its last word. So each
round joins the frequent sequences of one length where they overlap in a document, and
counts the longer ones. It ends with the longest sequence that is frequent. Places hold the
number of a sequence instead of its words, so they stay small however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.functions import text as tx
from tallyspark.session import cut_lineage, job_folder


def _numbered(phrases: DataFrame) -> DataFrame:
    """Store the phrases with an ``id`` each, which stays the same whenever they are read."""
    path = f"{job_folder(phrases.sparkSession, 'phrases')}/table"
    phrases.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    return phrases.sparkSession.read.parquet(path)


def frequent_phrases(lines: DataFrame, min_docs: int = 10) -> DataFrame:
    """Phrases of two or more words found in ``min_docs`` documents and part of no longer such phrase.

    Documents with the same words count as one. Returns phrase, n_words and n_docs.
    """
    texts = lines.select("doc_id", F.concat_ws(" ", tx.tokens("text")).alias("words"))
    first = texts.groupBy(F.sha2("words", 256)).agg(F.min("doc_id").alias("doc_id"))
    texts = texts.join(first, "doc_id", "left_semi").select(F.col("doc_id").alias("doc"), F.split("words", " ").alias("t"))
    pairs = F.transform(tx.adjacent_pairs(F.col("t")), lambda p: F.concat(p["word_a"], F.lit(" "), p["word_b"]))
    places = texts.select("doc", F.posexplode(pairs).alias("pos", "phrase"))
    # Pairs are first counted within each document, where most of their repeats are.
    counts = texts.select(F.explode(F.array_distinct(pairs)).alias("phrase")).groupBy("phrase").agg(F.count(F.lit(1)).alias("n_docs"))
    frequent, n_words, longest = _numbered(counts.where(F.col("n_docs") >= min_docs)), 2, []
    places = places.join(frequent.select("phrase", "id"), "phrase").select("doc", "pos", "id")
    following = Window.partitionBy("doc").orderBy("pos")
    while not frequent.isEmpty():
        after = cut_lineage(places).withColumns({"next_pos": F.lead("pos").over(following), "last": F.lead("id").over(following)})
        places = after.where(F.col("next_pos") == F.col("pos") + 1).select("doc", "pos", F.col("id").alias("first"), "last")
        counts = places.select("doc", "first", "last").distinct().groupBy("first", "last").agg(F.count(F.lit(1)).alias("n_docs"))
        start, end = (frequent.select(F.col("id").alias(part), F.col("phrase").alias(f"{part}_words")) for part in ("first", "last"))
        longer = counts.where(F.col("n_docs") >= min_docs).join(start, "first").join(end, "last")
        joined = F.concat("first_words", F.lit(" "), F.substring_index("last_words", " ", -1))
        longer = _numbered(longer.select("first", "last", joined.alias("phrase"), "n_docs"))
        parts = longer.select(F.explode(F.array("first", "last")).alias("id"))
        longest.append(frequent.join(parts, "id", "left_anti").select("phrase", F.lit(n_words).alias("n_words"), "n_docs"))
        places = places.join(longer.select("first", "last", "id"), ["first", "last"]).select("doc", "pos", "id")
        frequent, n_words = longer, n_words + 1
    found = longest[0] if longest else frequent.select("phrase", F.lit(n_words).alias("n_words"), "n_docs")
    for more in longest[1:]:
        found = found.unionByName(more)
    return found
