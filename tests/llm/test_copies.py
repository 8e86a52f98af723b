"""Copies of documents that share an id or have none."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.llm.simhash import drop_near_duplicates, near_duplicate_groups, similar_fingerprints


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b c d e f")] * 3 + [(None, "g h i j k l")] * 2 + [(None, "m n o p q r"), (5, "m n o p q r"), (6, "s t u v w x"), (6, "y z 1 2 3 4")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        ("a b c d e f", 1), ("g h i j k l", None), ("m n o p q r", 5), ("s t u v w x", 6), ("y z 1 2 3 4", 6)
    ]


def test_candidates_are_not_gathered_on_the_driver(spark):
    # The 64 variants of each fingerprint are many times the size that Spark estimates for them.
    pairs = similar_fingerprints(spark.range(1000).select((F.col("id") * 1_000_003).alias("fingerprint")), 4)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_rows_of_copies_are_not_gathered_on_the_driver(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a b c d e f").alias("text"))
    groups = near_duplicate_groups(docs)
    # The first join below the result is the one that holds a row for each document.
    joins = [line for line in groups._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]
    assert {r.component_id for r in groups.collect()} == {0}
