"""Text layouts of the word-pair job's staging outputs, written and read back.

``counts``      ``! A<TAB>n`` for a word, ``A B<TAB>n`` for a pair
``pair_stats``  ``A B<TAB>count_ab count_a``
``candidates``  ``count_ab<TAB>A B count_a``
``result``      ``score<TAB>A B``, in rank order

Words never hold blanks, tabs or ``!`` (normalization deletes them), so each
layout splits unambiguously. Readers return typed columns; the result reader
skips lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.text import PAIR, WORD

WORD_MARK = "!"


def _write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    lines.select(F.col("line").alias("value")).write.mode(mode).text(path)


def write_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write tagged word and pair counts (kind, word_a, word_b, n)."""
    key = F.when(F.col("kind") == WORD, F.concat(F.lit(WORD_MARK + " "), "word_a")).otherwise(
        F.concat_ws(" ", "word_a", "word_b")
    )
    _write_lines(counts.select(F.concat(key, F.lit("\t"), F.col("n").cast("string")).alias("line")), path, mode)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read count lines back as (kind, word_a, word_b, n)."""
    raw = spark.read.text(path)
    parts = F.split("value", "\t")
    key = F.split(F.get(parts, 0), " ")
    first = F.get(key, 0)
    is_word = first == F.lit(WORD_MARK)
    return raw.select(
        F.when(is_word, F.lit(WORD)).otherwise(F.lit(PAIR)).alias("kind"),
        F.when(is_word, F.get(key, 1)).otherwise(first).alias("word_a"),
        F.when(is_word, F.lit(None).cast("string")).otherwise(F.get(key, 1)).alias("word_b"),
        F.get(parts, 1).cast("bigint").alias("n"),
    )


def write_pair_stats(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    line = F.concat_ws("\t", F.concat_ws(" ", "word_a", "word_b"), F.concat_ws(" ", F.col("count_ab").cast("string"), F.col("count_a").cast("string")))
    _write_lines(stats.select(line.alias("line")), path, mode)


def read_pair_stats(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path)
    parts = F.split("value", "\t")
    key = F.split(F.get(parts, 0), " ")
    vals = F.split(F.get(parts, 1), " ")
    return raw.select(
        F.get(key, 0).alias("word_a"),
        F.get(key, 1).alias("word_b"),
        F.get(vals, 0).cast("bigint").alias("count_ab"),
        F.get(vals, 1).cast("bigint").alias("count_a"),
    )


def write_candidates(cand: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ranked candidates in rank order as one file."""
    line = F.concat(
        F.col("count_ab").cast("string"), F.lit("\t"), F.concat_ws(" ", "word_a", "word_b", F.col("count_a").cast("string"))
    )
    ordered = cand.select("position", line.alias("line")).repartition(1).sortWithinPartitions("position")
    _write_lines(ordered, path, mode)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path)
    parts = F.split("value", "\t")
    rest = F.split(F.get(parts, 1), " ")
    return raw.select(
        F.get(rest, 0).alias("word_a"),
        F.get(rest, 1).alias("word_b"),
        F.get(parts, 0).cast("bigint").alias("count_ab"),
        F.get(rest, 2).cast("bigint").alias("count_a"),
    )


def write_result(best: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``score<TAB>A B`` lines in rank order as one file."""
    line = F.concat(F.col("rel_freq").cast("string"), F.lit("\t"), F.concat_ws(" ", "word_a", "word_b"))
    ordered = best.select("position", line.alias("line")).repartition(1).sortWithinPartitions("position")
    _write_lines(ordered, path, mode)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read result lines back as (position, rel_freq, word_a, word_b); malformed lines are skipped.

    Positions follow the order of the lines in the file.
    """
    raw = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("_order"))
    parts = F.split("value", "\t")
    pair = F.split(F.get(parts, 1), " ")
    typed = raw.select(
        "_order",
        F.get(parts, 0).try_cast("float").alias("rel_freq"),
        F.get(pair, 0).alias("word_a"),
        F.get(pair, 1).alias("word_b"),
    ).where(F.col("rel_freq").isNotNull() & F.col("word_a").isNotNull() & F.col("word_b").isNotNull())
    from pyspark.sql import Window

    # The result holds at most the final top-k lines, written as one file.
    return typed.select(
        F.row_number().over(Window.orderBy("_order")).alias("position"), "rel_freq", "word_a", "word_b"
    )
