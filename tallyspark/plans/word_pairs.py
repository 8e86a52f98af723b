"""The word-pair job: from corpus lines to the 100 best relative frequencies.

Stages, each written to its own folder under the output root:

1. ``counts``: word and adjacent-pair counts from one pass over the corpus.
2. ``pair_stats``: each pair with the count of its first word.
3. ``candidates``: the 1,000 most frequent pairs.
4. ``result``: the 100 best scores among the candidates, in rank order.

Each stage reads the previous stage's written output, so a stage's lineage
ends at a file, and a job stopped part way can be resumed: stages whose output
already exists (its commit marker is present) are skipped, and a stage cut
off mid-write is redone. A fresh run refuses an existing output root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import text as tx
from tallyspark.sources import staging as st
from tallyspark.sources.files import path_exists, stage_complete

COUNTS = "counts"
PAIR_STATS = "pair_stats"
CANDIDATES = "candidates"
RESULT = "result"


def read_corpus_lines(spark: SparkSession, paths: list[str] | str, line_sep: str | None = None) -> DataFrame:
    """One record per line of the given files or folders, as a ``text`` column.

    By default a line ends at a newline, a carriage return or both; pass
    ``line_sep="\n"`` to keep carriage returns inside the lines.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return reader.text(paths).withColumnRenamed("value", "text")


def _stage(spark: SparkSession, root: str, name: str) -> tuple[str, bool]:
    path = os.path.join(root, name)
    return path, stage_complete(spark, path)


def finish_from_counts(spark: SparkSession, output_root: str, candidates: int = tx.CANDIDATES, k: int = tx.TOP) -> DataFrame:
    """Run the stages after counting, skipping those whose output exists; return the result."""
    counts_path, _ = _stage(spark, output_root, COUNTS)
    stats_path, stats_done = _stage(spark, output_root, PAIR_STATS)
    cand_path, cand_done = _stage(spark, output_root, CANDIDATES)
    result_path, result_done = _stage(spark, output_root, RESULT)

    if not result_done:
        if not cand_done:
            if not stats_done:
                counts = st.read_counts(spark, counts_path)
                stats = tx.pair_stats(tx.pair_counts_from(counts), tx.word_counts_from(counts))
                st.write_pair_stats(stats, stats_path, mode="overwrite")
            stats = st.read_pair_stats(spark, stats_path)
            cand = tx.top_k(stats, tx.pair_order(), candidates)
            st.write_candidates(cand, cand_path, mode="overwrite")
        cand = st.read_candidates(spark, cand_path)
        scored = cand.select("word_a", "word_b", tx.score("count_ab", "count_a").alias("rel_freq"))
        best = tx.top_k(scored, [F.col("rel_freq").desc(), F.col("word_a").asc(), F.col("word_b").asc()], k)
        st.write_result(best, result_path, mode="overwrite")
    return st.read_result(spark, result_path)


def write_counts_stage(spark: SparkSession, lines: DataFrame, output_root: str) -> str:
    """Stage 1: write word and pair counts unless they exist; returns the folder."""
    counts_path, done = _stage(spark, output_root, COUNTS)
    if not done:
        st.write_counts(tx.word_and_pair_counts(lines), counts_path, mode="overwrite")
    return counts_path


def run_word_pair_job(
    spark: SparkSession,
    input_paths: list[str] | str,
    output_root: str,
    candidates: int = tx.CANDIDATES,
    k: int = tx.TOP,
) -> DataFrame:
    """Fresh run from text files; refuses an existing output root."""
    if path_exists(spark, output_root):
        raise FileExistsError(f"output folder already exists: {output_root}")
    return run_word_pair_stages(spark, read_corpus_lines(spark, input_paths), output_root, candidates, k)


def run_word_pair_stages(
    spark: SparkSession, lines: DataFrame, output_root: str, candidates: int = tx.CANDIDATES, k: int = tx.TOP
) -> DataFrame:
    """All stages over a DataFrame of lines, skipping stages already written."""
    write_counts_stage(spark, lines, output_root)
    return finish_from_counts(spark, output_root, candidates, k)


def resume_word_pair_job(
    spark: SparkSession, output_root: str, candidates: int = tx.CANDIDATES, k: int = tx.TOP
) -> DataFrame:
    """Restart after a stop: read the saved counts and finish the remaining stages."""
    counts_path, done = _stage(spark, output_root, COUNTS)
    if not done:
        raise FileNotFoundError(f"no saved counts to resume from: {counts_path}")
    return finish_from_counts(spark, output_root, candidates, k)
