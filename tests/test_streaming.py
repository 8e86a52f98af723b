"""Streaming jobs: restarts neither lose nor double-count, and final results equal batch results."""

from __future__ import annotations

import datetime as dt
import os

from flight_rows import records, short_rows
from pyspark.sql import functions as F
from tallyspark.operators import text as tx
from tallyspark.streaming import word_pairs as sw


def deliveries(spark, start_hour, text, copies=()):
    rows = short_rows(text)
    for i, r in enumerate(rows):
        r.update(_file="2000_000.csv.bz2", _line=start_hour + i, _loaded=dt.datetime(2000, 1, 1) + dt.timedelta(hours=start_hour + i))
    rows += [dict(rows[i]) for i in copies]
    return records(spark, rows)


def test_pair_counts_stream_equals_batch(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate(["aa bb aa bb", "bb cc", "cc aa bb", "dd", None, "ee ff ee"], start=1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    landing = os.path.join(scratch_dir, "landing")
    df.where("doc_id <= 3").coalesce(1).write.parquet(os.path.join(landing, "a"))
    root = os.path.join(scratch_dir, "job")
    sw.PairCounts(spark, root).add(sw.read_corpus_stream(spark, os.path.join(landing, "*"), df.schema))
    df.where("doc_id > 3").coalesce(1).write.parquet(os.path.join(landing, "b"))
    sw.PairCounts(spark, root).add(sw.read_corpus_stream(spark, os.path.join(landing, "*"), df.schema))
    got = sorted(map(tuple, sw.PairCounts(spark, root).current().collect()))
    assert got == sorted(map(tuple, tx.pair_counts(df).collect()))


def test_a_batch_of_one_file_is_counted_by_all_task_slots(spark, scratch_dir, monkeypatch):
    df = spark.createDataFrame([(i, "aa bb") for i in range(50)], "doc_id bigint, text string")
    df.coalesce(1).write.parquet(os.path.join(scratch_dir, "landing", "a"))
    tasks, count = [], tx.pair_counts
    monkeypatch.setattr(tx, "pair_counts", lambda batch: tasks.append(batch.rdd.getNumPartitions()) or count(batch))
    counts = sw.PairCounts(spark, os.path.join(scratch_dir, "job"))
    counts.add(sw.read_corpus_stream(spark, os.path.join(scratch_dir, "landing", "*"), df.schema))
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_compaction_between_batches_neither_loses_nor_repeats_counts(spark, scratch_dir):
    df = spark.createDataFrame([(1, "aa bb aa"), (2, "aa bb"), (3, None), (4, "bb aa bb")], "doc_id bigint, text string")
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "job")
    counts = sw.PairCounts(spark, root)
    assert counts.current().count() == 0

    def land(doc_id):
        df.where(F.col("doc_id") == doc_id).coalesce(1).write.parquet(os.path.join(landing, str(doc_id)))
        counts.add(sw.read_corpus_stream(spark, os.path.join(landing, "*"), df.schema))

    def totals(store):
        return sorted(map(tuple, store.current().collect()))

    land(1)
    land(2)
    # Totals whose write never finished, as a stopped compaction leaves them.
    os.makedirs(os.path.join(root, "totals", "000000000001-stopped"))
    before = totals(counts)
    counts.compact()
    assert totals(counts) == before == [("aa", "bb", 2), ("bb", "aa", 1)]
    assert os.listdir(os.path.join(root, "partials")) == []
    land(3)
    land(4)
    # Another run of the job folds what it finds, but removes nothing that it did not write.
    later = sw.PairCounts(spark, root)
    later.compact()
    assert len(os.listdir(os.path.join(root, "partials"))) == 2
    saved = sorted(os.listdir(os.path.join(root, "totals")))
    later.compact()
    assert sorted(os.listdir(os.path.join(root, "totals"))) == saved
    assert totals(later) == totals(counts) == sorted(map(tuple, tx.pair_counts(df).collect()))


def test_compacted_totals_are_not_summed_again(spark, scratch_dir):
    df = spark.createDataFrame([(1, "aa bb aa")], "doc_id bigint, text string")
    df.write.parquet(os.path.join(scratch_dir, "landing", "a"))
    counts = sw.PairCounts(spark, os.path.join(scratch_dir, "job"))
    counts.add(sw.read_corpus_stream(spark, os.path.join(scratch_dir, "landing", "*"), df.schema))
    counts.compact()
    assert "Exchange" not in counts.current()._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.current().collect())) == [("aa", "bb", 1), ("bb", "aa", 1)]
