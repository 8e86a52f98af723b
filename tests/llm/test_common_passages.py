"""Passages that stand in very many documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.llm.repeats import _split_hot_anchors


def test_pieces_of_a_frequent_anchor_never_meet(spark):
    passage = bytes(range(100)) * 4
    rows = [(1, i, 0, 3, 1, bytes([i]) + passage + bytes([i])) for i in range(50)] + [(2, 0, 0, 1, 2, passage)]
    pieces = spark.createDataFrame(rows, "anchor long, content long, lead int, starts int, copies long, piece binary")
    rest, runs = _split_hot_anchors(pieces, 400, 3)
    assert rest.groupBy("anchor").count().where(F.col("count") > 3).isEmpty() and rest.count() == 1
    assert sorted(map(tuple, runs.collect())) == [(1, i, 1, 1) for i in range(50)]
