"""Missed connections and words used alike, on small literal inputs."""

from __future__ import annotations

import random

from tallyspark.operators import similar_words as sw
from tallyspark.operators.connections import missed_connections

LEG = "year int, month int, day_of_month int, tail_num string, origin string, dest string, crs_dep_time int, crs_arr_time int, dep_delay int, arr_delay int"


def test_connections_are_counted_within_their_limits(spark):
    day = (2001, 5, 1)
    legs = [
        (*day, "N1", "A", "H", 900, 1000, 0, 31),
        (*day, "N2", "H", "B", 1029, 1200, 0, 0),  # a minute too soon
        (*day, "N3", "H", "B", 1030, 1200, 0, 0),  # missed by a minute
        (*day, "N4", "H", "C", 1030, 1200, 1, 0),  # leaves as the first arrives
        (*day, "N5", "H", "B", 1200, 1300, -90, 0),  # left early
        (*day, "N6", "H", "B", 1201, 1300, 0, 0),  # a minute too late
        (*day, "N7", "H", "A", 1100, 1300, 0, 0),  # back again
        (*day, "N1", "H", "B", 1100, 1300, 0, 0),  # the same aircraft
        (*day, "N1", "H", "A", 1100, 1300, 0, 0),  # both
        (*day, "N8", "H", "B", 1100, 1300, None, None),
        (*day, None, "H", "B", 1100, 1300, 0, 0),
        (*day, "N9", "H", None, 1100, 1300, 0, 0),
        (2001, 5, 2, "N3", "H", "B", 1030, 1200, 0, 0),
        (2002, 5, 1, "N1", "A", "H", 2300, 10, 0, 0),  # lands after midnight
        (2002, 5, 1, "N2", "H", "B", 45, 200, 0, 0),
    ]
    assert [tuple(r) for r in missed_connections(spark.createDataFrame(legs, LEG)).collect()] == [("H", 2001, 3, 2, 2 / 3)]
    assert missed_connections(spark.createDataFrame([], LEG)).count() == 0


def test_similar_words_do_not_depend_on_blocks(spark, monkeypatch):
    # Made-up lines in which cats and dogs are followed by the same words.
    pick = random.Random(5)
    texts = [f"{pick.choice(['cat', 'dog'])} {pick.choice(['eats', 'sleeps', 'runs'])}" for _ in range(200)]
    texts += [f"{pick.choice(['red', 'green', 'blue'])} {pick.choice(['paint', 'door', 'eats'])} {pick.choice(['dries', 'opens'])}" for _ in range(200)]
    lines = spark.createDataFrame([(t,) for t in [*texts, None, "", "alone"]], "text string")
    whole = {tuple(r) for r in sw.similar_words(lines).collect()}
    assert {(r[0], r[2]) for r in whole if r[1] == 1} >= {("cat", "dog"), ("dog", "cat")}
    monkeypatch.setattr(sw, "BLOCK_WORDS", 2)
    assert {tuple(r) for r in sw.similar_words(lines, group_rows=3).collect()} == whole
    assert sw.similar_words(lines.limit(0)).count() == 0
