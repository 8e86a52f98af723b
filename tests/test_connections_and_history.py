"""Itineraries, phrases, communities, fleets, change points, histories and alerts on small literal inputs."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict
from datetime import datetime

import pytest
from flight_rows import records
from pyspark.sql import functions as F

from tallyspark.operators.change_points import best_runs, on_time_change_points
from tallyspark.operators.communities import route_communities
from tallyspark.operators.connections import missed_connections
from tallyspark.operators.itineraries import earliest_arrivals
from tallyspark.operators.phrases import frequent_phrases
from tallyspark.plans.history import FlightLineHistory
from tallyspark.plans.next_word import predict_next_words, train_next_word_model

LEG = (
    "leg_id long, year int, month int, day_of_month int, tail_num string, origin string, dest string, "
    "crs_dep_time int, crs_arr_time int, dep_delay int, arr_delay int"
)


def legs(spark, rows):
    return spark.createDataFrame([(i, 2001, 5, *row) for i, row in enumerate(rows, 1)], LEG)


def test_more_legs_count_only_if_they_arrive_earlier(spark):
    flown = [("A", "C", 800, 1800), ("A", "B", 800, 900), ("B", "C", 900, 1200), ("B", "D", 930, 1000), ("D", "C", 1000, 1100), ("C", "A", 1300, 1400), ("C", "B", 2300, 100)]
    rows = [(1, "N1", *leg, 0, 0) for leg in flown] + [(2, "N1", "B", "C", 900, 1200, 0, 0)]
    found = {(r.day_of_month, r.origin, r.dest, r.n_legs): r.arr_time for r in earliest_arrivals(legs(spark, rows)).collect()}
    assert found == {
        (1, "A", "C", 1): 1800, (1, "A", "C", 2): 1200, (1, "A", "C", 3): 1100, (1, "A", "B", 1): 900, (1, "A", "D", 2): 1000,
        (1, "B", "C", 1): 1200, (1, "B", "C", 2): 1100, (1, "B", "D", 1): 1000, (1, "D", "C", 1): 1100, (1, "C", "A", 1): 1400,
        (1, "B", "A", 2): 1400, (1, "D", "A", 2): 1400, (2, "B", "C", 1): 1200,
    }


def test_arrivals_on_the_way_are_not_shuffled(spark):
    found = earliest_arrivals(legs(spark, [(1, "N1", "A", "B", 800, 900, 0, 0), (1, "N1", "B", "C", 900, 1200, 0, 0)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(day") == plan.count("Exchange") == 1


def test_phrases_equal_a_plain_count(spark):
    # Made-up documents over few words, so that long sequences repeat.
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["aa", "bb", "cc", "dd"]) for _ in range(pick.randrange(30))) for _ in range(40)]
    texts += ["one two three four five six seven"] * 3 + [f"x{c}x one two three four five six" for c in "abcdef"]
    holders = defaultdict(set)
    for t in set(texts):
        words = t.split()
        for a, b in itertools.combinations(range(len(words) + 1), 2):
            if b - a > 1:
                holders[tuple(words[a:b])].add(t)
    frequent = {p for p, docs in holders.items() if len(docs) >= 6}
    inner = {part for p in frequent for part in (p[1:], p[:-1])}
    want = {(" ".join(p), len(p), len(holders[p])) for p in frequent - inner}
    df = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    assert {tuple(r) for r in frequent_phrases(df, 6).collect()} == want and max(n for _, n, _ in want) == 6


def test_places_of_phrases_hold_numbers_instead_of_words(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("tallyspark.operators.phrases.cut_lineage", lambda places: stored.append(places.columns) or places)
    df = spark.createDataFrame([(1, "aa bb cc"), (2, "aa bb cc dd")], "doc_id long, text string")
    assert [tuple(r) for r in frequent_phrases(df, 2).collect()] == [("aa bb cc", 3, 2)]
    assert stored and all(columns == ["doc", "pos", "id"] for columns in stored)


def test_communities_follow_the_flights(spark):
    groups = ["ABCD", "EFGH", "IJK"]
    routes = [(a, b, 9) for g in groups for a, b in itertools.combinations(g, 2)] + [("A", "E", 2), ("H", "I", 2), ("K", "D", 1), ("A", "A", 50)]
    rows = [{"origin": a, "dest": b} for a, b, n in routes for _ in range(n)]
    found = {r.airport: r.community for r in route_communities(records(spark, rows)).collect()}
    assert found == {airport: g[0] for g in groups for airport in g}


def test_cuts_equal_the_best_of_all_cuts():
    pick = random.Random(5)
    for _ in range(60):
        rates = [round(pick.choice([0.6, 0.8]) + pick.random() / 10, 2) for _ in range(pick.randrange(1, 9))]
        cuts = []
        for inner in itertools.chain.from_iterable(itertools.combinations(range(1, len(rates)), k) for k in range(len(rates))):
            bounds = [0, *inner, len(rates)]
            runs = list(zip(bounds, bounds[1:]))
            cost = sum(0.01 + sum((x - sum(rates[a:b]) / (b - a)) ** 2 for x in rates[a:b]) for a, b in runs)
            cuts.append((round(cost, 9), len(runs), [a for a, _ in runs[::-1]], runs))
        assert best_runs(rates) == [(a, b - 1) for a, b in min(cuts)[3]]


def test_change_points_skip_years_without_a_rate(spark):
    rates = [("X", 2000, 0.9), ("X", 2001, None), ("X", 2002, 0.9), ("X", 2003, 0.5), ("Y", 2000, 0.4)]
    found = on_time_change_points(spark.createDataFrame(rates, "carrier string, year int, on_time_rate double")).collect()
    rows = sorted((r.carrier, r.from_year, r.to_year, round(r.mean_rate, 6), r.change and round(r.change, 6)) for r in found)
    assert [r[:4] for r in rows] == [("X", 2000, 2002, 0.9), ("X", 2003, 2003, 0.5), ("Y", 2000, 2000, 0.4)]


def test_history_is_the_same_for_any_order_of_deliveries(spark, scratch_dir):
    day = lambda n: datetime(2001, 1, n)
    versions = [("2000_1", 1, 3, "a"), ("2000_1", 1, 9, "b"), ("2000_1", 1, 5, "late"), ("2000_1", 2, 3, "c"), ("2001_1", 1, 4, "d")]
    rows = records(spark, [{"_file": f, "_line": n, "_loaded": day(d), "arr_delay": v} for f, n, d, v in versions + versions[:1]])
    history = FlightLineHistory(spark, os.path.join(scratch_dir, "history"), rows.schema)
    assert history.rows().isEmpty()
    for values in (["a", "c"], ["b", "d"], ["late"], ["a", "b", "late", "c", "d"]):
        history.merge(rows.where(F.col("arr_delay").isin(values)))
    found = {(r.arr_delay, r.valid_to) for r in history.rows().collect()}
    assert found == {("a", day(5)), ("late", day(9)), ("b", None), ("c", None), ("d", None)}
    assert history.rows().count() == 5 and len(os.listdir(history.root)) == 3  # the last merge brought nothing new
    assert {r.arr_delay for r in history.as_of(day(5)).collect()} == {"late", "c", "d"}


def test_saved_next_words_and_their_share(spark, scratch_dir):
    texts = [(1, "aa bb aa bb aa cc"), (2, "dd ee"), (10, "aa bb cc aa aa cc zz yy")]
    path = os.path.join(scratch_dir, "model")
    # Held out: aa-bb is right; bb-cc, cc-aa, aa-aa, aa-cc, cc-zz and zz-yy are not.
    assert train_next_word_model(spark.createDataFrame(texts, "doc_id long, text string"), path) == pytest.approx(1 / 7)
    asked = spark.createDataFrame([("aa",), ("dd",), ("zz",)], "word string")
    assert {r.word: r.next_word for r in predict_next_words(asked, spark.read.parquet(path)).collect()} == {"aa": "bb", "dd": "ee", "zz": None}


def test_connections_shuffle_legs_before_they_are_entered_in_spans(spark):
    plan = missed_connections(legs(spark, [(1, "N1", "A", "B", 800, 900, 0, 0)]))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange" in line]
    assert dealt and not any("same_tail" in line for line in dealt)
