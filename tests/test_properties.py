"""Properties over the sf0.01 tables: prefixes equal batch answers, sketches within bounds, exact rank scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import flight_stats as fs
from tallyspark.operators import flights as fl
from tallyspark.operators import network as nw
from tallyspark.operators import text as tx
from tallyspark.plans import flight_reports as fr
from tallyspark.plans import progressive as pg
from tallyspark.sources.tables import flight_records, wiki_lines


@pytest.fixture(scope="module")
def recs(spark, sf001):
    return flight_records(spark, sf001)


def test_each_prefix_equals_the_batch_reports(recs):
    prog = pg.progressive_flight_reports(recs).cache()
    for year in [1987, 1995, 2003, 2008]:
        batch = fr.flight_reports(fr.rows_in_years(recs, None, year))
        got = prog.where(F.col("through_year") == year).drop("through_year")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect())), year


def test_yearly_reports_equal_single_year_batches(recs):
    yearly = fr.yearly_flight_reports(recs)
    for year in [1990, 2004]:
        batch = fr.flight_reports(fr.rows_in_years(recs, year, year))
        got = yearly.where(F.col("year") == year).drop("year")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_rollup_levels_add_up(recs):
    r = fs.on_time_rollup_carrier_year(recs)
    totals = {row.level: row.n for row in r.groupBy("level").agg(F.sum("n_flights").alias("n")).collect()}
    assert totals["carrier"] == totals["year"] == totals["carrier_year"] == totals["all"]


def _rank_error_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_percentile_sketches_within_rank_error(recs):
    legs = fl.taxi_legs(recs).groupBy("airport").agg(F.collect_list("minutes").alias("m")).collect()
    exact = {r.airport: r.m for r in legs}
    for r in fs.approx_taxi_percentiles_by_airport(recs).collect():
        assert r.n_legs == len(exact[r.airport])
        assert _rank_error_ok(exact[r.airport], 0.5, r.p50)
        assert _rank_error_ok(exact[r.airport], 0.9, r.p90)


def test_distinct_tail_estimates_within_five_percent(recs):
    exact = (
        fl.with_year(recs)
        .where(F.col("unique_carrier").isNotNull() & F.col("tail_num").isNotNull() & ~F.col("tail_num").isin("NA", "0") & (F.trim("tail_num") != ""))
        .groupBy(F.col("year_i").alias("year"), F.col("unique_carrier").alias("carrier"))
        .agg(F.count_distinct("tail_num").alias("n"))
    )
    got = fs.approx_distinct_tail_numbers(recs).join(exact, ["year", "carrier"], "full_outer").collect()
    assert got
    for r in got:
        assert abs(r.n_tails_est - r.n) <= 0.05 * r.n


def test_distinct_word_estimates_within_two_percent(spark, sf001):
    lines = wiki_lines(spark, sf001)
    est = tx.approx_distinct_words(lines).first()
    stats = tx.corpus_statistics(lines).first()
    assert abs(est.n_words_est - stats.n_distinct_words) <= 0.02 * stats.n_distinct_words
    all_pairs = tx.adjacent_pairs(lines).select("word_a", "word_b").distinct().count()
    assert abs(est.n_pairs_est - all_pairs) <= 0.02 * all_pairs


def test_route_rank_matches_dense_solution(recs):
    got = {r.airport: r.score for r in nw.airport_route_rank(recs).collect()}
    edges, nodes = nw.route_graph(recs)
    names = sorted(r.airport for r in nodes.collect())
    idx = {a: i for i, a in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for e in edges.collect():
        m[idx[e.dst], idx[e.src]] = e.p
    dangling = np.array([1.0 if m[:, j].sum() == 0 else 0.0 for j in range(n)])
    # Solve r = 0.15/N + 0.85 (M r + (dangling . r)/N) exactly.
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    exact = exact / exact.sum()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for a_name, i in idx.items():
        assert abs(got[a_name] - exact[i]) <= 1e-3 * exact[i]


def test_no_python_functions_in_report_plans(recs):
    plan = fr.flight_reports(recs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_avoids_a_global_sort(spark, sf001):
    df = tx.top_words(tx.word_counts(wiki_lines(spark, sf001)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_pair_count_laws(spark, sf001):
    lines = wiki_lines(spark, sf001)
    stats = tx.pair_stats(tx.pair_counts(lines), tx.word_counts(lines))
    assert stats.count() == tx.pair_counts(lines).count()
    assert stats.where(F.col("count_ab") > F.col("count_a")).count() == 0
    sums = stats.groupBy("word_a").agg(F.sum(F.col("count_ab") / F.col("count_a")).alias("p"))
    assert sums.where(F.col("p") > 1 + 1e-9).count() == 0


def test_classifier_is_at_least_as_good_as_the_carrier_rate(recs):
    from tallyspark.plans.classifier import on_time_classifier

    r = on_time_classifier(recs).first()
    assert r.n_train > 0 and r.n_test > 0
    assert r.auc >= r.baseline_auc


def test_classifier_keeps_only_the_fields_that_it_uses(recs):
    from tallyspark.plans.classifier import labelled_flights

    kept = labelled_flights(recs).columns
    assert {"label", "fold", "year_i", "distance_i", "k_route"} <= set(kept)
    assert not {"tail_num", "dep_time", "cancelled", "late_aircraft_delay"} & set(kept)
