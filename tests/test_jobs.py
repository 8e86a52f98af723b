"""End-to-end jobs over files: flight reports, the word-pair job with its staging, missing cards."""

from __future__ import annotations

import bz2
import glob
import os

import pytest
from flight_rows import records, short_rows
from pyspark.sql import functions as F
from tallyspark.plans import missing_cards_job as mc
from tallyspark.plans import word_pairs as wp
from tallyspark.sources import staging as st
from tallyspark.sources.files import FLIGHT_FIELDS, read_card_files, read_flight_files

HEADER = ",".join(["Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
                   "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
                   "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
                   "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
                   "LateAircraftDelay"])


def flight_line(year, carrier, delay, origin, dest, tin, tout, cancelled, code):
    f = {k: "NA" for k in FLIGHT_FIELDS}
    f.update(year=year, unique_carrier=carrier, arr_delay=delay, origin=origin, dest=dest,
             taxi_in=tin, taxi_out=tout, cancelled=cancelled, cancellation_code=code)
    return ",".join(f[k] for k in FLIGHT_FIELDS)


def read_kv(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path) as fh:
            out += fh.read().splitlines()
    return out


def test_flight_files_round_trip_through_the_workflow(spark, scratch_dir):
    lines_2000 = [HEADER, flight_line("2000", "AA", "10", "XXX", "YYY", "4", "20", "0", ""),
                  flight_line("2000", "AA", "11", "XXX", "ZZZ", "0", "10", "0", ""),
                  HEADER,
                  flight_line("2000", "BB", "-5", "YYY", "XXX", "6", "8", "0", "NA")]
    lines_2001 = [HEADER, flight_line("2001", "CC", "0", "WWW", "ZZZ", "0", "6", "0", "B"),
                  flight_line("2001", "ML (1)", "60", "VVV", "XXX", "NA", "2", "0", ""),
                  flight_line("2001", "DD", "NA", "XXX", "YYY", "NA", "NA", "1", "B"),
                  flight_line("2001", "DD", "NA", "XXX", "YYY", "NA", "NA", "1", "A")]
    p1 = os.path.join(scratch_dir, "2000.csv.bz2")
    with open(p1, "wb") as fh:
        fh.write(bz2.compress("\r\n".join(lines_2000).encode()))
    p2 = os.path.join(scratch_dir, "2001.csv")
    with open(p2, "w") as fh:
        fh.write("\n".join(lines_2001))
    raw = read_flight_files(spark, [p1, p2])
    assert raw.count() == 10
    out = os.path.join(scratch_dir, "out")
    from tallyspark.plans.flight_workflow import run_flight_workflow

    run_flight_workflow(spark, [p1, p2], out)
    assert read_kv(os.path.join(out, "OnScheduleAirlines")) == [
        "highest\t", "BB\t1.0", "CC\t1.0", "AA\t0.5", "lowest\t", "ML (1)\t0.0", "AA\t0.5", "CC\t1.0"]
    assert read_kv(os.path.join(out, "Cancellations")) == ["Cancellation Code is A: carrier\tThe count is: 1"]
    taxi = read_kv(os.path.join(out, "AirportsTaxiTime"))
    assert taxi[:4] == ["highest\t", "XXX\t12.0", "WWW\t6.0", "YYY\t6.0"] and taxi[-2:] == ["zero data\t", "ZZZ\t0.0"]
    # A rerun replaces the folders.
    run_flight_workflow(spark, [p2], out)
    assert read_kv(os.path.join(out, "Cancellations")) == ["Cancellation Code is A: carrier\tThe count is: 1"]
    assert read_kv(os.path.join(out, "OnScheduleAirlines"))[1] == "CC\t1.0"


def test_word_pair_job_stages_resume_and_refusal(spark, scratch_dir):
    corpus = os.path.join(scratch_dir, "corpus.txt")
    with open(corpus, "w") as fh:
        fh.write("The cat, a cat!\nthe cat sat\nalone\ncat sat on the mat\n")
    root = os.path.join(scratch_dir, "job")
    best = wp.run_word_pair_job(spark, corpus, root, candidates=1000, k=100)
    result = [(r.position, r.word_a, r.word_b) for r in best.orderBy("position").collect()]
    assert result[0][0] == 1
    counts = read_kv(os.path.join(root, "counts"))
    assert "! cat\t4" in counts and "cat sat\t2" in counts
    assert all(line.count("\t") == 1 for line in read_kv(os.path.join(root, "pair_stats")))
    cand = read_kv(os.path.join(root, "candidates"))
    assert cand[0].split("\t")[0] == "2"
    # Saved counts read back to the same counts that were written.
    again = st.read_counts(spark, os.path.join(root, "counts"))
    from tallyspark.operators import text as tx

    written = tx.word_and_pair_counts(wp.read_corpus_lines(spark, corpus))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, written.collect()), key=str)
    stats_back = st.read_pair_stats(spark, os.path.join(root, "pair_stats"))
    assert stats_back.where("count_ab > count_a").count() == 0 and stats_back.count() == 6
    cand_back = st.read_candidates(spark, os.path.join(root, "candidates"))
    assert sorted(map(tuple, cand_back.collect())) == sorted(map(tuple, stats_back.collect()))
    with pytest.raises(FileExistsError):
        wp.run_word_pair_job(spark, corpus, root)
    # Resume from the saved counts alone gives the same result.
    resumed_root = os.path.join(scratch_dir, "resumed")
    lines = wp.read_corpus_lines(spark, corpus)
    wp.write_counts_stage(spark, lines, resumed_root)
    resumed = wp.resume_word_pair_job(spark, resumed_root)
    assert [(r.position, r.word_a, r.word_b) for r in resumed.orderBy("position").collect()] == result


def test_missing_cards_job(spark, scratch_dir):
    deck = os.path.join(scratch_dir, "deck1.txt")
    with open(deck, "w") as fh:
        fh.write("CLUBS\t9\r\nCLUBS\t12\r\nDIAMONDS\t8\r\nSPADES\t7")
    out = os.path.join(scratch_dir, "missing")
    mc.run_missing_cards_job(spark, [deck], out)
    (folder,) = glob.glob(os.path.join(out, "deck=deck1.txt", "path=*"))
    lines = read_kv(folder)
    assert lines == [
        "CLUBS\t1;2;3;4;5;6;7;8;10;11;13",
        "DIAMONDS\t1;2;3;4;5;6;7;9;10;11;12;13",
        "HEARTS\t1;2;3;4;5;6;7;8;9;10;11;12;13",
        "SPADES\t1;2;3;4;5;6;8;9;10;11;12;13",
    ]
    with pytest.raises(FileExistsError):
        mc.run_missing_cards_job(spark, [deck], out)
    # Two decks of one name in different folders stay apart.
    paths = [os.path.join(scratch_dir, folder, "deck.txt") for folder in ("a", "b")]
    for path, line in zip(paths, ("CLUBS\t1", "SPADES\t2")):
        os.makedirs(os.path.dirname(path))
        with open(path, "w") as fh:
            fh.write(line)
    mc.run_missing_cards_job(spark, paths, os.path.join(scratch_dir, "two"))
    written = spark.read.text(os.path.join(scratch_dir, "two")).groupBy("deck", "path").count().collect()
    assert [(r.deck, r["count"]) for r in written] == [("deck.txt", 4), ("deck.txt", 4)]
    assert read_card_files(spark, [deck]).count() == 4


def test_upsert_current_lines_twice_changes_nothing(spark, scratch_dir):
    import datetime as dt

    from tallyspark.plans.loading import upsert_current_lines

    rows = short_rows("2000,AA,50,P,Q,1,1,0,\n2000,AA,5,P,Q,1,1,0,\n2000,BB,1,P,Q,1,1,0,")
    rows[0].update(_line=1, _loaded=dt.datetime(2000, 3, 1))
    rows[1].update(_line=1, _loaded=dt.datetime(2000, 5, 1))
    rows[2].update(_line=2, _loaded=dt.datetime(2000, 3, 2))
    first = records(spark, rows[:1] + rows[2:])
    later = records(spark, rows[1:2])
    v1 = upsert_current_lines(spark, first, None, os.path.join(scratch_dir, "v1"))
    v2 = upsert_current_lines(spark, later, os.path.join(scratch_dir, "v1"), os.path.join(scratch_dir, "v2"))
    v3 = upsert_current_lines(spark, later, os.path.join(scratch_dir, "v2"), os.path.join(scratch_dir, "v3"))
    assert sorted((r.line_no, r.arr_delay) for r in v1.collect()) == [(1, "50"), (2, "1")]
    assert sorted((r.line_no, r.arr_delay) for r in v2.collect()) == [(1, "5"), (2, "1")]
    assert sorted(map(tuple, v3.collect())) == sorted(map(tuple, v2.collect()))


def test_progressive_workflow_writes_a_folder_per_prefix(spark, scratch_dir):
    from tallyspark.plans.flight_workflow import write_progressive_reports

    df = records(spark, short_rows("2000,AA,5,P,Q,1,1,0,\n2002,BB,50,P,Q,1,1,1,B"))
    out = os.path.join(scratch_dir, "prog")
    write_progressive_reports(df, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("through_year=")) == [
        "through_year=2000", "through_year=2001", "through_year=2002"]
    lines = read_kv(os.path.join(out, "through_year=2001", "report=Cancellations"))
    assert lines == ["There is no the most common reason for flight cancellations.\t"]
    lines = read_kv(os.path.join(out, "through_year=2002", "report=OnScheduleAirlines"))
    assert lines == ["highest\t", "AA\t1.0", "BB\t0.0", "lowest\t", "BB\t0.0", "AA\t1.0"]


def test_card_file_with_a_bad_rank_fails_the_read(spark, scratch_dir):
    # Made-up deck file whose second line holds a rank that is not a number.
    deck = os.path.join(scratch_dir, "bad.txt")
    with open(deck, "w") as fh:
        fh.write("CLUBS\t9\nCLUBS\tten\n")
    with pytest.raises(Exception):
        read_card_files(spark, [deck]).collect()


def test_invalid_card_lines_go_to_quarantine(spark, scratch_dir):
    # Made-up deck file with one unknown suit and one rank out of range.
    deck = os.path.join(scratch_dir, "deck2.txt")
    with open(deck, "w") as fh:
        fh.write("CLUBS\t9\nJOKER\t1\nHEARTS\t14\n")
    quarantine = os.path.join(scratch_dir, "quarantine")
    mc.run_missing_cards_job(spark, [deck], os.path.join(scratch_dir, "out"), quarantine)
    rows = sorted((r.suit, r.rank, r.problem) for r in spark.read.parquet(quarantine).collect())
    assert rows == [("HEARTS", 14, "rank"), ("JOKER", 1, "suit")]


def test_classifier_job_saves_model_and_scores(spark, scratch_dir):
    from tallyspark.plans.classifier import OnTimeModel, labelled_flights, train_on_time_classifier
    from tallyspark.sources.tables import flight_records

    recs = flight_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    model_path, scores_path = os.path.join(scratch_dir, "model"), os.path.join(scratch_dir, "scores")
    metrics = train_on_time_classifier(recs, model_path, scores_path).first()
    scores = spark.read.parquet(scores_path)
    assert scores.count() == metrics.n_test > 0
    assert scores.where("score < 0 OR score > 1").count() == 0
    assert metrics.auc >= metrics.baseline_auc
    test = labelled_flights(recs).where("year_i >= 2007")
    again = OnTimeModel.load(spark, model_path).score(test).groupBy("source_file", "line_no", "loaded_at").agg(F.max("score").alias("again"))
    assert scores.join(again, ["source_file", "line_no", "loaded_at"]).where("abs(score - again) < 1e-9").count() == metrics.n_test


def test_warehouse_load_twice_leaves_all_tables_unchanged(spark, scratch_dir):
    from tallyspark.operators.warehouse import flight_warehouse
    from tallyspark.plans.loading import load_flight_warehouse

    rows = [
        {"year": "1999", "month": "2", "day_of_month": "30", "unique_carrier": "AA", "origin": "P", "dest": "Q"},
        {"year": "2005", "month": "2", "day_of_month": "28", "unique_carrier": "AA", "origin": "Q", "dest": "Z"},
        {"year": "2005", "unique_carrier": "BB", "origin": "P", "dest": "P"},
        {"year": "2005", "unique_carrier": "AA", "_line": 9},
        {"year": "2005", "unique_carrier": "AA", "_line": 9, "distance": "far"},
        {"year": "NA", "unique_carrier": "AA", "origin": "P", "dest": "P"},
    ]
    df = records(spark, rows + rows[:1])
    # Made-up carriers: one code passed from one airline to another, and two names in the same years.
    carriers = spark.createDataFrame(
        [("AA", "Old Air (1990 - 2000)"), ("AA", "New Air (2001 - )"), ("AA", "Newer Air (2004 - 2005)")], "code string, description string"
    )
    airports = spark.createDataFrame([("P", "TX"), ("Q", None)], "iata string, state string")
    got = {r.line_no: r for r in flight_warehouse(df, carriers, airports).collect()}
    # The latest version of line 9 is unreadable, so the line is left out.
    assert sorted(got) == [1, 2, 3, 6, 7]
    assert [got[i].carrier_name for i in (1, 2, 3, 6)] == ["Old Air (1990 - 2000)", "New Air (2001 - )", None, None]
    assert [str(got[i].flight_date) for i in (1, 2, 3)] == ["None", "2005-02-28", "None"]
    assert [(got[i].origin_state, got[i].dest_state) for i in (1, 2, 3)] == [("TX", None), (None, None), ("TX", "TX")]

    def load():
        load_flight_warehouse(df, carriers, airports, scratch_dir)
        tables = [spark.read.parquet(os.path.join(scratch_dir, name)) for name in ("flights", "quarantine", "unmatched_codes")]
        return [sorted(map(str, t.collect())) for t in tables]

    first = load()
    assert [len(t) for t in first] == [5, 1, 3]
    assert load() == first
    codes = spark.read.parquet(os.path.join(scratch_dir, "unmatched_codes"))
    assert sorted(map(tuple, codes.select("kind", "code", "year").collect(), ), key=str) == [("airport", "Z", 2005), ("carrier", "AA", None), ("carrier", "BB", 2005)]
