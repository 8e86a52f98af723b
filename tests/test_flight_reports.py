"""Flight reports on small hand-made tables whose answers follow from the rules."""

from __future__ import annotations

import pytest
from flight_rows import HEADER, records, short_rows

from tallyspark.operators import flights as fl
from tallyspark.operators import reports as rp
from tallyspark.plans import flight_reports as fr
from tallyspark.plans import progressive as pg

SMALL = """
2000,AA,10,XXX,YYY,4,20,0,
2000,AA,11,XXX,ZZZ,0,10,0,
2000,BB,-5,YYY,XXX,6,8,0,NA
2001,CC,0,WWW,ZZZ,0,6,0,B
2001,ML (1),60,VVV,XXX,NA,2,0,
2001,DD,NA,XXX,YYY,NA,NA,1,B
2001,DD,NA,XXX,YYY,NA,NA,1,A
2001,DD,NA,XXX,YYY,NA,NA,1,
2001,DD,NA,XXX,YYY,NA,NA,1,NA
"""


def lines(df):
    return [(r["key"], r["value"]) for r in df.orderBy("line_no").collect()]


@pytest.fixture(scope="module")
def small(spark):
    return records(spark, short_rows(SMALL))


def test_on_time_rates(small):
    got = {r.carrier: r.on_time_rate for r in fl.on_time_rate_by_carrier(small).collect()}
    assert got == {"AA": 0.5, "BB": 1.0, "CC": 1.0, "ML (1)": 0.0}


def test_on_time_report(small):
    assert lines(fr.on_time_report(small)) == [
        ("highest", ""), ("BB", "1.0"), ("CC", "1.0"), ("AA", "0.5"),
        ("lowest", ""), ("ML (1)", "0.0"), ("AA", "0.5"), ("CC", "1.0"),
    ]


def test_taxi_report(small):
    assert lines(fr.taxi_time_report(small)) == [
        ("highest", ""), ("XXX", "12.0"), ("WWW", "6.0"), ("YYY", "6.0"),
        ("lowest", ""), ("VVV", "2.0"), ("YYY", "6.0"), ("WWW", "6.0"),
        ("zero data", ""), ("ZZZ", "0.0"),
    ]


def test_cancellation_tie_goes_to_smallest_code(small):
    assert lines(fr.cancellation_report(small)) == [("Cancellation Code is A: carrier", "The count is: 1")]


def test_workflow_tags_three_reports(small):
    got = fr.flight_reports(small).groupBy("report").count().collect()
    assert {r.report: r["count"] for r in got} == {rp.ON_TIME_REPORT: 8, rp.TAXI_REPORT: 10, rp.CANCELLATION_REPORT: 1}


def test_empty_input_gives_messages(spark):
    empty = records(spark, [])
    assert lines(fr.on_time_report(empty)) == [(rp.NO_VALUE_MESSAGE, "")]
    assert lines(fr.taxi_time_report(empty)) == [(rp.NO_VALUE_MESSAGE, "")]
    assert lines(fr.cancellation_report(empty)) == [(rp.NO_REASON_MESSAGE, "")]


def test_only_zero_airports_give_message_but_typed_rows_list_them(spark):
    df = records(spark, short_rows("2000,AA,1,PPP,QQQ,0,0,0,"))
    assert lines(fr.taxi_time_report(df)) == [(rp.NO_VALUE_MESSAGE, "")]
    typed = rp.top_bottom_airports(fl.avg_taxi_by_airport(df)).collect()
    assert sorted((r.section, r.airport) for r in typed) == [("zero data", "PPP"), ("zero data", "QQQ")]


def test_no_zero_airports_prints_none(spark):
    df = records(spark, short_rows("2000,AA,1,PPP,QQQ,3,5,0,"))
    assert lines(fr.taxi_time_report(df))[-2:] == [("zero data", ""), ("NONE", "")]


def test_winning_code_outside_a_to_d_gives_message(spark):
    df = records(spark, short_rows("2003,AA,NA,P,Q,NA,NA,1,E\n2003,AA,NA,P,Q,NA,NA,1,E\n2003,AA,NA,P,Q,NA,NA,1,A"))
    assert lines(fr.cancellation_report(df)) == [(rp.NO_REASON_MESSAGE, "")]


def test_codes_are_exact_text_and_blank_codes_are_dropped(spark):
    # Made-up codes: a tab, a padded B, a lower-case a and a plain B.
    df = records(spark, short_rows("2003,AA,NA,P,Q,NA,NA,1,\t\n2003,AA,NA,P,Q,NA,NA,1, B\n2003,AA,NA,P,Q,NA,NA,1,a\n2003,AA,NA,P,Q,NA,NA,1,B"))
    got = {r.cancellation_code: r.n_cancelled for r in fl.cancellations_by_code(df).collect()}
    assert got == {" B": 1, "a": 1, "B": 1}


def test_header_lines_anywhere_are_skipped(spark):
    rows = short_rows("2000,AA,5,P,Q,1,2,0,") + [HEADER] + short_rows("2000,AA,50,P,Q,1,2,0,")
    df = records(spark, rows)
    got = fl.on_time_rate_by_carrier(df).collect()
    assert [(r.carrier, r.n_flights, r.n_on_time) for r in got] == [("AA", 2, 1)]


def test_padded_numbers_count_and_junk_skips_only_its_measure(spark):
    # Made-up dirty values: a blank-padded delay and a junk taxi time.
    df = records(spark, short_rows("2000,AA, 12 ,P,Q,1O,2,0,\n2000,AA,+3,P,Q,4,4,0,"))
    rates = fl.on_time_rate_by_carrier(df).collect()
    assert [(r.n_flights, r.n_on_time) for r in rates] == [(2, 1)]
    legs = fl.taxi_legs(df).collect()
    assert sorted((r.airport, r.leg, r.minutes) for r in legs) == [("P", "out", 4), ("Q", "in", 4)]


def test_progressive_keeps_carriers_without_new_flights(small):
    got = pg.progressive_on_time(small).where("through_year = 2001 AND section = 'highest'").orderBy("position")
    assert [(r.carrier, r.on_time_rate) for r in got.collect()] == [("BB", 1.0), ("CC", 1.0), ("AA", 0.5)]
    early = pg.progressive_cancellations(small).orderBy("through_year").collect()
    assert [(r.through_year, r.cancellation_code) for r in early] == [(2000, None), (2001, "A")]
