"""Missing cards on the two recorded decks and on small edge cases."""

from __future__ import annotations

import gzip
import pathlib

from pyspark.sql import functions as F

from tallyspark.operators import cards as cd
from tallyspark.plans.missing_cards_job import quarantine_invalid_cards
from tallyspark.sources.files import read_card_files


def deck(spark, cards, deck_id=1):
    rows = [(deck_id, i + 1, s, r) for i, (s, r) in enumerate(cards)]
    return spark.createDataFrame(rows, "deck_id bigint, line_no int, suit string, rank int")


def report(df):
    return {r.suit: r.missing for r in cd.missing_cards_report(df).collect()}


def test_first_recorded_deck(spark):
    held = [("CLUBS", r) for r in [1, 2, 3, 4, 5, 6, 9, 12, 13]]
    held += [("DIAMONDS", r) for r in range(1, 14)]
    held += [("HEARTS", r) for r in [1, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13]]
    held += [("SPADES", r) for r in range(1, 14)]
    assert report(deck(spark, held)) == {
        "CLUBS": "7;8;10;11", "DIAMONDS": "Having all cards", "HEARTS": "2;6", "SPADES": "Having all cards",
    }


def test_second_recorded_deck(spark):
    held = [("CLUBS", 9), ("CLUBS", 12), ("DIAMONDS", 8), ("SPADES", 7)]
    assert report(deck(spark, held)) == {
        "CLUBS": "1;2;3;4;5;6;7;8;10;11;13",
        "DIAMONDS": "1;2;3;4;5;6;7;9;10;11;12;13",
        "HEARTS": "1;2;3;4;5;6;7;8;9;10;11;12;13",
        "SPADES": "1;2;3;4;5;6;8;9;10;11;12;13",
    }


def test_checksum_passes_on_repeats_but_true_difference_does_not(spark):
    df = deck(spark, [("CLUBS", 13)] * 7)
    h = {r.suit: r for r in cd.suit_holdings(df).collect()}
    assert h["CLUBS"].rank_sum == 91 and h["CLUBS"].checksum_ok
    assert h["CLUBS"].ranks == [13] * 7
    assert report(df)["CLUBS"] == ";".join(str(i) for i in range(1, 13))
    bad = cd.checksum_disagreement_suits(df).collect()
    assert [(r.suit, r.rank_sum) for r in bad] == [("CLUBS", 91)]


def test_unknown_suit_gets_its_own_row_and_ranks_outside_range_never_fill_gaps(spark):
    df = deck(spark, [("JOKER", 1), ("Clubs", 2), ("HEARTS", 14), ("HEARTS", 0)])
    got = report(df)
    assert set(got) == {"CLUBS", "DIAMONDS", "HEARTS", "SPADES", "JOKER", "Clubs"}
    assert got["HEARTS"] == ";".join(str(i) for i in range(1, 14))
    assert got["JOKER"] == ";".join(str(i) for i in range(2, 14))
    problems = sorted((r.suit, r.problem) for r in cd.invalid_cards(df).collect())
    assert problems == [("Clubs", "suit"), ("HEARTS", "rank"), ("HEARTS", "rank"), ("JOKER", "suit")]


def test_empty_input_gives_no_rows(spark):
    empty = deck(spark, [])
    assert cd.missing_cards_report(empty).count() == 0
    assert cd.missing_cards(empty).count() == 0
    freq = cd.card_missing_frequency(empty).collect()
    assert len(freq) == 52 and all(r.share is None for r in freq)


def test_held_and_missing_make_the_domain(spark):
    df = deck(spark, [("CLUBS", 1), ("CLUBS", 1), ("HEARTS", 5), ("STARS", 3)], 7).unionByName(
        deck(spark, [("SPADES", r) for r in range(1, 14)], 8)
    )
    missing = {(r.deck_id, r.suit, r.rank) for r in cd.missing_cards(df).collect()}
    for d, held in [(7, {("CLUBS", 1), ("HEARTS", 5)}), (8, {("SPADES", r) for r in range(1, 14)})]:
        mine = {(s, r) for dd, s, r in missing if dd == d}
        assert mine | held == {(s, r) for s in cd.SUITS for r in range(1, 14)}
        assert not (mine & held)
    summary = {r.deck_id: r for r in cd.deck_completeness_summary(df).collect()}
    assert (summary[7].n_lines, summary[7].n_held, summary[7].n_missing, summary[7].n_repeats, summary[7].n_invalid) == (4, 2, 50, 1, 1)
    assert (summary[8].n_complete_suits, summary[8].n_absent_suits) == (1, 3)


def test_seed_adds_four_placeholders_per_deck(spark):
    df = deck(spark, [("CLUBS", 0), ("HEARTS", 3)])
    rows = sorted(map(tuple, cd.seed_suit_domain(df).collect()))
    assert rows == sorted([(1, "CLUBS", 0), (1, "HEARTS", 3)] + [(1, s, 0) for s in cd.SUITS])


def test_a_repeated_quarantine_adds_nothing(spark, scratch_dir):
    # Made-up decks with invalid cards.
    rows = [("deck a", 1, "JOKER", 1), ("deck a", 2, "CLUBS", 3), ("deck b", 1, "HEARTS", 0)]
    cards, path = spark.createDataFrame(rows, "deck_id string, line_no int, suit string, rank int"), f"{scratch_dir}/invalid"
    for part in (cards.where("deck_id = 'deck a'"), cards, cards):
        quarantine_invalid_cards(part, path)
    assert sorted(r.deck_id for r in spark.read.parquet(path).collect()) == ["deck a", "deck b"]


def test_small_decks_are_read_whole_and_others_by_line(spark, scratch_dir):
    folder = pathlib.Path(scratch_dir) / "decks"
    folder.mkdir()
    # Made-up decks: one with a byte order mark, a blank line and mixed line ends, one empty, one compressed, one large.
    (folder / "a.tsv").write_bytes(b"\xef\xbb\xbfCLUBS\t1\r\n\r\nHEARTS\t2\rSPADES\t3\n")
    (folder / "empty.tsv").write_bytes(b"")
    assert "FileScan csv" not in read_card_files(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    (folder / "b.tsv.gz").write_bytes(gzip.compress(b"CLUBS\t4\n"))
    (folder / "large.tsv").write_bytes(b"DIAMONDS\t13\n" * 100_000)
    counts = read_card_files(spark, str(folder)).groupBy(F.element_at(F.split("deck_id", "/"), -1), "suit", "rank").count().collect()
    assert sorted(map(tuple, counts)) == [
        ("a.tsv", "CLUBS", 1, 1),
        ("a.tsv", "HEARTS", 2, 1),
        ("a.tsv", "SPADES", 3, 1),
        ("b.tsv.gz", "CLUBS", 4, 1),
        ("large.tsv", "DIAMONDS", 13, 100_000),
    ]
