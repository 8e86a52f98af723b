"""Card queries over a folder of tables, each a function of (spark, tables_dir).

Every query reads ``card_holdings`` (deck_id, line_no, suit, rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import cards as cd
from tallyspark.sources.tables import card_holdings


def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_holdings(spark, tables_dir)


def missing_cards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.missing_cards_report(_cards(spark, tables_dir))


def invalid_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.invalid_cards(_cards(spark, tables_dir))


def suit_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.suit_holdings(_cards(spark, tables_dir))


def seed_suit_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.seed_suit_domain(_cards(spark, tables_dir))


def missing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.missing_cards(_cards(spark, tables_dir))


def deck_completeness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.deck_completeness_summary(_cards(spark, tables_dir))


def duplicate_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.duplicate_cards(_cards(spark, tables_dir))


def checksum_disagreement_suits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.checksum_disagreement_suits(_cards(spark, tables_dir))


def card_missing_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.card_missing_frequency(_cards(spark, tables_dir))


# DuckDB SQL stating the same results over the same tables (views named after them).

MISSING_CARDS_SQL = """
WITH decks AS (SELECT DISTINCT deck_id FROM card_holdings),
domain AS (
  SELECT deck_id, s.suit, r.rank
  FROM decks,
       (VALUES ('CLUBS'), ('DIAMONDS'), ('HEARTS'), ('SPADES')) AS s(suit),
       range(1, 14) AS r(rank))
SELECT d.deck_id, d.suit, CAST(d.rank AS INTEGER) AS rank FROM domain d
WHERE NOT EXISTS (SELECT 1 FROM card_holdings c
                  WHERE c.deck_id = d.deck_id AND c.suit = d.suit AND c.rank = d.rank)
"""

MISSING_CARDS_REPORT_SQL = """
WITH decks AS (SELECT DISTINCT deck_id FROM card_holdings),
groups AS (
  SELECT deck_id, s.suit FROM decks, (VALUES ('CLUBS'), ('DIAMONDS'), ('HEARTS'), ('SPADES')) AS s(suit)
  UNION
  SELECT DISTINCT deck_id, suit FROM card_holdings),
missing AS (
  SELECT g.deck_id, g.suit, r.rank FROM groups g, range(1, 14) AS r(rank)
  WHERE NOT EXISTS (SELECT 1 FROM card_holdings c
                    WHERE c.deck_id = g.deck_id AND c.suit = g.suit AND c.rank = r.rank))
SELECT g.deck_id, g.suit,
       coalesce((SELECT string_agg(CAST(m.rank AS VARCHAR), ';' ORDER BY m.rank) FROM missing m
                 WHERE m.deck_id = g.deck_id AND m.suit = g.suit), 'Having all cards') AS missing
FROM groups g
"""

DUPLICATE_CARDS_SQL = """
SELECT deck_id, suit, rank, CAST(count(*) AS BIGINT) AS copies
FROM card_holdings GROUP BY deck_id, suit, rank HAVING count(*) > 1
"""

INVALID_CARDS_SQL = """
SELECT deck_id, line_no, suit, rank,
       CASE WHEN suit NOT IN ('CLUBS', 'DIAMONDS', 'HEARTS', 'SPADES') AND rank NOT BETWEEN 1 AND 13 THEN 'both'
            WHEN suit NOT IN ('CLUBS', 'DIAMONDS', 'HEARTS', 'SPADES') THEN 'suit' ELSE 'rank' END AS problem
FROM card_holdings
WHERE suit NOT IN ('CLUBS', 'DIAMONDS', 'HEARTS', 'SPADES') OR rank NOT BETWEEN 1 AND 13
"""

CARD_MISSING_FREQUENCY_SQL = f"""
WITH m AS ({MISSING_CARDS_SQL}),
n AS (SELECT count(DISTINCT deck_id) AS n_decks FROM card_holdings),
domain AS (
  SELECT s.suit, CAST(r.rank AS INTEGER) AS rank
  FROM (VALUES ('CLUBS'), ('DIAMONDS'), ('HEARTS'), ('SPADES')) AS s(suit), range(1, 14) AS r(rank))
SELECT d.suit, d.rank, CAST(count(m.deck_id) AS BIGINT) AS n_decks_missing,
       CASE WHEN max(n.n_decks) > 0 THEN count(m.deck_id) / max(n.n_decks) END AS share
FROM domain d CROSS JOIN n LEFT JOIN m ON m.suit = d.suit AND m.rank = d.rank
GROUP BY d.suit, d.rank
"""

SEED_SUIT_DOMAIN_SQL = """
SELECT deck_id, suit, rank FROM card_holdings
UNION ALL
SELECT d.deck_id, s.suit, 0 FROM (SELECT DISTINCT deck_id FROM card_holdings) d,
       (VALUES ('CLUBS'), ('DIAMONDS'), ('HEARTS'), ('SPADES')) AS s(suit)
"""

CHECKSUM_DISAGREEMENT_SUITS_SQL = f"""
WITH sums AS (SELECT deck_id, suit, CAST(sum(rank) AS BIGINT) AS rank_sum FROM card_holdings GROUP BY deck_id, suit)
SELECT r.deck_id, r.suit, s.rank_sum, r.missing
FROM ({MISSING_CARDS_REPORT_SQL}) r JOIN sums s ON r.deck_id = s.deck_id AND r.suit = s.suit
WHERE s.rank_sum >= 91 AND r.missing <> 'Having all cards'
"""

DECK_COMPLETENESS_SUMMARY_SQL = """
WITH valid AS (
  SELECT DISTINCT deck_id, suit, rank FROM card_holdings
  WHERE suit IN ('CLUBS', 'DIAMONDS', 'HEARTS', 'SPADES') AND rank BETWEEN 1 AND 13),
per_suit AS (SELECT deck_id, suit, count(*) AS held FROM valid GROUP BY deck_id, suit),
suits AS (
  SELECT deck_id, CAST(sum(held) AS INTEGER) AS n_held, CAST(count(*) FILTER (WHERE held = 13) AS INTEGER) AS n_complete,
         CAST(count(*) AS INTEGER) AS n_suits
  FROM per_suit GROUP BY deck_id),
lines AS (
  SELECT deck_id, CAST(count(*) AS BIGINT) AS n_lines,
         CAST(count(*) - count(DISTINCT (suit, rank)) AS BIGINT) AS n_repeats,
         CAST(count(*) FILTER (WHERE suit NOT IN ('CLUBS', 'DIAMONDS', 'HEARTS', 'SPADES') OR rank NOT BETWEEN 1 AND 13)
              AS BIGINT) AS n_invalid
  FROM card_holdings GROUP BY deck_id)
SELECT l.deck_id, l.n_lines, coalesce(s.n_held, 0) AS n_held, 52 - coalesce(s.n_held, 0) AS n_missing,
       coalesce(s.n_complete, 0) AS n_complete_suits, 4 - coalesce(s.n_suits, 0) AS n_absent_suits,
       l.n_repeats, l.n_invalid
FROM lines l LEFT JOIN suits s ON l.deck_id = s.deck_id
"""
