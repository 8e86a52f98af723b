"""Completeness checks for card decks: which standard cards each deck lacks.

Input rows are (deck_id, suit, rank), optionally with line_no. The expected
domain is four suits times ranks 1-13. Suits compare as exact text, so
``Clubs`` or ``HEARTS `` form groups of their own and never fill a standard
suit. Every deck gets a group for each standard suit, held or not, plus one per
other suit text it holds.

Groups are built from per-(deck, suit, rank) counts, which Spark aggregates
partially before the shuffle, so even a deck holding a third of all rows
reaches the grouping step as at most one row per distinct card per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four standard suits, in report order, and the rank range of a full suit.
SUITS = ["CLUBS", "DIAMONDS", "HEARTS", "SPADES"]
LOW_RANK = 1
HIGH_RANK = 13
# Sum of ranks 1..13: the completeness checksum of a suit.
FULL_SUIT_SUM = 91

ALL_HELD = "Having all cards"


def _suits() -> F.Column:
    return F.array(*[F.lit(s) for s in SUITS])


def is_standard_suit(suit: str = "suit") -> F.Column:
    return F.col(suit).isin(*SUITS)


def is_valid_rank(rank: str = "rank") -> F.Column:
    return F.col(rank).between(LOW_RANK, HIGH_RANK)


def seed_suit_domain(cards: DataFrame) -> DataFrame:
    """The cards plus a rank-0 placeholder for each standard suit of each deck."""
    seeds = cards.select("deck_id").distinct().select("deck_id", F.explode(_suits()).alias("suit"), F.lit(0).alias("rank"))
    return cards.select("deck_id", "suit", "rank").unionByName(seeds)


def card_counts(cards: DataFrame) -> DataFrame:
    """Rows per (deck_id, suit, rank)."""
    return cards.groupBy("deck_id", "suit", "rank").agg(F.count(F.lit(1)).alias("copies"))


def suit_groups(cards: DataFrame) -> DataFrame:
    """Per (deck_id, suit) group, the held (rank, copies) entries; empty for an unheld standard suit."""
    counts = card_counts(cards)
    held = counts.groupBy("deck_id", "suit").agg(
        F.sort_array(F.collect_list(F.struct("rank", "copies"))).alias("entries")
    )
    seeds = counts.select("deck_id").distinct().select("deck_id", F.explode(_suits()).alias("suit"))
    return seeds.join(held, ["deck_id", "suit"], "full_outer").select(
        "deck_id",
        "suit",
        F.coalesce("entries", F.array().cast("array<struct<rank:int,copies:bigint>>")).alias("entries"),
    )


def _held_valid_ranks(entries: F.Column) -> F.Column:
    return F.transform(F.filter(entries, lambda e: e["rank"].between(LOW_RANK, HIGH_RANK)), lambda e: e["rank"])


def _missing_ranks(entries: F.Column) -> F.Column:
    full = F.sequence(F.lit(LOW_RANK), F.lit(HIGH_RANK))
    return F.array_except(full, _held_valid_ranks(entries))


def missing_text(entries: F.Column) -> F.Column:
    missing = _missing_ranks(entries)
    return F.when(F.size(missing) == 0, F.lit(ALL_HELD)).otherwise(F.array_join(missing, ";"))


def suit_holdings(cards: DataFrame) -> DataFrame:
    """Ranks held per group (repeats and out-of-range values kept), their sum and the checksum."""
    g = suit_groups(cards)
    ranks = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["rank"], e["copies"].cast("int"))))
    rank_sum = F.aggregate("entries", F.lit(0).cast("bigint"), lambda acc, e: acc + e["rank"] * e["copies"])
    return g.select("deck_id", "suit", ranks.alias("ranks"), rank_sum.alias("rank_sum")).withColumn(
        "checksum_ok", F.col("rank_sum") >= FULL_SUIT_SUM
    )


def missing_cards_report(cards: DataFrame) -> DataFrame:
    """Per group, the missing ranks joined by ';' or ``Having all cards``."""
    g = suit_groups(cards)
    return g.select("deck_id", "suit", missing_text(F.col("entries")).alias("missing"))


def checksum_disagreement_suits(cards: DataFrame) -> DataFrame:
    """Groups that pass the sum-of-ranks checksum yet still miss cards."""
    g = suit_groups(cards)
    rank_sum = F.aggregate("entries", F.lit(0).cast("bigint"), lambda acc, e: acc + e["rank"] * e["copies"])
    out = g.select("deck_id", "suit", rank_sum.alias("rank_sum"), missing_text(F.col("entries")).alias("missing"))
    return out.where((F.col("rank_sum") >= FULL_SUIT_SUM) & (F.col("missing") != ALL_HELD))


def missing_cards(cards: DataFrame) -> DataFrame:
    """One row per standard card a deck does not hold."""
    g = suit_groups(cards).where(is_standard_suit())
    return g.select("deck_id", "suit", F.explode(_missing_ranks(F.col("entries"))).alias("rank"))


def invalid_cards(cards: DataFrame) -> DataFrame:
    """Rows with an unknown suit, a rank outside 1-13, or both."""
    bad_suit = ~is_standard_suit()
    bad_rank = ~is_valid_rank()
    problem = F.when(bad_suit & bad_rank, F.lit("both")).when(bad_suit, F.lit("suit")).otherwise(F.lit("rank"))
    return cards.where(bad_suit | bad_rank).select("deck_id", "line_no", "suit", "rank", problem.alias("problem"))


def duplicate_cards(cards: DataFrame) -> DataFrame:
    return card_counts(cards).where(F.col("copies") > 1)


def deck_completeness_summary(cards: DataFrame) -> DataFrame:
    """Per deck: lines, distinct cards held and missing, complete and absent suits, repeats, invalid rows."""
    counts = card_counts(cards)
    valid = is_standard_suit() & is_valid_rank()
    per_suit = counts.where(valid).groupBy("deck_id", "suit").agg(F.count(F.lit(1)).alias("held"))
    suits = per_suit.groupBy("deck_id").agg(
        F.sum("held").cast("int").alias("n_held"),
        F.count(F.when(F.col("held") == HIGH_RANK - LOW_RANK + 1, 1)).cast("int").alias("n_complete_suits"),
        F.count(F.lit(1)).cast("int").alias("n_held_suits"),
    )
    per_deck = counts.groupBy("deck_id").agg(
        F.sum("copies").cast("bigint").alias("n_lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeats"),
        F.sum(F.when(~valid, F.col("copies")).otherwise(0)).cast("bigint").alias("n_invalid"),
    )
    joined = per_deck.join(suits, "deck_id", "left")
    n_held = F.coalesce("n_held", F.lit(0))
    return joined.select(
        "deck_id",
        "n_lines",
        n_held.alias("n_held"),
        (F.lit(len(SUITS) * (HIGH_RANK - LOW_RANK + 1)) - n_held).cast("int").alias("n_missing"),
        F.coalesce("n_complete_suits", F.lit(0)).alias("n_complete_suits"),
        (F.lit(len(SUITS)) - F.coalesce("n_held_suits", F.lit(0))).cast("int").alias("n_absent_suits"),
        "n_repeats",
        "n_invalid",
    )


def card_missing_frequency(cards: DataFrame) -> DataFrame:
    """For each of the 52 standard cards, how many decks lack it and what share of decks that is."""
    holders = (
        cards.where(is_standard_suit() & is_valid_rank())
        .select("deck_id", "suit", "rank")
        .distinct()
        .groupBy("suit", "rank")
        .agg(F.count(F.lit(1)).alias("n_holding"))
    )
    # One row per standard card, each carrying the number of decks.
    domain = (
        cards.agg(F.count_distinct("deck_id").alias("n_decks"))
        .select("n_decks", F.explode(_suits()).alias("suit"))
        .select("n_decks", "suit", F.explode(F.sequence(F.lit(LOW_RANK), F.lit(HIGH_RANK))).alias("rank"))
    )
    joined = domain.join(F.broadcast(holders), ["suit", "rank"], "left")
    n_missing = F.col("n_decks") - F.coalesce("n_holding", F.lit(0))
    return joined.select(
        "suit",
        "rank",
        n_missing.cast("bigint").alias("n_decks_missing"),
        F.when(F.col("n_decks") > 0, n_missing / F.col("n_decks")).alias("share"),
    )
