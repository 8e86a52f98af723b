"""Train the next-word table of a corpus and say how good it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.text import word_followers
from tallyspark.session import cut_lineage


def train_next_word_model(lines: DataFrame, path: str, held_out: int = 10) -> float | None:
    """Write each word's most frequent follower to ``path`` and return the share of held-out pairs it predicts.

    Pairs that start with a word unknown from training count as wrong. The share is null
    without held-out pairs. An existing table is not replaced.
    """
    words = cut_lineage(word_followers(lines, held_out))
    words.where("n_train > 0").write.parquet(path)
    return words.agg(F.try_divide(F.sum("n_correct"), F.sum("n_test"))).first()[0]


def predict_next_words(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``texts`` (word, ...) with the follower that the saved table names, null for unknown words."""
    return texts.join(model.select("word", "next_word"), "word", "left")
