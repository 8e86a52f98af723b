"""The missing-cards job: read deck files, write each deck's missing cards.

Each input file is one deck of ``SUIT<TAB>rank`` lines. The output folder gets
one sub-folder per deck (its file name, then a checksum of its whole path) holding ``SUIT<TAB>missing``
lines in suit order, where ``missing`` is the ';'-joined missing ranks or
``Having all cards``. An existing output folder is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import cards as cd
from tallyspark.sources.files import path_exists, read_card_files


def missing_cards_lines(cards: DataFrame) -> DataFrame:
    """(deck_id, suit, line) rows of the report."""
    report = cd.missing_cards_report(cards)
    return report.select("deck_id", "suit", F.concat(F.col("suit"), F.lit("\t"), F.col("missing")).alias("line"))


def quarantine_invalid_cards(cards: DataFrame, quarantine_path: str) -> None:
    """Append card lines with an unknown suit or a rank outside 1-13, with the problem, to a quarantine table.

    Decks that are in the table already are left out, so a job that is run again repeats nothing.
    """
    invalid, spark = cd.invalid_cards(cards), cards.sparkSession
    if path_exists(spark, quarantine_path):
        invalid = invalid.join(spark.read.parquet(quarantine_path).select("deck_id"), "deck_id", "left_anti").select(invalid.columns)
    invalid.write.mode("append").parquet(quarantine_path)


def run_missing_cards_job(
    spark: SparkSession, input_paths: list[str] | str, output_path: str, quarantine_path: str | None = None
) -> None:
    """Write each deck's missing cards; invalid lines go to ``quarantine_path`` when one is given."""
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    cards = read_card_files(spark, input_paths)
    if quarantine_path:
        numbered = cards.withColumn("line_no", F.lit(None).cast("int"))
        quarantine_invalid_cards(numbered, quarantine_path)
    lines = missing_cards_lines(cards).withColumn("deck", F.element_at(F.split("deck_id", "/"), -1))
    lines = lines.withColumn("path", F.substring(F.md5("deck_id"), 1, 12))
    ordered = lines.repartition("deck", "path").sortWithinPartitions("deck", "path", "suit")
    ordered.select("deck", "path", F.col("line").alias("value")).write.partitionBy("deck", "path").text(output_path)
