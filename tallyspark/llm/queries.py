"""Jobs over the tables of a folder, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.likelihood import pseudo_likelihoods
from tallyspark.llm.lines import drop_shared_lines
from tallyspark.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tallyspark.llm.negatives import hard_negatives
from tallyspark.llm.neighbours import nearest_neighbours
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.quality_classifier import quality_scores
from tallyspark.llm.quality_rules import quality_verdicts
from tallyspark.llm.repeats import remove_repeats
from tallyspark.llm.simhash import near_duplicate_groups
from tallyspark.llm.storage import new_folder
from tallyspark.llm.toxicity import toxicity_scores
from tallyspark.llm.vectors import complete, whole_steps
from tallyspark.llm.warc import read_archives, write_archives
from tallyspark.llm.whitening import whiten

PACKING_VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packing_tokenizer() -> str:
    """The vocabulary that packed sequences use, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), packing_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with large sources thinned and small ones repeated, in random order."""
    docs = table(spark, tables_dir, "documents")
    return mix_sources(docs, repetition_rates(docs, temperature_weights(docs)))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like their language, with the counts behind the base rules."""
    return quality_verdicts(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the web pages to archives and report each record as read back, digests and sizes of responses recomputed."""
    path = f"{new_folder(spark, 'archives')}/warc"
    write_archives(table(spark, tables_dir, "pages"), path)
    stored = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned without the labels of one fold in four."""
    held_out = _fold(4) == 2
    labels = table(spark, tables_dir, "labels").where(~held_out)
    scores = quality_scores(table(spark, tables_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned without the labels of one fold in five."""
    held_out = _fold(5) == 0
    labels = table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity_scores(table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth vector."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 400 bytes, and a checksum of what remains without them."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "source_row.doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def scored_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words follow from their neighbours, by a model of the whole corpus."""
    return pseudo_likelihoods(table(spark, tables_dir, "documents"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh label put off by one as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    known = complete(table(spark, tables_dir, "embeddings").where("label IS NOT NULL"), "embedding")
    vectors = known.select("vec_id", label.alias("label"), whole_steps("embedding", 256).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, in steps of 1/1024."""
    vectors = complete(table(spark, tables_dir, "embeddings"), "embedding")
    return whiten(vectors.select("vec_id", whole_steps("embedding", 1024, 100_000).alias("vector")))


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because a later one holds them, and a checksum of the lines that stay."""
    kept = drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("source_row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
