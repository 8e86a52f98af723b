"""Corpus queries over a folder of tables, each a function of (spark, tables_dir).

Every query reads ``wiki_lines`` (doc_id, text), one document per row, and
treats each row as one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import cooccurrence as co
from tallyspark.operators import phrases as ph
from tallyspark.operators import similar_words as sw
from tallyspark.operators import text as tx
from tallyspark.sources.tables import wiki_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wiki_lines(spark, tables_dir)


def normalize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.normalize_corpus(_lines(spark, tables_dir))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.tokenize_corpus(_lines(spark, tables_dir))


def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.adjacent_pairs(_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_counts(_lines(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.pair_counts(_lines(spark, tables_dir))


def word_and_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_and_pair_counts(_lines(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    counts = tx.counted_once(_lines(spark, tables_dir))
    return tx.pair_counts_from(counts), tx.word_counts_from(counts)


def pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.pair_stats(*_counts(spark, tables_dir))


def top_pairs_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.top_pairs_by_count(*_counts(spark, tables_dir))


def relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.relative_frequency(tx.pair_stats(*_counts(spark, tables_dir)))


def word_pair_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_pair_top(_lines(spark, tables_dir))


def word_pair_top100_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_pair_top(tx.dedupe_documents(_lines(spark, tables_dir)))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.duplicate_documents(_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_document_frequency(_lines(spark, tables_dir))


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.corpus_statistics(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.top_words(tx.word_counts(_lines(spark, tables_dir)))


def conditional_pair_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.conditional_pair_probability(tx.pair_stats(*_counts(spark, tables_dir)))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.approx_distinct_words(_lines(spark, tables_dir))


def approx_top_pairs_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.heavy_pairs(_lines(spark, tables_dir))


def document_cooccurrence_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.top_cooccurring_pairs(spark, _lines(spark, tables_dir))


# DuckDB SQL stating the same results over the same tables (views named after them).

TOKENS_SQL = r"""
SELECT doc_id,
       regexp_extract_all(
         regexp_replace(lower(regexp_replace(coalesce(text, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                        '[^a-z _+]', '', 'g'),
         '[a-z_+]{2,}') AS t
FROM wiki_lines
"""

WORD_COUNTS_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS count_a
FROM (SELECT unnest(t) AS w FROM ({TOKENS_SQL}) WHERE len(t) >= 2)
GROUP BY w
"""

PAIR_COUNTS_SQL = f"""
WITH toks AS ({TOKENS_SQL}),
pairs AS (
  SELECT t[i] AS word_a, t[i + 1] AS word_b
  FROM toks, range(1, len(t)) AS r(i)
  WHERE len(t) >= 2)
SELECT word_a, word_b, CAST(count(*) AS BIGINT) AS count_ab FROM pairs GROUP BY word_a, word_b
"""

WORD_PAIR_TOP100_SQL = f"""
WITH w AS ({WORD_COUNTS_SQL}),
p AS ({PAIR_COUNTS_SQL}),
cand AS (
  SELECT p.word_a, p.word_b, p.count_ab, w.count_a FROM p JOIN w ON p.word_a = w.word
  ORDER BY p.count_ab DESC, p.word_a, p.word_b LIMIT 1000),
scored AS (
  SELECT word_a, word_b,
         CAST(CASE WHEN count_a = count_ab THEN 0.0
                   ELSE CAST(count_ab AS DOUBLE) / (count_a - count_ab) END AS FLOAT) AS rel_freq
  FROM cand)
SELECT CAST(row_number() OVER (ORDER BY rel_freq DESC, word_a, word_b) AS INTEGER) AS position,
       rel_freq, word_a, word_b
FROM scored ORDER BY rel_freq DESC, word_a, word_b LIMIT 100
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_a DESC, word) AS INTEGER) AS position, word, count_a
FROM ({WORD_COUNTS_SQL}) ORDER BY count_a DESC, word LIMIT 100
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS first_doc_id,
       CAST(count(*) OVER (PARTITION BY text) AS BIGINT) AS n_copies
FROM wiki_lines WHERE text IS NOT NULL
QUALIFY n_copies > 1
"""

NORMALIZE_CORPUS_SQL = r"""
SELECT doc_id,
       regexp_replace(lower(regexp_replace(coalesce(text, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                      '[^a-z _+]', '', 'g') AS normalized
FROM wiki_lines
"""

TOKENIZE_CORPUS_SQL = f"""
SELECT doc_id, CAST(i AS INTEGER) AS pos, t[i] AS word
FROM ({TOKENS_SQL}) AS toks, range(1, len(t) + 1) AS r(i)
"""

ADJACENT_PAIRS_SQL = f"""
SELECT doc_id, CAST(i AS INTEGER) AS pos, t[i] AS word_a, t[i + 1] AS word_b
FROM ({TOKENS_SQL}) AS toks, range(1, len(t)) AS r(i)
"""

WORD_AND_PAIR_COUNTS_SQL = f"""
SELECT 'word' AS kind, word AS word_a, CAST(NULL AS VARCHAR) AS word_b, count_a AS n FROM ({WORD_COUNTS_SQL})
UNION ALL
SELECT 'pair', word_a, word_b, count_ab FROM ({PAIR_COUNTS_SQL})
"""

PAIR_STATS_SQL = f"""
SELECT p.word_a, p.word_b, p.count_ab, w.count_a
FROM ({PAIR_COUNTS_SQL}) p JOIN ({WORD_COUNTS_SQL}) w ON p.word_a = w.word
"""

TOP_PAIRS_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_ab DESC, word_a, word_b) AS INTEGER) AS position,
       word_a, word_b, count_ab, count_a
FROM ({PAIR_STATS_SQL}) ORDER BY position LIMIT 1000
"""

RELATIVE_FREQUENCY_SQL = f"""
SELECT word_a, word_b, count_ab, count_a,
       CAST(CASE WHEN count_a = count_ab THEN 0.0 ELSE CAST(count_ab AS DOUBLE) / (count_a - count_ab) END AS FLOAT)
         AS rel_freq
FROM ({PAIR_STATS_SQL})
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, CAST(count(DISTINCT doc_id) AS BIGINT) AS n_docs, CAST(count(*) AS BIGINT) AS n_occurrences
FROM ({TOKENIZE_CORPUS_SQL}) GROUP BY word
"""

CONDITIONAL_PAIR_PROBABILITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_ab / count_a DESC, word_a, word_b) AS INTEGER) AS position,
       word_a, word_b, count_ab, count_a, count_ab / count_a AS probability
FROM ({PAIR_STATS_SQL}) WHERE count_a >= 100 ORDER BY position LIMIT 100
"""

WORD_PAIR_TOP100_DEDUPLICATED_SQL = WORD_PAIR_TOP100_SQL.replace(
    "FROM wiki_lines",
    "FROM (SELECT * FROM wiki_lines WHERE text IS NULL OR doc_id = "
    "(SELECT min(w2.doc_id) FROM wiki_lines w2 WHERE w2.text = wiki_lines.text))",
)


def next_word_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.next_word_model(_lines(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.document_keywords(_lines(spark, tables_dir))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest word sequences that at least ten documents share."""
    return ph.frequent_phrases(_lines(spark, tables_dir))


def similar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which common words are used alike, judged by what follows them."""
    return sw.similar_words(_lines(spark, tables_dir))


SIMILAR_WORDS_SQL = f"""
WITH c AS ({PAIR_COUNTS_SQL}),
f AS (SELECT word_a, sum(count_ab) AS n FROM c GROUP BY word_a HAVING n * 10000 >= (SELECT sum(count_ab) FROM c)),
g AS (SELECT word_b, sum(count_ab) AS n FROM c GROUP BY word_b),
w AS (
  SELECT word_a AS word, word_b AS follower, ln(count_ab * (SELECT sum(count_ab) FROM c)::DOUBLE / (f.n::DOUBLE * g.n)) AS weight
  FROM c JOIN f USING (word_a) JOIN g USING (word_b) WHERE weight > 0),
lengths AS (SELECT word, sqrt(sum(weight * weight)) AS length FROM w GROUP BY word),
dots AS (SELECT a.word, b.word AS similar_word, sum(a.weight * b.weight) AS dot FROM w a JOIN w b USING (follower) WHERE a.word <> b.word GROUP BY ALL),
alike AS (
  SELECT d.word, similar_word, round(dot / (a.length * b.length), 6) AS similarity
  FROM dots d JOIN lengths a ON a.word = d.word JOIN lengths b ON b.word = similar_word)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY similarity DESC, similar_word) AS INTEGER) AS position, similar_word, similarity
FROM alike WHERE similarity > 0 QUALIFY position <= 5
"""
