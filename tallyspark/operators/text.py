"""Word and word-pair statistics over a corpus of lines.

Input is a DataFrame with a ``text`` column (one line per row) and optional id
columns such as ``doc_id``. Counts are built with one pass over the corpus: each
line yields its words and its adjacent pairs as tagged rows, and one
aggregation counts both (partial aggregation runs before the shuffle, so even a
word that makes up a third of the corpus reaches the reducers as one row per
map task).

A line with fewer than two tokens adds nothing to the word or pair counts.
Pairs are ordered, formed after short tokens are dropped, and never cross a
line. The relative frequency of a pair is the odds form
``count_ab / (count_a - count_ab)``, rounded once to single precision, and 0
when ``count_a == count_ab``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.functions import text as tx
from tallyspark.operators.ranking import top_k
from tallyspark.session import cut_lineage

# Number of most frequent pairs kept as candidates for scoring, and size of the final list.
CANDIDATES = 1000
TOP = 100

WORD = "word"
PAIR = "pair"


def normalize_corpus(lines: DataFrame, id_cols: list[str] = ("doc_id",)) -> DataFrame:
    return lines.select(*id_cols, tx.normalize("text").alias("normalized"))


def tokenize_corpus(lines: DataFrame, id_cols: list[str] = ("doc_id",)) -> DataFrame:
    """One row per kept token: ids, pos (from 1), word."""
    return lines.select(*id_cols, F.posexplode(tx.tokens("text")).alias("pos", "word")).select(
        *id_cols, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def adjacent_pairs(lines: DataFrame, id_cols: list[str] = ("doc_id",)) -> DataFrame:
    """One row per adjacent pair: ids, pos of the first word, word_a, word_b."""
    return lines.select(*id_cols, F.posexplode(tx.adjacent_pairs(tx.tokens("text"))).alias("pos", "p")).select(
        *id_cols, (F.col("pos") + 1).cast("int").alias("pos"), "p.word_a", "p.word_b"
    )


def word_and_pair_counts(lines: DataFrame) -> DataFrame:
    """Word and pair counts from one pass: (kind, word_a, word_b, n); word_b is null for words."""
    toks = lines.select(tx.tokens("text").alias("t")).where(F.size("t") >= 2)
    items = F.concat(
        F.transform("t", lambda w: F.struct(F.lit(WORD).alias("kind"), w.alias("word_a"), F.lit(None).cast("string").alias("word_b"))),
        F.transform(
            tx.adjacent_pairs(F.col("t")),
            lambda p: F.struct(F.lit(PAIR).alias("kind"), p["word_a"].alias("word_a"), p["word_b"].alias("word_b")),
        ),
    )
    tagged = toks.select(F.inline(items))
    return tagged.groupBy("kind", "word_a", "word_b").agg(F.count(F.lit(1)).alias("n"))


def word_counts_from(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("kind") == WORD).select(F.col("word_a").alias("word"), F.col("n").alias("count_a"))


def pair_counts_from(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("kind") == PAIR).select("word_a", "word_b", F.col("n").alias("count_ab"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over lines with at least two tokens."""
    toks = lines.select(tx.tokens("text").alias("t")).where(F.size("t") >= 2)
    return toks.select(F.explode("t").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count_a"))


def pair_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each ordered adjacent pair."""
    pairs = lines.select(F.inline(tx.adjacent_pairs(tx.tokens("text"))))
    return pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("count_ab"))


def pair_stats(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Each pair with the count of its first word. Every pair's first word is counted."""
    w = words.select(F.col("word").alias("word_a"), "count_a")
    return pairs.join(w, "word_a", "inner").select("word_a", "word_b", "count_ab", "count_a")


def score(count_ab, count_a):
    """The odds form of relative frequency as a float; 0 when the first word never occurs otherwise."""
    ab = F.col(count_ab) if isinstance(count_ab, str) else count_ab
    a = F.col(count_a) if isinstance(count_a, str) else count_a
    rest = a - ab
    return F.when(rest == 0, F.lit(0.0)).otherwise(ab / rest).cast("float")


def relative_frequency(stats: DataFrame) -> DataFrame:
    return stats.withColumn("rel_freq", score("count_ab", "count_a"))


def pair_order() -> list:
    """Most frequent pairs first; ties by word_a then word_b ascending."""
    return [F.col("count_ab").desc(), F.col("word_a").asc(), F.col("word_b").asc()]


def top_pairs_by_count(pairs: DataFrame, words: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """The k most frequent pairs with their first word's count, position 1..k.

    The cut is taken before the join: each pair has exactly one first-word
    count, so joining only the k survivors gives the same rows. The k rows are
    broadcast (their number is bounded by k), so the word counts are not shuffled.
    """
    top = top_k(pairs, pair_order(), k)
    w = words.select(F.col("word").alias("word_a"), "count_a")
    joined = w.join(F.broadcast(top), "word_a", "inner")
    return joined.select("position", "word_a", "word_b", "count_ab", "count_a")


def top_relative_frequencies(
    pairs: DataFrame, words: DataFrame, candidates: int = CANDIDATES, k: int = TOP
) -> DataFrame:
    """Best k scores among the most frequent candidate pairs: (position, rel_freq, word_a, word_b)."""
    cand = top_pairs_by_count(pairs, words, candidates)
    scored = cand.select("word_a", "word_b", score("count_ab", "count_a").alias("rel_freq"))
    best = top_k(scored, [F.col("rel_freq").desc(), F.col("word_a").asc(), F.col("word_b").asc()], k)
    return best.select("position", "rel_freq", "word_a", "word_b")


def counted_once(lines: DataFrame) -> DataFrame:
    """The tagged word and pair counts, computed in one pass and materialized.

    Both the word side and the pair side are read from this table. Left lazy,
    the optimizer would push each side's ``kind`` filter below the aggregation
    and tokenize the corpus once per side; materializing the counts (much
    smaller than the corpus) in the session's checkpoint folder keeps it to one
    pass, like the staging table of the file-based job.
    """
    return cut_lineage(word_and_pair_counts(lines))


def word_pair_top(lines: DataFrame, candidates: int = CANDIDATES, k: int = TOP) -> DataFrame:
    """The whole word-pair analysis from corpus lines to the best k relative frequencies."""
    counts = counted_once(lines)
    return top_relative_frequencies(pair_counts_from(counts), word_counts_from(counts), candidates, k)


def dedupe_documents(lines: DataFrame) -> DataFrame:
    """Keep one row (the smallest doc_id) per exact non-null text; null texts are all kept.

    Texts are compared by their SHA-256, so only checksums are grouped. The surplus
    copies, few beside all rows, are then taken out by doc_id.
    """
    hashed = lines.where(F.col("text").isNotNull()).select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    repeated = hashed.groupBy("sha").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    surplus = hashed.join(repeated, "sha").where("doc_id <> first_id").select("doc_id")
    return lines.select("doc_id", "text").join(surplus, "doc_id", "left_anti")


def duplicate_documents(lines: DataFrame) -> DataFrame:
    """Rows whose exact text occurs more than once: doc_id, first_doc_id, n_copies.

    Texts are grouped by a 128-bit fingerprint rather than by the texts
    themselves, so the shuffle carries two longs per row whatever the document
    length; rows sharing a fingerprint are then confirmed on the exact text.
    """
    keyed = lines.where(F.col("text").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"), F.length("text").alias("len")
    )
    groups = keyed.groupBy("h1", "h2", "len").agg(F.count(F.lit(1)).alias("n"))
    candidates = keyed.join(groups.where(F.col("n") > 1).select("h1", "h2", "len"), ["h1", "h2", "len"], "left_semi")
    exact = candidates.groupBy("text").agg(
        F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n_copies")
    ).where(F.col("n_copies") > 1)
    return candidates.join(exact, "text", "inner").select("doc_id", "first_doc_id", "n_copies")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per word, documents containing it and total occurrences (single-token lines included)."""
    toks = lines.select(tx.tokens("text").alias("t"))
    item = lambda n_docs, n: lambda w: F.struct(w.alias("word"), F.lit(n_docs).alias("d"), F.lit(n).alias("n"))
    items = F.concat(F.transform("t", item(0, 1)), F.transform(F.array_distinct("t"), item(1, 0)))
    return toks.select(F.inline(items)).groupBy("word").agg(
        F.sum("d").cast("bigint").alias("n_docs"), F.sum("n").cast("bigint").alias("n_occurrences")
    )


def corpus_statistics(lines: DataFrame) -> DataFrame:
    """One-row profile of the corpus, from one scan.

    Each line gives one item with its number of tokens and one for each word and pair;
    the items are counted by content, and the profile sums up these counts.
    """
    toks = lines.select(F.col("text").isNull().alias("is_null"), tx.tokens("text").alias("t"))
    none = F.lit(None).cast("string")

    def item(kind: str, a, b, counted):
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), counted.alias("counted"))

    words = lambda counted: F.transform("t", lambda w: item(WORD, w, none, F.lit(counted)))
    line = F.concat(F.when(F.col("is_null"), "null ").otherwise(""), F.least(F.size("t"), F.lit(2)).cast("string"))
    items = F.concat(
        F.array(item("line", line, none, F.size("t"))),
        F.when(F.size("t") >= 2, words(1)).otherwise(words(0)),
        F.transform(tx.adjacent_pairs(F.col("t")), lambda p: item(PAIR, p["word_a"], p["word_b"], F.lit(1))),
    )
    counts = toks.select(F.inline(items)).groupBy("kind", "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("counted").alias("tokens"), F.max("counted").alias("counted")
    )
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("bigint")
    is_line = F.col("kind") == "line"
    return counts.agg(
        total(is_line).alias("n_lines"),
        total(is_line & F.col("a").startswith("null")).alias("n_null"),
        total(is_line & F.col("a").endswith("0")).alias("n_no_token"),
        total(is_line & F.col("a").endswith("1")).alias("n_one_token"),
        total(is_line, "tokens").alias("n_tokens"),
        F.count(F.when(F.col("kind") == WORD, 1)).alias("n_distinct_words"),
        F.count(F.when((F.col("kind") == WORD) & (F.col("counted") == 1), 1)).alias("n_counted_words"),
        F.count(F.when(F.col("kind") == PAIR, 1)).alias("n_distinct_pairs"),
    )


def top_words(words: DataFrame, k: int = TOP) -> DataFrame:
    best = top_k(words, [F.col("count_a").desc(), F.col("word").asc()], k)
    return best.select("position", "word", "count_a")


def conditional_pair_probability(stats: DataFrame, min_count: int = 100, k: int = TOP) -> DataFrame:
    """Best k pairs by P(next word is B | word A), among first words seen at least ``min_count`` times."""
    cand = stats.where(F.col("count_a") >= min_count).withColumn(
        "probability", F.col("count_ab") / F.col("count_a")
    )
    best = top_k(cand, [F.col("probability").desc(), F.col("word_a").asc(), F.col("word_b").asc()], k)
    return best.select("position", "word_a", "word_b", "count_ab", "count_a", "probability")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """HyperLogLog++ estimates of distinct tokens and distinct adjacent pairs.

    ``rsd`` 0.0075 gives 2^15 registers per sketch, a relative standard error
    near 0.6%; each task keeps one fixed-size sketch, whatever the vocabulary.
    """
    toks = lines.select(tx.tokens("text").alias("t"))
    none = F.lit(None).cast("string")
    items = F.concat(
        F.transform("t", lambda w: F.struct(w.alias("word"), none.alias("pair"))),
        F.transform(tx.adjacent_pairs(F.col("t")), lambda p: F.struct(none.alias("word"), _joined(p).alias("pair"))),
    )
    return toks.select(F.inline(items)).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_words_est"),
        F.approx_count_distinct("pair", rsd).cast("double").alias("n_pairs_est"),
    )


def _joined(pair) -> F.Column:
    """A pair as one text; words hold no blank."""
    return F.concat(pair["word_a"], F.lit(" "), pair["word_b"])


def heavy_pairs(lines: DataFrame, support: float = 0.00095, tracked: int = 100_000) -> DataFrame:
    """Adjacent pairs whose estimated count is at least ``support`` of all pair occurrences.

    Each task keeps a sketch of at most ``tracked`` pairs, and the sketches are merged,
    so memory doesn't grow with the number of distinct pairs.
    """
    pairs = lines.select(F.explode(tx.adjacent_pairs(tx.tokens("text"))).alias("p")).select(_joined(F.col("p")).alias("pair"))
    most = int(1 / support) + 100
    found = pairs.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(pair, {most}, {tracked})").alias("top"))
    heavy = found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * support)
    words = F.split("item", " ")
    return heavy.select(words[0].alias("word_a"), words[1].alias("word_b"), F.col("count").alias("est_count"))


def word_followers(lines: DataFrame, held_out: int = 10) -> DataFrame:
    """The word that most often follows each word, learned and tested in one pass.

    Rows whose doc_id is divisible by ``held_out`` only test the predictions. Words that
    start pairs only there have a null next_word, and none of their pairs is correct.
    """
    tested = (F.col("doc_id") % held_out == 0).cast("int").alias("tested")
    pairs = lines.select(tested, F.inline(tx.adjacent_pairs(tx.tokens("text"))))
    counts = pairs.groupBy("word_a", "word_b").agg(F.sum("tested").alias("n_test"), F.sum(1 - F.col("tested")).alias("n_train"))
    # The smallest negative count wins, then the smallest word.
    best = F.min(F.struct((-F.col("n_train")).alias("n"), F.col("word_b").alias("next"), "n_test")).alias("best")
    words = counts.groupBy(F.col("word_a").alias("word")).agg(best, F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"))
    known = lambda value, otherwise: F.when(F.col("n_train") > 0, F.col(value)).otherwise(otherwise)
    return words.select(
        "word", known("best.next", None).alias("next_word"), "n_train", (-F.col("best.n")).alias("n_next"), "n_test", known("best.n_test", 0).alias("n_correct")
    )


def next_word_model(lines: DataFrame, held_out: int = 10) -> DataFrame:
    """``word_followers`` for the words that were seen in training."""
    return word_followers(lines, held_out).where("n_train > 0")


def document_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k words of each document with the highest term frequency times inverse document frequency."""
    counts = cut_lineage(tokenize_corpus(lines).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n_occurrences")))
    n_docs = counts.select("doc_id").distinct().count()
    spread = counts.groupBy("word").agg(F.log(F.lit(float(n_docs)) / F.count(F.lit(1))).alias("rarity"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n_occurrences") * F.col("rarity"), 6))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("doc_id", "position", "word", "n_occurrences", "score")
