"""Tokenizing, counting and scoring word pairs on small corpora."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import text as tf
from tallyspark.operators import cooccurrence as co
from tallyspark.operators import text as tx


def corpus(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "doc_id bigint, text string")


def test_tokens_delete_rather_than_replace(spark):
    df = corpus(spark, ["The cat, a cat!", "the cat sat", "alone", "Don't re-use C++ x_y 42nd Über\tTab a I", None])
    got = [r.t for r in df.select(tf.tokens("text").alias("t")).orderBy("doc_id").collect()]
    assert got == [["the", "cat", "cat"], ["the", "cat", "sat"], ["alone"], ["dont", "reuse", "c++", "x_y", "nd", "bertab"], []]


def test_normalize_trims_control_characters_and_keeps_inner_blanks(spark):
    df = corpus(spark, ["\t  Hello,  World \r"])
    assert df.select(tf.normalize("text")).first()[0] == "hello  world"


def test_counts_and_scores(spark):
    df = corpus(spark, ["The cat, a cat!", "the cat sat", "alone"])
    words = {r.word: r.count_a for r in tx.word_counts(df).collect()}
    assert words == {"the": 2, "cat": 3, "sat": 1}
    scored = tx.relative_frequency(tx.pair_stats(tx.pair_counts(df), tx.word_counts(df)))
    got = {(r.word_a, r.word_b): r.rel_freq for r in scored.collect()}
    assert got == {("cat", "cat"): 0.5, ("cat", "sat"): 0.5, ("the", "cat"): 0.0}


def test_one_pass_counts_match_separate_counts(spark):
    df = corpus(spark, ["a bb cc bb cc", "cc cc dd", "bb", "ee ff"])
    tagged = tx.word_and_pair_counts(df)
    assert sorted(map(tuple, tx.word_counts_from(tagged).collect())) == sorted(map(tuple, tx.word_counts(df).collect()))
    assert sorted(map(tuple, tx.pair_counts_from(tagged).collect())) == sorted(map(tuple, tx.pair_counts(df).collect()))


@pytest.mark.parametrize(
    "count_ab,count_a,expected",
    [(8526, 8527, 8526.0), (20683, 20686, 6894.3335), (996, 1005, 110.666664), (1837, 1851, 131.21428),
     (1219, 1687, 2.6047008), (20987, 20987, 0.0)],
)
def test_recorded_scores(spark, count_ab, count_a, expected):
    df = spark.createDataFrame([(count_ab, count_a)], "count_ab bigint, count_a bigint")
    got = df.select(tx.score("count_ab", "count_a").cast("string")).first()[0]
    assert float(got) == pytest.approx(expected, rel=1e-7)


def test_top_pairs_cut_before_join_equals_join_then_cut(spark):
    df = corpus(spark, ["aa bb aa bb cc aa bb", "bb aa cc aa", "cc cc cc aa", "dd ee dd ee"])
    words, pairs = tx.word_counts(df), tx.pair_counts(df)
    fast = tx.top_pairs_by_count(pairs, words, 3).orderBy("position").collect()
    slow = tx.pair_stats(pairs, words).orderBy(F.desc("count_ab"), "word_a", "word_b").limit(3).collect()
    assert [(r.word_a, r.word_b, r.count_ab, r.count_a) for r in fast] == [
        (r.word_a, r.word_b, r.count_ab, r.count_a) for r in slow
    ]


def test_result_does_not_depend_on_partitioning(spark):
    texts = [" ".join(f"w{chr(97 + (i * j) % 17)}" for j in range(30)) for i in range(60)]
    df = corpus(spark, texts)
    one = tx.word_pair_top(df.repartition(1), 50, 10).collect()
    many = tx.word_pair_top(df.repartition(7), 50, 10).collect()
    assert one == many


def test_duplicate_documents_and_dedupe(spark):
    df = corpus(spark, ["x y", "x y", "x  y", None, None, "x y"])
    dups = sorted(map(tuple, tx.duplicate_documents(df).collect()))
    assert dups == [(1, 1, 3), (2, 1, 3), (6, 1, 3)]
    kept = sorted(r.doc_id for r in tx.dedupe_documents(df).collect())
    assert kept == [1, 3, 4, 5]


def test_cooccurrence_matches_brute_force(spark):
    import itertools
    import random

    rng = random.Random(7)
    vocab = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    texts = [" ".join(rng.choice(vocab[: rng.randint(3, 40)]) for _ in range(rng.randint(1, 25))) for _ in range(80)]
    texts += ["", "zz", None]
    df = corpus(spark, texts)
    got = [(r.word_a, r.word_b, r.n_docs) for r in co.top_cooccurring_pairs(spark, df, k=30, start_words=4).orderBy("position").collect()]
    counts = {}
    for t in texts:
        toks = set(w for w in (t or "").split() if len(w) >= 2)
        for a, b in itertools.permutations(sorted(toks), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:30]
    assert got == [(a, b, n) for (a, b), n in expected]


def test_corpus_statistics(spark):
    df = corpus(spark, ["aa bb aa", "cc", None, "x", "bb cc"])
    r = tx.corpus_statistics(df).first()
    assert (r.n_lines, r.n_null, r.n_no_token, r.n_one_token, r.n_tokens) == (5, 1, 2, 1, 6)
    assert (r.n_distinct_words, r.n_counted_words, r.n_distinct_pairs) == (3, 3, 3)


def test_heavy_pairs_bounds(spark):
    texts = ["aa bb " * 50 + "cc dd", "ee ff gg hh ii jj"]
    df = corpus(spark, texts)
    exact = {(r.word_a, r.word_b): r.count_ab for r in tx.pair_counts(df).collect()}
    total = sum(exact.values())
    got = {(r.word_a, r.word_b): r.est_count for r in tx.heavy_pairs(df).collect()}
    for pair, n in exact.items():
        if n >= 0.001 * total:
            assert pair in got
        if n < 0.0009 * total:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.0001 * total


def test_next_word_model_predicts_the_most_frequent_follower(spark):
    rows = [(1, "aa bb aa bb aa cc"), (2, "aa cc dd"), (10, "aa bb aa dd ee ff"), (3, None)]
    model = tx.next_word_model(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(map(tuple, model.collect()))
    assert got == [("aa", "bb", 4, 2, 2, 1), ("bb", "aa", 2, 2, 1, 1), ("cc", "dd", 1, 1, 0, 0)]


def test_document_keywords_prefer_rare_words(spark):
    rows = [(1, "aa bb bb"), (2, "aa cc"), (3, ""), (4, None)]
    words = tx.document_keywords(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    got = sorted((r.doc_id, r.position, r.word, r.score) for r in words.collect())
    assert got == [(1, 1, "bb", 1.386294), (1, 2, "aa", 0.0), (2, 1, "cc", 0.693147), (2, 2, "aa", 0.0)]
