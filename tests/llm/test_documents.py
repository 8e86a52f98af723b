"""Text operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.likelihood import pseudo_likelihoods
from tallyspark.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.quality_classifier import quality_scores
from tallyspark.llm.quality_rules import quality_verdicts
from tallyspark.llm.repeats import remove_repeats, without_repeats
from tallyspark.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from tallyspark.llm.toxicity import FuzzyStems, HitCounter, drop_toxic, learn_stems, toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy long, plain int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: missing, empty, blank, long, equal, nearly equal, and with shared passages."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, line = text(150), text(50)
    near = text(300)
    some = [None, "", " \n\t ", "one", "a" * 1200, text(9000), near, near, near + " more", passage + text(40), text(30) + passage]
    return some + [text(rng.randrange(60)) + line + text(rng.randrange(60)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "web", len(t or ""), 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(25)] + [(26, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("max_group", [4000, 3])
def test_repeats_equal_brute_force(docs, texts, max_group):
    counts = collections.Counter()
    bodies = {i: (t or "").encode() for i, t in enumerate(texts)}
    for body in bodies.values():
        counts.update(body[a : a + 400] for a in range(len(body) - 399))
    for row in remove_repeats(docs, 400, max_group).collect():
        body = bodies[row.source_row.doc_id]
        gone = np.zeros(len(body), bool)
        for a in range(len(body) - 399):
            if counts[body[a : a + 400]] > 1:
                gone[a : a + 400] = True
        assert row.n_bytes == len(body)
        assert row.kept == bytes(b for b, g in zip(body, gone) if not g)
        assert sum(s.end - s.begin for s in row.spans) == gone.sum()


def test_near_duplicates_equal_brute_force(docs, texts):
    marks = [fingerprint((t or "").encode(), 4) for t in texts]
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)


def test_packed_ids_are_the_tokenizers(docs, texts):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    tokenizer, pieces, sequences = Tokenizer.from_str(vocabulary), collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, vocabulary).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(b for _, b in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_mixing_repeats_by_rate_and_is_repeatable(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.when(F.col("id") % 2 == 0, "a").alias("source"), F.lit(1).alias("copy"))
    mixed = mix_sources(rows, {"a": 0.5, None: 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 1000) < 120 and abs(counts[None] - 6000) < 300
    assert mixed.columns == rows.columns and mixed.exceptAll(mix_sources(rows, {"a": 0.5, None: 3.0})).isEmpty()


def test_misspelled_stems():
    stems = FuzzyStems(["pathetic", "scum"])
    words = ["pathetic", "pathetically", "pathetc", "pathxtic", "patheetic", "scum", "scun", "path", "sympathetic", ""]
    assert [stems.edits(w) for w in words] == [0, 0, 1, 1, 1, 0, None, None, None, None]


def test_odd_rows_give_results_everywhere(docs, empty, labels):
    n = docs.count()
    for scores in (quality_scores(docs, labels), toxicity_scores(docs.select("doc_id", "text"), labels), quality_scores(docs, labels.limit(0))):
        found = scores.collect()
        assert len(found) == n and all(0 <= r.score <= 1 for r in found)
    verdicts = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(verdicts) == n and verdicts[0].base_failed and not verdicts[0].kept
    likely = {r.doc_id: r for r in pseudo_likelihoods(docs).collect()}
    assert len(likely) == n and likely[0].mean_log_likelihood is None and likely[3].log_likelihood < 0
    assert drop_toxic(docs, labels).columns == docs.columns == without_repeats(docs).columns
    for result in (quality_verdicts(empty), pseudo_likelihoods(empty), near_duplicate_groups(empty), without_repeats(empty), drop_toxic(empty, labels)):
        assert result.isEmpty()


def test_a_tiny_source_is_repeated_until_it_has_its_weight(spark):
    docs = spark.createDataFrame([(1, "x" * 1_000_000, "large"), (2, "y", "tiny"), (3, None, None)], "doc_id long, text string, source string")
    rates = repetition_rates(docs, temperature_weights(docs))
    rate = {r.source: r.rate for r in rates.collect()}
    assert rate["tiny"] == pytest.approx(1_000_001 / 1001) and rate["large"] < 1.01
    assert abs(mix_sources(docs, rates).where("source = 'tiny'").count() - 999) < 160


def test_every_source_has_a_weight(spark):
    docs = spark.range(1500).selectExpr("id AS doc_id", "'x' AS text", "string(id) AS source")
    weights = temperature_weights(docs)
    assert weights.count() == 1500 and weights.agg(F.sum("weight")).first()[0] == pytest.approx(1)


def test_recurring_stems_count_only_beyond_chance():
    counter = HitCounter(["scum"], ["glorb"])
    assert counter.count("a glorbish day")[-1] == 0
    assert counter.count("glorbish glorber glorbs " + "day " * 10)[-1] == 2
    assert counter.count("glorbish glorber glorbs " + "day " * 5000)[-1] == 0
    assert counter.count("glorbish " * 9)[-1] == 0


def test_learned_stems_tell_rare_from_recurring_words(spark):
    # Made-up words: "vexo" stands in toxic texts only, words in "glorb" also now and then in clean ones.
    endings = ["ish", "er", "s", "ado", "une", "ica"]
    toxic = [(f"w{c} glorb{endings[i % 6]} {c * 4} glorb{endings[(i + 1) % 6]} {c * 5} vexo", 1) for i, c in enumerate("abcdefghijkl")]
    clean = [(f"{c * 4} glorb{endings[i % 6]} {c * 5}", 0) for i, c in enumerate("abcdefghijkl")]
    assert learn_stems(spark.createDataFrame(toxic + clean, "text string, label int")) == (["vexo"], ["glorb"])


def test_words_of_one_ending_score_by_their_own_counts(spark):
    rows = [(i, f"the big {'bat' if i < 5 else 'cat'} sat down") for i in range(55)]
    found = {r.doc_id: r for r in pseudo_likelihoods(spark.createDataFrame(rows, "doc_id long, text string"), frequent=4).collect()}
    assert len(found) == 55 and found[0].n_tokens == 5
    assert found[9].log_likelihood - found[0].log_likelihood == pytest.approx(np.log(50 / 5), abs=1e-4)
