"""Quality rules on texts of rare languages, and their counts against independent ones."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyspark.llm.quality_rules import common_words, quality_verdicts


def test_each_language_is_judged_by_its_own_reference(spark):
    # Made-up languages: one of lower-case letters is frequent, 120 of digits and marks are rare.
    pick = random.Random(8)
    text = lambda letters: " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(80))
    rows = [(i, text("abcdef"), "frequent") for i in range(60)]
    rows += [(1000 + 30 * k + i, text("0123" + "#*"[k % 2]), f"rare {k}") for k in range(120) for i in range(21)]
    rows += [(9000, text("0123"), "frequent"), (9001, text("0123"), None), (9002, text("0123"), "single")]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_languages=1).collect()}
    assert len(found) == len(rows) and all(found[i].kept for i, *_ in rows if i < 9000)
    assert not any(found[i].kept for i in (9000, 9001, 9002))


def test_counts_equal_independent_ones(spark):
    pick = random.Random(9)
    texts = ["".join(pick.choice(["aa ", "b ", "é ", "#", "\n", " \n", "|x ", " "]) for _ in range(pick.randrange(120))) for _ in range(80)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "a b c a b c a")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, lang string, chars int")
    found = {r.doc_id: r for r in quality_verdicts(df).collect()}
    for i, t in rows:
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", t or ""), [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[a : a + 3]) for a in range(len(words) - 2))
        again = {b for a in range(len(words) - 2) if windows[tuple(words[a : a + 3])] > 1 for b in range(a, a + 3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_common_words_are_those_that_most_documents_hold(spark):
    pick = random.Random(10)
    words = ["The", "of,", "a", "zu", "l'un", "É", "x" * 40, *(f"w{i}" for i in range(30))]
    rows = [("ab"[i % 2], " ".join(pick.choices(words, range(len(words), 0, -1), k=pick.randrange(40)))) for i in range(200)]
    rows += [("b", "w29 " * 5000), ("c", "One two. TWO"), ("d", None)]
    found = {r.lang: (r.documents, [bytes(w).decode() for w in r.words]) for r in common_words(spark.createDataFrame(rows, "lang string, t string").selectExpr("lang", "CAST(t AS BINARY) AS text")).collect()}
    for lang in "ab":
        plain = [set(re.sub("[,.']", " ", t).replace("The", "the").split()) for name, t in rows if name == lang]
        holders = Counter(w for held in plain for w in held if len(w) < 33)
        want = sorted(holders, key=lambda w: (-holders[w], w.encode()))[:16]
        assert found[lang] == (holders[want[0]], want)
    assert found["c"] == (1, ["one", "two", *[""] * 14]) and set(found) == {"a", "b", "c"}


def test_unusual_words_count_against_a_text_of_its_languages_letters(spark):
    # Made-up language: every third word is one of four; the last text has none of them and other letters, too.
    pick = random.Random(11)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(6))
    text = lambda common, letters: " ".join(pick.choice(common) if i % 3 == 0 else word(letters) for i in range(150))
    rows = [(i, text(["ba", "ce", "di", "fo"], "abcdefgh"), "x") for i in range(40)]
    rows += [(40, text([word("abcdefgh") for _ in range(99)], "abcdefGH"), "x"), (41, None, "y"), (42, "", None)]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_word_distance=0.2).collect()}
    assert all(found[i].kept and found[i].word_distance < 0.2 for i in range(40))
    assert found[40].word_distance > 0.3 and not any(found[i].kept for i in (40, 41, 42))
