"""Find toxic documents by abusive words, misspelled ones included, and their context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.labelled import labelled_sample
from tallyspark.llm.storage import stage

# Stems of common English insults, used beside those learned from labels.
INSULTS = ["idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scumbag", "imbecile", "dumbass"]
# Words near a term that show that it is reported, and such that show that it is meant for the reader.
REPORTING = {"said", "says", "quote", "quoted", "called", "wrote", "word", "term", "phrase", "dit", "sagte", "dijo"}
ADDRESSING = {"you", "your", "you're", "u", "du", "dich", "dein", "tu", "toi", "vous", "usted", "eres"}
QUOTES = "\"“”„«»"
WORD_OR_QUOTE = re.compile(rf"[{QUOTES}]|[^\W\d_][\w']*")
FEATURES = ["plain", "misspelled", "quoted", "addressed", "recurring"]
# Where no label says otherwise: what one hit of each kind adds to the log-odds, and their start.
PRIOR_WEIGHTS, PRIOR_BIAS = np.array([5.0, 1.0, 0.5, 1.0, 3.0]), -3.0
# One in so many words may begin like an abusive family of words by chance.
CHANCE_WORDS = 500


class FuzzyStems:
    """Words that begin with a stem of a lexicon, with at most one letter wrong, missing or added.

    The stems form a trie. Its product with the Levenshtein automaton is built as
    words are read: a state is the set of trie nodes that are reachable, each with the
    fewest edits. Only stems of at least ``min_fuzzy`` letters may be misspelled.
    """

    def __init__(self, stems: list[str], min_fuzzy: int = 6):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = len(stem) >= min_fuzzy
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, int | None]] = {}
        self.start = self._closure({0: 0})

    def _closure(self, nodes: dict[int, int]) -> frozenset:
        """Adds the nodes that are reached by leaving out one letter of a stem."""
        out = dict(nodes)
        for node, edits in nodes.items():
            if edits == 0:
                for child in self.children[node].values():
                    out.setdefault(child, 1)
        return frozenset(out.items())

    def _step(self, state: frozenset, letter: str) -> tuple[frozenset, int | None]:
        out: dict[int, int] = {}
        for node, edits in state:
            moves = [(c, edits + (x != letter)) for x, c in self.children[node].items()] + [(node, edits + 1)]
            for target, cost in moves:
                if cost < min(2, out.get(target, 2)):
                    out[target] = cost
        closed = self._closure(out)
        found = [edits for node, edits in closed if node in self.ends and (edits == 0 or self.ends[node])]
        return closed, min(found, default=None)

    def edits(self, word: str) -> int | None:
        """0 if the word begins with a stem, 1 if with a misspelled one, else None."""
        state, best = self.start, None
        for letter in word:
            step = self.steps.get((state, letter))
            if step is None:
                step = self.steps[state, letter] = self._step(state, letter)
            state, found = step
            if found == 0:
                return 0
            best = found if best is None else best
            if not state:
                break
        return best


class HitCounter:
    """Counts a text's hits of each kind in FEATURES; remembers words without a hit.

    Words that begin with one of ``recurring`` count only where a text holds more
    different ones than chance explains.
    """

    def __init__(self, stems: list[str], recurring: list[str] = (), window: int = 6, max_words: int = 1_000_000):
        self.lexicon, self.window, self.max_words = FuzzyStems(stems), window, max_words
        self.recurring = tuple(recurring)
        self.harmless: set[str] = set()
        self.hits: dict[str, int] = {}

    def count(self, text: str) -> list[int]:
        if len(self.harmless) > self.max_words:
            self.harmless.clear()
        every = WORD_OR_QUOTE.findall(text.lower())
        words = set(every)
        for word in words.difference(self.harmless):
            if word not in self.hits:
                edits = self.lexicon.edits(word)
                if edits is None:
                    self.harmless.add(word)
                else:
                    self.hits[word] = edits
        counts = [0] * len(FEATURES)
        if not self.hits.keys().isdisjoint(words):
            counts = self._in_context(every)
        if self.recurring:
            different = sum(w.startswith(self.recurring) for w in words)
            if different > 1:
                counts[4] = max(0, different - 1 - sum(w not in QUOTES for w in every) // CHANCE_WORDS)
        return counts

    def _in_context(self, words: list[str]) -> list[int]:
        counts, open_quote = [0] * len(FEATURES), False
        for i, word in enumerate(words):
            if word in QUOTES:
                open_quote = not open_quote
                continue
            edits = self.hits.get(word)
            if edits is None:
                continue
            before, after = words[max(0, i - self.window) : i], words[i + 1 : i + 1 + self.window]
            quoted = open_quote and any(w in QUOTES for w in before) and any(w in QUOTES for w in after)
            near = {*before, *after}
            kind = 2 if quoted or near & REPORTING and any(w in QUOTES for w in near) else edits
            counts[kind] += 1
            counts[3] += kind < 2 and bool(near & ADDRESSING)
        return counts


def learn_stems(sample: DataFrame, min_documents: int = 5, max_stems: int = 500) -> tuple[list[str], list[str]]:
    """Word beginnings of 4 to 8 letters that mark toxic documents of ``sample`` (text, label).

    The first list holds stems that occur in toxic documents and hardly elsewhere. The
    second holds stems that clean documents use now and then, but hardly ever in two
    different words. A stem must also stand between different words in different
    documents, or else the words of one toxic text that has many copies would count.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 4)
    prefixes = lambda word: F.transform(F.sequence(F.lit(4), F.least(F.length(word), F.lit(8))), lambda n: F.substring(word, 1, n))
    stems = F.sort_array(F.flatten(F.transform(F.array_distinct(words), prefixes)))
    neighbours = F.arrays_zip(stems.alias("stem"), F.slice(stems, 2, 1 << 30).alias("next"))
    again = F.array_distinct(F.transform(F.filter(neighbours, lambda p: p["stem"] == p["next"]), lambda p: p["stem"]))
    marked = lambda found, twice: F.transform(found, lambda s: F.struct(s.alias("stem"), F.lit(twice).alias("twice")))
    each = sample.select("label", F.inline(F.concat(marked(F.array_distinct(stems), False), marked(again, True))))
    counted = each.groupBy("stem").agg(
        F.count_if(~F.col("twice") & (F.col("label") == 1)).alias("toxic"),
        F.count_if(~F.col("twice") & (F.col("label") == 0)).alias("clean"),
        F.count_if(F.col("twice") & (F.col("label") == 1)).alias("toxic_twice"),
        F.count_if(F.col("twice") & (F.col("label") == 0)).alias("clean_twice"),
    )
    pure = F.col("clean") <= 0.05 * F.col("toxic")
    recurring = ~pure & (F.col("toxic_twice") >= min_documents) & (F.col("clean_twice") <= 0.15 * F.col("toxic_twice"))
    useful = counted.where((F.col("toxic") >= min_documents) & (pure | recurring)).withColumn("recurring", recurring)
    order = [F.desc("recurring"), F.desc("toxic"), F.desc(F.length("stem")), "stem"]
    candidates = useful.orderBy(*order).limit(40 * max_stems)

    texts = sample.where("label = 1").select(F.split(F.lower("text"), r"[^\p{L}]+").alias("w"))
    followed = texts.select(F.inline(F.arrays_zip(F.slice("w", 2, 1 << 30).alias("word"), F.col("w").alias("previous"))))
    followed = followed.where(F.length("word") >= 4).distinct().select("previous", F.explode(prefixes(F.col("word"))).alias("stem"))
    contexts = followed.distinct().groupBy("stem").agg(F.count(F.lit(1)).alias("contexts"))
    varied = candidates.join(contexts, "stem").where((F.col("contexts") >= min_documents) & (F.col("contexts") >= 0.3 * F.col("toxic")))
    chosen: dict[str, bool] = {}
    for row in varied.orderBy(*order).collect():
        if len(chosen) < max_stems and not any(s.startswith(row.stem) or row.stem.startswith(s) for s in chosen):
            chosen[row.stem] = row.recurring
    return [s for s, r in chosen.items() if not r], [s for s, r in chosen.items() if r]


def count_hits(docs: DataFrame, stems: list[str], recurring: list[str]) -> DataFrame:
    """The hits of each kind in FEATURES for each row of ``docs`` (text), with its other columns."""
    kept = [c for c in docs.columns if c != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept), *(f"{n} int" for n in FEATURES)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = HitCounter(stems, recurring)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch.column("text")]
            counts = [pa.array([f[i] for f in found], pa.int32()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *counts], names=[*kept, *FEATURES])

    return docs.mapInArrow(count, schema)


def fit_weights(hits: np.ndarray, labels: np.ndarray, steps: int = 25) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression on log(1 + hits), drawn to the prior weights."""
    x = np.column_stack([np.ones(len(hits)), np.log1p(hits)])
    prior = np.array([PRIOR_BIAS, *PRIOR_WEIGHTS])
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + (w - prior)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return float(w[0]), w[1:]


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_sample: int = 30_000) -> DataFrame:
    """Probability that each document of ``docs`` (doc_id, text) is toxic.

    ``labels`` (doc_id, toxic 0 or 1) marks documents to learn from; about
    ``max_sample`` of them are used. They give the stems of abusive words, beside a
    short fixed list, and the weights of plain, misspelled, quoted, addressed and recurring hits.
    Returns the columns of ``docs`` but text, the hits of each kind and score per row. A
    null text has no hits. Without usable labels, the fixed list and the prior weights
    apply. Other columns must not be named as a kind of hit.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", max_sample), "labelled")
    learned, recurring = learn_stems(sample)
    stems = sorted({*INSULTS, *learned})
    known = count_hits(sample, stems, recurring).groupBy("label", *FEATURES).count().collect()
    rows = np.array([[r[n] for n in ("label", *FEATURES)] for r in known for _ in range(r["count"])], float).reshape(-1, 1 + len(FEATURES))
    bias, weights = fit_weights(rows[:, 1:], rows[:, 0])
    total: Column = reduce(Column.__add__, [F.log1p(n) * float(w) for n, w in zip(FEATURES, weights)], F.lit(bias))
    counted = count_hits(docs, stems, recurring)
    return counted.withColumn("score", 1 / (1 + F.exp(-total)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""
    scored = toxicity_scores(docs.select("doc_id", "text", F.struct("*").alias("document")), labels)
    return scored.where(F.col("score") < threshold).select("document.*")
