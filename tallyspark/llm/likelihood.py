"""Score texts by how well each word is predicted from the words on both sides."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import sample_by_hash
from tallyspark.llm.storage import stage

WINDOW = (-2, -1, 1, 2)
EDGE = 0  # stands before the first and after the last word
BATCH = 4096
CHUNK_BYTES = 4 << 20  # of text whose words are looked up together


class WordIds(dict):
    """Ids of words: frequent ones have their own, the others share one by their last two bytes."""

    def __init__(self, frequent: list[bytes], endings: int, max_words: int = 1_000_000):
        super().__init__()
        self.frequent = {w: i + 1 for i, w in enumerate(frequent)}
        self.endings, self.max_words = endings, max_words

    def __missing__(self, word: bytes) -> int:
        shared = 1 + len(self.frequent) + int.from_bytes(word[-2:], "little") % self.endings
        self[word] = found = self.frequent.get(word, shared)
        return found

    def encode(self, text: bytes) -> np.ndarray:
        if len(self) > self.max_words:
            self.clear()
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class WindowNetwork:
    """Predicts a token from the two before and the two after it.

    A table for each place in the window turns its token into a vector; their sum,
    bent by tanh, gives the scores of all tokens.
    """

    def __init__(self, tokens: int, width: int, flat: np.ndarray | None = None):
        shapes = [(len(WINDOW), tokens, width), (width, tokens), (tokens,)]
        sizes = np.cumsum([np.prod(s) for s in shapes])
        if flat is None:
            flat = np.random.default_rng(9).standard_normal(sizes[-1]) * 0.1
        self.flat = flat.astype(np.float32)
        self.places, self.out, self.bias = (x.reshape(s) for x, s in zip(np.split(self.flat, sizes[:-1]), shapes))
        self.slopes = np.full(len(self.flat), 1e-3, np.float32)

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = self.places[0][context[0]]
        for table, tokens in zip(self.places[1:], context[1:]):
            hidden += table[tokens]
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.out
        scores += self.bias
        return hidden, scores

    def log_likelihoods(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target given its context (places x targets)."""
        found = []
        for at in range(0, len(target), BATCH):
            _, scores = self._forward(context[:, at : at + BATCH])
            own = scores[np.arange(len(scores)), target[at : at + BATCH]]
            np.exp(scores, out=scores)
            found.append(own - np.log(scores.sum(1)))
        return np.concatenate(found) if found else np.zeros(0)

    def train(self, context: np.ndarray, target: np.ndarray, rate: float = 0.05) -> None:
        """One pass of Adagrad over the targets."""
        tokens, width = self.places.shape[1:]
        for at in range(0, len(target), BATCH):
            near = context[:, at : at + BATCH]
            hidden, error = self._forward(near)
            np.exp(error, out=error)
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(error)), target[at : at + BATCH]] -= 1
            error /= len(error)
            back = error @ self.out.T * (1 - hidden**2)
            places = [np.bincount(ids, back[:, j], tokens) for ids in near for j in range(width)]
            slope = np.concatenate(
                [
                    np.array(places).reshape(len(WINDOW), width, tokens).transpose(0, 2, 1).ravel(),
                    (hidden.T @ error).ravel(),
                    error.sum(0),
                ]
            ).astype(np.float32)
            self.slopes += slope**2
            self.flat -= rate * slope / np.sqrt(self.slopes)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Contexts and targets of all tokens of some texts; windows don't cross from one text to the next."""
    edge = np.full(2, EDGE)
    joined = np.concatenate([edge, *(x for t in texts for x in (t, edge))])
    at = np.flatnonzero(joined != EDGE)
    return np.stack([joined[at + shift] for shift in WINDOW]), joined[at]


class Positions(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def word_counts(texts: DataFrame, max_words: int = 300_000) -> DataFrame:
    """How often each word stands in ``texts`` (text, as bytes), and its last two bytes as a number."""

    def counted(found: Counter) -> pa.RecordBatch:
        endings = [int.from_bytes(word[-2:], "little") for word in found]
        columns = [pa.array(found.keys(), pa.binary()), pa.array(endings, pa.int32()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "ending", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or b"").split())
                if len(found) > max_words:
                    yield counted(found)
                    found = Counter()
        yield counted(found)

    return texts.select("text").mapInArrow(count, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def pseudo_likelihoods(
    docs: DataFrame, frequent: int = 96, endings: int = 31, width: int = 8, warm_up: int = 2000
) -> DataFrame:
    """Sum of the log-probabilities of each text's words, each given the words on both sides.

    Words are split at ASCII white space and in lower case. The most frequent ones of all
    texts of ``docs`` (doc_id, text) are tokens of their own: ``frequent`` of them, or the
    fourth root of the number of words if that is more. The others share a token by their
    ending. A network gives the probability of a token in its place, and counts of every
    word in all texts give the probability of the word among those of its token.

    The network is first trained on about ``warm_up`` texts. From there each task trains
    it on all texts of its partition, and the mean of all tasks' networks, weighted by
    their words, scores every text. Only that mean and the frequent words reach the
    driver; the counts stay a table and are joined by word.

    Returns per row doc_id, n_tokens, log_likelihood and mean_log_likelihood, which is
    null for texts without words; their log_likelihood is 0. A null text has no words.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", F.lower("text").cast("binary").alias("text"))
    counts = stage(word_counts(texts), "word-counts")
    shared = np.zeros(endings)
    for r in counts.groupBy((F.col("ending") % endings).alias("ending")).agg(F.sum("n").alias("n")).collect():
        shared[r["ending"]] = r["n"]
    top = counts.orderBy(F.desc("n"), "word").limit(max(frequent, int(shared.sum() ** 0.25))).collect()
    for r in top:
        shared[r["ending"] % endings] -= r["n"]
    vocabulary = [bytes(r["word"]) for r in top]
    own, tokens = 1 + len(vocabulary), 1 + len(vocabulary) + endings
    # What a word's token takes from the log of the word's count; frequent words are alone in theirs.
    log_shared = np.concatenate([np.zeros(own), np.log(np.maximum(shared, 1))])

    ids, start = WordIds(vocabulary, endings), WindowNetwork(tokens, width)
    first = sample_by_hash(texts.where("text IS NOT NULL"), ["doc_id", "text"], warm_up).select("text")
    encoded = [ids.encode(bytes(r["text"])) for r in first.toLocalIterator()]
    for _ in range(3):
        start.train(*windows(encoded))
    begun = start.flat

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, network, seen = WordIds(vocabulary, endings), WindowNetwork(tokens, width, begun.copy()), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                context, target = windows([ids.encode(t.as_py() or b"") for t in batch.column(0)[at : at + 500]])
                network.train(context, target)
                seen += len(target)
        if seen:
            columns = [pa.array(np.arange(len(network.flat))), pa.array(network.flat.astype(float) * seen), pa.array(np.full(len(network.flat), seen))]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "weighted", "seen"])

    trained = texts.select("text").mapInArrow(train, "place long, weighted double, seen long")
    mean = trained.groupBy("place").agg((F.sum("weighted") / F.sum("seen")).alias("value")).orderBy("place").collect()
    final = np.array([r["value"] for r in mean], np.float32) if mean else begun

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, network = WordIds(vocabulary, endings), WindowNetwork(tokens, width, final)
        rows, places, positions, size = [], [], Positions(), 0

        def scored() -> pa.RecordBatch:
            token = np.fromiter(map(ids.__getitem__, positions), np.int64, len(positions))
            sums = []
            for at in range(0, len(places), 500):
                encoded = [token[p] for p in places[at : at + 500]]
                context, target = windows(encoded)
                found = network.log_likelihoods(context, target) - log_shared[target]
                total = np.concatenate([[0.0], np.cumsum(found, dtype=float)])
                sums.append(np.diff(total[np.cumsum([0, *map(len, encoded)])]))
            # Frequent words are alone in their tokens, so only the places of the others are needed.
            rare = np.flatnonzero(token >= own)
            rank = np.full(len(token), -1, np.int32)
            rank[rare] = np.arange(len(rare))
            ranks, words = [rank[p] for p in places], list(positions)
            ranks = [r[r >= 0] for r in ranks]
            columns = {
                "doc_ids": pa.array([rows], pa.list_(pa.int64())),
                "sizes": pa.array([[len(p) for p in places]], pa.list_(pa.int64())),
                "rare": pa.array([[len(r) for r in ranks]], pa.list_(pa.int64())),
                "sums": pa.array([np.concatenate(sums)], pa.list_(pa.float64())),
                "words": pa.array([[words[i] for i in rare]], pa.list_(pa.binary())),
                "places": pa.array([np.concatenate(ranks).tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").split()
                rows.append(doc_id)
                places.append(np.fromiter(map(positions.__getitem__, words), np.int32, len(words)))
                size += len(text.as_py() or b"") + 8
                if size > CHUNK_BYTES:
                    yield scored()
                    rows, places, positions, size = [], [], Positions(), 0
            if len(ids) > ids.max_words:
                ids.clear()
        if rows:
            yield scored()

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, rare, sums, places, found in zip(*batch.columns):
                places = np.frombuffer(places.as_py(), np.int32)
                log_counts = np.zeros(places.max(initial=0) + 1)
                if found.is_valid and len(found):
                    at, log_n = (found.values.field(n).to_numpy(zero_copy_only=False) for n in ("at", "log_n"))
                    log_counts = np.zeros(max(len(log_counts), at.max() + 1))
                    log_counts[at] = log_n
                total = np.concatenate([[0.0], np.cumsum(log_counts[places])])
                sums = sums.values.to_numpy() + np.diff(total[np.concatenate([[0], np.cumsum(rare.values.to_numpy())])])
                yield pa.RecordBatch.from_arrays([doc_ids.values, sizes.values, pa.array(sums)], names=["doc_id", "n_tokens", "log_likelihood"])

    schema = "doc_ids array<long>, sizes array<long>, rare array<long>, sums array<double>, words array<binary>, places binary"
    chunks = stage(texts.mapInArrow(score, schema).withColumn("chunk", F.monotonically_increasing_id()), "scored-texts")
    words = chunks.select("chunk", F.posexplode("words").alias("at", "word"))
    found = words.join(counts, "word").groupBy("chunk").agg(F.collect_list(F.struct("at", F.ln("n").alias("log_n"))).alias("found"))
    joined = chunks.join(found, "chunk", "left").select("doc_ids", "sizes", "rare", "sums", "places", "found")
    scored = joined.mapInArrow(add_counts, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))
