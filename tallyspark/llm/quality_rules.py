"""Keep documents whose characters and common words are distributed as in their language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.storage import stage

PER_LANGUAGE = 16  # common words of each language
LONGEST = 32  # bytes of a common word
CLASSES = ["continuation", "lower", "upper", "digit", "space", "mark", "symbol", "letter beyond ASCII"]
SENTENCE_MARKS = b".,;:!?'\"-()"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _class_of(byte: int) -> int:
    if byte >= 128:
        return 0 if byte < 192 else 7
    char = bytes([byte])
    tests = [char.islower(), char.isupper(), char.isdigit(), char.isspace(), char in SENTENCE_MARKS]
    return tests.index(True) + 1 if True in tests else 6


CLASS_TABLE = bytes(map(_class_of, range(256)))
MARKS_TO_BLANKS = bytes(32 if b in SENTENCE_MARKS else b for b in range(256))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def plain_words(text: bytes) -> list[bytes]:
    """Words with A to Z in lower case and without sentence marks."""
    return text.lower().translate(MARKS_TO_BLANKS).split()


def common_words(texts: DataFrame) -> DataFrame:
    """The words that most documents of each language hold: lang, documents (with the first of them) and words.

    ``texts`` has lang and text (binary). All documents count, each word once for each. There are
    PER_LANGUAGE words, with empty ones at the end where a language has fewer; ties go by the word. Words
    beyond LONGEST bytes are none of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holders = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                holders[lang].update(set(plain_words(text.as_py() or b"")))
            rows = [(lang, word, n) for lang, words in holders.items() for word, n in words.items() if len(word) <= LONGEST]
            columns = zip(*rows) if rows else ((), (), ())
            kinds = (pa.string(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["lang", "word", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    ranked = counts.withColumn("place", F.row_number().over(first)).where(F.col("place") <= PER_LANGUAGE)
    words = ranked.groupBy("lang").agg(F.max("n").alias("documents"), F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
    padding = F.array_repeat(F.lit(b""), PER_LANGUAGE - F.size("words"))
    return words.select("lang", "documents", F.concat("words", padding).alias("words"))


def profile(text: bytes) -> tuple[list[int], np.ndarray, Counter]:
    """The counts named in COUNTS, the characters by class and how often each plain word occurs."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    counts = [
        len(words),
        len(joined.decode("utf-8", "replace")),
        sum(text.count(bytes([s])) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    ]
    chars = np.bincount(np.frombuffer(text.translate(CLASS_TABLE), np.uint8), minlength=len(CLASSES))
    chars[0] = 0
    return counts, chars, Counter(plain_words(text))


def row_distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row to the row beside it, or to the only one.

    Rows are scaled to sum to 1; a row of zeros has distance 1 to everything.
    """
    scale = lambda x: x / np.maximum(x.sum(1, keepdims=True), 1e-300)
    p, q = scale(histograms.astype(float)), scale(references.astype(float))
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(1)
    return np.where(histograms.sum(1) == 0, 1, np.sqrt(np.clip((left + right) / 2, 0, 1)))


def quality_verdicts(
    docs: DataFrame,
    max_char_distance: float = 0.2,
    max_word_distance: float = 0.28,
    sure_char_distance: float = 0.12,
    min_words: int = 50,
    max_languages: int = 100,
    min_documents: int = 20,
) -> DataFrame:
    """Counts, distances and a verdict for each document of ``docs`` (doc_id, text, lang).

    A language's common words are those that most documents of that ``lang`` hold. Its
    reference is the mean histogram, over all of its documents that pass the base rules,
    of character classes and of these words beside all others. A document is compared with the
    references of the ``max_languages`` most frequent languages, so a missing or wrong ``lang``
    doesn't matter, and with that of its own language if ``min_documents`` documents have it,
    however rare it is. The nearest one counts. Documents without a ``lang`` are one more language.

    Returns per row doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, char_distance, word_distance and kept. base_failed:
    fewer than 50 words, or more than half of the words in repeated windows of three.
    kept: not base_failed, and both distances are within their bounds or the document
    is shorter than ``min_words``, too short for a histogram. Unusual words alone don't
    count against a text whose characters are within ``sure_char_distance``. A null text has no words.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.col("text").cast("binary").alias("text"))
    common = stage(common_words(texts), "common-words")
    frequent = {r["lang"]: [bytes(w) for w in r["words"]] for r in common.orderBy(F.desc("documents"), "lang").limit(max_languages).collect()}
    vocabulary = sorted({word for words in frequent.values() for word in words})
    lists = ["chars", "own", "others"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, histograms = [], []
            for text, words in zip(batch.column("text"), batch.column("words").to_pylist()):
                found, chars, plain = profile(text.as_py() or b"")
                own = [plain[w] for w in words or [b""] * PER_LANGUAGE]
                counts.append(found)
                histograms.append((chars.tolist(), [*own, plain.total() - sum(own)], [*(plain[w] for w in vocabulary), plain.total()]))
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(COUNTS))]
            columns += [pa.array([h[i] for h in histograms], pa.list_(pa.int64())) for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns], names=["doc_id", "lang", *COUNTS, *lists])

    schema = "doc_id long, lang string, " + "".join(f"{c} long, " for c in COUNTS) + ", ".join(f"{c} array<long>" for c in lists)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    worded = texts.join(common.select("lang", "words"), "lang", "left")
    measured = stage(worded.mapInArrow(measure, schema), "profiles").withColumn("base_failed", failed)

    share = lambda name, i: F.avg(F.col(name)[i] / F.aggregate(name, F.lit(0).cast("long"), lambda a, x: a + x))
    means = [F.array(*[share(name, i) for i in range(n)]).alias(f"{name}_mean") for name, n in (("chars", len(CLASSES)), ("own", PER_LANGUAGE + 1))]
    languages = stage(measured.where("NOT base_failed").groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *means), "languages")
    references = [
        (np.array([r["chars_mean"]]), np.array([r["own_mean"]]), [vocabulary.index(w) for w in frequent[r["lang"]]])
        for r in languages.where(F.col("lang").isin(list(frequent))).collect()
    ]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chars, own, others = (np.array(batch.column(name).to_pylist()) for name in lists)
            # Distances of characters and of words, by reference; the first is the own language's.
            found = np.ones((2, len(references) + 1, len(chars)))
            at = np.flatnonzero(batch.column("chars_mean").is_valid())
            if len(at):
                for i, (histograms, name) in enumerate(((chars, "chars_mean"), (own, "own_mean"))):
                    found[i, 0, at] = row_distances(histograms[at], np.array(batch.column(name).take(pa.array(at)).to_pylist()))
            for i, (char_mean, word_mean, places) in enumerate(references, 1):
                words = others[:, places]
                found[0, i] = row_distances(chars, char_mean)
                found[1, i] = row_distances(np.column_stack([words, others[:, -1] - words.sum(1)]), word_mean)
            nearest = found[:, found.sum(0).argmin(0), np.arange(len(chars))]
            columns = {name: batch.column(name) for name in ["doc_id", *COUNTS, "base_failed"]}
            columns |= {"char_distance": pa.array(nearest[0]), "word_distance": pa.array(nearest[1])}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    out = "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "base_failed boolean, char_distance double, word_distance double"
    usual_words = (F.col("word_distance") <= max_word_distance) | (F.col("char_distance") <= sure_char_distance)
    near = (F.col("char_distance") <= max_char_distance) & usual_words
    kept = ~F.col("base_failed") & ((F.col("n_words") < min_words) | near)
    own_reference = languages.where(F.col("n") >= min_documents).select("lang", "chars_mean", "own_mean")
    return measured.join(own_reference, "lang", "left").mapInArrow(compare, out).withColumn("kept", kept)
