"""Lines that several documents share, marked by bitmaps of the lines to keep."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stage

BLANKS = " \t\n\x0b\f\r"
NO_ID = -(1 << 63)  # stands for a missing doc_id, before all others
DROPPED, OPEN, EDGE = 0, 1, 2
MARK = "key_a long, key_b long, document long, digest long, position long"


def _row_keys() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("document"), F.xxhash64(text).alias("digest"), F.split(text, "\n").alias("lines")]


def line_marks(docs: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash of each line of at least ``min_chars`` characters, trimmed and in lower case, with its place."""
    lines = docs.select(*_row_keys()).select("document", "digest", F.posexplode("lines").alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    keyed = lines.select("document", "digest", F.col("position").cast("long").alias("position"), key.alias("key"))
    return keyed.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"), "document", "digest", "position"
    )


def surplus_lines(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Stream marks sorted by key and falling document, and pass on those to drop.

    The first document of a key keeps its lines; the lines of the others go once
    ``min_documents`` have come. Only lines of fewer documents than that wait in memory. A key at
    either end of a partition may go on in the next: its undecided lines leave as OPEN, and
    an EDGE row gives its number of documents here (as position) and the first of them.
    """
    run, rank, last = -1, 0, None
    waiting, edges = np.zeros((5, 0), np.int64), {}

    def out(rows: np.ndarray, kind: int) -> pa.RecordBatch:
        names = [*(field.split()[0] for field in MARK.split(", ")), "kind"]
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(np.full(rows.shape[1], kind, np.int32))], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        before = np.concatenate([~rows[:, :1] if last is None else last, rows[:, :-1]], axis=1)
        new_key = (rows[:2] != before[:2]).any(0)
        documents = np.cumsum(new_key | (rows[2] != before[2]))
        ranks = documents - np.maximum.accumulate(np.where(new_key, documents, -rank))
        runs = run + np.cumsum(new_key)
        ends = np.flatnonzero(np.append(new_key[1:], True))
        reached = np.repeat(ranks[ends], np.diff(ends, prepend=-1))  # how far each row's key has come by now

        if runs[0] != run:
            waiting = waiting[:, :0]  # their key has ended with too few documents
        elif reached[0] >= min_documents - 1:
            yield out(waiting, DROPPED)
            waiting = waiting[:, :0]
        later, enough = (ranks > 0) & (runs > 0), reached >= min_documents - 1
        yield out(rows[:, later & enough], DROPPED)
        yield out(rows[:, runs == 0], OPEN)
        waiting = np.concatenate([waiting, rows[:, later & ~enough & (runs == runs[-1])]], axis=1)

        for number in {0, int(runs[-1])} & {int(runs[0]), int(runs[-1])}:
            at = np.flatnonzero(runs == number)
            first = edges[number][2] if number in edges else rows[2, at[0]]
            edges[number] = (*rows[:2, at[0]], first, 0, ranks[at[-1]] + 1)
        edges = {number: edge for number, edge in edges.items() if number in (0, runs[-1])}
        run, rank, last = int(runs[-1]), int(ranks[-1]), rows[:, -1:]
    yield out(waiting, OPEN)
    yield out(np.array(list(edges.values()), np.int64).reshape(-1, 5).T, EDGE)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines of each document stay when lines that many documents share are left in one of them.

    Lines end at a newline. They are compared without ASCII white space at both ends and with A to Z in
    lower case. One of at least ``min_chars`` characters that stands in ``min_documents`` documents
    or more stays only in the one with the largest doc_id, there as often as it occurs.

    Hashes of lines are dealt to ranges of key and document, so a line that stands in a third of
    all documents spreads over many tasks, and each task streams its sorted range. Texts
    don't move. Returns one row per different doc_id and text of ``docs``: document, digest
    (of the text), n_lines, n_dropped and keep, a compressed bitmap with a bit per line. Rows with one
    doc_id count as one document, and so do all rows without one, which comes before all
    others. A null text is one empty line.
    """
    marks = line_marks(docs, min_chars)
    order = ["key_a", "key_b", F.desc("document")]
    ranged = marks.repartitionByRange(*order).sortWithinPartitions(*order, "digest", "position")
    found = stage(ranged.mapInArrow(lambda batches: surplus_lines(batches, min_documents), f"{MARK}, kind int"), "surplus-lines")

    # At most two rows for each range, so this table stays small whatever the number of lines.
    edges = found.where(F.col("kind") == EDGE).groupBy("key_a", "key_b").agg(F.sum("position").alias("n"), F.max("document").alias("holder"))
    edges = edges.where(F.col("n") >= min_documents)
    settled = found.where(F.col("kind") == OPEN).join(F.broadcast(edges), ["key_a", "key_b"]).where("document <> holder")
    dropped = found.where(F.col("kind") == DROPPED).select("document", "digest", "position").unionByName(settled.select("document", "digest", "position"))

    rows = docs.select(*_row_keys()).select("document", "digest", F.size("lines").alias("n_lines"))
    both = rows.unionByName(dropped, allowMissingColumns=True).groupBy("document", "digest")
    gathered = both.agg(F.max("n_lines").cast("long").alias("n_lines"), F.collect_list("position").alias("dropped"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for n, gone in zip(batch.column(2).to_pylist(), batch.column(3)):
                keep = np.ones(n, np.uint8)
                keep[gone.values.to_numpy()] = 0
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            sizes = batch.column(3).value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes, pa.array(bitmaps, pa.binary())], names=["document", "digest", "n_lines", "n_dropped", "keep"])

    return gathered.mapInArrow(pack, "document long, digest long, n_lines long, n_dropped long, keep binary")


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that ``keep_bitmaps`` leaves out.

    Returns per row ``source_row`` (a struct of all columns but text), n_lines, n_dropped and kept, the
    lines that stay, in order and joined by newlines, in UTF-8. Repeated rows all stay.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("source_row")
    texts = docs.select(others, *_row_keys()[:2], F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    joined = texts.join(keep_bitmaps(docs, min_chars, min_documents), ["document", "digest"])
    joined = joined.select("source_row", "n_lines", "n_dropped", "body", "keep")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n, gone, body, keep in zip(*(batch.column(i) for i in (1, 2, 3, 4))):
                body = body.as_py()
                if gone.as_py():
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=n.as_py())
                    body = b"\n".join([line for line, stays in zip(body.split(b"\n"), bits.tolist()) if stays])
                kept.append(body)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(kept, pa.binary())], names=["source_row", "n_lines", "n_dropped", "kept"])

    row = joined.schema["source_row"].dataType.simpleString()
    return joined.mapInArrow(apply, f"source_row {row}, n_lines long, n_dropped long, kept binary")
