"""Pack documents into fixed-length token sequences with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stage
from tallyspark.llm.tokens import worker_tokens

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
OPEN_SCHEMA = f"{PIECE_SCHEMA}, merge_group long"
ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary()), ("merge_group", pa.int64())]
)
FLUSH_BYTES = 4 << 20
# Sequence numbers: 2^33 per task, and a range of their own for sequences merged at the end.
TASK_RANGE = 1 << 33
MERGED_RANGE = 1 << 62


class _Window:
    """A sequence being filled: its pieces and the number of ids in them."""

    def __init__(self) -> None:
        self.pieces: list[tuple] = []
        self.used = 0

    def add(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        n = len(ids) // 4
        self.pieces.append((doc_id, start, n, doc_tokens, self.used, ids))
        self.used += n


class _Packer:
    """Best-fit placement over a fixed number of open windows."""

    def __init__(self, length: int, open_windows: int, max_padding: int):
        self.length, self.max_open, self.max_padding = length, open_windows, max_padding
        self.open: list[_Window] = []

    def place(self, doc_id, ids: bytes) -> Iterator[_Window]:
        """Place one document; yields the windows that this closes."""
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            window = _Window()
            window.add(doc_id, start, ids[4 * start : 4 * (start + self.length)], total)
            start += self.length
            yield window
        while start < total:
            rest = total - start
            fits = [w for w in self.open if self.length - w.used >= rest]
            if fits:
                window = max(fits, key=lambda w: w.used)
            elif len(self.open) < self.max_open:
                window = _Window()
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w.used)
                gap = self.length - window.used
                if gap > self.max_padding:  # the document's head fills the window
                    window.add(doc_id, start, ids[4 * start : 4 * (start + gap)], total)
                    start += gap
                self.open.remove(window)
                yield window
                continue
            window.add(doc_id, start, ids[4 * start :], total)
            start = total
            if window.used == self.length:
                self.open.remove(window)
                yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 1,
    length: int = 2048,
    open_windows: int = 16,
    max_padding: int = 16,
    merge_tasks: int = 64,
) -> DataFrame:
    """Cut and place every document of ``docs`` (doc_id, text) into sequences of ``length`` ids.

    Each task keeps ``open_windows`` windows and puts a document into the fullest
    one that holds it. When none does, the fullest is closed; if it still lacks
    more than ``max_padding`` ids, it first takes the document's beginning. The
    windows still open at the end, a fixed number per task, are merged: those of
    ``merge_tasks`` tasks are laid end to end and cut anew, so at most one sequence
    for so many tasks stays short.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset in the sequence and the ids as
    little-endian 32-bit integers. A null text counts as empty and holds only the
    closing ``end_id``. Repeated doc_ids are separate documents, an empty table
    gives no rows, and other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        tokens, packer = worker_tokens(tokenizer_json), _Packer(length, open_windows, max_padding)
        rows: list[tuple] = []
        sequence, size = task * TASK_RANGE, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for window in packer.place(doc_id, tokens.encode(text.as_py() or "") + end):
                    rows += [(*p[:4], sequence, *p[4:], None) for p in window.pieces]
                    size += 4 * window.used
                    sequence += 1
                if size > FLUSH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        for window in packer.open:
            rows += [(*p[:4], sequence, *p[4:], task // merge_tasks) for p in window.pieces]
            sequence += 1
        yield _batch(rows)

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        out, sequence, used = [], MERGED_RANGE + key[0] * TASK_RANGE, 0
        for p in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            doc_id, done = (None if pd.isna(p.doc_id) else int(p.doc_id)), 0
            while done < p.length:
                n = min(length - used, p.length - done)
                out.append((doc_id, p.start + done, n, p.doc_tokens, sequence, used, p.ids[4 * done : 4 * (done + n)]))
                done, used = done + n, used + n
                if used == length:
                    sequence, used = sequence + 1, 0
        frame = pd.DataFrame(out, columns=[f.split()[0] for f in PIECE_SCHEMA.split(", ")])
        return frame.astype({"doc_id": "Int64"})

    filled = stage(docs.select("doc_id", F.col("text")).mapInArrow(fill, OPEN_SCHEMA), "packed")
    closed = filled.where("merge_group IS NULL").drop("merge_group")
    merged = filled.where("merge_group IS NOT NULL").groupBy("merge_group").applyInPandas(merge, PIECE_SCHEMA)
    return closed.unionByName(merged)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(ARROW_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
