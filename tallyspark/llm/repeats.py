"""Remove passages of a given length that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stage

GRAM = 64  # bytes of the strings that anchors are chosen from; a power of two
WORD = 8  # bytes that the index treats as one symbol
SPAN = 1 << 22  # bytes of a text that are searched for anchors at once
BLOCK_BYTES = 3 << 20
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)

PIECE = "anchor long, content long, lead int, starts int"
RUN = "anchor long, content long, a long, b long"


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each string of GRAM bytes."""
    hashes, size = BYTE_CODES[text], 1
    while size < GRAM:
        hashes = hashes[:-size] * MIX + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        size *= 2
    return (hashes ^ (hashes >> np.uint64(32))) * MIX


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all strings of ``length`` bytes into runs that share an anchor.

    A string's anchor is the substring of GRAM bytes with the smallest hash in it, the
    first if there are several, so equal strings have equal anchors at equal distance.
    Returns for each run its first start, the anchor's position and the anchor's hash.
    """
    hashes = gram_hashes(text)
    places = np.uint64(SPAN * 2 - 1)
    low, size = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64), 1
    width = length - GRAM + 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if width > size:
        low = np.minimum(low[: size - width], low[width - size :])
    at = (low & places).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return first, at[first], hashes[at[first]]


def pieces_of(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of a text: offsets, lengths in starts, leads, anchors and checksums of its pieces.

    A piece covers all strings of ``length`` bytes of one run of ``anchors``.
    """
    for begin in range(0, len(text) - length + 1, SPAN):
        part = np.frombuffer(text, np.uint8, min(SPAN + length - 1, len(text) - begin), begin)
        first, at, anchor = anchors(part, length)
        starts = np.diff(first, append=len(part) - length + 1)
        ends = first + starts - 1 + length
        content = [xxhash.xxh64_intdigest(text[begin + a : begin + b]) for a, b in zip(first.tolist(), ends.tolist())]
        yield first + begin, starts, at - first, anchor, np.array(content, np.uint64)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling; the last symbol must occur once."""
    rank, size = symbols.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:] + 1
        keys = (rank << 32) | after
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        size *= 2
        if new[-1] == len(rank) - 1 or size >= len(rank):
            return order


def long_prefix_groups(symbols: np.ndarray, length: int) -> np.ndarray:
    """Number the suffixes so that those that share their first ``length`` symbols have one number.

    Works on the Burrows-Wheeler transform. An interval of rows holds the suffixes with
    one common prefix; putting a symbol in front maps those of its rows that have this
    symbol in the transform to adjacent rows. So two adjacent rows that begin alike share one
    symbol more than the least that the rows between their images share. Step by
    step this finds all borders where 0, 1, 2, ... symbols are shared, and it stops
    when only rows that share ``length`` symbols are left together.
    """
    order = suffix_order(symbols)
    row = np.empty(len(order), np.int64)
    row[order] = np.arange(len(order))
    transform = symbols[order - 1]
    image = np.empty(len(order), np.int64)  # the row whose extension by its transform symbol is this row
    image[row[order - 1]] = np.arange(len(order))
    begins = np.empty(len(order), symbols.dtype)
    begins[row[order - 1]] = transform
    border = np.concatenate([[True], begins[1:] != begins[:-1]])
    together = np.flatnonzero(~border)
    for _ in range(length - 1):
        passed = np.cumsum(border)
        parted = passed[image[together]] > passed[image[together - 1]]
        if not parted.any():
            break  # the borders stay as they are from here on
        border[together[parted]] = True
        together = together[~parted]
    return (np.cumsum(border) - 1)[row]


def repeated_starts(pieces: list[tuple[bytes, int, int, int]], length: int) -> list[np.ndarray]:
    """For each piece (bytes, lead, starts, copies) which of its starts begin a string of ``length`` bytes that recurs.

    Pieces are laid out so that anchors begin at whole symbols of WORD bytes. A string of
    ``length`` bytes then holds a number of whole symbols, found repeated by
    ``long_prefix_groups``, and parts of one symbol at each end, which are compared
    exactly. A piece with copies is put in twice, which shows all its strings as repeated.
    """
    laid, owners, firsts, size = [], [], [], 0
    for i, (text, lead, _, copies) in enumerate(pieces):
        pad = -lead % WORD
        padded = b"\0" * pad + text + b"\0" * (-(pad + len(text)) % WORD + WORD)
        for _ in range(min(copies, 2)):
            laid.append(padded)
            owners.append(i)
            firsts.append(size + pad)
            size += len(padded)
    words = np.frombuffer(b"".join(laid), "<u8")
    values, symbols = np.unique(words, return_inverse=True)
    ends = np.cumsum([len(x) // WORD for x in laid]) - 1
    symbols[ends] = len(values) + np.arange(len(ends))  # each piece ends in a symbol of its own
    whole = length // WORD - 1
    groups = long_prefix_groups(symbols, whole)

    counts = np.array([pieces[i][2] for i in owners])
    offsets = np.cumsum(counts) - counts
    start = np.repeat(np.array(firsts) - offsets, counts) + np.arange(counts.sum())
    inner = -(-start // WORD)  # the first whole symbol of each string
    head = WORD * inner - start  # its bytes before that
    rest = length - WORD * whole  # bytes beside the whole symbols
    tail = rest - head
    low = lambda n: np.where(n >= WORD, ~np.uint64(0), (np.uint64(1) << (8 * np.minimum(n, WORD - 1)).astype(np.uint64)) - np.uint64(1))
    left = words[inner - 1] & ~low(WORD - head)
    right = words[inner + whole] & low(tail)
    more = words[np.minimum(inner + whole + 1, len(words) - 1)] & low(np.maximum(tail - WORD, 0))
    keys = (groups[inner] * WORD + head).astype(np.uint64) * MIX
    for part in (left, right, more):
        keys = ((keys ^ (keys >> np.uint64(31))) + part) * MIX
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    found = {i: again[o : o + n] for i, o, n in zip(owners, offsets, counts)}
    return [found[i] for i in range(len(pieces))]


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return edges - [0, 1]


def _split_hot_anchors(pieces: DataFrame, length: int, max_group: int) -> tuple[DataFrame, DataFrame | None]:
    """Pieces of anchors with at most ``max_group`` different pieces, and the repeated runs of all others.

    The strings of a very frequent anchor are counted by their hashes, first within each
    task, so its pieces never meet in one place. Runs have anchor, content, a and b, the
    first and last start in the piece; without frequent anchors there is no such table.
    """
    hot = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_group).select("anchor")
    hot = stage(hot, "hot-anchors")
    if hot.isEmpty():
        return pieces, None

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                starts = part.column(2).to_numpy()
                found = [xxhash.xxh64_intdigest(piece[i : i + length]) for piece, n in zip(part.column(4).to_pylist(), starts) for i in range(n)]
                columns = [np.repeat(part.column(i).to_numpy(), starts) for i in (0, 1, 3)]
                start = np.concatenate([np.arange(n, dtype=np.int32) for n in starts])
                arrays = [*columns, start, np.array(found, np.uint64).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["anchor", "content", "copies", "start", "string"])

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for anchor, content, starts in zip(*(c.to_pylist() for c in batch.columns)):
                flags = np.zeros(max(starts) + 1, bool)
                flags[starts] = True
                out += [(anchor, content, a, b) for a, b in _runs(flags).tolist()]
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "a", "b"])

    frequent = pieces.join(hot, "anchor", "left_semi").select("anchor", "content", "starts", "copies", "piece")
    strings = stage(frequent.mapInArrow(hashes, "anchor long, content long, copies long, start int, string long"), "strings")
    again = stage(strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string"), "repeated-strings")
    starts = strings.join(again, "string", "left_semi").groupBy("anchor", "content").agg(F.collect_list("start").alias("starts"))
    return pieces.join(hot, "anchor", "left_anti"), starts.mapInArrow(join_runs, RUN)


def repeated_spans(docs: DataFrame, length: int, max_group: int = 4000) -> DataFrame:
    """document, digest and spans (begin, end in bytes) covered by strings of ``length`` bytes that recur in ``docs``.

    ``docs`` has document, digest and body, the text's bytes. Every string of ``length``
    bytes belongs to one anchor, and equal strings to equal anchors, so pieces of text
    with one anchor are compared together and no others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, digest, body in zip(*map(pa.Array.to_pylist, batch.columns[:2]), batch.column(2)):
                for first, starts, lead, anchor, content in pieces_of(body.as_py(), length):
                    same = [pa.array(np.full(len(first), x)) for x in (document, digest)]
                    columns = [anchor.view(np.int64), content.view(np.int64), lead.astype(np.int32), starts.astype(np.int32), first]
                    yield pa.RecordBatch.from_arrays([*same, *map(pa.array, columns)], names=["document", "digest", "anchor", "content", "lead", "starts", "first"])

    long_enough = docs.where(F.octet_length("body") >= length)
    marks = stage(long_enough.mapInArrow(find, f"document long, digest long, {PIECE}, first long"), "anchors")
    # Written on its own, so the join below deals both sides anew and can split a very frequent anchor.
    shared = stage(marks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "frequent-anchors")
    marks = stage(marks.join(shared, "anchor", "left_semi"), "shared-anchors")

    # The text of each different piece is taken from one of the documents that hold it.
    piece = ["anchor", "content", "lead", "starts"]
    different = marks.groupBy(*piece).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("document", "digest", "first")).alias("at"))
    wanted = different.groupBy("at.document", "at.digest").agg(F.collect_list(F.struct(*piece, "copies", "at.first")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, rows in zip(batch.column(0), batch.column(1)):
                body, rows = body.as_py(), pa.array(rows.as_py())
                first, starts = (rows.field(n).to_pylist() for n in ("first", "starts"))
                text = pa.array([body[a : a + n - 1 + length] for a, n in zip(first, starts)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.field("anchor"), rows.field("content"), rows.field("lead").cast("int32"), rows.field("starts").cast("int32"), rows.field("copies"), text],
                    names=[*piece, "copies", "piece"],
                )

    texts = long_enough.join(wanted, ["document", "digest"]).select("body", "wanted")
    pieces = stage(texts.mapInArrow(cut, f"{PIECE}, copies long, piece binary"), "pieces")
    pieces, hot_runs = _split_hot_anchors(pieces, length, max_group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BLOCK_BYTES and row[0] != last:
                    yield compared(block)
                    block, size = [], 0
                block.append(row)
                last, size = row[0], size + len(row[5]) * min(row[4], 2)
        if block:
            yield compared(block)

    def compared(block: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([(row[5], row[2], row[3], row[4]) for row in block], length)
        out = [(row[0], row[1], a, b) for row, flags in zip(block, found) for a, b in _runs(flags).tolist()]
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "a", "b"])

    dealt = pieces.select("anchor", "content", "lead", "starts", "copies", "piece")
    runs = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, RUN)
    if hot_runs is not None:
        runs = runs.unionByName(hot_runs)
    spans = marks.join(runs, ["anchor", "content"]).select(
        "document", "digest", (F.col("first") + F.col("a")).alias("begin"), (F.col("first") + F.col("b") + length).alias("end")
    )
    return spans.groupBy("document", "digest").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, max_group: int = 4000) -> DataFrame:
    """Remove from each text every byte that a string of ``length`` bytes covers which occurs elsewhere, too.

    ``docs`` has doc_id and text. Texts are compared as UTF-8; matches lie within one
    document each, overlaps count, and every copy goes, the first included. Returns per
    row ``source_row`` (a struct of all columns but text), n_bytes, spans (array of begin and
    end of the removed runs, in order) and kept, the remaining bytes. A null text is empty.
    Equal rows are copies of each other.
    """
    body = F.coalesce("text", F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("source_row")
    keyed = docs.select(
        others, F.coalesce("doc_id", F.lit(-1)).cast("long").alias("document"), F.xxhash64(body).alias("digest"), body.cast("binary").alias("body")
    )
    spans = repeated_spans(keyed.select("document", "digest", "body"), length, max_group)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for body, found in zip(batch.column(1), batch.column(2)):
                body, runs = body.as_py(), []
                for begin, end in sorted((s["begin"], s["end"]) for s in found.as_py() or ()):
                    if runs and begin <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"begin": begin, "end": end})
                bounds = [0, *(x for run in runs for x in (run["begin"], run["end"])), len(body)]
                merged.append(runs)
                kept.append(b"".join(body[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            size = pa.array([len(b) for b in batch.column(1).to_pylist()], pa.int64())
            span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, pa.array(merged, span), pa.array(kept, pa.binary())], names=["source_row", "n_bytes", "spans", "kept"]
            )

    joined = keyed.join(spans, ["document", "digest"], "left").select("source_row", "body", "spans")
    row = joined.schema["source_row"].dataType.simpleString()
    return joined.mapInArrow(remove, f"source_row {row}, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (doc_id, text, n_chars) with repeated passages cut out, as in ``remove_repeats``, and n_chars updated.

    A character of which a part is removed goes whole. Documents of which nothing is
    left are dropped; texts that were empty stay.
    """
    removed = remove_repeats(docs, length).where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    text = F.when(F.size("spans") > 0, F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")).otherwise(F.col("kept").cast("string"))
    texts = removed.select("source_row.*", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
