"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.storage import stage

SEED = 42
HASHES_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, a digest and the fingerprint of each text, both as signed 64-bit integers."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(2)]
            signed = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(signed)], names=["doc_id", "digest", "fingerprint"])

    texts = docs.select("doc_id", _digest().alias("digest"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, digest long, fingerprint long")


def _digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """The fewest cuts (low bit, width) of 64 bits such that one differs in at most one bit."""
    n = max_bits // 2 + 1
    bounds = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _bits(value: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``max_bits`` bits, each pair once.

    Fingerprints are cut into the fewest segments of which one must differ in at
    most one bit. Every segment is indexed once for each of its bits, with that bit
    left out: two segments share such a variant exactly if they differ in that bit
    or not at all. An equality join on the variants finds the candidates. Of all
    variants that a pair shares, only the first counts, and the whole fingerprints
    are compared.

    The join sorts and merges: Spark estimates the indexed side by the much smaller
    table before it and would otherwise gather all variants on the driver.
    """
    segments = _segments(max_bits)
    variants = [
        F.struct(
            F.lit(low + bit).alias("left_out"),
            _bits(F.col("fingerprint"), (low, width)).bitwiseAND(F.lit(~(1 << bit))).alias("rest"),
        )
        for low, width in segments
        for bit in range(width)
    ]
    indexed = distinct.select("fingerprint", F.inline(F.array(*variants)))
    left, right = indexed.alias("l"), indexed.hint("merge").alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    first = F.lit(None)
    for low, width in reversed(segments):
        part = _bits(differing, (low, width))
        lowest = F.lit(low) + F.bit_count(part.bitwiseAND(-part) - 1)
        first = F.when(part == 0, low).when(F.bit_count(part) == 1, lowest).otherwise(first)
    return left.join(
        right,
        (F.col("l.left_out") == F.col("r.left_out"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(differing) <= max_bits)
        & (F.col("l.left_out") == first),
    ).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def _components(hashed: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, first_id (its smallest doc_id) and component of each different fingerprint."""
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    return linked.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, fingerprint (signed 64-bit integer) and component_id, the
    smallest doc_id that can be reached over links, per row of ``docs`` (doc_id, text).
    Texts of equal fingerprint meet as one row before any comparison, so thousands of
    copies cost no more than one. A null or blank text has the fingerprint zero and is
    linked like any other. Repeated rows stay; other columns are ignored.

    The last join sorts and merges: rows of copies take so few bytes in their files that Spark,
    which goes by the files' size, would gather millions of them on the driver.
    """
    hashed = stage(fingerprints(docs, shingle_words), "fingerprints")
    lowest = _components(hashed, max_bits)
    ids = lowest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = lowest.join(ids, "component").select("fingerprint", "component_id")
    return hashed.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each group, the one with the smallest doc_id, with all columns of ``docs``.

    Rows are told apart by doc_id and text, so a row without a doc_id stays only if its
    group has no other. Of rows that are equal in both, any one stays.
    """
    hashed = stage(fingerprints(docs, shingle_words), "fingerprints")
    rows = hashed.groupBy("fingerprint", "doc_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    rows = stage(rows.join(_components(hashed, max_bits).select("fingerprint", "component"), "fingerprint"), "different-rows")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    best = rows.groupBy("component").agg(F.min(row).alias("best"), F.sum("n").alias("size")).where("size > 1")
    # Written on its own, so the join below deals both sides anew and can split a very large group.
    best = stage(best, "first-rows")
    # Rows that go, and such that stay but occur more than once.
    marked = rows.join(best, "component").select("doc_id", "digest", "n", row.eqNullSafe(F.col("best")).alias("stays"))
    marked = stage(marked.where("NOT stays OR n > 1").select(F.col("doc_id").alias("id"), F.col("digest").alias("mark"), "stays"), "copies")
    keyed = docs.select(F.struct("*").alias("document"), "doc_id", _digest().alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("mark"))
    repeated = keyed.join(marked.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return keyed.join(marked, same, "left_anti").unionByName(repeated).select("document.*")
