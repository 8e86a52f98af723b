"""Hard negatives: rows of another label that score almost as high as an anchor's own kind."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.storage import stage
from tallyspark.llm.vectors import complete, matrix

FIELDS = 4096  # rows whose components share one wide integer


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The exact inner products of each anchor with all rows, for integers whose products fit 64 bits.

    Components are shifted to be at least zero. The first components of many rows lie in
    separate fields of one wide integer, so do the second ones, and so on. Each of these integers
    is multiplied by the anchor's component, and the sum holds every row's product in its own
    field. Fields are wide enough that none runs over into the next.
    """
    if not len(anchors) or not len(rows):
        yield from (np.zeros(len(rows), np.int64) for _ in anchors)
        return
    low_anchor, low_row = int(anchors.min()), int(rows.min())
    most = (int(anchors.max()) - low_anchor) * (int(rows.max()) - low_row) * rows.shape[1]
    words, kind = (1, "<u4") if most < 1 << 32 else (1, "<u8") if most < 1 << 64 else (2, "<u8")
    packed = []
    for at in range(0, len(rows), FIELDS):
        part = (rows[at : at + FIELDS] - low_row).T
        fields = np.zeros((*part.shape, words), kind)
        fields[:, :, 0] = part
        packed.append((part.shape[1], [int.from_bytes(f.tobytes(), "little") for f in fields]))
    # What the shifts add to each product; sums wrap around 64 bits and come out right.
    added = low_anchor * rows.sum(1)
    for anchor in anchors:
        shifted = (anchor - low_anchor).tolist()
        sums = [sum(map(mul, shifted, integers)).to_bytes(n * words * int(kind[2]), "little") for n, integers in packed]
        found = np.frombuffer(b"".join(sums), kind)[::words].astype(np.int64)
        yield found + (added + low_row * sum(shifted))


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _pairs(anchors: DataFrame, rows: DataFrame, pick: Callable, schema: str, block_rows: int, slice_rows: int) -> DataFrame:
    """What ``pick`` finds for each anchor in each block of rows.

    Anchors and rows are dealt to slices and blocks of even size by a hash of vec_id, and every
    slice meets every block once, so no label, however frequent, burdens a single task.
    """
    blocks, slices = (df.count() // size + 1 for df, size in ((rows, block_rows), (anchors, slice_rows)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("*", dealt(slices).alias("slice"), each(blocks).alias("block"))
    searched = rows.select("*", dealt(blocks).alias("block"), each(slices).alias("slice"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (right[c].to_numpy() for c in ("vec_id", "label"))
        products = packed_products(matrix(left["vector"], len(left)), matrix(right["vector"], len(right)))
        found = [row for anchor, scores in zip(left.drop_columns(["vector"]).to_pylist(), products) for row in pick(anchor, ids, labels, scores)]
        names = [field.split()[0] for field in schema.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names)

    return asked.groupBy("slice", "block").cogroup(searched.groupBy("slice", "block")).applyInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    k: int = 10,
    lowest: int = 30,
    highest_share: int = 90,
    block_rows: int = 20_000,
    slice_rows: int = 2_000,
) -> DataFrame:
    """Rows of other labels that an anchor scores nearly like its positives.

    ``vectors`` has vec_id, label (long) and vector (array of long); a score is the inner product.
    An anchor's positives are the ``positives`` other rows of its label that score highest.
    For each of them, the negatives are the ``k`` highest rows of other labels whose score is
    ``lowest`` to ``highest_share`` percent of the positive's; rows above that are likely
    to mean the same. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score; no rows for anchors without positives or without such negatives. Rows with a null
    vec_id, label, vector or entry take no part, nor do vectors that differ in length from
    most. Rows with an anchor's own vec_id are neither its positives nor its negatives. Entries beyond
    2 to the 26th leave too little room for exact products, and their rows take no part. Other
    columns are ignored.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
    small = F.forall("vector", lambda x: F.abs(x) <= 1 << 26)
    columns = [F.col(c).cast("long").alias(c) for c in ("vec_id", "label")]
    rows = complete(known, "vector").where(small).select(*columns, F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = stage(rows, "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def alike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        for i in same[highest(scores[same], ids[same], positives)].tolist():
            yield anchor["vec_id"], int(ids[i]), int(scores[i])

    near = _pairs(anchors, rows, alike, "anchor_id long, positive_id long, positive_score long", block_rows, slice_rows)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    wanted = stage(anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    def unlike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"]))
        ids, scores = ids[others], scores[others]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            inside = np.flatnonzero((scores >= -(-lowest * score // 100)) & (scores <= highest_share * score // 100))
            for i in inside[highest(scores[inside], ids[inside], k)].tolist():
                yield anchor["vec_id"], positive["positive_id"], int(ids[i]), score, int(scores[i])

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _pairs(wanted, rows, unlike, schema, block_rows, slice_rows)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
