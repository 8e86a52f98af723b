"""Archives read back as written, and neighbours against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.neighbours import nearest_neighbours
from tallyspark.llm.warc import parse_records, read_archives, write_archives


def test_archives_store_a_payload_once(spark, scratch_dir):
    # Made-up pages; one holds text that looks like a record's end and the next one's start.
    long, tricky = "é" * 600, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "http://c", tricky), (4, "http://d", None), (5, "u", "short"), (6, "u", "short")]
    path = os.path.join(scratch_dir, "warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, records_by_size=((1000, 2), (1 << 31, 1)))
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    largest = max(sum(1 for _ in parse_records(open(os.path.join(path, f), "rb").read())) for f in os.listdir(path) if f.endswith(".gz"))
    assert largest <= 2
    assert len(found) == 6 and found[1].url == "http://a/b"
    assert (found[1].record_type, found[1].refers_to, found[1].payload, found[1].payload_bytes) == ("revisit", 2, None, 1200)
    assert found[1].payload_digest == found[2].payload_digest
    for page_id, _, html in rows[1:]:
        assert found[page_id].record_type == "response" and bytes(found[page_id].payload) == (html or "").encode()


def test_archives_keep_every_payload_of_repeated_and_missing_ids(spark, scratch_dir):
    a, b, c = "a" * 1200, "b" * 1200, "c" * 1200
    rows = [(7, a), (7, b), (9, a), (3, a), (3, a), (None, c), (None, a)]
    path = os.path.join(scratch_dir, "warc")
    write_archives(spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'u' AS url", "html"), path)
    found = [(r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in read_archives(spark, path).collect()]
    want = [(7, 9, None), (7, None, b), (9, None, a), (3, 9, None), (3, 9, None), (None, None, c), (None, 9, None)]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((150, 8)).round(1).tolist()
    vectors[20:40] = [vectors[19]] * 20
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None, *[0.0] * 6], [float("inf"), *[0.0] * 7]]
    rows = list(enumerate(vectors + odd))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(df, F.col("vec_id") % 10 == 0, block_rows=30).collect()
    data = np.array(vectors, np.float32).astype(float)
    for query in range(0, 150, 10):
        distance = np.sqrt(((data - data[query]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(150), distance)) if i != query][:10]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == want
    assert {r.query_id for r in found} == set(range(0, 150, 10))
    assert nearest_neighbours(df.limit(0), F.lit(True)).isEmpty()


def test_neighbours_are_found_through_the_learned_parts(spark):
    random = np.random.default_rng(6)
    vectors = (random.standard_normal((40, 16))[random.integers(0, 40, 4000)] * 2 + random.standard_normal((4000, 16))).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    found = nearest_neighbours(df, F.col("vec_id") % 40 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    data, right = vectors.astype(float), 0
    for r in found:
        distance = ((data - data[r.query_id]) ** 2).sum(1)
        distance[r.query_id] = np.inf
        right += len(set(r.ids) & set(np.argsort(distance)[:10].tolist()))
    assert len(found) == 100 and right >= 950
