"""Shared lines against a plain count over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tallyspark.llm.lines import drop_shared_lines, keep_bitmaps


def without_shared_lines(rows: list[tuple], min_chars: int, min_documents: int) -> list[tuple]:
    blanks = " \t\n\x0b\f\r"
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blanks))
    order = lambda doc_id: (doc_id is not None, doc_id or 0)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        goes = lambda k: len(k) >= min_chars and len(holders[k]) >= min_documents and max(holders[k]) != order(doc_id)
        kept = [line for line in lines if not goes(key(line))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_documents", [2, 3, 5])
def test_lines_equal_a_plain_count(spark, min_documents):
    # Made-up lines, a few of them in very many documents.
    pick = random.Random(min_documents)
    lines = ["Common line", " common LINE\t", "Ünique ÄÖ", "ünique ÄÖ", "short", "", "\x0bvertical tab\r", *(f"line number {i}" for i in range(60))]
    text = lambda: "\n".join(pick.choice(lines[:7] if pick.random() < 0.5 else lines) for _ in range(pick.randrange(9)))
    rows = [(i, text()) for i in range(300)] + [(7, text()), (None, text()), (None, None), (400, None), (401, ""), (402, "x" * 50_000 + "\nCommon line")]
    rows += [(500, "a line of its own\nCommon line\nCommon line")] * 2
    df = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, digest int").repartition(7)
    found = [(r.source_row.doc_id, r.n_lines, r.n_dropped, bytes(r.kept).decode()) for r in drop_shared_lines(df, 8, min_documents).collect()]
    assert sorted(found, key=repr) == without_shared_lines(rows, 8, min_documents)


def test_no_documents_give_no_bitmaps(spark):
    assert keep_bitmaps(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
