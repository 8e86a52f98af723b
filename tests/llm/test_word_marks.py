"""Abusive words next to marks of all kinds."""

from __future__ import annotations

import pytest

from tallyspark.llm.toxicity import HitCounter


@pytest.mark.parametrize("text", ["scum\u2026", "a\u2014scum\u2014b", "\u2018scum\u2019", "a\u00a0scum\u00a0b", "_scum_", "scum, b"])
def test_a_word_counts_next_to_any_mark(text):
    assert HitCounter(["scum"]).count(text)[0] == 1
