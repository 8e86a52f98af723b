"""Bounded samples that no single task has to gather and sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """About ``size`` of ``rows``, all if there are fewer, picked by a hash of their ``keys``.

    Each task passes on only the rows whose hash lies below a threshold set by the number of
    rows, so nothing else moves. At most twice ``size`` rows are returned, even if very many share their keys.
    """
    spread = 1 << 32
    share = size / max(rows.count(), 1)
    picked = F.pmod(F.xxhash64(*keys), F.lit(spread)) < int(min(share, 1.0) * spread)
    return rows.where(picked).limit(2 * size)
