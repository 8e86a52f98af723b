"""Column expressions that turn corpus lines into word tokens and adjacent pairs.

A line is normalized by trimming the characters up to U+0020 from both ends,
lower-casing, and deleting (not replacing) every character other than ``a-z``,
blank, ``_`` and ``+``; so ``Don't`` becomes ``dont`` and ``x<TAB>y`` becomes
``xy``. Tokens are the blank-separated runs of at least two characters.
Everything stays a built-in expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by normalization: a-z, blank, underscore and plus.
DELETE_PATTERN = r"[^a-z _+]"
# Leading or trailing characters up to U+0020, the set Java's String.trim removes.
EDGE_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Tokens shorter than this are dropped.
MIN_TOKEN_LENGTH = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: Column | str) -> Column:
    """The normalized line; a null line reads as empty."""
    t = F.coalesce(_col(text), F.lit(""))
    trimmed = F.regexp_replace(t, EDGE_PATTERN, "")
    return F.regexp_replace(F.lower(trimmed), DELETE_PATTERN, "")


def tokens_of_normalized(normalized: Column | str, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Kept tokens of a normalized line, in order.

    After normalization a token is a maximal run of ``[a-z_+]``; matching runs
    of at least ``min_len`` characters keeps exactly the long-enough tokens.
    """
    return F.regexp_extract_all(_col(normalized), F.lit(f"[a-z_+]{{{min_len},}}"), F.lit(0))


def tokens(text: Column | str, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Kept tokens of a raw line."""
    return tokens_of_normalized(normalize(text), min_len)


def adjacent_pairs(toks: Column | str) -> Column:
    """Array of (word_a, word_b) structs, each token with the next one; empty below two tokens."""
    w = _col(toks)
    n = F.size(w)
    pairs = F.zip_with(
        F.slice(w, 1, n - 1),
        F.slice(w, 2, n - 1),
        lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")),
    )
    empty = F.array().cast("array<struct<word_a:string,word_b:string>>")
    return F.when(n >= 2, pairs).otherwise(empty)
