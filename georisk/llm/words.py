"""Column expressions for words and lines, shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Whole texts are read; NULL text counts as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_BREAKS = ("\t", "\n", "\x0b", "\f", "\r")


def without(text: Column, characters: str) -> Column:
    """`text` with every given character removed (plain searches, no regex)."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def spaced(text: Column) -> Column:
    """`text` with every word break turned into a space; NULL becomes empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), OTHER_BREAKS, F.coalesce(text, F.lit("")))


def split_words(spaced_text: Column) -> Column:
    """The words, in order, of a text that went through `spaced`."""
    return F.array_remove(F.split(spaced_text, " "), "")


def window_hashes(words: Column, n: int) -> Column:
    """64-bit hashes of every window of `n` consecutive words, in text order."""
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1))
    return F.when(
        F.size(words) >= n,
        F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(n)])),
    ).otherwise(F.array().cast("array<bigint>"))
