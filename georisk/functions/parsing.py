"""Lenient text parsing as Spark column expressions.

Delivered files carry every field as text, and real deliveries are dirty: empty
strings, `n/a`, `不詳`, `50.0`, unpadded times. Each helper returns NULL for text it
cannot read instead of failing, so the same plan runs with ANSI mode on or off,
and every helper stays a JVM-side expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from georisk.config import CITY_PATTERN

# Decimal number text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Integer-like text: optional sign, digits and an optional fraction that is ignored.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: str | Column) -> Column:
    """Trimmed text when it is a plain decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t)


def to_double(c: str | Column) -> Column:
    """The double value of a plain decimal number text, else NULL."""
    return decimal_text(c).try_cast("double")


def lenient_int(c: str | Column) -> Column:
    """Integer part of trimmed text such as `50`, `-1` or `50.7`; NULL otherwise.

    `.5`, `不詳`, empty text and values outside the 32-bit range give NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def hour_of(c: str | Column) -> Column:
    """Hour from an `HHMMSS` time: the first two characters when both are digits.

    The time is neither padded nor range checked, so `83000` gives 83.
    """
    head = F.substring(_col(c), 1, 2)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))


def labelled_count(c: str | Column, label: str) -> Column:
    """Digits right after the first `label` in the text, as an int; 0 when absent."""
    digits = F.regexp_extract(_col(c), label + r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def has_labelled_count(c: str | Column, label: str) -> Column:
    """True when the text carries digits right after `label`; NULL text gives false."""
    return F.coalesce(_col(c).rlike(label + r"[0-9]"), F.lit(False))


def cell_index(c: str | Column, cells_per_degree: int) -> Column:
    """Grid index of a coordinate text: its exact decimal value times the cells per
    degree, rounded half up. Uses decimal arithmetic so that `25.025` gives 2503."""
    digits = len(str(cells_per_degree)) - 1
    if 10**digits != cells_per_degree:
        raise ValueError("cells_per_degree must be a power of ten")
    exact = decimal_text(c).try_cast("decimal(38,18)")
    return (F.round(exact, digits) * F.lit(cells_per_degree)).try_cast("long")


def city_of(c: str | Column) -> Column:
    """City named at the start of a police unit: two or three characters then 縣 or 市.

    A unit that names no city (a national bureau) gives an empty string; NULL stays NULL.
    """
    return F.regexp_extract(_col(c), CITY_PATTERN, 1)
