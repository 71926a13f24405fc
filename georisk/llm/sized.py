"""Joins with a list of ids that may or may not be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.workspace import stage

# So many long ids take about 64 MB in every executor.
MOST_BROADCAST = 2_000_000


def ids_for_join(ids: DataFrame, label: str) -> DataFrame:
    """One column of ids, written once and counted: broadcast up to MOST_BROADCAST rows.

    The other side, mostly whole texts, then stays where it is. A longer list is joined by
    shuffling both sides."""
    written = stage(ids, label)
    return F.broadcast(written) if written.count() <= MOST_BROADCAST else written
