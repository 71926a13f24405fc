"""Incremental merging equals the full build, and repeats or restarts add nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from georisk.operators import clean, grid
from georisk.plans.merge import GridStore, delivery_totals, merge_deliveries
from tests.golden import golden_frame


def _deliveries(spark):
    raw = golden_frame(spark)
    # Three made-up monthly deliveries; record 1 arrives twice, as a late copy.
    when = F.when(F.col("record_id") % 3 == 0, F.lit(dt.datetime(2025, 2, 5))).when(
        F.col("record_id") % 3 == 1, F.lit(dt.datetime(2025, 3, 5))
    ).otherwise(F.lit(dt.datetime(2025, 4, 5)))
    raw = raw.withColumn("loaded_at", when.cast("timestamp_ntz"))
    late_copy = raw.filter("record_id = 1").withColumn("loaded_at", F.lit(dt.datetime(2025, 6, 5)).cast("timestamp_ntz"))
    return raw.unionByName(late_copy)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merged_grid_equals_full_build(spark, scratch):
    raw = _deliveries(spark)
    merged = merge_deliveries(spark, raw, os.path.join(scratch, "store"))
    assert _rows(merged) == _rows(grid.risk_grid(clean.accident_rows(raw)))


def test_repeat_and_restart_add_nothing(spark, scratch):
    raw = _deliveries(spark)
    root = os.path.join(scratch, "store")
    merge_deliveries(spark, raw, root)
    store = GridStore(spark, root)
    before = store.version
    totals = delivery_totals(clean.accident_rows(raw))
    first = raw.select(F.min("loaded_at")).first()[0]
    assert store.merge(totals, first) is False
    assert GridStore(spark, root).version == before
    again = merge_deliveries(spark, raw, root)
    assert _rows(again) == _rows(grid.risk_grid(clean.accident_rows(raw)))
    assert GridStore(spark, root).version == before


def test_later_deliveries_are_merged_into_the_same_store(spark, scratch):
    raw = _deliveries(spark)
    root = os.path.join(scratch, "store")
    for last in (dt.datetime(2025, 2, 5), dt.datetime(2025, 3, 5), dt.datetime(2025, 6, 5)):
        seen = raw.filter(F.col("loaded_at") <= F.lit(last).cast("timestamp_ntz"))
        merged = merge_deliveries(spark, seen, root)
        assert _rows(merged) == _rows(grid.risk_grid(clean.accident_rows(seen)))


def test_delivery_totals_add_up(spark):
    raw = _deliveries(spark)
    totals = delivery_totals(clean.accident_rows(raw))
    assert totals.agg(F.sum("total_accidents")).first()[0] == clean.accident_rows(raw).count()
