"""Daily counts and the closing of days, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from georisk.streaming.daily_counts import daily_totals, with_closing
from tests.golden import golden_frame


def test_days_close_with_the_first_load_at_their_deadline(spark):
    party = golden_frame(spark).filter("record_id = 3").drop("record_id")
    # Occurrence date, load time and party order; made up for the test.
    loads = [
        ("20250101", "2025-01-05 08:00:00", "1"),
        ("20250101", "2025-02-15 23:59:59", "1"),  # the last second before the deadline
        ("20250131", "2025-02-16 00:00:00", "2"),  # no accident, but its load closes 1 January
        ("20250101", "2025-02-20 00:00:00", "1"),  # late
        ("20250201", "2025-02-20 00:00:00", "1"),
        ("20241201", "2025-02-20 00:00:00", "1"),  # late rows only
        ("20250230", "2025-02-20 00:00:00", "1"),  # no such day
    ]
    rows = spark.createDataFrame(loads, "occur_date string, loaded_at string, party_seq string")
    raw = party.drop("party_seq").crossJoin(rows).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    got = with_closing(daily_totals(raw)).orderBy("occur_date").collect()
    assert [tuple(r) for r in got] == [
        (date(2024, 12, 1), 0, 0, 1, True, datetime(2025, 2, 15, 23, 59, 59)),
        (date(2025, 1, 1), 2, 0, 1, True, datetime(2025, 2, 16)),
        (date(2025, 2, 1), 1, 0, 0, False, None),
    ]
