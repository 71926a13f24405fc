"""Delivery quality checks over raw party rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.operators.clean import typed_party_rows

CHECKS = (
    "bad_coordinates",
    "outside_box",
    "not_first_party",
    "bad_hour",
    "bad_casualties",
    "bad_speed_limit",
    "bad_month",
    "no_city",
    "repeated_row",
)


def _row_checks() -> dict[str, Column]:
    month = F.col("month")
    return {
        "bad_coordinates": ~F.col("coords_parse"),
        "outside_box": F.col("coords_parse") & ~F.col("in_box"),
        "not_first_party": ~F.col("first_party"),
        "bad_hour": F.col("hour").isNull() | (F.col("hour") > 23),
        "bad_casualties": ~F.col("casualties_parsed"),
        "bad_speed_limit": F.col("speed_limit").isNull(),
        "bad_month": month.isNull() | (month < 1) | (month > 12),
        "no_city": F.coalesce(F.col("city"), F.lit("")) == "",
    }


def data_quality_report(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One row per check: rows failing it (a row counts under every check it fails)
    and their share of all rows.

    Rows are first reduced per record_id (copies are identical, so one set of flags
    and a copy count per record), which also gives the repeated-row count; a global
    sum over that reduced table then gives every check in one pass."""
    checks = _row_checks()
    typed = typed_party_rows(raw, cfg)
    flags = [F.max(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in checks.items()]
    per_record = typed.groupBy("record_id").agg(F.count(F.lit(1)).alias("_copies"), *flags)
    sums = [F.sum(F.col(name) * F.col("_copies")).cast("long").alias(name) for name in checks]
    totals = per_record.agg(
        *sums,
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated_row"),
        F.sum("_copies").cast("long").alias("_all"),
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in CHECKS)
    long_form = totals.selectExpr(f"stack({len(CHECKS)}, {stacked}) as (check, rows)", "_all")
    return long_form.select(
        "check",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("_all") > 0, F.coalesce(F.col("rows"), F.lit(0)) / F.col("_all")).alias("share"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Records that occur in more than one row, with their number of copies."""
    return (
        raw.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_rows(raw: DataFrame, grace_days: int = 15, year: int = 2025) -> DataFrame:
    """Per occurrence month of distinct records with a valid date in `year`: records,
    those loaded more than `grace_days` after the month ended, and the largest whole
    number of days between the month's end and the load (0 when none is after it)."""
    text = F.col("occur_date")
    day = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    records = raw.select("record_id", "loaded_at", day.alias("_day")).dropDuplicates(["record_id"])
    records = records.filter(F.col("_day").isNotNull() & (F.year("_day") == year))
    month_end = F.add_months(F.trunc("_day", "month"), 1).cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", month_end, F.col("loaded_at").cast("timestamp_ntz"))
    late = F.col("loaded_at").cast("timestamp_ntz") > month_end + F.make_dt_interval(F.lit(grace_days))
    records = records.withColumns({"month": F.month("_day"), "_secs": secs, "_late": late})
    return records.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("_secs") > 0, F.floor(F.col("_secs") / 86400))), F.lit(0))
        .cast("int")
        .alias("max_delay_days"),
    )


def file_row_counts(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per source file: rows, distinct records, rows the clean step keeps, load range."""
    typed = typed_party_rows(raw, cfg)
    kept = F.col("in_box") & F.col("first_party")
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("record_id").alias("distinct_records"),
        F.count(F.when(kept, F.lit(1))).alias("accidents"),
        F.min(F.col("loaded_at").cast("timestamp_ntz")).alias("first_loaded"),
        F.max(F.col("loaded_at").cast("timestamp_ntz")).alias("last_loaded"),
    )
