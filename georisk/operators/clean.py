"""Cleaning: raw party rows to typed accident rows.

A party row is one road user of an accident; the row whose party order is exactly
"1" stands for the accident. Rows are kept when both coordinates read as numbers
inside the configured box. Repeated delivery rows are all kept (the grid counts a
copy once per copy); queries that need one row per record drop copies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.config import DEATH_LABEL, DEFAULT, INJURY_LABEL, RiskConfig
from georisk.functions import (
    cell_index,
    city_of,
    decimal_text,
    has_labelled_count,
    hour_of,
    labelled_count,
    lenient_int,
    to_double,
)

ACCIDENT_COLUMNS = (
    "record_id",
    "lat",
    "lng",
    "hour",
    "month",
    "speed_limit",
    "deaths",
    "injuries",
    "severity",
    "weather",
    "road_type",
    "cause",
    "police_unit",
    "lat_idx",
    "lng_idx",
)

# Raw columns replaced by typed values; their text stays available with a `_text` suffix.
TYPED_FIELDS = ("lat", "lng", "month", "speed_limit", "party_age")

REJECT_REASONS = ("bad_coordinates", "outside_box", "not_first_party")


def typed_party_rows(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Add typed values and row-level flags to raw party rows.

    Columns added: lat, lng (double), coords_parse, in_box, first_party, hour, month,
    speed_limit, party_age (int), deaths, injuries (int, 0 when absent),
    casualties_parsed, city, lat_idx, lng_idx. All other raw columns pass through;
    Catalyst prunes whatever a query does not read, down to the scan.
    """
    box = cfg.box
    base = raw.withColumnsRenamed({c: c + "_text" for c in TYPED_FIELDS})
    lat, lng = to_double("lat_text"), to_double("lng_text")
    parses = decimal_text("lat_text").isNotNull() & decimal_text("lng_text").isNotNull()
    in_box = parses & lat.between(box.lat_min, box.lat_max) & lng.between(box.lng_min, box.lng_max)
    return base.withColumns(
        {
            "lat": lat,
            "lng": lng,
            "coords_parse": parses,
            "in_box": F.coalesce(in_box, F.lit(False)),
            "first_party": F.coalesce(F.col("party_seq") == "1", F.lit(False)),
            "hour": hour_of("time_hhmmss"),
            "month": lenient_int("month_text"),
            "speed_limit": lenient_int("speed_limit_text"),
            "party_age": lenient_int("party_age_text"),
            "deaths": labelled_count("casualties", DEATH_LABEL),
            "injuries": labelled_count("casualties", INJURY_LABEL),
            "casualties_parsed": has_labelled_count("casualties", DEATH_LABEL)
            & has_labelled_count("casualties", INJURY_LABEL),
            "city": city_of("police_unit"),
            "lat_idx": cell_index("lat_text", cfg.cells_per_degree),
            "lng_idx": cell_index("lng_text", cfg.cells_per_degree),
        }
    )


def _has_coordinates() -> F.Column:
    # Plain column predicates, so they reach the scan as pushed filters.
    return F.col("lat_text").isNotNull() & F.col("lng_text").isNotNull()


def in_box_rows(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Typed party rows of any party order whose coordinates pass the box test."""
    return typed_party_rows(raw, cfg).filter(_has_coordinates() & F.col("in_box"))


def accident_rows(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Typed, in-box, first-party rows: the accidents. Repeated rows are all kept."""
    first = F.col("party_seq") == "1"
    return typed_party_rows(raw, cfg).filter(first & _has_coordinates() & F.col("in_box"))


def clean_accidents(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One row per kept distinct record: the published accident columns.

    Copies of a record are identical in every column, so distinct rows, found by hashing
    alone, are distinct records.
    """
    return accident_rows(raw, cfg).select(*ACCIDENT_COLUMNS).distinct()


def reject_reason() -> F.Column:
    """First reason a typed row is dropped by the clean step, NULL when it is kept."""
    return (
        F.when(~F.col("coords_parse"), F.lit("bad_coordinates"))
        .when(~F.col("in_box"), F.lit("outside_box"))
        .when(~F.col("first_party"), F.lit("not_first_party"))
    )


def rejected_party_rows(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Raw rows the clean step drops, with all raw columns and the first reason."""
    typed = typed_party_rows(raw, cfg).withColumn("reason", reject_reason())
    return typed.filter(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def casualty_parse(raw: DataFrame) -> DataFrame:
    """Deaths and injuries of every distinct party record, missing counts as 0."""
    return raw.select("record_id", "casualties").distinct().select(
        "record_id",
        "casualties",
        labelled_count("casualties", DEATH_LABEL).alias("deaths"),
        labelled_count("casualties", INJURY_LABEL).alias("injuries"),
        (has_labelled_count("casualties", DEATH_LABEL) & has_labelled_count("casualties", INJURY_LABEL)).alias(
            "parsed"
        ),
    )


def city_extraction(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL police unit with the city it names and its row count."""
    return (
        raw.filter(F.col("police_unit").isNotNull())
        .groupBy("police_unit")
        .agg(F.count(F.lit(1)).alias("party_rows"))
        .select("police_unit", city_of("police_unit").alias("city"), "party_rows")
    )
