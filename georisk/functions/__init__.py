"""Column expressions shared by the operators: parsing, geometry and scoring."""

from georisk.functions.geo import centre, haversine_km, snap_index
from georisk.functions.parsing import (
    cell_index,
    city_of,
    decimal_text,
    has_labelled_count,
    hour_of,
    labelled_count,
    lenient_int,
    to_double,
)
from georisk.functions.scoring import exact_mean, normalised_score, raw_score, risk_level, tenths

__all__ = [
    "cell_index",
    "centre",
    "city_of",
    "decimal_text",
    "exact_mean",
    "has_labelled_count",
    "haversine_km",
    "hour_of",
    "labelled_count",
    "lenient_int",
    "normalised_score",
    "raw_score",
    "risk_level",
    "snap_index",
    "tenths",
    "to_double",
]
