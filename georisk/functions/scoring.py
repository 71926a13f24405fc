"""Score, band and exact-mean helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from georisk.config import RiskConfig


def raw_score(deaths: Column, injuries: Column, accidents: Column, cfg: RiskConfig) -> Column:
    """Severity-weighted raw score: deaths, injuries and accidents times their weights."""
    return (
        deaths * F.lit(cfg.death_weight)
        + injuries * F.lit(cfg.injury_weight)
        + accidents * F.lit(cfg.accident_weight)
    ).cast("long")


def normalised_score(raw: Column, max_raw: Column) -> Column:
    """Raw score relative to the largest raw score, in percent, rounded half up to 1 dp
    and capped at 100. Divide first, then scale: 23 of 80 gives 28.7. A scope without a
    positive maximum scores 0.0."""
    scaled = F.round(raw / max_raw * F.lit(100.0), 1)
    return F.when(max_raw > 0, F.least(F.lit(100.0), scaled)).otherwise(F.lit(0.0))


def risk_level(score: Column, cfg: RiskConfig) -> Column:
    """Band of a score: HIGH, MEDIUM or LOW."""
    return (
        F.when(score >= cfg.high_band, F.lit("HIGH"))
        .when(score >= cfg.medium_band, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def tenths(score: Column) -> Column:
    """A 1-dp score as an exact integer count of tenths."""
    return F.round(score * F.lit(10.0)).cast("long")


def exact_mean(sum_units: Column, n: Column, unit_decimals: int, out_decimals: int) -> Column:
    """Exact mean of non-negative values given as integer units of 10^-unit_decimals,
    rounded half up to `out_decimals`. Integer arithmetic keeps the mean independent of
    summation order and free of binary rounding ties."""
    shift = 10 ** (out_decimals - unit_decimals) if out_decimals >= unit_decimals else None
    if shift is None:
        raise ValueError("out_decimals must be at least unit_decimals")
    num = sum_units * F.lit(2 * shift) + n
    den = n * F.lit(2)
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(n > 0, quotient / F.lit(float(10**out_decimals)))
