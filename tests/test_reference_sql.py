"""Every batch job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from georisk.plans import jobs
from georisk.plans.reference_sql import QUERIES

BATCH = sorted(name for name in QUERIES if hasattr(jobs, name))


def _norm(v):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        # pandas reads NaN and NULL alike, so both compare as missing.
        return (0, "") if math.isnan(v) else (2, round(v, 6))
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if hasattr(v, "isoformat"):
        return (3, pd.Timestamp(v).isoformat())
    return (5, str(v))


def _rows(records) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in records)


@pytest.fixture(scope="module")
def con(sf_small):
    c = duckdb.connect()
    for t in ("party_records", "locations", "source_lines"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", BATCH)
def test_job_equals_reference_sql(spark, sf_small, con, name):
    df = getattr(jobs, name)(spark, sf_small)
    got = df.collect()
    expected = con.execute(QUERIES[name]).fetchdf()
    expected = expected.astype(object).where(pd.notna(expected), None)
    assert df.columns == list(expected.columns)
    assert _rows(got) == _rows(expected.itertuples(index=False, name=None))
