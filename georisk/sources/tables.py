"""Parquet tables of a data folder: raw party rows, location requests, source lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARTY_RECORDS = "party_records"
LOCATIONS = "locations"
SOURCE_LINES = "source_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def party_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw party rows: record_id, source_file, loaded_at and the raw text fields."""
    return read_table(spark, folder, PARTY_RECORDS)


def locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location requests: probe_id, account_id, client_ref, lat, lng, radius_km, requested_at."""
    return read_table(spark, folder, LOCATIONS)


def source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files as text lines: file_name, line_no, line."""
    return read_table(spark, folder, SOURCE_LINES)
