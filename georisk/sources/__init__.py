"""Inputs and outputs: Parquet tables, delivered CSV files, published tables."""
