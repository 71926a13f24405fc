"""georisk: road-accident risk analytics on Spark.

Raw party rows are cleaned into accidents, aggregated into a scored latitude/longitude
grid with city, hourly and cause statistics, and locations are scored against the grid
with a distributed radius join. See the README for the jobs and how to run them.
"""

from georisk.config import DEFAULT, FINE, Box, RiskConfig

__all__ = ["Box", "DEFAULT", "FINE", "RiskConfig"]
