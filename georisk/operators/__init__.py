"""DataFrame-to-DataFrame operators: cleaning, grid, statistics, spatial joins,
quality checks, approximations, clusters and models."""
