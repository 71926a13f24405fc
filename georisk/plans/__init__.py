"""End-to-end jobs: the batch build, incremental merging and runnable jobs."""
