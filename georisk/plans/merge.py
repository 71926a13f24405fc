"""Incremental grid maintenance: merge each delivery into stored cell totals.

Instead of rebuilding from every file, the store keeps mergeable cell totals (counts,
sums, smallest cause, speed sum and count, month set) and a ledger of the deliveries
already merged. Merging a delivery is a full outer join of the stored cells with the
delivery's per-cell totals, written as a new store version; the ledger is written
last, so a version without its ledger never counts, a restart resumes from the last
complete version, and a delivery already in the ledger is skipped. After every merge
the whole grid is rescored against its new worst cell and republished.

The per-delivery totals of all pending deliveries come from one aggregation over
the raw rows, written once, so each merge step reads only a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.operators.clean import accident_rows
from georisk.operators.grid import (
    CELL_KEYS,
    GRID_COLUMNS,
    additive_measures,
    months_text,
    score_cells,
    with_centres,
)
from georisk.functions import raw_score
from georisk.workspace import stage

SUMMED = (
    "total_accidents",
    "total_deaths",
    "total_injuries",
    "a1_fatal_count",
    "a2_injury_count",
    "morning_count",
    "afternoon_count",
    "evening_count",
    "night_count",
    "rainy_count",
    "intersection_count",
    "speed_sum",
    "speed_n",
)


def delivery_totals(accidents: DataFrame, delivery_col: str = "loaded_at") -> DataFrame:
    """Mergeable totals per (delivery, cell)."""
    return accidents.groupBy(delivery_col, *CELL_KEYS).agg(
        *additive_measures(),
        F.min("cause").alias("sample_cause"),
        F.collect_set("month").alias("active_months"),
        F.sum("speed_limit").cast("long").alias("speed_sum"),
        F.count("speed_limit").alias("speed_n"),
    )


def combine(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Cell totals after adding a delivery's totals (full outer join on the cell)."""
    s, d = stored.alias("s"), delta.alias("d")
    joined = s.join(d, [s[k] == d[k] for k in CELL_KEYS], "full_outer")
    cols = [F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in CELL_KEYS]
    for c in SUMMED:
        cols.append((F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("long").alias(c))
    cause = F.least(F.col("s.sample_cause"), F.col("d.sample_cause"))
    months = F.array_distinct(
        F.concat(
            F.coalesce(F.col("s.active_months"), F.array().cast("array<int>")),
            F.coalesce(F.col("d.active_months"), F.array().cast("array<int>")),
        )
    )
    cols += [cause.alias("sample_cause"), months.alias("active_months")]
    return joined.select(*cols)


MERGEABLE = (*CELL_KEYS, *SUMMED, "sample_cause", "active_months")


def publishable(cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Stored totals plus the published grid columns: raw score, score against the
    worst cell, band, mean speed and month list."""
    scored = cells.withColumns(
        {
            "avg_speed_limit": F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")),
            "risk_score_raw": raw_score(
                F.col("total_deaths"), F.col("total_injuries"), F.col("total_accidents"), cfg
            ),
            "active_months_str": months_text(F.col("active_months")),
        }
    )
    return with_centres(score_cells(scored, cfg), cfg)


class GridStore:
    """Versioned cell totals plus a ledger of merged deliveries, in one folder.

    A version is `store/vNNNNNNNN/cells` (Parquet: the mergeable totals and the scored
    grid of that version, written in one pass) plus its `LEDGER` file, written after
    the cells; a version counts only once its ledger exists, and the newest counted
    version is the published grid."""

    def __init__(self, spark: SparkSession, root: str, cfg: RiskConfig = DEFAULT):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Folders of versions that were never finished stay as they are; new ones get higher numbers.
        self.latest = 0
        self.version, self.merged = self._load()

    def _version_dir(self, v: int) -> str:
        return f"{self.root}/store/v{v:08d}"

    def _ledger_file(self, v: int):
        return self._path(f"{self._version_dir(v)}/LEDGER")

    def _load(self) -> tuple[int, set[str]]:
        store = self._path(f"{self.root}/store")
        if not self._fs.exists(store):
            return 0, set()
        names = [s.getPath().getName() for s in self._fs.listStatus(store)]
        versions = sorted((int(n[1:]) for n in names if n.startswith("v")), reverse=True)
        self.latest = max(versions, default=0)
        for v in versions:
            if self._fs.exists(self._ledger_file(v)):
                stream = self._fs.open(self._ledger_file(v))
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
                )
                entries = set()
                line = reader.readLine()
                while line is not None:
                    if line:
                        entries.add(line)
                    line = reader.readLine()
                reader.close()
                return v, entries
        return 0, set()

    def _write_ledger(self, v: int, merged: set[str]) -> None:
        out = self._fs.create(self._ledger_file(v), False)
        out.write(bytearray("\n".join(sorted(merged)) + "\n", "utf-8"))
        out.close()

    def cells(self, template: DataFrame) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], template.drop("loaded_at").schema)
        return self.spark.read.parquet(f"{self._version_dir(self.version)}/cells").select(*MERGEABLE)

    def published(self) -> DataFrame:
        """The grid as last republished."""
        return self.spark.read.parquet(f"{self._version_dir(self.version)}/cells").select(*GRID_COLUMNS)

    def merge(self, totals: DataFrame, delivery) -> bool:
        """Merge one delivery's totals; False when it was merged before."""
        key = str(delivery)
        if key in self.merged:
            return False
        delta = totals.filter(F.col("loaded_at") == F.lit(delivery)).drop("loaded_at")
        v = self.latest = self.latest + 1
        merged = combine(self.cells(totals), delta)
        publishable(merged, self.cfg).write.parquet(f"{self._version_dir(v)}/cells")
        self._write_ledger(v, self.merged | {key})
        self.version, self.merged = v, self.merged | {key}
        return True


def merge_deliveries(spark: SparkSession, raw: DataFrame, root: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Merge every delivery of `raw` in load order into the store at `root` and
    return the published grid."""
    store = GridStore(spark, root, cfg)
    # One row per delivery: its load time.
    deliveries = [r["loaded_at"] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    new = [d for d in deliveries if str(d) not in store.merged]
    if new:
        # Written anew in every run: what an earlier run left behind lacks later deliveries.
        # All rows are cleaned, so that a copy of a merged row is still seen as a copy.
        totals = delivery_totals(accident_rows(raw, cfg)).filter(F.col("loaded_at").isin(new))
        totals = stage(totals, "delivery-totals")
        for d in new:
            store.merge(totals, d)
    return store.published()
