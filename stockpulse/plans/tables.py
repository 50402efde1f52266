"""Incremental tables: merge new batches safely across stops and reruns.

A table is a folder of immutable snapshot versions (``v00001``, ...) plus a
small commit file per version (``_commit-00001``, ...) naming the batches
applied so far; the highest one is current. A merge writes the next version
completely, then its commit file under a temporary name, and renames that. No
commit is ever deleted or replaced, so a stop at any point leaves the previous
version current and the batch unapplied; rerunning it is then safe.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.calendar import with_day_labels
from stockpulse.operators.demand import DAILY_COLUMNS, scoped_demand
from stockpulse.operators.prepare import prepare_shipments
from stockpulse.plans import jobs
from stockpulse.session import scratch_path
from stockpulse.sources.shipments import read_shipments

COMMIT = "_commit-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class SnapshotTable:
    """A versioned table with an atomically committed state record."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def state(self) -> dict:
        """The record of the latest complete commit."""
        fs, p, jvm = _fs(self.spark, self.root)
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        commits = [n for n in names if n.startswith(COMMIT)]
        if not commits:
            return {"version": 0, "applied": [], "last_batch": -1}
        latest = max(commits, key=lambda n: int(n.removeprefix(COMMIT)))
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{latest}"))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
        reader.close()
        return json.loads(text)

    def read(self) -> DataFrame:
        st = self.state()
        if st["version"] == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{st['version']:05d}")

    def commit(self, data: DataFrame, **updates) -> None:
        st = self.state()
        version = st["version"] + 1
        data.write.mode("overwrite").parquet(f"{self.root}/v{version:05d}")
        self.commit_state({**st, **updates, "version": version})

    def commit_state(self, new: dict) -> None:
        """Add the commit file of a version, complete from the moment it has its name."""
        name = f"{COMMIT}{new['version']:05d}"
        fs, final, jvm = _fs(self.spark, f"{self.root}/{name}")
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.root}/.{name}.tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(json.dumps(new, ensure_ascii=False).encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"version {new['version']} of {self.root} was committed by another run")


DAILY_SCHEMA = (
    "date date, sku_code bigint, temp_category string, dayofweek int, weekday_kr string, season string, "
    "is_weekend int, day_type string, daily_boxes double, daily_pieces double, daily_qty double, daily_pallets double"
)


def merge_daily(current: DataFrame, batch_daily: DataFrame) -> DataFrame:
    """Add a batch's daily sums into the table's rows with the same (date, SKU, zone)."""
    sums = ["daily_boxes", "daily_pieces", "daily_qty", "daily_pallets"]
    both = current.select("date", "sku_code", "temp_category", *sums).unionByName(
        batch_daily.select("date", "sku_code", "temp_category", *sums)
    )
    merged = both.groupBy("date", "sku_code", "temp_category").agg(*[F.sum(c).alias(c) for c in sums])
    return with_day_labels(merged).select(*DAILY_COLUMNS)


class MonthlyTable:
    """A daily table stored as one folder per calendar month, versioned per commit.

    The committed state maps each month to the folder holding its current
    rows, plus the files applied so far. A merge rewrites only the months its
    batch touches and commits the new map in one atomic rename, so the cost of
    a file is proportional to the months it touches, not to the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._pointer = SnapshotTable(spark, root, schema)

    def state(self) -> dict:
        st = self._pointer.state()
        st.setdefault("months", {})
        return st

    def read(self, months: list[str] | None = None) -> DataFrame:
        st = self.state()
        wanted = st["months"] if months is None else {m: st["months"][m] for m in months if m in st["months"]}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{d}" for d in wanted.values()])

    def commit_months(self, rows: DataFrame, touched: list[str], **updates) -> None:
        """Write ``rows`` (covering exactly the ``touched`` months) and commit them with ``updates``."""
        st = self.state()
        version = st["version"] + 1
        folder = f"v{version:05d}"
        rows.withColumn("_month", F.date_format("date", "yyyy-MM")).write.mode("overwrite").partitionBy(
            "_month"
        ).parquet(f"{self.root}/{folder}")
        months = dict(st["months"])
        for m in touched:
            months[m] = f"{folder}/_month={m}"
        self._pointer.commit_state({**st, **updates, "version": version, "months": months})


def apply_shipment_files(spark: SparkSession, raw: DataFrame, root: str) -> MonthlyTable:
    """Merge each not-yet-applied source file into the daily demand table, in file-name order.

    Each file is cleaned like the batch ingest (unreadable dates go to
    ``<root>/quarantine``) and aggregated to daily rows; the months it touches
    (its own and those of late rows) are re-read, summed with the batch and
    rewritten, and the file name is recorded in the same commit. Files already
    recorded are skipped, so a restart after a stop applies each file exactly
    once.
    """
    table = MonthlyTable(spark, root, DAILY_SCHEMA)
    applied = set(table.state()["applied"])
    # The list of file names is metadata: one row per monthly file.
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect() if r[0] is not None)
    pending = [f for f in files if f not in applied]
    if not pending:
        return table
    # Clean the pending files once; each is then merged and committed on its own.
    prep = prepare_shipments(raw.filter(F.col("src_file").isin(pending)))
    # Only the pending files' partitions are replaced, so a rerun repeats them and keeps those of earlier files.
    prep.quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(
        f"{table.root}/quarantine"
    )
    # One pass adds up every file's daily rows, in a folder per file, so that a merge reads no other file's rows.
    by_file = scoped_demand(prep.rows)
    path = scratch_path(spark, "daily-by-file")
    by_file.repartition("src_file", "date").write.partitionBy("src_file").parquet(path)
    by_file = spark.read.schema(by_file.schema).parquet(path)
    for name in pending:
        st = table.state()
        if name in st["applied"]:
            continue
        batch = by_file.filter(F.col("src_file") == name)
        touched = sorted(r[0] for r in batch.select(F.date_format("date", "yyyy-MM")).distinct().collect())
        merged = merge_daily(table.read(touched), batch)
        table.commit_months(merged, touched, applied=st["applied"] + [name])
    return table


INVENTORY_KEYS = ["sku_code", "snapshot_month"]


def merge_snapshots(current: DataFrame, batch: DataFrame, keys: list[str] = INVENTORY_KEYS) -> DataFrame:
    """Insert new keys and replace existing ones; copies within the batch collapse."""
    fresh = batch.dropDuplicates(keys)
    kept = current.join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


def apply_inventory_batch(spark: SparkSession, batch: DataFrame, root: str, batch_name: str) -> SnapshotTable:
    """Merge one batch of inventory rows into the stock table keyed by SKU and month."""
    schema = ", ".join(f"{n} {t}" for n, t in batch.dtypes)
    table = SnapshotTable(spark, root, schema)
    st = table.state()
    merged = merge_snapshots(table.read(), batch)
    table.commit(merged, applied=st["applied"] + [batch_name])
    return table


# --- jobs over a folder of tables ----------------------------------------------------------------------


def daily_demand_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_shipments(spark, jobs.table_path(data_dir, "shipments"))
    table = apply_shipment_files(spark, raw, scratch_path(spark, "daily_demand_upsert"))
    return table.read()


def inventory_snapshot_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inventory by snapshot year, then the first year again as a rerun would."""
    inv = jobs.inventory_snapshot_load(spark, data_dir)
    root = scratch_path(spark, "inventory_snapshot_upsert")
    years = sorted(r[0] for r in inv.select(F.substring("snapshot_month", 1, 4)).distinct().collect() if r[0])
    batches = years + years[:1]
    table = None
    for y in batches:
        table = apply_inventory_batch(spark, inv.filter(F.substring("snapshot_month", 1, 4) == y), root, y)
    if table is None:
        return inv.limit(0)
    return table.read()
