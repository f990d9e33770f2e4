"""A folder of stored tables, each replaced atomically.

Every write of a table goes to a new snapshot folder; once Spark has
committed it, one row is appended to the table's log naming the snapshot and
its row count.  Readers take the latest logged snapshot, so a reader never
sees a half-written table and a run that stops midway leaves the previous
snapshot in place.  Earlier snapshots are left untouched; retention is an
operations decision, not the library's.

One writer per table at a time is assumed (a daily batch job).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def log(self, name: str) -> DataFrame | None:
        path = self._log_path(name)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def latest(self, name: str):
        log = self.log(name)
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str) -> DataFrame:
        entry = self.latest(name)
        if entry is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(entry["snapshot"])

    def row_count(self, name: str) -> int:
        entry = self.latest(name)
        return int(entry["row_count"]) if entry else 0

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return it as read
        back from the committed snapshot."""
        current = self.latest(name)
        version = (int(current["version"]) + 1) if current else 1
        snapshot = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(snapshot)
        stored = self.spark.read.parquet(snapshot)
        count = stored.count()
        entry = [(version, snapshot, count, _dt.datetime.now(_dt.timezone.utc))]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path(name))
        return stored


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view for SQL users, replacing any view of
    that name, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
