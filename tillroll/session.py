"""Session helpers: building a session for command-line runs and finding the
shared folders the cluster names for checkpoints and stored tables."""

from __future__ import annotations

import hashlib
import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tillroll") -> SparkSession:
    """A session with adaptive execution on, for command-line use.

    On a cluster the master and resources come from ``spark-submit``; the
    library never hard-codes them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Streaming state (per month, customer, customer-day, country-hour)
        # lives in RocksDB on executor disks rather than on the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        # Checkpoint files of this session are removed by Spark once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder every executor sees: ``spark.checkpoint.dir``.

    Only a local master may leave it unset; the warehouse then stands in for it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _join(warehouse_root(spark), "_checkpoints")


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder for checkpoints, registered with Spark."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Like a checkpoint it cuts lineage and survives lost executors, but it is
    compressed and later steps read only the columns they need.
    """
    path = _join(checkpoint_root(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


#: Where the tables of :func:`written_table` lie that are still in use.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def drop_written(*tables: DataFrame) -> None:
    """Free the space of tables that :func:`written_table` gave in this
    application, once nothing reads them any more.

    Spark deletes shuffle files when its driver collects the plans they belong to,
    which can take half an hour; asking for a collection frees them now."""
    for table in tables:
        target = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        target.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
    tables[0].sparkSession._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job stores for the dataset in ``data_dir``.

    ``spark.tillroll.store.dir`` names it; otherwise it is a folder of the
    warehouse.  A tag derived from ``data_dir`` keeps datasets apart.
    """
    base = spark.conf.get("spark.tillroll.store.dir", None) or _join(warehouse_root(spark), "tillroll")
    return _join(base, dataset_tag(data_dir))


def dataset_tag(data_dir: str) -> str:
    clean = data_dir.rstrip("/")
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(clean))
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{name or 'data'}-{digest}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan holds a sampled or id-assigning step that must not be
    recomputed differently after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
