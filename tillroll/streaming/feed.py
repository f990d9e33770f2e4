"""Streaming jobs over the invoice-line message feed.

``ingest`` reads the raw deliveries as a stream and appends each line once:
per micro-batch it keeps the smallest-offset delivery of every key, drops
keys already stored (the stored keys met by a broadcast semi-join with the
batch's keys, then an anti-join, which also makes a replayed micro-batch a
no-op), appends good lines to the line table and bad
payloads to the quarantine.  Progress lives in the query's checkpoint, so a
stopped job restarts where it left off without loss or repeats.

The report streams read the ingested line table as a file stream with their
own checkpoints: monthly revenue (complete, no line ever dropped), hourly
country sales (event-time windows, closed two hours after they end),
per-customer activity and daily cancellation alerts (upserted tables) and
the late-line report (append).
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import StreamingQueryException

from tillroll.functions import month_start, sales_code, utc_instant
from tillroll.schema import LINE_SCHEMA
from tillroll.session import path_exists, store_root
from tillroll.sources.messages import MESSAGE_SCHEMA, first_deliveries, parse_messages
from tillroll.sources.store import TableStore

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        *LINE_SCHEMA.fields,
    ]
)
QUARANTINE_SCHEMA = "msg_key string, msg_offset bigint, arrived_at timestamp, payload string"

#: Acceptable share of cancelled lines per customer and day, in percent,
#: and the fewest cancelled lines that raise an alert.
ALERT_RATE = 10
ALERT_MIN_CANCELLED = 3
#: Micro-batches with at most this many keys are broadcast (about 50 bytes
#: a key) when checked against the stored keys.
BROADCAST_BATCH_KEYS = 1_000_000
#: Size of the message files taken in at once.  Every micro-batch looks through the stored keys,
#: so that many small ones would take time with the square of the feed.
BATCH_BYTES = 1 << 30
#: An hourly window closes this long after it ends.
WINDOW_GRACE = "2 hours"
#: Lines arriving more than this many seconds after their invoice are late.
LATE_AFTER_SECONDS = 3600


#: Version of the streaming plans.  Structured Streaming cannot resume a
#: stateful query whose plan has changed, so tables and progress live under
#: this version; raise it whenever a stream's plan or output changes.
PLAN_VERSION = 2


class FeedPaths:
    """Where the feed jobs of one dataset keep their tables and progress."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.root = f"{store_root(spark, data_dir)}/stream/v{PLAN_VERSION}"
        # Beside the tables: progress without the tables it wrote, or tables
        # without their progress, would lose or repeat lines.
        self.state = f"{self.root}/_progress"
        self.lines = f"{self.root}/lines"
        self.quarantine = f"{self.root}/quarantine"
        self.store = TableStore(spark, self.root)

    def checkpoint(self, job: str) -> str:
        return f"{self.state}/{job}"


def message_stream(spark: SparkSession, data_dir: str, table: str = "line_messages") -> DataFrame:
    """The message table of ``data_dir`` read as a stream of files; it may
    be one file or a folder of part files."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")
    )


def read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


#: One stream of an application runs at a time: jobs that need the ingested lines
#: would otherwise start the same stream twice, which stops the first.
_RUNNING = threading.Lock()


def run_available(writer: DataStreamWriter, paths: FeedPaths, job: str, pauses: tuple[int, ...] = (5, 30)) -> None:
    """Process all data not processed yet, then stop.

    A stream that fails, for one because another application runs it too, goes on
    from its saved progress after a pause (in seconds), as after a restart.  The
    error is raised when no pause is left.
    """
    writer = writer.option("checkpointLocation", paths.checkpoint(job)).trigger(availableNow=True)
    with _RUNNING:
        for pause in [*pauses, None]:
            try:
                writer.start().awaitTermination()
                return
            except StreamingQueryException:
                if pause is None:
                    raise
                time.sleep(pause)


class LineIngest:
    """``foreachBatch`` writer that appends each message key exactly once."""

    def __init__(self, spark: SparkSession, lines: str, quarantine: str):
        self.spark = spark
        self.lines = lines
        self.quarantine = quarantine

    def seen_keys(self) -> DataFrame | None:
        parts = [
            df.select("msg_key")
            for df in (
                read_or_none(self.spark, self.lines, INGESTED_SCHEMA),
                read_or_none(self.spark, self.quarantine, QUARANTINE_SCHEMA),
            )
            if df is not None
        ]
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def stored_among(self, seen: DataFrame, keys: DataFrame, count: int) -> DataFrame:
        """The stored keys that occur in ``keys``.

        A batch of at most ``BROADCAST_BATCH_KEYS`` keys is broadcast to a
        semi-join, so the stored keys are only scanned, never shuffled; a
        larger batch is matched by a shuffled join.
        """
        probe = F.broadcast(keys) if count <= BROADCAST_BATCH_KEYS else keys
        return seen.join(probe, "msg_key", "left_semi")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # Parsed last: once for each key, and by as many tasks as the shuffle has.
        first = parse_messages(first_deliveries(batch)).persist()
        try:
            seen = self.seen_keys()
            if seen is None:
                fresh = first
            else:
                keys = first.select("msg_key")
                fresh = first.join(self.stored_among(seen, keys, keys.count()), "msg_key", "left_anti")
            fresh.filter("good").select(*INGESTED_SCHEMA.fieldNames()).write.mode("append").parquet(self.lines)
            fresh.filter(~F.col("good")).select("msg_key", "msg_offset", "arrived_at", "payload").write.mode(
                "append"
            ).parquet(self.quarantine)
        finally:
            first.unpersist()


def run_ingest(spark: SparkSession, data_dir: str) -> FeedPaths:
    """Process every message not processed yet, then stop."""
    paths = FeedPaths(spark, data_dir)
    sink = LineIngest(spark, paths.lines, paths.quarantine)
    run_available(message_stream(spark, data_dir).writeStream.foreachBatch(sink), paths, "ingest")
    return paths


def ingested_lines(paths: FeedPaths) -> DataFrame:
    return paths.spark.read.schema(INGESTED_SCHEMA).parquet(paths.lines)


def ingest_line_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message feed; returns the line table (one row per key)."""
    return ingested_lines(run_ingest(spark, data_dir))


def line_stream(paths: FeedPaths) -> DataFrame:
    return paths.spark.readStream.schema(INGESTED_SCHEMA).parquet(paths.lines)


def described(lines: DataFrame) -> DataFrame:
    d = F.col("description")
    return lines.filter(d.isNotNull() & ~d.startswith("?"))


def _sales(lines: DataFrame) -> DataFrame:
    return described(lines).filter(
        (F.col("quantity") > 0) & (F.col("unit_price") > 0) & sales_code("stock_code")
    ).withColumn("sales", F.col("quantity") * F.col("unit_price"))


# Report streams --------------------------------------------------------------


def _replace_with(store: TableStore, name: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        store.write(name, batch)

    return write


def _upsert_into(store: TableStore, name: str, keys: list[str]):
    """``foreachBatch`` writer replacing the rows of ``keys`` present in the
    batch and keeping all others; replaying a batch gives the same table."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        if not store.exists(name):
            store.write(name, batch)
            return
        batch.persist()  # read twice, and a stateful batch is costly
        try:
            kept = store.read(name).join(batch.select(*keys), keys, "left_anti")
            store.write(name, kept.unionByName(batch))
        finally:
            batch.unpersist()

    return write


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and sales lines, kept current; late lines still count."""
    paths = run_ingest(spark, data_dir)
    agg = (
        _sales(line_stream(paths))
        .groupBy(month_start().alias("month"))
        .agg(F.sum("sales").cast("decimal(33,3)").alias("sales_over_month"), F.count(F.lit(1)).alias("lines"))
    )
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_replace_with(paths.store, "monthly_sales")), paths, "monthly_sales")
    return paths.store.read("monthly_sales")


def stream_country_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales per country; a line counts when its message arrived at
    most two hours after its window ended, and each window is appended once
    the event-time watermark closes it."""
    paths = run_ingest(spark, data_dir)
    lines = _sales(line_stream(paths)).filter(F.col("invoice_date").isNotNull())
    lines = lines.withColumn("_event", utc_instant(F.col("invoice_date")))
    window_end = F.window("_event", "1 hour").end
    timely = lines.filter(F.col("arrived_at") <= window_end + F.expr(f"INTERVAL {WINDOW_GRACE}"))
    agg = (
        timely.withWatermark("_event", WINDOW_GRACE)
        .groupBy("country", F.window("_event", "1 hour").alias("w"))
        .agg(F.sum("sales").cast("decimal(33,3)").alias("sales"), F.count(F.lit(1)).alias("lines"))
        .select("country", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales", "lines")
    )
    out = f"{paths.root}/country_hourly_sales"
    run_available(agg.writeStream.outputMode("append").format("parquet").option("path", out), paths, "country_hourly_sales")
    return _flush_open_windows(paths, out, timely)


def _flush_open_windows(paths: FeedPaths, out: str, timely: DataFrame) -> DataFrame:
    """The appended (closed) windows plus the windows the watermark has not
    closed yet when the feed is exhausted, computed by the same rule, so the
    result covers the whole table."""
    lines = _sales(ingested_lines(paths)).filter(F.col("invoice_date").isNotNull())
    lines = lines.withColumn("_event", utc_instant(F.col("invoice_date")))
    w = F.window("_event", "1 hour")
    everything = (
        lines.filter(F.col("arrived_at") <= w.end + F.expr(f"INTERVAL {WINDOW_GRACE}"))
        .groupBy("country", w.alias("w"))
        .agg(F.sum("sales").cast("decimal(33,3)").alias("sales"), F.count(F.lit(1)).alias("lines"))
        .select("country", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales", "lines")
    )
    closed = read_or_none(paths.spark, out, everything.schema)
    if closed is None:
        return everything
    still_open = everything.alias("e").join(
        closed.alias("c"),
        (F.col("e.window_start") == F.col("c.window_start")) & F.col("e.country").eqNullSafe(F.col("c.country")),
        "left_anti",
    )
    return closed.select(*everything.columns).unionByName(still_open)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One upserted row per known customer: purchases, units, value,
    cancellations, last purchase and last arrival."""
    paths = run_ingest(spark, data_dir)
    lines = described(line_stream(paths)).filter(F.col("customer_id").isNotNull())
    q, p = F.col("quantity"), F.col("unit_price")
    purchase = (q > 0) & (p > 0)
    cancelled = F.col("invoice_no").startswith("C") & (q < 0)
    agg = lines.groupBy("customer_id").agg(
        F.count_if(purchase).alias("purchase_lines"),
        F.coalesce(F.sum(F.when(purchase, q)), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.when(purchase, q * p)).cast("decimal(33,3)"), F.lit(0).cast("decimal(33,3)")).alias("value"),
        F.count_if(cancelled).alias("cancelled_lines"),
        F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase"),
        F.max("arrived_at").alias("last_arrival"),
    )
    name = "customer_activity"
    run_available(agg.writeStream.outputMode("update").foreachBatch(_upsert_into(paths.store, name, ["customer_id"])), paths, name)
    return paths.store.read(name)


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and days whose cancelled lines exceed the acceptable rate.

    Per (customer, day) counts are upserted as lines arrive; the alert table
    is rewritten from them after every micro-batch, so an alert can appear
    and later disappear as more lines of that day arrive."""
    paths = run_ingest(spark, data_dir)
    lines = line_stream(paths).filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    inv = F.col("invoice_no")
    cancelled = inv.startswith("C") & (F.length(inv) >= 6) & (F.col("quantity") < 0)
    counts = lines.groupBy("customer_id", F.col("invoice_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(cancelled).alias("cancelled_lines")
    )
    store = paths.store
    upsert = _upsert_into(store, "customer_day_cancels", ["customer_id", "day"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        upsert(batch, epoch_id)
        store.write("cancellation_alerts", alerts_from(store.read("customer_day_cancels")))

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), paths, "cancellation_alerts")
    return store.read("cancellation_alerts")


def alerts_from(counts: DataFrame) -> DataFrame:
    from tillroll.functions import truncated_percent

    rated = counts.withColumn("cancel_rate", truncated_percent("cancelled_lines", "lines"))
    return rated.filter((F.col("cancelled_lines") >= ALERT_MIN_CANCELLED) & (F.col("cancel_rate") > ALERT_RATE)).select(
        "customer_id", "day", "lines", "cancelled_lines", "cancel_rate"
    )


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived more than an hour after their invoice time."""
    paths = run_ingest(spark, data_dir)
    lines = line_stream(paths).filter(F.col("invoice_date").isNotNull())
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros(utc_instant(F.col("invoice_date")))) / 1_000_000)
    late = lines.withColumn("delay_seconds", delay.cast("long")).filter(F.col("delay_seconds") > LATE_AFTER_SECONDS)
    report = late.select("msg_key", "msg_offset", "invoice_no", "stock_code", "invoice_date", "arrived_at", "delay_seconds")
    out = f"{paths.root}/late_lines"
    run_available(report.writeStream.outputMode("append").format("parquet").option("path", out), paths, "late_lines")
    return spark.read.parquet(out)


def message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.sources.messages import message_quality as quality
    from tillroll.sources.tables import read_table

    return quality(read_table(spark, data_dir, "line_messages"))

