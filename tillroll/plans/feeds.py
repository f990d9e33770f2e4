"""Jobs that take in the daily export files and keep the stored tables current.

The feed keeps its own line store (seeded from the dataset's
``invoice_lines`` on first use).  Merging adds only lines not stored yet, so
re-sent files and reruns add nothing twice; all derived tables are then
rebuilt from the merged store by :func:`tillroll.plans.jobs.run_analysis`.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ntz_literal
from tillroll.operators import changes, cleaning, customers
from tillroll.plans import jobs
from tillroll.schema import LINE_COLUMNS
from tillroll.session import store_root
from tillroll.sources import exports
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_invoice_lines, read_table

LINE_STORE = "invoice_lines"
RFM_COLUMNS = ["recency", "frequency", "monetary", "r_rank", "f_rank", "m_rank", "rfm_rank", "rfm_segment"]


def feed_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, f"{store_root(spark, data_dir)}/feed")


#: The stored line table is partitioned by invoice month (yyyymm), so the
#: merge reads only the months that new lines fall in.
LINE_MONTH = "line_month"


def month_key(ts: str = "invoice_date"):
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def line_store_frame(store: TableStore, spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's line store with its month partition column, or the
    dataset's table (month computed) before any merge."""
    if store.exists(LINE_STORE):
        return store.read(LINE_STORE)
    return read_invoice_lines(spark, data_dir).withColumn(LINE_MONTH, month_key())


def stored_lines(store: TableStore, spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's current line store (eight line columns)."""
    return line_store_frame(store, spark, data_dir).select(*LINE_COLUMNS)


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_export_rows(read_table(spark, data_dir, "export_rows"))


# Loading ---------------------------------------------------------------------


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export line, store the good lines as typed invoice lines,
    quarantine the bad ones with a reason and count lines per file."""
    store = feed_store(spark, data_dir)
    parsed = parsed_exports(spark, data_dir).persist()
    try:
        store.write("export_quarantine", exports.quarantined_lines(parsed))
        store.write("export_file_counts", exports.lines_per_file(parsed))
        return store.write("export_lines", exports.good_export_lines(parsed))
    finally:
        parsed.unpersist()


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_file_report(read_table(spark, data_dir, "export_rows"))


# Merging ---------------------------------------------------------------------


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales grew as late export lines arrived."""
    parsed = parsed_exports(spark, data_dir)
    return changes.restate_monthly_sales(parsed.filter(F.col("kind") == exports.GOOD))


def new_lines(base: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct candidate lines equal to no base row on all eight columns
    (nulls equal).  The base is first narrowed to the candidates' date range,
    read from two collected scalars so the range reaches the Parquet scan."""
    distinct = candidates.select(*LINE_COLUMNS).distinct()
    lo, hi = distinct.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    if LINE_MONTH not in base.columns:
        base = base.withColumn(LINE_MONTH, month_key())
    date, month = F.col("invoice_date"), F.col(LINE_MONTH)
    if lo is None:
        narrowed = base.filter(month.isNull() & date.isNull())
    else:
        in_months = month.between(lo.year * 100 + lo.month, hi.year * 100 + hi.month)
        in_dates = date.between(ntz_literal(lo), ntz_literal(hi))
        narrowed = base.filter((month.isNull() & date.isNull()) | (in_months & in_dates))
    b = narrowed.select([F.col(c).alias(f"_b_{c}") for c in LINE_COLUMNS])
    cond = [distinct[c].eqNullSafe(b[f"_b_{c}"]) for c in LINE_COLUMNS]
    return distinct.join(b, cond, "left_anti")


def merge_into_store(store: TableStore, base: DataFrame, good: DataFrame) -> DataFrame:
    """Append the new lines of ``good`` to the line store; record how many
    lines were inserted and how many were already present."""
    fresh = new_lines(base, good)
    lines = base.select(*LINE_COLUMNS).unionByName(fresh).withColumn(LINE_MONTH, month_key())
    merged = store.write(LINE_STORE, lines, partition_by=[LINE_MONTH]).select(*LINE_COLUMNS)
    inserted = merged.count() - base.count()
    candidates = good.count()
    report = store.spark.createDataFrame(
        [(candidates, inserted, candidates - inserted)], "good_lines bigint, inserted bigint, skipped bigint"
    )
    store.write("merge_report", report)
    return merged


def merge_exports_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    store = feed_store(spark, data_dir)
    base = line_store_frame(store, spark, data_dir)
    parsed = parsed_exports(spark, data_dir).persist()
    try:
        store.write("export_quarantine", exports.quarantined_lines(parsed))
        return merge_into_store(store, base, exports.good_export_lines(parsed)).select(*LINE_COLUMNS)
    finally:
        parsed.unpersist()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the received export files, then rebuild every derived table from
    the merged store.  Returns one row count per written table."""
    store = feed_store(spark, data_dir)
    merged = merge_exports_into_store(spark, data_dir)
    jobs.run_analysis(store, merged)
    return jobs.table_counts(store, [LINE_STORE, *jobs.RESULT_TABLES])


def incremental_rfm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored RFM table up to date with the merged store.

    Recency and the thirds are global, so every customer is re-scored from
    the merged purchases; the upsert then keeps unchanged rows, updates
    changed ones and inserts new customers, and records the three counts.
    """
    store = feed_store(spark, data_dir)
    if store.exists(jobs.CUSTOMER_RFM_TABLE):
        old = store.read(jobs.CUSTOMER_RFM_TABLE)
    else:
        before = stored_lines(store, spark, data_dir)
        old = customers.rfm_table(customers.purchase_lines(cleaning.clean_lines(before)))
    merged = merge_exports_into_store(spark, data_dir)
    new = customers.rfm_table(customers.purchase_lines(cleaning.clean_lines(merged)))
    o = old.select("customer_id", F.lit(True).alias("_old_present"), *[F.col(c).alias(f"_old_{c}") for c in RFM_COLUMNS])
    joined = new.join(o, "customer_id", "left")
    same = None
    for c in RFM_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_old_present").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    tagged = joined.withColumn("_change", change)
    stored = store.write(jobs.CUSTOMER_RFM_TABLE, tagged.select(*new.columns))
    report = tagged.groupBy(F.col("_change").alias("change")).count()
    store.write("rfm_refresh_report", report)
    return stored


# Export for reporting tools ----------------------------------------------------

EXPORTED_TABLES = [jobs.INVOICE_SALES, jobs.CUSTOMER_TABLE, jobs.CUSTOMER_RFM_TABLE, jobs.BOUGHT_TOGETHER]


def export_tables(store: TableStore, names: list[str], folder: str) -> DataFrame:
    """Write each stored table to its own CSV folder under ``folder`` and
    count the data lines by reading them back with the table's schema."""
    rows = []
    for name in names:
        table = store.read(name)
        path = f"{folder}/{name}"
        write_csv(table, path)
        back = read_csv(store.spark, path, table.schema)
        rows.append((name, path, back.count()))
    written = store.spark.createDataFrame(rows, "table_name string, folder string, rows_written bigint")
    store.write("csv_exports", written)
    return written.select("table_name", "rows_written")


def export_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four result tables of ``data_dir`` to a new run folder of
    CSV files; the store's ``csv_exports`` log names the latest folders."""
    store = jobs.store_for(spark, data_dir)
    if not all(store.exists(n) for n in EXPORTED_TABLES):
        jobs.run_analysis(store, read_invoice_lines(spark, data_dir))
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    folder = f"{store.root}/csv/{stamp}-{uuid.uuid4().hex[:6]}"
    return export_tables(store, EXPORTED_TABLES, folder)
