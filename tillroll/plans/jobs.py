"""Batch jobs that store stage and result tables.

``run_full_analysis`` builds, in dependency order, the clean line table,
the sales-line table, the purchase table, the RFM table and the
bought-together table.  The deduplication shuffle runs once: every later
table reads the stored clean lines.  Each table is replaced atomically by
:class:`tillroll.sources.store.TableStore`, and every step is a pure
function of the stored input, so a run that stops partway is simply run
again and ends with identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from tillroll.operators import catalogue, cleaning, cube, customers, inventory, sales, segments
from tillroll.schema import LINE_COLUMNS
from tillroll.session import store_root
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_invoice_lines

CLEAN_LINES = "clean_lines"
INVOICE_SALES = "invoice_sales"
CUSTOMER_TABLE = "customer_table"
CUSTOMER_RFM_TABLE = "customer_rfm_table"
BOUGHT_TOGETHER = "bought_together"
SEGMENT_HISTORY = "segment_history"
PRODUCT_CATALOGUE = "product_catalogue"
DASHBOARD_CUBE = "dashboard_cube"

RESULT_TABLES = [CLEAN_LINES, INVOICE_SALES, CUSTOMER_TABLE, CUSTOMER_RFM_TABLE, BOUGHT_TOGETHER]


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, store_root(spark, data_dir))


def build_clean_lines(store: TableStore, raw: DataFrame) -> DataFrame:
    """Store the clean stage; record the row count after each of its steps.

    Spark counts the stages while it writes the clean lines, so the raw table is
    shuffled once and nothing is kept in memory."""
    counted = Observation()
    groups = cleaning.line_groups(raw).observe(counted, *cleaning.stage_counts())
    described = cleaning.drop_blank_descriptions(groups.select(*LINE_COLUMNS))
    clean = store.write(CLEAN_LINES, cleaning.drop_unclear_descriptions(described))
    counts = store.spark.createDataFrame([counted.get], "raw bigint, deduped bigint, described bigint, clean bigint")
    store.write("cleaning_audit", cleaning.audit_from_counts(counts))
    return clean


def build_invoice_sales(store: TableStore, clean: DataFrame) -> DataFrame:
    return store.write(INVOICE_SALES, sales.sales_lines(clean))


def build_customer_table(store: TableStore, clean: DataFrame) -> DataFrame:
    return store.write(CUSTOMER_TABLE, customers.purchase_lines(clean))


def build_customer_rfm_table(store: TableStore, purchases: DataFrame) -> DataFrame:
    return store.write(CUSTOMER_RFM_TABLE, customers.rfm_table(purchases))


def build_bought_together(store: TableStore, clean: DataFrame) -> DataFrame:
    return store.write(BOUGHT_TOGETHER, inventory.bought_together(inventory.co_purchase_pairs(clean)))


def run_analysis(store: TableStore, raw: DataFrame) -> DataFrame:
    """Build the five tables from ``raw``; returns (table_name, row_count)."""
    clean = build_clean_lines(store, raw)
    build_invoice_sales(store, clean)
    purchases = build_customer_table(store, clean)
    build_customer_rfm_table(store, purchases)
    build_bought_together(store, clean)
    return table_counts(store, RESULT_TABLES)


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    rows = [(n, store.row_count(n)) for n in names]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


# Jobs over a dataset folder ---------------------------------------------------


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean line table of ``data_dir`` and return it."""
    return build_clean_lines(store_for(spark, data_dir), read_invoice_lines(spark, data_dir))


def invoice_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    return build_invoice_sales(store, cleaning.clean_lines(read_invoice_lines(spark, data_dir)))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    return build_customer_table(store, cleaning.clean_lines(read_invoice_lines(spark, data_dir)))


def customer_rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    purchases = customers.purchase_lines(cleaning.clean_lines(read_invoice_lines(spark, data_dir)))
    return build_customer_rfm_table(store, purchases)


def bought_together_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    return build_bought_together(store, cleaning.clean_lines(read_invoice_lines(spark, data_dir)))


def segment_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the runs of months that each customer spent in an RFM segment."""
    purchases = customers.purchase_lines(cleaning.clean_lines(read_invoice_lines(spark, data_dir)))
    return store_for(spark, data_dir).write(SEGMENT_HISTORY, segments.segment_history(purchases))


def product_catalogue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per product with its agreed name."""
    clean = cleaning.clean_lines(read_invoice_lines(spark, data_dir))
    return store_for(spark, data_dir).write(PRODUCT_CATALOGUE, catalogue.product_catalogue(clean))


def dashboard_cube_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales, invoices and customers at every level of the dashboard."""
    sold = sales.sales_lines(cleaning.clean_lines(read_invoice_lines(spark, data_dir)))
    return store_for(spark, data_dir).write(DASHBOARD_CUBE, cube.dashboard_cube(sold))


def run_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_analysis(store_for(spark, data_dir), read_invoice_lines(spark, data_dir))
