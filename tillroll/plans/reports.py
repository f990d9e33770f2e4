"""All reports of the dashboards, built from stage tables that are stored once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers, inventory, sales
from tillroll.plans import jobs
from tillroll.plans.stages import StoredStages
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_invoice_lines

#: Each report, and the column whose total a reader can check it by.
REPORTS = {
    "top_countries_by_average_sale": (lambda s: sales.top_countries_by_average_sale(s.sales), "average_sales"),
    "max_sale_by_country": (lambda s: sales.max_sale_by_country(s.sales), "max_sales"),
    "monthly_sales": (lambda s: sales.monthly_sales(s.sales), "sales_over_month"),
    "quarterly_sales": (lambda s: sales.quarterly_sales(s.sales), "sales_by_quarter"),
    "basket_size_by_country": (lambda s: sales.basket_size_by_country(s.sales), "average_basket_size"),
    "monthly_order_value": (lambda s: sales.monthly_order_value(s.sales), "average_order_value"),
    "monthly_customers": (lambda s: customers.monthly_customers(s.purchases), "monthly_customer_count"),
    "cohort_retention": (lambda s: customers.cohort_retention(s.purchases), "new_customer"),
    "average_retention": (
        lambda s: customers.average_retention(customers.cohort_retention(s.purchases)), "average_retention_rate"
    ),
    "lifetime_value": (lambda s: customers.lifetime_value(s.purchases), "life_time_value"),
    "customer_cancel_rate": (lambda s: customers.customer_cancel_rate(s.clean), "cancel_count_per_customer"),
    "popular_products": (lambda s: inventory.popular_products(s.sales, s.clean), "total_purchased_quantity"),
    "high_cancel_products": (lambda s: inventory.high_cancel_products(s.clean), "cancel_frequency"),
}
#: Reports built at the same time.  Most are small at the end, so one alone
#: leaves a cluster idle.
AT_ONCE = 4


def store_stages(store: TableStore, raw: DataFrame) -> StoredStages:
    """Clean the raw lines once and store the tables that reports start from."""
    clean = jobs.build_clean_lines(store, raw)
    return StoredStages(clean, jobs.build_invoice_sales(store, clean), jobs.build_customer_table(store, clean))


def control_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """For each report its rows and the exact total of its control column."""

    def checked(name: str, table: DataFrame) -> DataFrame:
        total = F.sum(F.col(REPORTS[name][1]).cast("decimal(28,3)"))
        return table.agg(
            F.lit(name).alias("report_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(total, F.lit(0)).cast("decimal(38,3)").alias("control_total"),
        )

    return reduce(DataFrame.union, [checked(name, table) for name, table in reports.items()])


def build_reports(store: TableStore, raw: DataFrame) -> DataFrame:
    """Store the stage tables and then every report, each under its name.

    Returns the list of reports with their control totals, which is stored too.
    Every table is replaced as a whole and depends on ``raw`` alone, so a run
    that was stopped is simply started again.
    """
    stages = store_stages(store, raw)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        tables = pool.map(lambda name: store.write(name, REPORTS[name][0](stages)), REPORTS)
        stored = dict(zip(REPORTS, tables))
    return store.write("report_totals", control_totals(stored))


def build_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_reports(jobs.store_for(spark, data_dir), read_invoice_lines(spark, data_dir))
