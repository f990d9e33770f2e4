"""Sales, invoices and customers at every level of month, country and product."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.cleaning import SALES_CTE_SQL
from tillroll.session import written_table

DIMENSIONS = ["month", "country", "stock_code"]


def dashboard_cube(sales: DataFrame) -> DataFrame:
    """One row for each combination of dimension values at each of eight levels.

    ``level`` names the dimensions that a row is about; the others are null.
    Invoices and customers are counted anew at each level, as a customer may buy in
    several countries or months.

    Lines are first summed up to one row for each invoice, customer and
    combination.  What can be added up is then taken from the sums of the finest
    level.  Invoices and customers are made distinct for one level after another,
    so that no task holds the values of all levels at once, and those of levels
    without products are found from the few rows that are left without them.
    """
    lines = written_table(
        sales.withColumn("month", month_start())
        .groupBy(*DIMENSIONS, "invoice_no", "customer_id")
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("units")),
        "cube-lines",
    )
    without_products = written_table(lines.select("month", "country", "invoice_no", "customer_id").distinct(), "cube-buyers")
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS])
    cells = lines.groupBy(*DIMENSIONS).agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    rows = cells.cube(*DIMENSIONS).agg(
        level.alias("level"), F.sum("sales").cast("decimal(33,3)").alias("sales"), F.sum("units").alias("units")
    )
    for size in range(len(DIMENSIONS) + 1):
        for dimensions in combinations(DIMENSIONS, size):
            table = lines if "stock_code" in dimensions else without_products
            for value, name in [("invoice_no", "invoices"), ("customer_id", "customers")]:
                seen = table.select(*dimensions, value).dropna(subset=[value]).distinct()
                counts = seen.groupBy(F.lit(",".join(dimensions)).alias("level"), *dimensions).agg(F.count(F.lit(1)).alias(name))
                rows = rows.unionByName(counts, allowMissingColumns=True)
    # Each figure stands in one row of its combination.
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    whole = rows.groupBy("level", *DIMENSIONS).agg(
        F.max("sales").alias("sales"), F.max("units").alias("units"), count("invoices"), count("customers")
    )
    return whole.withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))


DASHBOARD_CUBE_SQL = f"""
WITH {SALES_CTE_SQL},
cells AS (SELECT *, date_trunc('month', invoice_date)::TIMESTAMP AS month FROM sales)
SELECT CASE grouping(month, country, stock_code)
           WHEN 0 THEN 'month,country,stock_code' WHEN 1 THEN 'month,country' WHEN 2 THEN 'month,stock_code'
           WHEN 3 THEN 'month' WHEN 4 THEN 'country,stock_code' WHEN 5 THEN 'country' WHEN 6 THEN 'stock_code'
           ELSE 'total' END AS level,
       month, country, stock_code, sum(sales) AS sales, sum(quantity)::BIGINT AS units,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM cells GROUP BY CUBE (month, country, stock_code) HAVING count(*) > 0"""
