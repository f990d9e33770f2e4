"""What stock write-offs cost, though they are booked at a price of zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import SALES_CTE_SQL, WRITE_OFF_LINES_SQL


def value_write_offs(write_offs: DataFrame, sales: DataFrame) -> DataFrame:
    """Each write-off at the price that its product last sold for until then.

    Of several prices at one time the lowest counts.  Write-offs without a date or
    an earlier sale stay, without a value.

    Sales become one row for each product and minute before they are sorted
    together with the write-offs, so a best-seller has no more rows than its
    history has minutes.
    """
    prices = sales.filter("invoice_date is not null").groupBy("stock_code", "invoice_date").agg(
        F.min("unit_price").alias("unit_value")
    )
    prices = prices.withColumn("sold", F.struct(F.col("invoice_date").alias("at"), "unit_value")).drop("unit_value")
    events = write_offs.select(
        "invoice_no", "stock_code", "description", "invoice_date", (-F.col("quantity").cast("long")).alias("units")
    ).unionByName(prices, allowMissingColumns=True)
    until_then = (
        Window.partitionBy("stock_code")
        .orderBy(F.col("invoice_date").asc_nulls_first(), F.col("sold").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("last_sale", F.last("sold", ignorenulls=True).over(until_then))
        .filter("sold is null")
        .select(
            "invoice_no", "stock_code", "description", "invoice_date", "units",
            F.col("last_sale.at").alias("priced_at"), "last_sale.unit_value",
            (F.col("units") * F.col("last_sale.unit_value")).cast("decimal(33,3)").alias("lost_value"),
        )
    )


VALUE_WRITE_OFFS_SQL = f"""
WITH {SALES_CTE_SQL},
write_offs AS ({WRITE_OFF_LINES_SQL}),
prices AS (
    SELECT stock_code, invoice_date AS priced_at, min(unit_price) AS unit_value
    FROM sales WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT invoice_no, w.stock_code, description, invoice_date, -quantity::BIGINT AS units, priced_at, unit_value,
       (-quantity::BIGINT * unit_value)::DECIMAL(33, 3) AS lost_value
FROM write_offs w ASOF LEFT JOIN prices p ON w.stock_code = p.stock_code AND w.invoice_date >= p.priced_at"""
