"""Cancellations set against the sales they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cancelled_line, line_value, regular_code
from tillroll.operators.cleaning import DEDUPED_CTE_SQL


def match_cancellations(clean: DataFrame) -> DataFrame:
    """How many cancelled units the customer had bought before, per product
    and time of cancellation.

    Each customer's units of a product form a balance: sales add to it and
    cancellations take from it, but never below zero, so no sold unit is
    cancelled twice and no later sale covers a cancellation.  Such a balance is
    the running sum of all movements less the lowest value that sum has had
    (zero at most), which two window functions over one sort give.

    Movements are first added up per customer, product and minute.  That bounds
    what one task orders by the minutes of trade, however many lines a customer
    has.  Lines without customer or time take no part.
    """
    sold = (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    moved = clean.filter(
        F.col("customer_id").isNotNull()
        & F.col("invoice_date").isNotNull()
        & regular_code("stock_code")
        & (sold | cancelled_line())
    )
    per_time = moved.groupBy("customer_id", "stock_code", "invoice_date").agg(
        F.coalesce(F.sum(F.when(sold, F.col("quantity"))), F.lit(0)).alias("_sold"),
        F.coalesce(F.sum(F.when(cancelled_line(), -F.col("quantity"))), F.lit(0)).alias("cancelled_units"),
        F.sum(F.when(cancelled_line(), -line_value())).alias("_value"),
    )
    history = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")
    running = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.col("_sum") - F.least(F.min("_sum").over(running), F.lit(0))
    followed = (
        per_time.withColumn("_sum", F.sum(F.col("_sold") - F.col("cancelled_units")).over(running))
        .withColumn("_left", balance)
        .withColumn("_before", F.coalesce(F.lag("_left").over(history), F.lit(0)))
        .withColumn("last_sale", F.max(F.when(F.col("_sold") > 0, F.col("invoice_date"))).over(running))
    )
    matched = F.col("_before") + F.col("_sold") - F.col("_left")
    return followed.filter(F.col("cancelled_units") > 0).select(
        "customer_id",
        "stock_code",
        "invoice_date",
        "cancelled_units",
        matched.alias("matched_units"),
        (F.col("cancelled_units") - matched).alias("unmatched_units"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(33,3)").alias("cancelled_value"),
        "last_sale",
    )


MATCH_CANCELLATIONS_SQL = f"""
WITH {DEDUPED_CTE_SQL},
moved AS (
    SELECT customer_id, stock_code, invoice_date,
           sum(quantity) FILTER (WHERE quantity > 0 AND unit_price > 0) AS sold,
           sum(-quantity) FILTER (WHERE quantity < 0) AS cancelled,
           sum(-quantity * unit_price) FILTER (WHERE quantity < 0) AS value
    FROM clean
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND length(stock_code) >= 5
      AND ((quantity > 0 AND unit_price > 0)
           OR (quantity < 0 AND starts_with(invoice_no, 'C') AND length(invoice_no) >= 6))
    GROUP BY ALL),
summed AS (
    SELECT *, sum(coalesce(sold, 0) - coalesce(cancelled, 0)) OVER w AS total,
           max(invoice_date) FILTER (WHERE sold > 0) OVER w AS last_sale
    FROM moved WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date)),
balanced AS (
    SELECT *, total - least(min(total) OVER w, 0) AS after
    FROM summed WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date)),
matched AS (
    SELECT *, coalesce(lag(after) OVER w, 0) + coalesce(sold, 0) - after AS hit
    FROM balanced WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date))
SELECT customer_id, stock_code, invoice_date, cancelled::BIGINT AS cancelled_units, hit::BIGINT AS matched_units,
       (cancelled - hit)::BIGINT AS unmatched_units, coalesce(value, 0)::DECIMAL(33, 3) AS cancelled_value, last_sale
FROM matched WHERE cancelled > 0"""
