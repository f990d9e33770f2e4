"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_value
from tillroll.operators.cleaning import SALES_CTE_SQL
from tillroll.operators.customers import SEGMENT_CASE_SQL, rfm_segments
from tillroll.operators.ranking import ntile_within_groups
from tillroll.session import written_table


def _standings(purchases: DataFrame) -> tuple[DataFrame, list[int]]:
    """Recency, frequency and monetary value of every customer at the end of
    each month with purchases, from their first purchase on, and those months."""
    dated = purchases.filter(F.col("visit_month").isNotNull())
    active = written_table(
        dated.groupBy("customer_id", "visit_month").agg(
            F.countDistinct("invoice_date").alias("_stamps"), F.sum(line_value()).alias("_value")
        ),
        "customer-months",
    )
    # One row per calendar month of trade.
    months = sorted(r[0] for r in active.select("visit_month").distinct().collect())
    by_month = Window.partitionBy("customer_id").orderBy("visit_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last, following = F.col("visit_month"), F.col("_next")
    standing = active.select(
        "customer_id",
        "visit_month",
        F.sum("_stamps").over(so_far).alias("frequency"),
        F.sum("_value").over(so_far).alias("monetary"),
        F.lead("visit_month").over(by_month).alias("_next"),
    )
    # A customer's figures stand until the next month in which they buy.
    lasting = F.filter(F.lit(months).cast("array<int>"), lambda m: (m >= last) & (following.isNull() | (m < following)))
    standing = standing.withColumn("month", F.explode(lasting))
    return standing.select("customer_id", "month", (F.col("month") - last).alias("recency"), "frequency", "monetary"), months


def segment_history(purchases: DataFrame) -> DataFrame:
    """Each customer's RFM segments over time: one row per run of successive
    months in the same segment, from ``from_month`` to ``to_month``.

    A month's segments are those of the RFM table of all purchases up to it, so
    a customer has one in every month from their first purchase on, and a later
    purchase changes current rows only.  Months without any purchase by anybody
    are skipped; purchases without a date are left out.

    The thirds of all months come from one ordering for each of the three
    measures, not from one job per month.
    """
    scores, months = _standings(purchases)
    customer = F.col("customer_id").asc()
    for name, order in [
        ("r_rank", F.col("recency").desc()),
        ("f_rank", F.col("frequency").asc()),
        ("m_rank", F.col("monetary").asc_nulls_first()),
    ]:
        scores = ntile_within_groups(scores, "month", [order, customer], 3, name)
    named = rfm_segments(scores.withColumn("rfm_rank", F.concat_ws("", "r_rank", "f_rank", "m_rank")))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    moved = ~F.col("rfm_segment").eqNullSafe(F.lag("rfm_segment").over(by_month))
    runs = named.withColumn("_moved", moved).withColumn("_run", F.count_if("_moved").over(by_month))
    return (
        runs.groupBy("customer_id", "_run", "rfm_segment")
        .agg(F.min("month").alias("from_month"), F.max("month").alias("to_month"))
        .select(
            "customer_id",
            "from_month",
            "to_month",
            "rfm_segment",
            (F.col("to_month") == F.lit(months[-1] if months else None)).alias("is_current"),
        )
    )


SEGMENT_HISTORY_SQL = f"""
WITH {SALES_CTE_SQL},
months AS (SELECT DISTINCT visit_month AS month FROM purchases WHERE visit_month IS NOT NULL),
m AS (SELECT month, customer_id, month - max(visit_month) AS recency, count(DISTINCT invoice_date) AS frequency,
             sum(quantity * unit_price) AS monetary
      FROM months JOIN purchases ON visit_month <= month GROUP BY month, customer_id),
s AS (SELECT *, ntile(3) OVER (PARTITION BY month ORDER BY recency DESC, customer_id)::VARCHAR
                || ntile(3) OVER (PARTITION BY month ORDER BY frequency, customer_id)::VARCHAR
                || ntile(3) OVER (PARTITION BY month ORDER BY monetary, customer_id)::VARCHAR AS rfm_rank FROM m),
named AS (SELECT customer_id, month, {SEGMENT_CASE_SQL} AS rfm_segment FROM s),
marked AS (SELECT *, rfm_segment IS DISTINCT FROM lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY month) AS moved
           FROM named),
runs AS (SELECT *, count(*) FILTER (WHERE moved) OVER (PARTITION BY customer_id ORDER BY month) AS run FROM marked)
SELECT customer_id, min(month) AS from_month, max(month) AS to_month, rfm_segment,
       max(month) = (SELECT max(month) FROM months) AS is_current
FROM runs GROUP BY customer_id, run, rfm_segment"""
