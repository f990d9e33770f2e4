"""Why monthly sales change: other customers, other spending, or late lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.cleaning import SALES_CTE_SQL
from tillroll.operators.sales import sales_lines
from tillroll.schema import LINE_KEY
from tillroll.session import reliable_checkpoint


def explain_monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales of each month and of the month with sales before it, by kind of customer.

    Customers are new, returned (after a pause), kept (bought in both months) or
    lapsed (only in the earlier one).  Lines without a customer are anonymous.

    Lines are summed up to one row for each customer and month first.  These rows
    are stored, since they also say which months there are.
    """
    spent = reliable_checkpoint(
        sales.filter("invoice_date is not null")
        .groupBy("customer_id", month_start().alias("month"))
        .agg(F.sum("sales").alias("sales"))
    )
    # One row for each calendar month: few enough to number them here.
    months = sorted(r.month for r in spent.select("month").distinct().collect())
    months = spent.sparkSession.createDataFrame(
        [(month, k, after) for k, (month, after) in enumerate(zip(months, [*months[1:], None]), 1)],
        "month timestamp_ntz, nth int, next_month timestamp_ntz",
    )
    own = Window.partitionBy("customer_id").orderBy("nth")
    spent = spent.join(F.broadcast(months), "month").select(
        "*", F.lag("nth").over(own).alias("last_nth"), F.lag("sales").over(own).alias("last_sales"),
        F.lead("nth").over(own).alias("following_nth"),
    )
    kept = F.col("last_nth") == F.col("nth") - 1
    none = F.lit(0).cast("decimal(33,3)")

    def row(month: str, kind: Column, before: Column, now: Column) -> Column:
        kind = F.when(F.col("customer_id").isNull(), "anonymous").otherwise(kind)
        return F.struct(
            F.col(month).alias("month"), kind.alias("customer_kind"), before.alias("before"), now.alias("now")
        )

    kind = F.when(F.col("last_nth").isNull(), "new").when(kept, "kept").otherwise("returned")
    bought = row("month", kind, F.when(kept, F.col("last_sales")).otherwise(none), F.col("sales"))
    lapsed = row("next_month", F.lit("lapsed"), F.col("sales"), none)
    stays_away = F.col("next_month").isNotNull() & ~F.coalesce(F.col("following_nth") == F.col("nth") + 1, F.lit(False))
    rows = F.array(F.when(F.col("nth") > 1, bought), F.when(stays_away, lapsed))
    total = lambda c: F.sum(c).cast("decimal(33,3)")
    return (
        spent.select(F.inline(F.array_compact(rows)))
        .groupBy("month", "customer_kind")
        .agg(
            F.when(F.col("customer_kind") != "anonymous", F.count(F.lit(1))).alias("customers"),
            total("before").alias("sales_before"),
            total("now").alias("sales_now"),
            total(F.col("now") - F.col("before")).alias("sales_change"),
        )
    )


EXPLAIN_MONTHLY_SALES_SQL = f"""
WITH {SALES_CTE_SQL},
spent AS (
    SELECT customer_id, date_trunc('month', invoice_date)::TIMESTAMP AS month, sum(sales) AS sales
    FROM sales WHERE invoice_date IS NOT NULL GROUP BY ALL
),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM spent)),
firsts AS (SELECT customer_id, min(month) AS first_month FROM spent GROUP BY customer_id),
compared AS (
    SELECT m.month, f.customer_id, first_month, b.sales AS before, n.sales AS now
    FROM months m CROSS JOIN firsts f
    LEFT JOIN spent b ON b.month = m.previous AND b.customer_id IS NOT DISTINCT FROM f.customer_id
    LEFT JOIN spent n ON n.month = m.month AND n.customer_id IS NOT DISTINCT FROM f.customer_id
    WHERE m.previous IS NOT NULL AND (b.sales IS NOT NULL OR n.sales IS NOT NULL)
)
SELECT month,
       CASE WHEN customer_id IS NULL THEN 'anonymous' WHEN now IS NULL THEN 'lapsed'
            WHEN before IS NOT NULL THEN 'kept' WHEN first_month = month THEN 'new' ELSE 'returned' END AS customer_kind,
       nullif(count(DISTINCT customer_id), 0) AS customers, sum(coalesce(before, 0)) AS sales_before,
       sum(coalesce(now, 0)) AS sales_now, sum(coalesce(now, 0)) - sum(coalesce(before, 0)) AS sales_change
FROM compared GROUP BY 1, 2"""


def restate_monthly_sales(received: DataFrame) -> DataFrame:
    """How the sales of each month grew with the months in which lines arrived.

    ``received`` holds invoice lines and ``received_at``.  A line that came more
    than once counts when it first came, so files sent again change nothing.
    """
    first = received.groupBy(*LINE_KEY).agg(F.min("received_at").alias("received_at"))
    clean = first.filter(F.col("description").isNotNull() & ~F.col("description").startswith("?"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    added = (
        sales_lines(clean)
        .filter("invoice_date is not null")
        .groupBy(month_start().alias("month"), F.trunc(day, "month").cast("timestamp_ntz").alias("received_month"))
        .agg(F.count(F.lit(1)).alias("lines_added"), F.sum("sales").cast("decimal(33,3)").alias("sales_added"))
    )
    so_far = Window.partitionBy("month").orderBy("received_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("sales_known", F.sum("sales_added").over(so_far).cast("decimal(33,3)"))
