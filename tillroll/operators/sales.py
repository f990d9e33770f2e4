"""Sales reports over the sales lines: clean lines that are real product
sales (positive quantity and price, a product code that is not an Amazon
fee), each with its exact line value ``sales``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import is_bank_code, line_value, month_start, ntz_literal, round_ratio, sales_code
from tillroll.operators.cleaning import SALES_CTE_SQL, half_up_sql


def sales_lines(clean: DataFrame) -> DataFrame:
    """Clean lines that are product sales, with ``sales`` = quantity x price.

    Anonymous lines are kept.  All tests are on line columns, so they run
    before the deduplication shuffle.
    """
    return clean.filter(
        (F.col("quantity") > 0) & (F.col("unit_price") > 0) & sales_code("stock_code")
    ).withColumn("sales", line_value())


SALES_LINES_SQL = f"WITH {SALES_CTE_SQL} SELECT * FROM sales"


def top_countries_by_average_sale(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest mean sales-line value, rounded to
    whole pounds; ties by country, null last."""
    per_country = sales.groupBy("country").agg(
        round_ratio(F.sum("sales"), F.count("sales"), 0, num_scale=3).alias("average_sales")
    )
    return per_country.orderBy(F.col("average_sales").desc_nulls_last(), F.col("country").asc_nulls_last()).limit(n)


TOP_COUNTRIES_BY_AVERAGE_SALE_SQL = f"""
WITH {SALES_CTE_SQL},
per_country AS (
    SELECT country, {half_up_sql("sum(sales)", "count(*)", 0, 3)} AS average_sales
    FROM sales GROUP BY country)
SELECT * FROM per_country ORDER BY average_sales DESC, country ASC NULLS LAST LIMIT 10"""


def max_sale_by_country(sales: DataFrame) -> DataFrame:
    """The largest single sales line of every country, largest first."""
    return sales.groupBy("country").agg(F.max("sales").alias("max_sales")).orderBy(F.col("max_sales").desc_nulls_last())


MAX_SALE_BY_COUNTRY_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT country, max(sales) AS max_sales FROM sales GROUP BY country ORDER BY max_sales DESC"""


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Exact revenue per calendar month, oldest first; a null date is one
    null month, listed last."""
    return (
        sales.groupBy(month_start().alias("month"))
        .agg(F.sum("sales").alias("sales_over_month"))
        .orderBy(F.col("month").asc_nulls_last())
    )


MONTHLY_SALES_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT date_trunc('month', invoice_date)::TIMESTAMP AS month, sum(sales) AS sales_over_month
FROM sales GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

#: The quarterly report counts sales strictly after this instant.
QUARTER_CUTOFF = _dt.datetime(2010, 12, 31, 0, 0, 0)


def quarterly_sales(sales: DataFrame, after: _dt.datetime = QUARTER_CUTOFF) -> DataFrame:
    """Revenue per quarter number (1-4, years added together) for lines
    strictly after ``after``."""
    cutoff = ntz_literal(after)
    return (
        sales.filter(F.col("invoice_date") > cutoff)
        .groupBy(F.quarter("invoice_date").alias("quarter"))
        .agg(F.sum("sales").alias("sales_by_quarter"))
        .orderBy("quarter")
    )


QUARTERLY_SALES_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT quarter(invoice_date)::INTEGER AS quarter, sum(sales) AS sales_by_quarter
FROM sales WHERE invoice_date > TIMESTAMP '2010-12-31 00:00:00' GROUP BY 1 ORDER BY 1"""


def basket_size_by_country(sales: DataFrame) -> DataFrame:
    """Average basket size per country.

    An invoice's size is its mean units per non-bank sales line, rounded
    half away from zero; it is weighted by the invoice's sales lines in each
    country (bank lines included) and the weighted mean is rounded again.
    Aggregating to (invoice, country) first keeps the per-invoice window
    small; there is no join back to the lines.
    """
    bank = is_bank_code("stock_code")
    per_part = sales.groupBy("invoice_no", "country").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(~bank, F.col("quantity"))).alias("_units"),
        F.count_if(~bank).alias("_items"),
    )
    w = Window.partitionBy("invoice_no")
    sized = per_part.withColumn(
        "_size", round_ratio(F.sum("_units").over(w), F.sum("_items").over(w), 0)
    ).filter(F.col("_size").isNotNull())
    return (
        sized.groupBy("country")
        .agg(
            round_ratio(F.sum(F.col("_size") * F.col("_lines")), F.sum("_lines"), 0).alias("average_basket_size")
        )
        .orderBy(F.col("average_basket_size").desc_nulls_last())
    )


_BASKET_SIZE_CTE_SQL = f"""{SALES_CTE_SQL},
invoice_size AS (
    SELECT invoice_no, {half_up_sql("sum(quantity)", "count(*)")} AS size
    FROM sales WHERE NOT starts_with(stock_code, 'BANK') GROUP BY invoice_no),
weights AS (SELECT invoice_no, country, count(*) AS lines FROM sales GROUP BY invoice_no, country),
basket AS (
    SELECT w.country, {half_up_sql("sum(s.size * w.lines)", "sum(w.lines)")} AS average_basket_size
    FROM weights w JOIN invoice_size s ON w.invoice_no = s.invoice_no GROUP BY w.country)"""

BASKET_SIZE_BY_COUNTRY_SQL = f"WITH {_BASKET_SIZE_CTE_SQL} SELECT * FROM basket ORDER BY average_basket_size DESC"


def monthly_order_value(sales: DataFrame) -> DataFrame:
    """Revenue per unit sold in each month, bank charges left out, rounded
    half away from zero to 2 places; newest month first."""
    return (
        sales.filter(~is_bank_code("stock_code"))
        .groupBy(month_start().alias("month"))
        .agg(round_ratio(F.sum("sales"), F.sum("quantity"), 2, num_scale=3).alias("average_order_value"))
        .orderBy(F.col("month").desc_nulls_first())
    )


MONTHLY_ORDER_VALUE_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT date_trunc('month', invoice_date)::TIMESTAMP AS month,
       {half_up_sql("sum(sales)", "sum(quantity)", 2, 3)} AS average_order_value
FROM sales WHERE NOT starts_with(stock_code, 'BANK') GROUP BY 1 ORDER BY 1 DESC NULLS FIRST"""


def basket_size_ranking(sales: DataFrame) -> DataFrame:
    """Countries ranked by average basket size (ties share a rank), with
    their mean sales-line value beside it.  Both inputs are per country, so
    the join and the ranking window run on a few hundred rows."""
    sizes = basket_size_by_country(sales)
    averages = sales.groupBy(F.col("country").alias("_country")).agg(
        round_ratio(F.sum("sales"), F.count("sales"), 0, num_scale=3).alias("average_sales")
    )
    joined = sizes.join(averages, sizes["country"].eqNullSafe(averages["_country"]), "left").drop("_country")
    return joined.withColumn(
        "basket_rank", F.rank().over(Window.orderBy(F.col("average_basket_size").desc())).cast("int")
    )


BASKET_SIZE_RANKING_SQL = f"""
WITH {_BASKET_SIZE_CTE_SQL},
avg_sales AS (
    SELECT country, {half_up_sql("sum(sales)", "count(*)", 0, 3)} AS average_sales
    FROM sales GROUP BY country)
SELECT b.country, b.average_basket_size, a.average_sales,
       (rank() OVER (ORDER BY b.average_basket_size DESC))::INTEGER AS basket_rank
FROM basket b LEFT JOIN avg_sales a ON b.country IS NOT DISTINCT FROM a.country"""


def monthly_sales_change(sales: DataFrame) -> DataFrame:
    """Monthly revenue with the percent change from the previous month that
    has sales, rounded half away from zero to 2 places.  The window runs over
    one row per month."""
    months = monthly_sales(sales).filter(F.col("month").isNotNull())
    prev = F.lag("sales_over_month").over(Window.orderBy("month"))
    return months.withColumn(
        "change_pct", round_ratio((F.col("sales_over_month") - prev) * 100, prev, 2, num_scale=3)
    ).orderBy("month")


MONTHLY_SALES_CHANGE_SQL = f"""
WITH {SALES_CTE_SQL},
m AS (SELECT date_trunc('month', invoice_date)::TIMESTAMP AS month, sum(sales) AS sales_over_month
      FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(sales_over_month) OVER (ORDER BY month) AS prev FROM m)
SELECT month, sales_over_month,
       {half_up_sql("100 * (sales_over_month - prev)", "prev", 2, 3)} AS change_pct
FROM l ORDER BY month"""


def sales_by_country_month(sales: DataFrame) -> DataFrame:
    """Revenue, lines and invoices per (country, calendar month)."""
    return (
        sales.filter(F.col("invoice_date").isNotNull())
        .groupBy("country", month_start().alias("month"))
        .agg(
            F.sum("sales").alias("sales"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_no").alias("invoices"),
        )
    )


SALES_BY_COUNTRY_MONTH_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT country, date_trunc('month', invoice_date)::TIMESTAMP AS month, sum(sales) AS sales,
       count(*) AS lines, count(DISTINCT invoice_no) AS invoices
FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""


def sales_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Revenue and invoices by day of week (1 = Monday) and hour of day."""
    return (
        sales.filter(F.col("invoice_date").isNotNull())
        .groupBy(
            (F.weekday("invoice_date") + 1).cast("int").alias("weekday"),
            F.hour("invoice_date").cast("int").alias("hour"),
        )
        .agg(F.sum("sales").alias("sales"), F.countDistinct("invoice_no").alias("invoices"))
    )


SALES_BY_WEEKDAY_HOUR_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT isodow(invoice_date)::INTEGER AS weekday, hour(invoice_date)::INTEGER AS hour,
       sum(sales) AS sales, count(DISTINCT invoice_no) AS invoices
FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""


def product_monthly_sales(sales: DataFrame) -> DataFrame:
    """Units, revenue and invoices of every product in every month."""
    return (
        sales.filter(F.col("invoice_date").isNotNull())
        .groupBy("stock_code", month_start().alias("month"))
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            F.sum("sales").alias("sales"),
            F.countDistinct("invoice_no").alias("invoices"),
        )
    )


PRODUCT_MONTHLY_SALES_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT stock_code, date_trunc('month', invoice_date)::TIMESTAMP AS month, sum(quantity)::BIGINT AS units,
       sum(sales) AS sales, count(DISTINCT invoice_no) AS invoices
FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""


def product_price_summary(sales: DataFrame) -> DataFrame:
    """Per product: lowest, highest and distinct selling prices, first and
    last sale and number of sales lines."""
    return sales.groupBy("stock_code").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.countDistinct("unit_price").alias("distinct_prices"),
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
        F.count(F.lit(1)).alias("lines"),
    )


PRODUCT_PRICE_SUMMARY_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT stock_code, min(unit_price) AS min_price, max(unit_price) AS max_price,
       count(DISTINCT unit_price) AS distinct_prices, min(invoice_date) AS first_sale,
       max(invoice_date) AS last_sale, count(*) AS lines
FROM sales GROUP BY stock_code"""


def sales_vs_customers(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Monthly revenue beside distinct buying customers, revenue per customer
    and the sample Pearson correlation of the two monthly series (null with
    fewer than two months or a constant series).

    Both sides are aggregated to one row per month before the join; the
    correlation window runs over those few rows.
    """
    revenue = (
        sales.filter(F.col("invoice_date").isNotNull())
        .groupBy(month_start().alias("month"))
        .agg(F.sum("sales").alias("sales_over_month"))
    )
    buyers = (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy(month_start().alias("month"))
        .agg(F.countDistinct("customer_id").alias("monthly_customer_count"))
    )
    joined = revenue.join(buyers, "month").withColumn(
        "sales_per_customer", F.col("sales_over_month").cast("double") / F.col("monthly_customer_count")
    )
    everything = Window.partitionBy()
    x = F.col("sales_over_month").cast("double")
    y = F.col("monthly_customer_count").cast("double")
    corr = F.try_divide(
        F.covar_samp(x, y).over(everything), F.stddev_samp(x).over(everything) * F.stddev_samp(y).over(everything)
    )
    return joined.withColumn("correlation", corr).orderBy("month")


SALES_VS_CUSTOMERS_SQL = f"""
WITH {SALES_CTE_SQL},
r AS (SELECT date_trunc('month', invoice_date)::TIMESTAMP AS month, sum(sales) AS sales_over_month
      FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1),
b AS (SELECT date_trunc('month', invoice_date)::TIMESTAMP AS month, count(DISTINCT customer_id) AS monthly_customer_count
      FROM purchases WHERE invoice_date IS NOT NULL GROUP BY 1),
j AS (SELECT month, sales_over_month, monthly_customer_count,
             sales_over_month::DOUBLE / monthly_customer_count AS sales_per_customer FROM r JOIN b USING (month))
SELECT *, CASE WHEN count(*) OVER () >= 2 AND stddev_samp(sales_over_month::DOUBLE) OVER () > 0
                    AND stddev_samp(monthly_customer_count::DOUBLE) OVER () > 0
               THEN corr(sales_over_month::DOUBLE, monthly_customer_count::DOUBLE) OVER () END AS correlation
FROM j ORDER BY month"""


def price_change_events(sales: DataFrame) -> DataFrame:
    """Days on which a product's usual selling price changed.

    A product's price on a sale day is the price charged on most of that
    day's sales lines (the lowest such price on ties).  One row per (product,
    day) whose price differs from the product's previous sale day, with both
    prices and the percent change rounded half away from zero to 2 places.
    Lines are first counted per (product, day, price), so the windows see a
    few rows per product-day and one row per product-day respectively.
    """
    dated = sales.filter(F.col("invoice_date").isNotNull()).withColumn("day", F.col("invoice_date").cast("date"))
    counts = dated.groupBy("stock_code", "day", "unit_price").agg(F.count(F.lit(1)).alias("_lines"))
    modal = Window.partitionBy("stock_code", "day").orderBy(F.col("_lines").desc(), F.col("unit_price").asc())
    daily = counts.withColumn("_rank", F.row_number().over(modal)).filter(F.col("_rank") == 1).select(
        "stock_code", "day", F.col("unit_price").alias("price")
    )
    by_day = Window.partitionBy("stock_code").orderBy("day")
    changes = daily.withColumn("previous_day", F.lag("day").over(by_day)).withColumn(
        "previous_price", F.lag("price").over(by_day)
    )
    return changes.filter(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))).select(
        "stock_code",
        "day",
        "previous_day",
        "previous_price",
        "price",
        round_ratio((F.col("price") - F.col("previous_price")) * 100, F.col("previous_price"), 2, num_scale=3).alias(
            "change_pct"
        ),
    )


PRICE_CHANGE_EVENTS_SQL = f"""
WITH {SALES_CTE_SQL},
c AS (SELECT stock_code, invoice_date::DATE AS day, unit_price, count(*) AS lines
      FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT stock_code, day, unit_price AS price FROM (
          SELECT *, row_number() OVER (PARTITION BY stock_code, day ORDER BY lines DESC, unit_price) AS rn FROM c)
      WHERE rn = 1),
l AS (SELECT *, lag(day) OVER (PARTITION BY stock_code ORDER BY day) AS previous_day,
             lag(price) OVER (PARTITION BY stock_code ORDER BY day) AS previous_price FROM d)
SELECT stock_code, day, previous_day, previous_price, price,
       {half_up_sql("100 * (price - previous_price)", "previous_price", 2, 3)} AS change_pct
FROM l WHERE previous_price IS NOT NULL AND price <> previous_price"""
