"""Products and market baskets.

A basket is one invoice timestamp: lines of different invoices and customers
bought at the same minute share it.  Basket items are distinct
(timestamp, stock code, description) triples of priced, positive lines of
known customers with a product code of five or more characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cancellation_invoice, regular_code, truncated_percent
from tillroll.operators.cleaning import DEDUPED_CTE_SQL, SALES_CTE_SQL
from tillroll.operators.pair_counts import pair_counts
from tillroll.operators.ranking import global_row_number

#: Pairs bought together fewer times than this are noise.
MIN_PAIR_COUNT = 3
#: Products whose truncated cancellation rate is above this are reported.
HIGH_CANCEL_RATE = 10


def popular_products(sales: DataFrame, clean: DataFrame) -> DataFrame:
    """Units sold per product, most first, repeated for every description the
    code carries anywhere in the clean lines.  Distinct (code, description)
    pairs are taken before the join, never the lines themselves."""
    units = sales.groupBy("stock_code").agg(F.sum("quantity").cast("long").alias("total_purchased_quantity"))
    names = clean.select("stock_code", "description").distinct()
    return (
        units.join(names, "stock_code")
        .select("stock_code", "description", "total_purchased_quantity")
        .orderBy(F.col("total_purchased_quantity").desc())
    )


POPULAR_PRODUCTS_SQL = f"""
WITH {SALES_CTE_SQL},
u AS (SELECT stock_code, sum(quantity)::BIGINT AS total_purchased_quantity FROM sales GROUP BY stock_code),
d AS (SELECT DISTINCT stock_code, description FROM clean)
SELECT u.stock_code, d.description, u.total_purchased_quantity
FROM u JOIN d USING (stock_code) ORDER BY total_purchased_quantity DESC"""


def _code_cancel(clean: DataFrame) -> DataFrame:
    return clean.filter(regular_code("stock_code")).withColumn(
        "_cancel", F.coalesce(cancellation_invoice("invoice_no", 6), F.lit(False))
    )


def product_cancel_counts(clean: DataFrame) -> DataFrame:
    """Lines on cancellation invoices (``C`` and six or more characters) per
    product code of five or more characters; quantity is not tested."""
    return (
        _code_cancel(clean)
        .filter(F.col("_cancel"))
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("cancel_frequency"))
    )


PRODUCT_CANCEL_COUNTS_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT stock_code, count(*) AS cancel_frequency FROM clean
WHERE starts_with(invoice_no, 'C') AND length(invoice_no) >= 6 AND length(stock_code) >= 5
GROUP BY stock_code"""


def high_cancel_products(clean: DataFrame, above: int = HIGH_CANCEL_RATE) -> DataFrame:
    """Products whose cancelled lines, as a truncated percent of their
    distinct timestamps, exceed ``above``; once per description, most
    cancelled first.  The rate can exceed 100."""
    per_code = _code_cancel(clean).groupBy("stock_code").agg(
        F.count_if("_cancel").alias("cancel_frequency"),
        F.countDistinct("invoice_date").alias("_stamps"),
    )
    rated = per_code.withColumn("product_cancel_rate", truncated_percent("cancel_frequency", "_stamps")).filter(
        (F.col("cancel_frequency") >= 1) & (F.col("product_cancel_rate") > above)
    )
    names = clean.select("stock_code", "description").distinct()
    return (
        rated.join(names, "stock_code")
        .select("stock_code", "description", "product_cancel_rate", "cancel_frequency")
        .orderBy(F.col("cancel_frequency").desc())
    )


HIGH_CANCEL_PRODUCTS_SQL = f"""
WITH {DEDUPED_CTE_SQL},
per_code AS (
    SELECT stock_code,
           count(*) FILTER (WHERE starts_with(invoice_no, 'C') AND length(invoice_no) >= 6) AS cancel_frequency,
           count(DISTINCT invoice_date) AS stamps
    FROM clean WHERE length(stock_code) >= 5 GROUP BY stock_code),
rated AS (SELECT stock_code, (100 * cancel_frequency // stamps)::BIGINT AS product_cancel_rate, cancel_frequency
          FROM per_code WHERE cancel_frequency >= 1 AND stamps > 0 AND 100 * cancel_frequency // stamps > 10),
d AS (SELECT DISTINCT stock_code, description FROM clean)
SELECT r.stock_code, d.description, r.product_cancel_rate, r.cancel_frequency
FROM rated r JOIN d USING (stock_code) ORDER BY cancel_frequency DESC"""


# --------------------------------------------------------------------------
# Baskets and pairs
# --------------------------------------------------------------------------


def baskets(clean: DataFrame, basket_col: str = "invoice_date") -> DataFrame:
    """Every timestamp carrying two or more clean lines, numbered from 1 in
    time order.  The numbering is an exact distributed row number."""
    multi = (
        clean.filter(F.col(basket_col).isNotNull())
        .groupBy(basket_col)
        .agg(F.count(F.lit(1)).alias("_lines"))
        .filter(F.col("_lines") > 1)
        .select(basket_col)
    )
    return global_row_number(multi, [F.col(basket_col).asc()], name="basket_number")


BASKETS_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT invoice_date, row_number() OVER (ORDER BY invoice_date) AS basket_number
FROM clean WHERE invoice_date IS NOT NULL GROUP BY invoice_date HAVING count(*) > 1"""


def basket_item_lines(clean: DataFrame, basket_col: str = "invoice_date") -> DataFrame:
    """Distinct (basket, code, description) items of priced, positive lines
    of known customers with product codes."""
    return (
        clean.filter(
            (F.col("unit_price") > 0)
            & (F.col("quantity") > 0)
            & F.col("customer_id").isNotNull()
            & regular_code("stock_code")
            & F.col(basket_col).isNotNull()
        )
        .select(basket_col, "stock_code", "description")
        .distinct()
    )


def basket_items(clean: DataFrame) -> DataFrame:
    """Items of every numbered basket.  A basket whose lines all fail the item
    filter has no rows."""
    numbered = baskets(clean)
    return basket_item_lines(clean).join(numbered, "invoice_date").select(
        "invoice_date", "stock_code", "description", "basket_number"
    )


BASKET_ITEMS_SQL = f"""
WITH {DEDUPED_CTE_SQL},
b AS (SELECT invoice_date, row_number() OVER (ORDER BY invoice_date) AS basket_number
      FROM clean WHERE invoice_date IS NOT NULL GROUP BY invoice_date HAVING count(*) > 1)
SELECT DISTINCT c.invoice_date, c.stock_code, c.description, b.basket_number
FROM clean c JOIN b USING (invoice_date)
WHERE c.unit_price > 0 AND c.quantity > 0 AND c.customer_id IS NOT NULL AND length(c.stock_code) >= 5"""


def co_purchase_pairs(
    clean: DataFrame, min_count: int = MIN_PAIR_COUNT, basket_col: str = "invoice_date"
) -> DataFrame:
    """How often each ordered pair of different codes shares a basket, kept
    from ``min_count`` on; symmetric.

    Each basket is first collapsed to (code, weight), the weight being the
    code's number of distinct descriptions in it, so a pair adds
    ``weight_a * weight_b``.  Popular minutes hold much of the catalogue, so
    pairs are counted by multiplying matrices and never listed per basket.
    """
    # All items of a basket go to one task; there are as many as products at most.
    items = basket_item_lines(clean, basket_col).repartition(basket_col)
    weighted = items.groupBy(basket_col, "stock_code").agg(F.count(F.lit(1)).alias("weight"))
    # Each unordered pair is counted once (a < b) and mirrored afterwards.
    counted = (
        pair_counts(weighted, basket_col)
        .select("a", "b", F.col("times").alias("bought_together_frequency"))
        .filter(F.col("bought_together_frequency") >= min_count)
    )
    both = [F.struct(F.col(a).alias("product_bought"), F.col(b).alias("bought_with")) for a, b in [("a", "b"), ("b", "a")]]
    return counted.select(F.inline(F.array(*both)), "bought_together_frequency")


_PAIRS_CTE_SQL = f"""{DEDUPED_CTE_SQL},
items AS (SELECT DISTINCT invoice_date, stock_code, description FROM clean
          WHERE unit_price > 0 AND quantity > 0 AND customer_id IS NOT NULL AND length(stock_code) >= 5
            AND invoice_date IS NOT NULL),
pairs AS (
    SELECT a.stock_code AS product_bought, b.stock_code AS bought_with, count(*) AS bought_together_frequency
    FROM items a JOIN items b ON a.invoice_date = b.invoice_date AND a.stock_code <> b.stock_code
    GROUP BY 1, 2 HAVING count(*) >= 3)"""

CO_PURCHASE_PAIRS_SQL = f"WITH {_PAIRS_CTE_SQL} SELECT * FROM pairs"


def bought_together(pairs: DataFrame) -> DataFrame:
    """Each product's most frequent partners, all ties kept.  The window is
    per product, over that product's partners only."""
    best = F.max("bought_together_frequency").over(Window.partitionBy("product_bought"))
    return (
        pairs.withColumn("_best", best)
        .filter(F.col("bought_together_frequency") == F.col("_best"))
        .select("product_bought", "bought_with", F.col("bought_together_frequency").alias("highest_frequency"))
    )


_BOUGHT_TOGETHER_CTE_SQL = f"""{_PAIRS_CTE_SQL},
bought_together AS (
    SELECT product_bought, bought_with, bought_together_frequency AS highest_frequency
    FROM (SELECT *, max(bought_together_frequency) OVER (PARTITION BY product_bought) AS best FROM pairs)
    WHERE bought_together_frequency = best)"""

BOUGHT_TOGETHER_SQL = f"WITH {_BOUGHT_TOGETHER_CTE_SQL} SELECT * FROM bought_together"


def customer_recommendations(clean: DataFrame, partners: DataFrame) -> DataFrame:
    """For each customer, codes that are best partners of codes they bought
    and that they have not bought: number of supporting codes and the best
    partner frequency among them.  All candidates are listed."""
    bought = (
        clean.filter(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .select("customer_id", "stock_code")
        .distinct()
    )
    candidates = bought.join(
        partners.select(
            F.col("product_bought").alias("stock_code"), F.col("bought_with").alias("recommended_code"), "highest_frequency"
        ),
        "stock_code",
    )
    fresh = candidates.join(
        bought.select("customer_id", F.col("stock_code").alias("recommended_code")),
        ["customer_id", "recommended_code"],
        "left_anti",
    )
    return fresh.groupBy("customer_id", "recommended_code").agg(
        F.countDistinct("stock_code").alias("supporters"), F.max("highest_frequency").cast("long").alias("score")
    )


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH {_BOUGHT_TOGETHER_CTE_SQL},
bought AS (SELECT DISTINCT customer_id, stock_code FROM clean
           WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0)
SELECT b.customer_id, p.bought_with AS recommended_code, count(DISTINCT b.stock_code) AS supporters,
       max(p.highest_frequency) AS score
FROM bought b JOIN bought_together p ON p.product_bought = b.stock_code
WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.customer_id = b.customer_id AND x.stock_code = p.bought_with)
GROUP BY 1, 2"""


# --------------------------------------------------------------------------
# Approximate summaries
# --------------------------------------------------------------------------


def approx_top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling codes by units.  Units per code are summed
    exactly (the catalogue is small and the sum is combined map-side); only
    the top ``n`` rows reach the driver through a top-k sort."""
    units = sales.groupBy("stock_code").agg(F.sum("quantity").cast("long").alias("units"))
    top = units.orderBy(F.col("units").desc(), F.col("stock_code").asc()).limit(n)
    return top.withColumn(
        "product_rank", F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("stock_code").asc())).cast("int")
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: exact line count and approximate median and 90th
    percentile of the selling price (a price actually charged)."""
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (
        sales.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "stock_code",
            "lines",
            F.col("_q")[0].cast("decimal(12,3)").alias("price_p50"),
            F.col("_q")[1].cast("decimal(12,3)").alias("price_p90"),
        )
    )


def approx_monthly_customers(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buyers per month from mergeable HyperLogLog
    sketches; small counts are kept exactly by the sketch's list mode."""
    from tillroll.functions import month_start

    return purchases.groupBy(month_start().alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("long").alias("approx_customer_count")
    )
