"""Customer analytics over the purchase lines: clean lines of known customers
with positive quantity and price, each with ``visit_month``, the number of
calendar months since December 2010.

Most reports start from one aggregation per customer (or per customer and
month), so the lines are shuffled once on the customer and each customer's
data is pre-aggregated map-side, however many lines a single customer has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cancelled_line, epoch_seconds, line_value, month_index, month_start, round_ratio, truncated_percent
from tillroll.functions.columns import ORIGIN_MONTH
from tillroll.operators.cleaning import DEDUPED_CTE_SQL, SALES_CTE_SQL, half_up_sql
from tillroll.operators.ranking import global_ntile

#: Cohort reports follow customers for this many months after their first.
COHORT_HORIZON = 12


def purchase_lines(clean: DataFrame, origin: _dt.date = ORIGIN_MONTH) -> DataFrame:
    """Priced, positive lines of known customers, with ``visit_month``.

    Every stock code counts, postage included.  ``visit_month`` counts
    calendar months from ``origin`` (0 for that month and earlier), null for
    a null date.
    """
    return clean.filter(
        (F.col("unit_price") > 0) & (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    ).withColumn("visit_month", month_index("invoice_date", origin))


PURCHASE_LINES_SQL = f"WITH {SALES_CTE_SQL} SELECT * FROM purchases"


def monthly_customers(purchases: DataFrame) -> DataFrame:
    """Distinct buying customers per calendar month, oldest first."""
    return (
        purchases.groupBy(month_start().alias("month"))
        .agg(F.countDistinct("customer_id").alias("monthly_customer_count"))
        .orderBy(F.col("month").asc_nulls_last())
    )


MONTHLY_CUSTOMERS_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT date_trunc('month', invoice_date)::TIMESTAMP AS month, count(DISTINCT customer_id) AS monthly_customer_count
FROM purchases GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""


def active_months(purchases: DataFrame) -> DataFrame:
    """One row per customer and month with a purchase."""
    return purchases.select("visit_month", "customer_id").distinct()


ACTIVE_MONTHS_SQL = f"WITH {SALES_CTE_SQL} SELECT DISTINCT visit_month, customer_id FROM purchases"


def first_months(purchases: DataFrame) -> DataFrame:
    """Each customer's cohort: their earliest purchase month."""
    return purchases.groupBy("customer_id").agg(F.min("visit_month").alias("first_month"))


FIRST_MONTHS_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT customer_id, min(visit_month) AS first_month FROM purchases GROUP BY customer_id"""


def customer_months(purchases: DataFrame) -> DataFrame:
    """Per customer, the sorted array of distinct non-null active months.

    The set is built map-side, so a customer with a large share of the lines
    still sends at most one small array per task through the shuffle.  Its
    length is bounded by the months of history.
    """
    return purchases.groupBy("customer_id").agg(F.array_sort(F.collect_set("visit_month")).alias("months"))


def _cohort_offsets(purchases: DataFrame) -> DataFrame:
    """(customer_id, first_month, offset) for every active month of a customer."""
    months = customer_months(purchases).filter(F.size("months") > 0)
    first = F.col("months")[0]
    return months.select(
        "customer_id",
        first.alias("first_month"),
        F.explode(F.transform("months", lambda m: m - first)).alias("offset"),
    )


def cohort_counts(purchases: DataFrame, horizon: int = COHORT_HORIZON) -> DataFrame:
    """Cohort members active exactly k months after their first month, for
    k = 0..horizon; 0 where none."""
    offsets = _cohort_offsets(purchases).filter(F.col("offset") <= horizon)
    pivoted = offsets.groupBy("first_month").pivot("offset", list(range(horizon + 1))).count()
    cols = [F.coalesce(F.col(str(k)), F.lit(0)).cast("long").alias(f"after_{k}_month") for k in range(horizon + 1)]
    return pivoted.select("first_month", *cols)


_COHORT_CTE_SQL = f"""{SALES_CTE_SQL},
act AS (SELECT DISTINCT customer_id, visit_month FROM purchases WHERE visit_month IS NOT NULL),
firsts AS (SELECT customer_id, min(visit_month) AS first_month FROM act GROUP BY customer_id),
cohort AS (
    SELECT f.first_month, a.visit_month - f.first_month AS k, count(*) AS n
    FROM act a JOIN firsts f USING (customer_id) GROUP BY 1, 2),
counts AS (
    SELECT first_month, {", ".join(f"coalesce(sum(n) FILTER (WHERE k = {k}), 0)::BIGINT AS after_{k}_month" for k in range(13))}
    FROM cohort GROUP BY first_month)"""

COHORT_COUNTS_SQL = f"WITH {_COHORT_CTE_SQL} SELECT * FROM counts"


def cohort_retention(purchases: DataFrame, horizon: int = COHORT_HORIZON) -> DataFrame:
    """Truncated percentage of each cohort active k months after its first
    month (2 of 3 gives 66); ``new_customer`` is the cohort size."""
    counts = cohort_counts(purchases, horizon)
    return counts.select(
        "first_month",
        F.col("after_0_month").alias("new_customer"),
        *[
            truncated_percent(f"after_{k}_month", "after_0_month").alias(f"rt_{k}_month")
            for k in range(horizon + 1)
        ],
    )


_RETENTION_CTE_SQL = f"""{_COHORT_CTE_SQL},
retention AS (
    SELECT first_month, after_0_month AS new_customer,
           {", ".join(f"(100 * after_{k}_month // after_0_month)::BIGINT AS rt_{k}_month" for k in range(13))}
    FROM counts)"""

COHORT_RETENTION_SQL = f"WITH {_RETENTION_CTE_SQL} SELECT * FROM retention"


def average_retention(retention: DataFrame, horizon: int = COHORT_HORIZON) -> DataFrame:
    """Rounded, unweighted mean of all non-zero retention cells, month 0
    included (each cohort's 100 counts).  Exactly one row; null when no
    cell is left."""
    cells = retention.select(
        F.explode(F.array(*[F.col(f"rt_{k}_month") for k in range(horizon + 1)])).alias("rate")
    ).filter(F.col("rate") != 0)
    return cells.agg(round_ratio(F.sum("rate"), F.count("rate"), 0).alias("average_retention_rate"))


AVERAGE_RETENTION_SQL = f"""
WITH {_RETENTION_CTE_SQL},
cells AS (SELECT unnest([{", ".join(f"rt_{k}_month" for k in range(13))}]) AS rate FROM retention)
SELECT {half_up_sql("sum(rate)", "count(rate)")} AS average_retention_rate
FROM cells WHERE rate <> 0"""


def cohort_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue and buyers of each cohort in every month after its first, with
    no horizon.  Aggregated to (customer, month) before the per-customer
    window, so the window sees one row per active month."""
    per_month = (
        purchases.filter(F.col("visit_month").isNotNull())
        .groupBy("customer_id", "visit_month")
        .agg(F.sum(line_value()).alias("_revenue"))
    )
    with_first = per_month.withColumn("first_month", F.min("visit_month").over(Window.partitionBy("customer_id")))
    return with_first.groupBy(
        "first_month", (F.col("visit_month") - F.col("first_month")).alias("month_offset")
    ).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_revenue").cast("decimal(33,3)").alias("revenue"),
    )


COHORT_REVENUE_SQL = f"""
WITH {SALES_CTE_SQL},
p AS (SELECT * FROM purchases WHERE visit_month IS NOT NULL),
f AS (SELECT customer_id, min(visit_month) AS first_month FROM p GROUP BY customer_id)
SELECT f.first_month, (p.visit_month - f.first_month)::INTEGER AS month_offset,
       count(DISTINCT p.customer_id) AS buyers, sum(p.quantity * p.unit_price) AS revenue
FROM p JOIN f USING (customer_id) GROUP BY 1, 2"""


# --------------------------------------------------------------------------
# Value and lifetime
# --------------------------------------------------------------------------


def customer_value_profile(purchases: DataFrame) -> DataFrame:
    """One row per customer: line count, exact total value, distinct purchase
    timestamps and the sorted array of distinct active months.

    Aggregated first by (customer, month) and then by customer; a timestamp
    lies in exactly one month, so distinct timestamps add up across months.
    """
    per_month = purchases.groupBy("customer_id", "visit_month").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(line_value()).alias("_value"),
        F.countDistinct("invoice_date").alias("_stamps"),
    )
    return per_month.groupBy("customer_id").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_value").cast("decimal(33,3)").alias("value"),
        F.sum("_stamps").cast("long").alias("frequency"),
        F.array_sort(F.collect_set("visit_month")).alias("months"),
    )


def _lifespan(months: str = "months"):
    """Mean distance of the active months from the first, ``(sum - n*m0)/n``;
    null for an empty set."""
    m = F.col(months)
    n = F.size(m).cast("long")
    total = F.aggregate(m, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.when(n > 0, (total - n * m[0]) / n)


def average_purchase_value(purchases: DataFrame) -> DataFrame:
    """Each customer's mean purchase-line value, rounded half away from zero."""
    return purchases.groupBy("customer_id").agg(
        round_ratio(F.sum(line_value()), F.count(F.lit(1)), 0, num_scale=3).alias("avg_value")
    )


AVERAGE_PURCHASE_VALUE_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT customer_id,
       {half_up_sql("sum(quantity * unit_price)", "count(*)", 0, 3)} AS avg_value
FROM purchases GROUP BY customer_id"""


def purchase_frequency(purchases: DataFrame) -> DataFrame:
    """Distinct purchase timestamps per customer (not invoices or days)."""
    return purchases.groupBy("customer_id").agg(F.countDistinct("invoice_date").alias("frequency"))


PURCHASE_FREQUENCY_SQL = f"""
WITH {SALES_CTE_SQL}
SELECT customer_id, count(DISTINCT invoice_date) AS frequency FROM purchases GROUP BY customer_id"""


def customer_lifespan(purchases: DataFrame) -> DataFrame:
    """Mean distance in months of a customer's active months from the first;
    0 for a customer active in one month."""
    return customer_months(purchases).select("customer_id", _lifespan().alias("average_life_span"))


CUSTOMER_LIFESPAN_SQL = f"""
WITH {SALES_CTE_SQL},
act AS (SELECT DISTINCT customer_id, visit_month FROM purchases)
SELECT customer_id, (sum(visit_month) - count(visit_month) * min(visit_month)) / count(visit_month) AS average_life_span
FROM act GROUP BY customer_id"""


def lifetime_value(purchases: DataFrame) -> DataFrame:
    """Rounded mean line value x distinct purchase timestamps x lifespan, in
    double arithmetic, rounded half to even; highest first."""
    p = customer_value_profile(purchases)
    avg_value = round_ratio(F.col("value"), F.col("lines"), 0, num_scale=3)
    ltv = F.bround((avg_value * F.col("frequency")).cast("double") * _lifespan(), 0)
    return p.select("customer_id", ltv.alias("life_time_value")).orderBy(F.col("life_time_value").desc_nulls_first())


LIFETIME_VALUE_SQL = f"""
WITH {SALES_CTE_SQL},
v AS (SELECT customer_id,
             {half_up_sql("sum(quantity * unit_price)", "count(*)", 0, 3)} AS avg_value,
             count(DISTINCT invoice_date) AS frequency
      FROM purchases GROUP BY customer_id),
act AS (SELECT DISTINCT customer_id, visit_month FROM purchases),
s AS (SELECT customer_id, (sum(visit_month) - count(visit_month) * min(visit_month)) / count(visit_month) AS lifespan
      FROM act GROUP BY customer_id)
SELECT customer_id, round_even(((avg_value * frequency)::DOUBLE) * lifespan, 0) AS life_time_value
FROM v JOIN s USING (customer_id) ORDER BY life_time_value DESC NULLS FIRST"""


# --------------------------------------------------------------------------
# Recency, frequency, monetary
# --------------------------------------------------------------------------

#: The 27 RFM codes (recency, frequency, monetary thirds; 3 is best) and the
#: segment each belongs to.
RFM_SEGMENTS = {
    "Lost": ["111"],
    "Cooled": ["112", "113", "121", "122"],
    "Need reheat": ["123", "131", "132", "133"],
    "Potential": ["212", "213", "221", "222", "223", "313"],
    "New": ["211", "311", "312"],
    "Hot": ["231", "232", "233", "321", "322", "323", "331", "332"],
    "Champion": ["333"],
}


def rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Per customer: recency (the data's latest month minus the customer's
    latest), frequency (distinct purchase timestamps) and monetary (total
    value).  The data's latest month is a scalar subquery, planned lazily."""
    latest = purchases.agg(F.max("visit_month")).scalar()
    per_month = purchases.groupBy("customer_id", "visit_month").agg(
        F.sum(line_value()).alias("_value"), F.countDistinct("invoice_date").alias("_stamps")
    )
    per_customer = per_month.groupBy("customer_id").agg(
        F.max("visit_month").alias("_last"),
        F.sum("_stamps").cast("long").alias("frequency"),
        F.sum("_value").cast("decimal(33,3)").alias("monetary"),
    )
    return per_customer.select(
        "customer_id", (latest - F.col("_last")).cast("int").alias("recency"), "frequency", "monetary"
    )


def rfm_scores(metrics: DataFrame, tiles: int = 3) -> DataFrame:
    """Equal-count thirds: by recency descending, frequency ascending and
    monetary ascending, ties by customer_id, so 3 is best.  ``rfm_rank`` is
    the three digits.  Each tiling is an exact distributed numbering, not a
    single-partition window."""
    cid = F.col("customer_id").asc()
    scored = global_ntile(metrics, [F.col("recency").desc_nulls_first(), cid], tiles, "r_rank")
    scored = global_ntile(scored, [F.col("frequency").asc_nulls_first(), cid], tiles, "f_rank")
    scored = global_ntile(scored, [F.col("monetary").asc_nulls_first(), cid], tiles, "m_rank")
    return scored.withColumn("rfm_rank", F.concat_ws("", "r_rank", "f_rank", "m_rank"))


def rfm_segments(scores: DataFrame, segments: dict[str, list[str]] = RFM_SEGMENTS) -> DataFrame:
    """Name the segment of each RFM code."""
    label = None
    for name, codes in segments.items():
        cond = F.col("rfm_rank").isin(codes)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return scores.withColumn("rfm_segment", label)


def rfm_table(purchases: DataFrame) -> DataFrame:
    """The RFM table: metrics, thirds, code and segment of every buyer."""
    return rfm_segments(rfm_scores(rfm_metrics(purchases))).select(
        "customer_id", "recency", "frequency", "monetary", "r_rank", "f_rank", "m_rank", "rfm_rank", "rfm_segment"
    )


SEGMENT_CASE_SQL = "CASE " + " ".join(
    f"WHEN rfm_rank IN ({', '.join(repr(c) for c in codes)}) THEN '{name}'" for name, codes in RFM_SEGMENTS.items()
) + " END"

_RFM_CTE_SQL = f"""{SALES_CTE_SQL},
m AS (SELECT customer_id, (SELECT max(visit_month) FROM purchases) - max(visit_month) AS recency,
             count(DISTINCT invoice_date) AS frequency, sum(quantity * unit_price) AS monetary
      FROM purchases GROUP BY customer_id),
s AS (SELECT *, ntile(3) OVER (ORDER BY recency DESC NULLS FIRST, customer_id)::INTEGER AS r_rank,
                ntile(3) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_rank,
                ntile(3) OVER (ORDER BY monetary, customer_id)::INTEGER AS m_rank FROM m),
rfm AS (SELECT customer_id, recency::INTEGER AS recency, frequency, monetary, r_rank, f_rank, m_rank,
               r_rank::VARCHAR || f_rank::VARCHAR || m_rank::VARCHAR AS rfm_rank
        FROM s),
rfm_table AS (SELECT *, {SEGMENT_CASE_SQL} AS rfm_segment FROM rfm)"""

RFM_TABLE_SQL = f"WITH {_RFM_CTE_SQL} SELECT * FROM rfm_table"


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, total and mean monetary value, mean recency and frequency
    of each segment."""
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,3)").alias("total_monetary"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
    )


RFM_SEGMENT_SUMMARY_SQL = f"""
WITH {_RFM_CTE_SQL}
SELECT rfm_segment, count(*) AS customers, sum(monetary) AS total_monetary, avg(monetary::DOUBLE) AS avg_monetary,
       avg(recency::DOUBLE) AS avg_recency, avg(frequency::DOUBLE) AS avg_frequency
FROM rfm_table GROUP BY rfm_segment"""


# --------------------------------------------------------------------------
# Cancellations and histories
# --------------------------------------------------------------------------

#: A cancellation rate above this percentage is not acceptable.
ACCEPTABLE_CANCEL_RATE = 10


def customer_cancel_rate(clean: DataFrame) -> DataFrame:
    """Cancelled lines as a truncated percent of all of a customer's dated
    lines; customers with rate 0 are left out; most cancelled lines first.
    One conditional aggregation gives numerator and denominator."""
    per_customer = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(cancelled_line()).alias("cancel_count_per_customer"),
            F.count("invoice_date").alias("_total"),
        )
    )
    rated = per_customer.withColumn("cancel_rate", truncated_percent("cancel_count_per_customer", "_total"))
    return (
        rated.filter((F.col("cancel_count_per_customer") > 0) & (F.col("cancel_rate") != 0))
        .select("customer_id", "cancel_rate", "cancel_count_per_customer")
        .orderBy(F.col("cancel_count_per_customer").desc())
    )


_CANCEL_RATE_CTE_SQL = f"""{DEDUPED_CTE_SQL},
per_customer AS (
    SELECT customer_id,
           count(*) FILTER (WHERE quantity < 0 AND starts_with(invoice_no, 'C') AND length(invoice_no) >= 6) AS cancels,
           count(invoice_date) AS total
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id),
rates AS (
    SELECT customer_id, (100 * cancels // total)::BIGINT AS cancel_rate, cancels AS cancel_count_per_customer
    FROM per_customer WHERE cancels > 0 AND total > 0 AND 100 * cancels // total <> 0)"""

CUSTOMER_CANCEL_RATE_SQL = f"WITH {_CANCEL_RATE_CTE_SQL} SELECT * FROM rates ORDER BY cancel_count_per_customer DESC"


def cancel_rate_distribution(clean: DataFrame, acceptable: int = ACCEPTABLE_CANCEL_RATE) -> DataFrame:
    """Customers at each cancellation rate, flagging rates above ``acceptable``."""
    return (
        customer_cancel_rate(clean)
        .groupBy("cancel_rate")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("above_acceptable", F.col("cancel_rate") > acceptable)
    )


CANCEL_RATE_DISTRIBUTION_SQL = f"""
WITH {_CANCEL_RATE_CTE_SQL}
SELECT cancel_rate, count(*) AS customers, cancel_rate > 10 AS above_acceptable FROM rates GROUP BY cancel_rate"""


def purchase_history(clean: DataFrame) -> DataFrame:
    """Each known customer's distinct (stock code, description) pairs,
    cancelled and zero-price lines included; no ranking."""
    return (
        clean.filter(F.col("customer_id").isNotNull()).select("customer_id", "stock_code", "description").distinct()
    )


PURCHASE_HISTORY_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT DISTINCT customer_id, stock_code, description FROM clean WHERE customer_id IS NOT NULL"""


def customer_profile(clean: DataFrame) -> DataFrame:
    """One row per customer with a purchase or a cancelled line: first and
    last purchase, invoices, lines, units and value of purchases, and the
    count and value of cancelled lines.  One conditional aggregation."""
    q, p = F.col("quantity"), F.col("unit_price")
    purchase = (q > 0) & (p > 0)
    cancelled = (q < 0) & F.col("invoice_no").startswith("C")
    zero = F.lit(0).cast("decimal(33,3)")
    profile = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(F.when(purchase, F.col("invoice_date"))).alias("first_purchase"),
            F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase"),
            F.countDistinct(F.when(purchase, F.col("invoice_no"))).alias("invoices"),
            F.count_if(purchase).alias("purchase_lines"),
            F.coalesce(F.sum(F.when(purchase, q)), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum(F.when(purchase, q * p)).cast("decimal(33,3)"), zero).alias("monetary"),
            F.count_if(cancelled).alias("cancelled_lines"),
            F.coalesce(F.sum(F.when(cancelled, -q * p)).cast("decimal(33,3)"), zero).alias("cancelled_value"),
        )
    )
    return profile.filter((F.col("purchase_lines") > 0) | (F.col("cancelled_lines") > 0))


CUSTOMER_PROFILE_SQL = f"""
WITH {DEDUPED_CTE_SQL},
c AS (SELECT *, quantity > 0 AND unit_price > 0 AS is_purchase,
             quantity < 0 AND starts_with(invoice_no, 'C') AS is_cancel
      FROM clean WHERE customer_id IS NOT NULL)
SELECT customer_id,
       min(invoice_date) FILTER (WHERE is_purchase) AS first_purchase,
       max(invoice_date) FILTER (WHERE is_purchase) AS last_purchase,
       count(DISTINCT invoice_no) FILTER (WHERE is_purchase) AS invoices,
       count(*) FILTER (WHERE is_purchase) AS purchase_lines,
       coalesce(sum(quantity) FILTER (WHERE is_purchase), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price) FILTER (WHERE is_purchase), 0) AS monetary,
       count(*) FILTER (WHERE is_cancel) AS cancelled_lines,
       coalesce(sum(-quantity * unit_price) FILTER (WHERE is_cancel), 0) AS cancelled_value
FROM c GROUP BY customer_id
HAVING count(*) FILTER (WHERE is_purchase) > 0 OR count(*) FILTER (WHERE is_cancel) > 0"""


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per invoice: time, customer, country, lines, units, value and
    whether it is a cancellation."""
    q, p = F.col("quantity"), F.col("unit_price")
    return clean.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).cast("long").alias("units"),
        F.coalesce(F.sum(q * p).cast("decimal(33,3)"), F.lit(0).cast("decimal(33,3)")).alias("value"),
        F.col("invoice_no").startswith("C").alias("is_cancellation"),
    )


INVOICE_TOTALS_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT invoice_no, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id, min(country) AS country,
       count(*) AS lines, sum(quantity)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0) AS value,
       starts_with(invoice_no, 'C') AS is_cancellation
FROM clean GROUP BY invoice_no"""


# --------------------------------------------------------------------------
# Repeat-purchase timing and country cohorts
# --------------------------------------------------------------------------


def customer_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Per customer: distinct purchase timestamps, first and last purchase,
    mean and longest gap in days between consecutive purchase timestamps
    (null with fewer than two).

    The mean gap telescopes to (last - first) / (n - 1), so only the longest
    gap needs consecutive timestamps.  It is found in two levels so that no
    task holds one customer's whole history: gaps inside a calendar day come
    from a window over (customer, day), gaps between days from the day's
    first timestamp and the previous day's last, a window over one row per
    (customer, day).
    """
    stamps = (
        purchases.filter(F.col("invoice_date").isNotNull())
        .select("customer_id", "invoice_date", F.to_date("invoice_date").alias("_day"))
        .distinct()
    )
    prev_in_day = F.lag("invoice_date").over(Window.partitionBy("customer_id", "_day").orderBy("invoice_date"))
    within = stamps.withColumn("_gap", epoch_seconds("invoice_date") - epoch_seconds(prev_in_day))
    days = within.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_times"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.max("_gap").alias("_gap_in_day"),
    )
    prev_day_last = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_day"))
    days = days.withColumn("_gap_to_day", epoch_seconds("_first") - epoch_seconds(prev_day_last))
    per_customer = days.groupBy("customer_id").agg(
        F.sum("_times").alias("purchase_times"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        (F.greatest(F.max("_gap_in_day"), F.max("_gap_to_day")) / 86400.0).alias("longest_gap_days"),
    )
    span = (epoch_seconds("last_purchase") - epoch_seconds("first_purchase")) / 86400.0
    return per_customer.select(
        "customer_id",
        "purchase_times",
        "first_purchase",
        "last_purchase",
        F.when(F.col("purchase_times") > 1, span / (F.col("purchase_times") - 1)).alias("mean_gap_days"),
        "longest_gap_days",
    )


CUSTOMER_PURCHASE_GAPS_SQL = f"""
WITH {SALES_CTE_SQL},
s AS (SELECT DISTINCT customer_id, invoice_date FROM purchases WHERE invoice_date IS NOT NULL),
g AS (SELECT *, epoch(invoice_date) - epoch(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)) AS gap FROM s)
SELECT customer_id, count(*) AS purchase_times, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       CASE WHEN count(*) > 1 THEN (epoch(max(invoice_date)) - epoch(min(invoice_date))) / 86400.0 / (count(*) - 1) END
           AS mean_gap_days,
       max(gap) / 86400.0 AS longest_gap_days
FROM g GROUP BY customer_id"""


def country_cohort_counts(purchases: DataFrame) -> DataFrame:
    """Buyers of each (country, monthly cohort) active k months after their
    first month, with no horizon.  A customer's country is the smallest
    country text on their purchases (customers keep one country; a stray
    spelling must not split a customer)."""
    per_customer = purchases.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("visit_month")).alias("months"), F.min("country").alias("country")
    ).filter(F.size("months") > 0)
    first = F.col("months")[0]
    offsets = per_customer.select(
        "country", first.alias("first_month"), F.explode(F.transform("months", lambda m: m - first)).alias("month_offset")
    )
    return offsets.groupBy("country", "first_month", F.col("month_offset").cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("buyers")
    )


COUNTRY_COHORT_COUNTS_SQL = f"""
WITH {SALES_CTE_SQL},
c AS (SELECT customer_id, min(country) AS country, min(visit_month) AS first_month
      FROM purchases WHERE visit_month IS NOT NULL GROUP BY customer_id),
a AS (SELECT DISTINCT customer_id, visit_month FROM purchases WHERE visit_month IS NOT NULL)
SELECT c.country, c.first_month, (a.visit_month - c.first_month)::INTEGER AS month_offset, count(*) AS buyers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2, 3"""


def customer_product_affinity(purchases: DataFrame) -> DataFrame:
    """Per customer and product bought: invoices and lines with the product,
    its share of the customer's lines, the last time it was bought and the
    calendar months from then to the data's latest month (null for lines
    without a date).  The input for reorder reminders.

    The lines are aggregated map-side to one row per (customer, product);
    the customer's total is a window over those rows, which number at most
    the products in the catalogue per customer, however many lines a
    customer has.
    """
    latest = purchases.agg(F.max("visit_month")).scalar()
    pairs = purchases.groupBy("customer_id", "stock_code").agg(
        F.countDistinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.max("invoice_date").alias("last_bought"),
        F.max("visit_month").alias("_last_month"),
    )
    customer_lines = F.sum("lines").over(Window.partitionBy("customer_id"))
    return pairs.select(
        "customer_id",
        "stock_code",
        "invoices",
        "lines",
        (F.col("lines") / customer_lines).alias("share_of_lines"),
        "last_bought",
        (latest - F.col("_last_month")).cast("int").alias("months_since_last_bought"),
    )


CUSTOMER_PRODUCT_AFFINITY_SQL = f"""
WITH {SALES_CTE_SQL},
t AS (SELECT customer_id, count(*) AS n FROM purchases GROUP BY customer_id)
SELECT p.customer_id, p.stock_code, count(DISTINCT p.invoice_no) AS invoices, count(*) AS lines,
       count(*) / min(t.n) AS share_of_lines, max(p.invoice_date) AS last_bought,
       ((SELECT max(visit_month) FROM purchases) - max(p.visit_month))::INTEGER AS months_since_last_bought
FROM purchases p JOIN t USING (customer_id)
GROUP BY p.customer_id, p.stock_code"""


def product_repeat_rate(purchases: DataFrame) -> DataFrame:
    """Per product: customers who bought it, those who bought it on two or
    more invoices, and the repeat share, the products customers come back
    for.  Counted per (customer, product) first, then per product, each step
    combining map-side, so neither a hot customer nor a hot product lands
    whole in one task."""
    per_pair = purchases.groupBy("customer_id", "stock_code").agg(F.countDistinct("invoice_no").alias("_invoices"))
    return (
        per_pair.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_invoices") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


PRODUCT_REPEAT_RATE_SQL = f"""
WITH {SALES_CTE_SQL},
p AS (SELECT customer_id, stock_code, count(DISTINCT invoice_no) AS n FROM purchases GROUP BY 1, 2)
SELECT stock_code, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM p GROUP BY stock_code"""
