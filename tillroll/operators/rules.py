"""Rules of the form: orders with these products also hold that one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import SALES_CTE_SQL
from tillroll.session import written_table

#: A rule holds in at least so many baskets, and in this percentage of all.
MIN_BASKETS, MIN_PERCENT = 3, 1


def common_sets(held: DataFrame, least: int) -> DataFrame:
    """The sets of one to three codes that at least ``least`` baskets hold, as
    (codes, baskets), codes ascending.  ``held`` lists each basket's codes once.

    A set is counted only if all smaller sets in it are common.  Codes that pass
    are few: at most the mean basket size times the baskets over ``least``.
    """
    singles = written_table(
        held.groupBy(F.col("code").alias("a")).agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least),
        "common-codes",
    )
    a = held.withColumnRenamed("code", "a").join(singles.select("a"), "a", "left_semi")
    together = a.join(a.withColumnRenamed("a", "b"), "basket").filter("a < b")
    doubles = written_table(
        together.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least),
        "common-pairs",
    )
    ab = together.join(doubles.select("a", "b"), ["a", "b"], "left_semi")
    abc = ab.join(ab.withColumnRenamed("b", "c"), ["basket", "a"]).filter("b < c")
    abc = abc.join(doubles.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    triples = abc.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least)
    return (
        singles.select(F.array("a").alias("codes"), "baskets")
        .union(doubles.select(F.array("a", "b"), "baskets"))
        .union(triples.select(F.array("a", "b", "c"), "baskets"))
    )


def product_rules(sales: DataFrame, min_baskets: int = MIN_BASKETS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Which one or two products make another more likely than chance.

    A basket is an invoice with the distinct codes of its sales lines.  A rule
    says that baskets with all codes in ``bought`` also hold ``also_bought``;
    ``lift`` compares how often that is so with how often any basket holds it.
    Listed are all rules with a lift above 1 that hold in at least
    ``min_baskets`` baskets and ``min_percent`` of all.  Limits are tested on
    whole numbers, so rounding never decides.
    """
    held = written_table(
        sales.filter(F.col("invoice_no").isNotNull())
        .select(F.col("invoice_no").alias("basket"), F.col("stock_code").alias("code"))
        .distinct(),
        "basket-codes",
    )
    total = held.select("basket").distinct().count()
    common = written_table(common_sets(held, max(min_baskets, -(-total * min_percent // 100))), "common-sets")
    whole = common.filter(F.size("codes") > 1).select("codes", "baskets", F.explode("codes").alias("also_bought"))
    whole = whole.withColumn("bought", F.array_remove("codes", F.col("also_bought")))
    given = common.select(F.col("codes").alias("bought"), F.col("baskets").alias("_given"))
    other = common.filter(F.size("codes") == 1).select(
        F.col("codes")[0].alias("also_bought"), F.col("baskets").alias("_other")
    )
    exact = [F.col(c).cast("decimal(19,0)") for c in ("baskets", "_given", "_other")]
    confidence = F.col("baskets") / F.col("_given")
    return (
        whole.join(given, "bought")
        .join(other, "also_bought")
        .filter(exact[0] * F.lit(total) > exact[1] * exact[2])
        .select(
            "bought",
            "also_bought",
            "baskets",
            (F.col("baskets") / F.lit(total)).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("_other") / F.lit(total))).alias("lift"),
        )
    )


PRODUCT_RULES_SQL = f"""
WITH {SALES_CTE_SQL},
held AS (SELECT DISTINCT invoice_no, stock_code FROM sales),
n AS (SELECT count(DISTINCT invoice_no) AS total FROM held),
one AS (SELECT [stock_code] AS codes, count(*) AS baskets FROM held GROUP BY ALL),
often AS (SELECT invoice_no, stock_code FROM held JOIN one ON codes = [stock_code], n
          WHERE baskets >= 3 AND 100 * baskets >= total),
two AS (SELECT [a.stock_code, b.stock_code] AS codes, count(*) AS baskets
        FROM often a JOIN often b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL),
three AS (SELECT [a.stock_code, b.stock_code, c.stock_code] AS codes, count(*) AS baskets
          FROM often a JOIN often b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
          JOIN often c ON a.invoice_no = c.invoice_no AND b.stock_code < c.stock_code GROUP BY ALL),
sets AS (FROM one UNION ALL FROM two UNION ALL FROM three),
whole AS (SELECT codes, baskets, unnest(codes) AS also_bought FROM sets, n
          WHERE len(codes) > 1 AND baskets >= 3 AND 100 * baskets >= total),
parts AS (SELECT list_filter(codes, lambda x: x <> also_bought) AS bought, also_bought, baskets FROM whole)
SELECT p.bought, p.also_bought, p.baskets, p.baskets / total AS support, p.baskets / g.baskets AS confidence,
       (p.baskets / g.baskets) / (o.baskets / total) AS lift
FROM parts p JOIN sets g ON g.codes = p.bought JOIN one o ON o.codes = [p.also_bought], n
WHERE p.baskets::HUGEINT * total > g.baskets::HUGEINT * o.baskets"""
