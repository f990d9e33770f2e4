"""One agreed name for each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import DEDUPED_CTE_SQL


def product_catalogue(clean: DataFrame) -> DataFrame:
    """One row per stock code: its ``description`` and, sorted, the
    ``other_descriptions`` it carries.

    The agreed text is the one on most priced lines or, for a code without any,
    on most lines; among equals the smallest in binary order.  Empty texts never
    count, so a code with nothing else has a null description.  Lines are
    counted per code and text first, so a best-seller costs no more than others.
    """
    priced = (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    texts = clean.groupBy("stock_code", "description").agg(
        F.count_if(priced).alias("_priced"), F.count(F.lit(1)).alias("_lines")
    )
    # Texts on priced lines come first; then the most frequent, then the smallest.
    often = F.when(F.col("_priced") > 0, F.col("_priced")).otherwise(F.col("_lines"))
    rank = F.struct((F.col("_priced") == 0).alias("unpriced"), (-often).alias("often"), "description")
    named = F.col("description") != ""
    return (
        texts.groupBy("stock_code")
        .agg(
            F.min(F.when(named, rank)).alias("_best"),
            F.array_sort(F.collect_list(F.when(named, F.col("description")))).alias("_all"),
        )
        .select(
            "stock_code",
            F.col("_best.description").alias("description"),
            F.filter("_all", lambda d: d != F.col("_best.description")).alias("other_descriptions"),
        )
    )


PRODUCT_CATALOGUE_SQL = f"""
WITH {DEDUPED_CTE_SQL},
texts AS (SELECT stock_code, description, count(*) FILTER (WHERE quantity > 0 AND unit_price > 0) AS priced, count(*) AS n
          FROM clean WHERE description <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY priced = 0, CASE WHEN priced > 0 THEN priced ELSE n END DESC,
                                        description) AS place FROM texts)
SELECT stock_code, any_value(description) FILTER (WHERE place = 1) AS description,
       coalesce(list(description ORDER BY description) FILTER (WHERE place > 1), []) AS other_descriptions
FROM (SELECT DISTINCT stock_code FROM clean) LEFT JOIN ranked USING (stock_code) GROUP BY stock_code"""
