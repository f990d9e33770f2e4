"""Report queries over a dataset folder.

Each function takes a session and a folder holding ``invoice_lines.parquet``
and returns the report as a lazy DataFrame.  It applies the operator of the
same name in :mod:`tillroll.operators` to the stage that operator expects
(raw, deduped, described, clean, sales or purchases, see
:mod:`tillroll.plans.stages`); the operator's docstring says what the report
computes and how it is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import changes, cleaning, customers, inventory, losses, returns, rules, sales
from tillroll.plans.stages import Stages
from tillroll.sources.tables import read_invoice_lines


def stages(spark: SparkSession, data_dir: str) -> Stages:
    return Stages(read_invoice_lines(spark, data_dir))


# Cleaning and data quality --------------------------------------------------


def inspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.inspect_lines(stages(spark, data_dir).raw)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_lines(stages(spark, data_dir).raw)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).deduped


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cancellation_lines(stages(spark, data_dir).deduped)


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.country_share(stages(spark, data_dir).deduped)


def blank_description_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.blank_description_lines(stages(spark, data_dir).deduped)


def write_off_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.write_off_lines(stages(spark, data_dir).described)


def unclear_description_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unclear_description_lines(stages(spark, data_dir).described)


def lost_found_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lost_found_matches(stages(spark, data_dir).clean)


def bad_debt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.bad_debt_lines(stages(spark, data_dir).raw)


def side_channel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.side_channel_lines(stages(spark, data_dir).raw)


def dictionary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dictionary_violations(stages(spark, data_dir).raw)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(stages(spark, data_dir).raw)


def anomalies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.anomalies_by_country(stages(spark, data_dir).deduped)


def stock_note_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stock_note_summary(stages(spark, data_dir).deduped)


# Sales ----------------------------------------------------------------------


def top_countries_by_average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries_by_average_sale(stages(spark, data_dir).sales)


def max_sale_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.max_sale_by_country(stages(spark, data_dir).sales)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(stages(spark, data_dir).sales)


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.quarterly_sales(stages(spark, data_dir).sales)


def basket_size_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_by_country(stages(spark, data_dir).sales)


def monthly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_order_value(stages(spark, data_dir).sales)


def basket_size_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_ranking(stages(spark, data_dir).sales)


def monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_change(stages(spark, data_dir).sales)


def sales_vs_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stages(spark, data_dir)
    return sales.sales_vs_customers(s.sales, s.purchases)


def sales_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_country_month(stages(spark, data_dir).sales)


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_weekday_hour(stages(spark, data_dir).sales)


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_monthly_sales(stages(spark, data_dir).sales)


def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_price_summary(stages(spark, data_dir).sales)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.invoice_totals(stages(spark, data_dir).clean)


# Customers ------------------------------------------------------------------


def monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_customers(stages(spark, data_dir).purchases)


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.active_months(stages(spark, data_dir).purchases)


def first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.first_months(stages(spark, data_dir).purchases)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_counts(stages(spark, data_dir).purchases)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(stages(spark, data_dir).purchases)


def average_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.average_retention(customers.cohort_retention(stages(spark, data_dir).purchases))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_revenue(stages(spark, data_dir).purchases)


def average_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.average_purchase_value(stages(spark, data_dir).purchases)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_frequency(stages(spark, data_dir).purchases)


def customer_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifespan(stages(spark, data_dir).purchases)


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.lifetime_value(stages(spark, data_dir).purchases)


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_table(stages(spark, data_dir).purchases)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_summary(rfm_table(spark, data_dir))


def customer_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cancel_rate(stages(spark, data_dir).clean)


def cancel_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cancel_rate_distribution(stages(spark, data_dir).clean)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_history(stages(spark, data_dir).clean)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_profile(stages(spark, data_dir).clean)


# Products and baskets -------------------------------------------------------


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stages(spark, data_dir)
    return inventory.popular_products(s.sales, s.clean)


def product_cancel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.product_cancel_counts(stages(spark, data_dir).clean)


def high_cancel_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.high_cancel_products(stages(spark, data_dir).clean)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.baskets(stages(spark, data_dir).clean)


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.basket_items(stages(spark, data_dir).clean)


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.co_purchase_pairs(stages(spark, data_dir).clean)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.bought_together(co_purchase_pairs(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stages(spark, data_dir)
    return inventory.customer_recommendations(s.clean, inventory.bought_together(inventory.co_purchase_pairs(s.clean)))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.approx_monthly_customers(stages(spark, data_dir).purchases)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.approx_price_quantiles(stages(spark, data_dir).sales)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.approx_top_products(stages(spark, data_dir).sales)


# Graphs and learned views ---------------------------------------------------


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import graph

    return graph.product_communities(co_purchase_pairs(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import graph

    return graph.product_rank(co_purchase_pairs(spark, data_dir))


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_purchase_gaps(stages(spark, data_dir).purchases)


def country_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_cohort_counts(stages(spark, data_dir).purchases)


def customer_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_product_affinity(stages(spark, data_dir).purchases)


def product_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.product_repeat_rate(stages(spark, data_dir).purchases)


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.price_change_events(stages(spark, data_dir).sales)


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.match_cancellations(stages(spark, data_dir).clean)


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.product_rules(stages(spark, data_dir).sales)


def value_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    of = stages(spark, data_dir)
    return losses.value_write_offs(cleaning.write_off_lines(of.described), of.sales)


def explain_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.explain_monthly_sales(stages(spark, data_dir).sales)
