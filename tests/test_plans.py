"""Physical-plan checks: built-in operators only, no Cartesian products, and
no single-partition step over lines, customers or baskets."""

import inspect

import pytest

from tests.conftest import dataset
from tillroll.plans import queries as q

REPORTS = {
    name: fn
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and name != "stages"
}

#: Reports whose global window or sort runs over a handful of aggregated rows
#: (countries, months or the top 20 products), or whose order is the result.
SMALL_GLOBAL_STEPS = {
    "country_share",
    "basket_size_ranking",
    "monthly_sales_change",
    "sales_vs_customers",
    "approx_top_products",
    "average_retention",
    "dictionary_violations",
    "cleaning_audit",
    "top_countries_by_average_sale",
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def gathered_steps(plan: str) -> list[str]:
    """Single-partition exchanges other than those of a global aggregate,
    which receive one partial result per task rather than the rows."""
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate" in child and "partial_" in child and "keys=[]" in child):
                found.append(line.strip())
    return found


def test_filters_reach_the_scan(spark):
    """The sales tests run below the deduplication, inside the Parquet scan."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = q.monthly_sales(spark, dataset("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for f in ["GreaterThan(quantity,0)", "GreaterThan(unit_price,0.000)", "Not(StringStartsWith(stock_code,AMAZON))",
              "IsNotNull(description)"]:
        assert f in pushed
