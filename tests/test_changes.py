"""Restated sales, the dashboard cube and the value of write-offs."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows, dataset, duck_for
from tillroll.operators import changes, cube, losses, sales
from tillroll.plans import feeds
from tillroll.plans import queries as q
from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_restated_sales_match_a_plain_count(spark, data):
    good = feeds.parsed_exports(spark, dataset(data)).filter("kind = 'good'")
    first = {}
    for r in good.selectExpr(*LINE_COLUMNS, "date_format(to_utc_timestamp(received_at, current_timezone()), 'yyyy-MM-dd HH:mm:ss') at").collect():
        key = tuple(r[1:8])
        first[key] = min(first.get(key, r["at"]), r["at"])
    added = defaultdict(lambda: [0, Decimal(0)])
    for (code, text, quantity, date, price, *_), at in first.items():
        sold = quantity > 0 and price > 0 and len(code or "") >= 5 and not code.startswith("AMAZON")
        if sold and date and text is not None and not text.startswith("?"):
            cell = added[dt.datetime(date.year, date.month, 1), dt.datetime(int(at[:4]), int(at[5:7]), 1)]
            cell[0] += 1
            cell[1] += quantity * price
    want = [
        (month, received, *cell, sum(c[1] for (m, r), c in added.items() if m == month and r <= received))
        for (month, received), cell in added.items()
    ]
    got = changes.restate_monthly_sales(good)
    assert want
    assert_same_rows(got.collect(), want)


def test_files_sent_again_change_no_figure(spark):
    good = feeds.parsed_exports(spark, dataset("sf0.001")).filter("kind = 'good'")
    again = good.selectExpr(*[c for c in good.columns if c != "received_at"], "received_at + interval 70 days as received_at")
    got = changes.restate_monthly_sales(good.unionByName(again))
    assert_same_rows(got.collect(), changes.restate_monthly_sales(good).collect())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_cube_matches_sql_and_adds_up(spark, data):
    got = cube.dashboard_cube(q.stages(spark, dataset(data)).sales).collect()
    assert_same_rows(got, duck_for(dataset(data)).execute(cube.DASHBOARD_CUBE_SQL).fetchall())
    by_level = defaultdict(Decimal)
    for r in got:
        by_level[r.level] += r.sales
    assert len(by_level) == 8 and len(set(by_level.values())) == 1


def test_cube_counts_one_level_after_another(spark):
    plan = cube.dashboard_cube(q.stages(spark, dataset("sf0.001")).sales)._jdf.queryExecution().optimizedPlan().toString()
    # Spark's number for each of several distinct counts made at once, which copies every row for each.
    assert not re.search(r"\bgid#", plan)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_changes_add_up_to_the_difference_of_monthly_sales(spark, data):
    sold = q.stages(spark, dataset(data)).sales.filter("invoice_date is not null")
    months = sales.monthly_sales(sold).collect()
    want = {b.month: b.sales_over_month - a.sales_over_month for a, b in zip(months, months[1:])}
    got = defaultdict(Decimal)
    for r in changes.explain_monthly_sales(sold).collect():
        got[r.month] += r.sales_change
    assert got == want


def test_write_offs_take_the_lowest_price_of_the_last_sale_before(spark):
    at = lambda day: day and dt.datetime(2011, 1, day)
    # Made-up lines: (day, quantity, price) of one product.
    line = lambda i, day, n, price: (str(i), "22000", "mug", n, at(day), Decimal(price), None, "France")
    frame = lambda rows: spark.createDataFrame([line(i, *r) for i, r in enumerate(rows)], LINE_SCHEMA)
    sold = frame([(2, 1, "3"), (2, 1, "2.5"), (4, 1, "9"), (None, 1, "1")])
    lost = frame([(1, -5, "0"), (2, -4, "0"), (3, -2, "0"), (3, -2, "0"), (None, -1, "0")])
    got = losses.value_write_offs(lost, sold).orderBy("invoice_no").collect()
    assert [(r.units, r.priced_at, r.lost_value) for r in got] == [
        (5, None, None), (4, at(2), Decimal(10)), (2, at(2), Decimal(5)), (2, at(2), Decimal(5)), (1, None, None)
    ]


def test_no_lines_give_no_rows(spark):
    none = spark.createDataFrame([], LINE_SCHEMA)
    sold = sales.sales_lines(none)
    received = none.selectExpr("*", "timestamp '2011-01-01' as received_at")
    for table in [cube.dashboard_cube(sold), changes.explain_monthly_sales(sold), losses.value_write_offs(none, sold),
                  changes.restate_monthly_sales(received)]:
        assert table.collect() == []
