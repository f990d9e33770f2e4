"""Segment history, product catalogue, rules and report tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, dataset, duck_for
from tillroll.operators import catalogue, customers, returns, segments
from tillroll.plans import queries as q
from tillroll.plans import reports
from tillroll.schema import LINE_SCHEMA
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_invoice_lines


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_segment_history_matches_sql_and_covers_every_month(spark, data):
    purchases = q.stages(spark, dataset(data)).purchases
    got = segments.segment_history(purchases).collect()
    assert_same_rows(got, duck_for(dataset(data)).execute(segments.SEGMENT_HISTORY_SQL).fetchall())
    months = sorted(r[0] for r in purchases.select("visit_month").distinct().dropna().collect())
    rows = {}
    for r in got:
        rows.setdefault(r.customer_id, []).append(r)
    for history in rows.values():
        history.sort(key=lambda r: r.from_month)
        covered = [m for r in history for m in months if r.from_month <= m <= r.to_month]
        assert covered == months[-len(covered):]
        assert all(a.rfm_segment != b.rfm_segment for a, b in zip(history, history[1:]))
        assert [r.is_current for r in history] == [False] * (len(history) - 1) + [True]


def test_current_segments_are_those_of_the_rfm_table(spark):
    purchases = q.stages(spark, dataset("sf0.01")).purchases.filter("visit_month is not null")
    current = segments.segment_history(purchases).filter("is_current").select("customer_id", "rfm_segment")
    assert_same_rows(current.collect(), customers.rfm_table(purchases).select("customer_id", "rfm_segment").collect())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_catalogue_matches_sql_and_keeps_the_number_of_lines(spark, data):
    clean = q.stages(spark, dataset(data)).clean
    names = catalogue.product_catalogue(clean)
    assert_same_rows(names.collect(), duck_for(dataset(data)).execute(catalogue.PRODUCT_CATALOGUE_SQL).fetchall())
    assert clean.join(names.select("stock_code"), "stock_code").count() == clean.count()


def lines(spark, rows):
    """Made-up lines of one customer: (invoice, code, text, quantity, day, price)."""
    return spark.createDataFrame(
        [(i, c, d, n, day and dt.datetime(2011, 1, day), Decimal(p), 17850, "France") for i, c, d, n, day, p in rows],
        LINE_SCHEMA,
    )


def test_a_text_on_priced_lines_is_preferred(spark):
    got = catalogue.product_catalogue(lines(spark, [
        ("1", "22000", "damaged", -1, 1, "0"), ("2", "22000", "damaged", -1, 2, "0"), ("3", "22000", "MUG", 1, 3, "1"),
        ("4", "22000", "", 9, 4, "1"), ("5", "22000", "", 9, 5, "1"), ("6", "22001", "", 1, 6, "1"),
        ("7", "22002", "b", 1, 7, "0"), ("8", "22002", "a", 1, 8, "0"),
    ])).collect()
    assert sorted(map(tuple, got)) == [("22000", "MUG", ["damaged"]), ("22001", None, []), ("22002", "a", ["b"])]


def test_no_sold_unit_is_cancelled_twice(spark):
    got = returns.match_cancellations(lines(spark, [
        ("C500001", "22000", "MUG", -2, 1, "1"),  # nothing sold yet
        ("500002", "22000", "MUG", 5, 2, "1"), ("C500003", "22000", "MUG", -4, 3, "1"),
        ("C500004", "22000", "MUG", -4, 4, "1"), ("500005", "22000", "MUG", 3, 4, "1"),  # sold at the same time
        ("C500006", "22000", "MUG", -1, 5, "2"), ("C500007", "22000", "MUG", -1, None, "1"),
    ])).orderBy("invoice_date").collect()
    assert [(r.cancelled_units, r.matched_units, r.unmatched_units) for r in got] == [(2, 0, 2), (4, 4, 0), (4, 4, 0), (1, 0, 1)]
    assert [r.last_sale and r.last_sale.day for r in got] == [None, 2, 4, 4]


def test_reports_come_from_stored_stages(spark, tmp_path):
    """Every report equals the one built from the raw lines, but none reads them:
    the lines are cleaned once."""
    data_dir = dataset("sf0.01")
    store = TableStore(spark, str(tmp_path))
    totals = {r.report_name: r for r in reports.build_reports(store, read_invoice_lines(spark, data_dir)).collect()}
    stages = reports.StoredStages(*[store.read(t) for t in ("clean_lines", "invoice_sales", "customer_table")])
    for name, (report, column) in reports.REPORTS.items():
        assert all(str(tmp_path) in f for f in report(stages).inputFiles())
        want = getattr(q, name)(spark, data_dir).collect()
        assert_same_rows(store.read(name).collect(), want)
        assert totals[name].row_count == len(want)
        assert totals[name].control_total == sum(Decimal(str(r[column])) for r in want if r[column] is not None)
