"""Hand-built lines with the awkward values the cleaning rules must handle."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows
from tillroll.operators import cleaning, customers, inventory, sales
from tillroll.schema import LINE_SCHEMA

T0 = dt.datetime(2011, 1, 5, 10, 0)
T1 = dt.datetime(2010, 12, 31, 15, 30)
T2 = dt.datetime(2010, 12, 31, 5, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


# Made-up invoice lines: repeats across invoices, nulls in key columns,
# cancellation twins, question-mark and empty descriptions, stock notes.
ROWS = [
    ("500001", "85123A", "WHITE HEART", 6, T0, Decimal("2.550"), 17850, "United Kingdom"),
    ("500001", "85123A", "WHITE HEART", 6, T0, Decimal("2.550"), 17850, "United Kingdom"),
    ("C500001", "85123A", "WHITE HEART", 6, T0, Decimal("2.550"), 17850, "United Kingdom"),
    ("500003", "85123A", "WHITE HEART", 6, T0, Decimal("2.550"), 17850, "United Kingdom"),
    ("500002", "85123A", None, 6, T0, None, None, None),
    ("500004", "85123A", None, 6, T0, None, None, None),
    ("500005", "22000", "?missing", -3, T0, Decimal("0"), None, "France"),
    ("500006", "22000", "lost", -3, T0, Decimal("0"), None, "France"),
    ("500007", "22000", "found", 3, T0, Decimal("0"), None, "France"),
    ("500008", "22000", "Found", 3, T0, Decimal("0"), None, "France"),
    ("500009", "22000", "sold as set", -1, T0, Decimal("0"), None, "France"),
    ("500010", "22000", "SOLD AS SET", -1, T0, Decimal("0"), None, "France"),
    ("500011", "22000", "", 2, T1, Decimal("1.005"), 12345, "France"),
    ("500012", "POST", "POSTAGE", 1, T1, Decimal("18.000"), 12345, "France"),
    ("C500013", "22000", "MUG", -2, None, Decimal("1.000"), 12345, "France"),
    ("500014", "22001", "CUP", 1, T2, Decimal("1.000"), 12345, "France"),
    ("500015", "22000", "mixed up", -1, T0, Decimal("0"), None, "France"),
    ("500016", "22000", "missing", -1, T0, Decimal("0"), None, "Germany"),
]


def test_deduplication_keeps_smallest_invoice(spark):
    got = cleaning.deduplicate_lines(lines(spark, ROWS)).collect()
    heart = [r for r in got if r["description"] == "WHITE HEART"]
    assert [r["invoice_no"] for r in heart] == ["500001"]
    blank = [r for r in got if r["description"] is None]
    assert [r["invoice_no"] for r in blank] == ["500002"]
    again = cleaning.deduplicate_lines(cleaning.deduplicate_lines(lines(spark, ROWS))).collect()
    assert_same_rows(again, got)


@pytest.mark.parametrize("chunk", [1, 2, 100_000])
def test_duplicate_lines_numbering(spark, chunk):
    got = cleaning.duplicate_lines(lines(spark, ROWS), chunk=chunk).collect()
    heart = sorted((r["invoice_no"], r["rownum"]) for r in got if r["description"] == "WHITE HEART")
    assert heart == [("500001", 2), ("500003", 3), ("C500001", 4)]
    assert len(got) == 4


def test_hot_group_of_copies(spark):
    """One line repeated many times on many invoices still numbers exactly."""
    hot = [("5%05d" % (i % 50), "85123A", "WHITE HEART", 6, T0, Decimal("2.550"), 17850, "United Kingdom")
           for i in range(2000)]
    got = cleaning.duplicate_lines(lines(spark, hot), chunk=7).collect()
    assert sorted(r["rownum"] for r in got) == list(range(2, 2001))
    by_invoice = {}
    for r in got:
        by_invoice.setdefault(r["invoice_no"], []).append(r["rownum"])
    assert min(by_invoice["500001"]) == 41


def test_clean_stage_and_text_rules(spark):
    raw = lines(spark, ROWS)
    clean = cleaning.clean_lines(raw).collect()
    descs = sorted(r["description"] for r in clean)
    assert "" in descs and "?missing" not in descs and None not in descs
    described = cleaning.drop_blank_descriptions(cleaning.deduplicate_lines(raw))
    offs = sorted(r["description"] for r in cleaning.write_off_lines(described).collect())
    assert offs == ["?missing", "lost", "missing", "mixed up", "sold as set"]
    matches = cleaning.lost_found_matches(cleaning.clean_lines(raw)).collect()
    # 'missing' is in Germany, where nothing was found; 'Found' is not a found note.
    assert sorted((m["lost_description"], m["found_description"]) for m in matches) == [
        ("lost", "found"), ("mixed up", "found")]


def test_sales_and_quarter_cut(spark):
    s = sales.sales_lines(cleaning.clean_lines(lines(spark, ROWS)))
    got = {r["quarter"]: r["sales_by_quarter"] for r in sales.quarterly_sales(s).collect()}
    # 2010-12-31 15:30 is after the midnight cut-off and counts in Q4.
    assert got == {1: Decimal("15.300"), 4: Decimal("3.010")}


def test_purchase_month_index_and_null_dates(spark):
    p = customers.purchase_lines(cleaning.clean_lines(lines(spark, ROWS)))
    months = sorted((r["customer_id"], r["visit_month"]) for r in p.collect())
    assert months == [(12345, 0), (12345, 0), (12345, 0), (17850, 1)]


def test_basket_needs_two_lines(spark):
    b = inventory.baskets(cleaning.clean_lines(lines(spark, ROWS))).collect()
    assert [(r["invoice_date"], r["basket_number"]) for r in sorted(b, key=lambda r: r["basket_number"])] == [
        (T1, 1), (T0, 2)]
    # T2 holds a single line, so it is not a basket.


def test_empty_input(spark):
    empty = lines(spark, [])
    assert cleaning.cleaning_audit(empty).collect()[0]["row_count"] == 0
    assert customers.average_retention(customers.cohort_retention(customers.purchase_lines(empty))).collect()[0][0] is None
    assert sales.monthly_sales(sales.sales_lines(empty)).count() == 0


def test_purchase_gaps_against_brute_force(spark):
    # Made-up purchase times: repeats, several a day, gaps across months,
    # a customer seen once and a null date.
    import random

    rnd = random.Random(7)
    base = dt.datetime(2010, 12, 1, 8, 0)
    rows = []
    for customer in range(12):
        for _ in range(rnd.randint(1, 40)):
            stamp = base + dt.timedelta(days=rnd.randint(0, 400) if customer % 3 else rnd.randint(0, 2), minutes=rnd.randint(0, 900))
            rows.extend([(customer, stamp)] * rnd.randint(1, 3))
    rows.append((99, None))
    rows.append((100, base))
    got = {r["customer_id"]: r for r in customers.customer_purchase_gaps(spark.createDataFrame(rows, "customer_id int, invoice_date timestamp_ntz")).collect()}
    want = {}
    for customer in {c for c, t in rows if t is not None}:
        times = sorted({t for c, t in rows if c == customer and t is not None})
        gaps = [(b - a).total_seconds() / 86400.0 for a, b in zip(times, times[1:])]
        want[customer] = (len(times), times[0], times[-1], sum(gaps) / len(gaps) if gaps else None, max(gaps) if gaps else None)
    assert set(got) == set(want)
    for customer, (n, first, last, mean, longest) in want.items():
        r = got[customer]
        assert (r["purchase_times"], r["first_purchase"], r["last_purchase"]) == (n, first, last)
        assert r["mean_gap_days"] == pytest.approx(mean) if mean is not None else r["mean_gap_days"] is None
        assert r["longest_gap_days"] == pytest.approx(longest) if longest is not None else r["longest_gap_days"] is None
