"""Loading CSV deliveries: values survive, damaged records are set aside."""

import csv
import datetime as dt
from decimal import Decimal

from tests.conftest import assert_same_rows
from tillroll.plans import imports
from tillroll.schema import EXPORT_HEADER
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.store import TableStore

T0 = dt.datetime(2011, 3, 13, 2, 30)  # a time that clocks in some zones skip

# Made-up texts that CSV writers and readers like to change.
TEXTS = ["a\nb", "a\r\nb", " spaced ", 'say "hi"', "a,b", "\\", 'ends \\"', "\n", "#1", "é"]


def deliver(path, records):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(EXPORT_HEADER + "\n")
        csv.writer(f, lineterminator="\n").writerows(records)


def test_good_records_load_and_bad_ones_are_set_aside(spark, tmp_path):
    files = tmp_path / "delivery"
    files.mkdir()
    good = [["500001", "85123A", t, "6", "3/13/2011 2:30", "2.550", "17850.0", "France"] for t in TEXTS]
    good.append(["500002", "POST", "", "-1", "", "", "", ""])
    # Made-up damage, one kind for each reason.
    bad = {
        "quantity": ["C500003", "85123A", "two\nlines", "6O", "3/13/2011 2:30", "2.550", "17850.0", "France"],
        "invoice_date": ["500004", "85123A", "x", "6", "2011-03-13", "2.550", "17850.0", "France"],
        "unit_price": ["500005", "85123A", "x", "6", "3/13/2011 2:30", "N/A", "17850.0", "France"],
        "customer_id": ["500006", "85123A", "x", "6", "3/13/2011 2:30", "2.550", "nobody", "France"],
        "field_count": ["500007", "85123A", "x", "6"],
    }
    deliver(files / "a.csv", good)
    deliver(files / "b.csv", [*bad.values(), good[0], good[0]])
    store = TableStore(spark, str(tmp_path / "store"))
    got = imports.import_line_csv(store, str(files)).collect()
    line = ("500001", "85123A", 6, T0, Decimal("2.550"), 17850, "France")
    want = [(*line[:2], t, *line[2:]) for t in [*TEXTS, TEXTS[0], TEXTS[0]]]
    assert_same_rows(got, [*want, ("500002", "POST", None, -1, None, None, None, None)])

    aside = {r.reason: r.text for r in imports.quarantined_records(store).collect()}
    assert {reason: next(csv.reader([text])) for reason, text in aside.items() if reason != "quantity"} == {
        reason: record for reason, record in bad.items() if reason != "quantity"
    }
    assert aside["quantity"].startswith("C500003") and "two\nlines" in aside["quantity"] and "6O" in aside["quantity"]
    counts = {r.file_name: (r.records, r.loaded, r.quarantined) for r in store.read(imports.IMPORT_REPORT).collect()}
    assert counts == {"a.csv": (11, 11, 0), "b.csv": (7, 2, 5)}

    # A second import replaces the first.
    imports.import_line_csv(store, str(files / "a.csv"))
    assert imports.imported_lines(store).count() == 11
    assert imports.quarantined_records(store).count() == 0


def test_exported_line_breaks_read_back_as_one_row(spark, tmp_path):
    table = spark.createDataFrame([(1, "two\nlines"), (2, "one")], "n int, text string")
    write_csv(table, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), table.schema).collect(), table.collect())
