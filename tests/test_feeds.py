"""Export files and the message feed, checked against plain-Python parsing."""

import collections
import datetime as dt

import pytest

from tests import brute
from tests.conftest import assert_same_rows, dataset
from tillroll.sources import exports, messages
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def export_rows(spark, request):
    return read_table(spark, dataset(request.param), "export_rows")


def test_export_lines_match_python_csv(spark, export_rows):
    parsed = exports.parse_export_rows(export_rows).collect()
    seen = collections.Counter()
    for r in parsed:
        if r["line_no"] == 1:
            assert r["kind"] == "header"
            continue
        kind, values = brute.parse_export_line(r["line"])
        assert r["kind"] == kind, (r["line"], r["kind"], kind)
        seen[kind] += 1
        if kind == "good":
            got = tuple(r[c] for c in ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                                       "unit_price", "customer_id", "country"])
            assert got == values, r["line"]
        if kind == "bad":
            assert r["reason"] is not None
    assert seen["good"] > 0 and seen["bad"] > 0 and seen["empty"] > 0


def test_export_file_report_laws_and_resends(spark, export_rows):
    report = exports.export_file_report(export_rows).collect()
    rows = export_rows.collect()
    files = collections.defaultdict(dict)
    received = {}
    for r in rows:
        files[r["file_name"]][r["line_no"]] = r["line"]
        received[r["file_name"]] = r["received_at"]
    by_name = {r["file_name"]: r for r in report}
    assert set(by_name) == set(files)
    for name, rep in by_name.items():
        assert rep["good_lines"] + rep["bad_lines"] + rep["empty_lines"] == rep["lines"] - 1
        assert rep["header_ok"] == (files[name].get(1) == brute.HEADER)
        same = [
            other for other in files
            if other != name and files[other] == files[name] and received[other] <= received[name]
        ]
        expected = min(same, key=lambda o: (received[o], o)) if same else None
        assert rep["resend_of"] == expected, name
    assert any(r["resend_of"] for r in report)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_message_parsing_matches_python_json(spark, data):
    msgs = read_table(spark, dataset(data), "line_messages")
    parsed = messages.parse_messages(msgs).collect()
    bad = 0
    for r in parsed:
        want = brute.parse_payload(r["payload"])
        assert r["good"] == (want is not None), r["payload"]
        if want is None:
            bad += 1
            continue
        got = tuple(r[c] for c in ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                                   "unit_price", "customer_id", "country"])
        assert got == want, r["payload"]
    assert bad > 0


def brute_ingest(spark, data_dir):
    rows = read_table(spark, data_dir, "line_messages").collect()
    first = {}
    for r in rows:
        if r["msg_key"] not in first or r["msg_offset"] < first[r["msg_key"]]["msg_offset"]:
            first[r["msg_key"]] = r
    out = []
    for key, r in first.items():
        values = brute.parse_payload(r["payload"])
        if values is not None:
            out.append((key, r["msg_offset"], r["arrived_at"], *values))
    return out


def test_ingest_keeps_first_delivery_once(spark):
    from tillroll.streaming import feed

    data_dir = dataset("sf0.01")
    got = feed.ingest_line_messages(spark, data_dir).collect()
    want = brute_ingest(spark, data_dir)
    assert_same_rows(got, want)
    again = feed.ingest_line_messages(spark, data_dir).collect()
    assert_same_rows(again, want)


@pytest.mark.parametrize("broadcast_keys", [0, 1_000_000])
def test_ingest_survives_restart_and_replay(spark, tmp_path, monkeypatch, broadcast_keys):
    """Feed the deliveries in three micro-batches in offset order, delivering
    the second one twice as after a stop before its progress was saved: the
    final table is the one-shot result, whether the batch's keys are
    broadcast or shuffled against the stored ones."""
    from tillroll.streaming import feed

    monkeypatch.setattr(feed, "BROADCAST_BATCH_KEYS", broadcast_keys)
    src = read_table(spark, dataset("sf0.01"), "line_messages")
    ordered = sorted(src.collect(), key=lambda r: r["msg_offset"])
    chunk = len(ordered) // 3 + 1
    batches = [ordered[i : i + chunk] for i in range(0, len(ordered), chunk)]
    sink = feed.LineIngest(spark, str(tmp_path / "lines"), str(tmp_path / "quarantine"))
    for i, b in enumerate(batches):
        df = spark.createDataFrame(b, src.schema)
        sink(df, i)
        if i == 1:
            sink(df, i)
    got = spark.read.parquet(str(tmp_path / "lines")).collect()
    assert_same_rows(got, brute_ingest(spark, dataset("sf0.01")))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantined == len({r["msg_key"] for r in ordered}) - len(got)


def test_stream_reports_match_batch(spark):
    """Each report stream's final rows equal a plain computation over the
    ingested lines."""
    from tillroll.streaming import feed

    data_dir = dataset("sf0.01")
    lines = brute_ingest(spark, data_dir)
    cols = ["msg_key", "msg_offset", "arrived_at", "invoice_no", "stock_code", "description", "quantity",
            "invoice_date", "unit_price", "customer_id", "country"]
    recs = [dict(zip(cols, r)) for r in lines]

    def described(r):
        return r["description"] is not None and not r["description"].startswith("?")

    def is_sale(r):
        return (described(r) and r["quantity"] is not None and r["quantity"] > 0 and r["unit_price"] is not None
                and r["unit_price"] > 0 and r["stock_code"] is not None and len(r["stock_code"]) >= 5
                and not r["stock_code"].startswith("AMAZON"))

    monthly = collections.defaultdict(lambda: [0, 0])
    for r in recs:
        if is_sale(r):
            m = r["invoice_date"].replace(day=1, hour=0, minute=0, second=0) if r["invoice_date"] else None
            monthly[m][0] += r["quantity"] * r["unit_price"]
            monthly[m][1] += 1
    assert_same_rows(feed.stream_monthly_sales(spark, data_dir).collect(), [(m, v[0], v[1]) for m, v in monthly.items()])

    hourly = collections.defaultdict(lambda: [0, 0])
    for r in recs:
        if is_sale(r) and r["invoice_date"] is not None:
            start = r["invoice_date"].replace(minute=0, second=0)
            end = start + dt.timedelta(hours=1)
            arrived = r["arrived_at"]
            if arrived <= end + dt.timedelta(hours=2):
                hourly[(r["country"], start)][0] += r["quantity"] * r["unit_price"]
                hourly[(r["country"], start)][1] += 1
    got = feed.stream_country_hourly_sales(spark, data_dir).collect()
    want = [(c, s, s + dt.timedelta(hours=1), v[0], v[1]) for (c, s), v in hourly.items()]
    got_naive = [(r[0], r[1], r[2], r[3], r[4]) for r in got]
    assert_same_rows(got_naive, want)

    late = []
    for r in recs:
        if r["invoice_date"] is not None:
            delay = (r["arrived_at"] - r["invoice_date"]).total_seconds()
            if int(delay // 1) > 3600:
                late.append((r["msg_key"], r["msg_offset"], r["invoice_no"], r["stock_code"], r["invoice_date"],
                             r["arrived_at"], int(delay // 1)))
    assert_same_rows(feed.late_line_report(spark, data_dir).collect(), late)

    activity = {}
    for r in recs:
        if not described(r) or r["customer_id"] is None:
            continue
        a = activity.setdefault(r["customer_id"], [0, 0, 0, 0, None, None])
        q, p = r["quantity"], r["unit_price"]
        if q is not None and p is not None and q > 0 and p > 0:
            a[0] += 1
            a[1] += q
            a[2] += q * p
            if r["invoice_date"] is not None and (a[4] is None or r["invoice_date"] > a[4]):
                a[4] = r["invoice_date"]
        if r["invoice_no"] is not None and r["invoice_no"].startswith("C") and q is not None and q < 0:
            a[3] += 1
        if a[5] is None or r["arrived_at"] > a[5]:
            a[5] = r["arrived_at"]
    assert_same_rows(feed.stream_customer_activity(spark, data_dir).collect(), [(k, *v) for k, v in activity.items()])

    days = collections.defaultdict(lambda: [0, 0])
    for r in recs:
        if r["customer_id"] is None or r["invoice_date"] is None:
            continue
        key = (r["customer_id"], r["invoice_date"].date())
        days[key][0] += 1
        inv = r["invoice_no"]
        if inv is not None and inv.startswith("C") and len(inv) >= 6 and r["quantity"] is not None and r["quantity"] < 0:
            days[key][1] += 1
    alerts = [(c, d, n, k, 100 * k // n) for (c, d), (n, k) in days.items() if k >= 3 and 100 * k // n > 10]
    assert_same_rows(feed.stream_cancellation_alerts(spark, data_dir).collect(), alerts)


def test_message_quality_law(spark):
    from tillroll.streaming import feed

    data_dir = dataset("sf0.01")
    rows = feed.message_quality(spark, data_dir).collect()
    msgs = read_table(spark, data_dir, "line_messages")
    assert sum(r["distinct_keys"] for r in rows) == msgs.select("msg_key").distinct().count()
    assert sum(r["deliveries"] for r in rows) == msgs.count()
    bad = sum(1 for r in msgs.collect() if brute.parse_payload(r["payload"]) is None)
    assert sum(r["bad_payloads"] for r in rows) == bad


def test_ingest_resumes_from_checkpoint(spark, tmp_path):
    """The feed arrives as three files; the job runs after the first and again
    after the rest, resuming from its saved progress."""
    import pyarrow.parquet as pq

    from tillroll.streaming import feed

    source = dataset("sf0.01")
    table = pq.read_table(f"{source}/line_messages.parquet").sort_by("msg_offset")
    folder = tmp_path / "feed"
    folder.mkdir()
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(table.slice(cuts[0], cuts[1] - cuts[0]), folder / "line_messages-0.parquet")
    first = feed.ingest_line_messages(spark, str(folder)).count()
    assert 0 < first
    for i in (1, 2):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), folder / f"line_messages-{i}.parquet")
    got = feed.ingest_line_messages(spark, str(folder)).collect()
    assert_same_rows(got, brute_ingest(spark, source))
