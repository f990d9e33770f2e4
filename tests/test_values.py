"""Values at the edge of what is accepted, in rows made up for the tests."""

import datetime as dt
import json

import pytest

from tests.conftest import dataset
from tillroll.operators import cleaning, graph
from tillroll.schema import LINE_SCHEMA
from tillroll.sources import csv
from tillroll.sources.exports import parse_export_rows
from tillroll.sources.messages import parse_messages
from tillroll.streaming.feed import message_stream

LINE = {"invoice_no": "536365", "stock_code": "85123A", "quantity": 6, "invoice_date": "2010-12-01T08:26:00",
        "unit_price": "2.55", "customer_id": 17850, "country": "France", "description": None}


@pytest.mark.parametrize(
    "payload, customer",
    [
        (json.dumps(LINE), 17850),
        (json.dumps(LINE) + " \n", 17850),
        (json.dumps(LINE | {"customer_id": 17850.0}), 17850),
        (json.dumps(LINE | {"customer_id": 17850.5}), None),
        (json.dumps(LINE) + " trailing", None),
        (json.dumps(LINE) + '{"a": 1}', None),
        (json.dumps(LINE) + ', {"a": 1}', None),
        ("", None),
    ],
)
def test_payload_is_one_object(spark, payload, customer):
    row = spark.createDataFrame(
        [("k", 1, 0, dt.datetime(2010, 12, 1), payload)],
        "msg_key string, msg_offset long, topic_partition int, arrived_at timestamp, payload string",
    )
    got = parse_messages(row).first()
    assert (got.good, got.customer_id) == (customer is not None, customer)


def test_identifier_with_line_break_violates(spark):
    line = ("536365\n", "85123\n", None, 1, None, None, None, None)
    got = {(r.column_name, r.rule): r.violations for r in cleaning.dictionary_violations(spark.createDataFrame([line], LINE_SCHEMA)).collect()}
    assert got["invoice_no", "format"] == got["stock_code", "format"] == 1


def test_written_times_do_not_move(spark, tmp_path):
    # This hour doesn't exist in London.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        time = dt.datetime(2011, 3, 27, 1, 30)
        csv.write_csv(spark.createDataFrame([(time,)], "at timestamp_ntz"), str(tmp_path / "times"))
        assert {r.value for r in spark.read.text(str(tmp_path / "times")).collect()} == {"at", "2011-03-27 01:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_chain_is_one_community(spark):
    chain = [(f"{i:05}", f"{i + 1:05}", 1) for i in range(9)]
    pairs = spark.createDataFrame(
        chain + [(b, a, n) for a, b, n in chain], "product_bought string, bought_with string, bought_together_frequency long"
    )
    assert {(r.community, r.community_size) for r in graph.product_communities(pairs).collect()} == {("00000", 10)}


def test_message_table_may_be_a_folder(spark, tmp_path):
    messages = spark.read.parquet(f"{dataset('sf0.001')}/line_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "line_messages.parquet"))
    query = message_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("from_folder")
    query.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination()
    assert spark.table("from_folder").count() == messages.count()


@pytest.mark.parametrize(
    "line, kind, description, customer",
    [
        ('536365,85123A,"' + "x" * 100_000 + '",6,12/1/2010 8:26,2.55,17850.0,France', "good", "x" * 100_000, 17850),
        ('536365,85123A,"' + '""' * 20_000 + '",6,12/1/2010 8:26,2.55,17850.0,France', "good", '"' * 20_000, 17850),
        ('536365,85123A,"",6,12/1/2010 8:26,2.55,"",France', "good", None, None),
        ('536365,85123A,"a"b,6,12/1/2010 8:26,2.55,17850.0,France', "bad", None, None),
        ('536365,85123A,"' + "x" * 100_000 + ",6,12/1/2010 8:26,2.55,17850.0,France", "bad", None, None),
    ],
    ids=["long field", "many quotes", "quoted empty fields", "text after a quote", "open quote"],
)
def test_quoted_export_fields(spark, line, kind, description, customer):
    row = [("exports/src01/2010-12-01.csv", 2, dt.datetime(2010, 12, 1), line)]
    got = parse_export_rows(spark.createDataFrame(row, "file_name string, line_no int, received_at timestamp, line string")).first()
    assert (got.kind, got.description, got.customer_id) == (kind, description, customer)


def test_csv_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    good = ["536365,85123A,,6,12/1/2010 8:26,2.55,17850.0,France", "536366,85123A,a,6,12/1/2010 8:26,2.55,,France"]
    bad = [
        "536367,85123A,a,six,12/1/2010 8:26,2.55,17850,France",
        "536368,85123A,a,6,2010-12-01,2.55,17850,France",
        "536369,85123A,a,6,12/1/2010 8:26,N/A,17850,France",
        "536370,85123A,a,6,12/1/2010 8:26,2.55,nobody,France",
        "536371,85123A,a,6",
    ]
    path = tmp_path / "lines.csv"
    path.write_text("\n".join(["InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country", *good, *bad]))
    got = csv.read_lines_csv(spark, str(path)).orderBy("invoice_no").collect()
    assert [(r.invoice_no, r.customer_id, r.invoice_date) for r in got] == [
        ("536365", 17850, dt.datetime(2010, 12, 1, 8, 26)), ("536366", None, dt.datetime(2010, 12, 1, 8, 26))
    ]
    rejected = {r.line[:6]: r.line for r in csv.rejected_csv_lines(spark, str(path)).collect()}
    assert sorted(rejected) == [line[:6] for line in bad]
    assert rejected["536367"] == bad[0]
