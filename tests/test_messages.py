"""Reading payloads of the message feed."""

from tillroll.sources.messages import MESSAGE_SCHEMA, parse_messages


def test_each_payload_is_parsed_once(spark):
    plan = parse_messages(spark.createDataFrame([], MESSAGE_SCHEMA).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    # What is put behind a payload to parse it.
    assert plan.count(",0]") == 1


def test_fields_are_taken_out_together(spark):
    plan = parse_messages(spark.createDataFrame([], MESSAGE_SCHEMA).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    # Each would look the object through again for one field.
    assert "$[0]" in plan and "$.description" not in plan


def test_only_whole_dates_are_good(spark):
    # Made-up payloads, most of them damaged on purpose.
    dates = ["2011-02-03T04:05:06", "2011-02-03T04:05:06x", "2011-02-30T04:05:06", "2011-02-03 04:05:06", "x2011-02-03T04:05:06"]
    rows = [(k, 0, str(k), None, f'{{"invoice_date": "{d}"}}') for k, d in enumerate(dates)]
    got = parse_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("msg_offset").collect()
    assert [r.good for r in got] == [True, False, False, False, False]
    assert str(got[0].invoice_date) == "2011-02-03 04:05:06" and got[1].invoice_date is None
