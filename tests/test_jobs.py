"""Table-building and feed jobs: reruns, merges, exports and upserts."""

import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import assert_same_rows, dataset, duck_for
from tillroll.operators import cleaning, customers, inventory, sales
from tillroll.plans import feeds, jobs
from tillroll.schema import LINE_COLUMNS
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_invoice_lines, read_table


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_full_analysis_tables_match_sql_and_rerun(spark, store):
    data_dir = dataset("sf0.01")
    raw = read_invoice_lines(spark, data_dir)
    first = {r[0]: r[1] for r in jobs.run_analysis(store, raw).collect()}
    con = duck_for(data_dir)
    sqls = {
        jobs.CLEAN_LINES: cleaning.CLEAN_LINES_SQL,
        jobs.INVOICE_SALES: sales.SALES_LINES_SQL,
        jobs.CUSTOMER_TABLE: customers.PURCHASE_LINES_SQL,
        jobs.CUSTOMER_RFM_TABLE: customers.RFM_TABLE_SQL,
        jobs.BOUGHT_TOGETHER: inventory.BOUGHT_TOGETHER_SQL,
    }
    snapshots = {}
    for name, sql in sqls.items():
        got = store.read(name).collect()
        assert_same_rows(got, con.execute(sql).fetchall())
        assert first[name] == len(got)
        snapshots[name] = got
    again = {r[0]: r[1] for r in jobs.run_analysis(store, raw).collect()}
    assert again == first
    for name, got in snapshots.items():
        assert_same_rows(store.read(name).collect(), got)


def test_interrupted_write_keeps_previous_table(spark, store):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    store.write("t", df)
    failing = spark.range(10).withColumn("x", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception):
        store.write("t", failing)
    assert sorted(r["x"] for r in store.read("t").collect()) == [2 * i for i in range(10)]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up lines with quotes, commas, outer spaces and nulls.
    rows = [
        ("500001", "85123A", ' "quoted", comma ', 6, None, None, 20001, "United Kingdom "),
        ("C500002", "POST", None, -1, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, quantity int, "
                                     "invoice_date timestamp_ntz, unit_price decimal(12,3), customer_id bigint, country string")
    df = df.withColumn("invoice_date", F.lit("2011-01-05 10:00:00").cast("timestamp_ntz")).withColumn(
        "unit_price", F.lit("2.550").cast("decimal(12,3)"))
    path = str(tmp_path / "csv")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema).collect(), df.collect())
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2011-01-05 10:00:00" in text and "2.550" in text


def test_merge_matches_brute_force_and_is_idempotent(spark, store):
    data_dir = dataset("sf0.01")
    base = read_invoice_lines(spark, data_dir)
    good = [
        values
        for r in read_table(spark, data_dir, "export_rows").collect()
        if r["line_no"] > 1
        for kind, values in [brute.parse_export_line(r["line"])]
        if kind == "good"
    ]
    stored = [tuple(r) for r in base.collect()]
    present = set(stored)
    new = []
    for v in good:
        if v not in present:
            present.add(v)
            new.append(v)
    parsed = feeds.exports.parse_export_rows(read_table(spark, data_dir, "export_rows"))
    merged = feeds.merge_into_store(store, base, feeds.exports.good_export_lines(parsed))
    assert_same_rows(merged.collect(), stored + new)
    again = feeds.merge_into_store(store, merged, feeds.exports.good_export_lines(parsed))
    assert_same_rows(again.collect(), stored + new)
    report = store.read("merge_report").first()
    assert report["inserted"] == 0 and report["skipped"] == report["good_lines"]


def test_incremental_rfm_equals_full_recompute(spark):
    data_dir = dataset("sf0.01")
    got = feeds.incremental_rfm_refresh(spark, data_dir).collect()
    merged = feeds.feed_store(spark, data_dir).read(feeds.LINE_STORE)
    want = customers.rfm_table(customers.purchase_lines(cleaning.clean_lines(merged))).collect()
    assert_same_rows(got, want)
    counts = {r[0]: r[1] for r in feeds.feed_store(spark, data_dir).read("rfm_refresh_report").collect()}
    assert sum(counts.values()) == len(want)


def test_daily_refresh_counts_match_tables(spark):
    data_dir = dataset("sf0.01")
    counts = {r[0]: r[1] for r in feeds.daily_refresh(spark, data_dir).collect()}
    store = feeds.feed_store(spark, data_dir)
    merged = store.read(feeds.LINE_STORE)
    assert counts[feeds.LINE_STORE] == merged.count()
    assert counts[jobs.CLEAN_LINES] == cleaning.clean_lines(merged).count()
    again = {r[0]: r[1] for r in feeds.daily_refresh(spark, data_dir).collect()}
    assert again == counts


def test_export_result_tables_round_trip(spark):
    data_dir = dataset("sf0.01")
    written = {r[0]: r[1] for r in feeds.export_result_tables(spark, data_dir).collect()}
    store = jobs.store_for(spark, data_dir)
    log = {r["table_name"]: r["folder"] for r in store.read("csv_exports").collect()}
    for name in feeds.EXPORTED_TABLES:
        table = store.read(name)
        assert written[name] == table.count()
        back = read_csv(spark, log[name], table.schema)
        # An empty string comes back as null; nothing else changes.
        norm = table.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                             for c, t in table.dtypes])
        assert_same_rows(back.collect(), norm.collect())


def test_stage_columns(spark):
    raw = read_invoice_lines(spark, dataset("sf0.001"))
    assert cleaning.clean_lines(raw).columns == LINE_COLUMNS


def test_read_lines_csv_matches_export_parser(spark, tmp_path):
    """A day's export file read with the CSV reader gives the same typed
    lines as the line-by-line export parser."""
    from tillroll.sources.csv import read_lines_csv
    from tillroll.sources.store import replace_view

    rows = read_table(spark, dataset("sf0.01"), "export_rows")
    parsed = feeds.exports.parse_export_rows(rows)
    clean_files = (
        parsed.groupBy("file_name")
        .agg(F.count_if(F.col("kind") == "bad").alias("bad"), F.count_if(F.col("kind") == "empty").alias("empty"),
             F.count("*").alias("n"))
        .filter("bad = 0 AND empty = 0 AND n > 20")
        .orderBy("file_name")
        .first()
    )
    name = clean_files["file_name"]
    lines = [r["line"] for r in rows.filter(F.col("file_name") == name).orderBy("line_no").collect()]
    path = tmp_path / "day.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = read_lines_csv(spark, str(path))
    want = parsed.filter((F.col("file_name") == name) & (F.col("kind") == "good")).select(*LINE_COLUMNS)
    assert_same_rows(got.collect(), want.collect())
    view = replace_view(got, "day_lines")
    assert spark.sql("SELECT count(*) FROM day_lines").first()[0] == view.count() == len(lines) - 1
