"""Shards along the curve: whole values count, files are narrow, nothing is lost."""

import pytest

from tillroll.llm.curve import curve_shards, write_shards

#: Made-up sources that differ only in their last characters.
SOURCES = [f"https://data.example.org/crawl/part-{i:02}" for i in range(16)]


def rows_of(spark):
    rows = [(i, SOURCES[i * 7 % 16], i * 37 % 101, "old", None) for i in range(1600)]
    return spark.createDataFrame(rows, "id int, source string, size int, shard string, nth int")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('shards')}/all"
    write_shards(rows_of(spark), ["source", "size"], ["id"], path)
    return spark.read.parquet(path)


def test_written_shards_hold_every_row_once(spark, written):
    columns = ["id", "source", "size", "nth"]
    assert sorted(written.select("id").collect()) == [(i,) for i in range(1600)]
    assert written.select(columns).exceptAll(rows_of(spark).select(columns)).isEmpty()
    found = written.groupBy("shard").agg({"slot": "max", "id": "count"}).collect()
    assert sorted(tuple(r) for r in found) == [(i, 199, 200) for i in range(8)]


def test_sources_with_a_common_beginning_are_kept_apart(written):
    """A filter on one source or one size must be able to skip shards."""
    shards = written.selectExpr("shard", "source", "size div 26 as size").distinct().collect()
    for part in ("source", "size"):
        values = {r[part] for r in shards}
        held = sum(len({r["shard"] for r in shards if r[part] == v}) for v in values) / len(values)
        assert held <= 5


def test_odd_tables(spark):
    empty = rows_of(spark).limit(0)
    assert curve_shards(empty, ["source", "size"], ["id"]).collect() == []
    # One value everywhere, nulls and repeated rows.
    same = spark.createDataFrame([(1, None, None)] * 9, "id int, source string, size int")
    found = curve_shards(same, ["source", "size"], ["id"]).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(0, 0), (0, 1), *[(i, 0) for i in range(1, 8)]]
