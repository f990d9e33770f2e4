"""Distributed numbering, graph and learned operators against brute force."""

import collections

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import dataset
from tillroll.operators import customers, graph, inventory
from tillroll.operators.ranking import global_ntile, global_row_number
from tillroll.plans.stages import Stages
from tillroll.sources.tables import read_invoice_lines


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 100])
def test_ntile_equals_window_ntile(spark, n):
    # Made-up scores with many ties, broken by id.
    df = spark.createDataFrame([(i, (i * 7) % 4) for i in range(n)], "id long, score long")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r["id"]: r["t"] for r in global_ntile(df, order, 3, "t").collect()}
    want = {r["id"]: r["t"] for r in df.withColumn("t", F.ntile(3).over(Window.orderBy(*order))).collect()}
    assert got == want


def test_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = global_row_number(df, [F.col("k").asc()], "rn").collect()
    assert sorted(r["rn"] for r in got) == list(range(1, 5001))
    assert all(r["rn"] == r["k"] + 1 for r in got)


@pytest.fixture(scope="module")
def pairs(spark):
    clean = Stages(read_invoice_lines(spark, dataset("sf0.01"))).clean
    return inventory.co_purchase_pairs(clean).cache()


@pytest.mark.parametrize("broadcast_vertices", [0, 2_000_000])
def test_communities_equal_union_find(spark, pairs, monkeypatch, broadcast_vertices):
    monkeypatch.setattr(graph, "BROADCAST_VERTICES", broadcast_vertices)
    edges = [(r[0], r[1]) for r in pairs.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["stock_code"]: (r["community"], r["community_size"]) for r in graph.product_communities(pairs).collect()}
    assert got == want


@pytest.mark.parametrize("broadcast_vertices", [0, 2_000_000])
def test_pagerank_equals_power_iteration(spark, pairs, monkeypatch, broadcast_vertices):
    monkeypatch.setattr(graph, "BROADCAST_VERTICES", broadcast_vertices)
    rows = pairs.collect()
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, c in rows:
        m[idx[b], idx[a]] += c
    m = m / m.sum(axis=0, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    got = graph.product_rank(pairs).collect()
    assert len(got) == n
    for row in got:
        assert abs(row["rank"] - r[idx[row["stock_code"]]]) < 1e-9
    order = sorted(nodes, key=lambda v: (-r[idx[v]], v))
    by_order = sorted(got, key=lambda x: x["rank_order"])
    assert [x["rank_order"] for x in by_order] == list(range(1, n + 1))
    assert abs(sum(x["rank"] for x in got) - 1.0) < 1e-9
    assert [x["stock_code"] for x in by_order][:5] == order[:5]


def test_approximate_summaries_within_bounds(spark):
    s = Stages(read_invoice_lines(spark, dataset("sf0.01")))
    exact = {r[0]: r[1] for r in customers.monthly_customers(s.purchases).collect()}
    approx = {r[0]: r[1] for r in inventory.approx_monthly_customers(s.purchases).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert approx[m] == n if n <= 100 else abs(approx[m] - n) <= 0.05 * n

    prices = collections.defaultdict(list)
    for r in s.sales.select("stock_code", "unit_price").collect():
        prices[r[0]].append(r[1])
    for r in inventory.approx_price_quantiles(s.sales).collect():
        ps = sorted(prices[r["stock_code"]])
        n = len(ps)
        assert r["lines"] == n and r["price_p50"] <= r["price_p90"]
        for q, v in ((0.5, r["price_p50"]), (0.9, r["price_p90"])):
            target = -(-int(q * 1000) * n // 1000)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and any(abs(k - target) <= tol for k in ranks)

    units = collections.Counter()
    for r in s.sales.select("stock_code", "quantity").collect():
        units[r[0]] += r[1]
    total = sum(units.values())
    top = inventory.approx_top_products(s.sales).collect()
    twentieth = sorted(units.values(), reverse=True)[min(20, len(units)) - 1]
    assert len(top) == min(20, len(units)) and len({r[0] for r in top}) == len(top)
    for r in top:
        assert abs(r["units"] - units[r["stock_code"]]) <= 0.001 * total
        assert units[r["stock_code"]] >= twentieth - 0.002 * total
