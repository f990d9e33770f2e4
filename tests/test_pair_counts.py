"""Pairs of products that share baskets, against counting them one by one."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.test_plans import executed_plan
from tillroll.operators import pair_counts
from tillroll.operators.inventory import co_purchase_pairs

# Small enough for several pieces and blocks; the last is what the library uses.
SIZES = [(7, 3), (40, 5), (pair_counts.ITEMS, pair_counts.PRODUCTS)]


@pytest.mark.parametrize("at_once, side", SIZES)
def test_pairs_equal_a_plain_count(spark, at_once, side):
    rng = random.Random(5)
    # Made-up baskets, one of them with every code and one with a weight beyond single precision.
    baskets = {k: {c: rng.randint(1, 3) for c in rng.sample(range(17), rng.randint(1, 9))} for k in range(1, 3500)}
    baskets[0], baskets[3500] = dict.fromkeys(range(17), 1), {3: 5001, 4: 5003}
    want = Counter()
    for codes in baskets.values():
        for a, b in combinations(sorted(codes), 2):
            want[f"c{a:02}", f"c{b:02}"] += codes[a] * codes[b]
    rows = [(k, f"c{c:02}", w) for k, codes in baskets.items() for c, w in codes.items()]
    items = spark.createDataFrame(rows, "basket long, stock_code string, weight long").repartition(3, "basket")
    got = pair_counts.pair_counts(items, "basket", at_once, side).collect()
    assert {(r.a, r.b): r.times for r in got} == want and len(got) == len(want)


def test_pairs_are_not_listed_for_each_basket(spark):
    line = ["timestamp_ntz '2011-01-01 10:00' invoice_date", "concat('1000', id) stock_code", "'x' description"]
    clean = spark.range(100).selectExpr(*line, "1 quantity", "1.0 unit_price", "1L customer_id")
    pairs = co_purchase_pairs(clean, min_count=1)
    assert pairs.count() == 9900
    assert "Join" not in executed_plan(pairs)
