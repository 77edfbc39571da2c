"""Recommendations equal a count of every product set in every basket."""

import random
from collections import Counter
from itertools import combinations

from mentionlens.operators.sales import product_recommendations
from mentionlens.plans.sales import run_product_recommendations


def test_recommendations_equal_brute_force(spark):
    rnd = random.Random(1)
    rows = [(order, rnd.choice("aAbcdefü")) for order in range(120) for _ in range(rnd.randrange(1, 7))]
    baskets = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product)
    counts = Counter(c for b in baskets.values() for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    want = set()
    for items, orders in counts.items():
        if len(items) > 1 and orders >= 5:
            for p in items:
                rest = tuple(x for x in items if x != p)
                confidence = orders / counts[rest]
                want.add(("|".join(rest), p, orders, round(confidence, 9), round(confidence / (counts[(p,)] / len(baskets)), 9)))
    got = product_recommendations(spark.createDataFrame(rows, "ORDERNUMBER long, PRODUCTCODE string")).collect()
    assert len(got) == len(want)
    assert {(r.basket, r.product_code, r.orders, round(r.confidence, 9), round(r.lift, 9)) for r in got} == want


def test_recommendations_of_few_or_no_orders(spark, sf0001):
    schema = "ORDERNUMBER long, PRODUCTCODE string"
    assert product_recommendations(spark.createDataFrame([], schema)).count() == 0
    assert product_recommendations(spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], schema)).count() == 0
    assert run_product_recommendations(spark, sf0001).columns == ["basket", "product_code", "orders", "confidence", "lift"]
