"""Recommendations on made-up orders, compared with a plain count."""

import random
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from emporia.operators import baskets


def test_common_products_are_not_spread_over_their_buyers(spark):
    rnd = random.Random(5)
    # Made up: products 1 to 3 are in most orders, the others are the rarer the higher their number.
    baskets_of = {o: (o % 1500, {s for s in (1, 2, 3) if rnd.random() < 0.6} | {4 + int(400 * rnd.random() ** 3) for _ in range(3)}) for o in range(3000)}
    at = datetime(2026, 3, 5)
    orders = spark.createDataFrame([(o, u, "1001", at) for o, (u, _) in baskets_of.items()], "id long, user_id long, order_status string, create_time timestamp")
    rows = [(o, s) for o, (_, skus) in baskets_of.items() for s in skus]
    lines = spark.createDataFrame([(i, o, s) for i, (o, s) in enumerate(rows)], "id long, order_id long, sku_id long")

    together, owned = defaultdict(Counter), defaultdict(set)
    for user, skus in baskets_of.values():
        owned[user] |= skus
        for s in skus:
            together[s].update(skus - {s})
    want = set()
    for user, skus in owned.items():
        scores = sum((together[s] for s in skus), Counter())
        best = sorted(((-n, s) for s, n in scores.items() if s not in skus))[:3]
        want |= {(user, rank, s, -n) for rank, (n, s) in enumerate(best, 1)}
    assert {tuple(r) for r in baskets.recommend_products(orders, lines, 3).collect()} == want

    bought = lines.join(orders.select(F.col("id").alias("order_id"), "user_id"), "order_id").select("order_id", "user_id", "sku_id")
    pairs = baskets.bought_together(bought)
    seen = baskets.seen_counts(baskets.buyer_lists(bought.select("user_id", F.col("sku_id").alias("bought")).distinct(), pairs, 3), pairs).count()
    assert seen * 3 < sum(len(together[s]) for skus in owned.values() for s in skus)
