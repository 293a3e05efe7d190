import random

import pytest
from pyspark.sql import functions as F

from ratelake.operators import profiling, ranks
from support import normalise


@pytest.fixture(scope="module")
def prices(spark):
    """Made-up prices: many distinct ones, many equal ones, nulls, and one hot group."""
    rng = random.Random(1)
    price = lambda: rng.choice([None, 9.5, rng.uniform(-5, 5), rng.gauss(0, 1e6), float(rng.randint(0, 3))])
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), price()) for _ in range(3000)] + [("one", 2.5), ("two", None)]
    return spark.createDataFrame(rows, "shop string, price double").repartition(7).cache()


def test_ranks_cover_the_sorted_values(prices):
    got = ranks.value_ranks(prices, "price", ["shop"]).collect()
    values = {}
    for r in prices.dropna().collect():
        values.setdefault(r.shop, []).append(r.price)
    want = set()
    for shop, own in values.items():
        own.sort()
        want |= {(shop, v, own.index(v), own.index(v) + own.count(v) - 1) for v in own}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("keys", [[], ["shop"]])
def test_percentiles_equal_the_built_in_ones(prices, keys):
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    rows = prices.dropna(subset=[*keys, "price"])
    built_in = rows.groupBy(*keys).agg(
        F.count("price").alias("n"), F.percentile("price", F.array(*map(F.lit, shares))).alias("values")
    )
    assert normalise(ranks.exact_percentiles(prices, "price", shares, keys).collect()) == normalise(built_in.collect())


def test_profiles_are_the_same_with_many_values(prices, monkeypatch):
    jobs = [
        lambda: profiling.describe_numeric(prices, "price"),
        lambda: profiling.box_stats(prices, "shop", "price"),
        lambda: profiling.box_outliers(prices, "shop", "price"),
    ]
    in_one_task = [normalise(job().collect()) for job in jobs]
    for module in (ranks, profiling):
        monkeypatch.setattr(module, "MAX_DISTINCT", 10)
    assert [normalise(job().collect()) for job in jobs] == in_one_task
