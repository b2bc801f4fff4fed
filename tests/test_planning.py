"""Basket pairs and the demand forecast.  All receipts are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.plans.baskets import products_bought_together
from tillroll.plans.forecast import daily_sales, demand_forecast, forecast_units
from tillroll.schemas import CLEAN

ONE = Decimal("1.00")
BAG = 2000017


def line(receipt, product, day=1, store="S1", units=1, kind="BUY"):
    time = None if day is None else dt.datetime(2023, 1, 1, 12) + dt.timedelta(days=day)
    return (receipt, product, store, time, units, ONE, ONE, kind)


def test_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    lines, baskets = [], {}
    for i in range(400):
        items = set(rng.sample(range(1, 40), rng.randint(1, 6))) | ({BAG} if i % 2 else set())
        key = (f"{i // 2:04d}", f"S{i % 2}")
        baskets[key] = items
        lines += [line(key[0], product, store=key[1], kind=rng.choice(["BUY", None])) for product in items]
    baskets[("big", "S1")] = set(range(1, 300))
    lines += [line("big", product) for product in range(1, 300)]
    lines.append(line("0000", 39, store="S9", kind="RETURN"))
    products = spark.createDataFrame([(p, f"P{p}", "K", None, 1) for p in [*range(1, 300), BAG]], CLEAN["product"])

    single = Counter(p for items in baskets.values() for p in items)
    together = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    expected = {pair: (n, single[pair[0]], single[pair[1]]) for pair, n in together.items() if n >= 3}
    found = products_bought_together(spark.createDataFrame(lines, CLEAN["transaction"]), products, min_receipts=3).collect()
    assert {(r.product_a, r.product_b): (r.n_together, r.n_a, r.n_b) for r in found} == expected
    bag = next(r for r in found if r.product_b == BAG)
    assert bag.name_b == f"P{BAG}"
    assert abs(bag.lift - bag.n_together * len(baskets) / (bag.n_a * bag.n_b)) < 1e-12


def test_forecast_beats_its_baselines_and_does_not_look_ahead(spark, scratch_dir):
    rng = random.Random(4)
    lines = [
        line(f"{product}-{day}-{store}", product, day, store, units=rng.randint(0, 2 * level))
        for store in ("S1", "S2")
        for product, level in ((1, 9), (2, 3), (3, 1))
        for day in range(0, 300, 2)
    ]
    lines += [line("late", 4, 299), line("early", 5, 3), line("no time", 6, None), line("back", 1, 10, kind="RETURN")]
    table = spark.createDataFrame(lines, CLEAN["transaction"])
    target = f"{scratch_dir}/forecast"
    proof = {(r.product_id, r.pos): r for r in demand_forecast(table, target).collect()}
    # Product 4 first sold in the test period; product 6 has no time.
    assert {p for p, _ in proof} == {1, 2, 3, 5}
    assert all(r.forecast_units >= 0 for r in proof.values())

    def error(column):
        return sum((getattr(r, column) - r.actual_units) ** 2 for r in proof.values())

    assert error("forecast_units") < error("base_units")
    assert error("forecast_units") < sum(r.actual_units**2 for r in proof.values())
    coming = {r.product_id for r in spark.read.parquet(target).collect()}
    assert coming == {1, 2, 3, 4, 5}

    first = dt.date(2023, 1, 1) + dt.timedelta(days=272)
    sales = daily_sales(table)
    changed = sales.withColumn("units", F.when(F.col("day") >= F.lit(first), 1000).otherwise(F.col("units")).cast("long"))
    one, two = ({tuple(r) for r in forecast_units(s, first).orderBy("product_id", "pos").collect()} for s in (sales, changed))
    assert {(p, s, round(f, 6)) for p, s, f in one} == {(p, s, round(f, 6)) for p, s, f in two}


def test_forecast_without_sales(spark, scratch_dir):
    empty = spark.createDataFrame([], CLEAN["transaction"])
    assert demand_forecast(empty, f"{scratch_dir}/no-forecast").count() == 0
