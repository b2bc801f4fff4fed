"""Forecast of the units each product sells in each store over the next four weeks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import to_day
from tillroll.plans.baskets import sold_lines
from tillroll.session import written

PERIOD_DAYS = 28
# Earlier periods that the model learns to predict from those before them.
LEARNT_PERIODS = 4
# A store's own fit weighs as much as the fit over all stores when it has so many examples.
SHARED_EXAMPLES = 5000
KEY = ["product_id", "pos"]
FEATURES = ["recent", "usual", "elsewhere"]


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units sold per product, store and day, without returns and lines without a time."""
    sold = sold_lines(lines).where(F.col("recorded_on").isNotNull())
    return sold.groupBy(*KEY, to_day("recorded_on").alias("day")).agg(F.sum("quantity").alias("units"))


def _mean_units(first: int, last: int | None = None) -> Column:
    """Mean units of the periods ``first`` to ``last`` (or to the oldest), counted back from the forecast."""
    end = F.col("oldest") if last is None else F.least(F.lit(last), F.col("oldest"))
    chosen = F.filter("history", lambda h: (h["period"] >= first) & (h["period"] <= end))
    total = F.aggregate(chosen, F.lit(0.0), lambda sum_, h: sum_ + h["units"])
    return total / F.greatest(end - first + 1, F.lit(1))


def _examples(histories: DataFrame, period: int) -> DataFrame:
    """What was known before ``period`` about each product and store, and what then sold."""
    known = histories.where(F.exists("history", lambda h: h["period"] > period)).select(
        *KEY,
        _mean_units(period + 1, period + 3).alias("recent"),
        _mean_units(period + 1).alias("usual"),
        _mean_units(period, period).alias("sold"),
    )
    everywhere = known.groupBy("product_id").agg(F.avg("usual").alias("elsewhere"))
    return known.join(everywhere, "product_id")


def _sums(prefix: str) -> list[Column]:
    """Products of all features with each other and with the units sold, summed up."""
    pairs = [(a, b) for a in FEATURES for b in [*FEATURES, "sold"]]
    return [F.array(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).alias(f"{prefix}_sums"), F.count("*").alias(f"{prefix}_n")]


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least squares per store, drawn toward the fit over all stores."""
    size = len(FEATURES)
    for batch in batches:
        weights = []
        for own, everyone, n in zip(batch["own_sums"], batch["all_sums"], batch["all_n"]):
            sums = (np.array(own) + np.array(everyone) * (SHARED_EXAMPLES / max(n, 1))).reshape(size, size + 1)
            ridge = np.eye(size) * (1e-6 + 1e-3 * np.trace(sums[:, :size]) / size)
            weights.append(np.linalg.solve(sums[:, :size] + ridge, sums[:, size]).tolist())
        yield pd.DataFrame({"pos": batch["pos"], "weights": weights})


def forecast_units(sales: DataFrame, first_day: dt.date) -> DataFrame:
    """Units expected in the PERIOD_DAYS days from ``first_day``, learnt only from sales before it.

    ``sales`` is the result of :func:`daily_sales`.  Returns product_id, pos and
    forecast_units, never null or negative, for every pair sold before.  A linear
    model per store weighs what the product sold there of late, what it usually
    sells there, and what it usually sells in all stores.  The weights are those
    that would have served best in the periods before.
    """
    before = sales.where(F.col("day") < F.lit(first_day))
    period = F.floor((F.datediff(F.lit(first_day), "day") - 1) / PERIOD_DAYS).cast("int") + 1
    per_period = before.groupBy(*KEY, period.alias("period")).agg(F.sum("units").cast("double").alias("units"))
    oldest = per_period.agg(F.max("period").alias("oldest"))
    histories = per_period.groupBy(*KEY).agg(F.collect_list(F.struct("period", "units")).alias("history"))
    histories = written(histories.crossJoin(F.broadcast(oldest)), "sales-history")

    learnt = _examples(histories, 1)
    for earlier in range(2, LEARNT_PERIODS + 1):
        learnt = learnt.union(_examples(histories.where(F.col("oldest") > earlier), earlier))
    learnt = written(learnt, "sales-examples")
    # A store without examples gets the shared fit.
    own = learnt.groupBy("pos").agg(*_sums("own"))
    known = _examples(histories, 0)
    zeros = F.array(*[F.lit(0.0)] * (len(FEATURES) * (len(FEATURES) + 1)))
    shared = learnt.agg(*_sums("all")).select(F.when(F.col("all_n") > 0, F.col("all_sums")).otherwise(zeros).alias("all_sums"), "all_n")
    stores = known.select("pos").distinct().join(own, "pos", "left").withColumn("own_sums", F.coalesce("own_sums", zeros))
    weights = stores.crossJoin(F.broadcast(shared)).mapInPandas(_fit, "pos string, weights array<double>")
    expected = sum((F.col(name) * F.get("weights", F.lit(i)) for i, name in enumerate(FEATURES)), F.lit(0.0))
    return known.join(weights, "pos").select(*KEY, F.greatest(expected, F.lit(0.0)).alias("forecast_units"))


def _sold_between(sales: DataFrame, first: dt.date, last: dt.date, name: str) -> DataFrame:
    return sales.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy(*KEY).agg(F.sum("units").alias(name))


def demand_forecast(lines: DataFrame, target: str) -> DataFrame:
    """Forecast the next PERIOD_DAYS days into a table, and prove the method on the last ones.

    Writes product_id, pos and forecast_units for the days after the latest sale
    to ``target``.  Returns, for every product and store sold before the last
    PERIOD_DAYS days, what would have been forecast for those days
    (forecast_units), what sold (actual_units) and what sold in as many days
    before (base_units).
    """
    sales = written(daily_sales(lines), "daily-sales")
    last = sales.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    period = dt.timedelta(days=PERIOD_DAYS)
    first = last - period + dt.timedelta(days=1)
    forecast_units(sales, last + dt.timedelta(days=1)).write.mode("overwrite").parquet(target)
    proof = forecast_units(sales, first)
    for name, start in (("actual_units", first), ("base_units", first - period)):
        units = _sold_between(sales, start, start + period - dt.timedelta(days=1), name)
        proof = proof.join(units, KEY, "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return proof
