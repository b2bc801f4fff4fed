"""Properties of the jobs: totals agree, order is as promised, plans stay in the JVM, reruns are stable."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.layer import CleanLayer
from tillroll.plans.warehouse import append_mart, load_mart_before, refresh_warehouse
from tillroll.sources import RawTables, Warehouse
from support import rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _total(df, col="revenue"):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_reports_add_up(spark, small):
    total = jobs.run_total_revenue(spark, small).first()[0]
    for run in (
        jobs.run_revenue_by_store, jobs.run_daily_revenue_by_store, jobs.run_daily_revenue,
        jobs.run_weekly_revenue, jobs.run_monthly_revenue, jobs.run_product_revenue_ranking,
        jobs.run_monthly_revenue_by_store, jobs.run_revenue_by_brand, jobs.run_hourly_revenue_profile,
    ):
        assert _total(run(spark, small)) == total, run.__name__
    counts = jobs.run_reorder_status_counts(spark, small)
    assert _total(counts, "n_groups") == jobs.run_reorder_recommendations(spark, small).count()


def test_sorted_reports_keep_their_order(spark, small):
    daily = [r["day"] for r in jobs.run_daily_revenue(spark, small).collect()]
    assert daily == sorted(daily)
    units = [(r["day"], r["units"], r["name_short"] or "") for r in jobs.run_daily_product_units(spark, small).collect()]
    assert units == sorted(units)
    ranking = [r["revenue"] for r in jobs.run_product_revenue_ranking(spark, small).collect()]
    assert ranking == sorted(ranking, reverse=True)
    top = jobs.run_top_categories(spark, small).collect()
    assert len(top) <= 10 and [r["revenue"] for r in top] == sorted((r["revenue"] for r in top), reverse=True)


def test_mart_accounts_for_every_clean_line(spark, small):
    mart = jobs.run_build_mart(spark, small).count()
    missing = jobs.run_sales_without_same_day_stock(spark, small).count()
    lines = CleanLayer(RawTables(spark, small), stage_parents=False).lines_at_stores().count()
    assert mart + missing == lines


@pytest.mark.parametrize("name", ["transactions", "stock", "mart", "products"])
def test_plans_have_no_python_and_no_cartesian(spark, small, name):
    layer = CleanLayer(RawTables(spark, small))
    df = layer.mart() if name == "mart" else getattr(layer, name).clean
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_results_do_not_depend_on_partitioning(spark, small):
    def outputs(layer):
        return [
            rows(df.collect())
            for df in (
                layer.transactions.clean, layer.transactions.errors, layer.stock.clean, layer.stock.errors,
                layer.products.clean, layer.products.errors,
            )
        ]

    before = outputs(CleanLayer(RawTables(spark, small, spread_small=False), stage_parents=False))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = outputs(CleanLayer(RawTables(spark, small, spread_small=True), stage_parents=False))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == before


def test_refresh_rewrites_the_same_tables(spark, small, scratch_dir):
    target = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    raw = RawTables(spark, small)
    first = rows(refresh_warehouse(raw, target, "2024-01-01 06:00:00").drop("load_date").collect())
    tables = {key: rows(target.read(*key).collect()) for key in target.tables() if key[0] != "dm"}
    second = rows(refresh_warehouse(raw, target, "2024-01-02 06:00:00").drop("load_date").collect())
    assert first == second
    for key, content in tables.items():
        assert rows(target.read(*key).collect()) == content, key
    assert target.read("ref_info", "error_types").count() == 7


def test_append_twice_appends_nothing(spark, small, scratch_dir):
    target = Warehouse(spark, os.path.join(scratch_dir, "mart-append"))
    layer = CleanLayer(RawTables(spark, small))
    load_mart_before(target, layer.mart("2023-07-01 06:00:00"))
    once = append_mart(target, layer.mart("2024-01-01 06:00:00")).count()
    twice = append_mart(target, layer.mart("2024-01-03 06:00:00")).count()
    assert once == twice == layer.mart("2024-01-01 06:00:00").count()


def test_receipt_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    quantiles = {r["pos"]: r for r in jobs.run_receipt_value_quantiles(spark, folder).collect()}
    receipts = {}
    for r in jobs.layer(spark, folder).lines_at_stores().groupBy("transaction_id", "pos").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("v")
    ).collect():
        receipts.setdefault(r["pos"], []).append(r["v"])
    assert set(quantiles) == set(receipts)
    for pos, values in receipts.items():
        values.sort()
        n = len(values)
        assert quantiles[pos]["n_receipts"] == n
        for col, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            chosen = quantiles[pos][col]
            assert chosen in values
            at_most = sum(1 for v in values if v <= chosen) / n
            assert abs(at_most - share) <= 0.01, (pos, col, at_most)
