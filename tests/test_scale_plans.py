"""Plan shapes the jobs rely on at scale: map-side limits and aggregates, no forced broadcast, day pruning."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import keep_first
from tillroll.plans.layer import CleanLayer
from tillroll.plans.mart import build_mart
from tillroll.plans.stock import merge_snapshots, flag_stock_rows
from tillroll.plans.transactions import clean_transactions
from tillroll.sources import RawTables


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def layer(spark, data_root):
    return CleanLayer(RawTables(spark, os.path.join(data_root, "sf0.001")))


def test_keep_first_limits_each_key_before_the_shuffle(layer):
    df = keep_first(layer.raw.product(), ["name_short", "category_id", "pricing_line_id", "brand_id"], "ord")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_stock_merge_is_a_hash_aggregate(layer):
    _, survivors = flag_stock_rows(layer.raw.stock(), layer.product_table)
    text = executed(merge_snapshots(survivors.where(F.size("_late") == 0)))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_no_job_forces_a_broadcast(layer):
    for df in (layer.mart("2024-01-01 06:00:00"), layer.transactions.clean, layer.stock.clean, layer.products.clean):
        logical = df._jdf.queryExecution().analyzed().toString()
        assert "broadcast" not in logical.lower()


def test_mart_batch_reads_only_its_days_of_stock(layer):
    batch = layer.transaction_table.where("transaction_id < '000000000100'")
    mart = build_mart(
        batch, layer.product_table, layer.category_table, layer.brand_table, layer.store_table, layer.stock_table,
        "2024-01-01 06:00:00",
    )
    assert "dynamicpruning" in executed(mart).lower()


def shuffles_of(df, column: str) -> int:
    """How often the plan that ran shuffles rows that have the column."""
    ran = executed(df).split("== Initial Plan ==")[0]
    return sum("Exchange hashpartitioning(" in line and f"{column}#" in line for line in ran.splitlines())


def test_receipt_lines_are_shuffled_once(layer):
    lines = clean_transactions(layer.raw.transaction(), layer.product_table, layer.store_table)
    assert shuffles_of(lines.clean, "transaction_id") == 1
    assert shuffles_of(lines.errors, "transaction_id") == 1


def test_stock_copies_and_evictions_share_a_shuffle(layer):
    _, survivors = flag_stock_rows(layer.raw.stock(), layer.product_table)
    assert shuffles_of(survivors, "pos") == 1
