"""Jobs write the tables of the warehouse, and a loaded warehouse serves reports without the raw inputs."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.__main__ import main
from tillroll.plans.analytics import stock_flow_reconciliation
from tillroll.plans.layer import ENTITIES
from tillroll.plans.publishing import CATEGORY_REPORTS, REPORTS
from tillroll.schemas import CLEAN, struct


@pytest.fixture(scope="module")
def raw_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("entity", ENTITIES)
def test_cleansing_writes_both_tables(spark, raw_dir, entity):
    name = entity if entity == "stock" else {"category": "categories"}.get(entity, entity.rstrip("s") + "s")
    verb = "load" if entity == "stores" else "clean"
    result = getattr(jobs, f"run_{verb}_{name}")(spark, raw_dir)
    stored = jobs.layer(spark, raw_dir).warehouse
    assert result.columns == struct(CLEAN[entity]).names
    assert spark.read.parquet(stored.path("dds", entity)).count() == result.count() > 0
    errors = getattr(jobs, f"run_{verb}_{name}_errors")(spark, raw_dir)
    assert spark.read.parquet(stored.path("error", entity)).count() == errors.count()


def test_mart_is_written(spark, raw_dir):
    mart = jobs.run_build_mart(spark, raw_dir)
    path = jobs.layer(spark, raw_dir).warehouse.path("dm", "finalmart")
    assert spark.read.parquet(path).count() == mart.count() > 0


def test_stored_tables_are_compressed_well(spark, raw_dir):
    stored = jobs.layer(spark, raw_dir).warehouse
    jobs.run_build_mart(spark, raw_dir)
    for path in (stored.path("dm", "finalmart"), stored.path("dds", "transaction")):
        parts = spark.read.parquet(path).inputFiles()
        assert parts and all(name.endswith(".zstd.parquet") for name in parts)


def test_published_reports_hold_the_rows_of_each_report(spark, raw_dir):
    published = {row["report"]: row for row in jobs.run_publish_dashboard_reports(spark, raw_dir).collect()}
    assert set(published) == {report.__name__ for report in REPORTS + CATEGORY_REPORTS}
    total = jobs.run_total_revenue(spark, raw_dir).first()[0]
    for name in ("revenue_by_store", "daily_revenue", "monthly_revenue"):
        rows = getattr(jobs, f"run_{name}")(spark, raw_dir).count()
        assert (published[name]["n_rows"], published[name]["revenue"]) == (rows, total)
    assert published["reorder_status_counts"]["revenue"] is None


def test_commands_work_from_a_loaded_warehouse(spark, raw_dir, scratch_dir):
    warehouse, out = os.path.join(scratch_dir, "loaded"), os.path.join(scratch_dir, "published")
    assert main(["refresh", "--raw", raw_dir, "--warehouse", warehouse]) == 0
    before = spark.read.parquet(f"{warehouse}/dm/finalmart").drop("load_date")
    rows = before.count()
    category = before.where("category_name IS NOT NULL").first()["category_name"]
    assert main(["rebuild-mart", "--warehouse", warehouse]) == 0
    assert spark.read.parquet(f"{warehouse}/dm/finalmart").count() == rows
    assert main(["report", "--warehouse", warehouse, "--out", out, "--category", category]) == 0
    assert 1 <= spark.read.parquet(f"{out}/top_products_in_category").count() <= 10


def test_stock_flow_counts_sales_from_snapshot_to_snapshot(spark):
    def at(day, hour=0):
        return dt.datetime(2023, 1, day, hour)

    snapshots = [(at(1), 1, "A", Decimal(10)), (at(3), 1, "A", Decimal(9)), (at(7), 1, "A", Decimal(1)), (at(1), 2, "A", Decimal(5))]
    stock = spark.createDataFrame(
        snapshots, "available_on timestamp_ntz, product_id int, pos string, available_quantity decimal(10,5)"
    )
    sales = [
        (at(1, 9), 1, "A", 2, "BUY"),
        (at(2, 9), 1, "A", 3, None),
        (at(2, 10), 1, "A", 1, "RETURN"),
        (at(3, 9), 1, "A", 4, "BUY"),
        (at(7, 9), 1, "A", 8, "BUY"),
        (None, 1, "A", 50, "BUY"),
    ]
    lines = spark.createDataFrame(
        sales, "recorded_on timestamp_ntz, product_id int, pos string, quantity int, order_type_id string"
    )
    stores = spark.createDataFrame([("A",)], "pos string")
    rows = stock_flow_reconciliation(lines, stock, stores).orderBy("from_day").collect()
    assert [(r["from_day"].day, r["to_day"].day, r["sold"], r["unexplained"]) for r in rows] == [(1, 3, 4, 3), (3, 7, 4, -4)]
