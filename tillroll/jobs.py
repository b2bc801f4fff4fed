"""Entry points: each job or report as a function of (spark, raw_dir).

``raw_dir`` is a folder holding the raw inputs as ``src_<name>.parquet``.
Every function reads the inputs whole and returns a DataFrame; nothing is
collected.  Parent tables of the clean layer are written once, when a job
first needs them, and shared while the raw files stay the same.  Runs that
stamp a load time use ``REPORT_LOAD_TS`` so that reruns give identical rows;
pass ``load_ts`` to stamp a real load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import (
    analytics,
    assortment,
    audits,
    baskets,
    constraint_audit,
    file_loads,
    forecast,
    mart_days,
    publishing,
    replay,
    reports,
    revenue_bridge,
    warehouse,
)
from tillroll.plans.layer import ENTITIES, CleanLayer
from tillroll.plans.mart import REPORT_LOAD_TS
from tillroll.session import run_folder, written
from tillroll.sources.layers import Warehouse
from tillroll.sources.raw import RawTables
from tillroll.streaming import stock as stock_stream
from tillroll.streaming import transactions as line_stream
from tillroll.streaming.revisions import finished_events
from tillroll.streaming.runner import read_raw_stream, start_line_stream, start_snapshot_stream



def layer(spark: SparkSession, raw_dir: str) -> CleanLayer:
    """The clean layer of the raw files in ``raw_dir``, shared while they are unchanged."""
    return CleanLayer.shared(RawTables(spark, raw_dir))


def mart(spark: SparkSession, raw_dir: str, load_ts: str = REPORT_LOAD_TS) -> DataFrame:
    """The mart of the raw files in ``raw_dir`` stamped with ``load_ts``, stored once per session."""
    return layer(spark, raw_dir).mart_table(load_ts)


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, raw_dir)
    return {name: raw.read(name) for name in ("brand", "category", "product", "stock", "stores", "transaction")}


# Cleansing jobs: each writes its clean and its quarantine table and returns one of them.
def run_clean_brands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("brand").clean


def run_clean_brands_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("brand").errors


def run_clean_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("category").clean


def run_clean_categories_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("category").errors


def run_clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("product").clean


def run_clean_products_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("product").errors


def run_load_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("stores").clean


def run_load_stores_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("stores").errors


def run_clean_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("stock").clean


def run_clean_stock_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("stock").errors


def run_clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("transaction").clean


def run_clean_transactions_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer(spark, raw_dir).load("transaction").errors


def run_build_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mart(spark, raw_dir)


# Loads into a warehouse under a new folder in the session's checkpoint folder.
FIRST_LOAD_TS = "2023-07-01 06:00:00"


def run_refresh_warehouse(spark: SparkSession, raw_dir: str, load_ts: str | None = REPORT_LOAD_TS) -> DataFrame:
    """Whole refresh into a new warehouse folder; returns the mart table."""
    target = Warehouse(spark, run_folder(spark, "warehouse"))
    return warehouse.refresh_warehouse(RawTables(spark, raw_dir), target, load_ts)


def run_append_mart(
    spark: SparkSession,
    raw_dir: str,
    cutoff: str = warehouse.APPEND_CUTOFF,
    first_load_ts: str = FIRST_LOAD_TS,
    second_load_ts: str = REPORT_LOAD_TS,
) -> DataFrame:
    """Load the mart rows before ``cutoff``, then append the whole mart
    incrementally; returns the mart table after the append."""
    lay = layer(spark, raw_dir)
    target = Warehouse(spark, run_folder(spark, "mart"))
    warehouse.load_mart_before(target, lay.mart(first_load_ts), cutoff)
    return warehouse.append_mart(target, lay.mart(second_load_ts))


# Dashboard reports over the mart.
def run_total_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.total_revenue(mart(spark, raw_dir))


def run_average_line_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.average_line_revenue(mart(spark, raw_dir))


def run_average_discount(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.average_discount(mart(spark, raw_dir))


def run_units_sold(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.units_sold(mart(spark, raw_dir))


def run_revenue_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.revenue_by_store(mart(spark, raw_dir))


def run_daily_revenue_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_revenue_by_store(mart(spark, raw_dir))


def run_product_revenue_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.product_revenue_ranking(mart(spark, raw_dir))


def run_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_revenue(mart(spark, raw_dir))


def run_weekly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekly_revenue(mart(spark, raw_dir))


def run_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_revenue(mart(spark, raw_dir))


def run_top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_categories(mart(spark, raw_dir))


def run_bottom_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.bottom_categories(mart(spark, raw_dir))


def run_top_products_in_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_in_category(mart(spark, raw_dir))


def run_bottom_products_in_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.bottom_products_in_category(mart(spark, raw_dir))


def run_reorder_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.reorder_recommendations(mart(spark, raw_dir))


def run_reorder_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.reorder_status_counts(mart(spark, raw_dir))


def run_daily_product_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_product_units(mart(spark, raw_dir))


def run_daily_product_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_product_stock(mart(spark, raw_dir))


def run_daily_category_product_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_category_product_stock(mart(spark, raw_dir))


def run_publish_dashboard_reports(spark: SparkSession, raw_dir: str, category: str | None = None) -> DataFrame:
    """All dashboard reports written from the loaded mart; one row per report."""
    loaded = mart(spark, raw_dir)
    return publishing.publish_reports(loaded, run_folder(spark, "reports"), category)


# Analyses over the mart, the clean lines and the clean stock.
def run_revenue_by_brand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_by_brand(mart(spark, raw_dir))


def run_gross_profit_by_product_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.gross_profit_by_product_store(mart(spark, raw_dir))


def run_average_receipt_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return analytics.average_receipt_value(lay.lines_at_stores(), lay.stores.clean)


def run_receipt_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.receipt_value_quantiles(layer(spark, raw_dir).lines_at_stores())


def run_approx_assortment_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_assortment_by_store_month(mart(spark, raw_dir))


def run_discount_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.discount_by_category(mart(spark, raw_dir))


def run_monthly_revenue_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_revenue_by_store(mart(spark, raw_dir))


def run_daily_store_stock_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_store_stock_summary(layer(spark, raw_dir).stock_table)


def run_average_daily_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.average_daily_units(layer(spark, raw_dir).lines_at_stores())


def run_stock_days_of_cover(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return analytics.stock_days_of_cover(lay.lines_at_stores(), lay.stock_table)


def run_revenue_by_order_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_by_order_type(layer(spark, raw_dir).lines_at_stores())


def run_hourly_revenue_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.hourly_revenue_profile(mart(spark, raw_dir))


def run_cost_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.cost_change_log(layer(spark, raw_dir).stock_table)


def run_above_list_price_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    dimensions = lay.product_table, lay.category_table, lay.brand_table, lay.store_table, lay.stock_table
    return analytics.above_list_price_sales(lay.transaction_table, *dimensions)


def run_stock_flow_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return analytics.stock_flow_reconciliation(lay.transaction_table, lay.stock_table, lay.store_table)


def run_unsold_stocked_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return analytics.unsold_stocked_products(lay.stock_table, lay.transaction_table)


def run_sales_without_same_day_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return analytics.sales_without_same_day_stock(lay.lines_at_stores(), lay.stock_table)


# Streams over the arriving receipt lines and stock rows; each call runs until
# the files present have been read, in a new folder for state and sinks.
def _arriving(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw table as a stream of its files, whether it is one file or a folder of parts."""
    raw = RawTables(spark, raw_dir)
    if raw.is_folder(name):
        return read_raw_stream(spark, raw.path(name), name)
    return read_raw_stream(spark, raw_dir, name, glob=f"src_{name}.parquet")


def _line_stream(spark: SparkSession, raw_dir: str, with_mart: bool) -> tuple[CleanLayer, str]:
    lay = layer(spark, raw_dir)
    root = run_folder(spark, "line-stream")
    source = _arriving(spark, raw_dir, "transaction")
    inputs = None
    if with_mart:
        inputs = {
            "products": lay.product_table,
            "categories": lay.category_table,
            "brands": lay.brand_table,
            "stores": lay.store_table,
            "stock": lay.stock_table,
        }
    start_line_stream(source, lay.product_table, lay.store_table, root, inputs).awaitTermination()
    return lay, root


def run_stream_clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, root = _line_stream(spark, raw_dir, with_mart=False)
    return line_stream.clean_sink(line_stream.read_line_events(spark, root))


def run_stream_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, root = _line_stream(spark, raw_dir, with_mart=True)
    events = line_stream.read_line_events(spark, root)
    return line_stream.current_mart(line_stream.read_mart_events(spark, root), events)


def _stock_stream(spark: SparkSession, raw_dir: str) -> str:
    root = run_folder(spark, "stock-stream")
    source = _arriving(spark, raw_dir, "stock")
    start_snapshot_stream(source, layer(spark, raw_dir).product_table, root).awaitTermination()
    return root


def run_stream_clean_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock_stream.clean_sink(stock_stream.read_snapshot_events(spark, _stock_stream(spark, raw_dir)))


# Audits of the raw inputs and of the cleansing outcome.
def run_exact_copy_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.exact_copy_counts(_raw(spark, raw_dir))


def run_transaction_key_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.transaction_key_conflicts(RawTables(spark, raw_dir).transaction())


def run_stock_key_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.stock_key_conflicts(RawTables(spark, raw_dir).stock())


def run_orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.orphan_references(_raw(spark, raw_dir))


def run_null_blank_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.null_blank_profile(_raw(spark, raw_dir))


def run_type_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.type_violations(_raw(spark, raw_dir))


def run_category_brand_name_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return audits.category_brand_name_collisions(raw.category(), raw.brand())


def run_duplicate_product_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.duplicate_product_names(RawTables(spark, raw_dir).product())


def run_quarantine_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return audits.quarantine_summary(spark, {k: lay.error_table(k) for k in ENTITIES})


def run_load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    parts = lay.load_all()
    return audits.load_reconciliation(
        _raw(spark, raw_dir), {k: v.clean for k, v in parts.items()}, {k: v.errors for k, v in parts.items()}
    )


# Loads of delivered CSV files into a new warehouse.
def run_receipt_file_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean receipt lines of the daily CSV files, with the file that first brought each."""
    lay = layer(spark, raw_dir)
    target = Warehouse(spark, run_folder(spark, "receipts"))
    return file_loads.load_receipt_files(lay.raw.files("receipt"), target, lay.product_table, lay.store_table)


def run_store_file_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores of the CSV store file, compared with those of the Parquet copy."""
    lay = layer(spark, raw_dir)
    return file_loads.load_store_files(lay.raw.files("store"), Warehouse(spark, run_folder(spark, "stores")), lay.store_table)


def run_refresh_changed_mart_days(
    spark: SparkSession,
    raw_dir: str,
    cutoff: str = "2023-07-01",
    first_load_ts: str = "2023-07-01 00:00:00",
    second_load_ts: str = "2024-02-01 00:00:00",
) -> DataFrame:
    """Load the mart from the receipt files delivered before ``cutoff``, then
    bring it up to date with all files; returns the mart table."""
    lay = layer(spark, raw_dir)
    # The files are taken apart once; both loads start from their records.
    records, _ = file_loads.receipt_records(lay.raw.files("receipt"))
    target = Warehouse(spark, run_folder(spark, "mart-days"))

    def mart_of(arrived: DataFrame, load_ts: str) -> DataFrame:
        lines = file_loads.clean_receipt_records(arrived, lay.product_table, lay.store_table)
        return written(lay.mart_of(lines.clean, load_ts), "mart")

    mart_days.load_mart_days(mart_of(records.where(F.col("delivered_on") < F.lit(cutoff).cast("date")), first_load_ts), target)
    mart_days.refresh_changed_days(mart_of(records, second_load_ts), target, second_load_ts)
    return mart_days.read_mart_days(target)


def run_replay_quarantined_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Receipt lines that become valid with the new stores of the store file."""
    lay = layer(spark, raw_dir)
    target = Warehouse(spark, run_folder(spark, "replay"))
    for entity in ("stores", "product", "transaction"):
        loaded = lay.load(entity)
        target.write(loaded.clean, "dds", entity)
        target.write(loaded.errors, "error", entity)
    listed, _ = file_loads.store_file_rows(lay.raw.files("store"))
    new = file_loads.compare_stores(listed.clean, lay.store_table).where("status = 'new'").select("pos", "pos_name")
    return replay.replay_quarantined_lines(target, new)


def run_warehouse_constraint_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of every constraint in the loaded warehouse."""
    return constraint_audit.warehouse_constraint_audit(layer(spark, raw_dir).loaded_warehouse())


# Planning of sales and purchases.
def run_products_bought_together(spark: SparkSession, raw_dir: str, min_receipts: int = 2) -> DataFrame:
    lay = layer(spark, raw_dir)
    return baskets.products_bought_together(lay.transaction_table, lay.product_table, min_receipts)


def run_abc_xyz_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return assortment.abc_xyz_classes(lay.transaction_table, lay.product_table)


def run_stock_age_and_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return assortment.stock_age_and_value(lay.transaction_table, lay.stock_table, lay.store_table)


def run_revenue_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return revenue_bridge.revenue_bridge(
        mart(spark, raw_dir),
        lay.lines_at_stores(),
        lay.error_table("transaction"),
        lay.stock_table,
        lay.product_table,
        revenue_bridge.product_faults(lay.raw.product(), lay.error_table("product"), lay.category_table),
    )


def run_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Back-test of the forecast; the forecast of the coming weeks is written as a table."""
    lay = layer(spark, raw_dir)
    target = Warehouse(spark, run_folder(spark, "forecast"))
    return forecast.demand_forecast(lay.transaction_table, target.path("dm", "demand_forecast"))


def stream_quarantine(spark: SparkSession, stock_root: str, line_root: str) -> DataFrame:
    """Quarantined rows per entity and code in the sinks of both streams, finished batches only.

    Can be called at any time while the streams run.
    """
    snapshots = stock_stream.read_snapshot_events(spark, stock_root)
    lines = line_stream.read_line_events(spark, line_root)
    return audits.quarantine_summary(
        spark,
        {
            "stock": stock_stream.quarantine_sink(finished_events(spark, stock_stream.events_folder(stock_root), snapshots)),
            "transaction": line_stream.quarantine_sink(finished_events(spark, line_stream.events_folder(line_root), lines)),
        },
    )


def run_stream_quarantine_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine counts from the sinks after both streams have read what is there."""
    _, line_root = _line_stream(spark, raw_dir, with_mart=False)
    return stream_quarantine(spark, _stock_stream(spark, raw_dir), line_root)
