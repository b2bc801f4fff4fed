"""Whole refresh of the warehouse and incremental loads of the mart."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import Cleansed
from tillroll.plans.brands import clean_brands
from tillroll.plans.categories import clean_categories
from tillroll.plans.mart import build_mart, not_yet_loaded
from tillroll.plans.products import clean_products
from tillroll.plans.stock import clean_stock
from tillroll.plans.stores import load_stores
from tillroll.plans.transactions import clean_transactions
from tillroll.session import written
from tillroll.sources.layers import Warehouse
from tillroll.sources.raw import RawTables

# Start of the period an incremental load appends by default.
APPEND_CUTOFF = "2023-07-01 00:00:00"


def _write_pair(warehouse: Warehouse, entity: str, result: Cleansed) -> None:
    warehouse.write(result.clean, "dds", entity)
    warehouse.write(result.errors, "error", entity)


def refresh_warehouse(raw: RawTables, warehouse: Warehouse, load_ts: dt.datetime | str | None = None) -> DataFrame:
    """Recreate every layer, cleanse the six inputs in dependency order, write
    each clean and quarantine table, then rebuild the mart.

    Each job reads its parents from the tables already written, so every
    stage starts from stored data and a failure leaves the earlier tables in
    place.  Returns the mart as written.
    """
    warehouse.create_layers()
    _write_pair(warehouse, "brand", clean_brands(raw.brand()))
    _write_pair(warehouse, "category", clean_categories(raw.category(), raw.brand()))
    _write_pair(warehouse, "stores", load_stores(raw.stores()))
    _write_pair(
        warehouse,
        "product",
        clean_products(raw.product(), warehouse.read("dds", "category"), warehouse.read("dds", "brand")),
    )
    stage = partial(written, purpose="refresh")
    products = warehouse.read("dds", "product")
    _write_pair(warehouse, "stock", clean_stock(raw.stock(), products, stage=stage))
    lines = clean_transactions(raw.transaction(), products, warehouse.read("dds", "stores"), stage=stage)
    _write_pair(warehouse, "transaction", lines)
    return rebuild_mart(warehouse, load_ts)


def rebuild_mart(warehouse: Warehouse, load_ts: dt.datetime | str | None = None) -> DataFrame:
    """Replace the mart by one built from the clean tables of the warehouse; raw inputs are not read."""
    parents = ("transaction", "product", "category", "brand", "stores", "stock")
    warehouse.write(build_mart(*(warehouse.read("dds", name) for name in parents), load_ts), "dm", "finalmart")
    return warehouse.read("dm", "finalmart")


def append_mart(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append the rows of ``batch`` whose (date, product_id, pos_name) the mart
    table does not hold yet; rerunning with the same batch appends nothing.
    Returns the mart's content after the load."""
    target = warehouse.read("dm", "finalmart")
    warehouse.write(not_yet_loaded(batch, target), "dm", "finalmart", mode="append")
    return warehouse.read("dm", "finalmart")


def load_mart_before(warehouse: Warehouse, mart: DataFrame, cutoff: str = APPEND_CUTOFF) -> None:
    """Full load of the mart table with the rows dated before ``cutoff``."""
    warehouse.write(mart.where(F.col("date") < F.lit(cutoff).cast("timestamp_ntz")), "dm", "finalmart")
