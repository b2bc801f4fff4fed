"""The clean layer derived from the raw inputs, job by job in dependency order."""

from __future__ import annotations

import datetime as dt
import threading
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import Cleansed
from tillroll.plans.brands import clean_brands
from tillroll.plans.categories import clean_categories
from tillroll.plans.mart import build_mart
from tillroll.plans.products import clean_products
from tillroll.plans.stock import clean_stock
from tillroll.plans.stores import load_stores
from tillroll.plans.transactions import clean_transactions
from tillroll.schemas import CLEAN, struct
from tillroll.session import TABLE_CODEC, run_folder, written
from tillroll.sources.layers import Warehouse, error_types
from tillroll.sources.raw import RawTables

# Entity: (its cleansing job, its stored clean table), as attributes of CleanLayer.
ENTITIES = {
    "brand": ("brands", "brand_table"),
    "category": ("categories", "category_table"),
    "stores": ("stores", "store_table"),
    "product": ("products", "product_table"),
    "stock": ("stock", "stock_table"),
    "transaction": ("transactions", "transaction_table"),
}

_SHARED_LOCK = threading.Lock()


class CleanLayer:
    """Every cleansing job over one set of raw inputs, and the tables they write.

    The tables go to a warehouse in a new folder under the session's checkpoint
    folder, each when it is first needed.

    Brands, categories and stores depend on raw inputs only; products on the
    clean categories and brands; stock and receipt lines on the clean products
    (and lines on the clean stores).
    """

    def __init__(self, raw: RawTables, stage_parents: bool = True):
        self.raw = raw
        self.stage_parents = stage_parents
        self._errors: dict[str, DataFrame] = {}
        self._mart: tuple[str, DataFrame] | None = None

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.raw.spark, run_folder(self.raw.spark, "warehouse"))

    def _store(
        self, df: DataFrame, layer: str, table: str, partition_by: str | None = None, within: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write a table of the warehouse and read it back, cutting its lineage.

        The table replaces what the warehouse held under its name.  Later
        plans start from stored data with known size instead of repeating the
        parent's cleansing, and a lost executor never forces it to rerun.

        With ``partition_by``, rows are first range-partitioned on that column
        and ``within``: tasks get balanced, contiguous slices, so each writes
        few folders and no single task holds a whole partition value.
        """
        if not self.stage_parents:
            return df
        path = self.warehouse.path(layer, table)
        writer = df.write.mode("overwrite")
        if partition_by is not None:
            writer = df.repartitionByRange(partition_by, *within).write.mode("overwrite").partitionBy(partition_by)
        writer.parquet(path, compression=TABLE_CODEC)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _stage(self, df: DataFrame) -> DataFrame:
        """Write a frame that feeds several branches of a job, so that none recomputes it."""
        return written(df, "stage") if self.stage_parents else df

    def load(self, entity: str) -> Cleansed:
        """The clean and the quarantine table of an entity, written to the warehouse and read from it."""
        clean = getattr(self, ENTITIES[entity][1]).select(struct(CLEAN[entity]).names)
        return Cleansed(clean, self.error_table(entity))

    def error_table(self, entity: str) -> DataFrame:
        if entity not in self._errors:
            job = getattr(self, ENTITIES[entity][0])
            self._errors[entity] = self._store(job.errors, "error", entity)
        return self._errors[entity]

    _shared: dict[tuple, "CleanLayer"] = {}

    @classmethod
    def shared(cls, raw: RawTables) -> "CleanLayer":
        """The session's clean layer for these raw files, staged once and reused
        by every job while the files are unchanged (same paths, sizes and
        modification times)."""
        key = (id(raw.spark), raw.root, raw.fingerprint())
        with _SHARED_LOCK:
            layer = cls._shared.get(key)
            if layer is None:
                layer = cls._shared[key] = cls(raw)
            return layer

    @cached_property
    def brands(self) -> Cleansed:
        return clean_brands(self.raw.brand())

    @cached_property
    def categories(self) -> Cleansed:
        return clean_categories(self.raw.category(), self.raw.brand())

    @cached_property
    def stores(self) -> Cleansed:
        return load_stores(self.raw.stores())

    @cached_property
    def brand_table(self) -> DataFrame:
        return self._store(self.brands.clean, "dds", "brand")

    @cached_property
    def category_table(self) -> DataFrame:
        return self._store(self.categories.clean, "dds", "category")

    @cached_property
    def store_table(self) -> DataFrame:
        return self._store(self.stores.clean, "dds", "stores")

    @cached_property
    def products(self) -> Cleansed:
        return clean_products(self.raw.product(), self.category_table, self.brand_table)

    @cached_property
    def product_table(self) -> DataFrame:
        return self._store(self.products.clean, "dds", "product")

    @cached_property
    def stock(self) -> Cleansed:
        return clean_stock(self.raw.stock(), self.product_table, stage=self._stage)

    @cached_property
    def stock_table(self) -> DataFrame:
        """Clean stock, stored partitioned by day (``available_day``), so a join on
        the day reads only the days its other side holds."""
        by_day = self.stock.clean.withColumn("available_day", F.to_date("available_on"))
        return self._store(by_day, "dds", "stock", partition_by="available_day", within=("product_id", "pos"))

    @cached_property
    def transactions(self) -> Cleansed:
        return clean_transactions(self.raw.transaction(), self.product_table, self.store_table, stage=self._stage)

    def loaded_warehouse(self) -> Warehouse:
        """The warehouse with all clean, quarantine and code tables written."""
        self.load_all()
        self.warehouse.write(error_types(self.raw.spark), "ref_info", "error_types")
        return self.warehouse

    def load_all(self) -> dict[str, Cleansed]:
        return {entity: self.load(entity) for entity in ENTITIES}

    @cached_property
    def transaction_table(self) -> DataFrame:
        return self._store(self.transactions.clean, "dds", "transaction")

    def lines_at_stores(self) -> DataFrame:
        """Clean receipt lines whose store is in the clean store table."""
        return self.transaction_table.join(self.store_table.select("pos"), "pos", "left_semi")

    def mart_table(self, load_ts: dt.datetime | str) -> DataFrame:
        """The mart table, shared by the reports.  A load with another ``load_ts`` replaces it."""
        if self._mart is None or self._mart[0] != str(load_ts):
            self._mart = str(load_ts), self._store(self.mart(load_ts), "dm", "finalmart")
        return self._mart[1]

    def mart(self, load_ts: dt.datetime | str | None = None) -> DataFrame:
        return self.mart_of(self.transaction_table, load_ts)

    def mart_of(self, lines: DataFrame, load_ts: dt.datetime | str | None = None) -> DataFrame:
        """The mart of the given clean receipt lines."""
        return build_mart(
            lines,
            self.product_table,
            self.category_table,
            self.brand_table,
            self.store_table,
            self.stock_table,
            load_ts,
        )
