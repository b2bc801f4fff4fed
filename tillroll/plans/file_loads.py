"""Loads of the chain's CSV files into the clean tables of a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import Cleansed
from tillroll.plans.stores import load_stores
from tillroll.plans.transactions import RAW_COLUMNS, clean_transactions
from tillroll.schemas import CLEAN, LINE_ARRIVAL, MALFORMED, columns, struct
from tillroll.session import written
from tillroll.sources.csv_files import parse_csv_files
from tillroll.sources.layers import Warehouse

ARRIVAL = columns(LINE_ARRIVAL)


def _read_records(files: DataFrame, names: list[str], **options) -> tuple[DataFrame, DataFrame]:
    """The well-formed records of all files, and the malformed ones with their file and text."""
    records = written(parse_csv_files(files, names, **options), "records")
    malformed = records.where(F.col("malformed").isNotNull()).withColumnRenamed("malformed", "record")
    return records.where(F.col("malformed").isNull()), malformed.select(columns(MALFORMED))


def receipt_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw receipt lines of all ``files``, each with its file and day of delivery, and the malformed records."""
    return _read_records(files, RAW_COLUMNS)


def clean_receipt_records(records: DataFrame, products: DataFrame, stores: DataFrame) -> Cleansed:
    """Cleanse the receipt lines of :func:`receipt_records` together.

    Clean lines carry delivered_on and file_id of the file that first brought
    them or a copy of them.
    """
    return clean_transactions(records, products, stores, partial(written, purpose="stage"), ARRIVAL)


def load_receipt_files(files: DataFrame, warehouse: Warehouse, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Replace the receipt lines of the warehouse by those of the daily CSV files.

    Writes the clean lines, the rejected lines with their codes, and the
    malformed records.  Returns the clean lines as stored, with file_id and
    delivered_on of the file that first brought each.
    """
    records, malformed = receipt_records(files)
    lines = clean_receipt_records(records, products, stores)
    warehouse.write(lines.clean, "dds", "transaction")
    warehouse.write(lines.errors, "error", "transaction")
    warehouse.write(malformed, "error", "transaction_record")
    stored = struct(f"{CLEAN['transaction']}, {LINE_ARRIVAL}")
    table = warehouse.spark.read.schema(stored).parquet(warehouse.path("dds", "transaction"))
    return table.select(*columns(CLEAN["transaction"]), "file_id", "delivered_on")


def store_file_rows(files: DataFrame) -> tuple[Cleansed, DataFrame]:
    """Check the stores of all store files (``;`` between fields, Windows-1251) together."""
    rows, malformed = _read_records(files, ["pos", "pos_name"], separator=";", encoding="cp1251")
    return load_stores(rows), malformed


def compare_stores(loaded: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per store of either table: pos, pos_name, copy_pos_name and status.

    A store is ``same``, ``changed`` (another name), ``new`` (only loaded) or
    ``gone`` (only in the copy).
    """
    mine = loaded.select("pos", "pos_name", F.lit(True).alias("here"))
    theirs = copy.select("pos", F.col("pos_name").alias("copy_pos_name"), F.lit(True).alias("there"))
    status = (
        F.when(F.col("there").isNull(), "new")
        .when(F.col("here").isNull(), "gone")
        .when(F.col("pos_name").eqNullSafe(F.col("copy_pos_name")), "same")
        .otherwise("changed")
    )
    return mine.join(theirs, "pos", "full").select("pos", "pos_name", "copy_pos_name", status.alias("status"))


def load_store_files(files: DataFrame, warehouse: Warehouse, copy: DataFrame) -> DataFrame:
    """Replace the stores of the warehouse by those of the store files and compare them with ``copy``."""
    stores, malformed = store_file_rows(files)
    warehouse.write(stores.clean, "dds", "stores")
    warehouse.write(stores.errors, "error", "stores")
    warehouse.write(malformed, "error", "stores_record")
    return compare_stores(warehouse.read("dds", "stores"), copy)
