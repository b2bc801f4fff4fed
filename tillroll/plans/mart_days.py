"""The mart stored by day, so that a load replaces only the days it changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import to_day
from tillroll.plans.mart import MART_COLUMNS
from tillroll.schemas import MART, struct
from tillroll.session import TABLE_CODEC
from tillroll.sources.layers import Warehouse

DAY = "mart_day"
COMPARED = [name for name in MART_COLUMNS if name != "load_date"]


def _store(mart: DataFrame, warehouse: Warehouse) -> None:
    """Write the days of ``mart``; days that it does not hold stay as they are."""
    # Ranges over day, time and product give tasks even shares, a busy day among them.
    rows = mart.repartitionByRange(DAY, "date", "product_id")
    writer = rows.write.mode("overwrite").partitionBy(DAY).option("partitionOverwriteMode", "dynamic")
    writer.parquet(warehouse.path("dm", "finalmart"), compression=TABLE_CODEC)


def load_mart_days(mart: DataFrame, warehouse: Warehouse) -> None:
    """First load of the mart table, partitioned by day."""
    _store(mart.withColumn(DAY, to_day("date")), warehouse)


def _stored(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(struct(f"{MART}, {DAY} date")).parquet(warehouse.path("dm", "finalmart"))


def read_mart_days(warehouse: Warehouse) -> DataFrame:
    """The mart rows of all stored days."""
    return _stored(warehouse).where(F.col("date").isNotNull()).select(MART_COLUMNS)


def _day_digests(mart: DataFrame, day: str, name: str) -> DataFrame:
    """Per day the number of rows and two sums of their hashes: equal for equal rows in any order, repeats counted."""
    values = [F.struct(F.lit(seed), *COMPARED) for seed in (1, 2)]
    sums = [F.sum(F.xxhash64(v).cast("decimal(20,0)")) for v in values]
    return mart.where(F.col("date").isNotNull()).groupBy(F.col(day).alias(DAY)).agg(F.struct(F.count("*"), *sums).alias(name))


def refresh_changed_days(mart: DataFrame, warehouse: Warehouse, load_ts: dt.datetime | str) -> DataFrame:
    """Bring the stored mart to the rows of ``mart``, replacing only the days that differ.

    Days are compared as a whole, repeated rows counted and load_date ignored.
    Changed days get all their rows anew, stamped with ``load_ts``; the files of
    other days are not touched.  A day that lost all its rows keeps one row
    without a date, which readers leave out.  Returns the days replaced;
    with the same ``mart`` again there are none.
    """
    by_day = mart.withColumn(DAY, to_day("date"))
    digests = _day_digests(_stored(warehouse), DAY, "old").join(_day_digests(by_day, DAY, "new"), DAY, "full")
    # One row per changed day, taken before anything is written.
    changed = digests.where(~F.col("old").eqNullSafe(F.col("new"))).select(DAY, F.col("new").isNull().alias("emptied")).collect()
    days = warehouse.spark.createDataFrame(changed, f"{DAY} date, emptied boolean")
    if changed:
        stamped = by_day.withColumn("load_date", F.lit(str(load_ts)).cast("timestamp_ntz"))
        kept = stamped.join(F.broadcast(days.where("not emptied").select(DAY)), DAY).select(*MART_COLUMNS, DAY)
        _store(kept.unionByName(days.where("emptied").select(DAY), allowMissingColumns=True), warehouse)
    return days.select(DAY)
