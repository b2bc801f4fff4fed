"""The layered warehouse: clean (dds), quarantine (error), lookup (ref_info) and mart (dm).

Each table is a Parquet folder ``<root>/<layer>/<table>``.  The root should be
shared storage that every executor sees.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import CLEAN, ERROR, ERROR_TYPE_ROWS, ERROR_TYPES, MALFORMED, MART, struct
from tillroll.session import TABLE_CODEC

LAYERS = ("dds", "error", "ref_info", "dm")
# Entities that also arrive as files; their unreadable records have a table each.
FILE_SOURCES = ("stores", "transaction")


def error_types(spark: SparkSession) -> DataFrame:
    """The reason-code lookup table (error_id, error_type)."""
    return spark.createDataFrame(ERROR_TYPE_ROWS, struct(ERROR_TYPES))


class Warehouse:
    """Paths and writes of the four layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return os.path.join(self.root, layer, table)

    def tables(self) -> dict[tuple[str, str], str]:
        """Every table of the warehouse with its schema."""
        out = {}
        for name, ddl in CLEAN.items():
            out[("dds", name)] = ddl
            out[("error", name)] = ERROR[name]
        for name in FILE_SOURCES:
            out[("error", f"{name}_record")] = MALFORMED
        out[("ref_info", "error_types")] = ERROR_TYPES
        out[("dm", "finalmart")] = MART
        return out

    def create_layers(self) -> None:
        """(Re)create every table empty, with its schema, and seed the reason codes."""
        for (layer, table), ddl in self.tables().items():
            self.spark.createDataFrame([], struct(ddl)).write.mode("overwrite").parquet(self.path(layer, table))
        self.write(error_types(self.spark), "ref_info", "error_types")

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> None:
        df.write.mode(mode).parquet(self.path(layer, table), compression=TABLE_CODEC)

    def read(self, layer: str, table: str) -> DataFrame:
        ddl = self.tables()[(layer, table)]
        return self.spark.read.schema(struct(ddl)).parquet(self.path(layer, table))


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to a database table over JDBC, in batches of ``batch_size``
    rows from at most ``num_partitions`` parallel connections."""
    writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
