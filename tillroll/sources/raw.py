"""Raw inputs.

The four source-database tables and the two files are read whole, as text.
``RawTables`` reads them from a folder of Parquet files named ``src_<name>``;
the CSV and JDBC readers cover the other ways the same data arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import FILES, RAW, columns


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select the raw columns of ``name`` in order, as text (ord as bigint)."""
    out = []
    for col_def in RAW[name].split(", "):
        col, typ = col_def.split()
        out.append(F.col(col).cast(typ).alias(col))
    return df.select(*out)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the session has
    task slots (an unsplittable file) evenly over all of them.

    Large inputs are split by the scan itself and pass through unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


class RawTables:
    """The six raw inputs under one folder, each read lazily and whole."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet", spread_small: bool = True):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.spread_small = spread_small

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"src_{name}.{self.file_format}")

    def read(self, name: str) -> DataFrame:
        df = _conform(self.spark.read.format(self.file_format).load(self.path(name)), name)
        return spread(df) if self.spread_small else df

    def is_folder(self, name: str) -> bool:
        """Is the table stored as a folder of part files?  Raises when it is missing."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            raise FileNotFoundError(self.path(name))
        return fs.getFileStatus(path).isDirectory()

    def fingerprint(self) -> tuple:
        """(path, size, modification time) of every file of the six inputs, as
        listed by the Hadoop file system; changes when any input changes."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        out = []
        for name in RAW:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                out.append((name, None))
                continue
            files = fs.listFiles(path, True)
            while files.hasNext():
                status = files.next()
                out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return tuple(sorted(out, key=str))

    def files(self, name: str) -> DataFrame:
        """Delivered files (``receipt`` or ``store``), one row each with the whole content."""
        df = self.spark.read.format(self.file_format).load(self.path(f"{name}_files")).select(*columns(FILES))
        return spread(df) if self.spread_small else df

    def brand(self) -> DataFrame:
        return self.read("brand")

    def category(self) -> DataFrame:
        return self.read("category")

    def product(self) -> DataFrame:
        return self.read("product")

    def stock(self) -> DataFrame:
        return self.read("stock")

    def stores(self) -> DataFrame:
        return self.read("stores")

    def transaction(self) -> DataFrame:
        return self.read("transaction")


# Tokens a spreadsheet export writes for a missing value in the receipt-line file.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "null"]


def read_receipt_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """The receipt-line file: ',' separated, UTF-8, header row, columns by name, all text.

    Empty fields and the usual missing-value tokens are read as NULL.
    """
    df = spark.read.csv(path, header=True, sep=",", encoding="UTF-8", inferSchema=False, enforceSchema=False)
    for token in MISSING_TOKENS[1:]:
        df = df.replace(token, None)
    return _conform(df, "transaction")


def read_store_file(spark: SparkSession, path: str) -> DataFrame:
    """The store file: ';' separated, Windows-1251, header row, all text.

    Spark 4 reads this charset only with ``spark.sql.legacy.javaCharsets``
    on, so the reader turns that setting on for the session when it is off.
    """
    if spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() != "true":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    df = spark.read.csv(path, header=True, sep=";", encoding="windows-1251", inferSchema=False)
    return _conform(df, "stores")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One raw table from the source database, read whole.

    With ``partition_column`` (a numeric column such as ``ord``) and its bounds,
    the read is split into ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return _conform(reader.load(), name)


def raw_columns(name: str) -> list[str]:
    return columns(RAW[name])
