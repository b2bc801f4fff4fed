"""Readers of the raw inputs: the receipt-line CSV, the Windows-1251 store file and JDBC."""

import os

from pyspark.sql import functions as F

from tillroll.sources import RawTables, read_jdbc_table, read_receipt_lines_csv, read_store_file, write_jdbc_table
from tillroll.plans.brands import clean_brands
from support import rows


def test_receipt_line_csv_round_trip(spark, data_root, scratch_dir):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001")).transaction()
    path = os.path.join(scratch_dir, "receipt-lines")
    raw.write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)
    back = read_receipt_lines_csv(spark, path)
    assert back.columns == raw.columns
    # CSV cannot tell an empty field from a missing one: both come back as NULL.
    expected = raw.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    assert rows(back.collect()) == rows(expected.collect())


def test_store_file_in_windows_1251(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "stores-cp1251")
    os.makedirs(folder, exist_ok=True)
    # A made-up store file as the chain sends it: ';'-separated, Windows-1251.
    text = "pos;pos_name\nМагазин 1;ТЦ Радуга\nМагазин 2;Озёрная 2\n"
    with open(os.path.join(folder, "stores.csv"), "wb") as handle:
        handle.write(text.encode("cp1251"))
    back = read_store_file(spark, folder)
    assert rows(back.collect()) == rows([("Магазин 1", "ТЦ Радуга"), ("Магазин 2", "Озёрная 2")])


def test_jdbc_read_in_parallel_ranges(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001")).brand()
    url = "jdbc:derby:memory:tillroll_raw;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    raw.write.mode("overwrite").jdbc(url, "SRC_BRAND", properties=props)
    back = read_jdbc_table(
        spark, url, "SRC_BRAND", "brand", props, partition_column="ord", lower_bound=0, upper_bound=100, num_partitions=3
    )
    assert back.rdd.getNumPartitions() == 3
    assert rows(back.collect()) == rows(raw.collect())


def test_clean_table_to_jdbc(spark, data_root):
    clean = clean_brands(RawTables(spark, os.path.join(data_root, "sf0.001")).brand()).clean
    url = "jdbc:derby:memory:tillroll_dds;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc_table(clean, url, "DDS_BRAND", props, mode="overwrite", num_partitions=2)
    back = spark.read.jdbc(url, "DDS_BRAND", properties=props)
    assert rows(back.collect()) == rows(clean.collect())
