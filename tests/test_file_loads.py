"""Loads of CSV files and of changed mart days.  All files, stores and sales are made up for the tests."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.plans import file_loads
from tillroll.plans.file_loads import load_receipt_files, load_store_files
from tillroll.plans.mart_days import load_mart_days, read_mart_days, refresh_changed_days
from tillroll.schemas import CLEAN, FILES, MART
from tillroll.sources import Warehouse

HEADER = "transaction_id,product_id,pos,recorded_on,quantity,price,price_full,order_type_id"


@pytest.fixture
def warehouse(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, uuid.uuid4().hex))


def files(spark, contents, encoding="utf-8"):
    """(file_id, day of May, text) triples as delivered files."""
    rows = [(i, dt.date(2023, 5, day), f"{i}.csv", bytearray(text.encode(encoding))) for i, day, text in contents]
    return spark.createDataFrame(rows, FILES)


def test_receipt_files(spark, warehouse):
    products = spark.createDataFrame([(1, "MILK", "K1", None, 5), (2, "BREAD", "K1", None, 5)], CLEAN["product"])
    stores = spark.createDataFrame([("S1", "Main street")], CLEAN["stores"])
    delivered = files(spark, [
        (3, 2, f"{HEADER}\n0001,1,S1,2023-05-01 10:00:00,2,10.0,10.00,BUY\n0002,1,S9,2023-05-01 11:00:00,1,1,1,BUY\n"),
        (2, 3, f"{HEADER}\n0001,1,S1,2023-05-01 10:00:00,2.0,10.00,10,BUY\n0001,1,S1,2023-05-01\n"),
        # Another column order, quotes and line ends; the same day as file 3 but a lower number.
        (1, 2, '"pos","price","price_full","quantity","product_id","recorded_on","order_type_id","transaction_id"\r\n'
               '"S1","10","10","2","1","2023-05-01 10:00:00","BUY","0001"\r\n"S1","7.5","8","1","2","","NA","0003"\r\n'),
    ])
    clean = load_receipt_files(delivered, warehouse, products, stores).orderBy("transaction_id").collect()
    ten = Decimal("10.00")
    assert [tuple(r) for r in clean] == [
        ("0001", 1, "S1", dt.datetime(2023, 5, 1, 10), 2, ten, ten, "BUY", 1, dt.date(2023, 5, 2)),
        ("0003", 2, "S1", None, 1, Decimal("7.50"), Decimal("8.00"), "NA", 1, dt.date(2023, 5, 2)),
    ]
    assert [(r.transaction_id, r.transaction_error_type) for r in warehouse.read("error", "transaction").collect()] == [("0002", "missing")]
    assert [tuple(r) for r in warehouse.read("error", "transaction_record").collect()] == [
        (2, "2.csv", dt.date(2023, 5, 3), "0001,1,S1,2023-05-01")
    ]


def test_changed_days_take_the_files_apart_once(spark, data_root, monkeypatch):
    parsed = []
    parse = file_loads.parse_csv_files
    monkeypatch.setattr(file_loads, "parse_csv_files", lambda *args, **options: parsed.append(1) or parse(*args, **options))
    loads = jobs.run_refresh_changed_mart_days(spark, os.path.join(data_root, "sf0.001")).groupBy("load_date").count().collect()
    assert len(loads) == 2
    assert len(parsed) == 1


def test_store_file_statuses(spark, warehouse):
    text = 'pos;pos_name\r\nS1;Main street\r\nS2;"Mall; ""East"""\r\nS4;New\r\nS5;\r\nS6;Twice\r\nS6;Again\r\nS7;a;b\r\n'
    copy = spark.createDataFrame([("S1", "Main street"), ("S2", "Mall; East"), ("S3", "Closed")], CLEAN["stores"])
    found = load_store_files(files(spark, [(1, 1, text)], "cp1251"), warehouse, copy)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("S1", "Main street", "Main street", "same"),
        ("S2", 'Mall; "East"', "Mall; East", "changed"),
        ("S3", None, "Closed", "gone"),
        ("S4", "New", None, "new"),
    ]
    errors = sorted((r.pos, r.stores_error_type) for r in warehouse.read("error", "stores").collect())
    assert errors == [("S5", "empty"), ("S6", "dup_idx"), ("S6", "dup_idx")]
    assert [r.record for r in warehouse.read("error", "stores_record").collect()] == ["S7;a;b"]


def test_only_changed_days_are_replaced(spark, warehouse):
    def mart(sales, load):
        """(day, product, units) triples as mart rows."""
        rows = [(dt.datetime(2023, 5, d, 9), p, "X", None, None, "Main", n, 5, None, None, None, None, load) for d, p, n in sales]
        return spark.createDataFrame(rows, MART)

    def part_files():
        return {
            (os.path.basename(folder), name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(warehouse.path("dm", "finalmart"))
            for name in names
            if name.endswith(".parquet")
        }

    first, second = dt.datetime(2023, 6, 1), dt.datetime(2023, 7, 1)
    old = [(1, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 1), (4, 2, 1)]
    load_mart_days(mart(old, first), warehouse)
    before = part_files()
    # Day 1 loses one of two equal rows, day 3 all its rows, day 5 is new; days 2 and 4 stay.
    new = [(1, 1, 2), (2, 1, 1), (4, 2, 1), (5, 1, 9)]
    changed = refresh_changed_days(mart(new, second), warehouse, second)
    assert sorted(r[0].day for r in changed.collect()) == [1, 3, 5]
    assert sorted((r.date.day, r.product_id, r.quantity, r.load_date) for r in read_mart_days(warehouse).collect()) == [
        (1, 1, 2, second), (2, 1, 1, first), (4, 2, 1, first), (5, 1, 9, second),
    ]
    after = part_files()
    kept = {key: time for key, time in before.items() if key[0] in ("mart_day=2023-05-02", "mart_day=2023-05-04")}
    assert kept and kept.items() <= after.items()
    assert refresh_changed_days(mart(new, second), warehouse, "2023-08-01").count() == 0
    assert part_files() == after
