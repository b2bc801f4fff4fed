"""Product classes, age of the stock and the revenue bridge.  All goods and receipts are made up for the tests."""

import datetime as dt
from decimal import Decimal

from tillroll.plans.assortment import abc_xyz_classes, stock_age_and_value
from tillroll.plans.revenue_bridge import product_faults, revenue_bridge
from tillroll.schemas import CLEAN, ERROR, MART, RAW


def day(number):
    return dt.datetime(2023, 1, 2) + dt.timedelta(days=number)


def line(product, number, units, price="1.00", kind="BUY", receipt="r"):
    time = None if number is None else day(number)
    return (f"{receipt}{number}", product, "S1", time, units, Decimal(price), Decimal(price), kind)


def test_classes_hold_at_their_borders(spark):
    # Four weeks.  Revenue 80, 15, 4 and 1 of 100: a product exactly on a border falls into the next class.
    lines = [line(1, 7 * week, 20) for week in range(4)]
    lines += [line(2, 0, 5), line(2, 7, 5), line(2, 14, 5)]
    lines += [line(3, 0, 2), line(3, 7, 2), line(4, 21, 1)]
    lines += [line(1, 1, 500, kind="RETURN"), line(2, None, 500), line(5, 2, 0, kind=None)]
    products = spark.createDataFrame([(p, f"P{p}", "K", p, 1) for p in (1, 2, 4)], CLEAN["product"])
    table = spark.createDataFrame(lines, CLEAN["transaction"])
    found = {r.product_id: r for r in abc_xyz_classes(table, products).collect()}
    assert {p: r.abc + r.xyz for p, r in found.items()} == {1: "AX", 2: "BY", 3: "CY", 4: "CZ", 5: "CZ"}
    # Sales in two of four weeks vary by exactly the mean.
    assert found[3].cv == 1.0 and found[5].cv is None and found[3].name_short is None
    assert abc_xyz_classes(table.limit(0), products).count() == 0


def test_goods_leave_oldest_first(spark):
    def snapshot(number, units, cost, product=1):
        return (day(number), product, "S1", Decimal(units), None if cost is None else Decimal(cost))

    stock = [snapshot(0, 10, "2.00"), snapshot(5, 16, "3.00"), snapshot(9, 13, None), snapshot(3, 0, "1.00", product=2)]
    # Sold 4, so 10 came on day 5; then 5 sold and 3 returned, so 2 net left and one more is missing.
    lines = [line(1, 1, 4), line(1, 6, 5), line(1, 7, 3, kind="RETURN")]
    stores = spark.createDataFrame([("S1", "Store")], CLEAN["stores"])
    found = stock_age_and_value(
        spark.createDataFrame(lines, CLEAN["transaction"]), spark.createDataFrame(stock, CLEAN["stock"]), stores
    ).orderBy("received_on")
    assert [tuple(r) for r in found.collect()] == [
        (1, "S1", day(0).date(), 3, 9, Decimal("2.00"), Decimal("6.00")),
        (1, "S1", day(5).date(), 10, 4, Decimal("3.00"), Decimal("30.00")),
    ]


def test_bridge_names_the_fault_of_every_lost_line(spark):
    raw = [
        ("1", "A", "K", None, "1", 1),
        ("2", "B", "K", None, "1000", 2),
        ("3", "C", "gone", None, "1", 3),
        ("4", "A", "K", None, "1", 4),
    ]
    codes = [("2", "B", "K", "2", "1000", code) for code in ("inc_val", "dup_val", "inc_vlim", "inc_val")]
    categories = spark.createDataFrame([("K", "Name")], CLEAN["category"])
    faults = product_faults(spark.createDataFrame(raw, RAW["product"]), spark.createDataFrame(codes, ERROR["product"]), categories)

    def error(product, code, quantity="2", price="1.25"):
        return ("r", product, "S1", None, quantity, price, price, "BUY", code)

    errors = [error(product, "missing") for product in ("1", "2", "2", "3", "4", "5")]
    errors += [error("1", "inc_val", price="x"), error("1", "inc_val", quantity="9" * 19, price="9" * 19), error(None, "inc_val")]
    mart = [(day(0), 1, "A", "Name", None, "Store", 1, 1, None, Decimal(5), Decimal(5), None, day(0))]
    lines = [line(1, 0, 1), line(1, 1, 3), line(1, None, 4)]
    found = revenue_bridge(
        spark.createDataFrame(mart, MART),
        spark.createDataFrame(lines, CLEAN["transaction"]),
        spark.createDataFrame(errors, ERROR["transaction"]),
        spark.createDataFrame([(day(0), 1, "S1", Decimal(1), None)], CLEAN["stock"]),
        spark.createDataFrame([(1, "A", "K", 1, 1)], CLEAN["product"]),
        faults,
    )
    assert {(r.entity, r.reason): (r.n_lines, float(r.revenue)) for r in found.collect()} == {
        ("mart", "reported"): (1, 5.0),
        ("stock", "no_stock"): (1, 3.0),
        ("stock", "no_time"): (1, 4.0),
        ("stores", "missing"): (1, 2.5),
        ("product", "dup_val,inc_val"): (2, 5.0),
        ("product", "category"): (1, 2.5),
        ("product", "copy"): (1, 2.5),
        ("product", "unknown"): (1, 2.5),
        ("transaction", "inc_val"): (3, 2.5),
    }
