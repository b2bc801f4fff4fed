"""Hand-built rows aimed at each cleansing rule, with the expected clean and quarantine rows.

All rows here are made up for the tests.
"""

from decimal import Decimal
import datetime as dt

from tillroll.plans.analytics import above_list_price_sales
from tillroll.plans.brands import clean_brands
from tillroll.plans.categories import clean_categories
from tillroll.plans.products import clean_products
from tillroll.plans.stock import clean_stock
from tillroll.plans.stores import load_stores
from tillroll.plans.transactions import clean_transactions
from tillroll.schemas import CLEAN, RAW
from support import rows


def frame(spark, name, data):
    return spark.createDataFrame(data, RAW[name])


def test_brands(spark):
    raw = frame(spark, "brand", [
        ("10", "Alpha", 1), ("11", "Alpha", 2),          # repeated name: the first row wins
        ("TEVA", "5", 3), ("1000", "NO BRAND", 4),       # placeholders: misc
        ("2989", "Old", 5),                               # retired: dropped silently
        ("abc", "Beta", 6), ("99999999999", "Eps", 9),   # not a 32-bit integer: inc_val
        ("12", "Gamma", 7), ("12", "Delta", 8),           # one id, two rows: dup_idx
        ("13", None, 10), ("14", "Z" * 256, 11), ("012", "Zeta", 12),
    ])
    out = clean_brands(raw)
    assert rows(out.clean.collect()) == rows([(10, "Alpha"), (13, None)])
    errors = rows(out.errors.collect())
    assert errors[("012", "Zeta", "dup_idx")] == 1 and errors[("12", "Gamma", "dup_idx")] == 1
    assert errors[("TEVA", "5", "misc")] == 1 and errors[("1000", "NO BRAND", "misc")] == 1
    assert errors[("abc", "Beta", "inc_val")] == 1 and errors[("99999999999", "Eps", "inc_val")] == 1
    assert errors[("14", "Z" * 256, "inc_val")] == 1
    assert ("2989", "Old", "misc") not in errors


def test_brand_ids_compare_as_integers(spark):
    raw = frame(spark, "brand", [("12", "Gamma", 1), ("012", "Zeta", 2)])
    out = clean_brands(raw)
    assert out.clean.count() == 0
    assert rows(out.errors.collect()) == rows([("12", "Gamma", "dup_idx"), ("012", "Zeta", "dup_idx")])


def test_categories(spark):
    brands = frame(spark, "brand", [("1", "ALPHA", 1), ("2", "Сыр ", 2)])
    raw = frame(spark, "category", [
        ("K1", "Молоко", 1), ("K2", "Молоко", 2),             # repeated name
        ("K3", "Хлеб?", 3), ("K3", "Хлебцы", 4),              # garbled name drops the whole id
        ("K4", "Milk", 5), ("K6", "Я", 7),                    # no Cyrillic letter followed by another character
        ("K7", "alpha", 8),                                   # a brand name in another case (and Latin)
        ("K8", "НЕ ИСПОЛЬЗУЕМ", 9), ("K8", "Сыры", 10),        # retired id
        ("431", "Значение1", 11),                              # deny list
        ("K9", None, 12),                                      # null name
        ("K10", "Чай", 13), ("K10", "Кофе", 14),               # one id, two names
        ("K11", "Сыр", 15),                                    # brand 'Сыр ' has a trailing space: no match
        ("K12", "Яблоки", 16),
    ])
    out = clean_categories(raw, brands)
    assert rows(out.clean.collect()) == rows([("K1", "Молоко"), ("K11", "Сыр"), ("K12", "Яблоки")])
    assert rows(out.errors.collect()) == rows([
        ("K4", "Milk", "misc"), ("K6", "Я", "misc"), ("K7", "alpha", "misc"),
        ("431", "Значение1", "inc_val"), ("K9", None, "empty"),
        ("K10", "Чай", "dup_idx"), ("K10", "Кофе", "dup_idx"),
    ])


def test_products(spark):
    cats = spark.createDataFrame([("C1", "Хлеб")], CLEAN["category"])
    brands = spark.createDataFrame([(5, "B")], CLEAN["brand"])
    name40 = "ХЛЕБ " + "Б" * 35
    raw = frame(spark, "product", [
        ("100", "ХЛЕБ БЕЛЫЙ", "C1", "", "5", 1),
        ("101", "ХЛЕБ БЕЛЫЙ", "C1", "", "5", 2),               # same values under a second id: collapsed
        ("102", name40, "C1", "", "5", 3),                    # 40 characters: warning, still clean
        ("103", "БАТОН", "C1", "", "1000", 4),                 # no brand: rejected with its whole id
        ("103", "БАТОН 2", "C1", "", "5", 5),
        ("24597873", "батон", "C1", "", "5", 6),               # lower-case start on a new id
        ("200", "СУШКИ", "C1", "", "5", 7), ("201", "СУШКИ", "C2", "", "5", 8),  # shared name
        ("300", "ПРЯНИК", "C9", "", "5", 9),                  # category not clean: dropped
        ("н/д", "КЕКС", "C1", "", "5", 10),                   # not an integer id
        ("400", None, "C1", "", "5", 11),                      # null name
        ("401", "ВАФЛИ", "C1", "", "7", 12),                   # unknown brand
        ("402", "РУЛЕТ", "C1", "", "5", 13), ("0402", "РУЛЕТ 2", "C1", "", "5", 14),  # one id as an integer
    ])
    out = clean_products(raw, cats, brands)
    assert rows(out.clean.collect()) == rows([
        (100, "ХЛЕБ БЕЛЫЙ", "C1", 100, 5), (102, name40, "C1", 102, 5),
    ])
    assert rows(out.errors.collect()) == rows([
        ("102", name40, "C1", "102", "5", "inc_vlim"),
        ("103", "БАТОН", "C1", "103", "1000", "inc_val"),
        ("24597873", "батон", "C1", "24597873", "5", "inc_val"),
        ("200", "СУШКИ", "C1", "200", "5", "dup_val"), ("201", "СУШКИ", "C2", "201", "5", "dup_val"),
        ("н/д", "КЕКС", "C1", "н/д", "5", "inc_val"),
        ("400", None, "C1", "400", "5", "empty"),
        ("401", "ВАФЛИ", "C1", "401", "7", "missing"),
        ("402", "РУЛЕТ", "C1", "402", "5", "dup_idx"), ("0402", "РУЛЕТ 2", "C1", "0402", "5", "dup_idx"),
    ])


def test_stores(spark):
    raw = frame(spark, "stores", [
        ("Магазин 1", "Центр"), ("Магазин 7", "А"), ("Магазин 7", "Б"), ("Склад 1", None), ("X" * 151, "Y"),
    ])
    out = load_stores(raw)
    assert rows(out.clean.collect()) == rows([("Магазин 1", "Центр")])
    assert rows(out.errors.collect()) == rows([
        ("Магазин 7", "А", "dup_idx"), ("Магазин 7", "Б", "dup_idx"),
        ("Склад 1", None, "empty"), ("X" * 151, "Y", "inc_val"),
    ])


def test_stock(spark):
    products = spark.createDataFrame([(1, "A", "C1", 1, 5), (2, "B", "C1", 2, 5)], CLEAN["product"])
    raw = frame(spark, "stock", [
        ("44927", "1", "Магазин 1", "10.9", "5.00", 1),
        ("44927", "1", "Магазин 1", "10.9", "5.00", 2),      # exact copy
        ("44927", "1", "Магазин 1", "4.9", None, 3),         # same key: merged, quantities truncated
        ("44928", "1", "Магазин 1", "3", None, 4),
        ("44928", "1", "Магазин 1", "2", "7.50", 5),         # first non-null cost wins
        ("44929", "1", "Магазин 1", "+3", "1.00", 6),         # '+3' <= '0' as text: inc_val
        ("44929", "1", "Магазин 1", "5", "1.00", 7),          # shares the key: evicted without a code
        ("н/д", "1", "Магазин 1", "5", "1.00", 8),            # day not a number
        ("44930", "1", "Склад 1", "0.0", "1.00", 9),          # off-pattern store ('0.0' passes)
        ("44931", "9", "Магазин 2", "5", "1.00", 10),         # unknown product: missing
        ("44931", "2", "Магазин 2", None, "1.00", 11),        # null quantity: empty
        ("44932", "2", "Магазин 2", "5", "1.005", 12),        # three decimals: inc_val
        ("44933", "2", "Магазин 2", "", "", 13),              # blanks: empty and inc_val
        ("59", "2", "Магазин 3", "1", "1.00", 14),            # before day 60: one day later
    ])
    out = clean_stock(raw, products)
    day = lambda s: dt.datetime.fromisoformat(s)
    assert rows(out.clean.collect()) == rows([
        (day("2023-01-01"), 1, "Магазин 1", Decimal("14"), Decimal("5.00")),
        (day("2023-01-02"), 1, "Магазин 1", Decimal("5"), Decimal("7.50")),
        (day("1900-02-28"), 2, "Магазин 3", Decimal("1"), Decimal("1.00")),
    ])
    assert rows(out.errors.collect()) == rows([
        ("2023-01-03", "1", "Магазин 1", "+3", "1.00", "inc_val"),
        ("н/д", "1", "Магазин 1", "5", "1.00", "inc_val"),
        ("2023-01-04", "1", "Склад 1", "0.0", "1.00", "inc_val"),
        ("2023-01-05", "9", "Магазин 2", "5", "1.00", "missing"),
        ("2023-01-05", "2", "Магазин 2", None, "1.00", "empty"),
        ("2023-01-06", "2", "Магазин 2", "5", "1.005", "inc_val"),
        ("2023-01-07", "2", "Магазин 2", "", "", "empty"),
        ("2023-01-07", "2", "Магазин 2", "", "", "inc_val"),
    ])


def test_transactions(spark):
    products = spark.createDataFrame([(1, "A", "C1", 1, 5), (2, "B", "C1", 2, 5)], CLEAN["product"])
    stores = spark.createDataFrame([("Магазин 1", "Центр")], CLEAN["stores"])
    t = "2023-03-01 10:00:00"
    raw = frame(spark, "transaction", [
        ("000000000001", "1", "Магазин 1", t, "1.5", "171.0", "200.00", "BUY"),
        ("000000000001", "1", "Магазин 1", t, "1.50", "171.00", "200", "BUY"),   # same after parsing
        ("000000000002", "1", None, t, "1", "1", "1", "BUY"),                     # no store
        ("000000000003", "н/д", "Магазин 1", t, "1", "1", "1", "BUY"),            # id not an integer
        ("000000000004", "9", "Магазин 1", t, "1", "1", "1", "BUY"),              # unknown product
        ("000000000005", "2", "Магазин 1", "2023-02-30 10:00:00", "1", "1", "1", "BUY"),  # no such day
        ("000000000006", "2", "Магазин 1", t, None, "1", "1", "BUY"),             # no quantity
        ("000000000007", "2", "Магазин 14", t, "1", "1", "1", "BUY"),             # unknown store
        ("000000000008", "2", "Магазин 1", t, "1", "1", "1", "BUY"),
        ("000000000008", "2", "Магазин 1", t, "2", "1", "1", "BUY"),              # same key, other quantity
        ("000000000009", "2", "Магазин 1", None, "0.25", "0.125", "0.125", None),
    ])
    out = clean_transactions(raw, products, stores)
    ts = dt.datetime.fromisoformat(t)
    assert rows(out.clean.collect()) == rows([
        ("000000000001", 1, "Магазин 1", ts, 2, Decimal("171.00"), Decimal("200.00"), "BUY"),
        ("000000000009", 2, "Магазин 1", None, 0, Decimal("0.13"), Decimal("0.13"), None),
    ])
    codes = {(r[0], r[8]) for r in out.errors.collect()}
    assert codes == {
        ("000000000002", "empty"), ("000000000003", "inc_val"), ("000000000004", "missing"),
        ("000000000005", "inc_val"), ("000000000006", "empty"), ("000000000007", "missing"),
        ("000000000008", "dup_idx"),
    }
    assert out.errors.count() == 8


def test_stock_key_too_large_to_merge_is_quarantined(spark):
    products = spark.createDataFrame([(1, "A", "C1", 1, 5)], CLEAN["product"])
    raw = frame(spark, "stock", [
        ("44927", "1", "Магазин 1", "60000", "1.00", 1),
        ("44927", "1", "Магазин 1", "50000", "1.00", 2),   # together 110000: does not fit decimal(10,5)
        ("44928", "1", "Магазин 1", "7", "1.00", 3),
    ])
    out = clean_stock(raw, products)
    assert [r["available_quantity"] for r in out.clean.collect()] == [Decimal("7")]
    assert rows(out.errors.collect()) == rows([
        ("2023-01-01", "1", "Магазин 1", "60000", "1.00", "inc_val"),
        ("2023-01-01", "1", "Магазин 1", "50000", "1.00", "inc_val"),
    ])


def test_malformed_day_evicts_no_valid_row(spark):
    products = spark.createDataFrame([(10000001, "Tea", "K1", 1, 5)], CLEAN["product"])
    raw = frame(spark, "stock", [
        ("44927", "10000001", "Магазин 1", "3", "2.00", 1),
        ("2023-01-01", "10000001", "Магазин 1", "4", "2.00", 2),  # no day number, though it names the same day
    ])
    out = clean_stock(raw, products)
    assert [(r.available_on.day, int(r.available_quantity)) for r in out.clean.collect()] == [(1, 3)]
    assert [r.stock_error_type for r in out.errors.collect()] == ["inc_val"]


def test_id_with_a_final_newline_is_malformed(spark):
    out = clean_brands(frame(spark, "brand", [("12\n", "Alpha", 1), ("13", "Beta", 2)]))
    assert rows(out.clean.collect()) == rows([(13, "Beta")])


def test_small_markup_and_zero_list_price_count_as_above_list(spark):
    noon = dt.datetime(2023, 1, 1, 12)
    price = [("10.04", "10.00"), ("1.00", "0.00"), ("9.00", "10.00")]
    lines = spark.createDataFrame(
        [(f"{i}", 1, "A", noon, 1, Decimal(p), Decimal(f), "BUY") for i, (p, f) in enumerate(price)], CLEAN["transaction"]
    )
    products = spark.createDataFrame([(1, "Tea", "K1", 1, 5)], CLEAN["product"])
    categories = spark.createDataFrame([("K1", "Чай")], CLEAN["category"])
    brands = spark.createDataFrame([(5, "Alpha")], CLEAN["brand"])
    stores = spark.createDataFrame([("A", "Mall")], CLEAN["stores"])
    stock = spark.createDataFrame([(dt.datetime(2023, 1, 1), 1, "A", Decimal(3), Decimal(2))], CLEAN["stock"])
    out = above_list_price_sales(lines, products, categories, brands, stores, stock).collect()
    assert rows(out) == rows([("Mall", "Чай", 2, Decimal("11.04"), Decimal("1.00"))])
