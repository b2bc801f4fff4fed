"""Randomly generated raw lines and snapshots: Spark and the SQL statements agree.

All rows here are made up for the test.
"""

import os
import uuid

import pandas as pd
from hypothesis import given, settings, strategies as st

from tillroll.plans.layer import CleanLayer
from tillroll.plans.stock import CLEAN_STOCK_ERRORS_SQL, CLEAN_STOCK_SQL
from tillroll.plans.transactions import CLEAN_TRANSACTIONS_ERRORS_SQL, CLEAN_TRANSACTIONS_SQL
from tillroll.sources import RawTables
from support import assert_same_rows, duck

NUMBERS = ["1", "2", "2.0", "2.00", "1.5", "0.25", ".5", "+3", "-1", "12.", "1e3", "", "abc", None, "171.0", "171.00",
           "0", "0.0", "99999999.999", "100000"]
TIMES = ["2023-03-01 10:00:00", "2023-03-01 10:00:00", "2023-03-02 09:30:00", "2023-02-30 10:00:00", "", None]
STORES = ["Магазин 1", "Магазин 2", "Магазин 14", None, "Склад 1"]
PRODUCTS = ["1", "2", "02", "9", "н/д", "3"]
DAYS = ["44986", "44987", "н/д", "", "59"]


def _dims():
    brand = pd.DataFrame({"brand_id": ["5", "6"], "brand": ["B", "C"], "ord": [1, 2]})
    category = pd.DataFrame({"category_id": ["C1"], "category_name": ["Хлеб"], "ord": [1]})
    product = pd.DataFrame({
        "product_id": ["1", "2", "3"], "name_short": ["ХЛЕБ", "БАТОН", "СУШКИ"], "category_id": ["C1", "C1", "C1"],
        "pricing_line_id": ["", "", ""], "brand_id": ["5", "5", "6"], "ord": [1, 2, 3],
    })
    stores = pd.DataFrame({"pos": ["Магазин 1", "Магазин 2"], "pos_name": ["Центр", "Север"]})
    return {"brand": brand, "category": category, "product": product, "stores": stores}


line = st.tuples(
    st.sampled_from(["000000000001", "000000000002", "000000000003"]), st.sampled_from(PRODUCTS),
    st.sampled_from(STORES), st.sampled_from(TIMES), st.sampled_from(NUMBERS), st.sampled_from(NUMBERS),
    st.sampled_from(NUMBERS), st.sampled_from(["BUY", "RETURN", None]),
)
snapshot = st.tuples(
    st.sampled_from(DAYS), st.sampled_from(PRODUCTS), st.sampled_from(["Магазин 1", "Магазин 2", "Склад 1", ""]),
    st.sampled_from(NUMBERS), st.sampled_from(["1.00", "2.50", "1.005", "", None, "x"]),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(line, min_size=5, max_size=40), st.lists(snapshot, min_size=5, max_size=40))
def test_random_lines_and_snapshots(spark, scratch_dir, lines, snapshots):
    folder = os.path.join(scratch_dir, f"random-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    tables = _dims()
    tables["transaction"] = pd.DataFrame(lines, columns=[
        "transaction_id", "product_id", "pos", "recorded_on", "quantity", "price", "price_full", "order_type_id",
    ])
    tables["stock"] = pd.DataFrame(snapshots, columns=[
        "available_on", "product_id", "pos", "available_quantity", "cost_per_item",
    ]).assign(ord=range(len(snapshots)))
    for name, pdf in tables.items():
        pdf.astype({c: "string" for c in pdf.columns if c != "ord"}).to_parquet(
            os.path.join(folder, f"src_{name}.parquet"), index=False
        )
    layer = CleanLayer(RawTables(spark, folder), stage_parents=False)
    con = duck(folder)
    assert_same_rows(layer.transactions.clean.collect(), con.execute(CLEAN_TRANSACTIONS_SQL).fetchall(), "lines")
    assert_same_rows(layer.transactions.errors.collect(), con.execute(CLEAN_TRANSACTIONS_ERRORS_SQL).fetchall(), "line errors")
    assert_same_rows(layer.stock.clean.collect(), con.execute(CLEAN_STOCK_SQL).fetchall(), "stock")
    assert_same_rows(layer.stock.errors.collect(), con.execute(CLEAN_STOCK_ERRORS_SQL).fetchall(), "stock errors")


NAMES = ["ХЛЕБ", "ХЛЕБ", "батон", "1ХЛЕБ", "Х" * 40, None, "СУШКИ ", "сушки", "ВАФЛИ"]
PRODUCT_IDS = ["100", "100", "24597873", "3", "0100", "н/д", "2147483648", "200"]
CATEGORY_NAMES = ["Хлеб", "Хлеб", "Milk", "Я", "Сыр?", "НЕ ИСПОЛЬЗУЕМ", None, "b", "Чай"]

product_row = st.tuples(
    st.sampled_from(PRODUCT_IDS), st.sampled_from(NAMES), st.sampled_from(["C1", "C2", "431", None]),
    st.sampled_from(["", "7"]), st.sampled_from(["5", "6", "1000", "9", None]),
)
category_row = st.tuples(st.sampled_from(["C1", "C2", "431", "C3"]), st.sampled_from(CATEGORY_NAMES))


@settings(max_examples=4, deadline=None)
@given(st.lists(product_row, min_size=5, max_size=30), st.lists(category_row, min_size=3, max_size=12))
def test_random_products_and_categories(spark, scratch_dir, products, categories):
    from tillroll.plans.categories import CLEAN_CATEGORIES_ERRORS_SQL, CLEAN_CATEGORIES_SQL
    from tillroll.plans.products import CLEAN_PRODUCTS_ERRORS_SQL, CLEAN_PRODUCTS_SQL

    folder = os.path.join(scratch_dir, f"random-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    tables = _dims()
    tables["brand"] = pd.DataFrame({"brand_id": ["5", "6", "1000"], "brand": ["B", "Чай", "NO BRAND"], "ord": [1, 2, 3]})
    tables["category"] = pd.DataFrame(categories, columns=["category_id", "category_name"]).assign(
        ord=range(len(categories))
    )
    tables["product"] = pd.DataFrame(products, columns=[
        "product_id", "name_short", "category_id", "pricing_line_id", "brand_id",
    ]).assign(ord=range(len(products)))
    tables["transaction"] = pd.DataFrame(columns=[
        "transaction_id", "product_id", "pos", "recorded_on", "quantity", "price", "price_full", "order_type_id",
    ])
    tables["stock"] = pd.DataFrame(columns=["available_on", "product_id", "pos", "available_quantity", "cost_per_item", "ord"])
    for name, pdf in tables.items():
        typed = pdf.astype({c: "string" for c in pdf.columns if c != "ord"})
        if "ord" in typed:
            typed = typed.astype({"ord": "int64"})
        typed.to_parquet(os.path.join(folder, f"src_{name}.parquet"), index=False)
    layer = CleanLayer(RawTables(spark, folder), stage_parents=False)
    con = duck(folder)
    assert_same_rows(layer.categories.clean.collect(), con.execute(CLEAN_CATEGORIES_SQL).fetchall(), "categories")
    assert_same_rows(layer.categories.errors.collect(), con.execute(CLEAN_CATEGORIES_ERRORS_SQL).fetchall(), "cat errors")
    assert_same_rows(layer.products.clean.collect(), con.execute(CLEAN_PRODUCTS_SQL).fetchall(), "products")
    assert_same_rows(layer.products.errors.collect(), con.execute(CLEAN_PRODUCTS_ERRORS_SQL).fetchall(), "product errors")
