"""Clean tables meet the constraints of the clean layer; the checks catch made-up breaches."""

import os

import pytest

from tillroll.operators.constraints import check_foreign_keys, check_not_null, check_primary_key, check_types
from tillroll.plans.layer import CleanLayer
from tillroll.schemas import CLEAN, CLEAN_KEYS
from tillroll.sources import RawTables


@pytest.fixture(scope="module")
def layer(spark, data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return CleanLayer(RawTables(spark, path))


def test_clean_tables_meet_their_constraints(layer):
    tables = {name: part.clean for name, part in layer.load_all().items()}
    for name, df in tables.items():
        assert check_primary_key(df, CLEAN_KEYS[name]).count() == 0, name
    assert check_not_null(tables["product"], ["product_id", "name_short", "category_id", "brand_id"]).count() == 0
    assert check_not_null(tables["stores"], ["pos", "pos_name"]).count() == 0
    assert check_not_null(tables["transaction"], ["quantity", "price", "price_full"]).count() == 0
    assert check_foreign_keys(
        tables["product"],
        {"category_id": (tables["category"], "category_id"), "brand_id": (tables["brand"], "brand_id")},
    ).count() == 0
    assert check_foreign_keys(
        tables["transaction"],
        {"product_id": (tables["product"], "product_id"), "pos": (tables["stores"], "pos")},
    ).count() == 0
    assert check_foreign_keys(tables["stock"], {"product_id": (tables["product"], "product_id")}).count() == 0
    assert check_types(
        tables["transaction"], {"transaction_id": 150, "pos": 150, "order_type_id": 150},
        {"price": (10, 2), "price_full": (10, 2)},
    ).count() == 0


def test_checks_catch_breaches(spark):
    # Made-up rows that break each constraint once.
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], CLEAN["brand"])
    assert check_primary_key(df, ["brand_id"]).count() == 3
    assert check_not_null(df, ["brand"]).count() == 1
    parents = spark.createDataFrame([(2, "x")], CLEAN["brand"])
    assert check_foreign_keys(df, {"brand_id": (parents, "brand_id")}).count() == 2
    wide = spark.createDataFrame([("x" * 151, "y")], CLEAN["stores"])
    assert check_types(wide, {"pos": 150}, {}).count() == 1
