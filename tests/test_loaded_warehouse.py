"""Jobs on a loaded warehouse: replay of quarantined lines and the audit of its constraints.  All rows are made up."""

import os
import uuid
from decimal import Decimal

import pytest

from tillroll.plans.constraint_audit import warehouse_constraint_audit
from tillroll.plans.replay import replay_quarantined_lines
from tillroll.schemas import CLEAN, ERROR
from tillroll.sources import Warehouse

ONE = Decimal("1.00")


@pytest.fixture
def warehouse(spark, scratch_dir):
    created = Warehouse(spark, os.path.join(scratch_dir, uuid.uuid4().hex))
    created.create_layers()
    return created


def test_replay_moves_valid_lines_once(spark, warehouse):
    def raw(receipt, product="1", pos="S2", quantity="2", code="missing"):
        return (receipt, product, pos, "2023-05-01 10:00:00", quantity, "1.0", "1", "BUY", code)

    warehouse.write(spark.createDataFrame([("S1", "Old")], CLEAN["stores"]), "dds", "stores")
    warehouse.write(spark.createDataFrame([(1, "MILK", "K", None, 1)], CLEAN["product"]), "dds", "product")
    old = ("0", 1, "S1", None, 1, ONE, ONE, None)
    warehouse.write(spark.createDataFrame([old], CLEAN["transaction"]), "dds", "transaction")
    lines = [
        raw("a"),                                        # valid once S2 is known
        raw("b"), raw("b", quantity="3"),                # one key, two contents: both stay
        raw("c", product="9"), raw("d", pos="S3"),       # the product or the store is still unknown
        raw("e", quantity="x", code="inc_val"), raw("f", pos=None, code="empty"),
    ]
    warehouse.write(spark.createDataFrame(lines, ERROR["transaction"]), "error", "transaction")
    new = spark.createDataFrame([("S2", "New"), ("S1", "Renamed")], CLEAN["stores"])

    assert [(r.transaction_id, r.quantity) for r in replay_quarantined_lines(warehouse, new).collect()] == [("a", 2)]

    def state():
        errors = sorted((r.transaction_id, r.transaction_error_type) for r in warehouse.read("error", "transaction").collect())
        clean = sorted(r.transaction_id for r in warehouse.read("dds", "transaction").collect())
        return errors, clean, sorted(tuple(r) for r in warehouse.read("dds", "stores").collect())

    assert state() == (
        [("b", "dup_idx"), ("b", "dup_idx"), ("c", "missing"), ("d", "missing"), ("e", "inc_val"), ("f", "empty")],
        ["0", "a"],
        [("S1", "Old"), ("S2", "New")],
    )
    before = state()
    assert replay_quarantined_lines(warehouse, new).count() == 0
    assert state() == before


def test_every_kind_of_violation_is_counted(spark, warehouse):
    warehouse.write(spark.createDataFrame([(1, "A"), (1, "B"), (None, "C")], CLEAN["brand"]), "dds", "brand")
    warehouse.write(spark.createDataFrame([("K", "Tea")], CLEAN["category"]), "dds", "category")
    products = [(1, None, "K", None, 1), (2, "X", "no such", None, 7), (3, "Y", None, None, None)]
    warehouse.write(spark.createDataFrame(products, CLEAN["product"]), "dds", "product")
    lines = [("r", 1, "S1", None, None, ONE, None, None)] * 2 + [("r", None, None, None, 1, ONE, ONE, None)]
    warehouse.write(spark.createDataFrame(lines, CLEAN["transaction"]), "dds", "transaction")
    warehouse.write(spark.createDataFrame([("1", "A", "misc"), ("2", "B", "oops")], ERROR["brand"]), "error", "brand")

    found = {(r.kind, r.table_name, r.column_names): (r.n_rows, r.n_violations) for r in warehouse_constraint_audit(warehouse).collect()}
    broken = {rule: counts for rule, counts in found.items() if counts[1]}
    assert broken == {
        ("primary key", "dds.brand", "brand_id"): (3, 3),
        ("foreign key", "dds.product", "category_id"): (3, 1),
        ("foreign key", "dds.product", "brand_id"): (3, 1),
        ("not null", "dds.product", "name_short"): (3, 1),
        ("not null", "dds.product", "category_id"): (3, 1),
        ("not null", "dds.product", "brand_id"): (3, 1),
        ("primary key", "dds.transaction", "transaction_id,product_id,pos"): (3, 3),
        ("foreign key", "dds.transaction", "pos"): (3, 2),
        ("not null", "dds.transaction", "quantity"): (3, 2),
        ("not null", "dds.transaction", "price_full"): (3, 2),
        ("foreign key", "error.brand", "brand_error_type"): (2, 1),
    }
    assert len(found) == 7 + 6 + 6 + 8
    assert found["primary key", "ref_info.error_types", "error_id"] == (7, 0)
    assert found["primary key", "dds.stock", "available_on,product_id,pos"] == (0, 0)
