"""Second chance for quarantined receipt lines once their stores are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import code_repeated_keys, null_safe_join
from tillroll.plans.transactions import LINE_KEY, RAW_COLUMNS, code_lines, parse_lines, typed_lines
from tillroll.schemas import CLEAN_KEYS, ERROR, columns
from tillroll.session import written
from tillroll.sources.layers import Warehouse


def replay_quarantined_lines(warehouse: Warehouse, new_stores: DataFrame) -> DataFrame:
    """Add ``new_stores`` to the warehouse and move the receipt lines that waited for them.

    Only lines quarantined as ``missing`` at these stores are looked at again.
    Those that are now valid go to the clean table.  Where several share a line
    key, all stay and are coded ``dup_idx``.  Stores already known keep their
    name.  Returns the lines moved; running the job again moves none.

    The clean table is written first and never takes a line twice, so a run that
    was cut short can be repeated.
    """
    known = warehouse.read("dds", "stores")
    added = written(new_stores.select("pos", "pos_name").join(known, "pos", "left_anti"), "new-stores")
    warehouse.write(added, "dds", "stores", mode="append")

    quarantine = warehouse.read("error", "transaction")
    at_new_stores = new_stores.select("pos").distinct()
    code = "transaction_error_type"
    waiting = quarantine.where(F.col(code) == "missing").join(at_new_stores, "pos", "left_semi").select(RAW_COLUMNS)
    # Quarantined lines are free of copies already.
    coded = code_lines(parse_lines(waiting), warehouse.read("dds", "product"), warehouse.read("dds", "stores"))
    coded = written(code_repeated_keys(written(coded, "replay"), "_code", LINE_KEY), "replay")
    valid = typed_lines(coded)
    moved = written(null_safe_join(valid, warehouse.read("dds", "transaction"), CLEAN_KEYS["transaction"], "left_anti"), "moved")
    warehouse.write(moved, "dds", "transaction", mode="append")

    changed = coded.where(F.col("_code").isNull() | (F.col("_code") != "missing"))
    if not changed.isEmpty():
        others = quarantine.join(at_new_stores.withColumn("_new", F.lit(True)), "pos", "left")
        others = others.where(F.col("_new").isNull() | (F.col(code) != "missing"))
        stay = coded.where(F.col("_code").isNotNull()).withColumnRenamed("_code", code)
        names = columns(ERROR["transaction"])
        # Written aside first: a table cannot be replaced while it is read.
        warehouse.write(written(others.select(names).union(stay.select(names)), "quarantine"), "error", "transaction")
    return moved
