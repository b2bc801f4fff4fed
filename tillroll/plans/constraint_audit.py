"""Every key, reference and not-null rule of the warehouse, checked on its stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import CLEAN_KEYS, ENTITIES
from tillroll.sources.layers import Warehouse

# Column: the table whose single-column key it refers to.
REFERENCES = {
    "product": {"category_id": "category", "brand_id": "brand"},
    "transaction": {"product_id": "product", "pos": "stores"},
    "stock": {"product_id": "product", "pos": "stores"},
}
REQUIRED = {
    "product": ["name_short", "category_id", "brand_id"],
    "stores": ["pos_name"],
    "transaction": ["quantity", "price", "price_full"],
    "stock": ["available_quantity"],
}


def audit_table(
    table: DataFrame,
    name: str,
    key: Sequence[str] = (),
    references: Mapping[str, DataFrame] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """One row per constraint of a table: kind, table_name, column_names, n_rows, n_violations.

    ``references`` maps a column to its parent's keys (one column).  A row
    breaks the key if a part is null or another row has the same key, a
    reference if its value is not null and has no parent, and a not-null rule
    if its value is null.  All rules are counted in one grouping of the table.
    """
    references = references or {}
    rows = table.select(*dict.fromkeys([*key, *references, *required]))
    marks = {("not null", column): F.col(column).isNull() for column in required}
    for i, (column, parent) in enumerate(references.items()):
        keys = parent.select(F.col(parent.columns[0]).alias(f"_parent{i}")).distinct()
        rows = rows.join(keys, F.col(column) == F.col(f"_parent{i}"), "left")
        marks["foreign key", column] = F.col(column).isNotNull() & F.col(f"_parent{i}").isNull()
    groups = rows.groupBy(*(key or references)).agg(
        F.count("*").alias("_n"), *(F.count_if(mark).alias(f"_bad{i}") for i, mark in enumerate(marks.values()))
    )
    counts = {rule: F.sum(f"_bad{i}") for i, rule in enumerate(marks)}
    if key:
        part_missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        counts["primary key", ",".join(key)] = F.sum(F.when(part_missing | (F.col("_n") > 1), F.col("_n")).otherwise(0))
    totals = groups.agg(F.sum("_n").alias("_rows"), *(total.alias(f"_rule{i}") for i, total in enumerate(counts.values())))
    found = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_names"),
            F.coalesce("_rows", F.lit(0)).alias("n_rows"),
            F.coalesce(f"_rule{i}", F.lit(0)).alias("n_violations"),
        )
        for i, (kind, column) in enumerate(counts)
    ]
    return totals.select(F.inline(F.array(*found)))


def warehouse_constraint_audit(warehouse: Warehouse) -> DataFrame:
    """Check the stored tables of a loaded warehouse against all its constraints, reason codes included."""
    codes = warehouse.read("ref_info", "error_types")
    audits = [audit_table(codes, "ref_info.error_types", ["error_id"])]
    for entity in ENTITIES:
        parents = {c: warehouse.read("dds", p).select(CLEAN_KEYS[p]) for c, p in REFERENCES.get(entity, {}).items()}
        table = warehouse.read("dds", entity)
        audits.append(audit_table(table, f"dds.{entity}", CLEAN_KEYS[entity], parents, REQUIRED.get(entity, ())))
        rejected = warehouse.read("error", entity)
        audits.append(audit_table(rejected, f"error.{entity}", references={f"{entity}_error_type": codes.select("error_id")}))
    return reduce(DataFrame.unionByName, audits)
