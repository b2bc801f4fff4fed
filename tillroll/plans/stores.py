"""Store load: the store file to the clean store table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import longer_than
from tillroll.operators import first_code
from tillroll.operators.keys import code_repeated_keys
from tillroll.plans import Cleansed
from tillroll.plans.sqltext import longer

POS_WIDTH = 150
POS_NAME_WIDTH = 255


def load_stores(raw: DataFrame) -> Cleansed:
    """Check each store row, first code wins: width (``inc_val``), null (``empty``),
    then a store code held by several remaining rows (``dup_idx``, all of them).

    Text is kept exactly as read; no pattern is imposed on store codes.
    """
    staged = raw.withColumn(
        "_code",
        first_code(
            [
                (longer_than("pos", POS_WIDTH) | longer_than("pos_name", POS_NAME_WIDTH), "inc_val"),
                (F.col("pos").isNull() | F.col("pos_name").isNull(), "empty"),
            ]
        ),
    )
    staged = code_repeated_keys(staged, "_code", ["pos"], bounded=True)
    clean = staged.where(F.col("_code").isNull()).select("pos", "pos_name")
    errors = staged.where(F.col("_code").isNotNull()).select(
        "pos", "pos_name", F.col("_code").alias("stores_error_type")
    )
    return Cleansed(clean, errors)


# The same result as plain SQL (DuckDB, over the raw table src_stores).
STORE_STEPS_SQL = f"""
store_staged AS (
    SELECT pos, pos_name,
        CASE WHEN {longer('pos', POS_WIDTH)} OR {longer('pos_name', POS_NAME_WIDTH)} THEN 'inc_val'
             WHEN pos IS NULL OR pos_name IS NULL THEN 'empty' END AS code
    FROM src_stores
),
store_coded AS (
    SELECT pos, pos_name,
        coalesce(code, CASE WHEN count(*) FILTER (WHERE code IS NULL) OVER (PARTITION BY pos) > 1 THEN 'dup_idx' END) AS code
    FROM store_staged
),
store_clean AS (SELECT pos, pos_name FROM store_coded WHERE code IS NULL)
"""

LOAD_STORES_SQL = f"WITH {STORE_STEPS_SQL} SELECT pos, pos_name FROM store_clean"

LOAD_STORES_ERRORS_SQL = (
    f"WITH {STORE_STEPS_SQL} SELECT pos, pos_name, code AS stores_error_type FROM store_coded WHERE code IS NOT NULL"
)
