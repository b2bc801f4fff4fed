"""Brand cleansing: raw brand list to the clean brand table and its quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_int32_text, longer_than, parse_int32
from tillroll.operators import first_code, keep_first
from tillroll.operators.keys import code_repeated_keys
from tillroll.plans import Cleansed
from tillroll.plans.sqltext import in_list, int32, int32_value, longer

# Placeholder ids rejected as 'misc': a row with its columns swapped, and "no brand".
MISC_BRAND_IDS = ("TEVA", "1000")
# Retired brand ids, dropped without a code.
RETIRED_BRAND_IDS = ("2989",)
BRAND_NAME_WIDTH = 255


def clean_brands(
    raw: DataFrame,
    misc_ids: Sequence[str] = MISC_BRAND_IDS,
    retired_ids: Sequence[str] = RETIRED_BRAND_IDS,
) -> Cleansed:
    """Cleanse ``raw`` (brand_id, brand, ord).

    1. Keep the first row (lowest ord) of each distinct brand name, whatever its id.
    2. Placeholder ids are rejected as ``misc``.
    3. Retired ids are dropped.
    4. Ids that are not 32-bit integers, or names over 255 characters, are
       ``inc_val``; then ids held by several remaining rows are ``dup_idx``.
    """
    first = keep_first(raw, ["brand"], "ord")
    staged = first.withColumn("_code", first_code([(F.col("brand_id").isin(list(misc_ids)), "misc")]))
    staged = staged.where(
        F.col("_code").isNotNull() | ~F.coalesce(F.col("brand_id").isin(list(retired_ids)), F.lit(False))
    )
    staged = staged.withColumn(
        "_code",
        F.coalesce(
            F.col("_code"),
            first_code([(~is_int32_text("brand_id") | longer_than("brand", BRAND_NAME_WIDTH), "inc_val")]),
        ),
    ).withColumn("_id", parse_int32("brand_id"))
    staged = code_repeated_keys(staged, "_code", ["_id"], bounded=True)
    clean = staged.where(F.col("_code").isNull()).select(F.col("_id").alias("brand_id"), "brand")
    errors = staged.where(F.col("_code").isNotNull()).select(
        "brand_id", "brand", F.col("_code").alias("brand_error_type")
    )
    return Cleansed(clean, errors)


# The same result as plain SQL (DuckDB, over the raw table src_brand).
BRAND_STEPS_SQL = f"""
brand_first AS (
    SELECT brand_id, brand, ord FROM (
        SELECT *, row_number() OVER (PARTITION BY brand ORDER BY ord) AS rn FROM src_brand
    ) WHERE rn = 1
),
brand_staged AS (
    SELECT brand_id, brand,
        CASE WHEN brand_id IN ({in_list(MISC_BRAND_IDS)}) THEN 'misc'
             WHEN NOT {int32('brand_id')} OR {longer('brand', BRAND_NAME_WIDTH)} THEN 'inc_val' END AS code,
        {int32_value('brand_id')} AS id
    FROM brand_first
    WHERE brand_id IN ({in_list(MISC_BRAND_IDS)}) OR brand_id NOT IN ({in_list(RETIRED_BRAND_IDS)})
),
brand_coded AS (
    SELECT brand_id, brand, id,
        coalesce(code, CASE WHEN count(*) FILTER (WHERE code IS NULL) OVER (PARTITION BY id) > 1 THEN 'dup_idx' END) AS code
    FROM brand_staged
),
brand_clean AS (SELECT id AS brand_id, brand FROM brand_coded WHERE code IS NULL)
"""

CLEAN_BRANDS_SQL = f"WITH {BRAND_STEPS_SQL} SELECT brand_id, brand FROM brand_clean"

CLEAN_BRANDS_ERRORS_SQL = (
    f"WITH {BRAND_STEPS_SQL} SELECT brand_id, brand, code AS brand_error_type FROM brand_coded WHERE code IS NOT NULL"
)
