"""Product cleansing: raw products to the clean product table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_int32_text, longer_than, parse_int32
from tillroll.operators import all_codes, count_per_key, evict_by_key, first_code, keep_first
from tillroll.operators.keys import code_repeated_keys
from tillroll.plans import Cleansed
from tillroll.plans.brands import BRAND_STEPS_SQL
from tillroll.plans.categories import CATEGORY_STEPS_SQL
from tillroll.plans.sqltext import int32, int32_value, longer

# Brand id of "no brand".
NO_BRAND_ID = "1000"
# Names cut at exactly this many characters are logged as a warning ('inc_vlim').
NAME_CUT_LENGTH = 40
# A name starting with a lower-case Latin or Cyrillic letter (U+0430 to U+044F) or a digit.
BAD_LEADING_CHAR = "^[a-z\u0430-\u044f0-9]"
# The leading-character rule applies to ids at or after this one, compared as text.
NEW_ID_CUTOFF = "24597873"
NAME_WIDTH = 255

DEDUP_COLUMNS = ["name_short", "category_id", "pricing_line_id", "brand_id"]
ERROR_COLUMNS = ["product_id", "name_short", "category_id", "pricing_line_id", "brand_id"]


def clean_products(
    raw: DataFrame,
    clean_categories: DataFrame,
    clean_brands: DataFrame,
    no_brand_id: str = NO_BRAND_ID,
    id_cutoff: str = NEW_ID_CUTOFF,
) -> Cleansed:
    """Cleanse ``raw`` products against the clean category and brand tables.

    1. Keep the first row of each (name_short, category_id, pricing_line_id, brand_id).
    2. Overwrite pricing_line_id with product_id and log every rule hit:
       ``inc_vlim`` (warning) for a 40-character name, ``inc_val`` for brand
       "no brand", ``inc_val`` for a bad leading character on a new id,
       ``dup_val`` for a name shared by several rows.
    3. Remove every row of a product id with a hit other than the warning.
    4. Drop rows whose category is not clean.
    5. First code wins: malformed id or over-long name (``inc_val``), null name
       (``empty``), unknown brand (``missing``), id on several rows (``dup_idx``).
    """
    name = F.col("name_short")
    first = keep_first(raw, DEDUP_COLUMNS, "ord").withColumn("pricing_line_id", F.col("product_id"))
    first = count_per_key(first, ["name_short"], "_name_rows")
    at_cut = F.length(name) == F.lit(NAME_CUT_LENGTH)
    first = first.withColumn(
        "_hits",
        all_codes(
            [
                (at_cut, "inc_vlim"),
                (F.col("brand_id") == F.lit(no_brand_id), "inc_val"),
                (name.rlike(BAD_LEADING_CHAR) & (F.col("product_id") >= F.lit(id_cutoff)), "inc_val"),
                (name.isNotNull() & (F.col("_name_rows") > 1) & ~at_cut, "dup_val"),
            ]
        ),
    )
    kept = evict_by_key(first, F.exists("_hits", lambda c: c != F.lit("inc_vlim")), ["product_id"])
    kept = kept.join(clean_categories.select("category_id").distinct(), "category_id", "left_semi")

    brands = clean_brands.select(F.col("brand_id").alias("_bid")).distinct().withColumn("_known_brand", F.lit(True))
    kept = kept.withColumn("_pid", parse_int32("product_id")).withColumn("_bid", parse_int32("brand_id"))
    kept = kept.join(brands, "_bid", "left")
    kept = kept.withColumn(
        "_code",
        first_code(
            [
                (~is_int32_text("product_id") | ~is_int32_text("brand_id") | longer_than(name, NAME_WIDTH), "inc_val"),
                (name.isNull(), "empty"),
                (F.col("_known_brand").isNull(), "missing"),
            ]
        ),
    )
    kept = code_repeated_keys(kept, "_code", ["_pid"])

    clean = kept.where(F.col("_code").isNull()).select(
        F.col("_pid").alias("product_id"),
        "name_short",
        "category_id",
        F.col("_pid").alias("pricing_line_id"),
        F.col("_bid").alias("brand_id"),
    )
    hits = first.select(*ERROR_COLUMNS, F.explode("_hits").alias("product_error_type"))
    later = kept.where(F.col("_code").isNotNull()).select(*ERROR_COLUMNS, F.col("_code").alias("product_error_type"))
    return Cleansed(clean, hits.unionByName(later))


# The same result as plain SQL (DuckDB, over src_product, src_category and src_brand); needs
# the brand and category steps before it.
PRODUCT_STEPS_SQL = f"""
prod_first AS (
    SELECT product_id, name_short, category_id, product_id AS pricing_line_id, brand_id, ord FROM (
        SELECT *, row_number() OVER (PARTITION BY name_short, category_id, pricing_line_id, brand_id ORDER BY ord) AS rn
        FROM src_product
    ) WHERE rn = 1
),
prod_hits AS (
    SELECT *, list_filter([
        CASE WHEN length(name_short) = {NAME_CUT_LENGTH} THEN 'inc_vlim' END,
        CASE WHEN brand_id = '{NO_BRAND_ID}' THEN 'inc_val' END,
        CASE WHEN regexp_matches(name_short, '^[a-z\\x{{0430}}-\\x{{044F}}0-9]') AND product_id >= '{NEW_ID_CUTOFF}' THEN 'inc_val' END,
        CASE WHEN name_short IS NOT NULL AND count(*) OVER (PARTITION BY name_short) > 1
                  AND length(name_short) <> {NAME_CUT_LENGTH} THEN 'dup_val' END
    ], lambda x: x IS NOT NULL) AS hits
    FROM prod_first
),
prod_kept AS (
    SELECT * FROM prod_hits p
    WHERE NOT EXISTS (
        SELECT 1 FROM prod_hits r
        WHERE r.product_id = p.product_id AND len(list_filter(r.hits, lambda x: x <> 'inc_vlim')) > 0
    )
    AND category_id IN (SELECT category_id FROM cat_clean)
),
prod_staged AS (
    SELECT *, {int32_value('product_id')} AS pid, {int32_value('brand_id')} AS bid,
        CASE WHEN NOT {int32('product_id')} OR NOT {int32('brand_id')} OR {longer('name_short', NAME_WIDTH)} THEN 'inc_val'
             WHEN name_short IS NULL THEN 'empty'
             WHEN {int32_value('brand_id')} NOT IN (SELECT brand_id FROM brand_clean) THEN 'missing' END AS code
    FROM prod_kept
),
prod_coded AS (
    SELECT *,
        coalesce(code, CASE WHEN count(*) FILTER (WHERE code IS NULL) OVER (PARTITION BY pid) > 1 THEN 'dup_idx' END) AS code2
    FROM prod_staged
),
prod_clean AS (
    SELECT pid AS product_id, name_short, category_id, pid AS pricing_line_id, bid AS brand_id
    FROM prod_coded WHERE code2 IS NULL
)
"""

CLEAN_PRODUCTS_SQL = f"""WITH {BRAND_STEPS_SQL}, {CATEGORY_STEPS_SQL}, {PRODUCT_STEPS_SQL}
SELECT product_id, name_short, category_id, pricing_line_id, brand_id FROM prod_clean"""

CLEAN_PRODUCTS_ERRORS_SQL = f"""WITH {BRAND_STEPS_SQL}, {CATEGORY_STEPS_SQL}, {PRODUCT_STEPS_SQL}
SELECT product_id, name_short, category_id, pricing_line_id, brand_id, unnest(hits) AS product_error_type
FROM prod_hits WHERE len(hits) > 0
UNION ALL
SELECT product_id, name_short, category_id, pricing_line_id, brand_id, code2 FROM prod_coded WHERE code2 IS NOT NULL"""
