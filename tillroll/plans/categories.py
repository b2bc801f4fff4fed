"""Category cleansing: raw category list to the clean category table and its quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import longer_than
from tillroll.operators import any_per_key, evict_by_key, first_code, keep_first
from tillroll.operators.keys import code_repeated_keys
from tillroll.plans import Cleansed
from tillroll.plans.sqltext import in_list, longer

# Characters that mark a garbled category name.
FORBIDDEN_CHARS = "[?!<>]"
# A Cyrillic letter (U+0410 to U+044F, without Ё/ё) followed by at least one more character.
CYRILLIC_THEN_ANY = "(?s)[\u0410-\u044f]."
# Name of categories that are no longer used ("not in use").
RETIRED_CATEGORY_NAME = "НЕ ИСПОЛЬЗУЕМ"
# Manual deny list of category ids, rejected as 'inc_val'.
DENIED_CATEGORY_IDS = (
    "431", "43B", "442", "445", "446", "459", "46B", "46C", "4A1", "4A2", "4E4", "C12",
    "M11", "PC7", "PC41", "PC51", "PC59", "PC64", "PC65", "PC75", "PC76", "PC77", "R29",
)
CATEGORY_ID_WIDTH = 150
CATEGORY_NAME_WIDTH = 255


def clean_categories(
    raw: DataFrame,
    raw_brand: DataFrame,
    denied_ids: Sequence[str] = DENIED_CATEGORY_IDS,
    retired_name: str = RETIRED_CATEGORY_NAME,
) -> Cleansed:
    """Cleanse ``raw`` (category_id, category_name, ord) against the raw brand names.

    1. Keep the first row of each distinct name.
    2. Drop every row of an id that has a name with ?, !, < or >.
    3. ``misc``: a non-null name without a Cyrillic letter followed by another character.
    4. ``misc``: a name equal to a raw brand name, both lower-cased.
    5. Drop every row of an id named ``retired_name`` (earlier codes stay logged).
    6. ``inc_val``: a denied id.
    7. Remove every row of a coded id; of the rest, first code wins: width
       (``inc_val``), null name (``empty``), id on several rows (``dup_idx``).
    """
    name = F.col("category_name")
    first = keep_first(raw, ["category_name"], "ord")
    kept = evict_by_key(first, name.rlike(FORBIDDEN_CHARS), ["category_id"], bounded=True)

    brand_names = (
        raw_brand.where(F.col("brand").isNotNull())
        .select(F.lower("brand").alias("_lname"))
        .distinct()
        .withColumn("_brand_like", F.lit(True))
    )
    kept = kept.withColumn("_lname", F.lower(name)).join(brand_names, "_lname", "left").drop("_lname")
    kept = any_per_key(kept, name == F.lit(retired_name), ["category_id"], "_retired", bounded=True)
    kept = kept.withColumn(
        "_misc",
        F.coalesce(name.isNotNull() & ~name.rlike(CYRILLIC_THEN_ANY), F.lit(False))
        | F.coalesce(F.col("_brand_like"), F.lit(False)),
    ).withColumn("_denied", ~F.col("_retired") & F.coalesce(F.col("category_id").isin(list(denied_ids)), F.lit(False)))
    kept = any_per_key(kept, F.col("_misc") | F.col("_denied"), ["category_id"], "_coded_id", bounded=True)

    rest = kept.where(~F.col("_retired") & ~F.col("_coded_id"))
    rest = rest.withColumn(
        "_code",
        first_code(
            [
                (longer_than("category_id", CATEGORY_ID_WIDTH) | longer_than(name, CATEGORY_NAME_WIDTH), "inc_val"),
                (name.isNull(), "empty"),
            ]
        ),
    )
    rest = code_repeated_keys(rest, "_code", ["category_id"], bounded=True)

    clean = rest.where(F.col("_code").isNull()).select("category_id", "category_name")
    cols = ["category_id", "category_name"]
    errors = (
        kept.where(F.col("_misc"))
        .select(*cols, F.lit("misc").alias("category_error_type"))
        .unionByName(kept.where(F.col("_denied")).select(*cols, F.lit("inc_val").alias("category_error_type")))
        .unionByName(rest.where(F.col("_code").isNotNull()).select(*cols, F.col("_code").alias("category_error_type")))
        .distinct()
    )
    return Cleansed(clean, errors)


# The same result as plain SQL (DuckDB, over the raw tables src_category and src_brand).
CATEGORY_STEPS_SQL = f"""
cat_first AS (
    SELECT category_id, category_name, ord FROM (
        SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY ord) AS rn FROM src_category
    ) WHERE rn = 1
),
cat_kept AS (
    SELECT * FROM cat_first f
    WHERE NOT EXISTS (
        SELECT 1 FROM cat_first g
        WHERE g.category_id IS NOT DISTINCT FROM f.category_id AND regexp_matches(g.category_name, '[?!<>]')
    )
),
cat_flags AS (
    SELECT category_id, category_name,
        coalesce(bool_or(category_name = '{RETIRED_CATEGORY_NAME}') OVER (PARTITION BY category_id), false) AS retired,
        coalesce(category_name IS NOT NULL AND NOT regexp_matches(category_name, '(?s)[\\x{{0410}}-\\x{{044F}}].'), false)
        OR EXISTS (SELECT 1 FROM src_brand b WHERE lower(b.brand) = lower(k.category_name)) AS misc
    FROM cat_kept k
),
cat_flags2 AS (
    SELECT *, NOT retired AND coalesce(category_id IN ({in_list(DENIED_CATEGORY_IDS)}), false) AS denied FROM cat_flags
),
cat_flags3 AS (
    SELECT *, bool_or(misc OR denied) OVER (PARTITION BY category_id) AS coded_id FROM cat_flags2
),
cat_rest AS (
    SELECT category_id, category_name,
        CASE WHEN {longer('category_id', CATEGORY_ID_WIDTH)} OR {longer('category_name', CATEGORY_NAME_WIDTH)} THEN 'inc_val'
             WHEN category_name IS NULL THEN 'empty' END AS code
    FROM cat_flags3 WHERE NOT retired AND NOT coded_id
),
cat_coded AS (
    SELECT category_id, category_name,
        coalesce(code, CASE WHEN count(*) FILTER (WHERE code IS NULL) OVER (PARTITION BY category_id) > 1 THEN 'dup_idx' END) AS code
    FROM cat_rest
),
cat_clean AS (SELECT category_id, category_name FROM cat_coded WHERE code IS NULL)
"""

CLEAN_CATEGORIES_SQL = f"WITH {CATEGORY_STEPS_SQL} SELECT category_id, category_name FROM cat_clean"

CLEAN_CATEGORIES_ERRORS_SQL = f"""WITH {CATEGORY_STEPS_SQL}
SELECT DISTINCT * FROM (
    SELECT category_id, category_name, 'misc' AS category_error_type FROM cat_flags3 WHERE misc
    UNION ALL SELECT category_id, category_name, 'inc_val' FROM cat_flags3 WHERE denied
    UNION ALL SELECT category_id, category_name, code FROM cat_coded WHERE code IS NOT NULL
)"""
