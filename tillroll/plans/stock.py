"""Stock cleansing: raw daily snapshots to the clean stock table and its quarantine."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import decimal_places, excel_day_to_date, is_blank, parse_decimal, parse_int32
from tillroll.operators import distinct_codes, drop_copies, evict_by_key
from tillroll.operators.keys import any_per_key
from tillroll.plans import Cleansed
from tillroll.plans.brands import BRAND_STEPS_SQL
from tillroll.plans.categories import CATEGORY_STEPS_SQL
from tillroll.plans.products import PRODUCT_STEPS_SQL
from tillroll.plans import sqltext
from tillroll.plans.sqltext import decimal_value, in_list, int32_value

RAW_COLUMNS = ["available_on", "product_id", "pos", "available_quantity", "cost_per_item"]
# Store codes a snapshot may carry: 'Магазин 0' to 'Магазин 10' ("store N").
STORE_CODES = tuple(f"Магазин {n}" for n in range(11))
SNAPSHOT_KEY = ["_day", "product_id", "pos"]
QUANTITY_LIMIT = 100000
COST_LIMIT = 10**8
COST_DECIMALS = 2


def flag_stock_rows(
    raw: DataFrame,
    clean_products: DataFrame,
    store_codes: Sequence[str] = STORE_CODES,
    stage: Callable[[DataFrame], DataFrame] | None = None,
    per_row: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Steps 1-6 of the stock cleansing.

    Returns ``rows``, one per distinct raw row with ``_day`` (converted date or
    NULL), ``_day_text`` (the date as 'yyyy-MM-dd', else the raw text) and
    ``_early`` (codes of steps 2-3); and ``survivors``, the uncoded rows whose
    key no coded row shares, with ``_late`` (codes of steps 5-6) and the parsed
    ``_pid``, ``_qty`` and ``_cost``.  ``stage`` (for example a persist) is
    applied once, to the coded rows that both frames are taken from.

    With ``per_row``, the steps that look across rows (copy removal and
    eviction by key) are skipped and every row gets all of its codes, for a
    stream that applies those steps to everything received.
    """
    products = clean_products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    rows = raw.withColumn("_pid", parse_int32("product_id")).join(products, "_pid", "left")
    if not per_row:
        # Copies and evictions lie within one product and store, so one shuffle serves both.
        rows = drop_copies(rows.repartition("product_id", "pos"), [*RAW_COLUMNS, "_pid", "_known"], "ord")
    day = excel_day_to_date("available_on")
    qty_text = F.col("available_quantity")
    rows = rows.withColumn("_day", day).withColumn(
        "_day_text", F.coalesce(F.date_format(F.col("_day"), "yyyy-MM-dd"), F.col("available_on"))
    )
    rows = rows.withColumn(
        "_early",
        distinct_codes(
            [
                (F.col("_day").isNull(), "inc_val"),
                (F.greatest(*[is_blank(c) for c in RAW_COLUMNS]), "empty"),
                (qty_text <= F.lit("0"), "inc_val"),
                (~F.coalesce(F.col("pos").isin(list(store_codes)), F.lit(False)), "inc_val"),
            ]
        ),
    )
    if not per_row:
        rows = any_per_key(rows, F.size("_early") > 0, SNAPSHOT_KEY, "_evicted", bounded=True)

    qty = parse_decimal(qty_text)
    cost_text = F.col("cost_per_item")
    cost = parse_decimal(cost_text)
    rows = rows.withColumn("_qty", qty).withColumn("_cost_raw", cost)
    bad_qty = F.col("_qty").isNull() | (F.abs(F.col("_qty")) >= F.lit(QUANTITY_LIMIT))
    bad_cost = cost_text.isNotNull() & (
        F.col("_cost_raw").isNull()
        | (F.abs(F.col("_cost_raw")) >= F.lit(COST_LIMIT))
        | (decimal_places(cost_text) > F.lit(COST_DECIMALS))
    )
    rows = rows.withColumn(
        "_late",
        F.when(F.col("_known").isNull(), F.array(F.lit("missing"))).otherwise(
            distinct_codes([(qty_text.isNull(), "empty"), ((qty_text.isNotNull() & bad_qty) | bad_cost, "inc_val")])
        ),
    ).withColumn("_cost", F.col("_cost_raw").try_cast("decimal(10,2)"))
    rows = rows.drop("_known", "_cost_raw")
    if per_row:
        return rows, rows
    rows = stage(rows) if stage is not None else rows
    return rows, rows.where(~F.col("_evicted"))


def evict_coded(rows: DataFrame) -> DataFrame:
    """The rows whose (day, product, store) no row with an ``_early`` code shares."""
    return evict_by_key(rows, F.size("_early") > 0, SNAPSHOT_KEY)


def merge_snapshots(rows: DataFrame) -> DataFrame:
    """Merge valid rows per (day, product, store): quantities truncated toward
    zero then summed; cost of the first row (lowest ord) that has one.

    A sum that does not fit decimal(10,5) comes out as NULL quantity."""
    return rows.groupBy("_day", "_pid", "pos").agg(
        F.sum(F.col("_qty").cast("long")).alias("_qty_sum"),
        F.min_by(F.col("_cost"), F.when(F.col("_cost").isNotNull(), F.col("ord"))).alias("_cost"),
    ).select(
        F.col("_day").cast("timestamp_ntz").alias("available_on"),
        F.col("_pid").alias("product_id"),
        "pos",
        F.col("_qty_sum").try_cast("decimal(10,5)").alias("available_quantity"),
        F.col("_cost").alias("cost_per_item"),
    )


def clean_stock(
    raw: DataFrame,
    clean_products: DataFrame,
    store_codes: Sequence[str] = STORE_CODES,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> Cleansed:
    """Cleanse ``raw`` stock snapshots against the clean product table.

    1. Remove exact copies (keeping the lowest ord).
    2. Convert the spreadsheet day number; other day text is ``inc_val``.
    3. ``empty`` for a '' field; ``inc_val`` for a quantity <= '0' in text
       order or a store code off the pattern; each code once per row.
    4. Remove every row sharing (date, product, store) with a coded row.
    5. ``missing`` for a product that is not clean.
    6. ``empty`` for a null quantity; ``inc_val`` for a quantity that is not a
       number below 100000 in size, or a cost that is not a number below 10^8
       with at most two decimals.
    7. Merge the rest per key.  A key whose summed quantity does not fit the
       clean column is quarantined instead, each of its rows ``inc_val``.
    """
    return settle_snapshots(*flag_stock_rows(raw, clean_products, store_codes, stage))


def settle_snapshots(rows: DataFrame, survivors: DataFrame) -> Cleansed:
    """Step 7 of the stock cleansing on the frames of :func:`flag_stock_rows`, and the quarantine of all steps."""
    valid = survivors.where(F.size("_late") == 0)
    merged = merge_snapshots(valid)
    clean = merged.where(F.col("available_quantity").isNotNull())
    too_large = merged.where(F.col("available_quantity").isNull()).select(
        F.to_date("available_on").alias("_day"), F.col("product_id").alias("_pid"), "pos"
    )
    out = [F.col("_day_text").alias("available_on"), "product_id", "pos", "available_quantity", "cost_per_item"]
    errors = (
        rows.where(F.size("_early") > 0)
        .select(*out, F.explode("_early").alias("stock_error_type"))
        .unionByName(survivors.select(*out, F.explode("_late").alias("stock_error_type")))
        .unionByName(
            valid.join(too_large, ["_day", "_pid", "pos"], "left_semi").select(
                *out, F.lit("inc_val").alias("stock_error_type")
            )
        )
    )
    return Cleansed(clean, errors)


# The same result as plain SQL (DuckDB, over src_stock and the product inputs); needs the
# brand, category and product steps before it.
STOCK_STEPS_SQL = f"""
stock_rows AS (
    SELECT available_on, product_id, pos, available_quantity, cost_per_item, min(ord) AS ord
    FROM src_stock GROUP BY available_on, product_id, pos, available_quantity, cost_per_item
),
stock_days AS (
    SELECT *, CASE WHEN regexp_full_match(available_on, '[0-9]+') AND TRY_CAST(available_on AS BIGINT) <= 2958465
        THEN DATE '1899-12-30' + CAST(TRY_CAST(available_on AS BIGINT)
             + CASE WHEN TRY_CAST(available_on AS BIGINT) < 60 THEN 1 ELSE 0 END AS INTEGER) END AS day
    FROM stock_rows
),
stock_early AS (
    SELECT *, coalesce(strftime(day, '%Y-%m-%d'), available_on) AS day_text,
        list_distinct(list_filter([
            CASE WHEN day IS NULL THEN 'inc_val' END,
            CASE WHEN available_on = '' OR product_id = '' OR pos = '' OR available_quantity = ''
                      OR cost_per_item = '' THEN 'empty' END,
            CASE WHEN available_quantity <= '0' THEN 'inc_val' END,
            CASE WHEN pos IS NULL OR pos NOT IN ({in_list(STORE_CODES)}) THEN 'inc_val' END
        ], lambda x: x IS NOT NULL)) AS early
    FROM stock_days
),
stock_survivors AS (
    SELECT * FROM stock_early s
    WHERE len(early) = 0 AND NOT EXISTS (
        SELECT 1 FROM stock_early c
        WHERE len(c.early) > 0 AND c.day IS NOT DISTINCT FROM s.day
          AND c.product_id IS NOT DISTINCT FROM s.product_id AND c.pos IS NOT DISTINCT FROM s.pos
    )
),
stock_parsed AS (
    SELECT *, {int32_value('product_id')} AS pid, {decimal_value('available_quantity')} AS qty,
        {decimal_value('cost_per_item')} AS cost
    FROM stock_survivors
),
stock_late AS (
    SELECT *, CASE WHEN pid IS NULL OR pid NOT IN (SELECT product_id FROM prod_clean) THEN ['missing']
        ELSE list_distinct(list_filter([
            CASE WHEN available_quantity IS NULL THEN 'empty' END,
            CASE WHEN (available_quantity IS NOT NULL AND (qty IS NULL OR abs(qty) >= {QUANTITY_LIMIT}))
                   OR (cost_per_item IS NOT NULL AND (cost IS NULL OR abs(cost) >= {COST_LIMIT}
                       OR {sqltext.decimal_places('cost_per_item')} > {COST_DECIMALS})) THEN 'inc_val' END
        ], lambda x: x IS NOT NULL)) END AS late
    FROM stock_parsed
),
stock_merged AS (
    SELECT day, pid, pos,
        TRY_CAST(sum(CAST(trunc(qty) AS BIGINT)) AS DECIMAL(10,5)) AS available_quantity,
        first(CAST(cost AS DECIMAL(10,2)) ORDER BY ord) FILTER (WHERE cost IS NOT NULL) AS cost_per_item
    FROM stock_late WHERE len(late) = 0
    GROUP BY day, pid, pos
),
stock_clean AS (
    SELECT CAST(day AS TIMESTAMP) AS available_on, pid AS product_id, pos, available_quantity, cost_per_item
    FROM stock_merged WHERE available_quantity IS NOT NULL
)
"""

CLEAN_STOCK_SQL = f"""WITH {BRAND_STEPS_SQL}, {CATEGORY_STEPS_SQL}, {PRODUCT_STEPS_SQL}, {STOCK_STEPS_SQL}
SELECT available_on, product_id, pos, available_quantity, cost_per_item FROM stock_clean"""

CLEAN_STOCK_ERRORS_SQL = f"""WITH {BRAND_STEPS_SQL}, {CATEGORY_STEPS_SQL}, {PRODUCT_STEPS_SQL}, {STOCK_STEPS_SQL}
SELECT day_text AS available_on, product_id, pos, available_quantity, cost_per_item, unnest(early) AS stock_error_type
FROM stock_early WHERE len(early) > 0
UNION ALL
SELECT day_text, product_id, pos, available_quantity, cost_per_item, unnest(late) FROM stock_late WHERE len(late) > 0
UNION ALL
SELECT l.day_text, l.product_id, l.pos, l.available_quantity, l.cost_per_item, 'inc_val'
FROM stock_late l JOIN stock_merged m ON m.day = l.day AND m.pid = l.pid AND m.pos = l.pos
WHERE len(l.late) = 0 AND m.available_quantity IS NULL"""
