"""Receipt-line cleansing: raw lines to the clean transaction table and its quarantine."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_int32_text, longer_than, parse_decimal, parse_int32, parse_timestamp
from tillroll.operators import first_code
from tillroll.operators.keys import code_repeated_keys
from tillroll.plans import Cleansed
from tillroll.plans.brands import BRAND_STEPS_SQL
from tillroll.plans.categories import CATEGORY_STEPS_SQL
from tillroll.plans.products import PRODUCT_STEPS_SQL
from tillroll.plans.stores import STORE_STEPS_SQL
from tillroll.plans.sqltext import decimal_value, int32, int32_value, longer, timestamp_value

RAW_COLUMNS = [
    "transaction_id", "product_id", "pos", "recorded_on", "quantity", "price", "price_full", "order_type_id",
]
TEXT_WIDTH = 150
PRICE_LIMIT = 10**8
INT_MAX = 2**31 - 1
LINE_KEY = ["transaction_id", "_pid", "pos"]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add parsed values ``_q``, ``_p``, ``_pf`` (decimals), ``_ts`` (timestamp) and,
    for values that do not parse, their text in ``_qx``, ``_px``, ``_pfx``, ``_tsx``."""
    out = raw.withColumns(
        {
            "_q": parse_decimal("quantity"),
            "_p": parse_decimal("price"),
            "_pf": parse_decimal("price_full"),
            "_ts": parse_timestamp("recorded_on"),
        }
    )
    return out.withColumns(
        {
            "_qx": F.when(F.col("_q").isNull(), F.col("quantity")),
            "_px": F.when(F.col("_p").isNull(), F.col("price")),
            "_pfx": F.when(F.col("_pf").isNull(), F.col("price_full")),
            "_tsx": F.when(F.col("_ts").isNull(), F.col("recorded_on")),
        }
    )


# The eight values a copy is recognised by, after parsing.
PARSED_IDENTITY = [
    "transaction_id", "product_id", "pos", "order_type_id",
    "_q", "_qx", "_p", "_px", "_pf", "_pfx", "_ts", "_tsx",
]


# What the clean tables say of a line's product and store.
KNOWN = ["_pid", "_known_product", "_known_store"]


def drop_parsed_copies(parsed: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    """One line per set of lines equal on all eight parsed values.

    Where the copies spell a number differently ('171.0', '171.00'), the
    lowest spelling in text order is kept, so reruns show the same text.  The
    ``arrival`` columns are those of the copy that is lowest in them.  The
    KNOWN columns, equal in all copies, are kept.
    """
    spelled = ["quantity", "price", "price_full", "recorded_on"]
    lowest = [F.min(c).alias(c) for c in spelled]
    if not arrival:
        return parsed.groupBy(*PARSED_IDENTITY, *KNOWN).agg(*lowest)
    kept = parsed.groupBy(*PARSED_IDENTITY, *KNOWN).agg(*lowest, F.min(F.struct(*arrival)).alias("_first"))
    return kept.select("*", "_first.*").drop("_first")


def look_up_keys(lines: DataFrame, clean_products: DataFrame, clean_stores: DataFrame) -> DataFrame:
    """Add the KNOWN columns: the parsed product id, and whether its product and the store are clean."""
    products = clean_products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_known_product", F.lit(True))
    stores = clean_stores.select(F.col("pos").alias("_spos")).distinct().withColumn("_known_store", F.lit(True))
    lines = lines.withColumn("_pid", parse_int32("product_id"))
    lines = lines.join(products, "_pid", "left")
    return lines.join(stores, lines["pos"] == stores["_spos"], "left").drop("_spos")


def code_lines(parsed: DataFrame, clean_products: DataFrame, clean_stores: DataFrame) -> DataFrame:
    """Codes that depend on the line alone (all but ``dup_idx``); adds ``_pid`` and ``_code``."""
    return _with_code(look_up_keys(parsed, clean_products, clean_stores))


def _with_code(lines: DataFrame) -> DataFrame:
    """Add ``_code`` to parsed lines with the KNOWN columns."""

    def unparsable(text: str, value: str):
        return F.col(text).isNotNull() & F.col(value).isNull()

    malformed = (
        unparsable("quantity", "_q")
        | unparsable("price", "_p")
        | unparsable("price_full", "_pf")
        | unparsable("recorded_on", "_ts")
        | (F.abs(F.round("_p", 2)) >= F.lit(PRICE_LIMIT))
        | (F.abs(F.round("_pf", 2)) >= F.lit(PRICE_LIMIT))
        | (F.abs(F.round("_q", 0)) > F.lit(INT_MAX))
        | longer_than("transaction_id", TEXT_WIDTH)
        | longer_than("pos", TEXT_WIDTH)
        | longer_than("order_type_id", TEXT_WIDTH)
    )
    lines = lines.withColumn(
        "_code",
        first_code(
            [
                (F.col("pos").isNull(), "empty"),
                (~is_int32_text("product_id"), "inc_val"),
                (F.col("_known_product").isNull(), "missing"),
                (malformed, "inc_val"),
                (F.col("quantity").isNull() | F.col("price").isNull() | F.col("price_full").isNull(), "empty"),
                (F.col("_known_store").isNull(), "missing"),
            ]
        ),
    )
    return lines.drop("_known_product", "_known_store")


def _typed(arrival: Sequence[str]) -> list[Column]:
    return [
        F.col("transaction_id"),
        F.col("_pid").alias("product_id"),
        F.col("pos"),
        F.col("_ts").alias("recorded_on"),
        F.round("_q", 0).cast("int").alias("quantity"),
        F.round("_p", 2).cast("decimal(10,2)").alias("price"),
        F.round("_pf", 2).cast("decimal(10,2)").alias("price_full"),
        F.col("order_type_id"),
        *map(F.col, arrival),
    ]


def typed_lines(flagged: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    """Clean lines in the clean table's types: quantity rounded to an integer and
    prices to two places, halves away from zero."""
    return flagged.where(F.col("_code").isNull()).select(*_typed(arrival))


def clean_transactions(
    raw: DataFrame,
    clean_products: DataFrame,
    clean_stores: DataFrame,
    stage: Callable[[DataFrame], DataFrame] | None = None,
    arrival: Sequence[str] = (),
) -> Cleansed:
    """Cleanse raw receipt lines against the clean product and store tables.

    1. Parse numbers and times, then keep one line of each set equal on all
       eight parsed values ('171.0' equals '171.00').
    2. ``empty`` for a line without a store.
    3. ``inc_val`` for a malformed product id, ``missing`` for an unknown one.
    4. First code wins: malformed or over-wide values (``inc_val``), missing
       quantity or price (``empty``), unknown store (``missing``), a line key
       on several remaining lines (``dup_idx``, all of them).

    Copies and repeated keys lie within one receipt and store, so the raw lines
    are brought together by these once, before parsing makes them wider.

    ``stage`` (a persist, or a write and read-back) is applied to the settled
    lines, which feed both outputs; without it Spark computes them once per
    use.  ``arrival`` names further columns of ``raw`` that order its rows;
    clean lines keep those of their first copy.
    """
    receipts = look_up_keys(raw, clean_products, clean_stores).repartition("transaction_id", "pos")
    coded = _with_code(drop_parsed_copies(parse_lines(receipts), arrival))
    flagged = code_repeated_keys(coded, "_code", LINE_KEY, bounded=True)
    valid = F.col("_code").isNull()
    settled = flagged.select(
        F.when(valid, F.struct(*_typed(arrival))).alias("clean"),
        F.when(~valid, F.struct(*RAW_COLUMNS, F.col("_code").alias("transaction_error_type"))).alias("rejected"),
    )
    if stage is not None:
        settled = stage(settled)
    return Cleansed(
        settled.where(F.col("clean").isNotNull()).select("clean.*"),
        settled.where(F.col("rejected").isNotNull()).select("rejected.*"),
    )


# The same result as plain SQL (DuckDB, over src_transaction, src_stores and the product
# inputs); needs the brand, category, product and store steps before it.
TRANSACTION_STEPS_SQL = f"""
tx_parsed AS (
    SELECT *, {decimal_value('quantity')} AS q, {decimal_value('price')} AS p,
        {decimal_value('price_full')} AS pf, {timestamp_value('recorded_on')} AS t
    FROM src_transaction
),
tx_lines AS (
    SELECT transaction_id, product_id, pos, order_type_id, q, p, pf, t,
        min(quantity) AS quantity, min(price) AS price, min(price_full) AS price_full, min(recorded_on) AS recorded_on
    FROM tx_parsed
    GROUP BY transaction_id, product_id, pos, order_type_id, q, p, pf, t,
        CASE WHEN q IS NULL THEN quantity END, CASE WHEN p IS NULL THEN price END,
        CASE WHEN pf IS NULL THEN price_full END, CASE WHEN t IS NULL THEN recorded_on END
),
tx_staged AS (
    SELECT *, {int32_value('product_id')} AS pid,
        CASE WHEN pos IS NULL THEN 'empty'
             WHEN NOT {int32('product_id')} THEN 'inc_val'
             WHEN {int32_value('product_id')} NOT IN (SELECT product_id FROM prod_clean) THEN 'missing'
             WHEN (quantity IS NOT NULL AND q IS NULL) OR (price IS NOT NULL AND p IS NULL)
                  OR (price_full IS NOT NULL AND pf IS NULL) OR (recorded_on IS NOT NULL AND t IS NULL)
                  OR abs(round(p, 2)) >= {PRICE_LIMIT} OR abs(round(pf, 2)) >= {PRICE_LIMIT}
                  OR abs(round(q, 0)) > {INT_MAX}
                  OR {longer('transaction_id', TEXT_WIDTH)} OR {longer('pos', TEXT_WIDTH)}
                  OR {longer('order_type_id', TEXT_WIDTH)} THEN 'inc_val'
             WHEN quantity IS NULL OR price IS NULL OR price_full IS NULL THEN 'empty'
             WHEN pos NOT IN (SELECT pos FROM store_clean) THEN 'missing' END AS code
    FROM tx_lines
),
tx_coded AS (
    SELECT *,
        coalesce(code, CASE WHEN count(*) FILTER (WHERE code IS NULL)
            OVER (PARTITION BY transaction_id, pid, pos) > 1 THEN 'dup_idx' END) AS code2
    FROM tx_staged
),
tx_clean AS (
    SELECT transaction_id, pid AS product_id, pos, t AS recorded_on, CAST(round(q, 0) AS INTEGER) AS quantity,
        CAST(round(p, 2) AS DECIMAL(10,2)) AS price, CAST(round(pf, 2) AS DECIMAL(10,2)) AS price_full, order_type_id
    FROM tx_coded WHERE code2 IS NULL
)
"""

CLEAN_TRANSACTIONS_SQL = f"""WITH {BRAND_STEPS_SQL}, {CATEGORY_STEPS_SQL}, {PRODUCT_STEPS_SQL}, {STORE_STEPS_SQL},
{TRANSACTION_STEPS_SQL}
SELECT * FROM tx_clean"""

CLEAN_TRANSACTIONS_ERRORS_SQL = f"""WITH {BRAND_STEPS_SQL}, {CATEGORY_STEPS_SQL}, {PRODUCT_STEPS_SQL}, {STORE_STEPS_SQL},
{TRANSACTION_STEPS_SQL}
SELECT transaction_id, product_id, pos, recorded_on, quantity, price, price_full, order_type_id,
    code2 AS transaction_error_type
FROM tx_coded WHERE code2 IS NOT NULL"""
