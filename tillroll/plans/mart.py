"""The sales-and-stock mart: clean receipt lines with names, store and same-day stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import discount_rate, line_revenue, to_day
from tillroll.schemas import MART, columns

MART_COLUMNS = columns(MART)
# Day column of a clean stock table stored partitioned by day.
STOCK_DAY = "available_day"
# The mart's row identity for incremental loads: time, product and store name.
APPEND_KEY = ["date", "product_id", "pos_name"]


def load_time(load_ts: dt.datetime | str | Column | None) -> Column:
    """One load time for every row: the given one, or the query's start time."""
    if load_ts is None:
        return F.localtimestamp()
    if isinstance(load_ts, Column):
        return load_ts.cast("timestamp_ntz")
    return F.lit(str(load_ts)).cast("timestamp_ntz")


def build_mart(
    transactions: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    brands: DataFrame,
    stores: DataFrame,
    stock: DataFrame,
    load_ts: dt.datetime | str | Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per clean line at a clean store that has a stock row for the same
    product, store and calendar day.  Lines without a time or without that
    stock row are left out (see the sales-without-stock audit).

    The fact-to-fact join on (day, product, store) runs first, so the names
    are only joined to the rows that survive it.  Columns of ``transactions``
    named in ``keep`` are carried through after the mart columns.
    """
    lines = transactions.where(F.col("recorded_on").isNotNull()).withColumn("_day", to_day("recorded_on"))
    # A stock table stored by day carries the day as its partition column;
    # joining on it lets Spark prune the days the lines do not touch.
    stock_day = F.col(STOCK_DAY) if STOCK_DAY in stock.columns else to_day("available_on")
    snapshots = stock.select(
        stock_day.alias("_day"),
        "product_id",
        "pos",
        F.col("available_quantity").alias("_stock_qty"),
        F.col("cost_per_item"),
    )
    sold = lines.join(snapshots, ["_day", "product_id", "pos"], "inner")
    sold = sold.join(stores.select("pos", "pos_name"), "pos", "inner")
    sold = sold.join(
        products.select("product_id", "name_short", F.col("category_id").alias("_cat"), F.col("brand_id").alias("_brand")),
        "product_id",
        "left",
    )
    sold = sold.join(
        categories.select(F.col("category_id").alias("_cat"), "category_name"), "_cat", "left"
    )
    sold = sold.join(brands.select(F.col("brand_id").alias("_brand"), "brand"), "_brand", "left")
    return sold.select(
        F.col("recorded_on").alias("date"),
        "product_id",
        "name_short",
        "category_name",
        "brand",
        "pos_name",
        "quantity",
        F.col("_stock_qty").cast("int").alias("available_quantity"),
        discount_rate("price", "price_full").alias("sale"),
        "price",
        line_revenue("price", "quantity").alias("revenue"),
        "cost_per_item",
        load_time(load_ts).alias("load_date"),
        *keep,
    )


def not_yet_loaded(batch: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (date, product_id, pos_name) the mart does not hold.

    Rows of one batch are not checked against each other.
    """
    loaded = mart.select(*APPEND_KEY).distinct()
    return batch.join(loaded, [batch[k].eqNullSafe(loaded[k]) for k in APPEND_KEY], "left_anti")


# Load time stamped on mart rows by the report entry points, so that reruns
# give identical rows.
REPORT_LOAD_TS = "2024-01-01 06:00:00"

# The same result as plain SQL (DuckDB, over the six raw tables).
MART_STEPS_SQL = f"""
mart AS (
    SELECT t.recorded_on AS date, t.product_id, p.name_short, c.category_name, b.brand, s.pos_name, t.quantity,
        CAST(k.available_quantity AS INTEGER) AS available_quantity,
        CAST(CASE WHEN t.price_full <> 0 THEN
            sign(CAST((t.price_full - t.price) * 100 AS BIGINT)) * sign(CAST(t.price_full * 100 AS BIGINT))
            * ((200 * abs(CAST((t.price_full - t.price) * 100 AS BIGINT)) + abs(CAST(t.price_full * 100 AS BIGINT)))
               // (2 * abs(CAST(t.price_full * 100 AS BIGINT)))) * 0.01 END AS DECIMAL(10,2)) AS sale,
        t.price,
        CAST(t.price * t.quantity AS DECIMAL(10,2)) AS revenue,
        k.cost_per_item,
        TIMESTAMP '{REPORT_LOAD_TS}' AS load_date
    FROM tx_clean t
    JOIN store_clean s ON s.pos = t.pos
    JOIN stock_clean k ON k.product_id = t.product_id AND k.pos = t.pos
        AND CAST(k.available_on AS DATE) = CAST(t.recorded_on AS DATE)
    LEFT JOIN prod_clean p ON p.product_id = t.product_id
    LEFT JOIN cat_clean c ON c.category_id = p.category_id
    LEFT JOIN brand_clean b ON b.brand_id = p.brand_id
)
"""


def with_clean_layer(select_sql: str, mart: bool = True) -> str:
    """Plain SQL: ``select_sql`` preceded by every cleansing step (and the mart)."""
    from tillroll.plans.brands import BRAND_STEPS_SQL
    from tillroll.plans.categories import CATEGORY_STEPS_SQL
    from tillroll.plans.products import PRODUCT_STEPS_SQL
    from tillroll.plans.stock import STOCK_STEPS_SQL
    from tillroll.plans.stores import STORE_STEPS_SQL
    from tillroll.plans.transactions import TRANSACTION_STEPS_SQL

    steps = [BRAND_STEPS_SQL, CATEGORY_STEPS_SQL, PRODUCT_STEPS_SQL, STORE_STEPS_SQL, STOCK_STEPS_SQL, TRANSACTION_STEPS_SQL]
    if mart:
        steps.append(MART_STEPS_SQL)
    return "WITH " + ",\n".join(steps) + "\n" + select_sql


BUILD_MART_SQL = with_clean_layer("SELECT * FROM mart")

# Incremental load: rows before the cutoff stamped with the first load time,
# the rest with the second.
APPEND_MART_SQL = with_clean_layer(
    "SELECT * REPLACE (CASE WHEN date < TIMESTAMP '2023-07-01 00:00:00' THEN TIMESTAMP '2023-07-01 06:00:00' "
    "ELSE load_date END AS load_date) FROM mart"
)
