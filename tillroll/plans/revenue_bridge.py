"""Where revenue is lost between the raw receipt lines and the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_decimal, parse_int32
from tillroll.operators.dedup import keep_first
from tillroll.plans.analytics import WIDE_MONEY, sales_without_same_day_stock
from tillroll.plans.mart import with_clean_layer
from tillroll.plans.products import DEDUP_COLUMNS
from tillroll.plans.transactions import PRICE_LIMIT

WARNING = "inc_vlim"


def _value(quantity: Column, price: Column) -> Column:
    """Quantity times price in the clean table's rounding; 0 where either is missing or the result does not fit."""
    # The estimate keeps numbers out of the exact product that it could not hold.
    fits = F.abs(quantity.cast("double") * price.cast("double")) < 2.0 * PRICE_LIMIT
    units, amount = F.round(quantity, 0).cast("decimal(20,0)"), F.round(price, 2).cast("decimal(22,2)")
    exact = F.when(fits, F.try_multiply(units, amount))
    return F.when(F.abs(exact) < PRICE_LIMIT, exact).otherwise(0).cast(WIDE_MONEY)


def _totals(lines: DataFrame, *keys: str | Column) -> DataFrame:
    value = _value(F.col("quantity"), F.col("price"))
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), F.sum(value).alias("revenue"))


def product_faults(raw_products: DataFrame, product_errors: DataFrame, clean_categories: DataFrame) -> DataFrame:
    """(product_id, fault) of each raw product id, as text: why it would not be in the clean table.

    The fault is the list of its codes, warnings aside; without any,
    ``category`` if a row of it was dropped with its category, else ``copy``.
    """
    codes = product_errors.where(F.col("product_error_type") != WARNING).select("product_id", F.col("product_error_type").alias("code"))
    dropped = keep_first(raw_products, DEDUP_COLUMNS, "ord").join(clean_categories.select("category_id"), "category_id", "left_anti")
    found = reduce(
        DataFrame.unionByName,
        [
            codes.withColumn("dropped", F.lit(False)),
            dropped.select("product_id", F.lit(None).cast("string").alias("code"), F.lit(True).alias("dropped")),
            raw_products.select("product_id", F.lit(None).cast("string").alias("code"), F.lit(False).alias("dropped")),
        ],
    )
    listed = F.array_join(F.array_sort(F.collect_set("code")), ",")
    return found.groupBy("product_id").agg(listed.alias("codes"), F.max("dropped").alias("dropped")).select(
        "product_id", F.when(F.col("codes") != "", F.col("codes")).when(F.col("dropped"), "category").otherwise("copy").alias("fault")
    )


def revenue_bridge(
    mart: DataFrame,
    lines: DataFrame,
    line_errors: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    faults: DataFrame,
) -> DataFrame:
    """Lines and revenue by the table and fault that keep them out of the mart, those in the mart included.

    ``lines`` and ``line_errors`` are the clean and the rejected receipt lines,
    ``faults`` the result of ``product_faults``.  Lines of one product are
    added up before they meet its fault, so a product on very many lines costs
    no more than a rare one.
    """

    def entity(name: str) -> Column:
        return F.lit(name).alias("entity")

    reported = _totals(mart).select(entity("mart"), F.lit("reported").alias("reason"), "n_lines", "revenue")
    no_stock = _totals(sales_without_same_day_stock(lines, stock), "reason").select(entity("stock"), "reason", "n_lines", "revenue")
    parsed = line_errors.withColumns({"quantity": parse_decimal("quantity"), "price": parse_decimal("price")})
    missing = F.when(F.col("transaction_error_type") == "missing", F.col("product_id"))
    rejected = _totals(parsed, F.col("transaction_error_type").alias("code"), missing.alias("product_id"))
    known = products.select(F.col("product_id").alias("known_id"))
    traced = (
        rejected.withColumn("known_id", parse_int32("product_id"))
        .join(known.withColumn("known", F.lit(True)), "known_id", "left")
        .join(faults, "product_id", "left")
    )
    other = F.col("code") != "missing"
    traced = traced.select(
        F.when(other, "transaction").when(F.col("known"), "stores").otherwise("product").alias("entity"),
        F.when(other | F.col("known"), F.col("code")).otherwise(F.coalesce("fault", F.lit("unknown"))).alias("reason"),
        "n_lines",
        "revenue",
    )
    steps = reported.unionByName(no_stock).unionByName(traced).groupBy("entity", "reason")
    sums = steps.agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))
    return sums.where("n_lines > 0")


# The same result as plain SQL (DuckDB, over the six raw tables).
REVENUE_BRIDGE_SQL = with_clean_layer(
    f""", traced AS (
    SELECT CASE WHEN code2 = 'missing' AND pid NOT IN (SELECT product_id FROM prod_clean) THEN 'product'
             WHEN code2 = 'missing' THEN 'stores' WHEN code2 IS NOT NULL THEN 'transaction'
             WHEN t IS NULL OR NOT EXISTS (SELECT 1 FROM stock_clean k WHERE k.product_id = l.pid AND k.pos = l.pos
                 AND CAST(k.available_on AS DATE) = CAST(l.t AS DATE)) THEN 'stock'
             ELSE 'mart' END AS entity,
        code2, t, product_id,
        CASE WHEN abs(CAST(round(q, 0) AS DOUBLE) * CAST(round(p, 2) AS DOUBLE)) < {PRICE_LIMIT}
             THEN CAST(round(q, 0) AS DECIMAL(18,0)) * CAST(round(p, 2) AS DECIMAL(18,2)) ELSE 0 END AS value
    FROM tx_coded l
),
faults AS (
    SELECT product_id, string_agg(DISTINCT code, ',' ORDER BY code) AS codes FROM (
        SELECT product_id, unnest(hits) AS code FROM prod_hits UNION ALL SELECT product_id, code2 FROM prod_coded
    ) WHERE code <> '{WARNING}' GROUP BY 1
)
SELECT entity,
    CASE entity WHEN 'mart' THEN 'reported' WHEN 'stock' THEN CASE WHEN t IS NULL THEN 'no_time' ELSE 'no_stock' END
        WHEN 'product' THEN coalesce(f.codes,
            CASE WHEN l.product_id NOT IN (SELECT product_id FROM src_product WHERE product_id IS NOT NULL) THEN 'unknown'
                 WHEN l.product_id IN (SELECT product_id FROM prod_first WHERE product_id IS NOT NULL AND (category_id IS NULL
                     OR category_id NOT IN (SELECT category_id FROM cat_clean))) THEN 'category' ELSE 'copy' END)
        ELSE code2 END AS reason,
    count(*) AS n_lines, CAST(sum(value) AS DECIMAL(38,2)) AS revenue
FROM traced l LEFT JOIN faults f ON f.product_id = l.product_id GROUP BY 1, 2""",
    mart=False,
)
