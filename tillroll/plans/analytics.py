"""Analyses beyond the dashboard: brand and profit views, receipts, velocity, stock cover.

Inputs are the mart (M), the clean receipt lines at clean stores (T), the
clean stores (S) and the clean stock snapshots (K).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.mart import build_mart
from tillroll.functions import period_start, rounded_mean, to_day
from tillroll.plans.sqltext import rounded_ratio

MONEY_SUM = "decimal(20,2)"
WIDE_MONEY = "decimal(38,2)"
# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10000
LOW_STOCK_UNITS = 5


def _line_value() -> F.Column:
    return F.col("price") * F.col("quantity")


def revenue_by_brand(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy("brand")
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .orderBy(F.col("revenue").desc(), "brand")
    )


def gross_profit_by_product_store(mart: DataFrame) -> DataFrame:
    """Revenue minus quantity times the same-day unit cost, per product and store."""
    cost = F.col("quantity") * F.col("cost_per_item")
    out = mart.groupBy("product_id", "name_short", "pos_name").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum(cost).cast(WIDE_MONEY).alias("cost_of_goods"),
        F.count(F.when(F.col("cost_per_item").isNull(), F.lit(1))).alias("lines_without_cost"),
    )
    return out.select(
        "product_id",
        "name_short",
        "pos_name",
        "revenue",
        "cost_of_goods",
        (F.col("revenue") - F.col("cost_of_goods")).cast(WIDE_MONEY).alias("gross_profit"),
        "lines_without_cost",
    )


def receipts(lines: DataFrame) -> DataFrame:
    """One row per receipt (transaction_id, pos) with its value, summed over its lines."""
    return lines.groupBy("transaction_id", "pos").agg(F.sum(_line_value()).cast(WIDE_MONEY).alias("value"))


def average_receipt_value(lines: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = receipts(lines).groupBy("pos").agg(
        F.count(F.lit(1)).alias("n_receipts"), F.sum("value").cast(WIDE_MONEY).alias("total_value")
    )
    return per_store.join(stores.select("pos", "pos_name"), "pos", "left").select(
        "pos",
        "pos_name",
        "n_receipts",
        "total_value",
        rounded_mean(F.col("total_value"), F.col("n_receipts"), 6, "decimal(38,6)").alias("avg_receipt_value"),
    )


def receipt_value_quantiles(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile receipt value per store from a mergeable
    quantile sketch; each result is the value of an actual receipt."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = receipts(lines).groupBy("pos").agg(F.count(F.lit(1)).alias("n_receipts"), q.alias("_q"))
    return out.select(
        "pos",
        "n_receipts",
        *[F.col("_q")[i].cast(WIDE_MONEY).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_assortment_by_store_month(mart: DataFrame) -> DataFrame:
    """Distinct products sold per store and month.

    Counted exactly with two aggregation levels: the (store, month, product)
    triples are bounded by the catalogue, not by the number of sales, so the
    exact count costs no more than a sketch and is exact for small groups too.
    """
    month = period_start("date", "month").alias("month_start")
    triples = mart.groupBy("pos_name", month, "product_id").agg(F.lit(1).alias("_one"))
    return triples.groupBy("pos_name", "month_start").agg(F.count("product_id").alias("distinct_products"))


def discount_by_category(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("sale") > 0, F.lit(1))).alias("n_discounted"),
        rounded_mean(F.sum("sale"), F.count("sale"), 6, "decimal(14,6)").alias("avg_sale"),
    )


def monthly_revenue_by_store(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy(period_start("date", "month").alias("month_start"), "pos_name")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .orderBy("month_start", "pos_name")
    )


def daily_store_stock_summary(stock: DataFrame, low_units: int = LOW_STOCK_UNITS) -> DataFrame:
    """Stock position per day and store, every snapshot counted once."""
    return stock.groupBy(to_day("available_on").alias("day"), "pos").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count(F.when(F.col("available_quantity") <= F.lit(low_units), F.lit(1))).alias("n_low"),
        F.sum("available_quantity").cast("decimal(20,5)").alias("total_units"),
    )


def average_daily_units(lines: DataFrame) -> DataFrame:
    """Units sold per product and store, per day on which the product sold there."""
    daily = lines.groupBy("product_id", "pos", to_day("recorded_on").alias("_day")).agg(
        F.sum("quantity").alias("_units")
    )
    out = daily.groupBy("product_id", "pos").agg(
        F.sum("_units").cast("bigint").alias("units_sold"), F.count("_day").alias("active_days")
    )
    return out.withColumn(
        "avg_units_per_active_day", rounded_mean(F.col("units_sold"), F.col("active_days"), 6, "decimal(38,6)")
    )


def stock_flow_reconciliation(lines: DataFrame, stock: DataFrame, stores: DataFrame) -> DataFrame:
    """How much stock appeared (above 0) or vanished (below 0) between snapshots beyond what was sold.

    A snapshot shows the stock at the start of its day; returns count as
    negative sales.  Snapshots and daily sales of a product in a store run
    through one window, so each sale falls to the last snapshot up to its day.
    """
    units = F.when(F.col("order_type_id") == "RETURN", -F.col("quantity")).otherwise(F.col("quantity"))
    sales = (
        lines.where("recorded_on IS NOT NULL")
        .groupBy("product_id", "pos", to_day("recorded_on").alias("day"))
        .agg(F.sum(units.cast("long")).alias("units"))
    )
    snapshots = stock.join(stores.select("pos"), "pos", "left_semi").select(
        "product_id", "pos", to_day("available_on").alias("day"), F.col("available_quantity").alias("opening")
    )
    so_far = Window.partitionBy("product_id", "pos").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("product_id", "pos").orderBy("from_day")
    return (
        snapshots.join(sales, ["product_id", "pos", "day"], "full")
        .withColumn("sold_before", F.coalesce(F.sum("units").over(so_far), F.lit(0)))
        .where("opening IS NOT NULL")
        .withColumnRenamed("day", "from_day")
        .withColumn("to_day", F.lead("from_day").over(following))
        .withColumn("closing", F.lead("opening").over(following))
        .withColumn("sold", F.lead("sold_before").over(following) - F.col("sold_before"))
        .where("to_day IS NOT NULL")
        .select("product_id", "pos", "from_day", "to_day", "opening", "closing", "sold")
        .withColumn("unexplained", F.expr("cast(closing - opening + sold AS decimal(38,5))"))
    )


def stock_days_of_cover(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Days the latest stock of each product and store lasts at its average daily sales.

    The sales span is one scalar, taken from the per-pair aggregate (first and
    last sale day) and attached as a scalar subquery.
    """
    day = to_day("recorded_on")
    sold = lines.groupBy("product_id", "pos").agg(
        F.sum("quantity").alias("_units"), F.min(day).alias("_first"), F.max(day).alias("_latest")
    )
    span = sold.agg((F.datediff(F.max("_latest"), F.min("_first")) + F.lit(1)).alias("span")).scalar()
    latest = stock.groupBy("product_id", "pos").agg(
        F.max("available_on").alias("_last"),
        F.max_by("available_quantity", "available_on").alias("last_quantity"),
    )
    out = latest.join(sold, ["product_id", "pos"], "left")
    daily = F.coalesce(F.col("_units"), F.lit(0)).cast("double") / span.cast("double")
    return out.select(
        "product_id",
        "pos",
        to_day("_last").alias("last_day"),
        "last_quantity",
        daily.alias("daily_units"),
    ).withColumn(
        "days_of_cover",
        F.when(F.col("daily_units") != F.lit(0.0), F.col("last_quantity").cast("double") / F.col("daily_units")),
    )


def revenue_by_order_type(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_type_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_value()).cast(WIDE_MONEY).alias("value"),
    )


def hourly_revenue_profile(mart: DataFrame) -> DataFrame:
    return mart.groupBy("pos_name", F.hour("date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )


def unsold_stocked_products(stock: DataFrame, transactions: DataFrame) -> DataFrame:
    """Product and store pairs with stock on hand that never sold there."""
    stocked = stock.where(F.col("available_quantity") > 0)
    pairs = stocked.groupBy("product_id", "pos").agg(
        F.count(F.lit(1)).alias("stock_days"),
        F.max("available_on").alias("_last"),
        F.max_by("available_quantity", "available_on").alias("last_quantity"),
    )
    sold = transactions.select("product_id", "pos").distinct()
    return pairs.join(sold, ["product_id", "pos"], "left_anti").select(
        "product_id", "pos", "stock_days", to_day("_last").alias("last_day"), "last_quantity"
    )


def sales_without_same_day_stock(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Clean lines at clean stores the mart leaves out: no time, or no stock row that day."""
    snapshots = stock.select(to_day("available_on").alias("_day"), "product_id", "pos").distinct()
    timed = lines.where(F.col("recorded_on").isNotNull()).withColumn("_day", to_day("recorded_on"))
    no_stock = timed.join(snapshots, ["_day", "product_id", "pos"], "left_anti").withColumn("reason", F.lit("no_stock"))
    no_time = lines.where(F.col("recorded_on").isNull()).withColumn("reason", F.lit("no_time"))
    cols = ["transaction_id", "product_id", "pos", "recorded_on", "quantity", "price", "reason"]
    return no_stock.select(*cols).unionByName(no_time.select(*cols))


def cost_change_log(stock: DataFrame) -> DataFrame:
    """Every change of unit cost per product and store between consecutive
    snapshots that carry a cost: the day, the previous and the new cost.

    The window runs per (product, store), whose size is bounded by the number
    of snapshot days, so no partition grows with the number of products.
    """
    costed = stock.where(F.col("cost_per_item").isNotNull())
    w = Window.partitionBy("product_id", "pos").orderBy("available_on")
    with_prev = costed.withColumn("previous_cost", F.lag("cost_per_item").over(w))
    changed = with_prev.where(F.col("previous_cost").isNotNull() & (F.col("previous_cost") != F.col("cost_per_item")))
    return changed.select(
        "product_id",
        "pos",
        to_day("available_on").alias("day"),
        "previous_cost",
        F.col("cost_per_item").alias("new_cost"),
        (F.col("cost_per_item") - F.col("previous_cost")).cast("decimal(11,2)").alias("change"),
    )


def above_list_price_sales(
    lines: DataFrame, products: DataFrame, categories: DataFrame, brands: DataFrame, stores: DataFrame, stock: DataFrame
) -> DataFrame:
    """Mart lines sold above their list price, per store and category.

    Prices are compared themselves: the mart's rounded discount hides small
    markups and is empty where the list price is 0.  ``max_markup`` is the
    largest amount by which a unit price exceeded its list price.
    """
    above = lines.where(F.col("price") > F.col("price_full"))
    sold = build_mart(above, products, categories, brands, stores, stock, keep=("price_full",))
    return sold.groupBy("pos_name", "category_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.max(F.col("price") - F.col("price_full")).cast("decimal(10,2)").alias("max_markup"),
    )


# The same result as plain SQL (DuckDB, over the six raw tables; ``mart``, ``tx_clean``,
# ``store_clean`` and ``stock_clean`` are steps of the clean layer).
def _over_layer(select_sql: str) -> str:
    from tillroll.plans.mart import with_clean_layer

    return with_clean_layer(select_sql)


_LINES = "(SELECT * FROM tx_clean WHERE pos IN (SELECT pos FROM store_clean))"
_RECEIPTS = f"(SELECT transaction_id, pos, sum(price * quantity) AS value FROM {_LINES} GROUP BY 1, 2)"

REVENUE_BY_BRAND_SQL = _over_layer(
    "SELECT brand, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    "count(*) AS n_lines FROM mart GROUP BY 1 ORDER BY 2 DESC"
)
GROSS_PROFIT_BY_PRODUCT_STORE_SQL = _over_layer(
    """SELECT product_id, name_short, pos_name, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
    CAST(sum(quantity * cost_per_item) AS DECIMAL(38,2)) AS cost_of_goods,
    CAST(sum(revenue) - sum(quantity * cost_per_item) AS DECIMAL(38,2)) AS gross_profit,
    count(*) FILTER (WHERE cost_per_item IS NULL) AS lines_without_cost
FROM mart GROUP BY 1, 2, 3"""
)
AVERAGE_RECEIPT_VALUE_SQL = _over_layer(
    f"""SELECT r.pos, s.pos_name, count(*) AS n_receipts, CAST(sum(r.value) AS DECIMAL(38,2)) AS total_value,
    CAST({rounded_ratio('sum(CAST(r.value * 100 AS HUGEINT))', '100 * count(*)', 6)} AS DECIMAL(38,6)) AS avg_receipt_value
FROM {_RECEIPTS} r LEFT JOIN store_clean s ON s.pos = r.pos GROUP BY r.pos, s.pos_name"""
)
APPROX_ASSORTMENT_BY_STORE_MONTH_SQL = _over_layer(
    "SELECT pos_name, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month_start, "
    "count(DISTINCT product_id) AS distinct_products FROM mart GROUP BY 1, 2"
)
DISCOUNT_BY_CATEGORY_SQL = _over_layer(
    f"""SELECT category_name, count(*) AS n_lines, count(*) FILTER (WHERE sale > 0) AS n_discounted,
    CAST({rounded_ratio('sum(CAST(sale * 100 AS HUGEINT))', '100 * count(sale)', 6)} AS DECIMAL(14,6)) AS avg_sale
FROM mart GROUP BY 1"""
)
MONTHLY_REVENUE_BY_STORE_SQL = _over_layer(
    "SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month_start, pos_name, "
    "CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY 1, 2 ORDER BY 1, 2"
)
DAILY_STORE_STOCK_SUMMARY_SQL = _over_layer(
    f"""SELECT CAST(available_on AS DATE) AS day, pos, count(*) AS n_products,
    count(*) FILTER (WHERE available_quantity <= {LOW_STOCK_UNITS}) AS n_low,
    CAST(sum(available_quantity) AS DECIMAL(20,5)) AS total_units
FROM stock_clean GROUP BY 1, 2"""
)
AVERAGE_DAILY_UNITS_SQL = _over_layer(
    f"""SELECT product_id, pos, CAST(sum(quantity) AS BIGINT) AS units_sold,
    count(DISTINCT CAST(recorded_on AS DATE)) AS active_days,
    CAST({rounded_ratio('sum(quantity)', 'count(DISTINCT CAST(recorded_on AS DATE))', 6)} AS DECIMAL(38,6))
        AS avg_units_per_active_day
FROM {_LINES} GROUP BY 1, 2"""
)
STOCK_DAYS_OF_COVER_SQL = _over_layer(
    f"""SELECT k.product_id, k.pos, CAST(k.last_on AS DATE) AS last_day, k.last_quantity,
    CAST(coalesce(u.units, 0) AS DOUBLE) / CAST(sp.span AS DOUBLE) AS daily_units,
    CASE WHEN CAST(coalesce(u.units, 0) AS DOUBLE) / CAST(sp.span AS DOUBLE) <> 0
         THEN CAST(k.last_quantity AS DOUBLE) / (CAST(coalesce(u.units, 0) AS DOUBLE) / CAST(sp.span AS DOUBLE)) END
        AS days_of_cover
FROM (SELECT product_id, pos, max(available_on) AS last_on, arg_max(available_quantity, available_on) AS last_quantity
      FROM stock_clean GROUP BY 1, 2) k
LEFT JOIN (SELECT product_id, pos, sum(quantity) AS units FROM {_LINES} GROUP BY 1, 2) u
    ON u.product_id = k.product_id AND u.pos = k.pos
LEFT JOIN (SELECT date_diff('day', min(CAST(recorded_on AS DATE)), max(CAST(recorded_on AS DATE))) + 1 AS span
           FROM {_LINES}) sp ON true"""
)
STOCK_FLOW_RECONCILIATION_SQL = _over_layer(
    """SELECT s.product_id, s.pos, s.from_day, s.to_day, s.opening, s.closing, CAST(coalesce(sum(t.units), 0) AS BIGINT) AS sold,
    CAST(s.closing - s.opening + coalesce(sum(t.units), 0) AS DECIMAL(38,5)) AS unexplained
FROM (SELECT product_id, pos, CAST(available_on AS DATE) AS from_day, available_quantity AS opening,
          lead(CAST(available_on AS DATE)) OVER w AS to_day, lead(available_quantity) OVER w AS closing
      FROM stock_clean WHERE pos IN (SELECT pos FROM store_clean)
      WINDOW w AS (PARTITION BY product_id, pos ORDER BY available_on)) s
LEFT JOIN (SELECT product_id, pos, CAST(recorded_on AS DATE) AS day,
               CASE WHEN order_type_id = 'RETURN' THEN -quantity ELSE quantity END AS units FROM tx_clean) t
    ON t.product_id = s.product_id AND t.pos = s.pos AND t.day >= s.from_day AND t.day < s.to_day
WHERE s.to_day IS NOT NULL GROUP BY s.product_id, s.pos, s.from_day, s.to_day, s.opening, s.closing"""
)
REVENUE_BY_ORDER_TYPE_SQL = _over_layer(
    f"""SELECT order_type_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(price * quantity) AS DECIMAL(38,2)) AS value FROM {_LINES} GROUP BY 1"""
)
HOURLY_REVENUE_PROFILE_SQL = _over_layer(
    "SELECT pos_name, CAST(hour(date) AS INTEGER) AS hour, count(*) AS n_lines, "
    "CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY 1, 2"
)
UNSOLD_STOCKED_PRODUCTS_SQL = _over_layer(
    """SELECT product_id, pos, count(*) AS stock_days, CAST(max(available_on) AS DATE) AS last_day,
    arg_max(available_quantity, available_on) AS last_quantity
FROM stock_clean k
WHERE available_quantity > 0
  AND NOT EXISTS (SELECT 1 FROM tx_clean t WHERE t.product_id = k.product_id AND t.pos = k.pos)
GROUP BY 1, 2"""
)
SALES_WITHOUT_SAME_DAY_STOCK_SQL = _over_layer(
    f"""SELECT transaction_id, product_id, pos, recorded_on, quantity, price,
    CASE WHEN recorded_on IS NULL THEN 'no_time' ELSE 'no_stock' END AS reason
FROM {_LINES} t
WHERE recorded_on IS NULL OR NOT EXISTS (
    SELECT 1 FROM stock_clean k WHERE k.product_id = t.product_id AND k.pos = t.pos
      AND CAST(k.available_on AS DATE) = CAST(t.recorded_on AS DATE))"""
)
COST_CHANGE_LOG_SQL = _over_layer(
    """SELECT product_id, pos, CAST(available_on AS DATE) AS day, previous_cost, cost_per_item AS new_cost,
    CAST(cost_per_item - previous_cost AS DECIMAL(11,2)) AS change
FROM (SELECT *, lag(cost_per_item) OVER (PARTITION BY product_id, pos ORDER BY available_on) AS previous_cost
      FROM stock_clean WHERE cost_per_item IS NOT NULL)
WHERE previous_cost IS NOT NULL AND previous_cost <> cost_per_item"""
)
ABOVE_LIST_PRICE_SALES_SQL = _over_layer(
    """SELECT s.pos_name, c.category_name, count(*) AS n_lines,
    CAST(sum(round(t.price * t.quantity, 2)) AS DECIMAL(20,2)) AS revenue,
    CAST(max(t.price - t.price_full) AS DECIMAL(10,2)) AS max_markup
FROM tx_clean t
JOIN stock_clean k ON k.product_id = t.product_id AND k.pos = t.pos
    AND CAST(k.available_on AS DATE) = CAST(t.recorded_on AS DATE)
JOIN store_clean s ON s.pos = t.pos
LEFT JOIN prod_clean p ON p.product_id = t.product_id
LEFT JOIN cat_clean c ON c.category_id = p.category_id
WHERE t.price > t.price_full GROUP BY 1, 2"""
)
