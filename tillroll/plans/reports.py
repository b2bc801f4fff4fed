"""Dashboard reports over the mart.

Every report is one aggregation (combined map-side before the shuffle) and,
where the dashboard shows an order, a sort.  Sums of money stay exact
decimals; means are rounded to six places, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import period_start, rounded_mean, to_day
from tillroll.plans.sqltext import rounded_ratio

MONEY_SUM = "decimal(20,2)"

# Reorder advice: threshold of critically low stock and the three status labels
# ("purchase needed: critical minimum", "purchase needed: high demand",
# "no purchase needed").
LOW_STOCK_THRESHOLD = 5
STATUS_CRITICAL = "Необходима закупка. Критический минимум товара"
STATUS_HIGH_DEMAND = "Необходима закупка. Повышенный спрос"
STATUS_NO_REORDER = "Закупка не требуется"


def _revenue() -> F.Column:
    return F.sum("revenue").cast(MONEY_SUM).alias("revenue")


def total_revenue(mart: DataFrame) -> DataFrame:
    return mart.agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))


def average_line_revenue(mart: DataFrame) -> DataFrame:
    """Mean revenue per mart line (the dashboard titles it "average receipt")."""
    return mart.agg(
        rounded_mean(F.sum("revenue"), F.count("revenue"), 6, "decimal(14,6)").alias("average_line_revenue")
    )


def average_discount(mart: DataFrame) -> DataFrame:
    """Mean of the already rounded discount rate, over lines that have one."""
    return mart.agg(rounded_mean(F.sum("sale"), F.count("sale"), 6, "decimal(14,6)").alias("average_discount"))


def units_sold(mart: DataFrame) -> DataFrame:
    return mart.agg(F.sum("quantity").cast("bigint").alias("units_sold"))


def revenue_by_store(mart: DataFrame) -> DataFrame:
    return mart.groupBy("pos_name").agg(_revenue())


def daily_revenue_by_store(mart: DataFrame) -> DataFrame:
    return mart.groupBy(to_day("date").alias("day"), "pos_name").agg(_revenue()).orderBy("day", "pos_name")


def product_revenue_ranking(mart: DataFrame) -> DataFrame:
    """Revenue per category, product name and store, largest first (titled profit, sums revenue)."""
    return (
        mart.groupBy("category_name", "name_short", "pos_name")
        .agg(_revenue())
        .orderBy(F.col("revenue").desc(), "category_name", "name_short", "pos_name")
    )


def revenue_by_period(mart: DataFrame, grain: str, name: str) -> DataFrame:
    return mart.groupBy(period_start("date", grain).alias(name)).agg(_revenue()).orderBy(name)


def daily_revenue(mart: DataFrame) -> DataFrame:
    return revenue_by_period(mart, "day", "day")


def weekly_revenue(mart: DataFrame) -> DataFrame:
    """Weeks start on Monday and are not cut at year ends."""
    return revenue_by_period(mart, "week", "week_start")


def monthly_revenue(mart: DataFrame) -> DataFrame:
    return revenue_by_period(mart, "month", "month_start")


def _ranked(df: DataFrame, name: str, k: int, descending: bool) -> DataFrame:
    """First ``k`` groups by revenue; ties broken by name in code-point order, NULL name last."""
    rev = F.col("revenue").desc() if descending else F.col("revenue").asc()
    return df.orderBy(rev, F.col(name).asc_nulls_last()).limit(k)


def category_revenue(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category_name").agg(_revenue())


def top_categories(mart: DataFrame, k: int = 10) -> DataFrame:
    return _ranked(category_revenue(mart), "category_name", k, True)


def bottom_categories(mart: DataFrame, k: int = 10) -> DataFrame:
    """Least revenue among categories that sold; categories without lines are not considered."""
    return _ranked(category_revenue(mart), "category_name", k, False)


def leading_category(mart: DataFrame) -> DataFrame:
    """One-row frame holding the category with the most revenue (``_chosen``)."""
    return top_categories(mart, 1).select(F.col("category_name").alias("_chosen"))


def _products_in(mart: DataFrame, category: str | None) -> DataFrame:
    if category is not None:
        rows = mart.where(F.col("category_name") == F.lit(category))
    else:
        rows = mart.join(leading_category(mart), F.col("category_name") == F.col("_chosen"), "left_semi")
    return rows.groupBy("name_short").agg(_revenue())


def top_products_in_category(mart: DataFrame, category: str | None = None, k: int = 10) -> DataFrame:
    """Best product names in ``category`` (default: the category with the most revenue)."""
    return _ranked(_products_in(mart, category), "name_short", k, True)


def bottom_products_in_category(mart: DataFrame, category: str | None = None, k: int = 10) -> DataFrame:
    """Worst product names in ``category`` (default: the category with the most revenue)."""
    return _ranked(_products_in(mart, category), "name_short", k, False)


def reorder_recommendations(
    mart: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
    critical: str = STATUS_CRITICAL,
    high_demand: str = STATUS_HIGH_DEMAND,
    no_reorder: str = STATUS_NO_REORDER,
) -> DataFrame:
    """Units sold and lowest stock seen per (product, name, store, category, cost).

    A change of cost splits a product's rows into separate groups.
    """
    groups = mart.groupBy("product_id", "name_short", "pos_name", "category_name", "cost_per_item").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.min("available_quantity").alias("lowest_stock"),
    )
    status = (
        F.when(F.col("lowest_stock").isNull() | (F.col("lowest_stock") <= F.lit(threshold)), F.lit(critical))
        .when(F.col("units_sold") > F.col("lowest_stock"), F.lit(high_demand))
        .otherwise(F.lit(no_reorder))
    )
    return groups.withColumn("status", status)


def reorder_status_counts(mart: DataFrame) -> DataFrame:
    return reorder_recommendations(mart).groupBy("status").agg(F.count(F.lit(1)).alias("n_groups"))


def daily_product_units(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy(to_day("date").alias("day"), "name_short")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .orderBy("day", "units", F.col("name_short").asc_nulls_first())
    )


def daily_product_stock(mart: DataFrame) -> DataFrame:
    """Stock per day and product name, a snapshot counted once per sale line."""
    return (
        mart.groupBy(to_day("date").alias("day"), "name_short")
        .agg(F.sum("available_quantity").cast("bigint").alias("stock_units"))
        .orderBy("day", "name_short")
    )


def daily_category_product_stock(mart: DataFrame) -> DataFrame:
    """As daily_product_stock, also split by category."""
    return (
        mart.groupBy(to_day("date").alias("day"), "category_name", "name_short")
        .agg(F.sum("available_quantity").cast("bigint").alias("stock_units"))
        .orderBy("day", "category_name", "name_short")
    )


# The same result as plain SQL (DuckDB, over the six raw tables; ``mart`` is the mart step).
def _over_mart(select_sql: str) -> str:
    from tillroll.plans.mart import with_clean_layer

    return with_clean_layer(select_sql)


def _mean6(cents_sum: str, count: str) -> str:
    return f"CAST({rounded_ratio(cents_sum, f'100 * ({count})', 6)} AS DECIMAL(14,6))"


TOTAL_REVENUE_SQL = _over_mart("SELECT CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue FROM mart")
AVERAGE_LINE_REVENUE_SQL = _over_mart(
    f"SELECT {_mean6('sum(CAST(revenue * 100 AS HUGEINT))', 'count(revenue)')} AS average_line_revenue FROM mart"
)
AVERAGE_DISCOUNT_SQL = _over_mart(
    f"SELECT {_mean6('sum(CAST(sale * 100 AS HUGEINT))', 'count(sale)')} AS average_discount FROM mart"
)
UNITS_SOLD_SQL = _over_mart("SELECT CAST(sum(quantity) AS BIGINT) AS units_sold FROM mart")
REVENUE_BY_STORE_SQL = _over_mart(
    "SELECT pos_name, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY pos_name"
)
DAILY_REVENUE_BY_STORE_SQL = _over_mart(
    "SELECT CAST(date AS DATE) AS day, pos_name, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue "
    "FROM mart GROUP BY 1, 2 ORDER BY 1"
)
PRODUCT_REVENUE_RANKING_SQL = _over_mart(
    "SELECT category_name, name_short, pos_name, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue "
    "FROM mart GROUP BY 1, 2, 3 ORDER BY 4 DESC"
)
DAILY_REVENUE_SQL = _over_mart(
    "SELECT CAST(date AS DATE) AS day, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY 1 ORDER BY 1"
)
WEEKLY_REVENUE_SQL = _over_mart(
    "SELECT CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_start, "
    "CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY 1 ORDER BY 1"
)
MONTHLY_REVENUE_SQL = _over_mart(
    "SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month_start, "
    "CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY 1 ORDER BY 1"
)
_CATEGORY_REVENUE = "SELECT category_name, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart GROUP BY 1"
TOP_CATEGORIES_SQL = _over_mart(f"{_CATEGORY_REVENUE} ORDER BY revenue DESC, category_name ASC NULLS LAST LIMIT 10")
BOTTOM_CATEGORIES_SQL = _over_mart(f"{_CATEGORY_REVENUE} ORDER BY revenue ASC, category_name ASC NULLS LAST LIMIT 10")
_CHOSEN = f"({_CATEGORY_REVENUE} ORDER BY revenue DESC, category_name ASC NULLS LAST LIMIT 1)"
_PRODUCTS_IN_CHOSEN = (
    "SELECT name_short, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM mart "
    f"WHERE category_name = (SELECT category_name FROM {_CHOSEN}) GROUP BY 1"
)
TOP_PRODUCTS_IN_CATEGORY_SQL = _over_mart(
    f"{_PRODUCTS_IN_CHOSEN} ORDER BY revenue DESC, name_short ASC NULLS LAST LIMIT 10"
)
BOTTOM_PRODUCTS_IN_CATEGORY_SQL = _over_mart(
    f"{_PRODUCTS_IN_CHOSEN} ORDER BY revenue ASC, name_short ASC NULLS LAST LIMIT 10"
)
_REORDER = f"""SELECT product_id, name_short, pos_name, category_name, cost_per_item,
    CAST(sum(quantity) AS BIGINT) AS units_sold, min(available_quantity) AS lowest_stock,
    CASE WHEN min(available_quantity) IS NULL OR min(available_quantity) <= {LOW_STOCK_THRESHOLD} THEN '{STATUS_CRITICAL}'
         WHEN sum(quantity) > min(available_quantity) THEN '{STATUS_HIGH_DEMAND}'
         ELSE '{STATUS_NO_REORDER}' END AS status
FROM mart GROUP BY 1, 2, 3, 4, 5"""
REORDER_RECOMMENDATIONS_SQL = _over_mart(_REORDER)
REORDER_STATUS_COUNTS_SQL = _over_mart(f"SELECT status, count(*) AS n_groups FROM ({_REORDER}) GROUP BY status")
DAILY_PRODUCT_UNITS_SQL = _over_mart(
    "SELECT CAST(date AS DATE) AS day, name_short, CAST(sum(quantity) AS BIGINT) AS units "
    "FROM mart GROUP BY 1, 2 ORDER BY 1, 3, 2"
)
DAILY_PRODUCT_STOCK_SQL = _over_mart(
    "SELECT CAST(date AS DATE) AS day, name_short, CAST(sum(available_quantity) AS BIGINT) AS stock_units "
    "FROM mart GROUP BY 1, 2 ORDER BY 1"
)
DAILY_CATEGORY_PRODUCT_STOCK_SQL = _over_mart(
    "SELECT CAST(date AS DATE) AS day, category_name, name_short, "
    "CAST(sum(available_quantity) AS BIGINT) AS stock_units FROM mart GROUP BY 1, 2, 3 ORDER BY 1"
)
