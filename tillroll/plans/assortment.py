"""Classes of products by revenue and by steadiness of demand, and the age of the goods on hand."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import period_start, to_day
from tillroll.plans.analytics import WIDE_MONEY, stock_flow_reconciliation
from tillroll.plans.mart import with_clean_layer
from tillroll.session import written

# Shares of revenue up to which products are A and B; variation of weekly units up to which they are X and Y.
ABC_BORDERS = ("0.80", "0.95")
XYZ_BORDERS = ("0.5", "1")


def _revenue_ahead(products: DataFrame) -> DataFrame:
    """Add ``ahead``, the revenue of all products that sell better, and ``total``.

    The products are stored in ranges of falling revenue.  Only the sums of the
    ranges are added up in one task, so no task sees the whole assortment.
    """
    ranked = products.repartitionByRange(F.col("revenue").desc(), "product_id").withColumn("range", F.spark_partition_id())
    ranked = written(ranked, "revenue-ranges")
    ranges = ranked.groupBy("range").agg(F.sum("revenue").alias("range_revenue"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("range_revenue").over(earlier), F.lit(0)).alias("before_range"),
        F.sum("range_revenue").over(everything).cast(WIDE_MONEY).alias("total"),
    )
    better = Window.partitionBy("range").orderBy(F.col("revenue").desc(), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("revenue").over(better), F.lit(0))
    return ranked.withColumn("within", within).join(ranges, "range").withColumn(
        "ahead", (F.col("before_range") + F.col("within")).cast(WIDE_MONEY)
    )


def abc_xyz_classes(
    lines: DataFrame,
    products: DataFrame,
    abc_borders: tuple[str, str] = ABC_BORDERS,
    xyz_borders: tuple[str, str] = XYZ_BORDERS,
) -> DataFrame:
    """Each sold product with its revenue class (A, B, C) and its demand class (X, Y, Z).

    Returns and lines without a time are left out.  A product is A while those
    ahead of it bring less than the first share of all revenue, B while they
    bring less than the second.  It is X or Y if the standard deviation of its
    weekly units, weeks without sales included, is at most the first or second
    border times their mean.  Borders are decimal texts and hold exactly.
    """
    sold = lines.where("recorded_on IS NOT NULL AND order_type_id IS DISTINCT FROM 'RETURN'")
    weekly = sold.groupBy("product_id", period_start("recorded_on", "week").alias("week")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"), F.sum("quantity").alias("units")
    )
    weekly = written(weekly, "weekly-sales")
    weeks = weekly.agg((F.datediff(F.max("week"), F.min("week")) / 7 + 1).cast("decimal(8,0)")).scalar()
    units = F.col("units").cast("decimal(15,0)")
    totals = weekly.groupBy("product_id").agg(
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"),
        F.sum(units).cast("decimal(18,0)").alias("units"),
        F.sum(units * units).cast("decimal(30,0)").alias("squares"),
    )
    # Both times the square of the number of weeks: the variance, and the mean's square.
    spread = weeks * F.col("squares") - F.col("units") * F.col("units")
    classed = _revenue_ahead(totals.withColumn("spread", spread.cast("decimal(36,0)")))

    def below_share(border: str) -> Column:
        share = Fraction(border)
        return F.col("ahead") * F.lit(share.denominator) < F.col("total") * F.lit(share.numerator)

    def steady(border: str) -> Column:
        square = Fraction(border) ** 2
        return F.col("spread") * F.lit(square.denominator) <= F.col("units") * F.col("units") * F.lit(square.numerator)

    sells = F.col("units") > 0
    return classed.join(products.select("product_id", "name_short"), "product_id", "left").select(
        "product_id",
        "name_short",
        "revenue",
        F.when(below_share(abc_borders[0]), "A").when(below_share(abc_borders[1]), "B").otherwise("C").alias("abc"),
        F.when(sells, F.sqrt(F.col("spread").cast("double")) / F.col("units").cast("double")).alias("cv"),
        F.when(sells & steady(xyz_borders[0]), "X").when(sells & steady(xyz_borders[1]), "Y").otherwise("Z").alias("xyz"),
    )


def stock_age_and_value(lines: DataFrame, stock: DataFrame, stores: DataFrame) -> DataFrame:
    """The goods on hand at the last snapshot of each product and store, by the day they arrived.

    Goods arrive with the first snapshot, with stock that sales do not explain,
    and with returns.  They leave oldest first, so what is left is the latest
    arrivals, the oldest of them perhaps in part.
    """
    flows = stock_flow_reconciliation(lines, stock, stores).select(
        "product_id",
        "pos",
        F.col("to_day").alias("received_on"),
        (F.greatest("unexplained", F.lit(0)) + F.greatest(-F.col("sold"), F.lit(0))).alias("came"),
    )
    snapshots = stock.join(stores.select("pos"), "pos", "left_semi").select(
        "product_id", "pos", to_day("available_on").alias("received_on"), "available_quantity", "cost_per_item"
    )
    newest_first = Window.partitionBy("product_id", "pos").orderBy(F.col("received_on").desc())
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    arrivals = (
        snapshots.join(flows, ["product_id", "pos", "received_on"], "left")
        # Only the first snapshot follows no other.
        .withColumn("came", F.coalesce("came", "available_quantity"))
        .withColumn("came_later", F.coalesce(F.sum("came").over(newer), F.lit(0)))
        .withColumn("on_hand", F.first("available_quantity").over(newest_first))
        .withColumn("last_day", F.first("received_on").over(newest_first))
    )
    left = arrivals.withColumn("quantity", F.least(F.col("came"), F.col("on_hand") - F.col("came_later"))).where("quantity > 0")
    return left.select(
        "product_id",
        "pos",
        "received_on",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.datediff("last_day", "received_on").alias("age_days"),
        "cost_per_item",
        (F.col("quantity") * F.col("cost_per_item")).cast(WIDE_MONEY).alias("value"),
    )


# The same results as plain SQL (DuckDB, over the six raw tables).
ABC_XYZ_CLASSES_SQL = with_clean_layer(
    """, sold AS (
    SELECT *, CAST(date_trunc('week', recorded_on) AS DATE) AS week FROM tx_clean
    WHERE recorded_on IS NOT NULL AND order_type_id IS DISTINCT FROM 'RETURN'
),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM sold),
demand AS (
    SELECT p.product_id, w.week, coalesce(sum(s.quantity), 0) AS units
    FROM (SELECT DISTINCT product_id FROM sold) p CROSS JOIN weeks w
    LEFT JOIN sold s ON s.product_id = p.product_id AND s.week = w.week GROUP BY 1, 2
),
steadiness AS (
    SELECT product_id, CASE WHEN sum(units) > 0 THEN stddev_pop(units) / avg(units) END AS cv FROM demand GROUP BY 1
),
ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS ahead, sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(price * quantity) AS revenue FROM sold GROUP BY 1)
)
SELECT r.product_id, p.name_short, CAST(r.revenue AS DECIMAL(38,2)) AS revenue,
    CASE WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc,
    s.cv, CASE WHEN s.cv <= 0.5 THEN 'X' WHEN s.cv <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked r JOIN steadiness s USING (product_id) LEFT JOIN prod_clean p ON p.product_id = r.product_id""",
    mart=False,
)

STOCK_AGE_AND_VALUE_SQL = with_clean_layer(
    """, snapshots AS (
    SELECT product_id, pos, CAST(available_on AS DATE) AS day, available_quantity AS units, cost_per_item,
        lag(CAST(available_on AS DATE)) OVER w AS previous_day, lag(available_quantity) OVER w AS previous
    FROM stock_clean WHERE pos IN (SELECT pos FROM store_clean) WINDOW w AS (PARTITION BY product_id, pos ORDER BY available_on)
),
flows AS (
    SELECT s.product_id, s.pos, s.day, s.units, s.cost_per_item, s.previous,
        coalesce(sum(CASE WHEN t.order_type_id = 'RETURN' THEN -t.quantity ELSE t.quantity END), 0) AS sold
    FROM snapshots s LEFT JOIN tx_clean t ON t.product_id = s.product_id AND t.pos = s.pos
        AND CAST(t.recorded_on AS DATE) >= s.previous_day AND CAST(t.recorded_on AS DATE) < s.day
    GROUP BY ALL
),
arrivals AS (
    SELECT *, CASE WHEN previous IS NULL THEN units ELSE greatest(units - previous + sold, 0) + greatest(-sold, 0) END AS came
    FROM flows
),
stacked AS (
    SELECT *, sum(came) OVER w - came AS came_later, first_value(units) OVER w AS on_hand, first_value(day) OVER w AS last_day
    FROM arrivals WINDOW w AS (PARTITION BY product_id, pos ORDER BY day DESC)
)
SELECT product_id, pos, day AS received_on, CAST(least(came, on_hand - came_later) AS BIGINT) AS quantity,
    CAST(last_day - day AS INTEGER) AS age_days, cost_per_item,
    CAST(CAST(least(came, on_hand - came_later) AS BIGINT) * cost_per_item AS DECIMAL(38,2)) AS value
FROM stacked WHERE least(came, on_hand - came_later) > 0""",
    mart=False,
)
