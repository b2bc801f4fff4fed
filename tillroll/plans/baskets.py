"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.mart import with_clean_layer
from tillroll.session import written

RECEIPT = ["transaction_id", "pos"]


def sold_lines(lines: DataFrame) -> DataFrame:
    """Receipt lines without returns; a missing order type counts as a sale."""
    return lines.where(F.coalesce(F.col("order_type_id") != "RETURN", F.lit(True)))


def products_bought_together(lines: DataFrame, products: DataFrame, min_receipts: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_receipts`` receipts.

    ``lines`` are clean receipt lines, ``products`` the clean products.  Returns
    product_a < product_b with their names, n_together, n_a, n_b (receipts with
    both, and with each), confidence_ab, confidence_ba and lift.

    Receipts are joined with themselves by receipt, so a product that is on
    half of all receipts is spread like the receipts are, and its pairs are
    counted before they are shuffled.  Products on fewer than ``min_receipts``
    receipts can have no such pair and are left out before pairing.
    """
    items = written(sold_lines(lines).select(*RECEIPT, "product_id").distinct(), "baskets")
    receipts = items.select(*RECEIPT).distinct().agg(F.count("*").alias("receipts"))
    counts = written(items.groupBy("product_id").agg(F.count("*").alias("n")), "basket-counts")
    often = items.join(counts.where(F.col("n") >= min_receipts).select("product_id"), "product_id")

    one = often.select(*RECEIPT, F.col("product_id").alias("product_a"))
    two = often.select(*(F.col(c).alias(f"_{c}") for c in RECEIPT), F.col("product_id").alias("product_b"))
    same_receipt = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECEIPT]
    pairs = (
        one.join(two, [*same_receipt, F.col("product_a") < F.col("product_b")])
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_together"))
        .where(F.col("n_together") >= min_receipts)
    )
    known = counts.join(products.select("product_id", "name_short"), "product_id", "left")
    for side in ("a", "b"):
        named = known.select(F.col("product_id").alias(f"product_{side}"), F.col("name_short").alias(f"name_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(named, f"product_{side}")
    together = F.col("n_together").cast("double")
    return pairs.crossJoin(F.broadcast(receipts)).select(
        "product_a",
        "product_b",
        "name_a",
        "name_b",
        "n_together",
        "n_a",
        "n_b",
        (together / F.col("n_a")).alias("confidence_ab"),
        (together / F.col("n_b")).alias("confidence_ba"),
        (together * F.col("receipts") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


# The same result as plain SQL (DuckDB, over the raw tables).
PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean_layer(
    """, items AS (
    SELECT DISTINCT transaction_id, pos, product_id FROM tx_clean WHERE order_type_id IS DISTINCT FROM 'RETURN'
),
counts AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_together
    FROM items x JOIN items y ON x.transaction_id = y.transaction_id AND x.pos = y.pos AND x.product_id < y.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, p.name_short AS name_a, q.name_short AS name_b, n_together, a.n AS n_a, b.n AS n_b,
    n_together / a.n AS confidence_ab, n_together / b.n AS confidence_ba,
    n_together::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT transaction_id, pos FROM items)) / (a.n::DOUBLE * b.n) AS lift
FROM pairs
JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
JOIN prod_clean p ON p.product_id = product_a JOIN prod_clean q ON q.product_id = product_b""",
    mart=False,
)
