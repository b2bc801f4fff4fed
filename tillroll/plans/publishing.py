"""All dashboard reports in one run over a loaded mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.session import TABLE_CODEC

REPORTS = (
    reports.total_revenue,
    reports.average_line_revenue,
    reports.average_discount,
    reports.units_sold,
    reports.revenue_by_store,
    reports.daily_revenue_by_store,
    reports.product_revenue_ranking,
    reports.daily_revenue,
    reports.weekly_revenue,
    reports.monthly_revenue,
    reports.top_categories,
    reports.bottom_categories,
    reports.reorder_recommendations,
    reports.reorder_status_counts,
    reports.daily_product_units,
    reports.daily_product_stock,
    reports.daily_category_product_stock,
)
CATEGORY_REPORTS = (reports.top_products_in_category, reports.bottom_products_in_category)


def publish_reports(mart: DataFrame, folder: str, category: str | None = None) -> DataFrame:
    """Write each report to ``folder/<report>``; return its row count and total revenue.

    ``category`` is that of the two product reports (default: the one with the
    most revenue).  A report that is already in the folder stops the run.
    """
    made = {report.__name__: report(mart) for report in REPORTS}
    made |= {report.__name__: report(mart, category) for report in CATEGORY_REPORTS}
    totals = []
    for name, frame in made.items():
        path = f"{folder}/{name}"
        frame.write.parquet(path, compression=TABLE_CODEC)
        stored = mart.sparkSession.read.schema(frame.schema).parquet(path)
        revenue = F.sum("revenue") if "revenue" in frame.columns else F.lit(None)
        totals.append(
            stored.agg(F.count("*").alias("n_rows"), revenue.cast("decimal(38,2)").alias("revenue")).select(
                F.lit(name).alias("report"), "n_rows", "revenue"
            )
        )
    return reduce(DataFrame.unionAll, totals)
