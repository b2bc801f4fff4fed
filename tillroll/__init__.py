"""tillroll: retail data-quality and analytics jobs on Spark.

Raw brand, category, product, store, stock and receipt-line tables are
cleansed into typed tables plus coded quarantine tables, joined into a
sales-and-stock mart, and summarised by dashboard reports and audits.
Every job is a pure function from DataFrames to DataFrames; reading and
writing happen at the edges (``tillroll.sources``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
