"""Removal of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Keep, for each distinct value of ``cols`` (nulls equal), the row lowest in ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial group limit
    before the shuffle: every map task forwards at most one row per value, and
    a value repeated on a third of the input costs no more than any other.
    """
    w = Window.partitionBy(*[F.col(c) for c in cols]).orderBy(F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_copies(df: DataFrame, cols: Sequence[str], order: str | None = None) -> DataFrame:
    """Remove exact copies over ``cols``; with ``order``, keep its lowest value.

    A hash aggregate with map-side combining, so copies are collapsed before
    they are shuffled.
    """
    if order is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.min(order).alias(order))
