"""Table constraints as validation jobs.

Parquet tables declare no keys and enforce no NOT NULL, so each constraint of
the clean layer is a job that returns the rows breaking it, with the reason
code the cleansing would give them.  Clean tables must return nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import count_per_key


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is held by more than one row, or is partly NULL (``dup_idx``)."""
    counted = count_per_key(df, key, "_n")
    partly_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counted.where((F.col("_n") > 1) | partly_null).drop("_n").withColumn("violation", F.lit("dup_idx"))


def check_foreign_keys(df: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows with a non-NULL reference that its parent table does not hold (``missing``).

    ``parents`` maps a column of ``df`` to (parent table, parent column).
    """
    frames = []
    for column, (parent, parent_column) in parents.items():
        keys = parent.select(F.col(parent_column).alias("_ref")).distinct()
        orphans = df.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_ref"), "left_anti")
        frames.append(orphans.withColumn("violation", F.lit("missing")).withColumn("column", F.lit(column)))
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with NULL in a required column (``empty``)."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.where(missing).withColumn("violation", F.lit("empty"))


def check_types(df: DataFrame, widths: Mapping[str, int], decimals: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Rows whose text is wider than its column or whose number does not fit its
    decimal(precision, scale) (``inc_val``)."""
    tests = [F.coalesce(F.length(c) > F.lit(n), F.lit(False)) for c, n in widths.items()]
    for c, (precision, scale) in decimals.items():
        limit = F.lit(10 ** (precision - scale))
        tests.append(F.coalesce(F.abs(F.col(c)) >= limit, F.lit(False)))
    bad = reduce(lambda a, b: a | b, tests)
    return df.where(bad).withColumn("violation", F.lit("inc_val"))
