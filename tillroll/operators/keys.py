"""Operators over business keys: counting, flagging and eviction by key.

Two plans are offered.  For tables that grow with the data (the default) each
operator aggregates per key first, combined map-side so a hot key is cheap,
and joins the small per-key result back; adaptive execution can split a
skewed key on the large side of that join.  For tables of a fixed, small size,
and for rows that a few to a key already lie together (``bounded=True``), a
window over the key gives one linear plan without a self-join.

The per-key side aggregates the very same rows it is joined back to, and
filters only after aggregating, so Spark reuses one exchange for both sides
instead of computing the input twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    conds = [left[k].eqNullSafe(right[rk]) for k, rk in zip(keys, right_keys)]
    return reduce(lambda a, b: a & b, conds)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the right side's keys are dropped."""
    aliases = [f"_k{i}" for i in range(len(keys))]
    r = right.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], *[c for c in right.columns if c not in keys])
    joined = left.join(r, _key_condition(left, r, keys, aliases), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*aliases)


def together(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Shuffle rows with equal ``keys`` into one partition, about ``rows_per_task`` rows in each.

    For groupings in which nearly every row is a group of its own: combining
    them before the shuffle would fill the memory of the scan's tasks for
    nothing, and this way a task needs no more memory when the table grows.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(parts, *keys)


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*[F.col(k) for k in keys])


def count_per_key(
    df: DataFrame, keys: Sequence[str], name: str = "_n_on_key", where: Column | None = None, bounded: bool = False
) -> DataFrame:
    """Add ``name``: the number of rows sharing the row's key (nulls equal).

    With ``where``, only rows meeting it are counted (every row still gets the count).
    """
    counted = F.lit(1) if where is None else F.when(F.coalesce(where, F.lit(False)), F.lit(1))
    if bounded:
        return df.withColumn(name, F.count(counted).over(_window(keys)))
    counts = df.groupBy(*keys).agg(F.count(counted).alias(name))
    out = null_safe_join(df, counts, keys, "left")
    return out


def any_per_key(df: DataFrame, pred: Column, keys: Sequence[str], name: str, bounded: bool = False) -> DataFrame:
    """Add boolean ``name``: does any row with the row's key meet ``pred``?"""
    hit = F.coalesce(pred, F.lit(False))
    if bounded:
        return df.withColumn(name, F.max(hit).over(_window(keys)))
    marks = df.groupBy(*keys).agg(F.max(hit).alias(name)).where(F.col(name))
    out = null_safe_join(df, marks, keys, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def flag_keys(df: DataFrame, flagged: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add boolean ``name``: does the row's key occur among the keys of ``flagged``?"""
    marks = flagged.select(*keys).distinct().withColumn(name, F.lit(True))
    out = null_safe_join(df, marks, keys, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def evict_by_key(df: DataFrame, pred: Column, keys: Sequence[str], bounded: bool = False) -> DataFrame:
    """Remove every row that shares a key (nulls equal) with a row meeting ``pred``."""
    if bounded:
        return any_per_key(df, pred, keys, "_evict", True).where(~F.col("_evict")).drop("_evict")
    rejected = df.groupBy(*keys).agg(F.max(F.coalesce(pred, F.lit(False))).alias("_evict")).where(F.col("_evict"))
    return null_safe_join(df, rejected.drop("_evict"), keys, "left_anti")


def code_repeated_keys(
    df: DataFrame, code: str, keys: Sequence[str], value: str = "dup_idx", bounded: bool = False
) -> DataFrame:
    """Give ``value`` in column ``code`` to every uncoded row whose key is on several uncoded rows.

    Rows that already carry a code keep it and are not counted.
    """
    uncoded = F.col(code).isNull()
    if bounded:
        counted = df.withColumn("_n", F.count(F.when(uncoded, F.lit(1))).over(_window(keys)))
        return counted.withColumn(
            code, F.when(uncoded & (F.col("_n") > 1), F.lit(value)).otherwise(F.col(code))
        ).drop("_n")
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.when(uncoded, F.lit(1))).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    flagged = flag_keys(df, repeated, keys, "_repeated")
    return flagged.withColumn(
        code, F.coalesce(F.col(code), F.when(F.col("_repeated"), F.lit(value)))
    ).drop("_repeated")
