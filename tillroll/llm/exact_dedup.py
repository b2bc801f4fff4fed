"""Exact duplicate documents, found by skew-safe combining.

Copies are merged in three steps, each comparing the full text next to its
digest: within a scan task, within salted digest groups, and over the salts.
A text that fills a third of the table therefore reaches any later task only
once per scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 32
) -> DataFrame:
    """One row per document with the copy of its text that stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256).  Texts are equal
    when identical, character by character; a null text counts as empty.  The
    row with the largest id stays.  Rows that repeat one id and text are the
    same document and share its decision; a null id loses against any other,
    and stays where the whole group has none.  Other columns are ignored.

    Documents find their group by SHA-256.  Should two different texts ever
    share a digest, the job stops instead of merging them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    # The salt is the same for a whole scan task, so the partial aggregate
    # before the shuffle leaves one row per distinct text of the task.
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = (
        winners.groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("text").alias("texts"))
        .select(
            "text_sha256",
            "keep_id",
            F.when(F.col("texts") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.concat(F.lit("different texts share the digest "), "text_sha256")).cast("long"))
            .alias("group_size"),
        )
    )
    return (
        rows.select("doc_id", "text_sha256")
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 32
) -> DataFrame:
    """Exactly one row for each text, columns unchanged.

    The row with the largest id stays, as in :func:`exact_duplicates`; of rows
    that repeat this id, or where none has one, any single row.
    """
    # Rows are chosen whole, so neither a missing nor a repeated id can keep a copy.
    columns = F.struct(*(c for c in docs.columns if c != text_column)).alias("others")
    others = F.struct(F.col(text_column).isNull().alias("no_text"), columns)
    rows = docs.select(
        F.coalesce(text_column, F.lit("")).alias("text"),
        (F.spark_partition_id() % salts).alias("salt"),
        F.struct(F.col(id_column).alias("id")).alias("rank"),
        others.alias("row"),
    )
    best = F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")
    winners = rows.groupBy("text", "salt").agg(*best).groupBy("text").agg(*best)
    text = F.when(~F.col("row.no_text"), F.col("text")).alias(text_column)
    return winners.select(*(text if c == text_column else F.col("row.others").getField(c).alias(c) for c in docs.columns))
