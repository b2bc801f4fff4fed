"""Clean a raw document table for training: filter, deduplicate, decontaminate, tokenize.

STAGES lists the steps in order.  Each takes (spark, docs, folder) and returns
the documents that go on; ``run`` writes every step's result to the shared
folder and reads it back for the next, so a lost executor costs one step's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import decode, default_ranks, encode, read_ranks
from tillroll.llm.decontamination import drop_leaks
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.quality import learn_from_labels, quality_scores
from tillroll.llm.queries import GOOD_SCORE
from tillroll.session import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # Packed away, the other columns may have any names.
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others")
    scored = quality_scores(docs.select("text", others), weights, keep_text=True)
    columns = (F.col("text") if name == "text" else F.col("others").getField(name).alias(name) for name in docs.columns)
    return scored.where(scored["score"] >= GOOD_SCORE).select(*columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with identical texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document with its doc_id, lang and source; a text that they do not decode to stops the job."""
    ranks = read_ranks(default_ranks())
    tokens = decode(encode(docs.withColumn("_text", docs["text"]), ranks), ranks)
    return tokens.selectExpr(
        "doc_id",
        "lang",
        "source",
        "cast(octet_length(tokens) / 4 as long) AS n_tokens",
        "if(decoded = cast(coalesce(_text, '') AS binary), tokens, "
        "cast(raise_error('tokens do not decode to their text') AS binary)) AS tokens",
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
