"""The operators applied to whole tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import decode, default_ranks, encode, read_ranks
from tillroll.llm.components import cut_lineage
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.ngram_join import ngram_groups
from tillroll.llm.page_text import extract_text
from tillroll.llm.paragraphs import repeated_paragraphs
from tillroll.llm.passages import repeated_passages
from tillroll.llm.personal_data import KINDS, find_personal_data
from tillroll.llm.quality import held_out, learn_from_labels, quality_scores
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.token_alignment import align_tokens, default_tokenizers

GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = _table(spark, folder, "documents")
    weights = learn_from_labels(docs, _table(spark, folder, "labels"))
    return quality_scores(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays of every document."""
    return exact_duplicates(_table(spark, folder, "documents"))


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = read_ranks(default_ranks())
    encoded = encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that also start earlier."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def run_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and passages that repeat earlier ones, with those that stay; whole paragraphs have no word numbers."""
    docs = _table(spark, folder, "documents")
    # Written first, so that the files of its steps are gone before the passages need room.
    paragraphs = cut_lineage(repeated_paragraphs(docs))
    return paragraphs.unionByName(repeated_passages(docs), allowMissingColumns=True)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict finds, and all spans as kind:start:end."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        shown = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["stop"]))
        return F.array_join(shown, ",")

    def count(kind_no: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind_no"] == kind_no)).cast("long")

    return find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document; the groups as a digest."""
    documents, _ = align_tokens(
        _table(spark, folder, "documents"),
        *default_tokenizers(),
        show=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    return documents.withColumnRenamed("groups", "groups_sha256")


def run_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same three-word runs of every document."""
    return ngram_groups(_table(spark, folder, "documents"))
