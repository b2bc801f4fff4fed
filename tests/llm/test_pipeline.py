"""The corpus pipeline as a whole, on documents made up for the test."""

import os
import random

import corpus_pipeline

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.page_text import extract_text

CLASHING = ["_row", "_no_text", "score", "key", "row", "others", "hash"]


def prose(rng, words):
    return " ".join(f"{rng.choice('bdklmnst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(60)}" for _ in range(words)) + "."


def write_tables(spark, folder):
    """Good and bad documents, copies, near copies and a leaked benchmark item; returns the ids that stay."""
    rng = random.Random(8)
    good = {i: prose(rng, 120) for i in range(40)}
    bad = {100 + i: "$$$ click win " * 40 + str(i) for i in range(40)}
    item = prose(rng, 30)
    planted = {200: good[0], 201: good[1].replace(good[1].split()[60], "changed"), 202: f"{prose(rng, 50)} {item} {prose(rng, 50)}"}
    texts = good | bad | planted
    columns = ", ".join(f"{name} string" for name in CLASHING)
    rows = [(i, text, "en", "web", *(f"{name}{i}" for name in CLASHING)) for i, text in texts.items()]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {columns}").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Of equal texts the largest id stays, of near copies the smallest.
    return sorted((set(good) - {0}) | {200})


def test_stages_keep_columns_and_clean_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "corpus")
    expected = write_tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert all(getattr(r, name) == f"{name}{r.doc_id}" for r in docs.collect() for name in CLASHING)
    assert sorted(r.doc_id for r in docs.collect()) == expected
    for _ in range(2):
        tokens = corpus_pipeline.run(spark, folder)
        assert sorted(r.doc_id for r in tokens.collect()) == expected


def test_leak_plan_does_not_print_its_byte_maps(spark, documents):
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(400)))], "item_id long, text string")
    plan = find_leaks(documents([(1, "some text")]), benchmark)._jdf.queryExecution().toString()
    assert len(plan) < 1_000_000


def test_page_without_closed_head_or_body(spark):
    html = "<html><head><title>x</title><p>The first paragraph of the article stands here, long enough to count.</p><p>And the second one follows it with more words.</p>"
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_text(pages).first().text.startswith("The first paragraph")
