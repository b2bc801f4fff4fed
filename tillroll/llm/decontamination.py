"""Benchmark passages leaked into training documents, found by spaced seeds.

A seed reads some of the words in a window and ignores the others, so a
changed word leaves the hash of the window as it was wherever the seed does
not look.  Windows of documents and benchmark items meet on these hashes, and
the words around each hit are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import small_batches, text_chunks, token_hashes, window_hashes

# Each mask covers ten words and reads the six marked 1.  All masks read the
# first and the last word, which lets one quick test rule a window out for all.
# Whichever three of 15 words are changed, a window of one mask reads none of them.
MASKS = ("1101100101", "1010011011", "1111100001", "1100010111", "1001110011")
COMPARED_WORDS = 15
MATCH_SHARE = 0.75
FILTER_CELLS = 1 << 22
MAX_BROADCAST_SEEDS = 1 << 18


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seed_hash(words: Column, at: Column, mask: str) -> Column:
    """Hash of the words that the mask reads in the window starting at ``at``."""
    return F.xxhash64(*(F.get(words, at + i) for i, read in enumerate(mask) if read == "1"), F.lit(mask))


def _windows(words: Column, span: int) -> Column:
    """Start of every full window."""
    last = F.size(words) - span
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _around(words: Column, at: Column, span: int, compared: int) -> Column:
    """The window with the words before and after it that a comparison may use; null beyond the text."""
    spare = compared - span
    return F.transform(F.sequence(at - spare, at + span + spare - 1), lambda i: F.get(words, i))


def _hashed_windows(batch: pa.RecordBatch, span: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of some texts at a time, with the start and the text of every full window.

    The column ``words`` holds the words of a text with spaces between them.
    Yields (row of the first text, hashes, first word of each text, starts of windows, their texts).
    """
    for row, data, offsets in text_chunks(batch.column("words")):
        tokens, first = token_hashes(data, offsets)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        at = np.flatnonzero(np.arange(len(tokens)) + span <= first[text + 1])
        yield row, tokens, first, at, text[at]


def _cells(tokens: np.ndarray, at: np.ndarray, mask: str) -> np.ndarray:
    """The cell of a byte map for each window, from the words that the mask reads."""
    places = [i for i, read in enumerate(mask) if read == "1"]
    return (window_hashes(tokens, at, places) & np.uint64(FILTER_CELLS - 1)).astype(np.int64)


def _marked_cells(texts: DataFrame, masks: Sequence[str]) -> np.ndarray:
    """A byte map with a mark wherever one of the masks finds a window of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _, at, _ in _hashed_windows(batch, len(masks[0])):
                cells = np.unique(np.concatenate([_cells(tokens, at, mask) for mask in masks]))
                yield pa.RecordBatch.from_arrays([pa.array(cells)], names=["cell"])

    marked = np.zeros(FILTER_CELLS, bool)
    marked[texts.select("words").mapInArrow(run, "cell long").distinct().toArrow()["cell"].to_numpy()] = True
    return marked


def _possible_windows(texts: DataFrame, items: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Add ``at`` to the texts (doc_id, words): where the windows start that may meet one of the items.

    Texts without such a window are left out.  The byte maps only spare work:
    what passes them still has to join.
    """
    span = len(masks[0])
    ends = "1" + "0" * (span - 2) + "1"
    maps = texts.sparkSession.sparkContext.broadcast((_marked_cells(items, [ends]), _marked_cells(items, masks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_cells, seed_cells = maps.value
        for batch in small_batches(batches):
            for row, tokens, first, at, text in _hashed_windows(batch, span):
                likely = end_cells[_cells(tokens, at, ends)]
                at, text = at[likely], text[likely]
                likely = np.any([seed_cells[_cells(tokens, at, mask)] for mask in masks], axis=0)
                at, text = at[likely], text[likely]
                found, starts = np.unique(text, return_index=True)
                places = pa.ListArray.from_arrays(
                    pa.array(np.append(starts, len(at)), pa.int32()), pa.array(at - first[text], pa.int32())
                )
                kept = batch.take(pa.array(found + row))
                yield pa.RecordBatch.from_arrays([*kept.columns, places], names=["doc_id", "words", "at"])

    return texts.mapInArrow(run, texts.select("*", F.array(F.lit(0)).alias("at")).schema)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    compared: int = COMPARED_WORDS,
    share: float = MATCH_SHARE,
) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage.

    Returns (doc_id, item_id, word_position, matched_words, compared_words).  A
    passage is a run of 15 words (or the whole item, if shorter) of which three
    quarters stand in the same places in both texts.  ``word_position`` is the
    first window in the document, counted in words from 0, where they met.

    Items with equal words report their smallest id.  Items with fewer words
    than a seed covers say too little to prove a leak and match nothing, like
    null and empty texts.  Passages of 15 words are found wherever their changed
    words stand.  Of the ways to change a quarter of a whole item of 10, 11, 12,
    13 or 14 words, 23 of 45, 9 of 55, 48 of 220, 14 of 286 and 3 of 364 are missed.  Documents without a leak do not appear; a null
    doc_id is reported as such.  Other columns are ignored.
    """
    span = len(masks[0])
    words = F.col("words")
    items = (
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    windows = items.select("item_id", "words", F.explode(_windows(words, span)).alias("at"))
    seeds = windows.select(
        "item_id",
        F.least(F.size("words"), F.lit(compared)).alias("compared_words"),
        _around(words, F.col("at"), span, compared).alias("item_words"),
        F.explode(F.array(*(seed_hash(words, F.col("at"), mask) for mask in masks))).alias("seed"),
    )

    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    spaced = F.array_join("words", " ").alias("words")
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", spaced)
    texts = _possible_windows(texts, items.select(spaced), masks).withColumn("words", F.split("words", " "))

    def window(i: Column) -> Column:
        return F.struct(
            i.alias("word_position"),
            _around(words, i, span, compared).alias("doc_words"),
            F.array(*(seed_hash(words, i, mask) for mask in masks)).alias("seeds"),
        )

    # With a plain explode, Spark would work out the windows again in a filter below it.
    hits = (
        texts.select("doc_id", F.explode_outer(F.transform("at", window)).alias("hit"))
        .where("hit IS NOT NULL")
        .select("doc_id", "hit.word_position", "hit.doc_words", F.explode("hit.seeds").alias("seed"))
    )

    equal = F.zip_with("doc_words", "item_words", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.lit(compared - span + 1)),
            lambda start: F.aggregate(F.slice("equal", start, compared), F.lit(0), lambda total, hit: total + hit),
        )
    )
    return (
        hits.join(seeds, "seed")
        .withColumn("equal", equal)
        .withColumn("matched_words", best)
        .where(F.col("matched_words") >= F.ceil(F.col("compared_words") * share))
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("word_position").alias("word_position"),
            F.max("matched_words").alias("matched_words"),
            F.max("compared_words").alias("compared_words"),
        )
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, columns unchanged.

    Rows are judged by their text, with or without an id.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark)
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")
