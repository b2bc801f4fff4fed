"""Runs of 50 equal words that also stand earlier, wherever lines begin and end.

Every window of 50 words belongs to its anchor: the 16 words in it with the
lowest hash.  Neighbouring windows with one anchor form a span.  Equal windows
have equal anchors, so most repeats show as equal spans; only the first spans of
an anchor that differ are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import cut_lineage, free_disk
from tillroll.llm.hashing import WORDS, mix, text_chunks, token_hashes

PASSAGE_WORDS = 50
_ANCHOR_WORDS = 16
_POSITION_BITS = np.uint64(28)
_STEPS = mix(np.arange(11, 19, dtype=np.uint64)) | np.uint64(1)


def word_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(window hash, anchor hash, anchor place, text, first word, its line) of every window of 50 words in the texts."""
    tokens, first = token_hashes(data, offsets)
    count = len(tokens) - PASSAGE_WORDS + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, *[np.int64] * 4))
    runs = tokens
    for level in range(4):
        runs = runs[: -(1 << level)] * _STEPS[level] + runs[1 << level :]
    anchors = mix(runs)
    runs = mix(runs[:-_ANCHOR_WORDS] * _STEPS[4] + runs[_ANCHOR_WORDS:])
    windows = mix(runs[:count] * _STEPS[5] + runs[PASSAGE_WORDS - 32 :][:count])
    lowest = (anchors >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(anchors), dtype=np.uint64)
    for level in range(5):
        lowest = np.minimum(lowest[: -(1 << level)], lowest[1 << level :])
    lowest = np.minimum(lowest[:count], lowest[PASSAGE_WORDS - _ANCHOR_WORDS + 1 - 32 :][:count])
    anchor_at = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)

    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.flatnonzero(text[:count] == text[PASSAGE_WORDS - 1 :])
    owner = text[at]
    in_word = WORDS[data] != 0
    new = in_word.copy()
    new[1:] &= ~in_word[:-1]
    begins = offsets[offsets < len(data)]
    new[begins] = in_word[begins]
    breaks = np.append(0, np.cumsum(data == 0x0A))
    line = breaks[np.flatnonzero(new)[at]] - breaks[offsets[owner]]
    return windows[at], anchors[anchor_at[at]], anchor_at[at], owner, at - first[owner], line


def _span_heads(place: np.ndarray, owner: np.ndarray) -> np.ndarray:
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(owner) != 0)
    return np.flatnonzero(new)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text"), lower=True):
            window, anchor, place, owner, start, line = word_windows(data, offsets)
            heads = _span_heads(place, owner)
            size = np.diff(heads, append=len(window))
            # The first and the last window together cover all words of a span.
            span = mix(window[heads] * _STEPS[6] + window[heads + size - 1] * _STEPS[7] + size.astype(np.uint64))
            yield _batch(
                anchor=anchor[heads],
                hash=span,
                doc_id=ids[row + owner[heads]],
                start=start[heads].astype(np.int32),
                line=line[heads].astype(np.int32),
                size=size.astype(np.int32),
            )


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the spans that start at the words listed in ``starts``."""
    for batch in batches:
        ids, starts = batch.column("doc_id").to_numpy(), batch.column("starts")
        for row, data, offsets in text_chunks(batch.column("text"), lower=True):
            window, anchor, place, owner, start, line = word_windows(data, offsets)
            heads = _span_heads(place, owner)
            listed = starts.slice(row, len(offsets) - 1)
            texts = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
            wanted = np.isin(owner[heads] << 32 | start[heads], texts << 32 | listed.flatten().to_numpy())
            at = np.flatnonzero(np.repeat(wanted, np.diff(heads, append=len(window))))
            yield _batch(
                anchor=anchor[at],
                hash=window[at],
                doc_id=ids[row + owner[at]],
                start=start[at].astype(np.int32),
                line=line[at].astype(np.int32),
                size=np.ones(len(at), np.int32),
            )


_COLUMNS = "anchor long, hash long, doc_id long, start int, line int, size int"
_PLACE = "struct(doc_id, start, line)"


def _firsts(spans: DataFrame) -> DataFrame:
    return spans.groupBy("anchor", "hash").agg(F.min(F.expr(_PLACE)).alias("kept"), F.max(F.expr(_PLACE)).alias("last"))


def _later(spans: DataFrame, firsts: DataFrame) -> DataFrame:
    """The spans that equal an earlier one, with the place of the first."""
    repeated = firsts.where("kept <> last").select("anchor", "hash", "kept")
    return spans.join(repeated, ["anchor", "hash"]).where(f"{_PLACE} <> kept").drop("anchor", "hash")


def _repeated_spans(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The spans that equal an earlier one, and the ``starts`` in each document of those to compare window by window."""
    spans = cut_lineage(texts.mapInArrow(_span_batches, _COLUMNS))
    firsts = cut_lineage(_firsts(spans))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    starts = firsts.join(mixed, "anchor").groupBy("kept.doc_id").agg(F.collect_set("kept.start").alias("starts"))
    return cut_lineage(_later(spans, firsts)), cut_lineage(starts)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every run of 50 or more words that also starts earlier, with the place where it stands first.

    Returns (doc_id, paragraph, start_word, stop_word, kept_doc_id,
    kept_paragraph, kept_start_word).  Words are runs without white space, with
    A-Z in lower case, counted from 0 in the whole text; ``stop_word`` is
    exclusive, and a paragraph is the line of the first word.  Earlier means in
    a document with a smaller id, or further to the front of the same one.  A
    run whose parts stand first in different places has one row for each, and
    these rows may overlap.

    Null and empty texts have no passages.  Documents without an id are
    ignored, and rows that repeat an id and text count as one document.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    later, starts = _repeated_spans(texts)
    free_disk(docs.sparkSession)
    windows = cut_lineage(texts.join(starts, "doc_id").mapInArrow(_window_batches, _COLUMNS))

    found = later.union(_later(windows, _firsts(windows))).distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start")
    shift = F.col("kept.start") - F.col("start")
    goes_on = (
        (F.lag(F.col("start") + F.col("size")).over(in_order) == F.col("start"))
        & (F.lag("kept.doc_id").over(in_order) == F.col("kept.doc_id"))
        & (F.lag(shift).over(in_order) == shift)
    )
    return (
        found.withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(in_order))
        .groupBy("doc_id", "run")
        .agg(
            F.min(F.struct("start", "line")).alias("first"),
            (F.max(F.col("start") + F.col("size")) + PASSAGE_WORDS - 1).alias("stop_word"),
            F.min("kept").alias("kept"),
        )
        .select(
            "doc_id",
            F.col("first.line").alias("paragraph"),
            F.col("first.start").alias("start_word"),
            "stop_word",
            F.col("kept.doc_id").alias("kept_doc_id"),
            F.col("kept.line").alias("kept_paragraph"),
            F.col("kept.start").alias("kept_start_word"),
        )
    )
