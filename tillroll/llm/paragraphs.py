"""Paragraphs repeated across documents, found by MinHash banding.

Paragraphs are sketched and banded like whole documents, with bands tuned for
recall; colliding paragraphs are compared on their full shingle sets, and
connected components decide which copy stays.  Passages inside longer lines or
across line ends are found by their equal words (see :mod:`tillroll.llm.passages`).
"""

from __future__ import annotations

import re
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.passages import repeated_passages

MIN_WORDS = 40
BANDS = 14
BAND_BINS = 2
_NUMBER_BITS = 20


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\n")


def _has_words(text: Column, count: int) -> Column:
    """Is the text cut into at least ``count`` words?  Reads no further than the last of them."""
    return F.trim(text).rlike(r"^(?:[^\x20\x09-\x0D]*+[\x20\x09-\x0D]++){%d}" % max(count - 1, 0))


def repeated_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS, percent: int = 75) -> DataFrame:
    """One row per paragraph that repeats one of an earlier document.

    Returns (doc_id, paragraph, kept_doc_id, kept_paragraph).  Paragraphs are
    the lines of a text, counted from 0.  Two are linked when their sets of
    five-word shingles are ``percent`` similar; of each component of linked
    paragraphs, the one in the smallest doc_id stays, the first there if it has
    several.  Repeats within one document are reported too.

    Paragraphs of fewer than ``min_words`` words (headings, licence lines,
    greetings) repeat for good reason and are left alone.  Null and empty texts
    have none.  Documents without an id are ignored, and rows that repeat an id
    count as one document.

    With 14 bands of 2 bins, paragraphs exactly at 75 % miss each other with a
    probability of 1 in 100,000.  A paragraph's key packs its document and its
    number into one integer; ids from 2^43 or more lines than 2^20 stop the job.
    """
    line = F.col("paragraph")
    fits = (F.abs("doc_id") < 1 << (63 - _NUMBER_BITS)) & (line < 1 << _NUMBER_BITS)
    key = F.when(fits, F.shiftleft("doc_id", _NUMBER_BITS) + line).otherwise(
        F.raise_error(F.lit("document id or paragraph number too large")).cast("long")
    )
    paragraphs = (
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.posexplode(_split(F.col("text"))).alias("paragraph", "text"))
        .where(_has_words(F.col("text"), min_words))
        .select(key.alias("doc_id"), "text")
    )
    groups = near_duplicates(paragraphs, percent=percent, bands=BANDS, band_bins=BAND_BINS).where("NOT kept").distinct()
    number = F.lit((1 << _NUMBER_BITS) - 1)
    return groups.select(
        F.shiftright("doc_id", _NUMBER_BITS).alias("doc_id"),
        F.col("doc_id").bitwiseAND(number).cast("int").alias("paragraph"),
        F.shiftright("component_id", _NUMBER_BITS).alias("kept_doc_id"),
        F.col("component_id").bitwiseAND(number).cast("int").alias("kept_paragraph"),
    )


def _without(text: str | None, paragraphs: list[int] | None, passages: list | None) -> str | None:
    """The text without some lines and runs of words; a line of which nothing is left goes too."""
    if text is None or not (paragraphs or passages):
        return text
    words = [word.span() for word in re.finditer(r"[^\x20\x09-\x0D]+", text)] if passages else []
    stays = bytearray(b"\1") * len(text)
    for start_word, stop_word in passages or []:
        start, stop = words[start_word][0], words[stop_word - 1][1]
        stays[start:stop] = bytes(stop - start)
    lines, at, removed = [], 0, set(paragraphs or [])
    for number, line in enumerate(text.split("\n")):
        left = "".join(compress(line, stays[at : at + len(line)]))
        at += len(line) + 1
        if number not in removed and (left == line or left.strip()):
            lines.append(left)
    return "\n".join(lines)


def remove_repeated_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated paragraphs and passages, columns unchanged.

    These are what :func:`repeated_paragraphs` and
    :func:`tillroll.llm.passages.repeated_passages` report.
    """
    lines = repeated_paragraphs(docs, min_words).groupBy("doc_id").agg(F.collect_set("paragraph").alias("_paragraphs"))
    runs = F.collect_list(F.struct("start_word", "stop_word")).alias("_passages")
    removed = lines.join(repeated_passages(docs).groupBy("doc_id").agg(runs), "doc_id", "full")
    text = F.udf(_without, "string")("text", "_paragraphs", "_passages")
    return docs.join(removed, "doc_id", "left").withColumn("text", text).select(docs.columns)
