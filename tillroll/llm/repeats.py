"""Repeated passages inside and across documents, from enhanced suffix arrays.

One suffix array over a corpus would need one machine.  Here every stretch of
100 bytes belongs to its anchor: the 32 bytes in it with the lowest hash.  Equal
stretches have equal anchors, so the suffixes that can share 100 bytes meet in
one group, and each group gets a suffix array of its own.  Scanning the common
prefix lengths with a stack walks the tree of common-prefix intervals; an
interval whose occurrences are preceded by different bytes is a maximal repeat,
reported with all its occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import cut_lineage
from tillroll.llm.hashing import BYTE_CODES, mix, text_chunks

REPEAT_BYTES = 100
ANCHOR_BYTES = 32
_POSITION_BITS = np.uint64(28)
_STEPS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


def anchored_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into spans that hold all stretches with one anchor.

    Returns (anchor hash, span hash, text, start, stop) arrays.  Neighbouring
    spans overlap, and texts shorter than a stretch have none.
    """
    windows = len(data) - REPEAT_BYTES + 1
    if windows <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    # Hashes of 2, 4, ... 64 bytes from each position, each from the one before.
    runs = BYTE_CODES[data]
    for level in range(5):
        runs = runs[: -(1 << level)] * _STEPS[level] + runs[1 << level :]
    anchors = mix(runs)
    runs = mix(runs[:-ANCHOR_BYTES] * _STEPS[5] + runs[ANCHOR_BYTES:])
    # The lowest hash among the anchors that fit into each stretch, leftmost first.
    lowest = (anchors >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(anchors), dtype=np.uint64)
    for level in range(6):
        lowest = np.minimum(lowest[: -(1 << level)], lowest[1 << level :])
    lowest = np.minimum(lowest[:windows], lowest[REPEAT_BYTES - ANCHOR_BYTES + 1 - 64 :][:windows])
    anchor_at = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)

    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(text[:windows] == text[REPEAT_BYTES - 1 :])
    if not len(whole):
        return anchored_spans(data[:0], offsets)
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(anchor_at[whole]) != 0) | (np.diff(text[whole]) != 0)
    heads = np.flatnonzero(new)
    start = whole[heads]
    stop = whole[np.append(heads[1:], len(whole)) - 1] + REPEAT_BYTES
    spans = runs[start] * _STEPS[6] + runs[(start + stop) // 2 - 32] * _STEPS[7] + runs[stop - 64]
    owner = text[start]
    return anchors[anchor_at[start]], mix(spans + (stop - start).astype(np.uint64)), owner, start - offsets[owner], stop - offsets[owner]


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text")):
            anchor, span, owner, start, stop = anchored_spans(data, offsets)
            columns = [anchor.view(np.int64), span.view(np.int64), ids[row + owner], start.astype(np.int32), stop.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "span", "doc_id", "start", "stop"])


def _mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted spans: all but the first of equal spans, and the first ones of anchors with several spans."""
    names = ["anchor", "span", "doc_id", "start", "stop"]
    last, last_open = None, False

    def marks(rows: dict[str, np.ndarray], at: np.ndarray, unequal: bool) -> pa.RecordBatch:
        found = {name: rows[name][at] for name in ("anchor", "doc_id", "start", "stop")}
        return pa.RecordBatch.from_pydict({**found, "unequal": np.full(len(at), unequal)})

    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = {name: batch.column(name).to_numpy() for name in names}
        if last is not None:
            rows = {name: np.append(last[name], rows[name]) for name in names}
        new = np.ones(len(rows["span"]), bool)
        new[1:] = (np.diff(rows["anchor"]) != 0) | (np.diff(rows["span"]) != 0)
        heads = np.flatnonzero(new)
        head_of = heads[np.cumsum(new) - 1]
        other = (rows["doc_id"] != rows["doc_id"][head_of]) | (rows["start"] != rows["start"][head_of])
        yield marks(rows, np.flatnonzero(other), False)
        same_anchor = np.diff(rows["anchor"][heads]) == 0
        before, after = np.append(last_open, same_anchor), np.append(same_anchor, False)
        yield marks(rows, heads[:-1][(before | after)[:-1]], True)
        last, last_open = {name: rows[name][heads[-1:]] for name in names}, before[-1]
    if last is not None and last_open:
        yield marks(last, np.zeros(1, int), True)


def maximal_repeats(texts: list[bytes], length: int = REPEAT_BYTES) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, [(text, start), ...]) of every maximal repeat of at least ``length`` bytes, with all occurrences."""
    suffixes = sorted((text[i:], t, i) for t, text in enumerate(texts) for i in range(len(text) - length + 1))
    lefts = [texts[t][i - 1] if i else -1 for _, t, i in suffixes]
    # How often the byte before changes along the array; the start of a text counts as a change.
    changes, common = [0], [0]
    for (one, *_), (two, *_), a, b in zip(suffixes, suffixes[1:], lefts, lefts[1:]):
        changes.append(changes[-1] + (a != b or a < 0))
        size = min(len(one), len(two))
        if one[:length] != two[:length]:
            common.append(0)
        else:
            differ = int.from_bytes(one[:size], "big") ^ int.from_bytes(two[:size], "big")
            common.append(size - (differ.bit_length() + 7) // 8)
    stack = [(0, 0)]
    for right, shared in enumerate([*common[1:], 0], 1):
        left = right - 1
        while stack[-1][0] > shared:
            size, left = stack.pop()
            if changes[right - 1] > changes[left]:
                yield size, [(t, i) for _, t, i in suffixes[left:right]]
        if shared > stack[-1][0]:
            stack.append((shared, left))


def _repeat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "doc_id", "start", "piece")))
    )
    found: list[tuple[int, int, int]] = []

    def batch_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "stop"])

    for _, group in groupby(rows, key=lambda row: row[0]):
        spans = [(doc, start, piece) for _, doc, start, piece in group]
        covered: dict[tuple[int, int], bytearray] = {}
        for size, places in maximal_repeats([piece for *_, piece in spans]):
            first = min((spans[t][0], spans[t][1] + i) for t, i in places)
            for t, i in places:
                doc, start, piece = spans[t]
                if (doc, start + i) != first:
                    covered.setdefault((doc, start), bytearray(len(piece)))[i : i + size] = b"\1" * size
        for (doc, start), marks in covered.items():
            found += [(doc, start + run.start(), start + run.end()) for run in re.finditer(b"\1+", marks)]
        if len(found) > 50_000:
            yield batch_of(found)
            found = []
    if found:
        yield batch_of(found)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(batch.column(name) for name in ("doc_id", "text", "spans"))):
            raw, doc = text.as_py().encode(), doc.as_py()
            out += [(s["anchor"], doc, s["start"], raw[s["start"] : s["stop"]]) for s in spans.as_py()]
        columns = zip(*out) if out else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "doc_id", "start", "piece"])


def _removal_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            raw, end, runs, rest = (text.as_py() or "").encode(), 0, [], []
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
                if runs and span[0] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], span[1])
                else:
                    runs.append({"start": span[0], "stop": span[1]})
            for run in runs:
                rest.append(raw[end : run["start"]])
                end = run["stop"]
            kept.append(b"".join([*rest, raw[end:]]))
            removed.append(runs)
        runs_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, runs_type)],
            names=["doc_id", "kept_bytes", "removed"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every passage of 100 bytes or more that also starts earlier out of the documents.

    Returns (doc_id, kept_bytes, removed): the remaining UTF-8 bytes, and the
    (start, stop) runs of removed ones.  Earlier means in a document with a
    smaller id, or further to the front of the same one; passages are compared
    in the texts as given, and may overlap.

    Null and empty texts stay empty.  A document without an id is neither cut
    nor compared.  Rows that repeat an id and text count as one document.
    """
    # Both joins below read the same rows, so Spark shuffles the texts once.
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    marks = cut_lineage(
        texts.mapInArrow(_span_batches, "anchor long, span long, doc_id long, start int, stop int")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "span", "doc_id", "start")
        .mapInArrow(_mark_batches, "anchor long, doc_id long, start int, stop int, unequal boolean")
    )
    spans = F.collect_list(F.struct("anchor", "start", "stop")).alias("spans")
    compared = (
        texts.join(marks.where("unequal").groupBy("doc_id").agg(spans), "doc_id")
        .mapInArrow(_cut_batches, "anchor long, doc_id long, start int, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_repeat_batches, "doc_id long, start int, stop int")
    )
    repeated = marks.where("NOT unequal").select("doc_id", "start", "stop").union(compared)
    runs = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    nameless = docs.select("doc_id", "text", F.lit(None).cast("array<struct<start:int,stop:int>>")).where("doc_id IS NULL")
    return texts.join(runs, "doc_id", "left").union(nameless).mapInArrow(
        _removal_batches, "doc_id long, kept_bytes binary, removed array<struct<start:int,stop:int>>"
    )
