"""Near-duplicate documents by fast similarity sketching.

A sketch fills a fixed number of bins from a document's word shingles in
rounds: each round throws every shingle into one random bin, and a bin keeps
the lowest value of the first round that reached it.  Later rounds give each
bin a throw of its own, so no bin stays empty.  Two sketches agree in a bin
with a probability equal to the Jaccard similarity of the shingle sets.
Sketches are cut into bands; documents that share a band are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.candidates import linked_groups, spanning_links
from tillroll.llm.components import cut_lineage
from tillroll.llm.hashing import mix, shingle_hashes, small_batches, text_chunks, token_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 32
BAND_BINS = 4
# Texts hashed at a time; their hashes take many times the room of the texts.
SKETCHED_ROWS = 100

_ROUND = np.uint64(0xA0761D6478BD642F)
_PLACE = np.uint64(0xE7037ED1A0B428DB)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's set starts (and the end)."""
    hashes, text = shingle_hashes(*token_hashes(data, offsets), size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def sketch(hashes: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; an empty set keeps the highest value in every bin."""
    sets = len(first) - 1
    table = np.full(sets * bins, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(first))
    turn_codes = mix(np.arange(1, 2 * bins + 1, dtype=np.uint64) * _ROUND)
    for turn in range(2 * bins):
        if len(hashes) == 0:
            break
        thrown = mix(hashes + turn_codes[turn])
        bin_of = (thrown % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        value = (np.uint64(turn) << np.uint64(54)) | (mix(thrown) >> np.uint64(10))
        np.minimum.at(table, owner * bins + bin_of, value)
        open_sets = (table.reshape(sets, bins) == _EMPTY).any(axis=1)[owner]
        if not open_sets.all():
            hashes, owner = hashes[open_sets], owner[open_sets]
    return table.reshape(sets, bins)


def band_keys(table: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of each sketch; keys of different bands never mean to meet."""
    sets, bins = table.shape
    keys = np.zeros((sets, bands), np.uint64)
    for j in range(bins // bands):
        keys = mix(keys * _PLACE + table[:, j :: bins // bands])
    return mix(keys + np.arange(bands, dtype=np.uint64) * _ROUND)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _sketch_batches(bands: int, band_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SKETCHED_ROWS):
            for row, data, offsets in text_chunks(batch.column("text"), lower=True):
                hashes, first = shingle_sets(data, offsets)
                sizes = np.diff(first)
                keys = band_keys(sketch(hashes, first, bands * band_bins), bands)
                starts = np.append(0, np.cumsum(np.where(sizes > 0, bands, 0))).astype(np.int32)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes * _PLACE + k))) for k in (_ROUND, _PLACE)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        *(_signed(total[first[1:]] - total[first[:-1]]) for total in sums),
                        pa.ListArray.from_arrays(pa.array(starts), _signed(keys[sizes > 0].ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, SKETCHED_ROWS):
        for row, data, offsets in text_chunks(batch.column("text"), lower=True):
            hashes, first = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(first) - 1),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), _signed(hashes)),
                ],
                names=["doc_id", "shingles"],
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    low, high = F.least(F.size("set_a"), F.size("set_b")), F.greatest(F.size("set_a"), F.size("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .where((low * 100 >= high * percent) & (shared * 100 >= (low + high - shared) * percent))
        .select("a", "b")
    )


def _compare_sets(percent: int):
    """Links within one block: tells them by whole sets."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("doc_id").to_numpy()
        sets = [s.values.to_numpy() for s in group.column("shingles")]
        major, side = (group.column(name).to_numpy() for name in ("major", "side"))
        sizes = np.array([len(s) for s in sets])
        starts = np.append(0, np.cumsum(sizes))[:-1]
        names, flat = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(names), np.int32)
        two_sides = len(np.unique(side)) > 1

        def linked(i: int) -> np.ndarray:
            own = flat[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[flat], starts)
            marked[own] = 0
            alike = shared * 100 >= (sizes + sizes[i] - shared) * percent
            return alike & (side != side[i]) if two_sides else alike

        tree = np.where(major, -1, np.arange(len(sets)))
        links = np.array(spanning_links(linked, np.flatnonzero(~major), tree), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return compare


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = SIMILAR_PERCENT,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Returns (doc_id, n_shingles, component_id, kept).  Words are runs without
    white space, with A-Z in lower case; a set holds the distinct runs of five
    words, or the whole text if it has fewer.  Documents are linked when 100 x
    intersection >= ``percent`` x union, confirmed on the full sets, and a
    component is named after its smallest id, which is the document that stays.

    Null, empty and blank texts have no set and stay alone.  A row without an
    id can join a group but never names one that has ids.  Rows that repeat an
    id count as one document.  Other columns are ignored.

    With 32 bands of 4 bins, two documents exactly at 75 % miss each other with
    a probability of 5 in a million.  Documents with equal sets are merged
    first.  In each band, all others are compared with the smallest id.  Members
    that are then still in different components are compared with each other:
    pair by pair in a band of up to 16, else block by block within a task.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketches = cut_lineage(
        texts.mapInArrow(
            _sketch_batches(bands, band_bins),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        )
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    firsts = sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))

    members = sketches.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id").select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    groups = linked_groups(
        members,
        lambda chosen: texts.join(chosen, "doc_id", "left_semi").mapInArrow(_set_batches, "doc_id long, shingles array<long>"),
        lambda pairs, sets: _confirmed(pairs, sets, percent),
        _compare_sets(percent),
        percent,
    )

    return (
        sketches.drop("bands")
        .join(firsts, same_set, "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without all but one of each group of near duplicates, columns unchanged.

    The smallest id stays, and a row without an id only where none has one.
    Rows are told apart by id and text together; those that repeat both share
    their decision, so exact duplicates should be dropped before.
    """
    key = F.xxhash64(id_column, text_column).alias("key")
    groups = near_duplicates(docs.select(key, F.col(text_column).alias("text")), "key").withColumnRenamed("doc_id", "key")
    shared = groups.where("key <> component_id").select("component_id").distinct()
    rank = F.struct(F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"), key).alias("rank")
    members = groups.select("key", "component_id").join(shared, "component_id").join(docs.select(key, rank), "key")
    members = cut_lineage(members)
    stays = members.groupBy("component_id").agg(F.min("rank").alias("first"))
    dropped = members.join(stays, "component_id").where("rank <> first").select("key").distinct()
    return docs.select(key, F.struct(*docs.columns).alias("row")).join(dropped, "key", "left_anti").select("row.*")
