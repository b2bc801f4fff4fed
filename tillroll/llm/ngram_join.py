"""Documents whose sets of word n-grams are nearly equal, by vertical partitioning.

All n-grams have one global order, that of their hashes, and the order is cut
into fragments.  A document's set falls apart into one part per fragment.

Two sets that are alike enough differ in fewer n-grams than there are
fragments, so at least one of their parts is equal: documents that share an
equal part are candidates.  For each candidate pair the overlap is counted in
every fragment by itself, and the counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.candidates import linked_groups, spanning_links
from tillroll.llm.components import cut_lineage
from tillroll.llm.hashing import mix, text_chunks
from tillroll.llm.near_dedup import shingle_sets

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 90
# Fragments that the overlaps are counted in.
COUNTED_FRAGMENTS = 8
# Fragments more than needed, so that parts without n-grams hardly ever decide.
SPARE_FRAGMENTS = 2
CLASS_GROWTH = 1.25

_PART = np.uint64(0xA0761D6478BD642F)
_CLASS = np.uint64(0xE7037ED1A0B428DB)
_SUMS = (np.uint64(0x8EBC6AF09C88C6E3), np.uint64(0x589965CC75374CC3))


def most_differences(size: int, percent: int) -> int:
    """The most n-grams that only one of two linked sets can have, if the larger has ``size``."""
    return 2 * (100 - percent) * size // (100 + percent)


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first set size of each class, and how many fragments the sets of a class are cut into."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_GROWTH)))
    differences = np.array([most_differences(b - 1, percent) for b in bounds[1:]])
    return np.array(bounds[:-1]), np.where(differences > 0, differences + 1 + SPARE_FRAGMENTS, 0)


def part_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each part of each set, and the set it belongs to.

    Two linked sets share a key.  They are cut as the class of the larger one
    says, so a set also gets the keys of the next classes it can have a larger
    partner in.  Parts without n-grams have no key; a set with more such parts
    than can be spared gets one key that all such sets of the class share.
    """
    sizes = np.diff(first)
    largest = int(sizes.max()) * 100 // percent if len(sizes) else 0
    bounds, fragments = size_classes(max(largest, 1), percent)
    own = np.searchsorted(bounds, sizes, "right") - 1
    highest = np.searchsorted(bounds, sizes * 100 // percent, "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [], []
    for step in range(int((highest - own).max()) + 1 if len(sizes) else 0):
        cls = own + step
        cut = np.where((sizes > 0) & (cls <= highest), fragments[np.minimum(cls, len(fragments) - 1)], 0)
        used = cut[owner] > 0
        who, grams = owner[used], hashes[used]
        part = (grams >> np.uint64(32)) * cut[who].astype(np.uint64) >> np.uint64(32)
        new = np.ones(len(grams), bool)
        new[1:] = (who[1:] != who[:-1]) | (part[1:] != part[:-1])
        at = np.flatnonzero(new)
        if len(at):
            sums = np.add.reduceat(mix(grams), at)
            keys.append(mix(mix(sums + part[at] * _PART) + cls[who[at]].astype(np.uint64) * _CLASS))
            owners.append(who[at])
        filled = np.bincount(who[at], minlength=len(sizes))
        sparse = np.flatnonzero(cut - filled > SPARE_FRAGMENTS)
        keys.append(mix(cls[sparse].astype(np.uint64) * _PART + _CLASS))
        owners.append(sparse)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    all_owners = np.concatenate(owners)
    order = np.argsort(all_owners, kind="stable")
    return np.concatenate(keys)[order], all_owners[order]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _key_batches(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text"), lower=True):
                hashes, first = shingle_sets(data, offsets, size)
                keys, owners = part_keys(hashes, first, percent)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + k))) for k in _SUMS]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(first) - 1),
                        pa.array(np.diff(first).astype(np.int64)),
                        *(_signed(total[first[1:]] - total[first[:-1]]) for total in sums),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(first))).astype(np.int32)), _signed(keys)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "parts"],
                )

    return run


def _fragment_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text"), lower=True):
                hashes, first = shingle_sets(data, offsets, size)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                fragment = (hashes >> np.uint64(32)) * np.uint64(COUNTED_FRAGMENTS) >> np.uint64(32)
                total = np.append(np.uint64(0), np.cumsum(mix(hashes + _SUMS[0])))
                at = np.flatnonzero(np.diff(owner * COUNTED_FRAGMENTS + fragment.astype(np.int64), prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(first) - 1).take(pa.array(owner[at])),
                        _signed((total[first[1:]] - total[first[:-1]])[owner[at]]),
                        pa.array(np.diff(first)[owner[at]].astype(np.int64)),
                        pa.array(fragment[at].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.append(at, len(hashes)).astype(np.int32)), _signed(hashes)),
                    ],
                    names=["doc_id", "set_key", "set_size", "fragment", "grams"],
                )

    return run


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs that overlap enough, counted fragment by fragment."""
    left, right = (
        fragments.select("fragment", *(F.col(name).alias(f"{name}_{n}") for name in ("set_key", "set_size", "grams")), F.col("doc_id").alias(n))
        for n in ("a", "b")
    )
    both = F.col("set_size_a") + F.col("set_size_b")
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .where(F.least("set_size_a", "set_size_b") * 100 >= F.greatest("set_size_a", "set_size_b") * percent)
        .groupBy("a", "b", "set_key_a", "set_key_b", both.alias("both"))
        .agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("shared"))
        .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent)
        .select("a", "b")
        .distinct()
    )


def _compare_fragments(percent: int):
    """Links within one block of documents: adds up their overlaps fragment by fragment."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        names = np.stack([group.column(name).to_numpy() for name in ("doc_id", "set_key")])
        (ids, _), at, doc = np.unique(names, axis=1, return_index=True, return_inverse=True)
        sizes, major, side = (group.column(name).to_numpy()[at] for name in ("set_size", "major", "side"))
        overlaps = np.zeros((len(ids), len(ids)), np.int32)
        fragments = group.column("fragment").to_numpy()
        for fragment in np.unique(fragments):
            rows = np.flatnonzero(fragments == fragment)
            parts = [group.column("grams")[int(row)].values.to_numpy() for row in rows]
            lengths = np.array([len(part) for part in parts])
            starts = np.cumsum(lengths) - lengths
            names, flat = np.unique(np.concatenate(parts), return_inverse=True)
            marked = np.zeros(len(names), np.int32)
            for row, start, length in zip(rows, starts, lengths):
                if not major[doc[row]]:
                    marked[flat[start : start + length]] = 1
                    overlaps[doc[row], doc[rows]] += np.add.reduceat(marked[flat], starts)
                    marked[flat[start : start + length]] = 0
        two_sides = len(np.unique(side)) > 1

        def linked(i: int) -> np.ndarray:
            alike = overlaps[i] * 100 >= (sizes + sizes[i] - overlaps[i]) * percent
            return alike & (side != side[i]) if two_sides else alike

        tree = np.where(major, -1, np.arange(len(ids)))
        links = np.array(spanning_links(linked, np.flatnonzero(~major), tree), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return compare


def ngram_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """One row per document with the group of nearly equal documents it belongs to.

    Returns (doc_id, n_shingles, component_id).  Words are runs without white
    space, with A-Z in lower case; a set holds the distinct runs of ``words``
    words, or the whole text if it has fewer.  Documents are linked when
    100 x intersection >= ``percent`` x union.  No link is missed.  A component
    is named after its smallest id.

    Null, empty and blank texts have no set and stay alone.  A row without an
    id can join a group but never names one that has ids.  Rows that repeat an
    id count as one document, which has the links of all its texts.  Other
    columns are ignored, and an empty table gives an empty table.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    keyed = cut_lineage(
        texts.mapInArrow(_key_batches(words, percent), "doc_id long, n_shingles long, set_a long, set_b long, parts array<long>")
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    firsts = keyed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    members = keyed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id").select(
        "doc_id", "n_shingles", F.explode("parts").alias("bucket")
    )
    groups = linked_groups(
        members,
        lambda chosen: texts.join(chosen, "doc_id", "left_semi").mapInArrow(
            _fragment_batches(words), "doc_id long, set_key long, set_size long, fragment int, grams array<long>"
        ).dropDuplicates(["doc_id", "set_key", "fragment"]),
        lambda pairs, fragments: _linked(pairs, fragments, percent),
        _compare_fragments(percent),
        percent,
    )
    return (
        keyed.join(firsts, same_set, "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
