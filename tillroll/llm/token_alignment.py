"""Alignment of two tokenizers over the same texts.

Each text is tokenised whole by a byte-level BPE (A) and by a piece model (B).
Where a token that starts with a space begins at the same byte on both sides,
the tokens before it end together; such anchors cut a text into short windows
of token ids.  Windows repeat like words do, so each distinct pair of id tuples
is aligned once for a block of documents.

A block has a bounded size.  It lists its distinct token pairs once, and only
those are counted and looked up across the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tillroll.llm.components import cut_lineage
from tillroll.llm.hashing import mix

BLOCK_BYTES = 4 << 20

DOCUMENT = "struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string>"
BLOCKS = (
    f"block long, docs array<{DOCUMENT}>, doc_windows array<binary>, window_starts binary, window_links binary, "
    "links array<struct<a:int,b:int,n:bigint>>"
)


def default_tokenizers() -> tuple[str, str]:
    """Paths of the rank file (A) and the piece model (B) in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


class _Tokenizers:
    """Both tokenizers, the bytes of their tokens, and their ids as text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.byte_bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        bytes_a = {rank: token for token, rank in ranks.items()}
        tokens_a = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)]
        self.sizes = [np.array([len(t) for t in side]) for side in (tokens_a, self.bytes_b)]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in (tokens_a, self.bytes_b)]
        # Each id as text before a comma, a bar and a semicolon.
        self.shown = np.array([f"{i}{end}" for i in range(max(map(len, self.sizes))) for end in ",|;"], object)

    def _piece(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides, or none where they do not stand for a space and the text byte by byte."""
        nothing = np.zeros(0, np.uint32)
        if not text:
            return nothing, nothing
        spaced = f" {text}"
        a = self.byte_bpe.encode_to_numpy(spaced, disallowed_special=())
        b = self.pieces.encode(text, num_threads=1)
        whole = spaced.encode()
        if b"".join(map(self.bytes_b.__getitem__, b)) != whole or int(self.sizes[0][a].sum()) != len(whole):
            return nothing, nothing
        return a, np.array(b, np.uint32)


@lru_cache(maxsize=1)
def _tokenizers(files: Broadcast) -> _Tokenizers:
    """Loaded once for each Python worker."""
    return _Tokenizers(*files.value)


def _starts(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token starts, for tokens end to end."""
    return np.cumsum(sizes[ids]) - sizes[ids]


def _spans(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each span, end to end."""
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _windows(ids: list[np.ndarray], tokenizers: _Tokenizers) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Cut texts that lie end to end at their anchors.

    Returns the byte at which each window starts, the ids of the distinct
    windows end to end (both sides), and the number of the distinct window that
    stands at each place.  Windows are told apart by a 64-bit digest of their ids.
    """
    starts = [_starts(side, sizes) for side, sizes in zip(ids, tokenizers.sizes)]
    marked = [start[spaced[side]] for start, spaced, side in zip(starts, tokenizers.spaced, ids)]
    anchors = np.intersect1d(*marked, assume_unique=True)
    firsts = [np.searchsorted(start, anchors) for start in starts]
    counts = [np.diff(first, append=len(start)) for first, start in zip(firsts, starts)]
    digests = np.zeros(len(anchors), np.uint64)
    for side, first, count in zip(ids, firsts, counts):
        place = np.arange(len(side)) - np.repeat(first, count)
        if len(side):
            digests = mix(digests + np.add.reduceat(mix(side.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)), first))
    _, chosen, number = np.unique(digests, return_index=True, return_inverse=True)
    return anchors, [side[_spans(first[chosen], count[chosen])] for side, first, count in zip(ids, firsts, counts)], number


def align_ids(ids: list[np.ndarray], tokenizers: _Tokenizers) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Align tokens of both sides that cover the same bytes.

    Returns the byte at which each group between shared token ends starts, the
    groups as text (``a1,a2|b1;``), the byte at which each overlap of two tokens
    starts, and the overlapping tokens as a x 2^32 + b.
    """
    starts = [_starts(side, sizes) for side, sizes in zip(ids, tokenizers.sizes)]
    # Between two neighbouring token starts, of either side, exactly one token of each side overlap.
    overlaps = np.union1d(*starts)
    a, b = (side[np.searchsorted(start, overlaps, "right") - 1].astype(np.int64) for side, start in zip(ids, starts))
    groups = np.intersect1d(*starts, assume_unique=True)
    group = [np.searchsorted(groups, start, "right") for start in starts]
    ends = [np.where(np.diff(g, append=len(groups) + 1) > 0, side + 1, 0) for side, g in enumerate(group)]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    texts = tokenizers.shown[(np.concatenate(ids).astype(np.int64) * 3 + np.concatenate(ends))[order]].tolist()
    bounds = np.searchsorted(np.concatenate(group)[order], np.arange(1, len(groups) + 2)).tolist()
    return groups, overlaps, ["".join(texts[i:j]) for i, j in zip(bounds, bounds[1:])], a << 32 | b


def _align_block(number: int, doc_ids: list, texts: list[str | None], tokenizers: _Tokenizers) -> dict:
    encoded = [tokenizers.encode(text) for text in texts]
    counts = [[len(side) for side in pair] for pair in encoded]
    text_bytes = [int(tokenizers.sizes[0][a].sum()) for a, _ in encoded]
    ids = [np.concatenate(side) for side in zip(*encoded)]
    del encoded
    anchors, distinct, windows = _windows(ids, tokenizers)
    first = np.searchsorted(anchors, np.cumsum([0, *text_bytes])).tolist()

    window_bytes = np.diff(anchors, append=sum(text_bytes))
    sizes = np.zeros(int(windows.max()) + 1 if len(windows) else 0, np.int64)
    sizes[windows] = window_bytes
    window_starts = np.cumsum(sizes) - sizes
    groups, overlaps, group_texts, pairs = align_ids(distinct, tokenizers)
    group_bounds = np.searchsorted(groups, np.append(window_starts, sizes.sum()))
    link_bounds = np.searchsorted(overlaps, np.append(window_starts, sizes.sum()))
    bounds = group_bounds.tolist()
    shown = ["".join(group_texts[i:j]) for i, j in zip(bounds, bounds[1:])]
    n_groups, n_links = np.diff(group_bounds), np.diff(link_bounds)
    links, window_links = np.unique(pairs, return_inverse=True)
    times = np.repeat(np.bincount(windows, minlength=len(sizes)), n_links)
    link_counts = np.bincount(window_links, times, len(links)).astype(np.int64)

    docs, doc_windows = [], []
    for row, doc_id in enumerate(doc_ids):
        own = windows[first[row] : first[row + 1]]
        doc_windows.append(own.astype(np.uint32).tobytes())
        docs.append(
            {
                "doc_id": doc_id,
                "n_a": counts[row][0],
                "n_b": counts[row][1],
                "n_groups": int(n_groups[own].sum()),
                "n_links": int(n_links[own].sum()),
                "groups": "".join(map(shown.__getitem__, own.tolist()))[:-1],
            }
        )
    return {
        "block": number,
        "docs": docs,
        "doc_windows": doc_windows,
        "window_starts": link_bounds[:-1].astype(np.int64).tobytes(),
        "window_links": window_links.astype(np.uint32).tobytes(),
        "links": (links >> 32, links & 0xFFFFFFFF, link_counts),
    }


def _one_row(block: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A block as a batch of one row; its links go from arrays to arrays."""
    a, b, n = block["links"]
    links = pa.StructArray.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(n)], ["a", "b", "n"])
    columns = [pa.array([block[field.name]], field.type) for field in schema if field.name != "links"]
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), links)], schema.names)


def _aligned_blocks(docs: DataFrame, files: Broadcast) -> DataFrame:
    """One row per block of documents with its windows and distinct links (columns ``BLOCKS``)."""
    schema = pa.schema(
        [
            ("block", pa.int64()),
            ("docs", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [("groups", pa.large_string())]))),
            ("doc_windows", pa.list_(pa.binary())),
            ("window_starts", pa.binary()),
            ("window_links", pa.binary()),
            ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(files)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, size = [], [], 0
            for row in range(batch.num_rows):
                ids.append(batch.column("doc_id")[row].as_py())
                texts.append(batch.column("text")[row].as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_BYTES or row + 1 == batch.num_rows:
                    yield _one_row(_align_block(number, ids, texts, tokenizers), schema)
                    number += 1
                    ids, texts, size = [], [], 0

    return docs.mapInArrow(run, BLOCKS)


def _score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the corpus-wide counts of each document's links."""
    for batch in batches:
        for row in range(batch.num_rows):
            column = {name: batch.column(name)[row] for name in batch.schema.names}
            docs = column["docs"].values
            scores = column["scores"].values
            n_best = count_sum = np.zeros(0, np.int64)
            if scores is not None and len(scores):
                links = np.frombuffer(column["window_links"].as_py(), np.uint32)
                starts = np.frombuffer(column["window_starts"].as_py(), np.int64)
                count, best = (scores.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("count", "best"))
                n_best, count_sum = (np.add.reduceat(score[links], starts) for score in (best, count))
            own = [np.frombuffer(w, np.uint32) for w in column["doc_windows"].as_py()]
            yield pa.RecordBatch.from_arrays(
                [docs.field(i) for i in range(docs.type.num_fields)]
                + [pa.array([int(score[w].sum()) for w in own], pa.int64()) for score in (n_best, count_sum)],
                names=[field.name for field in docs.type] + ["n_best", "count_sum"],
            )


def align_tokens(
    docs: DataFrame,
    rank_file: str,
    piece_model: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    show: Callable[[Column], Column] = lambda groups: groups,
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text under two tokenizers.

    Returns two tables.  ``documents`` has one row per document: doc_id, n_a,
    n_b (tokens), n_groups (runs between shared token ends), n_links (pairs of
    tokens whose bytes overlap), groups (``a1,a2|b1;a3|b2,b3``, or what ``show``
    makes of that text), n_best (links whose pair is the most frequent of its B
    token in the corpus) and count_sum (the frequencies of all links).
    ``pairs`` has one row per pair of linked tokens: a, b, count, best.

    A gets a space and the text, B the text, to which it adds the space itself.
    Strings that look like special tokens are ordinary text.  Null and empty
    texts, and texts that B cannot give back byte by byte, have no tokens: all
    counts are zero and ``groups`` is empty.  Repeated rows count each, rows
    without an id like others, and further columns are ignored.  A text is
    aligned whole, whatever its length; it must fit in a task's memory.
    """
    with open(piece_model, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((read_ranks(rank_file), model.read()))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    shown = F.transform("docs", lambda d: F.struct(*(d[name].alias(name) for name in names), show(d["groups"]).alias("groups")))
    blocks = cut_lineage(_aligned_blocks(texts, files).withColumn("docs", shown))

    links = blocks.select("block", F.posexplode("links").alias("place", "link")).select("block", "place", "link.*")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = cut_lineage(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")))

    # A block has a bounded number of links, so its scores fit in one row.
    scores = (
        links.join(pairs, ["a", "b"])
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("scores"))
    )
    joined = blocks.drop("links").join(scores, "block", "left")
    columns = ", ".join(f"{name} long" for name in names)
    return joined.mapInArrow(_score_documents, f"{columns}, groups string, n_best long, count_sum long"), pairs
