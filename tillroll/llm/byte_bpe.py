"""Byte-level BPE: texts to token ids and back.

A text is cut into words by a split pattern, and each distinct word is merged
once: its bytes are joined pair by pair, the pair of lowest rank first.  A task
remembers the words it has merged, so a common word costs one look-up.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space.  No word goes on from other text into white space, so a
# text may first be cut there, into chunks that common texts share.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK_PATTERN = f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"
REMEMBERED_WORDS = 250_000
REMEMBERED_LENGTH = 64


def default_ranks() -> str:
    """Path of the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a local rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merge the leftmost pair of lowest rank until none is left."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after = list(range(1, size + 1)) + [size]  # where the piece starting here ends
    before = list(range(-1, size))  # where the piece before it starts
    gone = bytearray(size + 1)
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and after[start] < size:
            end = after[after[start]]
            rank = ranks.get(word[start:end])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, end))

    for start in range(size - 1):
        offer(start)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = after[start]
        if gone[start] or middle >= size or after[middle] != end:
            continue
        gone[middle] = 1
        after[start], before[end] = end, start
        offer(start)
        offer(before[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


class _Remembered(dict):
    """Token ids by text, as little-endian 32-bit integers; works them out when first asked for."""

    def __init__(self, work_out: Callable[[str], bytes]):
        self.work_out = work_out

    def __missing__(self, text: str) -> bytes:
        ids = self.work_out(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[text] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: Broadcast) -> Callable[[str], bytes]:
    """Encodes texts; lives as long as the Python worker, with the words it has merged."""
    ranks = vocabulary.value
    words = _Remembered(lambda word: b"".join(i.to_bytes(4, "little") for i in merge_word(word.encode(), ranks)))
    split = regex.compile(SPLIT_PATTERN).findall
    chunks = _Remembered(lambda chunk: b"".join(map(words.__getitem__, split(chunk))))
    cut = re.compile(CHUNK_PATTERN).findall
    return lambda text: b"".join(map(chunks.__getitem__, cut(text)))


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Replace the text by ``tokens``: its ids as little-endian unsigned 32-bit integers, end to end.

    A null or empty text has no tokens.  Strings that look like special tokens
    are ordinary text.  Other columns stay; one named ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [name for name in docs.columns if name not in (text_column, "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = _encoder(shared)
        for batch in small_batches(batches):
            tokens = pa.array((to_ids(text.as_py() or "") for text in batch.column(text_column)), pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), tokens], names=[*kept, "tokens"])

    schema = docs.select(*kept, F.lit(b"").alias("tokens")).schema
    return docs.select(*kept, text_column).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the ``tokens`` of :func:`encode` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [name for name in encoded.columns if name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in shared.value.items()}
        for batch in small_batches(batches):
            ids = (memoryview(t.as_py() or b"").cast("I") for t in batch.column("tokens"))
            decoded = pa.array((b"".join(map(pieces.__getitem__, i)) for i in ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), decoded], names=[*kept, "decoded"])

    return encoded.select(kept).mapInArrow(run, encoded.select(*kept, F.lit(b"").alias("decoded")).schema)
