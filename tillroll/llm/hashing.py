"""Hashes of the words and word shingles of many texts at once.

The functions work on one Arrow batch inside a Spark task: all texts of the
batch lie end to end in one byte buffer, so NumPy hashes every word of every
text without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(7)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

# Byte classes: 0 is white space; a token is a run of bytes of one other class.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2

_powers = np.ones(1, np.uint64)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few results at a time."""
    for batch in batches:
        for row in range(0, batch.num_rows, rows):
            yield batch.slice(row, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 1024), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def text_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about CHUNK_BYTES.

    Yields (row of the first text, all bytes, start of each text and the end).
    A null text counts as empty; ``lower`` changes A-Z to a-z only.
    """
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        start, end = int(offsets[row]), int(offsets[stop])
        raw = data[start:end].to_pybytes() if end > start else b""
        yield row, np.frombuffer(raw.lower() if lower else raw, np.uint8), offsets[row : stop + 1] - start
        row = stop


def token_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token in order, and the index of each text's first token (and the end)."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    new = np.empty(len(data), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(BYTE_CODES[data] * _powers_up_to(int(lengths.max()))[place], starts)
    words = kind[starts] != 0
    return mix(sums[words] + lengths[words].astype(np.uint64)), np.searchsorted(starts[words], offsets)


def window_hashes(tokens: np.ndarray, at: np.ndarray, places: list[int]) -> np.ndarray:
    """Hash of the tokens that stand at the given places of the windows starting at ``at``."""
    runs = np.zeros(len(at), np.uint64)
    for j in places:
        runs += tokens[at + j] * _PLACES[j]
    return mix(runs)


def shingle_hashes(tokens: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` tokens within a text, and the text it is in.

    A text with fewer tokens has one shingle: all its tokens.  A text without
    tokens has none.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = max(len(tokens) - size + 1, 0)
    inside = text[:whole] == text[size - 1 :] if whole else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    runs = np.zeros(len(at), np.uint64)
    for j in range(size):
        runs += tokens[at + j] * _PLACES[j]
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        has = counts[short] > j
        single[has] += tokens[first[short[has]] + j] * _PLACES[j]
    return mix(np.concatenate([runs, single])), np.concatenate([text[at], short])
