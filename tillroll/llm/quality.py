"""Text quality by logistic regression over hashed word n-grams.

Training updates the weights with follow-the-regularised-leader, one labelled
text at a time.  A score is the sparse dot product of the weights with the
text's n-gram frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import WORDS_AND_MARKS, mix, small_batches, text_chunks, token_hashes

BUCKETS = 1 << 18
TRAINING_ROWS = 10_000
FEATURE_SCALE = 30.0
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text each is in, text by text.

    Runs of punctuation are words too.  A word that repeats the one before it
    gives one common pair, whatever the word, so repetition is learnt as such.
    """
    tokens, first = token_hashes(data, offsets, WORDS_AND_MARKS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = mix(tokens[:-1] * _PAIR + tokens[1:])
    pairs[tokens[:-1] == tokens[1:]] = _REPEAT
    same = text[:-1] == text[1:]
    hashes = np.concatenate([tokens, pairs[same]])
    owner = np.concatenate([text, text[1:][same]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), owner


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    passes: int = 3,
) -> np.ndarray:
    """Weights after ``passes`` over (buckets, frequencies, label) examples; the last weight is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        active = np.abs(z[at]) > l1
        return np.where(active, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for buckets, values, label in examples:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(np.arange(BUCKETS + 1))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for row, data, offsets in text_chunks(batch.column("text")):
            buckets, owner = ngram_buckets(data, offsets)
            keys, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)
            for i in range(len(offsets) - 1):
                part = slice(cuts[i], cuts[i + 1])
                values = counts[part] * (FEATURE_SCALE / max(1, counts[part].sum()))
                examples.append((keys[part] % BUCKETS, values, labels[row + i]))
    yield pa.RecordBatch.from_pydict({"weights": pa.array([train_ftrl(examples)], pa.list_(pa.float64()))})


def train_quality_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from (doc_id, text, label) rows; label 1 marks good text.

    At most ``max_rows`` rows are used: those whose id hashes lowest, in that
    order, so the model does not depend on partitioning.  Rows without a label
    are ignored; without any row, all weights are 0 and every text scores 0.5.
    """
    chosen = (
        labelled.where(F.col("label").isNotNull())
        .select(F.xxhash64("doc_id").alias("turn"), "doc_id", F.col("label").cast("int").alias("label"), "text")
        .orderBy("turn", "doc_id")
        .limit(max_rows)
    )
    rows = chosen.coalesce(1).mapInArrow(_train, "weights array<double>").collect()
    return np.array(rows[0].weights) if rows else np.zeros(BUCKETS + 1)


def quality_scores(docs: DataFrame, weights: np.ndarray, keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good, to (doc_id, text, ...) rows.

    Null and empty texts score by the bias alone.  The text itself is returned
    only with ``keep_text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [name for name in docs.columns if name != "score" and (keep_text or name != "text")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in small_batches(batches):
            logits = np.full(batch.num_rows, weights[BUCKETS])
            for row, data, offsets in text_chunks(batch.column("text")):
                buckets, owner = ngram_buckets(data, offsets)
                total = np.bincount(owner, weights[buckets], len(offsets) - 1)
                size = np.bincount(owner, minlength=len(offsets) - 1)
                logits[row : row + len(size)] += FEATURE_SCALE * total / np.maximum(size, 1)
            columns = [batch.column(name) for name in kept]
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -35, 35))))
            yield pa.RecordBatch.from_arrays([*columns, scores], names=[*kept, "score"])

    schema = docs.select(kept).withColumn("score", F.lit(0.0)).schema
    return docs.select(*kept, *([] if keep_text else ["text"])).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on the texts of at most ``max_rows`` labelled ids outside the held-out fifth."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The chosen labels are bounded by max_rows, so they may be broadcast.
    return train_quality_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_rows)
