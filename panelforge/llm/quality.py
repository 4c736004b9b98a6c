"""Tell good texts from bad ones by learned vectors of words and character n-grams.

Every word and every run of up to three characters is hashed to a slot that has
a vector; a word that follows itself counts as one more word, the same for all.
A text is the mean of its vectors, and a softmax over it gives the
probability of each label. Vectors and softmax are learned together by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.llm.common import code_points, parts

#: Slots of the hashed vectors and their length; character n-grams of 1 to this many characters.
SLOTS = 1 << 18
SIZE = 8
GRAM = 3
#: Labelled rows that are learned from at most, steps of descent (a text each), and learning rates.
TRAINING_ROWS = 4000
STEPS = 20_000
RATE = 5.0
SOFTMAX_RATE = 0.01

_MIX = np.uint64(0x9E3779B97F4A7C15)


def slots_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and character n-grams of the texts, and the text of each."""
    chars, owner = code_points(texts)
    space = (chars == 32) | (chars - np.uint64(9) < 5)
    found, owners, grams = [], [], np.zeros(len(chars), np.uint64)
    for n in range(GRAM):
        grams = (grams[:len(chars) - n] + chars[n:] + np.uint64(1)) * _MIX
        grams ^= grams >> np.uint64(29)
        # Texts are set apart by a space; no n-gram reaches into the next one.
        inside = owner[:len(grams)] == owner[n:]
        found.append(grams[inside])
        owners.append(owner[:len(grams)][inside])
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    if len(starts):
        # A word's hash adds up its characters, each weighted by its place.
        place = np.arange(len(chars)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(chars)]))))
        weighted = np.where(space, np.uint64(0), (chars + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * _MIX)
        words = np.add.reduceat(weighted, starts) * _MIX
        words ^= words >> np.uint64(31)
        again = np.flatnonzero((words[1:] == words[:-1]) & (owner[starts][1:] == owner[starts][:-1]))
        found += [words, np.zeros(len(again), np.uint64)]
        owners += [owner[starts], owner[starts][again]]
    return (np.concatenate(found) >> np.uint64(20) & np.uint64(SLOTS - 1)).astype(np.int64), np.concatenate(owners)


@dataclass
class TextClassifier:
    """Vectors of the slots, and weights and bias of the softmax over two labels."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> TextClassifier:
        """Learn from texts given as (distinct slots, share of each) and their labels, 0 or 1."""
        draw = np.random.default_rng(seed)
        model = cls(draw.normal(0, 0.1, (SLOTS, SIZE)).astype(np.float32), draw.normal(0, 0.1, (SIZE, 2)) * bool(texts), np.zeros(2))
        for step in range(STEPS if len(texts) else 0):
            rate = RATE * (1 - step / STEPS)
            i = draw.integers(len(texts))
            slots, shares = texts[i]
            mean = shares @ model.vectors[slots]
            odds = np.exp(np.clip(mean @ model.weights + model.bias, -30, 30))
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = model.weights @ error
            model.weights -= SOFTMAX_RATE * rate * np.outer(mean, error)
            model.bias -= SOFTMAX_RATE * rate * error
            # The slots of a text are distinct, so none is changed twice.
            model.vectors[slots] -= np.outer(rate * shares, back).astype(np.float32)
        return model

    def slot_scores(self) -> tuple[np.ndarray, float]:
        """What one word or n-gram adds to the log odds of label 1, times the text's number of them; and the bias."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), self.bias[1] - self.bias[0]


def text_bags(labelled: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Distinct slots and their shares for each row of ``text, label``, found by the tasks, and all labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.zeros(SLOTS, np.int64)
                for part in parts([text or ""]):
                    counts += np.bincount(slots_of([t for _, t in part])[0], minlength=SLOTS)
                used = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([used.astype(np.int32)]), pa.array([(counts[used] / counts.sum()).astype(np.float32)]),
                                       pa.array([label], pa.int32())], names=["slots", "shares", "label"])

    found = labelled.select("text", F.col("label").cast("int")).mapInArrow(run, "slots array<int>, shares array<float>, label int").toArrow()
    bags = [(slots.values.to_numpy(), shares.values.to_numpy()) for slots, shares in zip(found["slots"], found["shares"], strict=True)]
    return bags, found["label"].to_numpy()


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextClassifier:
    """Classifier learned from the texts of ``docs`` that ``labels`` (``doc_id, label``) marks 0 or 1.

    At most ``rows`` labelled ids are used, those whose hash comes first, each
    with one text. Rows without an id or label teach nothing, an id labelled
    twice counts as 0 if either label does. Without labels every text scores 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    return TextClassifier.fit(*text_bags(labelled.orderBy("doc_id")))


def score_quality(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``.

    Only ``text`` is read, and all of it. NULL and empty texts have the score of
    a single space. Repeated rows stay, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.slot_scores())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            total, many = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for part in parts([t or "" for t in batch.column(1).to_pylist()]):
                slots, owner = slots_of([t for _, t in part])
                of = np.array([i for i, _ in part])
                np.add.at(total, of, np.bincount(owner, weights[slots], len(part)))
                np.add.at(many, of, np.bincount(owner, minlength=len(part)))
            odds = np.clip(total / np.maximum(many, 1) + bias, -30, 30)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], *StructType.fromDDL("score double")]))
