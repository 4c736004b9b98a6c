"""Score texts with a language model that mixes bit predictors.

The text's words in a row, A-Z in lower case, are predicted bit by bit. Each
predictor looks at the last few bytes, or back to the start of the word, and at
the bits of the current byte known so far; it gives the log odds with which 0
and 1 followed there in training. They are added with weights that depend on the
last two bytes and on how much the predictors have seen, and that are refined
online over everything seen after those two bytes.

What was seen is a table of all distinct stretches of six bytes with their
counts, so it grows with the corpus. All that bears on a prediction shares its
last two bytes of context; stretches are grouped by them, and every distinct one
is scored once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import checkpointed

#: Context lengths of the predictors, in bytes; one more predictor looks back to the word's start.
ORDERS = (2, 3, 4, 5)
PREDICTORS = len(ORDERS) + 1
#: Bytes in a stretch: the longest context and the byte to predict.
SPAN = max(ORDERS) + 1
#: What is added to the counts of 0 and 1, and the weights' first value, largest step, and steps.
PRIOR = 0.1
WEIGHT, STEP, STEPS = 0.25, 0.04, 40
#: The longest context counts as little, well or very well known from this many bytes on.
KNOWN = (3, 30)
#: Bytes of text handled at once, and stretches scored at once.
BYTES_AT_ONCE = 2_000_000
SPANS_AT_ONCE = 200_000
#: Words and stretches with this share of all are looked up in memory; there are at most 1 / share of them.
FREQUENT_WORD, FREQUENT_SPAN = 5e-7, 2.5e-7

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def spans_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts (words, spaces between, a line end last) with the bytes before it; bytes per text."""
    joined = [b" ".join(words) + b"\n" for words in texts]
    data = np.frombuffer(b"\n" * (SPAN - 1) + (b"\n" * (SPAN - 1)).join(joined), np.uint8)
    spans = np.zeros(len(data) - SPAN + 1, np.uint64)
    for i in range(SPAN):
        spans = spans << np.uint64(8) | data[i:len(spans) + i]
    sizes = np.array([len(j) for j in joined])
    # The line ends put between texts are context, not text.
    starts = np.cumsum(sizes + SPAN - 1) - sizes - SPAN + 1
    keep = np.ones(len(spans), bool)
    for i in range(SPAN - 1):
        keep[(starts + sizes + i)[:-1]] = False
    return spans[keep], sizes


def contexts_of(spans: np.ndarray) -> list[np.ndarray]:
    """What each predictor sees of the bytes before the last one: all of them at least the last two."""
    context, inside = spans >> np.uint64(8), np.ones(len(spans), bool)
    word = np.zeros_like(context)
    for i in range(SPAN - 1):
        byte = context >> np.uint64(8 * i) & np.uint64(255)
        word |= np.where(inside | (i < min(ORDERS)), np.uint64(255 << 8 * i), np.uint64(0))
        inside &= (byte != 32) & (byte != 10)
    return [context & np.uint64((1 << 8 * order) - 1) for order in ORDERS] + [context & word]


def log_odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.log((ones + PRIOR) / (zeros + PRIOR))


def log10_of_spans(spans: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each distinct span, given those before it.

    ``counts`` tells how often each occurs in training. All spans with the same
    last two bytes of context must be given together; others make no difference.
    """
    contexts, target = contexts_of(spans), (spans & np.uint64(255)).astype(np.int64)
    gate = np.unique(contexts[0], return_inverse=True)[1]
    seen = np.flatnonzero(counts)
    # Spans of a gate are dealt to the steps by their hash.
    step_of = ((spans[seen] * _MIX) >> np.uint64(40)).astype(np.int64) % STEPS
    steps = np.split(seen[np.argsort(step_of, kind="stable")], np.cumsum(np.bincount(step_of, minlength=STEPS))[:-1])
    total = np.zeros(len(spans))
    for bit in range(8):
        before, one = (256 | target) >> (8 - bit), target >> (7 - bit) & 1
        ones, zeros = np.zeros((2, len(spans), PREDICTORS))
        for k, context in enumerate(contexts):
            node = np.unique(context << np.uint64(8) | before.astype(np.uint64), return_inverse=True)[1]
            ones[:, k], zeros[:, k] = np.bincount(node, counts * one)[node], np.bincount(node, counts * (1 - one))[node]

        def mixed(at: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Log odds by predictor, weights' place and mixed log odds; ``own`` occurrences of a span are taken off."""
            a, b = ones[at] - own * one[at, None], zeros[at] - own * (1 - one[at, None])
            longest = a[:, -2] + b[:, -2]
            level = ((a + b) > 0).sum(axis=1) * (len(KNOWN) + 1) + sum((longest > k).astype(int) for k in KNOWN)
            place = gate[at] * levels + level
            odds = log_odds(a, b)
            return odds, place, np.clip(np.einsum("ij,ij->i", odds, weights[place]), -15, 15)

        levels = (PREDICTORS + 1) * (len(KNOWN) + 1)
        weights = np.full(((gate.max(initial=0) + 1) * levels, PREDICTORS), WEIGHT)
        for at in steps:
            odds, place, raw = mixed(at, 1)
            used, place = np.unique(place, return_inverse=True)
            error = counts[at] * (one[at] - 1 / (1 + np.exp(-raw)))
            many = np.bincount(place, counts[at], len(used))
            for k in range(PREDICTORS):
                weights[used, k] += STEP * np.bincount(place, error * odds[:, k], len(used)) / (many + 20)
        raw = mixed(np.arange(len(spans)), 0)[-1]
        total -= np.logaddexp(0, np.where(one == 1, -raw, raw)) / np.log(10)
    return total


def text_blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows of about ``BYTES_AT_ONCE`` bytes of text, and the words of each text."""
    for batch in batches:
        texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(column)]
        block = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a), [words_of(t) for t in texts[a:b]]


def unit_counts(docs: DataFrame, learn: Column) -> DataFrame:
    """How often every word and every stretch of bytes occurs in the rows that ``learn`` marks: ``is_word, unit, n``.

    A word is its 64-bit hash, and the end of a text counts as the empty word.
    Stretches of other rows are listed too, with 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, 0):
            learned = [words for words, yes in zip(texts, batch.column(1).to_pylist(), strict=True) if yes]
            found = Counter(w for words in learned for w in words)
            if learned:
                found[b""] = len(learned)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in found], np.uint64).view(np.int64)
            yield rows(True, hashes, np.fromiter(found.values(), np.int64, len(found)))
            if learned:
                yield rows(False, *np.unique(spans_of(learned)[0].view(np.int64), return_counts=True))
            if len(learned) < len(texts):
                others = [words for words, yes in zip(texts, batch.column(1).to_pylist(), strict=True) if not yes]
                spans = np.unique(spans_of(others)[0].view(np.int64))
                yield rows(False, spans, np.zeros(len(spans), np.int64))

    def rows(is_word: bool, units: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(units), is_word)), pa.array(units), pa.array(n)], names=["is_word", "unit", "n"])

    return (docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(count, "is_word boolean, unit bigint, n bigint")
            .groupBy("is_word", "unit").agg(F.sum("n").alias("n")))


def span_scores(counts: DataFrame) -> DataFrame:
    """``unit, n, log``: the log10 probability of every stretch in ``unit, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            rows += batch.num_rows
            if rows >= SPANS_AT_ONCE and held[0][0][0] != held[-1][0][-1]:
                gate, unit, n = (np.concatenate(c) for c in zip(*held, strict=True))
                # The last gate may go on in the next batch.
                whole = np.searchsorted(gate, gate[-1])
                yield scored(unit[:whole], n[:whole])
                held, rows = [[c[whole:].copy() for c in (gate, unit, n)]], len(gate) - whole
        if rows:
            yield scored(*(np.concatenate(c) for c in list(zip(*held, strict=True))[1:]))

    def scored(unit: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(unit), pa.array(n), pa.array(log10_of_spans(unit.view(np.uint64), n))], names=["unit", "n", "log"])

    gate = F.shiftright("unit", 8).bitwiseAND(F.lit((1 << 8 * min(ORDERS)) - 1)).alias("gate")
    return (counts.select(gate, "unit", "n").repartition("gate").sortWithinPartitions("gate", "unit")
            .mapInArrow(run, "unit bigint, n bigint, log double"))


def looked_up(units: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each unit, NaN for those not among ``known`` (ascending)."""
    if not len(known):
        return np.full(len(units), np.nan)
    at = np.minimum(np.searchsorted(known, units), len(known) - 1)
    return np.where(known[at] == units, values[at], np.nan)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row of ``docs`` under models learned from the rows that ``learn`` marks.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability under
    word frequencies, each word counted 0.1 times more than it occurs), ``score``
    (log10 probability of the same words under the bit mixer) and
    ``bits_per_byte`` (the latter in bits, by the bytes of the words, the spaces between them and an end).

    A NULL or empty text has one token, its end. Without training texts every
    word is unknown and every byte costs 8 bits. Repeated rows are scored as
    often as they occur; other columns are ignored.

    Frequent words and stretches are looked up in memory; only occurrences of
    rare ones are joined with their scores, so none of them gathers many rows.
    """
    spark = docs.sparkSession
    counts = checkpointed(unit_counts(docs, learn))
    words = counts.where("is_word").select("unit", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = total + 0.1 * (distinct + 1)
    words = words.withColumn("log", F.log10((F.col("n") + 0.1) / floor))
    spans = checkpointed(span_scores(counts.where("NOT is_word")))
    size = spans.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = []
    for units, least in ((words, FREQUENT_WORD * total), (spans, FREQUENT_SPAN * size)):
        found = units.where(F.col("n") >= max(1, least)).select("unit", "log").toArrow().sort_by("unit")
        frequent += [found["unit"].to_numpy(), found["log"].to_numpy()]
    shared = spark.sparkContext.broadcast(frequent)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, word_logs, spans, span_logs = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch, texts in text_blocks(batches, 1):
            place = {w: i for i, w in enumerate({b"", *(w for words_ in texts for w in words_)})}
            hashed = np.array([xxhash.xxh64_intdigest(w) for w in place], np.uint64).view(np.int64)
            n = np.array([len(words_) + 1 for words_ in texts])
            token = np.fromiter((place[w] for words_ in texts for w in (*words_, b"")), np.int64, n.sum())
            in_text, sizes = spans_of(texts)
            distinct, stretch = np.unique(in_text.view(np.int64), return_inverse=True)
            base, many, rare_words = summed(np.repeat(np.arange(len(texts)), n), looked_up(hashed, words, word_logs)[token], hashed[token], len(texts))
            log, _, rare_spans = summed(np.repeat(np.arange(len(texts)), sizes), looked_up(distinct, spans, span_logs)[stretch], distinct[stretch], len(texts))
            yield pa.record_batch([pa.array(row + np.arange(len(texts))), batch.column(0), pa.array(n), many, base, log, pa.array(sizes), rare_words, rare_spans],
                                  names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "bytes", "rare_words", "rare_spans"])
            row += len(texts)

    def summed(owner: np.ndarray, logs: np.ndarray, units: np.ndarray, texts: int) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Sum and number of known logs for each text, and the units without one."""
        rare = np.isnan(logs)
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=texts)))).astype(np.int32)
        return (pa.array(np.bincount(owner[~rare], logs[~rare], texts).astype(float)), pa.array(np.bincount(owner[~rare], minlength=texts)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(units[rare])))

    scored = checkpointed(docs.select("doc_id", "text").mapInArrow(
        score, f"row bigint, doc_id {id_type}, n_tokens bigint, n_known bigint, base double, score double, "
               "bytes bigint, rare_words array<bigint>, rare_spans array<bigint>"))
    unknown = np.log10(0.1 / floor).item()
    rare = (scored.select("row", F.explode("rare_words").alias("unit")).join(words, "unit", "left")
            .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.coalesce("log", F.lit(unknown))).alias("base"), F.lit(0.0).alias("score")))
    rare = rare.unionByName(scored.select("row", F.explode("rare_spans").alias("unit")).join(spans, "unit")
                            .groupBy("row").agg(F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), F.sum("log").alias("score")))
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    both = lambda name, rare_name: F.col(name) + F.coalesce(rare_name, F.lit(0))
    return (scored.join(rare, "row", "left").withColumn("score", both("score", "rare_score")).select(
        "doc_id", "n_tokens", both("n_known", "rare_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base", "rare_base").alias("base_score"), "score", (-F.col("score") / np.log10(2).item() / F.col("bytes")).alias("bits_per_byte")))
