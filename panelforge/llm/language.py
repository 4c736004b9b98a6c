"""Language identification with n-gram filters that hold all languages at once.

A bit-sliced Bloom filter stores one bit per language in every slot, so a
lookup returns the set of languages that contain an n-gram. A text's n-grams
are counted per language, the counts corrected for false positives, and the
language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import checkpointed, for_tasks

#: Characters of an n-gram, a word's start and end included, and characters handled at once.
GRAM = 4
CHARS_AT_ONCE = 1 << 20
#: An n-gram belongs to a language if it makes up this share of its n-grams, which bounds the filter.
MIN_SHARE = 2e-5
#: Slots of the filter (a power of two), and slots that each n-gram uses.
SLOTS = 1 << 20
PROBES = 3


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the lower-cased texts, and the text of each.

    Runs of other characters count as one space, and every text starts and ends with one.
    Shorter n-grams stand in at the end of a text, so any letter gives at least one.
    """
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer((" " + " ".join(lowered) + " " * GRAM).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 1 for t in lowered])
    chars = np.where(letters[np.minimum(chars, 0x10FFFF)], chars, 0)
    kept = np.append(True, (chars[1:] != 0) | (chars[:-1] != 0))
    owner = np.searchsorted(starts, np.flatnonzero(kept), side="right") - 1
    chars = chars[kept].astype(np.uint64)
    hashes = np.zeros(len(chars) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        hashes = (hashes + chars[i:len(hashes) + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    # An n-gram is one whose second character is a letter, and belongs to that letter's text:
    # the space before it may stand for the end of an earlier one.
    owner, real = owner[1:len(hashes) + 1], chars[1:len(hashes) + 1] != 0
    return hashes[:len(real)][real], owner[real]


@dataclass
class LanguageFilter:
    """Languages, the filter's slots (a bit for each language, 64 to a column), and false positive rates."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray
    letters: np.ndarray

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, language: np.ndarray, letters: np.ndarray) -> LanguageFilter:
        """Filter with n-gram ``hashes[i]`` in the language numbered ``language[i]``."""
        slots = np.zeros((SLOTS, 1 + (max(1, len(languages)) - 1) // 64), np.uint64)
        for at in probes(hashes):
            np.bitwise_or.at(slots, (at, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        filled = np.array([(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, slots, filled ** PROBES, letters)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and the share of n-grams that it explains, for each text."""
        hashes, owner = grams(texts, self.letters)
        first, *others = probes(hashes)
        found = self.slots[first]
        for at in others:
            found &= self.slots[at]
        total = np.bincount(owner, minlength=len(texts))
        hits = np.stack([np.bincount(owner, found[:, i // 64] >> np.uint64(i % 64) & np.uint64(1), len(texts))
                         for i in range(len(self.languages))], axis=1)
        share = hits / np.maximum(total, 1)[:, None]
        share = np.clip((share - self.false_positives) / (1 - self.false_positives), 0, 1)
        best = share.argmax(axis=1)
        return ([self.languages[b] if n else "und" for b, n in zip(best, total, strict=True)],
                np.where(total > 0, share[np.arange(len(texts)), best], 0.0))


def probes(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(21 * i) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


def pieces(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of about ``CHARS_AT_ONCE`` characters together."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= CHARS_AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Filter of the frequent n-grams of each language, from ``text`` and ``lang`` of all given rows.

    Rows with a NULL text or language teach nothing. Languages are ordered by
    how many n-grams they have, so the commoner one wins a tie. The driver
    receives at most 1 / MIN_SHARE n-grams per language.
    """
    letters = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for part in pieces(texts):
                hashes, owner = grams(texts[part], letters)
                of = langs[part][owner]
                for lang in set(langs[part]):
                    gram, n = np.unique(hashes[of == lang], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)),
                                           pa.array(n)], names=["lang", "gram", "n"])

    counts = checkpointed(labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
                          .mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return LanguageFilter.build(["und"], np.zeros(0, np.uint64), np.zeros(0, np.int64), letters)
    least = F.create_map(*(F.lit(x) for lang in languages for x in (lang, MIN_SHARE * totals[lang])))
    frequent = counts.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toArrow()
    place = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilter.build(languages, frequent["gram"].to_numpy().view(np.uint64),
                                np.array([place[x] for x in frequent["lang"].to_pylist()], np.int64), letters)


def identify_languages(docs: DataFrame, model: LanguageFilter, keep: list[str] | None = None) -> DataFrame:
    """``row`` (columns ``keep`` of the input row, or all), ``lang_pred`` and ``score`` for every row of ``docs``.

    Only ``text`` is read. ``score``, 0 to 1, is the share of the text's n-grams
    that the language explains. A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = for_tasks(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            named, scores = [], []
            for part in pieces(texts):
                found, score = model.predict(texts[part])
                named += found
                scores.append(score)
            yield pa.record_batch([batch.column(0), pa.array(named, pa.string()), pa.array(
                np.concatenate([np.zeros(0), *scores]))], names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
