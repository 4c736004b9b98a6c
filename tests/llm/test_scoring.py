"""The language model against plain counts, on texts made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import scoring
from panelforge.llm.scoring import log10_of_spans, score_texts, spans_of, words_of

WORDS = "river stone light garden window paper music harbour winter silver morning letter".split()


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(2)
    made = [" ".join(draw.choice(WORDS, 30)) for _ in range(60)]
    return [*made, *made[:3], None, "", " \t\n", "\0" * 40, "É été ÉTÉ Stone", "unseen zebra", "stone " * 20_000]


def plain(texts, learned):
    """Word counts and the table of byte stretches, without Spark."""
    tokens = [[*words_of((t or "").encode()), b""] for t in texts]
    counts = Counter(w for t, yes in zip(tokens, learned, strict=True) if yes for w in t)
    total, distinct = sum(counts.values()), len(counts)
    spans = [spans_of([t[:-1]])[0] for t in tokens]
    table = Counter(s for t, yes in zip(spans, learned, strict=True) for s in t.tolist() if yes)
    units = np.unique(np.concatenate(spans))
    log = dict(zip(units.tolist(), log10_of_spans(units, np.array([table[u] for u in units.tolist()])), strict=True))
    return [(len(t), sum(w in counts for w in t), total, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t),
             sum(log[s] for s in each.tolist())) for t, each in zip(tokens, spans, strict=True)]


@pytest.mark.parametrize("share", [2.5e-7, 0.01])
def test_scores_equal_plain_counts(spark, texts, monkeypatch, share):
    # With the larger share most words and stretches are rare and go through the joins.
    monkeypatch.setattr(scoring, "FREQUENT_WORD", share)
    monkeypatch.setattr(scoring, "FREQUENT_SPAN", share)
    monkeypatch.setattr(scoring, "SPANS_AT_ONCE", 500)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("score", F.lit("x")).repartition(3)
    found = {r.doc_id: r for r in score_texts(frame, F.col("doc_id") % 4 != 1).collect()}
    for i, wanted in enumerate(plain(texts, [i % 4 != 1 for i in range(len(texts))])):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == wanted[:3]
        assert (r.base_score, r.score) == pytest.approx(wanted[3:], rel=1e-9)
    assert found[63].score == found[64].score < 0


def test_probabilities_add_up():
    spans = np.unique(spans_of([words_of(" ".join(WORDS * 3).encode())])[0])
    context = spans[5] >> np.uint64(8) << np.uint64(8)
    every = np.union1d(spans, context | np.arange(256, dtype=np.uint64))
    counts = np.isin(every, spans).astype(int) * 3
    logs = log10_of_spans(every, counts)
    assert (10 ** logs[every >> np.uint64(8) == context >> np.uint64(8)]).sum() == pytest.approx(1)


def test_a_model_that_knows_more_says_more(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts[:60])), "doc_id int, text string")
    held_out = lambda rows: sum(r.score for r in score_texts(frame, F.col("doc_id") < rows).where("doc_id >= 50").collect())
    assert held_out(50) > held_out(5) > held_out(0) == pytest.approx(-8 * math.log10(2) * sum(len(t) + 1 for t in texts[50:60]))
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0
