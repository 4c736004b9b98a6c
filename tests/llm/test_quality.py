"""Quality scores on texts made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm.quality import SLOTS, learn_quality, score_quality, slots_of

WORDS = "river stone light garden window paper music harbour winter silver morning letter bridge forest candle market".split()


def sentence(i: int, bad: bool) -> str:
    words = np.random.default_rng(i).choice(WORDS, 40).tolist()
    return " ".join(w.upper() + "!!" for w in words) if bad and i % 2 else " ".join(f"{w} {w} {w}" for w in words[:12]) if bad else " ".join(words) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(i, i % 4 == 0 or i % 4 == 3)) for i in range(400)] + [(900, None), (901, ""), (902, "word " * 200_000), (None, "a"), (5, sentence(5, False))]
    return spark.createDataFrame(rows, "doc_id int, text string").withColumn("score", F.lit("x")).withColumn("label", F.lit(0)).cache()


def test_held_out_texts_are_told_apart(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 4 in (1, 2))) for i in range(200)] + [(None, 1), (3, None), (3, 0)], "doc_id int, label int")
    found = [(r.doc_id, r.score) for r in score_quality(docs, learn_quality(docs, labels)).collect()]
    assert len(found) == docs.count() and all(0 <= score <= 1 for _, score in found)
    assert np.mean([(score >= 0.3) == (i % 4 in (1, 2)) for i, score in found if i is not None and 200 <= i < 400]) > 0.97
    scores = dict(found)
    assert scores[900] == scores[901] and scores[902] < 0.3


def test_without_labels_nothing_is_known(spark, docs):
    model = learn_quality(docs, spark.createDataFrame([], "doc_id int, label int"))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_slots_belong_to_their_text():
    texts = ["ab ab", "", " ", "É é é"]
    slots, owner = slots_of(texts)
    for i, text in enumerate(texts):
        assert len(slots[owner == i]) >= len(text) and slots.max() < SLOTS
    alone = slots_of(["ab ab"])[0]
    assert set(alone) <= set(slots[owner == 0])
