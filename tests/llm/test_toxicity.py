"""Restoring disguised words, and held-out accuracy on the documents."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tripwire.llm import queries, toxicity

# The rude words and their disguises are made up for the test.
TEXTS = ["you are such a moron today", "a m0r0n writes", "m o r o n again", "mooooron there", "what a m.o.r.o.n", "nice day",
         "", None, "!!! ???", "word " * 4000, "a b c", "more on this"]


@pytest.fixture(scope="module")
def model(spark):
    plain = ["this is a nice day and we like the weather", "more words for the character model to count"] * 20
    rude = ["you moron what a day", "such a moron and more"] * 12
    rows = [(f"{t} {i}", int(t in rude)) for i, t in enumerate(plain + rude)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    return toxicity.fit(docs, docs)


def test_disguises_are_restored_and_scored(spark, model):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").coalesce(1)
    rows = toxicity.score(df, model).orderBy("id").collect()
    assert [r.toxicity >= 0.5 for r in rows] == [True] * 5 + [False] * 7
    assert "moron" in rows[1].restored and "moron" in rows[2].restored and rows[5].restored is None


def test_disguises_of_any_length(spark, model):
    # made up for the test
    texts = ["y o u a r e s u c h a m o r o n a n d m o r e", "m" + "o" * 60 + "ron", "this-is-a-nice-day-and-we-like-the-weather-m0r0n",
             "w o r d s " * 3000]
    rows = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1), model).orderBy("id").collect()
    assert ["moron" in r.restored for r in rows] == [True] * 3 + [False]
    assert [r.toxicity >= 0.5 for r in rows[1:]] == [True, True, False]


def test_combined_disguises(spark):
    # the rude words and their disguises are made up for the test
    plain = spark.createDataFrame([("they kill a moron and an ass",)] * 50, "text string")
    fitted = toxicity.Model(toxicity.character_model(plain), np.zeros(0, np.int64), np.zeros(0), 0.0)
    cases = {"m 0 r 0 n": "moron", "m.0.r.0.n": "moron", "(m o r 0 n!!": "moron!!", "they ki11": "they kill", "an a$$": "an ass",
             "an a s s": "an ass", "they kill!!": None, "1 0 0 5": None, "a": None, "s": None, "$": None}
    rows = toxicity.score(spark.createDataFrame(list(enumerate(cases)), "id int, text string").coalesce(1), fitted).orderBy("id").collect()
    assert [r.restored and r.restored.strip() for r in rows] == list(cases.values())


def test_scripts_without_gaps_are_read_whole(spark):
    # sentences made up for the test; the rude word stands far from the start of its clause
    plain = ["今天天气很好我们一起去公园散步然后回家吃饭", "明天这个公园开门吗他真是想去"]
    rude = ["今天天气很好我们一起去公园散步你这个笨蛋", "明天公园开门吗他真是笨蛋吧", "我们回家吃饭只有笨蛋想去散步"]
    docs = spark.createDataFrame([(f"{t} {i}", int(t in rude)) for i in range(30) for t in plain + rude], "text string, toxic int")
    fitted = toxicity.fit(docs, docs)
    rows = toxicity.score(spark.createDataFrame([(0, "我们回家吃饭了笨蛋"), (1, "我们一起回家吃饭")], "id int, text string"), fitted).orderBy("id").collect()
    assert [r.toxicity >= 0.5 for r in rows] == [True, False]


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([], "text string, toxic int")
    fitted = toxicity.fit(docs, docs)
    assert toxicity.score(docs, fitted).count() == 0
    one = spark.createDataFrame([("a", None)], "text string, toxic int")
    assert 0 <= toxicity.score(one, toxicity.fit(one, one)).first().toxicity <= 1


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    scored = queries.toxic_documents(spark, root).join(queries.read(spark, root, "labels"), "doc_id").toPandas()
    test = scored[scored.held_out & scored.toxic.notna()]
    assert np.mean(test.predicted == test.toxic) > 0.94
    assert test.predicted[test.toxic == 0].mean() < 0.01
