"""Near-duplicate classes against brute force over all pairs."""

import random

import numpy as np

from tripwire.llm import neardup
from tripwire.llm.neardup import near_duplicates, signatures


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {k: shingles(t) if t is not None else None for k, t in rows}
    label = {k: k for k, _ in rows}
    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    texts = dict(rows)
    for a in sets:
        for b in sets:
            if a < b and texts[a] is not None and texts[b] is not None:
                x, y = sets[a], sets[b]
                if texts[a] == texts[b] or (x and y and len(x & y) >= 0.8 * len(x | y)):
                    ra, rb = sorted((root(a), root(b)))
                    label[rb] = ra
    return {k: root(k) for k in label}


def test_classes_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 8, 60, 200]))
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base  # chains: the ends need not be alike
    texts += [None, None, "", "", "!!!", "???", "!!!", "The same, words here now.", "the SAME words here now", "word " * 5000]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bands string")
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert got == brute(rows)


def test_repeated_lines_count_once(spark):
    pairs = []
    for i in range(20):
        text = " ".join(f"w{i}x{k}" for k in range(64))
        pairs += [text, text + " " + " ".join(f"l{i}x{k}" for k in range(10)) + "".join(
            " " + " ".join(f"l{i}x{k}" for k in range(10)) for _ in range(99))]
    rows = list(enumerate(pairs))
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert brute(rows) == {i: i - i % 2 for i in range(40)}
    assert got == brute(rows)


def test_classes_in_bands_of_many_blocks(spark, monkeypatch):
    """Texts that share a long passage without being copies, with near copies among them."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(150)]
    texts = []
    for i in range(150):
        own = [f"o{i}x{k}" for k in range(rng.choice([45, 60]))]
        texts += [" ".join(passage + own), " ".join(passage + own[:-4])][:rng.choice([1, 2])]
    rows = list(enumerate(texts))
    monkeypatch.setattr(neardup, "BLOCK", 4000)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)


def test_registers_estimate_similarity():
    a, b = np.arange(1, 901, dtype=np.uint64), np.arange(101, 1001, dtype=np.uint64)
    found = signatures(np.concatenate([a, b]), np.ones(1800), np.array([0, 900, 1800]), 2000)
    assert abs((found[0] == found[1]).mean() - 0.8) < 0.04


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_dropping_moves_texts_once_for_classes_and_copies(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (2, None)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = neardup.drop_near_duplicates(df)
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "LeftSemi" in plan and "Exchange" not in plan.split("LeftSemi")[0]
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f"), (2, None), (None, "g h i j k l")]
