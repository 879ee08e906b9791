"""Benchmark passages against a plain search of every window."""

import random
import re

from tripwire.llm.decontaminate import find_passages


def plain(texts, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for t in texts:
        words, hits, found = split(t), set(), set()
        for name, item in items:
            w = split(item)
            size = min(13, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hits |= set(range(i, i + size))
                    found |= {str(name)} - {"None"}
        yield len(words), sorted(hits), sorted(found)


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    v = [f"w{i}" for i in range(30)] + ["É", "über", "x_y"]
    items = [(i, " ".join(rng.choices(v, k=rng.choice([1, 2, 5, 13, 14, 40])))) for i in range(2, 14)]
    items += [(2, items[5][1]), (None, items[4][1] + " w1"), (20, None), (21, ""), (22, "...")]
    texts = [None, "", "?!", "W1, w2", items[7][1]] + [" ".join(rng.choices(v, k=60)) for _ in range(10)]
    texts += [f"so {rng.choice(items[:12])[1].upper()} and {rng.choice(items[:12])[1]}; w3" for _ in range(40)] * 2
    texts += [items[8][1] + " " + " ".join(rng.choices(v, k=20000))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, items int").coalesce(2)
    bench = spark.createDataFrame(items, "item_id int, text string")
    want = list(plain(texts, items))
    for size in (1 << 25, 400):
        got = find_passages(docs, bench, block_chars=size).orderBy("id").collect()
        assert [(r.n_words, r.hit_words, r["items"]) for r in got] == want
        assert all([w for s in r.removal_spans for w in range(s.start, s.end)] == r.hit_words for r in got)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "id int, text string"), spark.createDataFrame([], "item_id int, text string")
    assert find_passages(docs, none).first().hit_words == []
    assert find_passages(none, docs.withColumnRenamed("id", "item_id")).count() == 0
