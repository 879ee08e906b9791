"""Phrases, counts and ranks agree with a plain version that counts every phrase in a dictionary."""

import random
import re
from collections import Counter, defaultdict

from tripwire.llm import collocations, queries


def plain(rows, least=30, longest=4, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inner = {p[i:i + size] for p, n in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if 100 * n >= 80 * f[p[i:i + size]]}
        best = []
        for p, n in frequent.items():
            if p not in inner:
                score, cut = min((2_000_000 * n // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -n, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, rank, phrase.decode(), -n, left, right, total, -score)
                  for rank, (score, n, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


def test_small_vocabulary(spark, monkeypatch):
    """Few words make many frequent phrases; a small store makes tasks add up and send stripes often."""
    monkeypatch.setattr(collocations, "CELLS", 500)
    draw = random.Random(2)
    words = ["a", "B", "Éa", "x-1", "日本", "to", "be", "or", "\x00", "w" * 300]
    rows = [(draw.choice(["en", "en", "en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "\t ", " ", ", ", "\n", "!"])
             for _ in range(draw.randint(0, 80)))) for _ in range(400)]
    rows += [("en", None), (None, None), ("fr", ""), ("en", "to be or " * 3000)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, count int")
    assert sorted(map(tuple, collocations.collocations(df, top=50).collect())) == plain(rows, top=50)


def test_documents(spark, small_root):
    rows = [(r.lang, r.text) for r in queries.read(spark, small_root, "documents").collect()]
    assert sorted(map(tuple, queries.phrase_collocations(spark, small_root).collect())) == plain(rows)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
