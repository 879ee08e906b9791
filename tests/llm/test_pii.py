"""Personal data: the patterns as plain regular expressions, and the tagger.  All names and numbers are made up."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripwire.llm import pii

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "0", "255", "4111 1111 1111 1111", "+1 (555) 010-9999", "é", " ", "-", "+", "x@y.zz",
                                 "10.0.0.1"]), max_size=14))
def test_patterns(parts):
    assert pii.base_spans("".join(parts)) == plain("".join(parts))


def test_gradient_of_the_tagger():
    rng = np.random.default_rng(1)
    tagger = pii.Tagger(hidden=4, width=3)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    ids, tags = rng.integers(0, pii.SYMBOLS, (3, 7)), rng.integers(0, pii.TAGS, (3, 7))
    _, grad = tagger.gradient(ids, tags)
    for name, value in tagger.p.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), value.shape)
        value[at] += 1e-3
        up = tagger.gradient(ids, tags)[0]
        value[at] -= 2e-3
        down = tagger.gradient(ids, tags)[0]
        value[at] += 1e-3
        assert abs((up - down) / 2e-3 - grad[name][at]) < 1e-3 * max(1, abs(grad[name][at])), name


def test_spans_and_redaction(spark):
    rng = np.random.default_rng(2)
    texts = [f"some words and {'and ' * int(rng.integers(9))}user{i}@mail{i % 7}.example.org or {i % 200}.1.2.{i % 99} then" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    tagger = pii.fit(docs)
    hits = sum(set(pii.base_spans(t)) == set(s) for t, s in zip(texts, pii.tagged_spans(texts, tagger)))
    assert hits > 200
    odd = [None, "", "no data", "mail a@b.co now", "+1 (555) 010-9999", "1" * 30000, "@" * 5000]
    rows = pii.find_personal_data(spark.createDataFrame(list(enumerate(odd)), "doc_id int, text string").coalesce(1), tagger).orderBy("doc_id").collect()
    assert [r.redacted for r in rows[:4]] == [None, "", "no data", "mail [email] now"]
    assert [(s.kind, s.start, s.end) for s in rows[4].personal_data if s.base] == [("phone", 0, 17)]
    none = spark.createDataFrame([], "doc_id int, text string")
    assert pii.fit(none) is None and pii.find_personal_data(none, None).count() == 0
