"""The jobs over whole tables, against plain versions of what they return."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

from tests.conftest import data_dir
from tests.llm.test_pii import plain
from tripwire.llm import pii, queries

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in queries.read(spark, root, "documents").select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_personal_data(spark, root, texts):
    rows = queries.personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
        named = [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == sha(",".join(named))
        assert set(named) <= set(r.spans.split(","))


def test_token_digests(spark, root, texts):
    lines = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain_encoding = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = queries.token_digests(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain_encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(texts[r.doc_id]))


def test_benchmark_overlap(spark, root, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item in queries.read(spark, root, "benchmark").collect():
        w = words(item.text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item.item_id))
    lengths = {len(w) for w in windows}
    rows = queries.benchmark_overlap(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = words(texts[r.doc_id])
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(w[i:i + n])]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(items), sha(",".join(sorted(items))))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_nearest_vectors(spark, root):
    rows = queries.read(spark, root, "embeddings").select("vec_id", "embedding").collect()
    rows = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in queries.nearest_vectors(spark, root).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(ids[ids % 100 == 0].tolist())
    kept = total = 0
    for q, near in found.items():
        distance = np.sqrt(((points - points[ids == q][0]) ** 2).sum(1))
        exact = [int(ids[i]) for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        near = sorted(near)
        assert [rank for rank, _, _ in near] == list(range(1, len(exact) + 1))
        assert all(abs(score - distance[ids == v][0]) < 1e-9 for _, v, score in near)
        kept, total = kept + len({v for _, v, _ in near} & set(exact)), total + len(exact)
    assert kept >= 0.9 * total


def test_row_for_every_text_and_page(spark, root, texts):
    for job in (queries.toxic_documents, queries.document_languages, queries.document_classes):
        rows = job(spark, root).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
    pages = queries.page_texts(spark, root).collect()
    assert len(pages) == queries.read(spark, root, "pages").count()
    assert all(len(p.text) == p.n_chars and "<script" not in p.text for p in pages)
    found = queries.licence_notices(spark, root).collect()
    assert all(r.doc_id in texts for r in found)
