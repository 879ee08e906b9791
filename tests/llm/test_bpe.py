"""Byte-level BPE against the tiktoken library, and round trips."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tripwire.llm import bpe, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "  ", "\n", "a\n\nb", "it's we're I'll 'tis ''s 's's x'sfoo '", "a  b   c \n d", " 's", "!'s", "'ll'll",
       "Ünïcödé 12³ 中文字 🙂🙂 a b  c\x1cd", "x" * 3000, "ab" * 2000 + " " * 500, "don't", "'", "'r", "a 're", "\t're"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(bpe.default_ranks()), special_tokens={})


def encoded(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, token_ids string").coalesce(1)
    return bpe.decode(bpe.encode(df, bpe.default_ranks()), bpe.default_ranks()).orderBy("id").collect()


def test_odd_texts_equal_the_library(spark, library):
    for row, text in zip(encoded(spark, ODD), ODD):
        raw = (text or "").encode()
        assert row.token_ids == library.encode_ordinary(text or ""), text
        assert bytes(row.decoded) == raw
        pieces = [library.decode_single_token_bytes(i) for i in row.token_ids]
        assert row.token_starts == [sum(map(len, pieces[:k])) for k in range(len(pieces))]


def test_token_starts_for_any_text(library):
    splitter = bpe.Splitter(bpe.class_table())
    ranks = bpe.read_ranks(bpe.default_ranks())

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("'strevlmdST 1\n\t!é $"), max_size=30))
    def check(text):
        import numpy as np
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cuts = [*np.flatnonzero(splitter.token_starts(points, np.array([0, len(text)]))), len(text)]
        ids = [i for a, b in zip(cuts, cuts[1:]) for i in bpe.merge(text[a:b].encode(), ranks)]
        assert ids == library.encode_ordinary(text)

    check()


def test_empty_table(spark):
    df = spark.createDataFrame([], "id int, text string")
    assert bpe.decode(bpe.encode(df, bpe.default_ranks()), bpe.default_ranks()).count() == 0


def test_digests_of_documents(spark, library):
    import hashlib
    root = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    got = queries.token_digests(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
