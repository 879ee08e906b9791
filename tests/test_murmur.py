"""The column-expression MurmurHash3 against published vectors and a plain implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import numpy as np

from tripwire.functions.murmur import hash_matrix, murmur3_32, murmur3_seeds


def plain_murmur3(data: bytes, seed: int) -> int:
    """Straightforward MurmurHash3 x86_32, the brute-force check."""
    c1, c2, m = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & m
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & m
        k = ((k << 15) | (k >> 17)) & m
        k = (k * c2) & m
        h ^= k
        h = ((h << 13) | (h >> 19)) & m
        h = (h * 5 + 0xE6546B64) & m
    tail = data[4 * n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & m
        k = ((k << 15) | (k >> 17)) & m
        k = (k * c2) & m
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def signed(u: int) -> int:
    return u - (1 << 32) if u >= 1 << 31 else u


# Published MurmurHash3 x86_32 test vectors: (text, seed, unsigned hash).
VECTORS = [
    ("", 0, 0x00000000),
    ("", 1, 0x514E28B7),
    ("", 0xFFFFFFFF, 0x81F16F39),
    ("aaaa", 0x9747B28C, 0x5A97808A),
    ("aaa", 0x9747B28C, 0x283E0130),
    ("aa", 0x9747B28C, 0x5D211726),
    ("a", 0x9747B28C, 0x7FA09EA6),
    ("abcd", 0x9747B28C, 0xF0478627),
    ("abc", 0x9747B28C, 0xC84A62DD),
    ("Hello, world!", 0x9747B28C, 0x24884CBA),
    ("The quick brown fox jumps over the lazy dog", 0x9747B28C, 0x2FA826CD),
]


def test_plain_matches_vectors():
    for text, seed, want in VECTORS:
        assert plain_murmur3(text.encode(), seed) == signed(want), text


def test_expression_matches_vectors(spark):
    df = spark.createDataFrame([(t, s if s < 1 << 31 else s - (1 << 32)) for t, s, _ in VECTORS], "t string, s long")
    got = [r[0] for r in df.select(murmur3_32(F.col("t"), F.col("s"))).collect()]
    assert got == [signed(w) for _, _, w in VECTORS]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.characters(blacklist_categories=('Cs',)), max_size=40), min_size=1, max_size=60), st.integers(0, 40))
def test_expression_matches_plain(spark, texts, seed):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(murmur3_32("t", seed)).collect()]
    assert got == [plain_murmur3(t.encode("utf-8", "surrogatepass"), seed) for t in texts]


def test_matrix_matches_plain_for_many_seeds():
    texts = ["", "a", "ab", "abc", "abcd", "10.0.0.1", "junk \u00e9\u4e2d" * 9]
    got = hash_matrix([t.encode() for t in texts], np.arange(25))
    for r, t in enumerate(texts):
        assert list(got[r]) == [plain_murmur3(t.encode(), s) for s in range(25)]


def test_seed_arrays(spark):
    df = spark.createDataFrame([("10.1.2.3", 3), ("x", 1), (None, 2)], "t string, k int")
    got = [r[0] for r in df.select(murmur3_seeds("t", F.col("k"))).collect()]
    assert got[0] == [plain_murmur3(b"10.1.2.3", s) for s in range(3)]
    assert got[1] == [plain_murmur3(b"x", 0)]
