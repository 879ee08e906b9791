"""32-bit x86 MurmurHash3 of a string's UTF-8 bytes with explicit seeds.

Spark's own ``hash`` is Murmur3 with a fixed seed (42) and a non-standard tail
step, so it cannot index Bloom filters or Count-Min rows that use seeds 0..k-1.
These are Arrow-batched pandas UDFs: each batch is padded into a uint32 block
matrix and hashed with NumPy for all rows and all seeds at once, so the only
per-row Python is the UTF-8 encoding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tripwire.session import ship_with_tasks

ship_with_tasks(__name__)

# MurmurHash3 x86_32 constants: block multipliers, per-block add, finaliser multipliers.
C1, C2 = 0xCC9E2D51, 0x1B873593
N_ADD = 0xE6546B64
F1, F2 = 0x85EBCA6B, 0xC2B2AE35

# rows x seeds hashed per NumPy pass, to bound the memory of one pass
MAX_CELLS = 1 << 22


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _scramble(k: np.ndarray) -> np.ndarray:
    k = k * np.uint32(C1)
    k = _rotl(k, 15)
    return k * np.uint32(C2)


def hash_matrix(data: list[bytes], seeds: np.ndarray) -> np.ndarray:
    """Signed hashes, shape (len(data), len(seeds)), of every byte string under every seed."""
    n = len(data)
    seeds = np.asarray(seeds, dtype=np.int64).astype(np.uint32)
    if n == 0:
        return np.zeros((0, len(seeds)), dtype=np.int32)
    lengths = np.fromiter((len(b) for b in data), dtype=np.int64, count=n)
    nblocks = lengths // 4
    width = int(nblocks.max()) + 1
    buf = b"".join(b.ljust(4 * width, b"\0") for b in data)
    words = np.frombuffer(buf, dtype="<u4").reshape(n, width).astype(np.uint32)
    with np.errstate(over="ignore"):
        h = np.broadcast_to(seeds, (n, len(seeds))).copy()
        for j in range(width - 1):
            live = (nblocks > j)[:, None]
            k = _scramble(words[:, j])[:, None]
            step = _rotl(h ^ k, 13) * np.uint32(5) + np.uint32(N_ADD)
            h = np.where(live, step, h)
        tail = words[np.arange(n), nblocks]
        has_tail = ((lengths % 4) > 0)[:, None]
        h = np.where(has_tail, h ^ _scramble(tail)[:, None], h)
        h ^= lengths.astype(np.uint32)[:, None]
        h ^= h >> np.uint32(16)
        h *= np.uint32(F1)
        h ^= h >> np.uint32(13)
        h *= np.uint32(F2)
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


def _encode(keys: pd.Series) -> list[bytes]:
    return [k.encode("utf-8") if isinstance(k, str) else b"" for k in keys]


@pandas_udf(T.IntegerType())
def _murmur_one(keys: pd.Series, seeds: pd.Series) -> pd.Series:
    data = _encode(keys)
    out = np.empty(len(data), dtype=np.int32)
    seeds = seeds.to_numpy(dtype=np.int64)
    for s in np.unique(seeds):
        idx = np.nonzero(seeds == s)[0]
        out[idx] = hash_matrix([data[i] for i in idx], np.array([s]))[:, 0]
    res = pd.Series(out)
    return res.where(keys.notna().to_numpy(), None)


@pandas_udf(T.ArrayType(T.IntegerType()))
def _murmur_many(keys: pd.Series, counts: pd.Series) -> pd.Series:
    data = _encode(keys)
    counts = counts.to_numpy(dtype=np.int64)
    out: list = [None] * len(data)
    kmax = int(counts.max()) if len(counts) else 0
    step = max(1, MAX_CELLS // max(kmax, 1))
    for start in range(0, len(data), step):
        block = hash_matrix(data[start:start + step], np.arange(kmax))
        for r in range(block.shape[0]):
            out[start + r] = block[r, :counts[start + r]]
    return pd.Series(out)


def murmur3_32(key: Column | str, seed: Column | int) -> Column:
    """Signed 32-bit MurmurHash3 (x86) of ``key``'s UTF-8 bytes with ``seed``; null for null."""
    key = F.col(key) if isinstance(key, str) else key
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return _murmur_one(key, seed.cast("bigint"))


def murmur3_seeds(key: Column | str, count: Column | int) -> Column:
    """Array of the hashes of ``key`` under seeds 0 .. count-1."""
    key = F.col(key) if isinstance(key, str) else key
    count = F.lit(count) if isinstance(count, int) else count
    return _murmur_many(key, count.cast("bigint"))
