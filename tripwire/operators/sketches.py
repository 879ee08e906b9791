"""Frequent items, Bloom filters and Count-Min sketches as mergeable tables.

Each summary is a small DataFrame built by ordinary aggregation, so it merges
across partitions and micro-batches by the same aggregation:

* Bloom filter  -- ``(bit)`` rows, or 64-bit ``(word, bits)`` rows for probing;
* Count-Min     -- ``(row, col, n)`` cells, at most d*w rows;
* Misra-Gries   -- ``(key, estimate)``, at most c rows.

Row i of a filter or sketch uses the signed 32-bit MurmurHash3 of the key with
seed i, reduced with a non-negative modulo.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.murmur import murmur3_seeds

WORD_BITS = 64


# ---------------------------------------------------------------- sizing rules

def bloom_size(n: int, p: float) -> tuple[int, int]:
    """Bits m = round(-n ln p / (ln 2)^2) and hashes k = max(1, round((m/n) ln 2)), half to even."""
    m = round(-n * math.log(p) / (math.log(2) ** 2)) if n > 0 else 1
    return max(1, m), bloom_hashes(m, n)


def bloom_hashes(m: int, n: int) -> int:
    return max(1, round((m / n) * math.log(2))) if n > 0 else 1


def bloom_theoretical_fpr(m: int, k: int, n: int) -> float:
    return (1.0 - (1.0 - 1.0 / m) ** (k * n)) ** k


def countmin_size(eps: float, delta: float) -> tuple[int, int]:
    """Width w = round(e/eps) and depth d = max(1, round(ln(1/delta))), half to even."""
    return max(1, round(math.e / eps)), max(1, round(math.log(1.0 / delta)))


# ---------------------------------------------------------------- Bloom filter

def _with_seeds(keys: DataFrame, key: str, k: Column | int) -> DataFrame:
    """One row per key and seed i < k, with the key's hash ``_h`` under seed i."""
    return keys.select("*", F.posexplode(murmur3_seeds(key, k)).alias("_i", "_h"))


def _reduce(h: Column, size: Column | int) -> Column:
    size = F.lit(size) if isinstance(size, int) else size
    return F.pmod(h.cast("bigint"), size.cast("bigint"))


def bloom_bits(keys: DataFrame, key: str, m: Column | int, k: Column | int) -> DataFrame:
    """Distinct set bits of a filter over the (distinct) ``key`` values, plus any extra columns."""
    extra = [c for c in keys.columns if c != key]
    seeded = _with_seeds(keys, key, k)
    return seeded.select(*extra, _reduce(F.col("_h"), m).alias("bit")).distinct()


def bloom_words(bits: DataFrame, by: list[str] = ()) -> DataFrame:
    """Pack set bits into 64-bit words: one ``(word, bits)`` row per non-empty word."""
    return (bits.groupBy(*by, (F.col("bit") / WORD_BITS).cast("bigint").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                           (F.col("bit") % WORD_BITS).cast("int"))).alias("bits")))


def bloom_probe(keys: DataFrame, key: str, words: DataFrame, m: Column | int, k: Column | int,
                by: list[str] = ()) -> DataFrame:
    """``keys`` plus ``present``: all k bits of the key are set in the filter.

    The probe is an equi-join of (key, hash) rows with the filter's words, so the
    filter never has to fit in one task's memory.
    """
    by = list(by)
    seeded = _with_seeds(keys, key, k)
    probes = seeded.withColumn("_bit", _reduce(F.col("_h"), m))
    probes = probes.withColumn("word", (F.col("_bit") / WORD_BITS).cast("bigint"))
    hit = probes.join(words, [*by, "word"], "left").withColumn(
        "_set", F.coalesce(F.call_function("shiftright", F.col("bits"), (F.col("_bit") % WORD_BITS).cast("int"))
                           .bitwiseAND(F.lit(1)) == 1, F.lit(False)))
    others = [c for c in keys.columns]
    return hit.groupBy(*others).agg(F.bool_and("_set").alias("present"))


# ---------------------------------------------------------------- Count-Min

def countmin_grid(settings: list[dict]) -> Column:
    """The settings as an array of structs ``eps``, ``delta``, ``w``, ``d``."""
    return F.array(*[F.struct(F.lit(float(s["eps"])).alias("eps"), F.lit(float(s["delta"])).alias("delta"),
                              F.lit(int(s["w"])).alias("w"), F.lit(int(s["d"])).alias("d")) for s in settings])


def _countmin_places(keys: DataFrame, key: str, settings: list[dict]) -> DataFrame:
    """``keys`` with the ``row`` and ``col`` of each of their cells in every setting; each key is hashed once."""
    hashed = _with_seeds(keys, key, max(s["d"] for s in settings)).withColumnRenamed("_i", "row")
    return (hashed.select("*", F.inline(countmin_grid(settings))).filter(F.col("row") < F.col("d"))
            .withColumn("col", _reduce(F.col("_h"), F.col("w")).cast("int")).drop("_h"))


def countmin_cells(key_counts: DataFrame, key: str, count: str, settings: list[dict]) -> DataFrame:
    """Count-Min cells for every setting (dicts with ``eps``, ``delta``, ``w``, ``d``).

    ``key_counts`` holds exact counts per key (pre-aggregated, so each distinct key
    is hashed once per row, not once per occurrence).  Hashes depend only on the
    key and the row, so they are computed once for the deepest setting and
    reduced modulo each width; the settings are an inline literal array.
    """
    return (_countmin_places(key_counts, key, settings).groupBy("eps", "delta", "w", "d", F.col("row").cast("int").alias("row"), "col")
            .agg(F.sum(count).cast("bigint").alias("n")))


def countmin_lookup(keys: DataFrame, key: str, cells: DataFrame, w: int, d: int) -> DataFrame:
    """Estimate per key: the minimum over the d rows of its cell, an empty cell counting 0."""
    probes = (_with_seeds(keys.select(key), key, d).withColumnRenamed("_i", "row")
              .withColumn("col", _reduce(F.col("_h"), w).cast("int")))
    # at most d*w cells, a size fixed by the sketch parameters
    joined = probes.join(F.broadcast(cells.select("row", "col", "n")), ["row", "col"], "left")
    return joined.groupBy(key).agg(F.min(F.coalesce("n", F.lit(0))).cast("bigint").alias("estimate"))


def countmin_estimates(keys: DataFrame, key: str, cells: DataFrame, settings: list[dict]) -> DataFrame:
    """Estimate per key and setting, as in ``countmin_lookup``, for all settings at once."""
    cell = ["eps", "delta", "w", "d", "row", "col"]
    # at most d*w cells a setting, a size fixed by the sketch parameters
    joined = _countmin_places(keys.select(key), key, settings).join(F.broadcast(cells.select(*cell, "n")), cell, "left")
    return joined.groupBy("eps", "delta", "w", "d", key).agg(F.min(F.coalesce("n", F.lit(0))).cast("bigint").alias("estimate"))


# ---------------------------------------------------------------- frequent items

def reduce_summary(counts: DataFrame, key: str, count: str, counters: int, by: list[str] = ()) -> DataFrame:
    """Misra-Gries reduction of (key, count) rows to at most ``counters`` keys.

    Subtract the (counters+1)-th largest count from every count and keep the
    positive ones.  Applied to exact counts, or to the union of per-shard summaries,
    the result undercounts every key by at most N/(counters+1) and reports every
    key above that -- the mergeable-summary bound.  The cut value comes from a
    top-(counters+1) per group, which Spark computes with a partial limit.
    """
    by = list(by)
    if not by:
        grouped = counts.withColumn("_g", F.lit(0))
        return reduce_summary(grouped, key, count, counters, ["_g"]).drop("_g")
    w = Window.partitionBy(*by).orderBy(F.desc(count), F.asc(key))
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= counters + 1)
    cut = top.filter(F.col("_r") == counters + 1).select(*by, F.col(count).alias("_cut"))
    kept = top.filter(F.col("_r") <= counters).join(cut, by, "left")
    est = (F.col(count) - F.coalesce(F.col("_cut"), F.lit(0))).cast("bigint")
    return kept.withColumn("estimate", est).filter(F.col("estimate") > 0).select(*by, key, "estimate")
