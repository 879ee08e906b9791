"""Collocations: word sequences that stand together more often than their parts do.

Phrases are counted level by level.  In each task, every prefix of k - 1 words keys a stripe: the words that
follow it, each with a count.  Stripes are added up in the task first, then across tasks.  A phrase can only be
frequent if its first and its last k - 1 words are, so each level leaves out windows that fail this; the
test is a bitmap of fixed size, whose false alarms cost time but no correctness.
The merged stripes hold all that scoring needs: how often a phrase is extended by each word, the totals of its
parts, and the most frequent longer phrase around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.batches import binary_array, list_array, mixed, pieces, runs, text_bytes
from tripwire.session import cut_lineage

FILTER_BITS = 26  # the bitmap of frequent phrases has 2^26 bits (8 MiB) at most, whatever the input
CELLS = 1_500_000  # phrases that a task holds before it adds up equal ones
HOT_SHARE = 1000  # a prefix with more than this part of all words has its stripe split over several tasks
STRIPE_PARTS = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))


def collocations(df: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, subsumed_percent: int = 80) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words in each language.

    ``df`` has columns ``lang`` and ``text``; others are ignored.  A-Z count as a-z, and no phrase crosses a
    punctuation mark or line end.  A phrase that occurs ``count`` times, at least ``least``, is cut in two where
    the parts fit worst; its score is 2,000,000 x count / (count of first part + count of second part), rounded
    down.  Phrases are left out if a longer frequent phrase around them has ``subsumed_percent`` of their count.

    A null language counts as ``und``; null and empty texts have no words; repeated rows count each time; a
    table without frequent phrases gives no rows.  Equal scores rank by count, then by the phrase itself.
    Returns ``lang``, ``rank``, ``phrase``, ``count``, ``first_count``, ``second_count``, ``lang_words`` and ``score``.
    """
    texts = df.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    for seed in count():
        words = cut_lineage(word_counts(texts, seed))
        if words.groupBy("key").count().filter("count > 1").isEmpty():
            break
    totals = words.groupBy("lang").agg(F.sum("count").alias("lang_words"))
    hot = (totals.agg(F.sum("lang_words")).first()[0] or 0) // HOT_SHARE + 1
    frequent = words.filter(F.col("count") >= least)
    levels = [frequent.select(F.array("key").alias("phrase_keys"), "count")]
    for size in range(2, longest + 1):
        levels.append(cut_lineage(extended(texts, levels[-1], size, seed, least, hot)))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    kept = unsubsumed(scored(counts), counts, subsumed_percent)
    return ranked(spelled(kept, frequent), top).join(totals, "lang").select(
        "lang", "rank", "phrase", "count", "first_count", "second_count", "lang_words", "score")


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """Every word of every language with its count and its 64-bit key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, starts, stops, keys, _, rows = split_words(part, seed)
                if not len(keys):
                    continue
                _, first, times = np.unique(keys, return_index=True, return_counts=True)
                inside = np.zeros(len(data), np.int32)
                inside[starts[first]], inside[stops[first]] = 1, -1
                order = np.argsort(first)
                lengths = (stops - starts)[first[order]]
                spelled = binary_array(data[np.cumsum(inside) > 0], np.append(0, np.cumsum(lengths)), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(rows[first[order]])), spelled,
                     pa.array(keys[first[order]].view(np.int64)), pa.array(times[order])], names=["lang", "word", "key", "count"])

    found = texts.mapInArrow(run, "lang string, word string, key long, count long")
    return found.groupBy("lang", "word", "key").agg(F.sum("count").alias("count"))


def split_words(batch: pa.RecordBatch, seed: int) -> tuple[np.ndarray, ...]:
    """Words of a batch: the texts' bytes in lower case, where each word starts and stops in them, its key, the
    number of its piece between marks, and its row.  A key stands for the word and its language."""
    data, ends = text_bytes(pc.binary_join_element_wise(batch.column("text"), "\n", ""))
    data = LOWER[data]
    inside = ~GAPS[data]
    starts, stops = runs(inside)
    if not len(starts):
        return data, starts, stops, starts.astype(np.uint64), starts, starts
    rows = np.searchsorted(ends, starts, side="right") - 1
    piece = np.cumsum(BREAKS[data])[starts]
    letters = np.flatnonzero(inside)
    lengths = stops - starts
    heads = np.cumsum(lengths) - lengths
    place = letters - np.repeat(starts, lengths)
    each = mixed((data[letters].astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64) + np.uint64((seed + 1) << 50))
    languages = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in languages.dictionary.to_pylist()], np.uint64)
    return data, starts, stops, mixed(np.add.reduceat(each, heads) ^ salts[languages.indices.to_numpy()[rows]]), piece, rows


def phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each phrase, given the keys of its words, first words first."""
    total = words[0]
    for word in words[1:]:
        total = mixed(total * np.uint64(31) + word)
    return mixed(total)


def extended(texts: DataFrame, shorter: DataFrame, size: int, seed: int, least: int, hot: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times, given those one word shorter."""
    context = texts.sparkSession.sparkContext
    bitmap = context.broadcast(phrase_bitmap(shorter))
    # no more than HOT_SHARE phrases can have this many occurrences
    prefixes = [r.phrase_keys for r in shorter.filter(F.col("count") >= hot).select("phrase_keys").collect()]
    split = np.sort(phrase_hash(list(np.array(prefixes, np.int64).reshape(-1, size - 1).T.copy().view(np.uint64))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, times = np.zeros((size, 0), np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                _, _, _, keys, piece, _ = split_words(part, seed)
                new = frequent_windows(keys, piece, size, bitmap.value)
                held, times = np.hstack([held, new]), np.append(times, np.ones(new.shape[1], np.int64))
                if len(times) > CELLS:
                    held, times = added_up(held, times)
                    if len(times) > CELLS // 2:
                        yield from stripes(held, times, split)
                        held, times = held[:, :0], times[:0]
        yield from stripes(*added_up(held, times), split)

    found = texts.mapInArrow(run, "prefix array<long>, part int, following array<long>, counts array<long>")
    cells = found.repartition("prefix", "part").select("prefix", "part", F.inline(F.arrays_zip("following", "counts")))
    merged = cells.groupBy("prefix", "part", "following").agg(F.sum("counts").alias("count")).filter(F.col("count") >= least)
    return merged.select(F.concat("prefix", F.array("following")).alias("phrase_keys"), "count")


def phrase_bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all given phrases set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0)
            words = keys.flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
            bits = np.sort(phrase_hash(list(words.T)) >> np.uint64(64 - FILTER_BITS))
            slots, first = np.unique(bits >> np.uint64(6), return_index=True)
            masks = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), first)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(masks.view(np.int64))], names=["slot", "mask"])

    slots = phrases.select("phrase_keys").mapInArrow(run, "slot int, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bitmap[slots["slot"].to_numpy()] = slots["mask"].to_numpy().view(np.uint64)
    return bitmap


def frequent_windows(keys: np.ndarray, piece: np.ndarray, size: int, bitmap: np.ndarray) -> np.ndarray:
    """Keys of all windows of ``size`` words in one piece whose parts may be frequent, one column each."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros((size, 0), np.uint64)
    bits = phrase_hash([keys[i:i + n + 1] for i in range(size - 1)]) >> np.uint64(64 - FILTER_BITS)
    frequent = (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
    at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:n] == piece[size - 1:]))
    return np.stack([keys[at + i] for i in range(size)])


def added_up(words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal phrases made one, sorted so that those with the same prefix stand together."""
    if not len(times):
        return words, times
    order = np.lexsort((words[-1], phrase_hash(list(words[:-1]))))
    words, times = words[:, order], times[order]
    first = np.append(0, np.flatnonzero((words[:, 1:] != words[:, :-1]).any(axis=0)) + 1)
    return words[:, first], np.add.reduceat(times, first)


def stripes(words: np.ndarray, times: np.ndarray, split: np.ndarray, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """One row for each prefix, with the words that follow it and their counts; several for prefixes in ``split``."""
    if not len(times):
        return
    prefix = phrase_hash(list(words[:-1]))
    part = np.where(np.isin(prefix, split), words[-1] % np.uint64(STRIPE_PARTS), 0).astype(np.int32)
    order = np.lexsort((part, prefix))
    words, times, part = words[:, order], times[order], part[order]
    new = (words[:-1, 1:] != words[:-1, :-1]).any(axis=0) | (part[1:] != part[:-1])
    first = np.append(0, np.flatnonzero(new) + 1)
    ends = np.append(first, len(times))
    for at in range(0, len(first), rows):
        some, cells = first[at:at + rows], slice(ends[at], ends[min(at + rows, len(first))])
        offsets = np.append(some, cells.stop) - cells.start
        yield pa.RecordBatch.from_arrays(
            [list_array(words[:-1, some].T.ravel().view(np.int64), np.arange(len(some) + 1) * (len(words) - 1)), pa.array(part[some]),
             list_array(words[-1, cells].view(np.int64), offsets), list_array(times[cells], offsets)],
            names=["prefix", "part", "following", "counts"])


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the score of their weakest cut and the counts of the two parts."""
    size = F.size("phrase_keys")
    cuts = counts.filter(size > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    part = lambda name: counts.select(F.col("phrase_keys").alias(name), F.col("count").alias(f"{name}_count"))
    cuts = cuts.withColumn("first", F.slice("phrase_keys", F.lit(1), F.col("cut"))).withColumn(
        "second", F.slice("phrase_keys", F.col("cut") + 1, size - F.col("cut")))
    cuts = cuts.join(part("first"), "first").join(part("second"), "second")
    # decimals, as the product may exceed 64 bits
    score = F.expr("2000000BD * cast(count as decimal(20)) div cast(first_count + second_count as decimal(20))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "first_count", "second_count")).alias("weakest")
    return cuts.groupBy("phrase_keys", "count").agg(weakest).select(
        "phrase_keys", "count", "weakest.score", "weakest.first_count", "weakest.second_count")


def unsubsumed(phrases: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that mostly occur inside one longer frequent phrase."""
    longer = counts.filter(F.size("phrase_keys") > 2)
    parts = F.expr("""flatten(transform(sequence(2, size(phrase_keys) - 1), n ->
                      transform(sequence(1, size(phrase_keys) - n + 1), at -> slice(phrase_keys, at, n))))""")
    around = longer.select(F.explode(parts).alias("phrase_keys"), F.col("count").alias("around")).groupBy("phrase_keys").agg(
        F.max("around").alias("around"))
    return phrases.join(around, "phrase_keys", "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < percent * F.col("count"))).drop("around")


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases with their language and text in place of keys."""
    each = phrases.select("*", F.posexplode("phrase_keys").alias("at", "key")).join(words.select("lang", "word", "key"), "key")
    in_order = F.array_sort(F.collect_list(F.struct("at", "word")))
    return each.groupBy("lang", "phrase_keys", "count", "first_count", "second_count", "score").agg(
        F.array_join(F.transform(in_order, lambda x: x.word), " ").alias("phrase"))


def ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; shares of a language are cut down before they meet in one task."""
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(STRIPE_PARTS))
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).filter(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
