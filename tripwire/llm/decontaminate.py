"""Benchmark passages in documents, found with an FM-index over each shard of the documents.

Only runs of words that the benchmark uses can hold one of its passages, so a
shard's index covers those runs.  All passages are searched backwards at once
through the ranks of a wavelet matrix over the Burrows-Wheeler transform, and
occurrences are located from sampled suffix positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import Shared, add_columns, binary_array, list_array, runs, spread, text_bytes

WINDOW = 13
# Benchmark text that is searched, and broadcast, at once; a larger benchmark is searched in several passes.
BLOCK_CHARS = 32 << 20
SAMPLED = 8

# Bytes of words: a-z, digits and all of non-ASCII characters; A-Z count as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


class Index:
    """FM-index of a sequence of symbols; symbol 0 separates its runs and ends it."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order, rank, reach = self._order(symbols.astype(np.int64)), None, 1
        while rank is None or rank[order[-1]] < n - 1:
            if rank is None:
                key = symbols.astype(np.int64)
            else:
                key = rank * (n + 1) + np.append(rank[reach:] + 1, np.zeros(min(reach, n), np.int64))[:n]
                order, reach = self._order(key), reach * 2
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            if reach > n:
                break
        self.size = n
        last = symbols[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))  # symbols smaller than each
        self.bits = max(1, int(symbols.max(initial=1)).bit_length())
        self.levels, level = [], last
        for b in range(self.bits - 1, -1, -1):
            bit = (level >> b) & 1
            ones = np.append(0, np.cumsum(bit)).astype(np.int64)
            self.levels.append((b, ones, n - int(ones[-1])))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.last = last
        self.sampled = (order % SAMPLED == 0) | (last == 0)  # so that no step leads out of a run
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    @staticmethod
    def _order(key: np.ndarray) -> np.ndarray:
        return np.argsort(key, kind="stable")

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each position."""
        start, at = np.zeros_like(at), at.copy()
        for b, ones, zeros in self.levels:
            one = ((symbol >> b) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern numbers and positions of all occurrences of patterns of one length (one per row)."""
        live = np.flatnonzero(patterns.max(axis=1) < len(self.before) - 1)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size, np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[live, column]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            on = low < high
            live, low, high = live[on], low[on], high[on]
            if not len(live):
                return live, live
        return np.repeat(live, high - low), self.locate(spread(low, high - low))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order: step back to a sampled one."""
        rows, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        waiting = np.arange(len(rows))
        while len(waiting):
            at = rows[waiting]
            done = self.sampled[at]
            out[waiting[done]] = self.samples[self.sample_at[at[done]]] + steps[waiting[done]]
            waiting, at = waiting[~done], at[~done]
            symbol = self.last[at]
            rows[waiting] = self.before[symbol] + self.rank(symbol, at)
            steps[waiting] += 1
        return out


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in lower case, and the texts' offsets in them."""
    data, ends = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", ""))
    data = LOWER[data]
    inside = WORD_BYTES[data]
    starts, stops = runs(inside)
    return binary_array(data[inside], np.append(0, np.cumsum(stops - starts))), np.searchsorted(starts, ends)


class Passages:
    """Distinct windows of a block of benchmark items, by length, and the items that each is from."""

    def __init__(self, ids: list, texts: list):
        words, offsets = words_of(pa.array(texts, pa.string()))
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        symbols = coded.indices.to_numpy().astype(np.int64) + 1
        self.items, self.windows = ids, {}
        lengths = np.diff(offsets)
        for size in np.unique(np.minimum(lengths[lengths > 0], WINDOW)).tolist():
            item = np.flatnonzero(lengths >= WINDOW if size == WINDOW else lengths == size)
            count = lengths[item] - size + 1
            at = spread(offsets[item], count)
            rows, which = np.unique(symbols[at[:, None] + np.arange(size)], axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            self.windows[size] = (rows, np.repeat(item, count)[order],
                                  np.append(0, np.cumsum(np.bincount(which.ravel(), minlength=len(rows)))))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Words of each text; the texts' hit words; their items (as number of text, value)."""
        words, offsets = words_of(texts)
        none = [np.zeros(0, np.int64)] * 2
        if not self.windows or not len(words):
            return np.diff(offsets), none, none
        known = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy().astype(np.int64) + 1
        home = np.repeat(np.arange(len(texts)), np.diff(offsets))
        spaced = np.zeros(len(known) + len(texts), np.int64)  # a gap behind each text
        place = np.arange(len(known)) + home
        spaced[place] = known
        starts, stops = runs(spaced > 0)
        long = stops - starts >= min(self.windows)
        starts, lengths = starts[long], (stops - starts)[long]
        if not len(starts):
            return np.diff(offsets), none, none
        at = spread(starts, lengths + 1)  # with the gap or unknown word behind each run
        symbols = spaced[at]
        symbols[np.cumsum(lengths + 1) - 1] = 0
        index = Index(symbols)
        back = np.zeros(len(spaced), np.int64)
        back[place] = np.arange(len(known))
        hit, pairs = np.zeros(len(known) + 1, np.int64), []
        for size, (rows, items, bounds) in self.windows.items():
            window, found = index.find(rows)
            first = back[at[found]]
            np.add.at(hit, first, 1)
            np.add.at(hit, first + size, -1)
            text_window = np.unique(home[first] * len(rows) + window)
            text, window = np.divmod(text_window, len(rows))
            count = bounds[window + 1] - bounds[window]
            pairs.append(np.repeat(text, count) * len(self.items) + items[spread(bounds[window], count)])
        hits = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
        text, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.items))
        return np.diff(offsets), [home[hits], hits - offsets[home[hits]]], [text, item]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add what each text shares with the benchmark: ``n_words``, ``hit_words`` (their numbers), ``items``
    and ``removal_spans``, the merged stretches of hit words as (start, end) with the end exclusive.

    A passage is any 13 words in a row of an item, or the whole of a shorter one.
    Null texts have no words.  An item without a name marks words but isn't
    listed; names are listed once, as strings.  Columns with these names are replaced.
    """
    total = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    found = docs
    for b in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == b).select(F.col(item).cast("string"), item_text).collect()
        shared = Shared(docs.sparkSession, Passages([r[0] for r in part], [r[1] for r in part]))
        names = T.StructType([T.StructField(f"{f.name}_{b}" if b else f.name, f.dataType) for f in fields])
        found = add_columns(found, text, names, _searcher(shared))
    for b in range(1, blocks):
        found = found.withColumns({n: F.concat(n, f"{n}_{b}") for n in ("hit_words", "items")}).drop(*[f"{f.name}_{b}" for f in fields])
    found = found.withColumns({"hit_words": F.array_sort(F.array_distinct("hit_words")), "items": F.array_sort(F.array_distinct("items"))})
    after = F.transform("hit_words", lambda w: w + 1)
    return found.withColumn("removal_spans", F.arrays_zip(F.array_except("hit_words", after).alias("start"),
                                                          F.array_except(after, "hit_words").alias("end")))


def _searcher(shared):
    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            passages = shared.value
            words, (text, hit), (item_text, item) = passages.search(texts)
            named = np.array([passages.items[i] is not None for i in item.tolist()], bool)
            names = [passages.items[i] for i in item[named].tolist()]
            bounds = np.arange(len(texts) + 1)
            return [pa.array(words), list_array(hit.astype(np.int32), np.searchsorted(text, bounds)),
                    list_array(pa.array(names, pa.string()), np.searchsorted(item_text[named], bounds))]

        return compute

    return start
