"""Toxicity scores of texts whose insults may be disguised.

Disguised words are read as a noisy channel: a lattice holds the letters that
each character may stand for (digits and signs for letters, separators for
nothing, repeated letters for one), and Viterbi decoding picks the reading that
a character model of the whole corpus finds likeliest.  A logistic model over
word beginnings, chosen greedily, then scores the restored text.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import Shared, add_columns, list_array, pieces, runs, separated, shared_sample, spread

# Letters that a sign may stand for in a disguised word.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
SUBSTITUTED, DROPPED, REPEATED, SPACED = 1.0, 4.0, 0.3, 0.0  # costs in nats
PUNCTUATION = "!("  # look-alikes that often stand beside a word without being part of it
REMEMBERED = 40  # readings of longer stretches seldom recur and are not kept
# Word beginnings of these lengths are features; the end of a word counts as a character.
SHORTEST, LONGEST = 4, 8
SPELLED_OUT = SHORTEST - 1  # single letters in a row that may be one word; shorter words are no features
BITS = 6
# Scripts that write words without gaps: South-East Asian ones, kana, and Chinese characters.
UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


def fold_table() -> np.ndarray:
    """Symbol of every code point: 1-26 for a-z without accents, 27-63 for other letters, else 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(sys.maxunicode + 1):
        ch = chr(c)
        if ch.isalpha():
            base = unicodedata.normalize("NFKD", ch)[0].lower()[0]
            table[c] = ord(base) - 96 if "a" <= base <= "z" else 27 + ord(base) % 37
    return table


@dataclass
class Model:
    """Trigram log-probabilities, word beginnings with their weights, and the intercept."""

    trigrams: np.ndarray
    markers: np.ndarray
    weights: np.ndarray
    bias: float


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each character after the two before it, counted over every text."""
    fold = docs.sparkSession.sparkContext.broadcast(fold_table())
    size = 1 << 3 * BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                f = fold.value[separated(part.column(0), "\n\n")[0]].astype(np.int32)
                total += np.bincount((f[:-2] << 2 * BITS) | (f[1:-1] << BITS) | f[2:], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    sums = (docs.select(F.col(text).alias("text")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size)
    counts[sums.column("gram").to_numpy()] = sums.column("n").to_numpy()
    counts = counts.reshape(64, 64, 64)
    pairs = counts.sum(0) + 1.0
    backed_off = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * backed_off[None]) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def restore_word(token: str, trigrams: np.ndarray, fold: np.ndarray) -> str:
    """Likeliest reading of a stretch with disguised words, in time linear in its length."""
    paths: dict = {(0, 0): (0.0, None)}  # score, and the reading so far as (reading before, last character)
    token = token.lower()
    for i, ch in enumerate(token):
        letter, again = int(fold[ord(ch)]), i > 0 and token[i - 1] == ch
        if letter:
            options = [(letter, ch, 0.0)] + ([(0, "", REPEATED)] if again else [])
        elif ch in LOOKALIKES:
            dropped = REPEATED if again and ch in PUNCTUATION else DROPPED
            options = [(int(fold[ord(c)]), c, SUBSTITUTED) for c in LOOKALIKES[ch]] + [(0, "", dropped)]
        else:
            options = [(0, "", SPACED), (0, " ", SPACED)]  # within a word, or between two
        best: dict = {}
        for (a, b), (score, read) in paths.items():
            for symbol, out, cost in options:
                state = (b, symbol) if out else (a, b)
                s = score - cost + (trigrams.item(a, b, symbol) if out else 0.0)
                if state not in best or s > best[state][0]:
                    best[state] = (s, (read, out) if out else read)
        paths = best
    read = max(((s + trigrams.item(a, b, 0), r) for (a, b), (s, r) in paths.items()), key=lambda found: found[0])[1]
    letters = []
    while read:
        read, out = read
        letters.append(out)
    return "".join(reversed(letters))


def disguised(points: np.ndarray, f: np.ndarray, signs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that may hold disguised words, of any length: tokens that hold letters and
    look-alike signs or a letter three times in a row, and runs of single letters or signs within a text."""
    n = len(points)
    sign, letter = signs[np.minimum(points, 0x20FF)], f > 0
    letters = np.append(0, np.cumsum(letter))
    hits = sign.copy()
    bangs, after = runs(points == ord("!"))
    closing = (after - bangs > 1) & ~np.append(letter | sign, False)[after]  # no word ends in a doubled i
    hits[spread(bangs[closing], (after - bangs)[closing])] = False
    hits[2:] |= letter[2:] & (points[2:] == points[1:-1]) & (points[2:] == points[:-2])
    gaps = np.flatnonzero((points == 32) | (points == 10) | (points == 9) | (points == 13))
    at = np.unique(np.searchsorted(gaps, np.flatnonzero(hits)))
    starts, stops = np.append(-1, gaps)[at] + 1, np.append(gaps, n)[at]
    beside = lambda kind: np.append(False, kind[:-1]) | np.append(kind[1:], False)
    solid = letter | (sign & ~np.isin(points, [ord(c) for c in PUNCTUATION]))
    alone = (letter & ~beside(solid)) | (sign & ~beside(letter | sign))
    follows = np.zeros(n, bool)
    follows[2:] = alone[2:] & alone[:-2]  # two places after another
    follows[ends[1:-1]] = False
    index = np.flatnonzero(alone)
    first = np.flatnonzero(~follows[index])
    lengths = np.diff(np.append(first, len(index)))
    long = lengths >= SPELLED_OUT
    starts = np.append(starts, index[first[long]])
    stops = np.append(stops, index[first[long]] + 2 * lengths[long] - 1)
    worded = letters[stops] > letters[starts]
    starts, stops = starts[worded], stops[worded]
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], stops[order]
    apart = np.flatnonzero(np.append(True, starts[1:] >= np.maximum.accumulate(stops)[:-1]))
    return starts[apart], np.maximum.reduceat(stops, apart)  # overlapping ones are read together


class Reader:
    """Restores batches of texts and finds their word beginnings."""

    def __init__(self, fold: np.ndarray, trigrams: np.ndarray):
        self.fold, self.trigrams, self.known = fold, trigrams, {}
        self.signs = np.zeros(0x2100, bool)
        self.signs[[ord(c) for c in LOOKALIKES]] = True

    def restore(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of the restored texts, each followed by a line end, their offsets, and which changed."""
        points, ends = separated(texts)
        starts, stops = disguised(points, self.fold[points], self.signs, ends)
        changed = np.zeros(len(texts), bool)
        if not len(starts):
            return points, ends, changed
        parts, last, shift = [], 0, np.zeros(len(texts) + 1, np.int64)
        home = np.searchsorted(ends, starts, side="right") - 1
        for a, b, row in zip(starts.tolist(), stops.tolist(), home.tolist()):
            token = points[a:b].tobytes().decode("utf-32-le")
            word = self.known.get(token)
            if word is None:
                if len(self.known) > 200_000:
                    self.known.clear()
                word = np.frombuffer(restore_word(token, self.trigrams, self.fold).encode("utf-32-le"), np.uint32)
                if len(token) <= REMEMBERED:
                    self.known[token] = word
            parts += [points[last:a], word]
            last = b
            shift[row + 1] += len(word) - (b - a)
            changed[row] = True
        return np.concatenate([*parts, points[last:]]), ends + np.cumsum(shift), changed

    def beginnings(self, points: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the codes of word beginnings and the texts that they are in; for scripts without gaps
        between words, the codes of all pairs of neighbouring letters."""
        if len(points) and points.max() >= UNSPACED[0][0]:
            unspaced = np.any([(points >= a) & (points <= b) for a, b in UNSPACED], axis=0) & (self.fold[points] > 0)
            at = np.flatnonzero(unspaced[:-1] & unspaced[1:])
            yield (1 << 62) | (points[at].astype(np.int64) << 21) | points[at + 1], np.searchsorted(ends, at, side="right") - 1
        f = np.append(self.fold[points], np.zeros(LONGEST, np.uint8)).astype(np.int64)
        at = np.flatnonzero((f > 0) & (np.append(0, f[:-1]) == 0))
        home = np.searchsorted(ends, at, side="right") - 1
        code = np.zeros(len(at), np.int64)
        for length in range(1, LONGEST + 1):
            symbol = f[at + length - 1]
            code = (code << BITS) | symbol
            if length >= SHORTEST:
                yield code, home
            inside = symbol > 0
            at, home, code = at[inside], home[inside], code[inside]


def _features(sample: DataFrame, text: str, trigrams: np.ndarray, chosen: np.ndarray | None = None) -> DataFrame:
    """Add ``codes``: the distinct word beginnings of each text, or those among ``chosen``."""
    shared = sample.sparkSession.sparkContext.broadcast((fold_table(), trigrams, chosen))

    def start():
        reader = Reader(*shared.value[:2])

        def compute(texts: pa.Array) -> list[pa.Array]:
            points, ends, _ = reader.restore(texts)
            found = list(reader.beginnings(points, ends))
            codes, home = (np.concatenate([x[i] for x in found]) for i in (0, 1))
            if shared.value[2] is not None:
                keep = np.isin(codes, shared.value[2])
                codes, home = codes[keep], home[keep]
            order = np.lexsort((codes, home))
            codes, home = codes[order], home[order]
            new = np.append(True, (codes[1:] != codes[:-1]) | (home[1:] != home[:-1])) if len(codes) else np.zeros(0, bool)
            codes, home = codes[new], home[new]
            return [list_array(codes, np.searchsorted(home, np.arange(len(texts) + 1)))]

        return compute

    return add_columns(sample, text, T.StructType([T.StructField("codes", T.ArrayType(T.LongType()))]), start)


def fit(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic",
        most_labelled: int = 8000, screened: int = 2000) -> Model:
    """Fit on ``labelled`` (columns ``text`` and ``label``, 0 or 1), at most about ``most_labelled`` of its rows.

    The character model counts every text of ``docs``.  Of all word beginnings,
    the ``screened`` most associated with the label are offered to the logistic model.
    """
    trigrams = character_model(docs, text)
    rows = labelled.filter(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(text, F.col(label).cast("int").alias("y"))
    rows = shared_sample(rows, text, most_labelled).dropDuplicates([text])
    features = _features(rows, text, trigrams).select("y", "codes")
    total = features.agg(F.count("*").alias("n"), F.sum("y").alias("k")).first()
    n, k = total.n or 0, total.k or 0
    if not 0 < k < n:
        return Model(trigrams, np.zeros(0, np.int64), np.zeros(0), math.log((k + 0.5) / (n - k + 1)))
    rate = k / n
    lift = (F.col("k") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    best = (features.select("y", F.explode("codes").alias("code")).groupBy("code")
            .agg(F.count("*").alias("n"), F.sum("y").alias("k")).filter("n > 2")
            .orderBy(F.abs(lift).desc(), "code").limit(screened).collect())
    codes = np.array(sorted(r.code for r in best), np.int64)
    table = _features(rows, text, trigrams, codes).select("y", "codes").toArrow()
    y = table.column("y").to_numpy().astype(float)
    lists = table.column("codes").combine_chunks()
    x = np.zeros((len(y), len(codes)), np.float32)
    x[np.repeat(np.arange(len(y)), pc.list_value_length(lists).to_numpy(zero_copy_only=False)),
      np.searchsorted(codes, lists.flatten().to_numpy())] = 1
    picked, weights, bias = choose(x, y)
    return Model(trigrams, codes[picked], weights, bias)


def choose(x: np.ndarray, y: np.ndarray, least_gain: float = 25.0, most: int = 200,
           ridge: float = 0.3) -> tuple[list[int], np.ndarray, float]:
    """Grow a logistic model by the feature of largest score statistic until none stands out from chance."""
    picked: list[int] = []
    beta = np.array([math.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))])
    design = np.ones((len(y), 1))
    while True:
        for _ in range(12):
            p = 1 / (1 + np.exp(-design @ beta))
            w = p * (1 - p) + 1e-6
            penalty = np.append(1e-3, np.full(len(picked), ridge))
            move = np.linalg.solve((design * w[:, None]).T @ design + np.diag(penalty), design.T @ (y - p) - penalty * beta)
            beta = beta + np.clip(move, -2, 2)
        p = 1 / (1 + np.exp(-design @ beta))
        p = np.where(y > 0, np.minimum(p, 0.7), p)  # words that often go with others count too
        surplus = (y - p) @ x
        gain = np.where(surplus > 0, surplus ** 2 / ((p * (1 - p)) @ x + 0.1), 0)
        gain[picked] = 0
        top = gain.max(initial=0)
        if top < least_gain or len(picked) == most:
            break
        # of equally good beginnings of the same words, the shortest generalises best
        picked.append(int(np.flatnonzero(gain >= top * (1 - 1e-6))[0]))
        design, beta = np.column_stack([design, x[:, picked[-1]]]), np.append(beta, 0.0)
    return picked, beta[1:], float(beta[0])


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``restored``, the text with disguised words restored (null if none was).

    A null text scores as an empty one.  Columns of ``df`` with these names are replaced.
    """
    shared = Shared(df.sparkSession, (fold_table(), model))

    def start():
        fold, m = shared.value
        reader = Reader(fold, m.trigrams)
        order = np.argsort(m.markers)
        markers, weights = m.markers[order], np.asarray(m.weights)[order]
        mixed = lambda code: ((code * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> 48 if isinstance(code, int)
                              else (code.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
        maybe = np.zeros(1 << 16, bool)
        maybe[mixed(markers).astype(np.int64)] = True

        def compute(texts: pa.Array) -> list[pa.Array]:
            points, ends, changed = reader.restore(texts)
            pairs = []
            for codes, home in reader.beginnings(points, ends):
                hit = np.flatnonzero(maybe[mixed(codes).astype(np.int64)])
                hit = hit[np.isin(codes[hit], markers)]
                pairs.append(home[hit] * max(1, len(markers)) + np.searchsorted(markers, codes[hit]))
            pairs = np.unique(np.concatenate(pairs))
            home, which = np.divmod(pairs, max(1, len(markers)))
            total = m.bias + np.bincount(home, weights[which] if len(markers) else None, len(texts))
            restored = [points[ends[i]:ends[i + 1] - 1].tobytes().decode("utf-32-le") if c else None
                        for i, c in enumerate(changed.tolist())]
            return [pa.array(1 / (1 + np.exp(-total))), pa.array(restored, pa.string())]

        return compute

    return add_columns(df, text, T.StructType([T.StructField("toxicity", T.DoubleType()),
                                               T.StructField("restored", T.StringType())]), start)
