"""Byte-level BPE: texts to token ids and back.

Texts are split before merging by a small automaton instead of a regular
expression.  Every code point becomes a transition function on the automaton's
states; composing functions is associative, so a doubling scan over arrays
gives the state at every position at once.  The slices between token starts are
merged by rank, each distinct slice once, and the byte offset of every token is
kept beside its id.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripwire.llm.batches import add_columns, binary_array, code_points, list_array, spread, text_bytes

# Character classes, and what stands behind the last character.
LETTER, NUMBER, OTHER, SPACE, BLANK, END = range(6)
# Unicode white space besides the plain blank.
BLANKS = ("\t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")
# Endings that an apostrophe at the start of a token takes with it.
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")

# Input symbols: character classes refined by what follows.
(S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG, S_JOIN, S_LAST, S_BLANK) = range(8)
# States: inside a run of one class, behind a blank that joins the next run,
# inside white space, one or two letters of an ending to come, and fresh (the
# next character starts a token).
(Q_LETTER, Q_NUMBER, Q_OTHER, Q_JOIN, Q_BLANK, Q_ONE, Q_TWO, Q_FRESH) = range(8)

CACHE_ENTRIES = 200_000


def class_table() -> np.ndarray:
    """Class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for c in range(sys.maxunicode + 1):
        k = kinds.get(unicodedata.category(chr(c))[0])
        if k is not None:
            table[c] = k
    table[[ord(c) for c in BLANKS]] = BLANK
    table[ord(" ")] = SPACE
    return table


def step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether the symbol starts a token."""
    if symbol == S_LETTER:
        if state == Q_TWO:
            return Q_ONE, False
        if state == Q_ONE:
            return Q_FRESH, False
        return Q_LETTER, state not in (Q_LETTER, Q_JOIN)
    if symbol == S_NUMBER:
        return Q_NUMBER, state not in (Q_NUMBER, Q_JOIN)
    if symbol == S_OTHER or symbol in (S_SHORT, S_LONG) and state in (Q_OTHER, Q_JOIN):
        return Q_OTHER, state not in (Q_OTHER, Q_JOIN)
    if symbol in (S_SHORT, S_LONG):
        return (Q_ONE if symbol == S_SHORT else Q_TWO), True
    if symbol == S_BLANK:
        return Q_BLANK, state != Q_BLANK
    return (Q_JOIN if symbol == S_JOIN else Q_FRESH), True


class Splitter:
    """Finds token starts in many texts at once."""

    def __init__(self, classes: np.ndarray):
        self.classes = classes
        symbols, states = range(8), range(8)
        self.starts = np.array([[step(q, s)[1] for s in symbols] for q in states])
        functions = [tuple(step(q, s)[0] for q in states) for s in symbols]
        functions += [(step(Q_FRESH, s)[0],) * 8 for s in symbols]  # at the start of a text
        known = {f: i for i, f in reversed(list(enumerate(functions)))}
        self.first = np.array([known[f] for f in functions], np.uint16)
        grown = True
        while grown:  # close the set under composition
            grown = False
            for f in list(known):
                for g in list(known):
                    h = tuple(g[q] for q in f)
                    if h not in known:
                        known[h], grown = len(functions), True
                        functions.append(h)
        self.size = len(functions)
        self.compose = np.zeros((self.size, self.size), np.uint16)
        for f, i in known.items():
            for g, j in known.items():
                self.compose[i, j] = known[tuple(g[q] for q in f)]
        self.constant = np.array([len(set(f)) == 1 for f in functions])
        self.value = np.array([f[0] for f in functions], np.uint8)
        self.symbol = np.zeros((5, 6), np.uint8)
        for c, plain in ((LETTER, S_LETTER), (NUMBER, S_NUMBER), (OTHER, S_OTHER)):
            self.symbol[c] = plain
        for following in range(6):
            alone = following not in (SPACE, BLANK, END)
            self.symbol[SPACE, following] = S_JOIN if alone else S_BLANK
            self.symbol[BLANK, following] = S_LAST if alone else S_BLANK

    def token_starts(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether a token starts at each code point; ``offsets`` bound the texts."""
        n = len(points)
        if not n:
            return np.zeros(0, bool)
        filled = offsets[:-1][np.diff(offsets) > 0]
        classes = self.classes[points]
        following = np.append(classes[1:], END).astype(np.uint8)
        following[offsets[1:][np.diff(offsets) > 0] - 1] = END
        symbols = self.symbol.ravel()[classes * np.uint8(6) + following]
        self._endings(points, offsets, symbols)
        functions = self.first[symbols]
        functions[filled] = self.first[symbols[filled] + 8]
        reach = 1
        while not self.constant[functions].all():
            longer = self.compose.ravel()[functions[:-reach].astype(np.uint32) * self.size + functions[reach:]]
            functions = np.concatenate([functions[:reach], longer])
            reach *= 2
        before = np.empty(n, np.uint8)
        before[1:] = self.value[functions[:-1]]
        before[filled] = Q_FRESH
        return self.starts.ravel()[before * np.uint8(8) + symbols]

    def _endings(self, points: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> None:
        marks = np.flatnonzero(points == ord("'"))
        if not len(marks):
            return
        left = offsets[np.searchsorted(offsets, marks, side="right")] - marks - 1
        one = points[np.minimum(marks + 1, len(points) - 1)]
        two = points[np.minimum(marks + 2, len(points) - 1)]
        for ending in SHORT_ENDINGS:
            symbols[marks[(left >= 1) & (one == ord(ending))]] = S_SHORT
        for a, b in LONG_ENDINGS:
            symbols[marks[(left >= 2) & (one == ord(a)) & (two == ord(b))]] = S_LONG


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: repeatedly join the adjacent pair of lowest rank, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after = list(range(1, n + 1))  # end of the part that starts here; 0 once it is joined to another
    before = list(range(-1, n - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i]
        if not middle or middle >= n or after[middle] != end:
            continue  # one of the two parts has changed since
        after[i], after[middle] = end, 0
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i:after[end]])) is not None:
                heapq.heappush(heap, (r, i, after[end]))
        if before[i] >= 0 and (r := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:after[i]]])
        i = after[i]
    return out


def encode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_starts``, the byte offset at which each token begins in the text.

    A null or empty text has no tokens.  Rows are independent: repeated rows and
    keys give repeated results.  Columns of ``df`` with these two names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((read_ranks(ranks_path), class_table()))
    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("token_starts", T.ArrayType(T.IntegerType()))])

    def start():
        ranks, classes = shared.value
        splitter, cache = Splitter(classes), {}

        def compute(texts: pa.Array) -> list[pa.Array]:
            data, offsets = text_bytes(texts)
            points, at, ends = code_points(data, offsets)
            begins = np.flatnonzero(splitter.token_starts(points, ends))
            slices = binary_array(data, np.append(at[begins], len(data))).dictionary_encode()
            merged = []
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
            for piece in slices.dictionary.to_pylist():
                ids = cache.get(piece)
                if ids is None:
                    ids = cache[piece] = merge(piece, ranks)
                merged.append(ids)
            counts = np.fromiter(map(len, merged), np.int64, len(merged))
            flat = np.fromiter((i for ids in merged for i in ids), np.int32, int(counts.sum()))
            which = slices.indices.to_numpy()
            lengths = counts[which]
            ids = flat[spread((np.cumsum(counts) - counts)[which], lengths)]
            first_token = np.append(0, np.cumsum(lengths))
            bounds = first_token[np.searchsorted(begins, ends)]
            sizes = token_sizes[ids]
            starts = np.cumsum(sizes) - sizes
            starts -= np.repeat(offsets[:-1], np.diff(bounds))
            return [list_array(ids, bounds), list_array(starts.astype(np.int32), bounds)]

        token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            token_sizes[rank] = len(token)
        return compute

    return add_columns(df, text, fields, start)


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that a list of token ids stands for.

    A null or empty list gives no bytes; an id outside the vocabulary is an error.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())

        def compute(lists: pa.Array) -> list[pa.Array]:
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            taken = vocabulary.take(lists.flatten())
            _, ends, data = taken.buffers()
            ends = np.frombuffer(ends, np.int32)[:len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
            joined = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            return [binary_array(joined, ends[np.append(0, np.cumsum(lengths))])]

        return compute

    return add_columns(df, ids, T.StructType([T.StructField("decoded", T.BinaryType())]), start)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
