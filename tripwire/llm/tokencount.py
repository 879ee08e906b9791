"""Token counts under a subword vocabulary of the sentencepiece library, without building the tokens.

Text is cut wherever no piece of the vocabulary spans two neighbouring characters, so no merge can cross a
cut.  The different words of a batch lie one after another in one array of symbols.  In every round each word
applies the best of its possible merges, all words at once, until none is left; the symbols that survive are
the tokens.  A character that the vocabulary lacks counts as many tokens as it has UTF-8 bytes.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripwire.llm.batches import add_columns, binary_array, code_points, runs, text_bytes

SPACE = "▁"  # stands for a blank inside pieces
NO_MERGE = np.iinfo(np.int32).max
REMEMBERED = 400_000  # words whose number of tokens a task keeps


def default_model() -> str:
    """The 32k piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> dict[str, np.ndarray]:
    """What counting needs of a model file, as plain arrays.

    Symbols are numbered from the best score to the worst, so the number of a merged symbol is also the rank of
    its merge.  Raises ValueError for models that rewrite characters, drop blanks or lack byte pieces.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if model.normalize(" ﬁ  a ") != "▁▁ﬁ▁▁a▁" or sum(map(model.is_byte, ids)) != 256:
        raise ValueError("only models that keep all characters, and have a piece for every byte, are supported")
    scored = [(-model.get_score(i), i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = [model.id_to_piece(i) for _, i in sorted(scored)]
    scores = [s for s, _ in sorted(scored)]
    known = len(pieces)
    pieces += sorted({c for p in pieces for c in p} - set(pieces))
    number = {p: i for i, p in enumerate(pieces)}

    # pieces of equal score merge from left to right in place of by rank; they must be the last ones to merge
    long = [i for i in range(known) if len(pieces[i]) > 1]
    tied = [a for a, b in zip(long, long[1:]) if scores[a] == scores[b]]
    first_tied = min(tied, default=known)
    if any(scores[i] != scores[first_tied] for i in long if i >= first_tied):
        raise ValueError("pieces of equal score must have the lowest score")

    merges = {number[p[:k]] << 32 | number[p[k:]]: i for i, p in enumerate(pieces) for k in range(1, len(p))
              if p[:k] in number and p[k:] in number}
    keys = np.array(sorted(merges), np.int64)
    characters = sorted(p for p in pieces if len(p) == 1)
    neighbours = {number[a] << 32 | number[b] for p in pieces for a, b in zip(p, p[1:])}
    spanned = np.zeros((256, 256), bool)
    spanned[:, 0x80:0xC0] = True  # never cut inside a character
    for p in pieces:
        raw = np.frombuffer(p.replace(SPACE, " ").encode(), np.uint8)
        spanned[raw[:-1], raw[1:]] = True
    return {
        "merge_keys": keys, "merge_results": np.array([merges[k] for k in keys.tolist()], np.int32),
        "characters": np.array([ord(c if c != SPACE else " ") for c in characters], np.int32),
        "character_numbers": np.array([number[c] for c in characters], np.int32),
        "neighbours": np.array(sorted(neighbours), np.int64), "spanned": spanned,
        "known": np.array(known), "first_tied": np.array(first_tied),
    }


def count_tokens(df: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text`` under the model file at ``path``.

    Null and empty texts have no tokens.  Repeated rows are counted each by themselves; a column named
    ``n_tokens`` is replaced, all others pass through.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(path or default_model()))
    return add_columns(df, "text", T.StructType([T.StructField("n_tokens", T.LongType())]), lambda: Counter(vocabulary.value))


class Counter:
    """Counts the tokens of Arrow arrays of texts."""

    def __init__(self, vocabulary: dict[str, np.ndarray]):
        self.v = vocabulary
        self.numbers = np.full(0x110000, -1, np.int32)
        self.numbers[vocabulary["characters"]] = vocabulary["character_numbers"]
        self.spanned = vocabulary["spanned"].ravel()
        self.sizes: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        empty = pc.equal(pc.binary_length(texts), 0)
        texts = pc.if_else(empty, texts, pc.binary_join_element_wise(" ", texts, ""))
        data, ends = text_bytes(texts)
        if not len(data):
            return [pa.array(np.zeros(len(texts), np.int64))]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.spanned[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        cut[ends] = True
        starts = np.flatnonzero(cut)
        words = binary_array(data, starts).dictionary_encode()
        sizes = self.remembered_sizes(words.dictionary)
        total = np.append(0, np.cumsum(sizes[words.indices.to_numpy()]))
        return [pa.array(np.diff(total[np.searchsorted(starts, ends)]))]

    def remembered_sizes(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of every word; only words not met lately are merged."""
        spelled = words.to_pylist()
        sizes = np.fromiter((self.sizes.get(w, -1) for w in spelled), np.int64, len(spelled))
        new = np.flatnonzero(sizes < 0)
        if len(new):
            sizes[new] = self.word_sizes(words.take(pa.array(new)))
            if len(self.sizes) > REMEMBERED:
                self.sizes.clear()
            self.sizes.update((spelled[i], n) for i, n in zip(new.tolist(), sizes[new].tolist()) if len(spelled[i]) < 64)
        return sizes

    def word_sizes(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of every word."""
        points, _, ends = code_points(*text_bytes(words.cast(pa.string())))
        symbols = self.numbers[points]
        lengths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        unknown = (symbols < 0) | (symbols >= self.v["known"])
        extra = np.append(0, np.cumsum(np.where(unknown, lengths - 1, 0)))
        joined = found(self.v["neighbours"], pair_keys(symbols[:-1], symbols[1:]))[1]
        joined[ends[1:-1] - 1] = False
        starts = np.append(0, np.flatnonzero(~joined) + 1)
        left = np.append(0, np.cumsum(self.surviving(symbols, np.append(starts, len(symbols)))))
        return np.diff(left[np.searchsorted(starts, ends)]) + np.diff(extra[ends])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges to, or NO_MERGE."""
        at, known = found(self.v["merge_keys"], pair_keys(left, right))
        return np.where(known, self.v["merge_results"][at], NO_MERGE)

    def surviving(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many symbols of each sequence are left when nothing more can merge."""
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        left = np.diff(ends)
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.merged(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.append(0, np.flatnonzero(owner[1:] != owner[:-1]) + 1)
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            left[owner[starts]] = lengths
            for i in np.flatnonzero((best >= self.v["first_tied"]) & (best < NO_MERGE)):
                left[owner[starts[i]]] = self.merge_leftmost(symbols[starts[i]:starts[i] + lengths[i]])
            going = best < self.v["first_tied"]
            if not going.all():
                kept = np.repeat(going, lengths)
                symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
                best, lengths = best[going], lengths[going]
                if not len(symbols):
                    break
            hits = self.safe_hits(symbols, owner, ranks, np.repeat(best, lengths))
            symbols[hits] = ranks[hits]
            kept, changed = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
            kept[hits + 1] = False
            changed[hits] = True
            changed[hits[hits > 0] - 1] = True
            symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
            at = np.flatnonzero(changed[kept])
            ranks[at] = NO_MERGE
            at = at[at + 1 < len(symbols)]
            at = at[owner[at] == owner[at + 1]]
            ranks[at] = self.merged(symbols[at], symbols[at + 1])
        return left

    def safe_hits(self, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places where the best pair of each sequence can merge at once, with the same result as one by one.

        Of overlapping places the left one merges.  If a merge makes a still better pair possible, the places to
        the right of it wait for a later round.
        """
        first, end = runs(ranks == best)
        lengths = (end - first + 1) // 2
        hits = np.repeat(first - 2 * (np.cumsum(lengths) - lengths), lengths) + 2 * np.arange(lengths.sum())
        same = owner[hits[1:]] == owner[hits[:-1]]
        if not same.any():
            return hits
        new = ranks[hits]
        before, after = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        adjoining = np.append(False, same & (np.diff(hits) == 2))
        better = (owner[before] == owner[hits]) & (hits > 0) & (self.merged(np.where(adjoining, new, symbols[before]), new) < new)
        better |= (owner[after] == owner[hits]) & (hits + 2 < len(symbols)) & (self.merged(new, symbols[after]) < new)
        if not better.any():
            return hits
        seen = np.cumsum(better) - better
        group = np.append(0, np.cumsum(~same))
        return hits[seen == seen[np.searchsorted(group, group)]]

    def merge_leftmost(self, symbols: np.ndarray) -> int:
        """Number of symbols left if the leftmost possible merge always comes first."""
        keys, results = self.v["merge_keys"], self.v["merge_results"]
        table = getattr(self, "table", None)
        if table is None:
            late = results >= self.v["first_tied"]
            table = self.table = dict(zip(keys[late].tolist(), results[late].tolist()))
        stack: list[int] = []
        for symbol in symbols.tolist():
            while stack and (joined := table.get(stack[-1] << 32 | symbol)) is not None:
                stack.pop()
                symbol = joined
            stack.append(symbol)
        return len(stack)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One integer for each pair of symbols; pairs with an unknown character get a negative one."""
    return np.where((left < 0) | (right < 0), -1, left.astype(np.int64) << 32 | right)


def found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the sorted ``table``, and whether they are in it."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys
