"""Personal data in texts: patterns with checks, and a character tagger that finds more.

The tagger is a bidirectional LSTM whose scores feed a conditional random field,
written in NumPy and trained on the spans that the patterns label.  Windows
overlap; each character takes its tag from the window in which it stands most
central, and spans are read from the joined tags.  Every kind holds a digit or
an at sign, so only windows around these are tagged.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import Shared, add_columns, shared_sample, text_bytes

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits can match only from its first one.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 64, 32
TAGS = 1 + 2 * len(KINDS)  # outside, then first and further characters of each kind
SYMBOLS = 98


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the patterns find and their checks accept, in order."""
    found, at, last = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            found.append((start, 0, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def symbols(text: str) -> np.ndarray:
    """Input symbol of each character: printable ASCII as it is, then line ends, other letters, anything else."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    out = np.where(points < 127, np.maximum(points, 31) - 31, 97).astype(np.int64)
    out[points > 127] = 96
    return out


def windows_of(text: str) -> np.ndarray:
    """Starts of overlapping windows that cover all digits and at signs with half a window around them."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    marks = np.flatnonzero(((points >= 48) & (points <= 57)) | (points == 64))
    blocks = np.unique(np.concatenate([marks // STRIDE, marks // STRIDE - 1]))
    return blocks[blocks >= -1] * STRIDE


def _cut(values: np.ndarray, starts: np.ndarray, fill: int) -> np.ndarray:
    at = starts[:, None] + np.arange(WINDOW)
    return np.where((at >= 0) & (at < len(values)), values[np.clip(at, 0, len(values) - 1)], fill)


class Tagger:
    """Bidirectional LSTM with a conditional random field over its tag scores."""

    def __init__(self, hidden: int = 16, width: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(0, 1 / np.sqrt(shape[0]), shape)).astype(np.float32)
        self.hidden = hidden
        self.p = {"embed": draw(SYMBOLS, width), "wf": draw(width + hidden, 4 * hidden), "wb": draw(width + hidden, 4 * hidden),
                  "bf": np.zeros(4 * hidden, np.float32), "bb": np.zeros(4 * hidden, np.float32),
                  "out": draw(2 * hidden, TAGS), "bias": np.zeros(TAGS, np.float32), "move": np.zeros((TAGS, TAGS), np.float32)}
        self.p["embed"] *= np.sqrt(SYMBOLS) * 0.5

    def _lstm(self, x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, _ = x.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        out, kept = np.empty((n, steps, self.hidden), np.float32), []
        for t in range(steps):
            joined = np.concatenate([x[:, t], h], axis=1)
            z = joined @ w + b
            i, f, o = (1 / (1 + np.exp(-z[:, k * self.hidden:(k + 1) * self.hidden])) for k in range(3))
            g = np.tanh(z[:, 3 * self.hidden:])
            before, c = c, f * c + i * g
            e = np.tanh(c)
            out[:, t] = h = o * e
            kept.append((joined, i, f, o, g, before, e))
        return out, kept

    def _lstm_back(self, grad: np.ndarray, kept: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = w.shape[0] - self.hidden
        dx, dw, db = np.empty((*grad.shape[:2], width), np.float32), np.zeros_like(w), 0
        dh = dc = np.zeros((len(grad), self.hidden), np.float32)
        for t in range(grad.shape[1] - 1, -1, -1):
            joined, i, f, o, g, before, e = kept[t]
            dh = dh + grad[:, t]
            dc = dc + dh * o * (1 - e * e)
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * e * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            dw += joined.T @ dz
            db = db + dz.sum(0)
            back = dz @ w.T
            dx[:, t], dh, dc = back[:, :width], back[:, width:], dc * f
        return dx, dw, db

    def scores(self, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of every tag at every character."""
        p, x = self.p, self.p["embed"][ids]
        forward, kf = self._lstm(x, p["wf"], p["bf"])
        backward, kb = self._lstm(x[:, ::-1], p["wb"], p["bb"])
        both = np.concatenate([forward, backward[:, ::-1]], axis=2)
        return both @ p["out"] + p["bias"], (both, kf, kb)

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        p, (n, steps) = self.p, ids.shape
        s, (both, kf, kb) = self.scores(ids)
        total = lambda a, axis: (m := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis))
        alpha, beta = np.empty_like(s), np.zeros_like(s)
        alpha[:, 0] = s[:, 0]
        for t in range(1, steps):
            alpha[:, t] = s[:, t] + total(alpha[:, t - 1, :, None] + p["move"], 1)
        for t in range(steps - 2, -1, -1):
            beta[:, t] = total(p["move"] + (s[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        z = total(alpha[:, -1], 1)
        rows, cols = np.arange(n)[:, None], np.arange(steps)
        gold = s[rows, cols, tags].sum(1) + p["move"][tags[:, :-1], tags[:, 1:]].sum(1)
        ds = np.exp(alpha + beta - z[:, None, None])
        ds[rows, cols, tags] -= 1
        dmove = np.zeros_like(p["move"])
        for t in range(steps - 1):
            dmove += np.exp(alpha[:, t, :, None] + p["move"] + (s[:, t + 1] + beta[:, t + 1])[:, None, :] - z[:, None, None]).sum(0)
        np.add.at(dmove, (tags[:, :-1], tags[:, 1:]), -1)
        ds /= n
        dboth = ds @ p["out"].T
        dxf, dwf, dbf = self._lstm_back(dboth[:, :, :self.hidden], kf, p["wf"])
        dxb, dwb, dbb = self._lstm_back(dboth[:, ::-1, self.hidden:], kb, p["wb"])
        dembed = np.zeros_like(p["embed"])
        np.add.at(dembed, ids, dxf + dxb[:, ::-1])
        return float((z - gold).mean()), {
            "embed": dembed, "wf": dwf, "wb": dwb, "bf": dbf, "bb": dbb, "move": dmove / n,
            "out": both.reshape(-1, 2 * self.hidden).T @ ds.reshape(-1, TAGS), "bias": ds.sum((0, 1))}

    def fit(self, ids: np.ndarray, tags: np.ndarray, updates: int = 400, batch: int = 48, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Train by Adam with a falling rate."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, updates + 1):
            pick = rng.integers(0, len(ids), batch)
            _, grad = self.gradient(ids[pick], tags[pick])
            for k, g in grad.items():
                g = np.clip(g, -5, 5)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (rate * (1 - step / (updates + 1)) * (first[k] / (1 - 0.9 ** step))
                              / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window, by Viterbi."""
        s, _ = self.scores(ids)
        best, came = s[:, 0], []
        for t in range(1, ids.shape[1]):
            ways = best[:, :, None] + self.p["move"]
            came.append(ways.argmax(1))
            best = ways.max(1) + s[:, t]
        tags = np.empty(ids.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(ids.shape[1] - 2, -1, -1):
            tags[:, t] = came[t][np.arange(len(ids)), tags[:, t + 1]]
        return tags


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of the tagger's spans in each text."""
    starts = [windows_of(t) for t in texts]
    ids = np.concatenate([_cut(symbols(t), s, 0) for t, s in zip(texts, starts)]) if texts else np.zeros((0, WINDOW), int)
    tags = np.concatenate([tagger.decode(ids[i:i + 1024]) for i in range(0, len(ids), 1024)]) if len(ids) else ids
    out, first = [], 0
    for text, begin in zip(texts, starts):
        own = tags[first:first + len(begin)]
        first += len(begin)
        # the middle half of each window holds the characters that are most central in it
        at = (begin[:, None] + np.arange(STRIDE // 2, STRIDE // 2 + STRIDE)).ravel()
        tag = own[:, STRIDE // 2:STRIDE // 2 + STRIDE].ravel()
        keep = (at >= 0) & (at < len(text))
        at, tag = at[keep], tag[keep]
        kind = np.where(tag > 0, (tag + 1) // 2, 0)
        starts_new = (tag % 2 == 1) | np.append(True, (kind[1:] != kind[:-1]) | (at[1:] != at[:-1] + 1)) if len(at) else tag > 0
        edges = np.append(np.flatnonzero(starts_new), len(at))
        out.append([(int(at[a]), int(kind[a]) - 1, int(at[b - 1]) + 1) for a, b in zip(edges, edges[1:]) if kind[a]])
    return out


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", most_documents: int = 20_000) -> Tagger | None:
    """Train on windows of about ``most_documents`` documents, labelled by the patterns; None if none has a span."""
    fields = T.StructType([T.StructField("symbols", T.ArrayType(T.ArrayType(T.IntegerType()))),
                           T.StructField("tags", T.ArrayType(T.ArrayType(T.IntegerType())))])

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            ids, tags = [], []
            for t in texts.to_pylist():
                marks = np.zeros(len(t), np.int64)
                for a, kind, b in base_spans(t):
                    marks[a:b] = 2 * kind + 2
                    marks[a] = 2 * kind + 1
                begin = windows_of(t)[:8]
                ids.append(_cut(symbols(t), begin, 0).tolist())
                tags.append(_cut(marks, begin, 0).tolist())
            return [pa.array(ids, pa.list_(pa.list_(pa.int32()))), pa.array(tags, pa.list_(pa.list_(pa.int32())))]

        return compute

    sample = shared_sample(docs, key, most_documents).filter(F.col(text).rlike("[0-9@]")).select(text)
    rows = add_columns(sample, text, fields, start).select("symbols", "tags").collect()
    ids, tags = (np.array([w for r in rows for w in r[i]], np.int64).reshape(-1, WINDOW) for i in (0, 1))
    return Tagger().fit(ids, tags) if tags.any() else None


def find_personal_data(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Add ``personal_data``, spans with ``kind``, ``start``, ``end`` (in code points, exclusive) and ``base``
    (found by pattern), and ``redacted``, the text with each span replaced by its kind in brackets.

    Spans of the tagger are added where no pattern's span overlaps them.  A null text
    is an empty one and stays null when redacted.  Columns with these names are replaced.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType()), T.StructField("base", T.BooleanType())])
    shared = Shared(df.sparkSession, tagger)
    form = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def start():
        marks = np.zeros(256, bool)
        marks[[*range(48, 58), 64]] = True

        def compute(texts: pa.Array) -> list[pa.Array]:
            data, offsets = text_bytes(texts)
            counts = np.append(0, np.cumsum(marks[data]))[offsets]
            rows = np.flatnonzero(np.diff(counts))
            marked = texts.take(pa.array(rows)).to_pylist()
            more = tagged_spans(marked, shared.value) if shared.value else [[]] * len(marked)
            spans, cleaned = [[] for _ in range(len(texts))], {}
            for row, t, extra in zip(rows.tolist(), marked, more):
                found = [(*s, True) for s in base_spans(t)]
                found += [(*s, False) for s in extra if not any(s[0] < b and a < s[2] for a, _, b, _ in found)]
                found.sort()
                spans[row] = [{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in found]
                parts, last = [], 0
                for a, k, b, _ in found:
                    if a >= last:
                        parts += [t[last:a], f"[{KINDS[k]}]"]
                    last = max(last, b)
                cleaned[row] = "".join([*parts, t[last:]]) if found else None
            if any(cleaned.values()):
                changed = [cleaned.get(i) for i in range(len(texts))]
                redacted = pc.coalesce(pa.array(changed, pa.string()), texts.cast(pa.string()))
            else:
                redacted = texts.cast(pa.string())
            return [pa.array(spans, form), redacted]

        return compute

    return add_columns(df, text, T.StructType([T.StructField("personal_data", T.ArrayType(span)),
                                               T.StructField("redacted", T.StringType())]), start)
