"""Language of texts by error-correcting output codes.

Every language has a codeword.  For each bit, a naive Bayes classifier over
character trigrams tells the languages with a one from those with a zero; the
codeword with the least total loss against all bits wins, and a close second
marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import Shared, add_columns, alphanumeric, pieces, separated

BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # one row per language, of -1 and 1
    weights: np.ndarray  # log-odds of each bit for each bucket of trigrams


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """All distinct splits of up to seven languages; for more, random words of 10 bits per doubling."""
    if languages <= 7:
        columns = np.arange(1, 1 << max(0, languages - 1))
        return np.where((columns >> np.arange(languages)[:, None]) & 1, 1, -1)
    return np.random.default_rng(seed).choice([-1, 1], (languages, int(10 * np.ceil(np.log2(languages)))))


def trigrams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that starts at each character, all but letters read as one gap, and the texts' offsets."""
    points, ends = separated(pc.utf8_lower(pc.fill_null(texts, "")), "\n\n\n")
    c = np.where(letters[points], points, 0).astype(np.uint32)
    mixed = (c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ (c[2:] * np.uint32(0xC2B2AE3D) << np.uint32(3)))
    buckets = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    buckets[(c[:-2] | c[1:-1] | c[2:]) == 0] = BUCKETS - 1  # gaps tell nothing
    return np.append(buckets, [BUCKETS - 1] * 2).astype(np.int32), ends


def letters_only() -> np.ndarray:
    table = alphanumeric()
    table[[c for c in np.flatnonzero(table) if not chr(c).isalpha()]] = False
    return table


def fit(docs: DataFrame, text: str = "text", label: str = "lang") -> Model:
    """Count the trigrams of every labelled text; rows without text or label are skipped."""
    shared = docs.sparkSession.sparkContext.broadcast(letters_only())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in pieces(batch, "text"):
                buckets, ends = trigrams(part.column(0), shared.value)
                labels = part.column(1).dictionary_encode()
                row_label = np.repeat(labels.indices.to_numpy(), np.diff(ends))
                for i, name in enumerate(labels.dictionary.to_pylist()):
                    totals[name] = totals.get(name, 0) + np.bincount(buckets[row_label == i], minlength=BUCKETS)
        for name, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(total)],
                                             names=["lang", "bucket", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(label).alias("lang")).dropna()
    table = (rows.mapInArrow(count, "lang string, bucket long, n long").filter("n > 0")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((len(names), BUCKETS))
    counts[np.searchsorted(names, table.column("lang").to_pylist()), table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    counts[:, -1] = 0
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)  # each language counts alike
    codes = codewords(len(names))
    ones, zeros = ((codes == s).astype(float).T @ shares / np.maximum(1, (codes == s).sum(0))[:, None] for s in (1, -1))
    weights = np.log(ones + 1e-12) - np.log(zeros + 1e-12)
    weights[:, -1] = 0
    return Model(names, codes, weights.astype(np.float32))


def predict(df: DataFrame, model: Model, text: str = "text", ambiguous_below: float = 0.6) -> DataFrame:
    """Add ``language``, ``confidence`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with confidence 0, as is every
    text if nothing was learned.  Columns with these names are replaced.
    """
    shared = Shared(df.sparkSession, (model, letters_only()))

    def start():
        m, letters = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            buckets, ends = trigrams(texts, letters)
            told = np.diff(np.append(0, np.cumsum(buckets != BUCKETS - 1))[ends])
            margins = np.zeros((len(texts), len(m.weights)))
            for b, weights in enumerate(m.weights):
                margins[:, b] = np.add.reduceat(weights[buckets], ends[:-1], dtype=np.float64) if len(texts) else 0
            margins *= (4 / np.maximum(1, told))[:, None] * np.minimum(1, told / 20)[:, None] ** 0.5
            loss = np.log1p(np.exp(-margins[:, None, :] * m.codes[None])).sum(2)
            chance = np.exp(-(loss - loss.min(1, initial=np.inf, keepdims=True)))
            known = (told > 0) & bool(m.languages)
            best = loss.argmin(1) if m.languages else np.zeros(len(texts), int)
            score = np.where(known, chance.max(1, initial=0) / np.maximum(chance.sum(1), 1e-300), 0)
            names = [m.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())]
            return [pa.array(names, pa.string()), pa.array(score), pa.array(score < ambiguous_below)]

        return compute

    return add_columns(df, text, T.StructType([T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType()),
                                               T.StructField("ambiguous", T.BooleanType())]), start)
