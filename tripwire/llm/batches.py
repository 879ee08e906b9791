"""Arrow batches of text: adding computed columns to a table, and buffers as NumPy arrays."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes handled at once inside a task; a single longer text is handled alone.
PIECE_BYTES = 2 << 20
PIECE_ROWS = 1 << 14


class Shared:
    """An object sent to all executors once; ``value`` opens it there, even where its class can't be imported."""

    def __init__(self, spark: SparkSession, value: object):
        self.packed: Broadcast[bytes] = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> object:
        return pickle.loads(self.packed.value)


def unused_name(columns: list[str], name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"_{name}"
    return name


def add_columns(df: DataFrame, source: str, fields: T.StructType,
                start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Add columns computed from column ``source``, a batch of rows at a time, without a shuffle.

    ``start`` is called once per task and returns the function from an Arrow
    array of values to one array per field.  Columns of ``df`` that share a name
    with a field are replaced; all others pass through.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in names]
    input_name = unused_name(df.columns, "source")
    carried = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias(input_name))
    schema = T.StructType([f for f in carried.schema if f.name != input_name] + list(fields))
    out_names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in pieces(batch, input_name):
                new = compute(part.column(input_name))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(part.num_columns - 1)] + new, names=out_names)

    return carried.mapInArrow(run, schema)


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values in ``column`` take about ``most`` bytes together."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(total):
        base = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, base + most, side="right")))
        end = min(end, at + PIECE_ROWS)
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of the texts and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of joined UTF-8 bytes, the byte position of each, and the texts' offsets in code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        return points, np.arange(len(data)), offsets
    at = np.flatnonzero((data & 0xC0) != 0x80)
    return points, at, np.searchsorted(at, offsets)


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow binary (or string) array over slices of ``data``."""
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow list array over slices of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the slices ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def separated(texts: pa.Array, gap: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts joined, each followed by ``gap``, and the texts' offsets; null counts as empty."""
    texts = pc.fill_null(texts, "")
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, gap, ""))
    points, _, ends = code_points(data, offsets)
    return points, ends


def shared_sample(df: DataFrame, key: str, most: int, total: int | None = None) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``, or all rows if there are fewer."""
    total = df.count() if total is None else total
    if total <= most:
        return df
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * most / total))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def hashed_words(texts: pa.Array, word_characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in lower case, and the texts' offsets in them."""
    points, ends = separated(pc.utf8_lower(pc.fill_null(texts, "")))
    starts, stops = runs(word_characters[points])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(points)) - np.repeat(np.append(0, starts[1:]), np.diff(np.append(np.append(0, starts[1:]), len(points))))
    each = mixed(points.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64))
    each[~word_characters[points]] = 0
    return mixed(np.add.reduceat(each, starts)), np.searchsorted(starts, ends)


def alphanumeric() -> np.ndarray:
    """Whether each code point is a letter or a digit."""
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
