"""Classes of near-duplicate texts, by ProbMinHash signatures and exact verification.

Every text becomes a set of word shingles, each of weight 1 however often it
occurs, as in the similarity that is verified.  Each shingle sends Poisson
arrivals at a rate of its weight to random registers; a register keeps the
shingle that came first, and a text is done once later arrivals can't be first
anywhere.  Two texts agree in a register with the probability Jaccard similarity
of their sets.  Texts that agree in a whole band of registers are compared
exactly; linked texts, directly or through others, form a class.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import add_columns, alphanumeric, hashed_words, list_array, mixed, unused_name
from tripwire.session import cut_lineage

WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity limit shares one of 24 bands of 5 registers with probability 0.9999.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
# Pairs at the limit agree in 96 of the 120 registers on average; fewer than 78 has odds of 1 in 20,000.
LEAST_AGREEING = 78
BLOCK = 2_000_000  # shingles and registers of the texts that are compared with each other at once
COMPARED, PAIRS = 1 << 25, 1 << 14  # registers and pairs held at once while comparing


def shingled(words: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (50-bit hashes) with their counts, and offsets of the texts in them.

    A text of fewer words than a shingle, but not none, is one shingle.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[text]
    total = np.zeros(len(text), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        word = padded[at + k]
        word[at + k >= offsets[text + 1]] = 0
        total = total * np.uint64(0xD6E8FEB86659FD93) + word
    keys = (text.astype(np.uint64) << np.uint64(50)) | (mixed(total) >> np.uint64(14))
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, n = keys[first], np.diff(np.append(first, len(keys)))
    return keys & np.uint64((1 << 50) - 1), n, np.searchsorted(keys >> np.uint64(50), np.arange(len(lengths) + 1))


def signatures(shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The shingle of the earliest arrival in each register of each text; zeros for a text without shingles."""
    texts = len(offsets) - 1
    home = np.repeat(np.arange(texts), np.diff(offsets))
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    shingle, weight, now, passed = shingles, weights.astype(float), np.zeros(len(shingles)), 0
    while len(shingle):
        block = 1 if not passed else int(np.clip(100_000 // len(shingle), 1, 64))
        numbers = np.arange(passed + 1, passed + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        chance = mixed(shingle[:, None] + numbers)
        wait = -np.log(((chance >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)) / weight[:, None]
        times = now[:, None] + np.cumsum(wait, axis=1)
        slot = home[:, None] * registers + (mixed(chance) % np.uint64(registers)).astype(np.int64)
        live = times < earliest[slot]
        slot, came = slot[live], times[live]
        np.minimum.at(earliest, slot, came)
        first = came == earliest[slot]
        winner[slot[first]] = np.broadcast_to(shingle[:, None], times.shape)[live][first]
        now, passed = times[:, -1], passed + block
        last = earliest.reshape(texts, registers).max(axis=1)
        on = now < last[home]
        shingle, weight, now, home = shingle[on], weight[on], now[on], home[on]
    return winner.reshape(texts, registers)


def sketch(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text_key`` (equal for texts of the same words), ``bands`` and ``registers``.

    All are null for a null text.  A text without words has a key of its own characters and no bands.
    """
    shared = df.sparkSession.sparkContext.broadcast(alphanumeric())
    fields = T.StructType([T.StructField("text_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("registers", T.ArrayType(T.ShortType()))])

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            words, offsets = hashed_words(texts, shared.value)
            lengths, filled = np.diff(offsets), np.diff(offsets) > 0
            place = (np.arange(len(words)) - np.repeat(offsets[:-1], lengths)).astype(np.uint64)
            keys = np.zeros((len(texts), 2), np.uint64)
            for k, odd in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                if filled.any():
                    keys[filled, k] = np.add.reduceat(mixed(words + (place + np.uint64(1)) * np.uint64(odd)), offsets[:-1][filled])
            shingles, _, ends = shingled(words, offsets)
            found = signatures(shingles, np.ones(len(shingles)), ends)
            banded = found.reshape(len(texts), BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2])
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(0xD6E8FEB86659FD93) + banded[:, :, k])
            text_keys = [None if t is None else k if f else hashlib.md5(t.encode()).digest() for t, k, f in
                         zip(([None] * len(texts) if filled.all() else texts.to_pylist()), map(bytes, keys), filled)]
            if filled.all():
                text_keys = list(map(bytes, keys))
            missing = texts.is_null().to_numpy(zero_copy_only=False)
            bounds = np.append(0, np.cumsum(np.where(filled & ~missing, 1, 0)))
            return [pa.array(text_keys, pa.binary()), list_array(bands[filled].view(np.int64).ravel(), bounds * BANDS),
                    list_array((found[filled] & np.uint64(0x7FFF)).astype(np.int16).ravel(), bounds * REGISTERS)]

        return compute

    return add_columns(df, text, fields, start)


def shingle_sets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``shingles``, the distinct shingles of each text as 32-bit hashes."""
    shared = df.sparkSession.sparkContext.broadcast(alphanumeric())

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            shingles, _, ends = shingled(*hashed_words(texts, shared.value))
            return [list_array((shingles >> np.uint64(18)).astype(np.uint32).view(np.int32), ends)]

        return compute

    return add_columns(df, text, T.StructType([T.StructField("shingles", T.ArrayType(T.IntegerType()))]), start)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``label``, from links ``a``, ``b``.

    Labels spread along links and then jump to their label's label, so the
    number of rounds grows with the logarithm of the longest path.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                         .select("node", F.least("node", "label").alias("label")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        spread = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("new"))
        target = labels.select(F.col("node").alias("new"), F.col("label").alias("further"))
        moved = cut_lineage(spread.join(target, "new", "left")
                            .select("node", F.col("label").alias("old"), F.least("new", "further").alias("label")))
        labels = moved.select("node", "label")
        if moved.filter("old <> label").isEmpty():
            return labels


def _alike(least: float) -> Column:
    """Whether shingle sets ``x`` and ``y`` have a Jaccard similarity of at least ``least``."""
    common = F.size(F.array_intersect("x", "y"))
    return common >= least * (F.size("x") + F.size("y") - common)


def _linked(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts agree in enough registers and are alike."""
    side = lambda k, x: sets.select(F.col("text_key").alias(k), F.col("registers").alias(f"r{k}"), F.col("shingles").alias(x))
    likely = F.expr(f"size(filter(zip_with(ra, rb, (x, y) -> x = y), z -> z)) >= {LEAST_AGREEING}")
    # sets of very different sizes can't be alike, which costs least to see
    close = (F.size("x") >= least * F.size("y")) & (F.size("y") >= least * F.size("x"))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").filter(close & likely & _alike(least)).select("a", "b")


def _to_leaders(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs of a text and the leader of one of its bands that are alike and have different labels."""
    leaders = members.filter("text_key = leader.text_key").select("band", F.col("text_key").alias("b"), F.col("label").alias("other"))
    pairs = members.join(leaders, "band").filter("label <> other").select(F.col("text_key").alias("a"), "b").distinct()
    return _linked(pairs, sets, least)


def _within_bands(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links between texts that share a band and have different labels, enough to join all classes that hold alike texts.

    The texts of a band are cut into blocks of about ``BLOCK`` shingles, and each two blocks meet in one group
    of a task, so that no group grows with its band.  Texts get their sets once their groups are known.
    """
    sized = members.join(sets.select("text_key", (F.size("shingles") + REGISTERS).alias("weight")), "text_key")
    blocks = sized.groupBy("band").agg(F.ceil(F.sum("weight") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                     "text_key", "label").join(sets, "text_key")
    group = ["band", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group, which may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            rows = held + ([] if batch is None else [batch])
            if not rows:
                return
            keys = np.column_stack([np.concatenate([r.column(g).to_numpy().astype(np.int64) for r in rows]) for g in group])
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            if batch is not None and len(starts) == 1:
                held = rows
                continue
            table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            ends = np.append(starts[1:], len(keys))
            done = len(starts) - (batch is not None)
            held = [table.slice(starts[-1])] if batch is not None else []
            yield linked_rows(table, starts[:done].tolist(), ends[:done].tolist(), least)

    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a binary, b binary")


def linked_rows(table: pa.RecordBatch, starts: list[int], ends: list[int], least: float) -> pa.RecordBatch:
    """Links within groups of rows: pairs of alike texts that nothing in their group has joined before."""
    values = lambda name: table.column(name).flatten().to_numpy()
    registers, bands = values("registers").reshape(-1, REGISTERS), values("bands").reshape(-1, BANDS)
    shingles, sizes = values("shingles"), table.column("shingles").value_lengths().to_numpy()
    at = np.append(0, np.cumsum(sizes))
    labels = table.column("label").dictionary_encode().indices.to_numpy()
    band, low, high, block = (table.column(c).to_numpy() for c in ("band", "low", "high", "block"))
    found: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        rows = np.arange(start, end)
        if low[start] != high[start]:
            first, second = rows[block[start:end] == low[start]], rows[block[start:end] == high[start]]
        else:
            # pairs within the commonest label need no look, so its texts only come second
            kinds, n = np.unique(labels[start:end], return_counts=True)
            common = labels[start:end] == kinds[n.argmax()]
            first, second = rows[~common], np.concatenate([rows[~common], rows[common]])
        above: dict[int, int] = {}

        def top(label: int) -> int:
            while label in above:
                label = above[label]
            return label

        step = max(1, COMPARED // (REGISTERS * max(1, len(second))))
        for i in range(0, len(first), step):
            some = first[i:i + step]
            apart = labels[some][:, None] != labels[second]
            apart &= (sizes[some][:, None] >= least * sizes[second]) & (sizes[second] >= least * sizes[some][:, None])
            if low[start] == high[start]:
                apart &= np.arange(i, i + len(some))[:, None] < np.arange(len(second))
            x, y = np.nonzero(apart)
            x, y = some[x], second[y]
            likely = np.concatenate([np.count_nonzero(registers[x[k:k + PAIRS]] == registers[y[k:k + PAIRS]], axis=1) >= LEAST_AGREEING
                                     for k in range(0, len(x), PAIRS)] or [np.zeros(0, bool)])
            x, y = x[likely], y[likely]
            shared = bands[x] == bands[y]
            here = bands[x, shared.argmax(axis=1)] == band[start]  # each pair in the first of its bands only
            for a, b in zip(x[here].tolist(), y[here].tolist()):
                p, q = top(int(labels[a])), top(int(labels[b]))
                if p != q:
                    common = len(np.intersect1d(shingles[at[a]:at[a + 1]], shingles[at[b]:at[b + 1]]))
                    if common >= least * (sizes[a] + sizes[b] - common):
                        above[p] = q
                        found.append((a, b))
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    keys = table.column("text_key")
    return pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b))], names=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Class of every row: columns ``key`` and ``class_id``, the smallest key in its class.

    Rows may share a key, or have none: each is classed by its own text.  A class without any key has a null
    ``class_id``.  A null text forms a class of its own row; empty texts are equal.  Repeated rows give repeated results.
    """
    return text_classes(docs, key, text, least).select(F.col("key").alias(key), "class_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row of each near-duplicate class, that of the smallest key, with all its columns; rows without text stay."""
    # key and digest in one column, whose null keys are equal: rows meet their class and their copies in the same shuffle
    mark = unused_name(docs.columns, "mark")
    first = text_classes(docs, key, text, least).filter("first").select(F.struct("key", "digest").alias(mark))
    digest = F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("digest")  # typed as in ``first``: a cast would cost a second shuffle
    marked = docs.filter(F.col(text).isNotNull()).withColumn(mark, F.struct(F.col(key).alias("key"), digest))
    kept = marked.join(first, mark, "left_semi").dropDuplicates([mark]).drop(mark)
    return kept.unionByName(docs.filter(F.col(text).isNull()))


def text_classes(docs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``key``, ``digest`` (a hash of the text, null without one), ``class_id`` and whether the row is the ``first`` of its class.

    Texts of equal words are one text from the start.  Every text is first compared
    with one text that it shares a band with, the same for a whole group of copies,
    which links the group at the cost of its size.  Where texts of a band are still
    in different classes, those that agree in enough registers are compared across
    the classes: first with the leader of the band, then all of them.
    """
    # a key may stand for several texts, so rows are known by key and digest
    named = docs.select(F.col(key).alias("key"), F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("digest"), F.col(text).alias("text"))
    rows = cut_lineage(sketch(named).drop("text"))
    texts = (rows.filter("text_key is not null").groupBy("text_key")
             .agg(F.first("bands").alias("bands"), F.first("registers").alias("registers")))
    banded = texts.filter(F.size("bands") > 0).select("text_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = cut_lineage(banded.join(shared, "band"))
    # the original of many copies is closer to them than they are to each other, and shares more bands
    central = members.groupBy("text_key").agg(F.struct(F.sum("size").alias("size"), F.col("text_key").alias("text_key")).alias("hub"))
    members = members.select("band", "text_key").join(central, "text_key")
    members = cut_lineage(members.join(members.groupBy("band").agg(F.max("hub").alias("leader")), "band").select("band", "text_key", "leader"))
    involved = members.select("text_key").distinct()
    one_row = (rows.filter("text_key is not null").groupBy("text_key").agg(F.min(F.struct("key", "digest")).alias("row"))
               .join(involved, "text_key").select("text_key", F.col("row.key").alias("_key"), F.col("row.digest").alias("_digest")))
    one_text = named.join(one_row, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest"))).select("text_key", "text")
    sets = cut_lineage(shingle_sets(one_text).select("text_key", "shingles").dropDuplicates(["text_key"]).join(texts, "text_key"))
    nearest = (members.groupBy(F.col("text_key").alias("b")).agg(F.max("leader").alias("leader"))
               .select("b", F.col("leader.text_key").alias("a")).filter("a <> b"))
    links = cut_lineage(_linked(nearest, sets, least))
    labels = components(links)
    for compare in (_to_leaders, _within_bands):
        placed = members.join(labels.withColumnRenamed("node", "text_key"), "text_key", "left").select(
            "band", "leader", "text_key", F.coalesce("label", "text_key").alias("label"))
        open_bands = placed.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x < y")
        more = cut_lineage(compare(placed.join(open_bands.select("band"), "band"), sets, least))
        if not more.isEmpty():
            links = links.unionByName(more)
            labels = components(links)
    classed = rows.select("key", "digest", "text_key").join(labels.withColumnRenamed("node", "text_key"), "text_key", "left")
    classed = classed.withColumn("label", F.coalesce("label", "text_key"))
    row = F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")
    heads = classed.filter("label is not null").groupBy("label").agg(F.min(row).alias("head"))
    return classed.join(heads, "label", "left").select(
        "key", "digest", F.when(F.col("label").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("class_id"),
        F.coalesce(row == F.col("head"), F.col("label").isNull()).alias("first"))
