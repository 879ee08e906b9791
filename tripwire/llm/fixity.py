"""Fixity audit of archive replicas by Merkle trees over ordered offset ranges.

Every record is hashed; the records that start in the same range of an archive
are hashed together in order, and so are 16 neighbouring ranges, up to one root
per archive.  Only branches whose hashes differ are followed down to records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import cut_lineage

RANGE_BYTES = 1 << 18
FANOUT = 16
PAGES_PER_ARCHIVE = 2000


def warc_records(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Pages as WARC resource records: ``archive``, ``offset``, ``record`` (bytes) and ``url``.

    An archive holds the pages of a stretch of keys, in their order; a null key is
    stored as 0, null urls and bodies as empty ones.
    """
    number = F.coalesce(F.col(key).cast("long"), F.lit(0))
    content = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), number.cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.length(content).cast("string"), F.lit("\r\n\r\n"))
    rows = pages.select(F.floor(number / PAGES_PER_ARCHIVE).alias("archive"), number.alias("number"), F.col(url).alias("url"),
                        F.concat(F.encode(head, "UTF-8"), content, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    before = Window.partitionBy("archive").orderBy("number", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0))).select("archive", "offset", "record", "url")


def _joined(level: DataFrame, *keys: str) -> DataFrame:
    """Hash the children of each node in order of their place."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "hash")))
    return level.groupBy(*keys).agg(F.sha2(F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c.place, c.hash)), ","), 256).alias("hash"))


def tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the tree from records to roots, each with ``archive``, ``place`` and ``hash``."""
    leaves = cut_lineage(records.select("archive", F.col("offset").alias("place"), F.sha2("record", 256).alias("hash")))
    levels, width = [leaves], RANGE_BYTES
    last = leaves.agg(F.max("place")).first()[0] or 0
    while True:
        step = RANGE_BYTES if len(levels) == 1 else FANOUT
        up = levels[-1].withColumn("up", F.floor(F.col("place") / step))
        levels.append(cut_lineage(_joined(up, "archive", "up").select("archive", F.col("up").alias("place"), "hash")))
        if last < width:
            return levels
        width *= FANOUT


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ: ``archive``, ``offset`` and ``status`` (changed, missing or added in the replica).

    Both tables have ``archive``, ``offset`` and ``record``; a null record hashes as null
    and equals another null.  Equal replicas, and empty ones, give no rows.
    """
    a, b = tree(original), tree(replica)
    while len(a) != len(b):  # the shorter tree's roots, raised to the other's height
        low = a if len(a) < len(b) else b
        low.append(cut_lineage(_joined(low[-1].withColumn("up", F.floor(F.col("place") / FANOUT)), "archive", "up")
                               .select("archive", F.col("up").alias("place"), "hash")))
    wrong = None
    for depth in range(len(a) - 1, -1, -1):
        step = RANGE_BYTES if depth == 0 else FANOUT
        sides = []
        for levels in (a, b):
            level = levels[depth]
            if wrong is not None:
                level = level.withColumn("up", F.floor(F.col("place") / step)).join(wrong, ["archive", "up"], "left_semi").drop("up")
            sides.append(level)
        both = sides[0].withColumn("here", F.lit(1)).alias("a").join(sides[1].withColumn("here", F.lit(1)).alias("b"), ["archive", "place"], "full")
        differing = both.filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")) | F.col("a.here").isNull() | F.col("b.here").isNull())
        if depth:
            wrong = cut_lineage(differing.select("archive", F.col("place").alias("up")))
    status = F.when(F.col("b.here").isNull(), "missing").when(F.col("a.here").isNull(), "added").otherwise("changed")
    return differing.select("archive", F.col("place").alias("offset"), status.alias("status"))
