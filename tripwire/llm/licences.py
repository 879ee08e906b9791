"""Licence notices in texts, with DataFrame expressions only.

Texts are read in overlapping windows as long as the notices.  A window's MinHash
bands retrieve the notices that it may hold, and exact containment of the notice's
five-word shingles confirms them.  A window that shares no shingle with any notice
can't match and is never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = 5
CONTAINED = 0.8
# At a similarity of 0.8, a window shares one of 24 bands of 3 minima with probability 0.9999999.
BANDS, ROWS = 24, 3
# Notices as they are commonly given, in full or by reference.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
}


def shingles(text: str) -> Column:
    """Hashes of all runs of five words of a text column, in order; empty for fewer words and for null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= WORDS, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)]))).otherwise(F.array().cast("array<bigint>")))[0]


def _bands(hashes: str) -> Column:
    """Band keys of the set of shingles in column ``hashes``."""
    minimum = lambda k: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(k))))
    return F.array(*[F.xxhash64(F.lit(b), *[minimum(b * ROWS + r) for r in range(ROWS)]) for b in range(BANDS)])


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``licence``, ``notice`` number, its ``own`` shingles and their number ``width``."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "notice int, licence string, text string").coalesce(1)
    return table.select("notice", "licence", shingles("text").alias("own")).withColumn("width", F.size("own")).filter("width > 0")


def find_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each licence notice in a text: ``key``, ``licence``, ``first_word``, ``last_word``, ``contained``.

    Words are numbered from 0.  Overlapping matches of a licence are one notice.
    Null, empty and very short texts have none; a row that is repeated gives one set of rows.
    """
    known = notice_table(docs.sparkSession, notices or NOTICES)
    collected = known.select("width", "own").collect()  # the notices, a fixed small list
    wanted = F.array(*[F.lit(h) for h in sorted({h for r in collected for h in r.own})])
    widths = F.array(*[F.lit(w) for w in sorted({r.width for r in collected})])
    hit = (docs.select(F.col(key).alias("key"), shingles(text).alias("all"))
           .withColumn("shared", F.array_intersect("all", wanted)).filter(F.size("shared") > 0))
    near = (hit.withColumn("place", F.explode(F.filter(F.sequence(F.lit(0), F.size("all") - 1), lambda i: F.array_contains("shared", F.get("all", i)))))
            .withColumn("width", F.explode(widths)))
    # windows start at every eighth of their length; the one that a notice starts in is longer by that step
    step = F.greatest(F.floor(F.col("width") / 8), F.lit(1)).cast("int")
    first = F.greatest(F.floor((F.col("place") - F.col("width")) / step), F.lit(0)).cast("int")
    starts = near.select("key", "all", "width", F.explode(F.sequence(first, F.floor(F.col("place") / step).cast("int"))).alias("n"), step.alias("step"))
    windows = starts.select("key", "width", (F.col("n") * F.col("step")).alias("first"),
                            F.slice("all", F.col("n") * F.col("step") + 1, F.col("width") + F.col("step") - 1).alias("window")).distinct()
    banded = windows.select("*", F.explode(_bands("window")).alias("band"))
    templates = known.select("notice", "licence", "own", "width", F.explode(_bands("own")).alias("band"))
    contained = F.size(F.array_intersect("own", "window")) / F.size(F.array_distinct("own"))
    found = (banded.join(F.broadcast(templates), ["width", "band"]).drop("band").withColumn("contained", contained)
             .filter(F.col("contained") >= CONTAINED)
             .withColumn("inside", F.filter(F.sequence(F.lit(0), F.size("window") - 1), lambda i: F.array_contains("own", F.get("window", i))))
             .select("key", "licence", (F.col("first") + F.array_min("inside")).alias("first_word"),
                     (F.col("first") + F.array_max("inside") + WORDS - 1).alias("last_word"), "contained").distinct())
    order = Window.partitionBy("key", "licence").orderBy("first_word", "last_word")
    apart = F.col("first_word") > F.coalesce(F.max("last_word").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    numbered = found.withColumn("new", apart.cast("int")).withColumn("number", F.sum("new").over(order))
    return (numbered.groupBy("key", "licence", "number").agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                                                             F.max("contained").alias("contained"))
            .drop("number").withColumnRenamed("key", key))
