"""Held-out language accuracy, neighbours against brute force, and planted damage in a replica."""

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripwire.llm import fixity, language, queries, vectors


def test_languages(spark):
    root = data_dir("sf0.01")
    rows = queries.document_languages(spark, root).join(queries.read(spark, root, "documents"), "doc_id").filter("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.95 and rows.score.between(0, 1).all()
    odd = spark.createDataFrame([(None, "en"), ("", "en"), ("123 !", None)], "text string, language string")
    model = language.fit(odd.withColumn("lang", F.col("language")))
    assert {r.language for r in language.predict(odd, model).collect()} == {"und"}
    assert language.codewords(9).shape == (9, 40) and len(np.unique(language.codewords(4), axis=0)) == 4


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    points = [list(map(float, rng.normal(size=8))) for _ in range(900)] + [[1.0] * 8] * 60
    rows = list(enumerate(points)) + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0, None]), (2004, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.nearest(df, df.filter("vec_id % 100 = 0 or vec_id > 950")).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    table = np.array(points)
    want = {q: sorted(((float(np.sqrt(((table[q] - v) ** 2).sum())), i) for i, v in enumerate(table) if i != q))[:10]
            for q in [*range(0, 960, 100), *range(951, 960)]}
    assert {q: [i for _, i in v] for q, v in found.items()} == {q: [i for _, i in v] for q, v in want.items()}
    assert vectors.nearest(df.limit(0), df.limit(0)).count() == 0


def test_audit_finds_planted_damage(spark):
    pages = queries.read(spark, data_dir("sf0.01"), "pages")
    records = fixity.warc_records(pages).checkpoint()
    assert fixity.audit(records, records).count() == 0
    places = [tuple(r) for r in records.select("archive", "offset").orderBy("archive", "offset").collect()]
    changed, missing = places[17], places[100]
    at = lambda p: (F.col("archive") == p[0]) & (F.col("offset") == p[1])
    damaged = records.filter(~at(missing)).withColumn("record", F.when(at(changed), F.encode(F.lit("x"), "UTF-8")).otherwise(F.col("record")))
    got = {(r.archive, r.offset, r.status) for r in fixity.audit(records, damaged).collect()}
    assert got == {(*changed, "changed"), (*missing, "missing")}
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0
    assert fixity.audit(records.limit(0), records).count() == len(places)
