"""Cases that larger or odder tables bring: tables of part files, 19-digit ids, rare categories."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripwire.functions import columns as C
from tripwire.operators import models
from tripwire.sources.store import export_feature_text
from tripwire.streaming import keystream as S


def test_stream_reads_a_table_of_part_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(root, "honeypot_hits.parquet")
    os.mkdir(table)
    hits = pd.read_parquet(os.path.join(data_dir("sf0.001"), "honeypot_hits.parquet"))
    hits[:500].to_parquet(os.path.join(table, "part-0.parquet"), index=False)
    hits[500:].to_parquet(os.path.join(table, "part-1.parquet"), index=False)
    cells = S.stream_countmin_cells(spark, root).groupBy("row").agg(F.sum("n").alias("n")).collect()
    used = hits.src_ip.str.strip(" \t\r\n").str.len() > 0
    assert {r.n for r in cells} == {int(used.sum())}


def test_long_ids_and_missing_features(spark):
    df = spark.createDataFrame([("card9223372036854775807",), ("card9999999999999999999",)], "c string")
    assert [r[0] for r in df.select(C.prefixed_id("c", "card")).collect()] == [2 ** 63 - 1, None]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    export_feature_text(spark.createDataFrame([(1, None, 0), (2, 3, 1)], "a int, b int, y int"), ["a", "b"], "y", path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["1 nan 0", "2 3 1"]


def test_fisher_axis_equals_least_squares():
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(0, 1e6, 4000), rng.normal(size=4000), (np.arange(4000) == 7).astype(float)])
    y = (rng.random(4000) < 0.2).astype(int)
    y[7] = 1
    moments = {(0, k): (int((y == k).sum()), x[y == k].sum(0), x[y == k].T @ x[y == k]) for k in (0, 1)}
    axis = models.fisher_axis(moments, 3)
    scaled = x / x.std(0)
    want = np.linalg.lstsq(np.column_stack([scaled, np.ones(4000)]), y, rcond=None)[0][:3]
    assert np.corrcoef(x @ axis, scaled @ want)[0, 1] > 0.999999


def test_category_outside_the_training_folds_has_no_weight():
    rng = np.random.default_rng(4)
    fold, y = np.arange(300) % 3, (rng.random(300) < 0.3).astype(int)
    x = np.column_stack([rng.normal(size=300) + y, (np.arange(300) == 3)])  # seen once, in fold 0
    moments = {(f, k): (int(m.sum()), x[m].sum(0), x[m].T @ x[m]) for f in range(3) for k in (0, 1) for m in [(fold == f) & (y == k)]}
    assert models.fisher_axis(moments, 2, fold=0)[1] == 0 and models.fisher_axis(moments, 2, fold=1)[1] != 0
