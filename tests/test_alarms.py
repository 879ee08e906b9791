"""Attack spans, time to detect, alarm contributions, histograms and hourly stream counts."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir, to_pandas
from tripwire.operators.profile import histogram
from tripwire.plans import plant as P
from tripwire.streaming import keystream as S


def test_spans_and_first_detections(spark):
    labels = [0, 0, 1, 1, 0, 0, 1, 0, 0, 0, 0, 1]
    rows = spark.createDataFrame([(1, t, y) for t, y in enumerate(labels)], "plant_id long, t long, label int")
    spans = P.attack_spans(rows)
    flagged = spark.createDataFrame([(1, 1), (1, 3)], "plant_id long, block long")  # rows 5 to 7 and 11 of blocks of 3 from row 2
    n_rows = spark.createDataFrame([(1, 12)], "plant_id long, n long")
    got = {tuple(r) for r in P.first_detections(spans, flagged, 3, n_rows).collect()}
    assert got == {(1, 0, 2, 3, None, None), (1, 1, 6, 6, 1, 2), (1, 2, 11, 11, 3, 1)}


def test_contributions_add_up_to_the_residual(spark):
    root = data_dir("sf0.1")
    parts = to_pandas(P.alarm_signal_contributions(spark, root)).groupby(["plant_id", "block"])
    alarms = to_pandas(P.pca_anomaly_detection(spark, root).filter("flag = 1")).set_index(["plant_id", "block"])
    assert len(parts) == len(alarms) > 0
    assert np.allclose(parts.contribution.sum().sort_index(), alarms.residual.sort_index())
    assert np.allclose(parts.share.sum(), 1) and (parts.contribution.min() >= 0).all()


def test_detectors_agree_on_the_same_blocks(spark):
    root = data_dir("sf0.1")
    got = to_pandas(P.detector_agreement(spark, root))
    assert (got.tp + got.fp + got.fn + got.tn == got.n).all() and (got.groupby("plant_id").n.nunique() == 1).all()
    by = got.assign(true=got.tp + got.fn).set_index(["comparison", "plant_id"]).true
    assert by["pca_label"].to_dict() == by["forecast_label"].to_dict() != {}
    assert set(got.comparison) == {"pca_forecast", "pca_label", "forecast_label"}


def test_histogram_equals_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {"wide": np.round(rng.gamma(2, size=700), 9), "ties": np.array([0.0] * 90 + [0.25, 0.5, 1.0] * 3), "same": np.array([2.0] * 4)}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs] + [("wide", None)], "g string, x double")
    got = to_pandas(histogram(df, "g", "x"))
    for g, xs in groups.items():
        rules = ("sturges", "fd") if np.subtract(*np.percentile(xs, [75, 25])) else ("sturges",)
        counts, edges = np.histogram(xs, bins=max(len(np.histogram_bin_edges(xs, rule)) - 1 for rule in rules))
        mine = got[got.g == g].set_index("bin")
        assert mine.n.to_dict() == {i: n for i, n in enumerate(counts) if n}
        assert np.allclose([mine.lower[i] for i in mine.index], edges[mine.index])
        assert np.allclose([mine.upper[i] for i in mine.index], edges[np.array(mine.index) + 1])


@pytest.mark.parametrize("parts", [1, 3])
def test_hourly_counts_after_a_restart(spark, parts):
    hits = pd.read_parquet(os.path.join(data_dir("sf0.001"), "honeypot_hits.parquet")).sort_values("seq")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(parts):
        part = hits.iloc[len(hits) * i // parts: len(hits) * (i + 1) // parts]
        part.to_parquet(os.path.join(folder, f"honeypot_hits_{i}.parquet"), index=False)
        got = S.stream_hourly_counts(spark, folder)
    hits["key"] = hits.src_ip.str.strip(" \t\r\n")
    hits["hour"] = pd.to_datetime(hits.seen_at, utc=True).dt.floor("h").astype("datetime64[s, UTC]").astype("int64")
    want = hits[hits.key != ""].groupby(["hour", "key"]).size().to_dict()
    found = got.selectExpr("unix_seconds(hour) h", "key", "n").collect()
    assert {(r.h, r.key): r.n for r in found} == want and len(found) == len(want)
