"""Text exports against a plain reading of the same lines."""

import os

import pandas as pd
import pytest

from tests.conftest import data_dir, rows, to_pandas
from tripwire.sources import exports as X
from tripwire.sources.tables import PLANT_SIGNALS


def plain_rows(lines: pd.DataFrame, starts: str, ends: str, preamble: bool):
    good, bad = [], []
    for path, part in lines.groupby("path"):
        if not (path.startswith(starts) and path.endswith(ends)):
            continue
        part = part.sort_values("line_id")[1 if preamble else 0:]
        header = None
        for line_id, line in zip(part.line_id, part.line):
            line = line.removesuffix("\r")
            if not line.strip():
                continue
            values = line.split(",")
            if header is None:
                header = [v.strip() for v in values]
            elif len(values) == len(header):
                good.append({"line_id": line_id, "path": path, **dict(zip(header, values))})
            else:
                bad.append(line_id)
    return pd.DataFrame(good).replace("", None), bad


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


@pytest.fixture
def lines(folder):
    return pd.read_parquet(os.path.join(folder, "export_lines.parquet"))


def test_payments(spark, folder, lines):
    want, bad = plain_rows(lines, "payments/", ".csv", False)
    want = want.drop(columns="path").replace("NA", None)
    for c in ("bookingdate", "creationdate"):
        want[c] = pd.to_datetime(want[c])
    for c in ("txid", "bin", "amount", "cvcresponsecode"):
        want[c] = want[c].astype(float)
    want["cardverificationcodesupplied"] = want.cardverificationcodesupplied.map({"True": True, "False": False})
    got = to_pandas(X.payments_from_exports(spark, folder))
    for c in ("txid", "bin", "amount", "cvcresponsecode"):
        got[c] = got[c].astype(float)
    assert rows(got, list(want.columns)) == rows(want)
    assert sorted(r.line_id for r in X.quarantined(spark, folder, "payments").collect()) == sorted(bad)


def test_flows(spark, folder, lines):
    want, bad = plain_rows(lines, "", ".binetflow", False)
    want["scenario"] = want.pop("path").str.extract(r"flows/(\d+)/")[0].astype(int)
    numbers = ["Dur", "sTos", "dTos", "TotPkts", "TotBytes", "SrcBytes"]
    got = to_pandas(X.flows_from_exports(spark, folder))
    want[numbers], got[numbers] = want[numbers].astype(float), got[numbers].astype(float)
    assert rows(got, list(want.columns)) == rows(want)
    assert sorted(r.line_id for r in X.quarantined(spark, folder, "flows").collect()) == sorted(bad)


def test_sensors(spark, folder, lines):
    want, bad = plain_rows(lines, "plant/", "", True)
    want["plant_id"] = want.pop("path").str.extract(r"plant/(\d+)/")[0].astype(int)
    want["label"] = want.pop("Normal/Attack").str.strip().isin(["Attack", "A ttack"]).astype(int)
    want["Timestamp"] = want.Timestamp.str.strip()
    got = to_pandas(X.sensors_from_exports(spark, folder))
    want[PLANT_SIGNALS], got[PLANT_SIGNALS] = want[PLANT_SIGNALS].astype(float), got[PLANT_SIGNALS].astype(float)
    assert rows(got, list(want.columns)) == rows(want)
    assert sorted(r.line_id for r in X.quarantined(spark, folder, "sensors").collect()) == sorted(bad)


def test_no_exports(spark):
    empty = spark.createDataFrame([], "line_id long, path string, line string")
    assert X.split_lines(empty, ["a"], preamble=True).count() == 0
