"""Payment velocity against SQL, card rings against a plain union of sets."""

import os

import pandas as pd
import pytest

from tests.conftest import assert_same, data_dir, duck, rows, to_pandas
from tripwire.operators.components import components
from tripwire.plans import payments_links as L


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_velocity_matches_sql(spark, scale):
    if not os.path.isdir(data_dir(scale)):
        pytest.skip("no such tables")
    assert_same(L.payment_velocity(spark, data_dir(scale)), duck(data_dir(scale), L.PAYMENT_VELOCITY_SQL))


def test_equal_times_and_the_edge_of_the_day(spark):
    day = L.DAY
    uses = spark.createDataFrame([("a", 0), ("a", 0), ("a", day), ("a", day + 1), ("b", 5), (None, 5)], "k string, at long")
    got = {(r.k, r.at): r.n for r in L.uses_before(uses, "k", "at", {"n": L.F.lit(1)}).collect()}
    assert got == {("a", 0): 0, ("a", day): 2, ("a", day + 1): 1, ("b", 5): 0}


def roots(pairs):
    up = {}

    def find(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {x: find(x) for x in up}


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(201, 200), (200, 201), (7, 7)]
    got = components(spark.createDataFrame(pairs, "u long, v long")).collect()
    assert {r.node: r.component for r in got} == roots(pairs) and len(got) == len({r.node for r in got})


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "u string, v string")).count() == 0


def test_rings(spark, root):
    base = pd.read_parquet(os.path.join(root, "payments.parquet"))
    base = base[base.bin.notna() & (base.simple_journal != "Refused")].drop_duplicates("txid")
    usable = base.mail_id.notna() & (base.mail_id.str.strip().str.upper() != "NA")
    ids = [*zip(base.card_id, "ip:" + base.ip_id), *zip(base.card_id[usable], "mail:" + base.mail_id[usable])]
    group = roots([("card:" + c, "z" + i) for c, i in ids])  # cards sort before what they share
    base["ring"] = [group["card:" + c].removeprefix("card:") for c in base.card_id]
    base["fraud"] = base.simple_journal == "Chargeback"
    totals = base.groupby("ring").agg(n_cards=("card_id", "nunique"), n_payments=("txid", "size"), n_fraud=("fraud", "sum"))
    want = base[["card_id", "ring"]].drop_duplicates().join(totals, on="ring")
    assert want.n_cards.max() > 1
    assert rows(to_pandas(L.linked_card_rings(spark, root)), list(want.columns)) == rows(want)
