"""Streaming summaries: equal to batch over several micro-batches, and across a restart."""

import os
import tempfile

import pandas as pd

from tests.conftest import data_dir, to_pandas
from tripwire.operators import sketches as K
from tripwire.plans import keystream as KS
from tripwire.streaming import keystream as S


def _split_table(parts: int) -> tuple[str, list[pd.DataFrame]]:
    """Cut the small honeypot table into ``parts`` files in arrival order (test input built from the table)."""
    df = pd.read_parquet(os.path.join(data_dir("sf0.001"), "honeypot_hits.parquet")).sort_values("seq")
    chunks = [df.iloc[len(df) * i // parts: len(df) * (i + 1) // parts] for i in range(parts)]
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), chunks


def _write(folder: str, i: int, chunk: pd.DataFrame) -> None:
    chunk.to_parquet(os.path.join(folder, f"honeypot_hits_{i:03d}.parquet"), index=False)


def test_stream_countmin_equals_batch_after_restart(spark):
    folder, chunks = _split_table(3)
    _write(folder, 0, chunks[0])
    _write(folder, 1, chunks[1])
    S.stream_countmin_cells(spark, folder).collect()
    _write(folder, 2, chunks[2])
    got = to_pandas(S.stream_countmin_cells(spark, folder))
    batch = to_pandas(KS.countmin_build(spark, data_dir("sf0.001")))
    want = batch[(batch.eps == 0.01) & (batch.delta == 0.01)]
    assert {(r.row, r.col): r.n for r in got.itertuples()} == {(r.row, r.col): r.n for r in want.itertuples()}


def test_stream_heavy_hitters_meet_the_bound(spark):
    folder, chunks = _split_table(4)
    for i, c in enumerate(chunks):
        _write(folder, i, c)
        if i != 1:  # stops and goes on, once with two new files
            got = to_pandas(S.stream_heavy_hitter_summary(spark, folder, counters=20))
    assert {tuple(r) for r in S.stream_heavy_hitter_summary(spark, folder, counters=20).collect()} == set(
        got.itertuples(index=False, name=None))  # nothing new, nothing counted again
    keys = pd.concat(chunks).src_ip.str.strip(" \t\r\n")
    keys = keys[keys.str.len() > 0]
    true = keys.value_counts().to_dict()
    n = len(keys)
    assert len(got) <= 20
    for r in got.itertuples():
        assert true[r.key] - n / 21 <= r.estimate <= true[r.key]
    assert all(k in set(got.key) for k, v in true.items() if v > n / 21)


def test_stream_tags_have_no_false_negatives(spark):
    root = data_dir("sf0.001")
    folder, chunks = _split_table(2)
    train, _, n = KS._bloom_inputs(spark, root)
    m, k = K.bloom_size(n, KS.BLOOM_P)
    words = K.bloom_words(K.bloom_bits(train, "key", m, k))
    split = to_pandas(KS.temporal_split(spark, root))
    first = int(split[split.split == "test"].seq.min())
    for i, c in enumerate(chunks):  # one run a file: the second goes on after the first
        _write(folder, i, c)
        tags = to_pandas(S.stream_tags(spark, folder, words, m, k, first))
    test_rows = split[split.split == "test"]
    assert sorted(tags.seq) == sorted(test_rows.seq)
    overlap = set(to_pandas(KS.key_overlap(spark, root)).key)
    assert tags[tags.key.isin(overlap)].seen.all()


def test_small_files_share_a_batch_and_hourly_counts_add_up_over_batches(spark):
    folder, chunks = _split_table(6)
    for i, c in enumerate(chunks):
        _write(folder, i, c)
        if i in (1, 5):  # a batch of two files, then one of four
            got = to_pandas(S.stream_hourly_counts(spark, folder))
    assert len(os.listdir(os.path.join(S._locations(spark, "hourly_hits", folder)[0], "commits"))) <= 2 * 2  # with checksum files
    hits = pd.concat(chunks).assign(key=lambda d: d.src_ip.str.strip(" \t\r\n"))
    hits = hits[hits.key.str.len() > 0]
    want = hits.groupby([hits.seen_at.dt.floor("h").dt.tz_localize(None), "key"]).size()
    assert {(r.hour, r.key): r.n for r in got.itertuples()} == want.to_dict()
