"""Merged batch folders: every row once at any time, and few folders however many batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import batch_folders
from ledgerwatch.streaming import live_metrics


def store(folder, batch, rows, committed=True):
    """One batch as a stream leaves it: (key, value) rows in a folder of their own."""
    path = f"{folder}/batch_id={batch}"
    os.makedirs(path)
    keys, values = zip(*rows, strict=True)
    pq.write_table(pa.table({"key": list(keys), "value": list(values)}), f"{path}/part-0.parquet")
    if committed:
        open(f"{path}/_SUCCESS", "w").close()


def rows(df):
    return sorted((r["batch_id"], r["key"], r["value"]) for r in df.collect())


def test_a_thousand_batches_are_read_from_few_files(spark):
    folder = new_run_folder(spark, "merged_batches")
    want = []
    for batch in range(1000):
        store(folder, batch, [(f"k{batch % 7}", batch)])
        want.append((batch, f"k{batch % 7}", batch))
        if batch % 100 == 99:
            assert batch_folders.merge(spark, folder)
    stored = batch_folders.read(spark, folder)
    assert rows(stored) == sorted(want)
    assert len(stored.inputFiles()) < 12
    assert not batch_folders.merge(spark, folder) or rows(batch_folders.read(spark, folder)) == sorted(want)


def test_readers_see_each_row_once_during_broken_and_repeated_merges(spark):
    folder = new_run_folder(spark, "merged_batches")
    assert batch_folders.read(spark, folder) is None and not batch_folders.merge(spark, folder)
    for batch in range(5):
        store(folder, batch, [("a", batch), (None, batch)])

    def seen():
        return sorted(r["value"] for r in batch_folders.read(spark, folder).collect())

    def stop():
        assert seen() == sorted([*range(5)] * 2)
        raise RuntimeError("broken off")

    with pytest.raises(RuntimeError, match="broken off"):
        batch_folders.merge(spark, folder, before_write=stop)
    # Made up for the test: what a writer leaves that died half-way, in a merge and in a batch.
    store(f"{folder}/_merged", 0, [("a", -1)])
    os.rename(f"{folder}/_merged/batch_id=0", f"{folder}/_merged/0-4-dead")
    os.remove(f"{folder}/_merged/0-4-dead/_SUCCESS")
    reader = batch_folders.read(spark, folder)
    assert batch_folders.merge(spark, folder, before_write=lambda: store(folder, 5, [("b", 5)]))
    assert len(reader.collect()) == 10 and seen() == sorted([*range(5)] * 2 + [5])
    store(folder, 6, [("c", 6)], committed=False)
    store(folder, 7, [("c", 7)])
    batch_folders.merge(spark, folder)
    assert seen() == sorted([*range(5)] * 2 + [5, 7])
    open(f"{folder}/batch_id=6/_SUCCESS", "w").close()
    assert seen() == sorted([*range(5)] * 2 + [5, 6, 7])


def test_replaced_rows_are_folded_away(spark):
    folder = new_run_folder(spark, "merged_batches")
    writer = live_metrics.SnapshotWriter(folder, keys=["key"], merge_every=4)
    for batch in range(10):
        changed = [(f"k{batch % 3}", batch), (None, batch)]
        writer(spark.createDataFrame(changed, "key string, value long"), batch)
    latest = live_metrics.latest_per_key(spark, folder, ["key"])
    assert {r["key"]: r["value"] for r in latest.collect()} == {"k0": 9, "k1": 7, "k2": 8, None: 9}
    assert batch_folders.read(spark, folder).count() <= 8
    assert {r["value"] for r in live_metrics.latest_snapshot(spark, folder).collect()} == {9}
