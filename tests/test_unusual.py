"""Distances from legitimate rows against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerwatch import schemas
from ledgerwatch.operators.messages import run_clean_event_table
from ledgerwatch.plans import unusual
from ledgerwatch.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distance_rarity_and_main_feature(spark, scale):
    events = run_clean_event_table(spark, data_dir(scale))
    cards = tables.read_card_rows(spark, data_dir(scale))
    got = {(r["partition"], r["offset"]): r for r in unusual.unusual_events(events, cards, rows_per_range=500).collect()}
    known = cards.where("Class = 0").select(*schemas.FEATURES).toPandas().to_numpy(float)
    known = known[np.isfinite(known).all(1)]
    mean, deviation = known.mean(0), known.std(0)
    ordinary = np.sort((((known - mean) / np.where(deviation == 0, 1, deviation)) ** 2).sum(1))
    live = events.toPandas()
    terms = ((live[schemas.FEATURES].to_numpy(float) - mean) / np.where(deviation == 0, 1, deviation)) ** 2
    assert len(got) == len(live)
    for (_, row), term in zip(live.iterrows(), terms, strict=True):
        found = got[row["partition"], row["offset"]]
        assert found["transaction_id"] == row["transaction_id"] and found["distance"] == pytest.approx(term.sum())
        # Rows at nearly the same distance may count either way.
        low, high = (1 - np.searchsorted(ordinary, term.sum() * (1 + e)) / len(ordinary) for e in (1e-9, -1e-9))
        assert low - 1e-12 <= found["rarity"] <= high + 1e-12
        assert found["main_feature"] == schemas.FEATURES[int(term.argmax())]


def test_without_legitimate_rows_nothing_is_known(spark):
    events = run_clean_event_table(spark, data_dir("sf0.001"))
    cards = tables.read_card_rows(spark, data_dir("sf0.001"))
    got = unusual.unusual_events(events, cards.where("Class = 1"))
    assert got.count() == events.count() and got.dropna(how="all", subset=["distance", "rarity", "main_feature"]).isEmpty()
    assert unusual.unusual_events(events.limit(0), cards).isEmpty()
