"""Linked customers against recursive SQL and plain sets."""

from __future__ import annotations

import random

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators import customer_groups as G
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_of_stored_rows(spark, duck, scale):
    got = {tuple(r) for r in G.run_linked_customer_groups(spark, data_dir(scale)).collect()}
    assert got == set(duck(scale).execute(G.LINKED_CUSTOMER_GROUPS_SQL).fetchall())


def test_chains_hubs_and_odd_ids(spark):
    # Made-up ids: a long chain over devices and accounts, a device of very many, ids that differ in case or blanks.
    uses = [(f"c{i:03d}", f"d{i // 2}", f"a{(i + 1) // 2}") for i in range(40)]
    uses += [(f"h{i:03d}", "hub", None) for i in range(200)]
    uses += [("x", "D", None), ("X", "d", None), ("", "", None), (" ", "", None), (None, "hub", "a1"), ("z", None, None), ("y", None, None)]
    random.Random(1).shuffle(uses)
    schema = schemas.TRANSACTIONS_SCHEMA
    rows = [dict(customer_id=c, device_id=d, account_id=a, status=s) for c, d, a in uses for s in ("rejected", None)]
    table = spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)
    got = {r["customer_id"]: tuple(r)[1:] for r in G.linked_customer_groups(table).collect()}
    want = {f"c{i:03d}": ("c000", 40, 80, 40) for i in range(40)}
    want |= {f"h{i:03d}": ("h000", 200, 400, 200) for i in range(200)}
    want |= {c: (c, 1, 2, 1) for c in "xXyz"} | {c: ("", 2, 4, 2) for c in ("", " ")}
    assert got == want
    assert G.linked_customer_groups(table.limit(0)).count() == 0
