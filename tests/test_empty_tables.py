"""Jobs that write and read back give empty results on empty tables."""

from __future__ import annotations

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators import messages
from ledgerwatch.plans import training
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_root(spark):
    root = new_run_folder(spark, "empty_tables")
    for name in (schemas.CARD_ROWS, schemas.TXN_MESSAGES):
        tables.read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(tables.table_path(root, name))
    return root


def test_no_records_give_no_outcomes(spark, empty_root):
    assert messages.run_validate_event_messages(spark, empty_root).count() == 0
    assert messages.run_redelivered_messages(spark, empty_root).count() == 0
    assert messages.run_clean_event_table(spark, empty_root).count() == 0


def test_no_labelled_rows_give_no_split_and_no_model(spark, empty_root):
    assert training.run_stratified_holdout_split(spark, empty_root).count() == 0
    with pytest.raises(ValueError, match="no usable row"):
        training.run_train_fraud_model(spark, empty_root)
