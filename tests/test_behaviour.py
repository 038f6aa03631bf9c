"""Jobs on behaviour over time agree with their reference SQL."""

from __future__ import annotations

import pytest

from creditmart.plans import behaviour, behaviour_sql, core_sql
from tests.compare import assert_same_rows

JOBS = ["behaviour_training_table", "clickstream_window_features", "repayment_history_features",
        "loan_loss_provisions", "ledger_reconciliation"]


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    rows = getattr(behaviour, name)(spark, source)
    assert assert_same_rows(rows, getattr(behaviour_sql, f"{name.upper()}_SQL"), source) > 0


def test_training_table_through_every_layer(spark, odd_dir):
    assert_same_rows(behaviour.training_table_from_extracts(spark, odd_dir),
                     core_sql.MODEL_DATASET_SQL, odd_dir)
