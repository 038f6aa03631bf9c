"""Jobs on the course of loans and on customers agree with their reference SQL."""

from __future__ import annotations

import pytest

from creditmart.plans import customers, servicing, servicing_sql
from tests.compare import assert_same_rows, duckdb_rows

JOBS = [(servicing, "payment_allocation"), (servicing, "repeat_delinquencies"),
        (servicing, "time_to_default_curves"), (servicing, "arrears_forecast"),
        (customers, "customer_identity_groups"), (customers, "customer_history_intervals")]


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_reference(spark, request, module, name, folder):
    source = request.getfixturevalue(folder)
    rows = getattr(module, name)(spark, source)
    count = assert_same_rows(rows, getattr(servicing_sql, f"{name.upper()}_SQL"), source)
    assert count or folder == "sf_small"


def test_range_estimates_stay_close(spark, odd_dir):
    found = {r[:2]: r[2] for r in map(tuple, servicing.approx_distinct_customers_by_range(
        spark, odd_dir).collect())}
    _, exact = duckdb_rows(servicing_sql.DISTINCT_CUSTOMERS_BY_RANGE_SQL, odd_dir)
    assert len(found) == len(exact) == 630
    for first, last, count in exact:
        assert abs(found[first, last] - count) <= 0.05 * count
