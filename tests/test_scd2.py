"""Type 2 history queries against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from retail_marts import jobs
from retail_marts.operators import scd2 as S

CASES = {
    "current_customers_dedup": S.CURRENT_CUSTOMERS_DEDUP_SQL,
    "customer_dimension_as_of": S.CUSTOMER_DIMENSION_AS_OF_SQL,
    "point_in_time_sales": S.POINT_IN_TIME_SALES_SQL,
    "tier_revenue_at_sale": S.TIER_REVENUE_AT_SALE_SQL,
    "customer_tier_transitions": S.CUSTOMER_TIER_TRANSITIONS_SQL,
    "store_change_history": S.STORE_CHANGE_HISTORY_SQL,
    "scd2_integrity_check": S.SCD2_INTEGRITY_CHECK_SQL,
    "latest_customer_update": S.LATEST_CUSTOMER_UPDATE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), CASES[name], small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)
