"""Sales analytics against their reference SQL, on the small and odd-row tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from retail_marts import jobs
from retail_marts.operators import analytics as A

CASES = {
    "daily_store_revenue": A.DAILY_STORE_REVENUE_SQL,
    "store_rolling_7day_revenue": A.STORE_ROLLING_7DAY_REVENUE_SQL,
    "month_over_month_store_growth": A.MONTH_OVER_MONTH_STORE_GROWTH_SQL,
    "basket_size_stats": A.BASKET_SIZE_STATS_SQL,
    "weekday_revenue_profile": A.WEEKDAY_REVENUE_PROFILE_SQL,
    "monthly_category_revenue_rollup": A.MONTHLY_CATEGORY_REVENUE_ROLLUP_SQL,
    "return_rate_by_category": A.RETURN_RATE_BY_CATEGORY_SQL,
    "discount_depth_monthly": A.DISCOUNT_DEPTH_MONTHLY_SQL,
    "returns_matched_to_purchases": A.RETURNS_MATCHED_TO_PURCHASES_SQL,
    "top_products_per_category": A.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "product_revenue_rank": A.PRODUCT_REVENUE_RANK_SQL,
    "customer_category_mix": A.CUSTOMER_CATEGORY_MIX_SQL,
    "store_type_location_cube": A.STORE_TYPE_LOCATION_CUBE_SQL,
    "store_location_share": A.STORE_LOCATION_SHARE_SQL,
    "customer_rfm_scores": A.CUSTOMER_RFM_SCORES_SQL,
    "customer_cohort_retention": A.CUSTOMER_COHORT_RETENTION_SQL,
    "new_vs_returning_monthly": A.NEW_VS_RETURNING_MONTHLY_SQL,
    "customer_purchase_gaps": A.CUSTOMER_PURCHASE_GAPS_SQL,
    "running_customer_value": A.RUNNING_CUSTOMER_VALUE_SQL,
    "customer_first_store": A.CUSTOMER_FIRST_STORE_SQL,
    "pareto_customers": A.PARETO_CUSTOMERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), CASES[name], small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)
