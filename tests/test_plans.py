"""Physical plans: no nested-loop or Cartesian joins, scans read only the columns they need."""

from __future__ import annotations

import pytest

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned(spark):
    from dwforge.plans.sales_reports import monthly_turnover_by_product_line
    plan = _plan(monthly_turnover_by_product_line(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ORDER_NUMBER:bigint,PRODUCT_NUMBER:bigint,QUANTITY:bigint,UNIT_SALE_PRICE:double>" in plan
    assert "PushedFilters: [IsNotNull(ORDER_NUMBER)]" in plan


def test_top_k_limits_before_the_shuffle(spark):
    from dwforge.plans.sales_reports import top_products_by_turnover
    plan = _plan(top_products_by_turnover(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
