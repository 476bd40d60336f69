"""Physical plans: no nested-loop or Cartesian joins, no Python in the data path, pruned scans."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans.model import SalesModel
from test_against_duckdb import CASES

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [c[0] for c in CASES])
def test_plan_has_no_nested_loops_or_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_fact_is_one_shuffle_over_a_pruned_scan(spark, sf_small):
    plan = _plan(SalesModel.from_dir(spark, sf_small).fact_sales)
    scans = [line for line in plan.split("\n") if "orders_raw.parquet" in line]
    assert len(scans) == 1
    assert "PushedFilters: [IsNotNull(ingestion_date)]" in scans[0]
    big_side_exchanges = [
        line for line in plan.split("\n") if "Exchange hashpartitioning(" in line and "invoiceno" in line
    ]
    assert len(big_side_exchanges) == 1
    assert plan.count("BroadcastHashJoin") == 3


def test_report_joins_dimensions_after_aggregating(spark, sf_small):
    plan = _plan(jobs.top_customers_by_revenue(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    lines = plan.split("\n")
    join_at = next(i for i, line in enumerate(lines) if "Join" in line and "customer_id" in line)
    assert any("HashAggregate" in line and "customer_id" in line for line in lines[join_at:])


def test_projection_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.check_country_domain(spark, sf_small))
    scan = next(line for line in plan.split("\n") if "orders_raw.parquet" in line)
    read_schema = scan[scan.index("ReadSchema"):]
    assert "country" in read_schema
    assert "productid" not in read_schema and "customerid" not in read_schema
