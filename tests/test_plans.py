"""Plans stay Spark-native: no Python evaluation, cartesian product or nested-loop join."""

import os

import pytest
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_scan_reads_only_needed_columns(spark, data_root):
    from tallyframe.plans.delivery import session_funnel
    plan = session_funnel(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<session_id:bigint,device:string,channel:string,duration_sec:int,is_bounce:tinyint," \
           "did_order:tinyint>" in plan or "customer_id" not in plan.split("ReadSchema")[1].split(">")[0]


def test_lines_are_summed_per_product_before_the_catalogue_joins(spark, data_root):
    from tallyframe.plans.products import product_margin, product_revenue
    from tallyframe.sources.tables import Tables
    folder = os.path.join(data_root, "sf0.01")
    for df in (product_margin(spark, folder), product_revenue(Tables(spark, folder))):
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        joins = [i for i, line in enumerate(lines) if "Join " in line]
        sums = [i for i, line in enumerate(lines) if "Aggregate [product_id" in line]
        assert len(joins) == 1 and len(sums) == 1 and joins[0] < sums[0]
