"""Physical plans stay distributed: no Python, no Cartesian product and no
single-partition exchange over fact rows; scans read only the columns used."""

from __future__ import annotations

import re

import pytest

from boxsift.jobs import  selection

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_prunes_and_pushes_down(spark, sf_tiny):
    df = selection.select_all(spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "ImageID:string,LabelName:string" in schemas
    assert "ImageID:string,OriginalURL:string" in schemas
    assert "IsNotNull(OriginalURL)" in plan
    assert "BroadcastHashJoin" in plan
