"""Catalog steps: namespaces, replace, append, insert, describe, exists."""

from __future__ import annotations

import datetime
from decimal import Decimal
from tripsense.session import new_work_dir
from tripsense.sources import catalog


def test_sensor_validation_plan_stays_in_the_jvm(spark, sf_dir):
    from tripsense.plans import sensor_batch

    plan = sensor_batch.sensor_first_write_wins(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,published_at:timestamp_ntz,payload:string>" in plan
    assert "ReadSchema: struct<sensor_id:string>" in plan
