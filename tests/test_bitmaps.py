"""Membership by bitmap, and where it spares moving messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripsense.functions.bitmaps import with_membership
from tripsense.operators import sensor_ingest as si
from tripsense.sources.inputs import sensor_messages, sensor_readings


def test_membership_is_exact(spark):
    numbers = [None, 0, 1, 7, 8, 32767, 32768, 65535, -1, -32769, 2**62 + 3]
    members = [(p, n) for p in (0, 1) for i, n in enumerate(numbers) if i % 2 == p] + [(0, 8), (None, 1)]
    rows = [(p, n) for p in (0, 1, None) for n in numbers] + [(1, 1)]
    made = [spark.createDataFrame(x, "part int, number long") for x in (rows, members)]
    got = with_membership(*made, F.col("number"), "held", "part").collect()
    expected = [(p, n, p is not None and n is not None and (p, n) in members) for p, n in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_outcomes_move_no_payload(spark, sf_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decoded = si.decode_messages(sensor_messages(spark, sf_dir)).localCheckpoint()
        winners = si.first_write_wins(decoded, sensor_readings(spark, sf_dir)).localCheckpoint()
        plan = si.classify(decoded, winners)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
