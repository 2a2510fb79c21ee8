"""Input at the edge of the accepted forms. All messages, labels and lines here are made up for the tests."""

from __future__ import annotations

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from tripsense.functions.labels import fold_text
from tripsense.operators import graph
from tripsense.operators import sensor_analytics as sa
from tripsense.operators import sensor_ingest as si
from tripsense.plans import models, sensor_io
from tripsense.session import new_work_dir
from tripsense.sources import catalog

KEY = "0f8fad5b-d9cb-469f-a165-70867728950e"


def _message(key=KEY, temperature="21.5", observed="2026-05-02T10:00:00"):
    return (f'{{"sensor_id": "{key}", "temperatura": {temperature}, "umidade": 50, '
            f'"data_hora": "{observed}", "localizacao": "Norte"}}')


PAYLOADS = {
    _message(): None,
    f"  {_message()}\n": None,
    _message() + " garbage": "malformed",
    _message() + _message(): "malformed",
    _message() + ", 5": "malformed",
    _message() + "] x": "malformed",
    _message()[:-1] + ', "umidade": 50}': "malformed",
    _message(key=KEY + "\\n"): "bad_uuid",
    _message(temperature='"21.5\\n"'): "bad_value",
    _message(observed="2026-05-02T10:00:00\\n"): "bad_value",
}


def _messages(spark, payloads):
    at = datetime.datetime(2026, 5, 2)
    return spark.createDataFrame([(0, i, at, p) for i, p in enumerate(payloads)],
                                 "topic_partition int, msg_offset bigint, published_at timestamp_ntz, payload string")


def test_messages_must_match_to_the_end(spark):
    got = {r.msg_offset: r.reason for r in si.validate(_messages(spark, PAYLOADS)).collect()}
    assert [got[i] for i in range(len(PAYLOADS))] == list(PAYLOADS.values())


def test_repeated_name_is_no_type_error(spark):
    repeated = _message()[:-1] + ', "localizacao": "Sul"}'
    report = {r[0]: r[1] for r in sa.contract_report(_messages(spark, [repeated])).collect()}
    assert not any(report.values())
    empty = spark.createDataFrame([], "location string")
    spellings = sa.location_spellings(empty, _messages(spark, [repeated, repeated + " x"])).collect()
    assert [(r.location, r.n_rows) for r in spellings] == [("Sul", 1)]


def test_letters_without_decomposition_stay(spark):
    rows = spark.createDataFrame([("Łódź",), (" ĐÃO ",), ("Reunião",)], "v string").select(fold_text("v")).collect()
    assert [r[0] for r in rows] == ["łodz", "đao", "reuniao"]


def test_readings_table_keeps_its_rules(spark):
    namespace = f"test_{uuid.uuid4().hex[:8]}"
    sensor_io.ensure_store(spark, namespace, "readings")
    table = f"{namespace}.readings"
    rows = spark.createDataFrame([(KEY, 20.0, 50.0, None, "x" * 100)], sensor_io.READINGS_DDL)
    sensor_io.store_readings(rows, table)
    with pytest.raises(Exception, match="no sensor_id"):
        sensor_io.store_readings(rows.withColumn("sensor_id", F.lit(None).cast("string")), table)
    with pytest.raises(Exception, match="100"):
        sensor_io.store_readings(rows.withColumn("location", F.lit("x" * 101)), table)
    assert catalog.read_table(spark, table).count() == 1


def test_short_series_are_forecast_by_their_mean(spark):
    daily = spark.createDataFrame([("a", datetime.date(2026, 1, 1), 10.0), ("a", datetime.date(2026, 1, 2), 20.0)],
                                  "location string, day date, avg_temperature double")
    assert {r.predicted_temperature for r in models.trend_forecast(daily).collect()} == {15.0}


def test_unsettled_graphs_raise(spark):
    ids = spark.range(40)
    edges = ids.select(F.col("id").alias("src"), ((F.col("id") + 1) % 40).alias("dst"))
    with pytest.raises(RuntimeError):
        graph.connected_components(ids, edges, max_iter=1)
    with pytest.raises(RuntimeError):
        graph.pagerank(ids, edges.withColumn("w", F.col("src") + 1.0).union(spark.createDataFrame([(0, 20, 5.0)])), max_iter=10)
