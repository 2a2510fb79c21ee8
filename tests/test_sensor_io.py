"""Sensor output jobs: exports, publishing and store setup keep the stored rows exactly."""

from __future__ import annotations

import datetime
from collections import defaultdict

from tests import sensor_rules as ref
from tests.duck import assert_same_rows, duck_rows
from tripsense.operators import sensor_ingest as si
from tripsense.plans import sensor_batch as sb
from tripsense.plans import sensor_io
from tripsense.streaming import sensor_windows as sw

READINGS = "select sensor_id, temperature, humidity, observed_at, location from sensor_readings"


def test_daily_export_round_trip(spark, odd_dir):
    expected = [(*r, r[3].date() if r[3] else None) for r in duck_rows(odd_dir, READINGS)]
    assert_same_rows(sensor_io.sensor_readings_daily_export(spark, odd_dir), expected)


def test_publish_then_decode_gives_the_table(spark, odd_dir):
    published = sensor_io.sensor_readings_publish(spark, odd_dir)
    as_messages = published.selectExpr(
        "0 as topic_partition", "monotonically_increasing_id() as msg_offset", "payload", "msg_key"
    )
    decoded = si.json_decode(as_messages).join(as_messages.select("msg_offset", "msg_key"), "msg_offset")
    rows = decoded.selectExpr(
        "msg_key", "sensor_id", "temperature", "humidity", "try_cast(data_hora as timestamp_ntz)", "localizacao"
    ).collect()
    assert all(r[0] == r[1] for r in rows)
    assert_same_rows(decoded.selectExpr("sensor_id", "temperature", "humidity",
                                        "try_cast(data_hora as timestamp_ntz)", "localizacao"),
                     duck_rows(odd_dir, READINGS))
    sample = published.first().payload
    assert sample.startswith('{"sensor_id":') and '"localizacao":' in sample


def test_store_setup_keeps_rows(spark, odd_dir):
    assert_same_rows(sensor_io.sensor_store_setup(spark, odd_dir), duck_rows(odd_dir, READINGS))


def test_store_setup_creates_empty_table(spark):
    from tripsense.session import new_work_dir

    ns = "sensors_setup_check"
    state = sensor_io.ensure_store(spark, ns, "readings", f"{new_work_dir(spark, 'setup')}/catalog")
    assert state == {"namespace": True, "table": True}
    assert spark.table(f"{ns}.readings").count() == 0
    assert sensor_io.ensure_store(spark, ns, "readings") == state


def _accepted_rows(data_dir):
    msgs = duck_rows(data_dir, "select topic_partition, msg_offset, published_at, payload from sensor_messages")
    stored = [r[0] for r in duck_rows(data_dir, "select sensor_id from sensor_readings")]
    outcome, winners = ref.outcomes(msgs, stored)
    return msgs, outcome, winners


def test_windows_brute_force(spark, odd_dir):
    msgs, outcome, winners = _accepted_rows(odd_dir)
    hourly = defaultdict(list)
    sliding = defaultdict(list)
    for _, _, _, temp, _, at, loc in winners:
        if at is None:
            continue
        start = at.replace(minute=0, second=0, microsecond=0)
        hourly[(loc, start)].append(temp)
        if temp is None:
            continue
        base = at.replace(minute=at.minute - at.minute % 10, second=0, microsecond=0)
        for k in range(3):
            s = base - datetime.timedelta(minutes=10 * k)
            sliding[(loc, s)].append(temp)
    exp_hourly = []
    for (loc, s), temps in hourly.items():
        vals = [t for t in temps if t is not None]
        exp_hourly.append((loc, s, s + datetime.timedelta(hours=1), len(temps),
                           sum(vals) / len(vals) if vals else None, max(vals) if vals else None))
    accepted = sb.accepted(spark, odd_dir)
    assert_same_rows(sw.merge_hourly(sw.hourly_partials(accepted)), exp_hourly)
    exp_sliding = [(loc, s, s + datetime.timedelta(minutes=30), len(v), sum(v) / len(v))
                   for (loc, s), v in sliding.items()]
    assert_same_rows(sw.merge_sliding(sw.sliding_partials(accepted)), exp_sliding)

    rate = defaultdict(lambda: [0, 0])
    for p, o, pub, _ in msgs:
        s = pub.replace(minute=pub.minute - pub.minute % 10, second=0, microsecond=0)
        rate[s][0] += 1
        rate[s][1] += outcome[(p, o)] != "stored"
    classified = sb._classified(spark, odd_dir)
    assert_same_rows(sw.merge_reject_rate(sw.reject_rate_partials(classified)),
                     [(s, n, r, r / n) for s, (n, r) in rate.items()])

    alerts = []
    for _, _, sid, temp, hum, at, loc in winners:
        t_out = temp is not None and not 12 <= temp <= 40
        h_out = hum is not None and not 20 <= hum <= 80
        if t_out or h_out:
            alerts.append((sid, loc, at, temp, hum, "both" if t_out and h_out else "temperature" if t_out else "humidity"))
    assert_same_rows(sw.threshold_alerts(accepted), alerts)
